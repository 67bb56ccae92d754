"""Graph-value expressions: constraint items, namespaces, quantity ranges and id tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statloom.functions.values import NUMBER_PATTERN

ITEM_PATTERN = r"^\s*([^:]*?)\s*:\s*(.*?)\s*$"
NAMESPACE_PATTERN = r"^(dcs:|dcid:|schema:)"


def item_property(item: Column) -> Column:
    """Property of a ``prop: value`` item (text before the first colon, trimmed)."""
    return F.when(item.contains(":"), F.regexp_extract(item, ITEM_PATTERN, 1))


def item_value(item: Column) -> Column:
    """Value of a ``prop: value`` item (text after the first colon, trimmed)."""
    return F.when(item.contains(":"), F.regexp_extract(item, ITEM_PATTERN, 2))


def strip_quotes(value: Column) -> Column:
    return F.regexp_replace(value, r'^"(.*)"$', "$1")


def normalize_value(value: Column, namespaces: str = NAMESPACE_PATTERN) -> Column:
    """Trim, drop a ``dcs:``/``dcid:``/``schema:`` prefix and surrounding double quotes."""
    return strip_quotes(F.regexp_replace(F.trim(value), namespaces, ""))


def is_bracketed(value: Column) -> Column:
    return value.rlike(r"^\[.*\]$")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` bound once to a lambda variable (a one-element transform), so
    a body that reads it several times does not copy its expression tree each time."""
    return F.element_at(F.transform(F.array(value), body), 1)


def quantity_parts(value: Column) -> Column:
    """``struct<lo, hi, unit, lo_text, hi_text>`` of a bracketed quantity or range, nulls if not one.

    The tokens inside the brackets are lo, hi, unit, or unit, lo, hi; ``-`` marks an open end.
    """

    def bound(t: Column) -> Column:
        return t.rlike(NUMBER_PATTERN) | (t == "-")

    def from_tokens(tokens: Column) -> Column:
        t0, t1, t2 = (F.try_element_at(tokens, F.lit(i)) for i in (1, 2, 3))
        return let(
            F.struct(
                t0.alias("t0"), t1.alias("t1"), t2.alias("t2"),
                bound(t0).alias("b0"), bound(t1).alias("b1"), bound(t2).alias("b2"),
                (F.size(tokens) == 3).alias("three"),
            ),
            from_flags,
        )

    def from_flags(k: Column) -> Column:
        lo_first = k["three"] & k["b0"] & k["b1"] & ~k["b2"]
        unit_first = k["three"] & ~k["b0"] & k["b1"] & k["b2"]
        return let(
            F.struct(
                F.when(lo_first, k["t0"]).when(unit_first, k["t1"]).alias("lo_text"),
                F.when(lo_first, k["t1"]).when(unit_first, k["t2"]).alias("hi_text"),
                F.when(lo_first, k["t2"]).when(unit_first, k["t0"]).alias("unit"),
            ),
            from_texts,
        )

    def from_texts(x: Column) -> Column:
        ok = x["lo_text"].isNotNull() & ~((x["lo_text"] == "-") & (x["hi_text"] == "-"))
        return F.struct(
            F.when(ok & (x["lo_text"] != "-"), x["lo_text"].try_cast("double")).alias("lo"),
            F.when(ok & (x["hi_text"] != "-"), x["hi_text"].try_cast("double")).alias("hi"),
            F.when(ok, x["unit"]).alias("unit"),
            F.when(ok, x["lo_text"]).alias("lo_text"),
            F.when(ok, x["hi_text"]).alias("hi_text"),
        )

    return let(F.split(F.trim(F.regexp_extract(value, r"^\[(.*)\]$", 1)), r"\s+"), from_tokens)


def upper_first(text: Column) -> Column:
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, 2, 1 << 20))


def quantity_name(parts: Column) -> Column:
    """``10To20Years``, ``65OrMoreYears``, ``5OrLessYears``; dates use Later and Earlier."""

    def name(p: Column) -> Column:
        unit = upper_first(p["unit"])
        is_date = unit == "Date"
        more = F.when(is_date, F.lit("OrLater")).otherwise(F.lit("OrMore"))
        less = F.when(is_date, F.lit("OrEarlier")).otherwise(F.lit("OrLess"))
        lo, hi = p["lo_text"], p["hi_text"]
        return (
            F.when(lo.isNull(), F.lit(None).cast("string"))
            .when(hi == "-", F.concat(lo, more, unit))
            .when(lo == "-", F.concat(hi, less, unit))
            .otherwise(F.concat(lo, F.lit("To"), hi, unit))
        )

    return let(parts, name)


def id_token(value: Column) -> Column:
    """A value as an id part: no namespace or quotes, ``__`` and ``&`` as ``Or``, first letter upper."""
    v = normalize_value(value)
    v = F.regexp_replace(v, r"\s*&\s*", "__")
    parts = F.split(v, "__")
    cleaned = F.transform(parts, lambda p: upper_first(F.regexp_replace(F.trim(p), r"[^A-Za-z0-9\-]+", "")))
    return F.array_join(F.filter(cleaned, lambda p: p != ""), "Or")


def with_quantity_parts(df: DataFrame, value: str) -> DataFrame:
    """``quantity_parts`` and ``quantity_name`` of column ``value`` as columns lo, hi, unit, name.

    The same rules as the column functions, computed in stages so that each token and test is
    one column that later stages read, instead of one expression tree repeating them.
    """
    staged = df.withColumn("_tokens", F.split(F.trim(F.regexp_extract(F.col(value), r"^\[(.*)\]$", 1)), r"\s+"))
    staged = staged.withColumns({f"_t{i}": F.try_element_at("_tokens", F.lit(i + 1)) for i in range(3)})
    staged = staged.withColumns(
        {f"_b{i}": F.col(f"_t{i}").rlike(NUMBER_PATTERN) | (F.col(f"_t{i}") == "-") for i in range(3)}
        | {"_three": F.size("_tokens") == 3}
    )
    lo_first = F.col("_three") & F.col("_b0") & F.col("_b1") & ~F.col("_b2")
    unit_first = F.col("_three") & ~F.col("_b0") & F.col("_b1") & F.col("_b2")
    staged = staged.withColumns(
        {
            "lo_text": F.when(lo_first, F.col("_t0")).when(unit_first, F.col("_t1")),
            "hi_text": F.when(lo_first, F.col("_t1")).when(unit_first, F.col("_t2")),
            "unit": F.when(lo_first, F.col("_t2")).when(unit_first, F.col("_t0")),
        }
    )
    ok = F.col("lo_text").isNotNull() & ~((F.col("lo_text") == "-") & (F.col("hi_text") == "-"))
    staged = staged.withColumn("_ok", ok)
    parts = F.struct(
        F.when(F.col("_ok"), F.col("lo_text")).alias("lo_text"),
        F.when(F.col("_ok"), F.col("hi_text")).alias("hi_text"),
        F.when(F.col("_ok"), F.col("unit")).alias("unit"),
    )
    staged = staged.withColumns(
        {
            "lo": F.when(F.col("_ok") & (F.col("lo_text") != "-"), F.col("lo_text").try_cast("double")),
            "hi": F.when(F.col("_ok") & (F.col("hi_text") != "-"), F.col("hi_text").try_cast("double")),
            "_parts": parts,
        }
    )
    staged = staged.withColumn("name", quantity_name(F.col("_parts"))).withColumn("unit", F.col("_parts.unit"))
    return staged.drop("_tokens", "_t0", "_t1", "_t2", "_b0", "_b1", "_b2", "_three", "_ok", "_parts", "lo_text", "hi_text")

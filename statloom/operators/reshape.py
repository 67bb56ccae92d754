"""Table reshaping and rule-driven column operators.

Each operator is a plain ``DataFrame -> DataFrame`` function configured by small Python values
(column lists, rule dictionaries, expression texts). Pivots always receive their output values, so
Spark plans them as one conditional aggregation without a separate pass to find the values.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType


def unpivot_long(df: DataFrame, keys: Sequence[str], measures: Sequence[str], name: str = "measure", value: str = "value") -> DataFrame:
    """Wide to long: one row per key and measure column; the measure columns share one type."""
    return df.unpivot(list(keys), list(measures), name, value)


def pivot_wide(
    df: DataFrame,
    keys: Sequence[str],
    label: Column,
    labels: Sequence[str],
    value: Column,
    agg: Callable[[Column], Column] = F.avg,
) -> DataFrame:
    """Long to wide: one column per label, aggregating duplicate (key, label) rows with ``agg``.

    ``labels`` fixes the output columns and their order; rows whose label is not listed are ignored.
    """
    tagged = df.select(*keys, label.alias("_label"), value.alias("_value"))
    return tagged.groupBy(*keys).pivot("_label", list(labels)).agg(agg("_value"))


def swap_axes(
    df: DataFrame,
    keys: Sequence[str],
    row_dim: str,
    measures: Sequence[str],
    column_values: Sequence[object],
    measure_name: str = "measure",
) -> DataFrame:
    """Exchange a row dimension with the measure columns.

    Rows keyed by ``keys + [row_dim]`` with one column per measure become rows keyed by
    ``keys + [measure_name]`` with one column per value of ``row_dim``. Cells are summed.
    """
    long = unpivot_long(df, list(keys) + [row_dim], measures, measure_name, "_v")
    return long.groupBy(*keys, measure_name).pivot(row_dim, list(column_values)).agg(F.sum("_v"))


def split_by_category(
    df: DataFrame, category: str, measure: str, categories: Sequence[str], null_column: str | None = None, prefix: str | None = None
) -> DataFrame:
    """Route ``measure`` into one column per category (null elsewhere), keeping every row.

    Matching is null-safe; with ``null_column`` the rows whose category is null get their own column.
    """
    prefix = prefix if prefix is not None else f"{measure}_"
    cols = [F.when(F.col(category).eqNullSafe(F.lit(c)), F.col(measure)).alias(f"{prefix}{c}") for c in categories]
    if null_column:
        cols.append(F.when(F.col(category).isNull(), F.col(measure)).alias(null_column))
    return df.select("*", *cols)


def _text_like(df: DataFrame, column: str) -> bool:
    return not isinstance(df.schema[column].dataType, NumericType)


def aggregate_by_policy(
    df: DataFrame, keys: Sequence[str], policy: Mapping[str, str], order_by: str | None = None
) -> DataFrame:
    """Merge rows per key with one rule per column.

    Rules: ``sum``, ``min``, ``max``, ``mean``, ``mean:<weight column>`` (weighted by a count),
    ``count``, ``list`` (sorted values), ``set`` (sorted distinct values), ``first`` and ``last``
    (by ``order_by``). ``sum`` or ``mean`` of a text column gives its sorted distinct values, as
    text cannot be added. Nulls are skipped by every rule. All rules are partial aggregations, so
    rows combine on the map side before the shuffle.
    """
    aggs = []
    for column, rule in policy.items():
        c = F.col(column)
        if rule in ("sum", "mean") and _text_like(df, column):
            rule = "set"
        if rule == "sum":
            aggs.append(F.sum(c).alias(column))
        elif rule == "min":
            aggs.append(F.min(c).alias(column))
        elif rule == "max":
            aggs.append(F.max(c).alias(column))
        elif rule == "mean":
            aggs.append(F.avg(c).alias(column))
        elif rule.startswith("mean:"):
            w = F.col(rule.split(":", 1)[1])
            both = c.isNotNull() & w.isNotNull()
            aggs.append(F.try_divide(F.sum(F.when(both, c * w)), F.sum(F.when(both, w))).alias(column))
        elif rule == "count":
            aggs.append(F.count(c).alias(column))
        elif rule == "list":
            aggs.append(F.array_sort(F.collect_list(c)).alias(column))
        elif rule == "set":
            aggs.append(F.array_sort(F.collect_set(c)).alias(column))
        elif rule in ("first", "last"):
            if order_by is None:
                raise ValueError(f"rule {rule!r} needs order_by")
            pick = F.min_by if rule == "first" else F.max_by
            aggs.append(pick(c, F.when(c.isNotNull(), F.col(order_by))).alias(column))
        else:
            raise ValueError(f"unknown rule {rule!r} for {column}")
    return df.groupBy(*keys).agg(*aggs)


def rule_filter(df: DataFrame, rules: Mapping[str, Mapping[str, object]], tolerance: float = 1e-9) -> DataFrame:
    """Keep rows that pass every column rule; a null value fails any rule on its column.

    Per column: ``min`` and ``max`` (inclusive), ``eq`` (approximate for numbers, within
    ``tolerance``), ``regex`` (must match) and ``ignore`` (values to reject).
    """
    cond: Column = F.lit(True)
    for column, rule in rules.items():
        c = F.col(column)
        ok = c.isNotNull()
        if "min" in rule:
            ok = ok & (c >= F.lit(rule["min"]))
        if "max" in rule:
            ok = ok & (c <= F.lit(rule["max"]))
        if "eq" in rule:
            v = rule["eq"]
            ok = ok & ((F.abs(c - F.lit(v)) <= tolerance) if isinstance(v, (int, float)) else (c == F.lit(v)))
        if "regex" in rule:
            ok = ok & c.rlike(str(rule["regex"]))
        if "ignore" in rule:
            ok = ok & ~c.isin(list(rule["ignore"]))
        cond = cond & ok
    return df.filter(cond)


def computed_columns(df: DataFrame, rules: Iterable[str]) -> DataFrame:
    """Add or replace columns from ``name = SQL expression`` rules, applied in order.

    Expressions are Spark SQL, so they run inside whole-stage code generation; use the ``try_``
    functions (``try_divide``, ``try_cast``, ...) so that a bad value gives null instead of failing
    the job. Later rules may refer to columns made by earlier ones.
    """
    for rule in rules:
        name, _, expression = rule.partition("=")
        if not expression.strip():
            raise ValueError(f"rule {rule!r} is not 'name = expression'")
        df = df.withColumn(name.strip(), F.expr(expression.strip()))
    return df


def align_measures(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer alignment of several measure tables on shared keys.

    Each table holds ``keys`` plus its own measure columns and at most one row per key. Instead of a
    chain of full outer joins (one shuffle each), the tables are unioned with nulls for the measures
    they lack and grouped once; null key parts group together, as the alignment of missing keys.
    """
    measures = [[c for c in t.columns if c not in keys] for t in tables]
    names = [c for ms in measures for c in ms]
    if len(set(names)) != len(names):
        raise ValueError("measure names must differ between tables")
    typed = {c: t.schema[c].dataType for t, ms in zip(tables, measures) for c in ms}
    parts = [
        t.select(*keys, *[(F.col(c) if c in ms else F.lit(None).cast(typed[c])).alias(c) for c in names])
        for t, ms in zip(tables, measures)
    ]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(*[F.max(c).alias(c) for c in names])


def expand_rows(df: DataFrame, fn: Callable, schema: StructType | str) -> DataFrame:
    """Turn each source row into any number of output rows with a caller's pandas function.

    ``fn`` takes a pandas DataFrame of source rows and returns a pandas DataFrame in ``schema``.
    Batches move through Arrow, so Python runs once per batch, not once per row.
    """

    def run(batches):
        for pdf in batches:
            out = fn(pdf)
            if len(out):
                yield out

    return df.mapInPandas(run, schema)


def apply_masks(points: DataFrame, key: str, allow: DataFrame | None = None, ignore: DataFrame | None = None) -> DataFrame:
    """Keep rows whose ``key`` is on the allow mask (when given) and not on the ignore mask.

    Masks are semi and anti joins on the key, so a row is never duplicated by a mask that lists a
    key twice; Spark broadcasts a mask only when its measured size allows.
    """
    if allow is not None:
        points = points.join(allow.select(key), key, "left_semi")
    if ignore is not None:
        points = points.join(ignore.select(key), key, "left_anti")
    return points


@dataclass(frozen=True)
class Directive:
    """Derive a value from a label: ``regex`` (Java syntax, named groups ``(?<name>...)``) must
    match; ``template`` is filled with the groups as ``{name}``."""

    regex: str
    template: str


def _group_index(regex: str) -> dict[str, int]:
    return dict(re.compile(re.sub(r"\(\?<([A-Za-z][A-Za-z0-9_]*)>", r"(?P<\1>", regex)).groupindex)


def _fill(text: Column, d: Directive) -> Column:
    index = _group_index(d.regex)
    parts: list[Column] = []
    for piece in re.split(r"(\{[A-Za-z][A-Za-z0-9_]*\})", d.template):
        if piece.startswith("{") and piece[1:-1] in index:
            parts.append(F.regexp_extract(text, d.regex, index[piece[1:-1]]))
        elif piece:
            parts.append(F.lit(piece))
    return F.concat(*parts) if parts else F.lit("")


def apply_directives(
    df: DataFrame, column: str, directives: Sequence[Directive], evals: Sequence[str] = (), out: str = "value"
) -> DataFrame:
    """Derive ``out`` from ``column`` by the first directive whose pattern matches (null if none),
    expose each named group of that directive as a column, then add ``evals`` (``name = SQL
    expression`` over the groups, as in ``computed_columns``). Everything stays in Spark expressions."""
    text = F.col(column)
    value = F.coalesce(*[F.when(text.rlike(d.regex), _fill(text, d)) for d in directives])
    names = sorted({n for d in directives for n in _group_index(d.regex)})
    groups = [
        F.coalesce(*[F.when(text.rlike(d.regex), F.regexp_extract(text, d.regex, _group_index(d.regex)[n])) for d in directives if n in _group_index(d.regex)]).alias(n)
        for n in names
    ]
    return computed_columns(df.select("*", value.alias(out), *groups), evals)


@dataclass(frozen=True)
class Template:
    """A node template: ``subject`` names the node from row values; each property takes a fixed
    value or the value of a column (``column`` set). A row whose column is null omits that line."""

    subject: Column
    properties: tuple[tuple[str, str | None, str | None], ...]  # (property, constant, column)


def parse_template(text: str, subject: Column) -> Template:
    """Read ``property: value`` lines; ``C:<table>-><column>`` takes the row's column, anything
    else is a constant. The ``Node`` line is replaced by ``subject``."""
    props = []
    for line in text.strip().splitlines():
        prop, _, value = line.partition(":")
        prop, value = prop.strip(), value.strip()
        if not prop or prop == "Node":
            continue
        m = re.match(r"^C:[A-Za-z0-9_]+->([A-Za-z0-9_]+)$", value)
        props.append((prop, None, m.group(1)) if m else (prop, value, None))
    return Template(subject, tuple(props))


def expand_template(df: DataFrame, template: Template) -> DataFrame:
    """One (subject, predicate, object) triple per row and template line, in Spark expressions."""
    triples = F.array(
        *[
            F.struct(F.lit(p).alias("predicate"), (F.col(c).cast("string") if c else F.lit(v)).alias("object"))
            for p, v, c in template.properties
        ]
    )
    return df.select(template.subject.alias("subject"), F.inline(triples)).filter(F.col("object").isNotNull())


def keep_first_last(df: DataFrame, keys: Sequence[str], order: Sequence[str], which: str = "first") -> DataFrame:
    """The first or last whole row per key by ``order`` (ties broken by the order columns given).

    One grouped ``min_by``/``max_by`` over a struct of the row: it combines on the map side, so a
    key holding a large share of the rows never gathers in one task as a window sort would.
    """
    if which not in ("first", "last"):
        raise ValueError("which must be 'first' or 'last'")
    others = [c for c in df.columns if c not in keys]
    pick = F.min_by if which == "first" else F.max_by
    row = pick(F.struct(*others), F.struct(*order)).alias("_row")
    return df.groupBy(*keys).agg(row).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def filter_members(df: DataFrame, column: str, keep: DataFrame | None = None, exclude: Column | None = None) -> DataFrame:
    """Keep rows whose ``column`` value is listed in ``keep`` (a one-column table, semi join) and
    drop rows matching ``exclude``; a null in the excluded test keeps the row, unlike a plain
    ``!=`` filter that would drop it."""
    if keep is not None:
        listed = keep.select(F.col(keep.columns[0]).alias(column)).distinct()
        df = df.join(listed, column, "left_semi")
    if exclude is not None:
        df = df.filter(~F.coalesce(exclude, F.lit(False)))
    return df


def cube_to_observations(
    df: DataFrame, keys: Sequence[str], cube: str, first_year: str, quantile_names: Mapping[int, str]
) -> DataFrame:
    """Flatten ``cube`` (array over years of arrays over quantiles) into one row per key, year and
    named quantile; year i is ``first_year + i``; only the quantile positions in
    ``quantile_names`` are kept, under their names. Nulls in the cube are dropped."""
    names = F.create_map(*[F.lit(x) for kv in quantile_names.items() for x in kv])
    years = df.select(*keys, first_year, F.posexplode(cube).alias("year_index", "values"))
    cells = years.select(*keys, (F.col(first_year) + F.col("year_index")).alias("year"), F.posexplode("values").alias("q", "value"))
    return cells.select(*keys, "year", F.element_at(names, F.col("q")).alias("quantile"), "value").filter(
        F.col("quantile").isNotNull() & F.col("value").isNotNull()
    )

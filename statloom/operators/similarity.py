"""Similarity joins that are exact without comparing all pairs of a block.

Name pairs are compared with ``difflib``'s ratio (2 * matched characters / total length). The matched
characters are a common subsequence, so a ratio of at least ``t`` bounds how many characters of each name
are left over, and these bound how many of its character pairs the other name can lack. With the pairs of
every name ordered rarest first, the first one that two names share comes early in both. Names that
share such an early pair (inside the same block) are checked by their edit distance where they meet, and
only those that pass are scored, by an Arrow-batched pandas UDF. What is shuffled so grows with the names
and the similar pairs, not with the pairs that are looked at.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from statloom.runtime import ship_by_value

ship_by_value(__name__)


@F.pandas_udf(DoubleType())
def sequence_ratio(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([difflib.SequenceMatcher(None, x, y).ratio() for x, y in zip(a, b)], dtype=float)


def _matched(total: Column, threshold: float) -> Column:
    """The fewest matched characters of two names with ``total`` characters that reach ``threshold``."""
    return F.ceil(F.lit(threshold / 2) * total - F.lit(1e-9)).cast("int")


def _lacking(n: Column, other: Column, threshold: float) -> Column:
    """How many character pairs of a name with ``n`` characters a similar one with ``other`` can lack.

    A character left over breaks two pairs of its own name and one of the other.
    """
    return 2 * n + other - 3 * _matched(n + other, threshold)


def _early_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """``names`` (id, block, text) once for each of their rarest character ``pair``s, with its ``place``.

    Every name ends with an empty pair, for short ones that can be similar without a common pair.
    """
    n = F.length("text")
    padded = F.concat(F.lit("^"), "text", F.lit("$"))
    pairs = F.array_distinct(F.transform(F.sequence(F.lit(1), n + 1), lambda i: F.substring(padded, i, F.lit(2))))
    exploded = names.where(n > 0).select("id", "block", "text", F.explode(pairs).alias("pair"))
    counts = exploded.groupBy("pair").agg(F.count(F.lit(1)).alias("names"))
    ordered = exploded.join(counts, "pair").groupBy("block", "id", "text").agg(F.sort_array(F.collect_list(F.struct("names", "pair"))).alias("pairs"))
    shortest = F.ceil(F.lit(threshold / (2 - threshold)) * n - F.lit(1e-9)).cast("int")
    longest = F.floor(F.lit((2 - threshold) / threshold) * n + F.lit(1e-9)).cast("int")
    most = F.array_max(F.transform(F.sequence(shortest, longest), lambda other: _lacking(n, other, threshold)))
    early = F.slice(F.concat("pairs.pair", F.array(F.lit(""))), F.lit(1), most + 1)
    return ordered.select("id", "block", "text", n.alias("n"), F.posexplode(early).alias("place", "pair"))


def similar_pairs(names: DataFrame, threshold: float) -> DataFrame:
    """Pairs (id_a, id_b, ratio) within a block whose ratio(text_a, text_b) is at least ``threshold``.

    ``names`` has columns id, block and text; an id may be in several blocks, once in each. Pairs are ordered (id_a < id_b) and the ratio is taken
    on the texts in that order, since difflib's ratio is not symmetric.
    """
    t = float(threshold)
    early = _early_pairs(names.where("block is not null"), t)
    a, b = (early.select("block", "pair", *[F.col(c).alias(f"{c}_{side}") for c in ("id", "text", "n", "place")]) for side in "ab")
    n_a, n_b = F.col("n_a"), F.col("n_b")
    matched = _matched(n_a + n_b, t)
    left_over = n_a + n_b - 2 * matched
    met = a.join(b, ["block", "pair"]).where(
        (F.col("id_a") < F.col("id_b"))
        & (matched <= F.least(n_a, n_b))
        & (F.col("place_a") <= _lacking(n_a, n_b, t))
        & (F.col("place_b") <= _lacking(n_b, n_a, t))
        & (F.call_function("levenshtein", F.col("text_a"), F.col("text_b"), left_over) >= 0)
    )
    met = met.select("block", "id_a", "id_b", "text_a", "text_b").distinct()
    scored = met.withColumn("ratio", sequence_ratio("text_a", "text_b"))
    return scored.filter(F.col("ratio") >= F.lit(t)).select("block", "id_a", "id_b", "ratio")

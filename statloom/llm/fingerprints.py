"""SimHash fingerprints of documents and the search for near ones.

Each pair of neighbouring words is a term, weighted by its length. The 64 bits of the term's hash vote
for or against the bits of the fingerprint with that weight, so texts that share most terms differ in
few bits. Two bits are summed in one 64-bit number, which keeps the votes to 32 plain sums.

Fingerprints within a Hamming radius are found through tables of permuted blocks: with more blocks
than bits may differ, some blocks agree in full, and each table is keyed by one choice of them.

Everything here is made of DataFrame functions. Texts are shuffled once, in ranges of their ids.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.runtime import cut_lineage
from statloom.sources.tables import read_table

BITS = 64
#: Hamming radius of the search, and the blocks that fingerprints are cut into for it.
RADIUS, BLOCKS = 3, 6
#: Coarse ranges of ids with about as many documents each.
RANGES = 256

_TWO_LANES = 0x0000000100000001


def terms(text: Column) -> Column:
    """Every pair of neighbouring words in lower case; the last word stands alone."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.arrays_zip(words.alias("a"), F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))).alias("b"))


def votes(term_hash: str, weight: str) -> list[Column]:
    """The 32 sums that hold the votes for all 64 bits: bit j below, bit j + 32 above."""
    return [F.expr(f"sum((shiftrightunsigned({term_hash}, {j}) & {_TWO_LANES}L) * {weight})").alias(f"votes_{j}") for j in range(BITS // 2)]


def decided(weight: str) -> Column:
    """The fingerprint, as a number, of the votes: each bit is set if over half the weight is for it."""
    low = [f"shiftleft(cast(2 * (votes_{j} & 4294967295L) > {weight} as long), {j})" for j in range(BITS // 2)]
    high = [f"shiftleft(cast(2 * shiftrightunsigned(votes_{j}, 32) > {weight} as long), {j + 32})" for j in range(BITS // 2)]
    return F.expr(" | ".join(low + high))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def in_ranges(documents: DataFrame) -> DataFrame:
    """Add ``range``, which rises with doc_id and has a bounded number of rows for each value.

    Percentiles give coarse ranges of equal weight. Each is divided evenly, so that there are a few
    ranges for every shuffle partition. Rows without an id come first.
    """
    spark = documents.sparkSession
    steps = [i / RANGES for i in range(RANGES + 1)]
    bounds = documents.select("doc_id").agg(F.percentile_approx("doc_id", steps, 20_000)).first()[0]
    bounds = sorted(set(bounds or [0]))
    fine = -(-int(spark.conf.get("spark.sql.shuffle.partitions")) // 64)
    edges = F.expr(f"array({', '.join(f'{bound}L' for bound in bounds)})")
    at = F.greatest(F.array_position(F.sort_array(F.array_append(edges, F.col("doc_id"))), F.col("doc_id")), F.lit(1)).cast("int")
    placed = documents.withColumn("coarse", F.coalesce(F.when(F.col("doc_id") >= bounds[0], at), F.lit(0)))
    bound = lambda number: F.element_at(edges, F.least(F.greatest(number, F.lit(1)), F.lit(len(bounds))))
    low, high = bound(F.col("coarse") - 1), bound(F.col("coarse"))
    within = F.floor((F.col("doc_id") - low) * fine / F.greatest(high - low, F.lit(1)))
    within = F.least(F.greatest(F.coalesce(within, F.lit(0)), F.lit(0)), F.lit(fine - 1))
    return placed.withColumn("range", (F.col("coarse") * fine + within).cast("long")).drop("coarse")


def with_next(ranged: DataFrame, heads: DataFrame, column: str, ties: str) -> DataFrame:
    """Add ``next_<column>``: the value in the next row by doc_id, and after the last row in the first.

    ``heads`` has the first value of every range; a window then never leaves its range. The order of
    the ranges is found on their numbers alone. Rows with one id are in the order of ``ties``, and
    ``place`` numbers the rows of a range.
    """
    every = Window.orderBy("range")
    following = F.coalesce(F.lead("range").over(every), F.first("range").over(every.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    order = heads.select("range").select("range", following.alias("following"))
    after = order.join(heads.select(F.col("range").alias("following"), F.col("head").alias("after")), "following").drop("following")
    inside = Window.partitionBy("range").orderBy("doc_id", ties)
    placed = ranged.withColumn("next_inside", F.lead(column).over(inside)).withColumn("place", F.row_number().over(inside))
    return placed.join(after, "range").withColumn(f"next_{column}", F.coalesce("next_inside", "after")).drop("next_inside", "after")


def heads(ranged: DataFrame, column: str, ties: str) -> DataFrame:
    first = F.min(F.struct("doc_id", ties, F.col(column).alias("head")))
    return ranged.groupBy("range").agg(first["head"].alias("head"))


def fingerprinted(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """The fingerprint of each ``text``; rows that agree in all ``keys`` give one row."""
    exploded = texts.select(*keys, F.explode(terms(F.col(text))).alias("term"))
    weight = (F.length("term.a") + F.coalesce(F.length("term.b"), F.lit(0)) + 1).cast("long")
    hashed = exploded.select(*keys, F.xxhash64("term.a", "term.b").alias("hash"), weight.alias("weight"))
    summed = hashed.groupBy(*keys).agg(F.sum("weight").alias("weight"), *votes("hash", "weight"))
    return summed.select(*keys, decided("weight").alias("fingerprint"))


def within_radius(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """Pairs of a ``query`` and a ``fingerprint`` that differ in at most ``radius`` bits.

    Both inputs have one column ``fingerprint`` of distinct numbers. Each pair comes from the first
    table in which both have the same key, so it is found once.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in range(blocks)]
    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    masks = [signed(sum(chosen)) for chosen in combinations(parts, blocks - radius)]

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[F.col("fingerprint").bitwiseAND(F.lit(mask)) for mask in masks])
        return rows.select(F.col("fingerprint").alias(name), F.posexplode(keys).alias("table", "key"))

    left, right = tables(queries, "query"), tables(fingerprints, "fingerprint")
    apart = F.col("query").bitwiseXOR(F.col("fingerprint"))
    first = reduce(lambda rest, t: F.when(apart.bitwiseAND(F.lit(masks[t])) == 0, t).otherwise(rest), reversed(range(len(masks))), F.lit(-1))
    same = (left["table"] == right["table"]) & (left["key"] == right["key"])
    return left.join(right, same & (F.bit_count(apart) <= radius) & (first == left["table"])).select("query", "fingerprint")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy of it, and look for near documents.

    The edited copy replaces the second half of the text by the start of the next document's. Returns
    doc_id, n_chars, edited_sha256, fingerprint and edited_fingerprint as 16 hex digits, near_edited
    and near_next, the likeness to the edited copy and to the next document, and near_count: for ids
    divisible by 50, how many other documents lie within 3 bits. A null text counts as empty; rows
    that repeat an id or text have a result each.
    """
    documents = in_ranges(read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    follow = with_next(documents, cut_lineage(heads(documents, "text", "text")), "text", "text")
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (size - half)), F.substring("next_text", F.lit(1), half))
    both = follow.select("range", "place", "doc_id", "text", size.cast("long").alias("n_chars"), edited.alias("edited"))
    both = both.withColumn("edited_sha256", F.sha2("edited", 256))
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("text").alias("body")), F.struct(F.lit(1).alias("side"), F.col("edited").alias("body"))))
    keys = ["range", "place", "doc_id", "n_chars", "edited_sha256"]
    votes_of = fingerprinted(both.select(*keys, sides.alias("s")).select(*keys, "s.side", "s.body"), [*keys, "side"], "body")
    own = lambda side: F.max(F.when(F.col("side") == side, F.col("fingerprint")))
    prints = cut_lineage(votes_of.groupBy(*keys).agg(own(0).alias("own"), own(1).alias("edited")))
    prints = with_next(prints, heads(prints, "own", "place"), "own", "place")
    distinct = prints.groupBy(F.col("own").alias("fingerprint")).agg(F.count("*").alias("n"))
    asked = F.coalesce(F.col("doc_id") % 50 == 0, F.lit(False))
    pairs = within_radius(prints.where(asked).select(F.col("own").alias("fingerprint")).distinct(), distinct.select("fingerprint"))
    near = pairs.join(distinct, "fingerprint").groupBy("query").agg((F.sum("n") - 1).alias("near_count"))
    text = lambda number: F.lower(F.lpad(F.hex(number), 16, "0"))
    return prints.join(near, prints["own"] == near["query"], "left").select(
        "doc_id", "n_chars", "edited_sha256", text("own").alias("fingerprint"), text("edited").alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"), likeness(F.col("own"), F.col("next_own")).alias("near_next"),
        F.when(asked, F.col("near_count")).alias("near_count"),
    )

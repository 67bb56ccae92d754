"""Mixing sources to target weights by capped water-filling.

Every source wishes for a share of the mix in proportion to its weight, but may be repeated at most
a set number of times. Sources that reach this cap keep it, and what they leave is shared again among
the others by weight, until no source is above its cap. Each document is then taken a whole number of
times, and a seeded hash order decides which documents are taken once more, so that the words taken
of a source meet its target to a word.

Only sums by source and by hash range are shuffled. The last step is a map over the documents with
one small row for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.runtime import cut_lineage
from statloom.sources.tables import read_table

#: Weights of the sources in code-point order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a multiple of all words, and how often a source may be repeated.
BUDGET, MOST_EPOCHS = 1.5, 2.0

_BEFORE = (Window.unboundedPreceding, -1)


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def weigh_in_turn(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Give the rows of ``sources``, one per source, the ``weights`` in turn; a null source is last."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))


def water_fill(sources: DataFrame, budget: float = BUDGET, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add each source's ``target`` words to (source, source_size, weight).

    The targets add up to ``budget`` times all words, or to all caps where that is less. A source
    without words has the target 0.
    """
    cap = most_epochs * F.col("source_size")
    total, level, capped = None, 0.0, -1
    while True:
        at_cap = cap <= level * F.col("weight")
        now, words, taken, free = sources.agg(
            F.count_if(at_cap), F.sum("source_size"), F.sum(F.when(at_cap, cap)), F.sum(F.when(~at_cap, F.col("weight")))
        ).first()
        if now == capped or not free:
            break
        total = budget * (words or 0)
        capped, level = now, (total - (taken or 0.0)) / free
    return sources.withColumn("target", F.least(cap, level * F.col("weight")) if free else cap)


def repetitions(documents: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """How often to take each document so that every source's words meet its ``target``.

    ``documents`` has doc_id, source and size; ``targets`` has source, source_size and target. Returns
    one row per source: ``whole`` times for every document, once more where the document's place in
    the seeded order is below ``edge``, and the part ``share`` of a repetition at the edge itself.
    """
    placed = documents.withColumn("place", place(F.col("doc_id"), seed)).withColumn("range", F.shiftright("place", 52))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    goal = targets.withColumn("whole", whole).withColumn("rest", F.floor("target") - F.col("whole") * F.col("source_size"))
    goal = goal.select(F.col("source").alias("of"), "source_size", "target", "whole", "rest")

    def first_above(sums: DataFrame, column: str) -> DataFrame:
        """The row of each source in which the running sum passes what is left to take."""
        before = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy(column).rowsBetween(*_BEFORE)), F.lit(0))
        found = sums.withColumn("before", before).join(goal_left, F.col("source").eqNullSafe(F.col("of")))
        return found.where((F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("words")))

    goal_left = goal.select("of", F.col("rest").alias("left"))
    ranges = first_above(placed.groupBy("source", "range").agg(F.sum("size").alias("words")), "range")
    goal_left = cut_lineage(ranges.select("of", (F.col("left") - F.col("before")).alias("left"), F.col("range").alias("edge_range")))
    inside = placed.join(goal_left.drop("left"), F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("edge_range")))
    edges = first_above(inside.groupBy("source", "place").agg(F.sum("size").alias("words")), "place")
    edges = edges.select(F.col("of").alias("edge_of"), F.col("place").alias("edge"), ((F.col("left") - F.col("before")) / F.col("words")).alias("share"))
    rules = goal.join(edges, F.col("of").eqNullSafe(F.col("edge_of")), "left")
    return cut_lineage(rules.select("of", "source_size", "target", "whole", "edge", F.coalesce("share", F.lit(0.0)).alias("share")))


def place(doc_id: Column, seed: int = 17) -> Column:
    """The place of a document in the seeded order in which it is repeated."""
    return F.xxhash64(F.lit(seed), doc_id)


def _extra(at: Column) -> Column:
    edge = F.col("edge")
    return F.when(at < edge, 1.0).when(at == edge, F.col("share")).otherwise(0.0)


def _rules(sized: DataFrame) -> DataFrame:
    sources = cut_lineage(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    return repetitions(sized, water_fill(weigh_in_turn(sources)))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a mix of all documents of 1.5 times their words, with no source above two epochs.

    Returns doc_id, size in words, source_size, the source's target and the words taken, repeats
    counted. Documents without a source are a source of their own; null texts have size 0.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    sized = cut_lineage(documents)
    mixed = sized.join(_rules(sized), F.col("source").eqNullSafe(F.col("of")))
    taken = F.col("whole") * F.col("size") + F.floor(_extra(place(F.col("doc_id"))) * F.col("size") + 1e-6)
    return mixed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` in the mix, each as often as it is taken, to the nearest whole number."""
    rules = _rules(cut_lineage(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))))
    rules = rules.select(*[F.col(c).alias(c) for c in ("of", "whole", "edge", "share")])
    times = F.round(F.col("whole") + _extra(place(docs["doc_id"]))).cast("int")
    joined = docs.join(rules, docs["source"].eqNullSafe(rules["of"]))
    return joined.select(*[docs[c] for c in docs.columns], F.explode(F.array_repeat(F.lit(0), times))).drop("col")

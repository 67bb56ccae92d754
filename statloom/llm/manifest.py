"""A Merkle manifest of a dataset: one root digest for all rows, and a proof for each row.

Rows are leaves in the order of their ids, one tree for each source. Every ``FANOUT`` consecutive
nodes become one, until a source has a single subroot; the subroots become the root in the same way.
With its proof, anyone can check that a row belongs to the root without reading the other rows.

Leaves lie in blocks of consecutive rows. Blocks climb the tree by a butterfly exchange: in each
round, groups of ``FANOUT`` subtrees swap their roots, and every block of these subtrees hashes the
common parent for itself. So each block already holds the upper part of its rows' proofs when the
root is reached, and nothing has to be sent back down. Only ids and digests are shuffled, not texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.runtime import cut_lineage
from statloom.sources.tables import read_table

#: Nodes that become one, and how many levels of the tree lie within a block of leaves.
FANOUT, BLOCK_LEVELS = 16, 3
BLOCK = FANOUT**BLOCK_LEVELS

_ALL = (Window.unboundedPreceding, Window.unboundedFollowing)
_PATH = "array<struct<before:string,after:string>>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as its length in UTF-8 bytes, a colon and its text; null as ``-``."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _joined(nodes: Column) -> Column:
    return F.array_join(nodes, "")


def _siblings(nodes: Column, at: Column) -> Column:
    """What stands before and after the node ``at`` (from 0) in its run of ``nodes``."""
    start = at - at % FANOUT
    before, after = F.slice(nodes, start + 1, at % FANOUT), F.slice(nodes, at + 2, FANOUT - 1 - at % FANOUT)
    return F.struct(_joined(before).alias("before"), _joined(after).alias("after"))


def _levels(rows: int) -> int:
    """Levels of a tree above ``rows`` nodes."""
    levels = 0
    while rows > FANOUT**levels:
        levels += 1
    return levels


def _ranked(leaves: DataFrame) -> DataFrame:
    """Add ``tree``, the place of the source among all, ``rows``, its number of leaves, and ``rank``.

    The rows are sorted by range, so no task holds a whole source; ranks follow from the rows that
    each range has of a source.
    """
    order = [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("leaf")]
    placed = leaves.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id())
    placed = cut_lineage(placed.withColumn("range", F.shiftright("at", 33)))
    ranges = placed.groupBy("source", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    of_source = Window.partitionBy("source")
    ranges = ranges.select(
        F.col("source").alias("of"), F.col("range").alias("in_range"), F.sum("n").over(of_source).alias("rows"),
        (F.sum("n").over(of_source.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"),
    )
    trees = ranges.select("of", "rows").distinct().withColumn("tree", F.row_number().over(Window.orderBy(F.col("of").asc_nulls_first())) - 1)
    ranges = ranges.drop("rows").join(trees.withColumnRenamed("of", "source"), F.col("of").eqNullSafe(F.col("source"))).drop("source")
    found = placed.join(ranges, F.col("source").eqNullSafe(F.col("of")) & (F.col("range") == F.col("in_range")))
    return found.withColumn("rank", F.col("at") + F.col("shift")).drop("at", "range", "of", "in_range", "shift")


def _blocks(leaves: DataFrame) -> DataFrame:
    """One row for each block of leaves, with its nodes on every level and the root of the block."""
    row = F.struct("rank", *[c for c in leaves.columns if c not in ("rank", "tree", "rows")])
    blocks = leaves.groupBy("tree", F.floor(F.col("rank") / BLOCK).alias("block"), "rows").agg(F.sort_array(F.collect_list(row)).alias("members"))
    blocks = blocks.withColumn("level0", F.col("members.leaf"))
    for level in range(BLOCK_LEVELS):
        below = F.col(f"level{level}")
        runs = F.sequence(F.lit(1), F.size(below), F.lit(FANOUT))
        parents = F.transform(runs, lambda start: F.sha2(_joined(F.slice(below, start, FANOUT)), 256))
        blocks = blocks.withColumn(f"level{level + 1}", F.when(F.col("rows") > FANOUT**level, parents).otherwise(below))
    return blocks.withColumn("node", F.col(f"level{BLOCK_LEVELS}")[0]).drop(f"level{BLOCK_LEVELS}")


def _swapped(blocks: DataFrame, *group: str) -> DataFrame:
    """One round of the exchange: blocks of up to ``FANOUT`` subtrees learn each other's subtree root.

    A subtree is ``at`` its place in the group and has ``size`` blocks, each with the number ``member``.
    Blocks with the same number swap; where a subtree is smaller than the largest, of ``slots`` blocks,
    its blocks serve several numbers in turn. A swap so never has more than ``FANOUT`` rows.
    """
    served = blocks.withColumn("slot", F.explode(F.sequence("member", F.col("slots") - 1, F.col("size"))))
    swap = Window.partitionBy(*group, "slot").orderBy("at").rowsBetween(*_ALL)
    met = served.withColumn("met", F.collect_list("node").over(swap)).where("slot = member")
    grown = F.concat("path", F.array(_siblings(F.col("met"), F.col("at"))))
    alone = F.col("final")
    return met.withColumn("path", F.when(alone, F.col("path")).otherwise(grown)).withColumn(
        "node", F.when(alone, F.col("node")).otherwise(F.sha2(_joined(F.col("met")), 256))
    )


def _exchanged(blocks: DataFrame) -> DataFrame:
    """Add ``path``, the siblings above each block, the ``subroot`` of its source and the ``root``."""
    kept = ["tree", "block", "rows", "node", "path"]
    blocks = cut_lineage(blocks.withColumn("path", F.array().cast(_PATH)))
    most, trees = blocks.agg(F.max("rows"), F.max("tree") + 1).first()
    count = F.ceil(F.col("rows") / BLOCK)
    for level in range(_levels(most or 0) - BLOCK_LEVELS):
        width = FANOUT**level
        subtree = F.floor(F.col("block") / width)
        blocks = blocks.withColumns({
            "final": count <= width,
            "group": F.floor(subtree / FANOUT),
            "at": (subtree % FANOUT).cast("int"),
            "member": F.col("block") % width,
            "size": F.least(F.lit(width), count - subtree * width),
        }).withColumn("slots", F.when(F.col("final"), F.col("size")).otherwise(width))
        blocks = cut_lineage(_swapped(blocks, "tree", "group").select(*kept))
    blocks = blocks.withColumn("subroot", F.col("node"))
    sizes = blocks.select("tree", count.alias("blocks")).distinct()
    for level in range(_levels(trees or 0)):
        subtree = F.floor(F.col("tree") / FANOUT**level)
        shape = sizes.withColumn("subtree", subtree).withColumn("group", F.floor(subtree / FANOUT))
        inside = Window.partitionBy("subtree")
        shape = shape.withColumn("size", F.sum("blocks").over(inside)).withColumn("first", F.sum("blocks").over(inside.orderBy("tree")) - F.col("blocks"))
        shape = shape.withColumn("slots", F.max("size").over(Window.partitionBy("group")))
        joined = blocks.join(shape.drop("blocks"), "tree").withColumns({
            "final": F.lit(False), "at": (F.col("subtree") % FANOUT).cast("int"), "member": F.col("first") + F.col("block"),
        })
        blocks = cut_lineage(_swapped(joined, "group").select(*kept, "subroot"))
    return blocks.select("tree", "block", "path", "subroot", F.col("node").alias("root"))


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` with doc_id, source and leaf, a digest in lowercase hex.

    Returns the rows with ``subroot``, ``root`` and ``path``: for each level up to the root, the joined
    digests ``before`` and ``after`` the row's own node. Other columns are kept. A missing source is
    one of its own and comes first, as do missing ids in it; rows that share an id are in the order of
    their digests. An empty table gives no rows.
    """
    blocks = cut_lineage(_blocks(_ranked(leaves)))
    above = _exchanged(blocks.select("tree", "block", "rows", "node"))

    def lower_path(i: Column) -> Column:
        steps = []
        for level in range(BLOCK_LEVELS):
            at = F.floor(i / FANOUT**level).cast("int")
            steps.append(F.when(F.col("rows") > FANOUT**level, _siblings(F.col(f"level{level}"), at)))
        return F.filter(F.array(*steps), lambda step: step.isNotNull())

    paths = F.transform("members", lambda row, i: F.struct(row.alias("row"), lower_path(i).alias("lower")))
    rows = blocks.select("tree", "block", paths.alias("paths")).join(above, ["tree", "block"]).select("path", "subroot", "root", F.explode("paths").alias("found"))
    return rows.select("found.row.*", F.concat("found.lower", F.col("path").cast(_PATH)).alias("path"), "subroot", "root").drop("rank")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a row's digest and its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def manifest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of all documents, tried on altered rows: doc_id, leaf, subroot, root and proof digest.

    In about a fifth of the rows, chosen by a checksum of the id, the text is put in lower case (A to Z)
    before the root is folded again. ``verified`` tells whether ``folded_root`` is still the root.
    """
    docs = read_table(spark, data_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, row_digest(*map(F.col, fields), lowered))
    leaves = docs.select("doc_id", "source", row_digest(*map(F.col, fields), F.col("text")).alias("leaf"), altered.alias("altered"))
    siblings = _joined(F.transform("path", lambda step: F.concat(step["before"], step["after"])))
    found = prove(leaves).withColumn("folded_root", fold(F.coalesce("altered", "leaf"), F.col("path")))
    return found.select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )

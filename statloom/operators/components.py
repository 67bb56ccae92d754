"""Connected components of a record-key graph by iterative minimum-label propagation.

Records that share a key belong together, transitively. Each round moves the smallest label of a
component one hop along the record-key edges with two grouped minimum aggregations, which combine on
the map side, so a key shared by a large part of the records costs no more than any other key. The
labels are checkpointed every round and the loop stops when no record's label changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.runtime import cut_lineage


def min_label_components(
    edges: DataFrame, labels: DataFrame, labels_are_nodes: bool = False
) -> DataFrame:
    """Propagate the minimum ``label`` of (node, label) across (node, key) edges.

    Nodes without edges keep their own label. Returns (node, label) where label is the smallest
    initial label in the node's component. When every label is itself a node id, each round also
    jumps to the label's own label, which shortens long chains to a logarithmic number of rounds.
    """
    edges = cut_lineage(edges.select("node", "key").distinct())
    current = cut_lineage(labels.select("node", "label"))
    while True:
        key_min = edges.join(current, "node").groupBy("key").agg(F.min("label").alias("kl"))
        node_min = edges.join(key_min, "key").groupBy("node").agg(F.min("kl").alias("nl"))
        updated = (
            current.join(node_min, "node", "left")
            .select("node", F.least("label", F.coalesce("nl", "label")).alias("label"), (F.col("nl") < F.col("label")).alias("changed"))
        )
        if labels_are_nodes:
            hop = updated.select(F.col("node").alias("label"), F.col("label").alias("ll"))
            updated = updated.join(hop, "label", "left").select(
                "node",
                F.least("label", F.coalesce("ll", "label")).alias("label"),
                (F.col("changed") | F.coalesce(F.col("ll") < F.col("label"), F.lit(False))).alias("changed"),
            )
        updated = cut_lineage(updated)
        if updated.filter(F.col("changed")).isEmpty():
            return updated.select("node", "label")
        current = updated.select("node", "label")

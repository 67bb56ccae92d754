"""Multi-parent hierarchies: containment edges and their transitive closure.

The closure is computed breadth first (semi-naive evaluation): each round joins only the newly found
(place, ancestor) pairs to the edges and removes pairs already known with an anti join, so the work
per round is proportional to the frontier, and the first round that reaches a pair gives its shortest
depth. Each round's frontier and the running closure are checkpointed to the shared checkpoint
folder, which bounds the plan size and lets a lost executor recompute only the last round.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.runtime import cut_lineage


def containment_edges(places: DataFrame) -> DataFrame:
    """Distinct (child, parent) edges from the comma-joined ``contained_in`` column; no self edges."""
    return (
        places.select(
            F.col("place_id").alias("child"),
            F.explode(F.split(F.col("contained_in"), ",")).alias("parent"),
        )
        .withColumn("parent", F.trim("parent"))
        .filter((F.col("parent") != "") & (F.col("parent") != F.col("child")) & F.col("child").isNotNull())
        .distinct()
    )


def transitive_closure(edges: DataFrame) -> DataFrame:
    """All (place, ancestor, depth) pairs reachable by one or more edges; depth is the shortest path.

    Cycles end because pairs already found are never extended again; a place is never its own
    ancestor. The edges and each round's frontier are checkpointed once; the closure is the union
    of the checkpointed frontiers, so its plan is one scan per round and is never rewritten.
    """
    e = cut_lineage(edges.select(F.col("child").alias("mid"), F.col("parent").alias("ancestor")))
    frontier = e.select(F.col("mid").alias("place"), "ancestor", F.lit(1).alias("depth"))
    closure = frontier
    for depth in count(2):
        step = (
            frontier.select("place", F.col("ancestor").alias("mid"))
            .join(e, "mid")
            .select("place", "ancestor")
            .filter(F.col("place") != F.col("ancestor"))
            .distinct()
            .join(closure.select("place", "ancestor"), ["place", "ancestor"], "left_anti")
            .withColumn("depth", F.lit(depth))
        )
        frontier = cut_lineage(step)
        if frontier.isEmpty():
            return closure
        closure = closure.unionByName(frontier)

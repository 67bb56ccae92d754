"""Exact search for the vectors with the greatest inner products, with block-at-a-time pruning.

Vectors are kept in blocks, each with the greatest and least value of every component. Summed over a
query's components, these bound the score that any vector of the block can reach. A query visits the
blocks from the highest bound down, scores a whole block at once, and stops as soon as the next bound
is below its k-th best score, so nothing that it skips could have counted.

Vectors with the same nearest pivot share a block, which keeps the bounds close. The work is a grid
of block groups and query groups of bounded size; only the k best of each cell are shuffled on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.runtime import cut_lineage, ship_by_value
from statloom.sources.tables import read_table

#: Vectors in a block, blocks in a group, and queries in a group.
BLOCK, GROUP, QUERIES = 256, 128, 2048
PIVOTS = 64


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vector) with floor(``scale`` * x) for each component x.

    Rows without an id or vector, or with a null or non-finite component, are left out.
    """
    wide = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(wide, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    kept = vectors.where("vec_id is not null and embedding is not null").where(finite)
    return kept.select("vec_id", F.transform(wide, lambda x: F.floor(x * scale).cast("long")).alias("vector"))


def _matrix(rows: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, : len(row)] = row
    return out


def search_blocks(
    ids: np.ndarray, rows: np.ndarray, vectors: np.ndarray, queries: np.ndarray, own: np.ndarray, k: int, block: int = BLOCK
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best of ``vectors`` for each query, best first.

    ``rows`` numbers the vectors; the query's ``own`` number is left out. Ties go to the smaller id,
    and places that stay empty have the score -inf. Consecutive vectors form the blocks.
    """
    limit = int(np.abs(vectors).max(initial=0)) * int(np.abs(queries).max(initial=0)) * max(vectors.shape[1], 1)
    kind = np.float64 if limit < 1 << 53 else np.longdouble
    vectors, queries = vectors.astype(kind), queries.astype(kind)
    starts = np.arange(0, len(vectors), block)
    above, below = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ above.T + np.minimum(queries, 0) @ below.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf, kind)
    best_ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        following = order[active, turn]
        open_ = bounds[active, following] >= best[active, -1]
        active, following = active[open_], following[open_]
        if not len(active):
            break
        for number in np.unique(following):
            asking = active[following == number]
            part = slice(starts[number], starts[number] + block)
            by_id = np.argsort(ids[part], kind="stable")
            part_ids, part_rows = ids[part][by_id], rows[part][by_id]
            scores = queries[asking] @ vectors[part][by_id].T
            scores[own[asking][:, None] == part_rows] = -np.inf
            top = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            all_scores = np.hstack([best[asking], np.take_along_axis(scores, top, 1)])
            all_ids = np.hstack([best_ids[asking], part_ids[top]])
            first = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[asking] = np.take_along_axis(all_scores, first, 1)
            best_ids[asking] = np.take_along_axis(all_ids, first, 1)
    return best_ids, best


def nearest(vectors: DataFrame, asking: Column, k: int = 5) -> DataFrame:
    """The ``k`` other rows with the greatest inner product for each row for which ``asking`` holds.

    ``vectors`` has vec_id and vector, an array of whole numbers; missing components count as 0. Rows
    may repeat an id: each is a query and a candidate of its own, and a query leaves out only its own
    row. Returns query_id, rank from 1, vec_id and score.
    """
    vectors = cut_lineage(vectors.withColumn("row", F.monotonically_increasing_id()))
    queries = vectors.where(asking)
    total, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked = queries.count()
    width = max(width or 0, queries.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    groups, query_groups = max(1, -(-total // (BLOCK * GROUP))), max(1, -(-asked // QUERIES))
    sample = vectors.orderBy(F.xxhash64("row"), "row").limit(PIVOTS).toPandas()
    pivots = _matrix(sample["vector"], width).astype(np.float64)
    pivots /= np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1)

    def searched(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}).astype("int64")
        matrix, ids, rows = _matrix(left["vector"], width), left["vec_id"].to_numpy(), left["row"].to_numpy()
        order = np.lexsort((ids, (matrix @ pivots.T).argmax(axis=1)))
        own = right["query"].to_numpy()
        found, scores = search_blocks(ids[order], rows[order], matrix[order], _matrix(right["query_vector"], width), own, k)
        real = np.isfinite(scores)
        asked_by = np.repeat(np.arange(len(own)), k)[real.ravel()]
        return pd.DataFrame({"query": own[asked_by], "query_id": right["query_id"].to_numpy()[asked_by], "vec_id": found[real], "score": scores[real].astype(np.int64)})

    spread = lambda name, n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = vectors.select("row", "vec_id", "vector", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int").alias("part"), spread("asking", query_groups))
    # Columns of their own: Spark drops those that both sides share when a later step needs few of the results.
    asked_for = [F.col(c).alias(name) for c, name in (("row", "query"), ("vec_id", "query_id"), ("vector", "query_vector"))]
    right = queries.select(*asked_for, F.pmod(F.xxhash64("row"), F.lit(query_groups)).cast("int").alias("asking"), spread("part", groups))
    cells = left.groupBy("part", "asking").cogroup(right.groupBy("part", "asking"))
    found = cells.applyInPandas(searched, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, among all other embeddings, of every embedding whose id is divisible by 50.

    Embeddings that are null or hold a null or non-finite component take no part. Ties go to the
    smaller id. Rows that repeat an id are searched and found each.
    """
    return nearest(quantised(read_table(spark, data_dir, "embeddings")), F.col("vec_id") % 50 == 0)


ship_by_value(__name__)

"""Near-duplicate documents by weighted MinHash over word shingles.

A document is the set of its five-word shingles, each weighted by its count and its inverse document
frequency over the whole corpus. Improved consistent weighted sampling draws the same shingle from
two documents as often as their weighted Jaccard similarity says. The samples are grouped in bands;
documents that agree in a whole band are compared on their full shingle sets, and those that are
similar enough are linked. A class is what links connect. Passages that many documents quote weigh
little and so seldom bring two documents together.

Exact copies are collapsed before. In each band group every document is first compared with one
centre, the document that shares most bands with others, as an original does with its edited copies.
Further centres follow, and each is compared with all members that are not yet known to be in its
class, until every two members of a group have been compared or are in one class. What still has no
class after the first centre is mostly copies with many edits. Their edits are rare shingles, so two of
them either share some of these, and are found by them, or differ too much to be compared at all. A group
of many copies so costs few comparisons for each member, not one for each pair.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.llm.grams import word_hashes
from statloom.llm.texts import small_batches
from statloom.operators.components import min_label_components
from statloom.runtime import cut_lineage, ship_by_value, work_dir
from statloom.sources.tables import read_table

WORDS, SIMILARITY = 5, 0.8
#: Samples in a band, and bands. Documents that are 0.8 similar agree in a band with a chance of 0.41, and
#: so meet with one of 99.8 %; those that are 0.2 similar, with one of 2 %.
ROWS, BANDS = 4, 12
#: How many times more centres a band group has in each further round, and how many of the rounds
#: take the centres that share most bands. Later rounds take members of a group's smaller classes.
GROWTH, HUB_ROUNDS = 8, 2
#: Characters of texts whose shingles a task keeps for further comparisons.
HELD = 8 << 20
#: Document frequencies are counted in 2 ** BITS buckets of shingles.
BITS = 20
#: Tasks that add up the count tables of all others.
TABLE_SUMS = 16
#: In how many of the texts still to be compared a rare shingle may be.
RARE = 8
#: Steps by which classes grow together between two rounds; the last round connects them fully.
HOPS = 2

_HALF = np.uint64(32)


def shingles(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of ``text`` and their counts; a shorter text is one shingle."""
    words = word_hashes(text)
    size = min(WORDS, len(words))
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) + words[i : i + len(hashes)]
    hashes = (hashes ^ (hashes >> _HALF)) * np.uint64(0x94D049BB133111EB)
    return np.unique(hashes ^ (hashes >> np.uint64(31)), return_counts=True)


def _added(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sum of all packed count tables in ``batches``, as one table."""
    total = None
    for batch in batches:
        for packed in batch["table"]:
            counts = np.frombuffer(zlib.decompress(packed), np.int64)
            total = counts.copy() if total is None else np.add(total, counts, out=total)
    if total is not None:
        yield pd.DataFrame({"table": [zlib.compress(total.tobytes(), 1)]})


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """The IDF of each shingle bucket over every text of ``documents``.

    Each task counts into one table of fixed size and the tables are added up in two steps. Rare shingles
    share buckets when the corpus is large; the usual load of a bucket is taken off for this reason.
    The square root damps the frequencies, so that the shared text of a large group of edited copies
    still outweighs the edits of each.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, rows = np.zeros(1 << BITS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                found, _ = shingles(text or "")
                np.add.at(table, (found >> np.uint64(64 - BITS)).astype(np.int64), 1)
            rows += len(batch)
        yield pd.DataFrame({"table": [zlib.compress(np.append(table, rows).tobytes(), 1)]})

    tables = documents.select("text").mapInPandas(counted, "table binary")
    some = tables.repartition(TABLE_SUMS).mapInPandas(_added, "table binary")
    packed = some.repartition(1).mapInPandas(_added, "table binary").first()
    if not packed:
        return np.ones(1 << BITS, np.float32)
    *_, rows = counts = np.frombuffer(zlib.decompress(packed["table"]), np.int64)
    frequency = np.maximum(counts[:-1] - np.median(counts[:-1]), 1)
    return np.sqrt(1 + np.log(np.maximum(rows, 1) / np.minimum(frequency, max(rows, 1)))).astype(np.float32)


def _gamma_quantiles(n: int) -> np.ndarray:
    """``n`` equally likely values of the Gamma(2, 1) distribution."""
    x = np.concatenate([np.linspace(0, 0.1, 200_000, endpoint=False), np.linspace(0.1, 40, 300_000)])
    return np.interp((np.arange(n) + 0.5) / n, -np.expm1(-x) - x * np.exp(-x), x)


class WeightedSampler:
    """Improved consistent weighted sampling: ``ROWS * BANDS`` samples of a weighted set."""

    def __init__(self) -> None:
        draws = np.random.default_rng(2010).integers(1, 1 << 63, (2, ROWS * BANDS), dtype=np.uint64)
        self.factor, self.shift = draws[0] | np.uint64(1), draws[1]
        self.r = _gamma_quantiles(1 << 12).astype(np.float32)
        self.log_c = np.log(_gamma_quantiles(1 << 16)).astype(np.float32)

    def bands(self, found: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One hash for each band; equal hashes mean that all samples of the band agree."""
        least = np.full(ROWS * BANDS, np.inf, np.float32)
        drawn = np.zeros(ROWS * BANDS, np.uint64)
        columns = np.arange(ROWS * BANDS)
        log_weights = np.log(weights)
        for start in range(0, len(found), 1024):
            part = found[start : start + 1024]
            h = part[:, None] * self.factor
            h += self.shift
            h ^= h >> _HALF
            low, high = h.view(np.uint32).reshape(*h.shape, 2).transpose(2, 0, 1)
            r = self.r.take(low & np.uint32(0xFFF), mode="clip")
            beta = (low >> np.uint32(12)).astype(np.float32)
            beta *= np.float32(1 / (1 << 20))
            step = log_weights[start : start + 1024, None] / r
            step += beta
            np.floor(step, out=step)
            beta -= step
            beta -= 1
            beta *= r
            beta += self.log_c.take(high & np.uint32(0xFFFF), mode="clip")
            best = beta.argmin(axis=0)
            lower = beta[best, columns] < least
            least = np.where(lower, beta[best, columns], least)
            chosen = part[best] + step[best, columns].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            drawn = np.where(lower, chosen, drawn)
        out = np.zeros(BANDS, np.uint64)
        for row in drawn.reshape(BANDS, ROWS).T:
            out = (out ^ (out >> np.uint64(31))) * np.uint64(0x94D049BB133111EB) + row
        return out.view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], idf: np.ndarray) -> float:
    """The greater of the weighted and the plain Jaccard similarity of two (shingles, counts).

    In a large group of copies the shared text is common and so weighs little against each copy's own
    edits; the plain similarity keeps such copies together.
    """
    both, at_a, at_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    weigh = lambda s: idf[(s >> np.uint64(64 - BITS)).astype(np.intp)]
    shared = (np.minimum(a[1][at_a], b[1][at_b]) * weigh(both)).sum()
    every = (a[1] * weigh(a[0])).sum() + (b[1] * weigh(b[0])).sum() - shared
    plain = len(both) / max(len(a[0]) + len(b[0]) - len(both), 1)
    return max(plain, float(shared / every) if every else 0.0)


def _banded(texts: DataFrame, idf: np.ndarray) -> DataFrame:
    def sampled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampler = WeightedSampler()
        for batch in batches:
            bands, sizes, totals = [], [], []
            for text in batch["text"]:
                found, counts = shingles(text or "")
                sizes.append(len(found))
                if not len(found):
                    bands.append(None)
                    totals.append(0.0)
                    continue
                rarity = idf[(found >> np.uint64(64 - BITS)).astype(np.intp)]
                weights = (counts * rarity).astype(np.float32)
                totals.append(float(weights.sum(dtype=np.float64)))
                bands.append(sampler.bands(found, weights))
            yield batch[["doc_id", "text_key"]].assign(bands=bands, size=sizes, weight=totals)

    columns = "doc_id long, text_key string, bands array<long>, size long, weight double"
    return texts.select("doc_id", "text_key", "text").mapInPandas(sampled, columns)


def _similar(pairs: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The (label, centre_label) of those ``pairs`` of node and centre whose texts are similar enough."""

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, characters = {}, 0
        for batch in batches:
            keep = []
            for pair in zip(batch["text"], batch["centre_text"]):
                if characters > HELD:
                    held, characters = {}, 0
                for text in pair:
                    if text not in held:
                        held[text] = shingles(text)
                        characters += len(text)
                keep.append(similarity(held[pair[0]], held[pair[1]], idf) >= SIMILARITY)
            yield batch.loc[keep, ["label", "centre_label"]]

    sides = pairs.join(texts, "node").join(texts.select(F.col("node").alias("centre"), F.col("text").alias("centre_text")), "centre")
    return sides.select("label", "centre_label", "text", "centre_text").mapInPandas(compared, "label long, centre_label long")


def _shared(members: DataFrame) -> DataFrame:
    """The ``members`` of band groups with more than one node, and in how many others' bands each is."""
    groups = members.groupBy("band", "hash").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(groups, ["band", "hash"])
    met = shared.groupBy("node").agg(F.sum("n").alias("met"))
    return shared.drop("n").join(met, "node")


def _alike(total: str, rare: str, common: Column | int = 0) -> Column:
    """Whether a member and a centre can be similar enough by ``total``, its size or weight.

    They share ``common`` of their rare shingles, and at most all others of the one that has fewer.
    """
    shared = F.least(F.col(total) - F.col(rare), F.col(f"centre_{total}") - F.col(f"centre_{rare}")) + common
    return shared >= (SIMILARITY - 1e-4) * (F.col(total) + F.col(f"centre_{total}") - shared)


def _ranked(members: DataFrame, hubs: bool) -> DataFrame:
    """``members`` of the band groups that hold several classes, with their turn as centre as ``nth``.

    Every two classes of a group have a member outside its largest class, so the members of smaller
    classes are enough to compare all. ``hubs`` starts with those that share most bands instead.
    """
    group = Window.partitionBy("band", "hash")
    members = members.withColumns({"low": F.min("label").over(group), "high": F.max("label").over(group)}).where("low < high").drop("low", "high")
    first = [F.desc("met"), F.col("node")]
    if not hubs:
        members = members.withColumn("peers", F.count("*").over(Window.partitionBy("band", "hash", "label")))
        first = [F.col("peers"), F.col("label"), *first]
    return members.withColumn("nth", F.row_number().over(group.orderBy(*first))).drop("peers")


def _rare_shingles(nodes: DataFrame, texts: DataFrame, idf: np.ndarray) -> DataFrame:
    """The (node, shingle, weight) of shingles that at most ``RARE`` of the ``nodes`` have."""

    def taken_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for node, text in zip(batch["node"], batch["text"]):
                found, counts = shingles(text)
                weights = counts * idf[(found >> np.uint64(64 - BITS)).astype(np.intp)]
                yield pd.DataFrame({"node": node, "shingle": found.view(np.int64), "weight": weights.astype(np.float64)})

    rows = texts.join(nodes.select("node").distinct(), "node", "left_semi").mapInPandas(taken_apart, "node long, shingle long, weight double")
    rows = cut_lineage(rows)
    few = rows.groupBy("shingle").agg(F.count("*").alias("holders")).where(F.col("holders") <= RARE)
    return cut_lineage(rows.join(few, "shingle"))


def _sharing(nodes: DataFrame, rare: DataFrame) -> DataFrame:
    """Each pair of ``nodes`` in different classes that shares rare shingles and may be similar.

    A shingle has few holders, so the pairs grow with the shingles.
    """
    shared = rare.where("holders > 1").select("shingle", "node", "weight")
    pairs = shared.join(shared.select("shingle", F.col("node").alias("centre"), F.col("weight").alias("other")), "shingle").where("node < centre")
    pairs = pairs.groupBy("node", "centre").agg(F.count("*").alias("common"), F.sum(F.least("weight", "other")).alias("common_weight"))
    centres = nodes.select([F.col(c).alias("centre" if c == "node" else f"centre_{c}") for c in nodes.columns])
    met = pairs.join(nodes, "node").join(centres, "centre").where("label != centre_label")
    met = met.where(_alike("size", "rare_size", F.col("common")) | _alike("weight", "rare_weight", F.col("common_weight")))
    return met.select("node", "centre", "label", "centre_label")


def _unmet(members: DataFrame, width: int) -> DataFrame:
    """Each pair of a centre, one of the first ``width`` of a group, and a member in another class that may be similar."""
    told = ["node", "label", "size", "weight", "rare_size", "rare_weight", "nth"]
    sides = members.where(F.col("nth") <= width).select("band", "hash", *[F.col(c).alias(f"centre_{c}") for c in told])
    pairs = members.join(sides, ["band", "hash"]).where((F.col("label") != F.col("centre_label")) & (F.col("nth") > F.col("centre_nth")))
    pairs = pairs.where(_alike("size", "rare_size") | _alike("weight", "rare_weight"))
    return pairs.groupBy(F.least("node", "centre_node").alias("node"), F.greatest("node", "centre_node").alias("centre")).agg(
        F.min(F.when(F.col("node") < F.col("centre_node"), F.col("label")).otherwise(F.col("centre_label"))).alias("label"),
        F.min(F.when(F.col("node") < F.col("centre_node"), F.col("centre_label")).otherwise(F.col("label"))).alias("centre_label"),
    )


def _grown(label: DataFrame, links: DataFrame) -> DataFrame:
    """``label`` (node, label) after classes took the least label within ``HOPS`` of their ``links`` (label, centre_label)."""
    edges = links.union(links.select("centre_label", "label")).union(links.select("label", "label")).distinct().toDF("from", "to")
    least = edges.groupBy("from").agg(F.min("to").alias("least"))
    for _ in range(HOPS - 1):
        least = edges.join(least.withColumnRenamed("from", "to"), "to").groupBy("from").agg(F.min("least").alias("least"))
    return cut_lineage(label.join(least.withColumnRenamed("from", "label"), "label", "left").select("node", F.coalesce("least", "label").alias("label")))


def _connected(label: DataFrame, links: list[DataFrame]) -> DataFrame:
    """``label`` (node, label) with one label for all nodes that ``links`` or an equal label connect."""
    pairs = reduce(DataFrame.union, [found.select("label", "centre_label") for found in links])
    key = F.concat_ws(" ", "label", "centre_label").alias("key")
    edges = pairs.select(F.col("label").alias("node"), key).union(pairs.select(F.col("centre_label").alias("node"), key))
    start = label.select("node", "label").union(pairs.select("label", "label")).union(pairs.select("centre_label", "centre_label"))
    return min_label_components(edges, start.groupBy("node").agg(F.min("label").alias("label")), labels_are_nodes=True)


def _stored(texts: DataFrame) -> DataFrame:
    """``texts`` written as compressed Parquet in the shared folder, and read from there."""
    folder = work_dir(texts.sparkSession, "near-duplicates")
    texts.write.parquet(folder)
    return texts.sparkSession.read.schema(texts.schema).parquet(folder)


def _text_key(doc_id: Column, text: Column) -> Column:
    """A digest that equal texts share; each document without text has its own."""
    return F.coalesce(F.when(F.length(text) > 0, F.md5(text)).otherwise(F.concat(F.lit("row "), doc_id.cast("string"))), F.lit("none"))


def classes(documents: DataFrame) -> DataFrame:
    """The near-duplicate class of every row of ``documents`` with doc_id and text.

    Returns doc_id, text_key, a digest of the text, class_id, the smallest id in the class, and
    ``is_first``, true for the one text of the class that stands for it. Texts without words, and null,
    are in no class with other texts. A class in which no row has an id has a null class_id. Different
    texts that share an id are told apart.
    """
    with small_batches(documents.sparkSession):
        return _classes(documents)


def _classes(documents: DataFrame) -> DataFrame:
    texts = documents.select("doc_id", _text_key(F.col("doc_id"), F.col("text")).alias("text_key"), "text")
    idf = inverse_frequencies(texts)
    rows = cut_lineage(_banded(texts, idf))
    first = [F.any_value(c).alias(c) for c in ("bands", "size", "weight")]
    nodes = rows.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), *first)
    nodes = cut_lineage(nodes.withColumn("node", F.monotonically_increasing_id()))
    left = cut_lineage(_shared(nodes.where("bands is not null").select("node", "size", "weight", F.posexplode("bands").alias("band", "hash"))))
    left = left.withColumns({"rare_size": F.lit(0).cast("long"), "rare_weight": F.lit(0.0)})
    compared = left.select("node").distinct().join(nodes, "node").select("node", "text_key", F.col("first_id").alias("doc_id"))
    same_row = (texts["text_key"] == compared["text_key"]) & texts["doc_id"].eqNullSafe(compared["doc_id"])
    compared = _stored(texts.join(compared, same_row).select("node", "text").dropDuplicates(["node"]))
    label = nodes.select("node", F.col("node").alias("label"))
    links, turn = [], 0
    while True:
        members = cut_lineage(_ranked(left.join(label, "node"), turn < HUB_ROUNDS))
        if members.isEmpty():
            break
        if turn == 1:
            rare = _rare_shingles(members, compared, idf)
            counts = rare.groupBy("node").agg(F.count("*").alias("rare_size"), F.sum("weight").alias("rare_weight"))
            members = members.drop("rare_size", "rare_weight").join(counts, "node", "left").fillna(0, ["rare_size", "rare_weight"])
            nodes_left = members.select("node", "label", "size", "weight", "rare_size", "rare_weight").distinct()
            links.append(cut_lineage(_similar(_sharing(nodes_left, rare), compared, idf)))
        width = GROWTH**turn
        links.append(cut_lineage(_similar(_unmet(members, width), compared, idf)))
        label = _grown(label, links[-1])
        left = members.where(F.col("nth") > width).drop("label", "nth")
        turn += 1
    if links:
        label = _connected(label, links)
    by_text = nodes.select("text_key", "node", "first_id").join(label, "node")
    whole = by_text.groupBy("label").agg(F.min(F.struct(F.col("first_id").isNull(), "first_id", "text_key")).alias("first"))
    by_text = by_text.join(whole, "label").select("text_key", F.col("first.first_id").alias("class_id"), (F.col("text_key") == F.col("first.text_key")).alias("is_first"))
    return rows.select("doc_id", "text_key").join(by_text, "text_key")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document: doc_id, class_id and whether it is the one kept."""
    found = classes(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "class_id", F.coalesce(F.col("is_first") & (F.col("doc_id") == F.col("class_id")), F.lit(False)).alias("kept"))


def keep_one_each(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each near-duplicate class; rows without an id stay."""
    kept = classes(docs).where("is_first and doc_id = class_id").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    keyed = docs.withColumn("_text_key", _text_key(docs["doc_id"], docs["text"]))
    ones = keyed.join(kept, (F.col("doc_id") == F.col("kept_id")) & (F.col("_text_key") == F.col("kept_key")), "left_semi")
    return ones.dropDuplicates(["doc_id", "_text_key"]).drop("_text_key").unionByName(docs.where(docs["doc_id"].isNull()))


for _module in (__name__, "statloom.llm.grams", "statloom.llm.texts"):
    ship_by_value(_module)

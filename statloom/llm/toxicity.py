"""Toxicity scores from positive-unlabelled learning.

Confirmed toxic documents are the positives; all other text counts as unlabelled, since some of it is
toxic too. A linear classifier over word-start features minimises the non-negative risk

    prior * L(positives, 1) + max(0, L(unlabelled, 0) - prior * L(positives, 0))

with the logistic loss L, where ``prior`` is the share of toxic text in the corpus. The classifier is
fitted by numpy in one task on a bounded sample of labelled and unlabelled rows; scoring then runs
over the whole corpus, one text at a time, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.grams import word_start_buckets
from statloom.runtime import ship_by_value
from statloom.sources.tables import read_table

#: Documents in the bounded training sample: confirmed toxic ones, and any others.
POSITIVES, UNLABELLED = 3000, 9000
SIZES, BITS = (5,), 18


@dataclass(frozen=True)
class ToxicityModel:
    """``weights`` of the feature buckets and the ``bias`` of a linear classifier."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability that ``text`` is toxic; null counts as empty."""
        logit = self.bias + float(self.weights[word_start_buckets(text or "", SIZES, BITS)].sum())
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def telling_features(positives: list[np.ndarray], unlabelled: list[np.ndarray], size: int, least: float = 5.0) -> np.ndarray:
    """Which features are three times as common in the positives as in the rest, by ``least`` standard errors.

    Without this choice the many rare words of either sample outweigh the few that mark toxic text.
    """
    a = np.bincount(np.concatenate(positives), minlength=size) / len(positives)
    b = np.bincount(np.concatenate(unlabelled), minlength=size) / len(unlabelled)
    pooled = (a * len(positives) + b * len(unlabelled)) / (len(positives) + len(unlabelled))
    error = np.sqrt(pooled * (1 - pooled) * (1 / len(positives) + 1 / len(unlabelled)))
    return (a > 3 * b) & (a - b > least * error)


def train_non_negative(
    positives: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4
) -> ToxicityModel:
    """Fit the classifier on the feature buckets of both samples by gradient steps on the risk.

    When the estimated risk of clean text falls below zero, the step goes up that term instead of
    down, which keeps a flexible model from learning the positives by heart.
    """
    rows = positives + unlabelled
    size = 1 << BITS
    if not positives or not unlabelled:
        return ToxicityModel(np.zeros(size, np.float32), -30.0)
    telling = telling_features(positives, unlabelled, size)
    rows = [row[telling[row]] for row in rows]
    used, flat = np.unique(np.concatenate(rows), return_inverse=True)
    owner = np.repeat(np.arange(len(rows)), [len(row) for row in rows])
    is_positive = np.arange(len(rows)) < len(positives)
    w, bias = np.zeros(len(used)), np.log(prior / (1 - prior))
    first, second = np.zeros(len(used) + 1), np.zeros(len(used) + 1)
    for step in range(1, steps + 1):
        logit = bias + np.bincount(owner, weights=w[flat], minlength=len(rows))
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        as_clean = np.logaddexp(0, logit)
        clean_risk = as_clean[~is_positive].mean() - prior * as_clean[is_positive].mean()
        clean = np.where(is_positive, -prior * p / len(positives), p / len(unlabelled))
        toxic = np.where(is_positive, prior * (p - 1) / len(positives), 0.0)
        pull = toxic + clean if clean_risk >= 0 else -clean
        gradient = np.append(np.bincount(flat, weights=pull[owner], minlength=len(used)) + decay * w, pull.sum())
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        move = rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        w, bias = w - move[:-1], bias - move[-1]
    weights = np.zeros(size, np.float32)
    weights[used] = w
    return ToxicityModel(weights, float(bias))


def training_sample(documents: DataFrame, labels: DataFrame, positives: int = POSITIVES, unlabelled: int = UNLABELLED) -> DataFrame:
    """(text, positive) of at most ``positives`` toxic and ``unlabelled`` documents of any kind.

    The unlabelled side stands for the whole corpus, toxic documents included, as the corrected risk
    expects; a toxic document can be on both sides. The choice ranks ids by a seeded hash over narrow
    columns, so only the chosen rows are read whole.
    """
    ids = documents.select("doc_id").where("doc_id is not null").distinct()
    toxic = ids.join(labels.where("toxic = 1").select("doc_id"), "doc_id", "left_semi")
    first = lambda rows, n, positive: rows.orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id").limit(n).withColumn("positive", F.lit(positive))
    chosen = first(toxic, positives, True).union(first(ids, unlabelled, False))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return sample.groupBy("doc_id", "positive").agg(F.min("text").alias("text"))  # a repeated id counts once


def fit(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the ``toxic`` = 1 rows of ``labels`` and the texts of ``documents``.

    The share of toxic rows among all labelled ones is taken as the corpus prior. Without any toxic
    row every text scores close to 0.
    """
    shares = labels.where("toxic is not null").agg(F.avg((F.col("toxic") == 1).cast("double"))).first()[0]
    prior = min(max(shares or 0.0, 1e-4), 0.5)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = [word_start_buckets(text or "", SIZES, BITS).astype(np.uint32).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "positive": batch["positive"], "buckets": buckets})

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sides: dict[bool, list[np.ndarray]] = {True: [], False: []}
        for batch in batches:
            for buckets, positive in zip(batch["buckets"], batch["positive"]):
                sides[bool(positive)].append(np.frombuffer(buckets, np.uint32))
        model = train_non_negative(sides[True], sides[False], prior)
        yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    sample = training_sample(documents, labels).mapInPandas(features, f"doc_id {kind}, positive boolean, buckets binary")
    sample = sample.repartition(1).sortWithinPartitions("doc_id", "positive")
    fitted = sample.mapInPandas(train, "weights binary, bias double").first()
    return ToxicityModel(np.frombuffer(fitted["weights"], np.float32), fitted["bias"])


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """The probability, 0 to 1, that each whole ``text`` is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([model.score(t) for t in batch], dtype="float64")

    return scored(text)


def _held_out(doc_id: Column) -> Column:
    """One id in five, whose labels are kept for measuring the scores."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, learning from the labels of four ids in five.

    Returns doc_id, held_out, score and predicted, 1 where the score is at least 0.5. Null and empty
    texts get the score of a text without words; repeated rows are scored each.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "toxic")
    model = fit(documents.where(~_held_out(F.col("doc_id"))), labels.where(~_held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_civil(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that do not score as toxic, learning from ``labels``."""
    return docs.where(toxicity(fit(docs, labels), F.col("text")) < 0.5)


for _module in (__name__, "statloom.llm.grams", "statloom.llm.texts"):
    ship_by_value(_module)

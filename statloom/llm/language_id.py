"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams weighted by damped term frequency and inverse document
frequency, scaled to unit length. The weights are learnt online with the follow-the-regularised-leader
rule: an L1 penalty keeps most of them at zero and an L2 penalty keeps the rest small. A temperature,
fitted on sample rows that the weights have not seen, turns the scores into honest probabilities.

Fitting takes one task and a bounded number of rows for each language; prediction runs over every
whole text without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.llm.grams import character_counts, has_letter
from statloom.runtime import ship_by_value
from statloom.sources.tables import read_table

#: Rows of each language in the bounded training sample.
PER_LANGUAGE = 1000
SIZES, BITS = (1, 2, 3), 15
UNDETERMINED = "und"


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """Weights of each n-gram bucket for each language, with the IDF factors and the temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def features(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        found, counts = character_counts(text, SIZES, BITS)
        values = (1 + np.log(counts)) * self.idf[found]
        return found, (values / max(np.linalg.norm(values), 1e-9)).astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ('und', 0) for a text without a letter."""
        if not self.languages or not has_letter(text):
            return UNDETERMINED, 0.0
        found, values = self.features(text)
        chances = _softmax(values @ self.weights[found] / self.temperature)
        best = int(chances.argmax())
        return self.languages[best], float(chances[best])


def train_ftrl(
    texts: list[str], languages: list[str], alpha: float = 1.0, beta: float = 1.0, l1: float = 0.02, l2: float = 0.05, passes: int = 2
) -> LanguageModel:
    """Fit a model on texts that each have a letter; every fifth one only sets the temperature."""
    names = sorted(set(languages))
    size = 1 << BITS
    rows, seen_in = [], np.zeros(size)
    for text in texts:
        found, counts = character_counts(text, SIZES, BITS)
        seen_in[found] += 1
        rows.append((found.astype(np.int32), (1 + np.log(counts)).astype(np.float32)))
    idf = (np.log((1 + len(texts)) / (1 + seen_in)) + 1).astype(np.float32)
    model = LanguageModel(names, idf, np.zeros((size, len(names)), np.float32), 1.0)
    if not names:
        return model
    for found, values in rows:
        values *= idf[found]
        values /= np.linalg.norm(values)
    truth = np.array([names.index(x) for x in languages])
    z, n = np.zeros((size, len(names))), np.zeros((size, len(names)))

    def weights(at: np.ndarray | slice) -> np.ndarray:
        scale = (beta + np.sqrt(n[at])) / alpha + l2
        return np.where(np.abs(z[at]) <= l1, 0.0, -(z[at] - np.sign(z[at]) * l1) / scale)

    held = np.arange(len(rows)) % 5 == 4
    for _ in range(passes):
        for i in np.flatnonzero(~held):
            found, values = rows[i]
            w = weights(found)
            miss = _softmax(values @ w)
            miss[truth[i]] -= 1
            gradient = np.outer(values, miss)
            grown = n[found] + gradient**2
            z[found] += gradient - (np.sqrt(grown) - np.sqrt(n[found])) / alpha * w
            n[found] = grown
    final = weights(slice(None)).astype(np.float32)
    temperature = 1.0
    if held.any():
        logits = np.array([rows[i][1] @ final[rows[i][0]] for i in np.flatnonzero(held)])
        options = np.geomspace(0.05, 5, 60)
        losses = [-np.log(_softmax(logits / t)[np.arange(len(logits)), truth[held]] + 1e-12).mean() for t in options]
        temperature = float(options[int(np.argmin(losses))])
    return LanguageModel(names, idf, final, temperature)


def fit(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Learn from the ``text`` and ``lang`` of ``labelled``, which also has the key ``doc_id``.

    Rows without a language or text are left out. Of each language at most ``per_language`` rows are
    used, chosen by a seeded hash of the key over narrow columns.
    """
    ranked = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id", F.lit("sample")), "doc_id")
    keys = labelled.where("lang is not null and doc_id is not null").select("doc_id", "lang")
    chosen = keys.withColumn("nth", F.row_number().over(ranked)).where(F.col("nth") <= per_language).select("doc_id").distinct()

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat(list(batches), ignore_index=True)
        sample = sample[[has_letter(t) for t in sample["text"]]]
        model = train_ftrl(list(sample["text"]), list(sample["lang"]))
        yield pd.DataFrame(
            {"languages": [model.languages], "idf": [model.idf.tobytes()], "weights": [model.weights.tobytes()], "temperature": [model.temperature]}
        )

    sample = labelled.where("lang is not null").select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
    sample = sample.groupBy("doc_id", "lang").agg(F.min("text").alias("text"))  # a repeated id counts once
    sample = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "lang")
    fitted = sample.mapInPandas(train, "languages array<string>, idf binary, weights binary, temperature double").first()
    if fitted is None:
        return train_ftrl([], [])
    names = list(fitted["languages"])
    weights = np.frombuffer(fitted["weights"], np.float32).reshape(-1, len(names)) if names else np.zeros((1 << BITS, 0), np.float32)
    return LanguageModel(names, np.frombuffer(fitted["idf"], np.float32), weights, fitted["temperature"])


def language(model: LanguageModel, text: Column) -> Column:
    """A struct of the predicted ``lang`` and its probability ``score`` for each whole ``text``."""

    @F.pandas_udf("lang string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([model.predict(t) for t in batch], columns=["lang", "score"])

    return predicted(text)


def _held_out(doc_id: Column) -> Column:
    """One id in four, kept out of training for measuring the predictions."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, learning from three ids in four.

    Returns doc_id, held_out, lang_pred and score. A null text, or one without a letter, gives 'und'
    with the score 0; repeated rows are predicted each.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = fit(documents.where(~_held_out(F.col("doc_id"))))
    found = documents.select("doc_id", _held_out(F.col("doc_id")).alias("held_out"), language(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def keep_identified(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose language is recognised with a probability of at least ``least``."""
    return docs.where(language(fit(docs), F.col("text"))["score"] >= least)


for _module in (__name__, "statloom.llm.grams", "statloom.llm.texts"):
    ship_by_value(_module)

"""Token counts of whole texts by a map-side lookup in two tiers.

Words repeat far more often than texts, so each distinct word between spaces is encoded once and its
number of tokens looked up afterwards. The first tier is a compact table of the corpus's frequent
words, found by a mergeable sketch of fixed size and sent to every task. The second tier is a cache
that each task fills with the words that the table lacks. No word is ever shuffled, and the counts
equal those of encoding every text whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.texts import groups, segments
from statloom.runtime import ship_by_value
from statloom.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
#: Words in the table that all tasks share, the longest of them in bytes, and items of the sketch.
FREQUENT, LONGEST, TRACKED = 16_384, 32, 32_768
#: Words that one task keeps besides.
CACHED = 400_000

#: A single space is part of the word behind it; further spaces before a word belong to the same word.
_WORD_BREAK = re.compile(r"(?<=[^ ]) ")


class TokenLengths:
    """Numbers of tokens by word for one sentencepiece model, which must not merge across words."""

    def __init__(self, model: bytes, frequent: dict[str, int] | None = None) -> None:
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        self.by_word = not any("▁" in piece.lstrip("▁") for piece in pieces)
        self.frequent = dict(frequent or {})
        self.frequent[""] = len(self.processor.encode("a ")) - len(self.processor.encode("a"))
        self.known = dict(self.frequent)

    def _words(self, text: str) -> list[str]:
        words = text.split(" ")
        return _WORD_BREAK.split(text) if "" in words else words

    def _count(self, texts: list[str]) -> list[int]:
        split = [self._words(text) for text in texts]
        missing = list(set().union(*split) - self.known.keys())
        if len(self.known) + len(missing) > CACHED:
            self.known = dict(self.frequent)
            missing = list(set().union(*split) - self.known.keys())
        self.known.update(zip(missing, map(len, self.processor.encode(missing, num_threads=1))))
        return [sum(map(self.known.__getitem__, words)) if text else 0 for text, words in zip(texts, split)]

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text, without begin or end tokens."""
        if not self.by_word or any("▁" in text for text in texts):
            return [len(self.processor.encode(text)) for text in texts]
        if len(texts) == 1:
            return [sum(self._count([part])[0] for part in segments(texts[0]))]
        return self._count(texts)


def frequent_words(texts: DataFrame, text: str = "text") -> list[str]:
    """About the ``FREQUENT`` commonest words between spaces over all rows.

    Every task keeps a sketch of bounded size. The sketches are merged in two steps, so that no
    single task merges those of the whole cluster.
    """
    words = texts.select(F.explode(F.split(text, " ")).alias("word")).where(F.octet_length("word").between(1, LONGEST))
    parts = words.groupBy((F.spark_partition_id() % 64).alias("part")).agg(F.expr(f"approx_top_k_accumulate(word, {TRACKED})").alias("sketch"))
    top = parts.groupBy(F.lit(0).alias("all")).agg(F.expr("approx_top_k_combine(sketch)").alias("sketch")).select(F.expr(f"approx_top_k_estimate(sketch, {FREQUENT})").alias("top"))
    found = top.first()  # grouped, since sketches of empty partitions cannot be merged
    return [item["item"] for item in found["top"]] if found else []


def token_count(model: bytes, frequent: list[str], text: Column) -> Column:
    """The number of tokens of each whole ``text`` under a sentencepiece model; null counts as empty."""
    lookup = TokenLengths(model)
    table = dict(zip(frequent, map(len, lookup.processor.encode(frequent, num_threads=1))))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lengths = TokenLengths(model, table)
        for batch in batches:
            yield pd.Series([n for run in groups(batch) for n in lengths.count(run)], dtype="int64")

    return counted(text)


def count_tokens(spark: SparkSession, data_dir: str, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Count the UTF-8 bytes and the tokens of every document.

    The model is the file at ``model_path``, or else ``MODEL`` in the folder that TOKENIZER_DIR names.
    Returns doc_id, n_bytes, n_tokens and over_limit, whether there are more than ``limit`` tokens.
    Null and empty texts have 0 of both; repeated rows are counted each.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        model = file.read()
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counts = documents.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        token_count(model, frequent_words(documents), F.col("text")).alias("n_tokens"),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


for _module in (__name__, "statloom.llm.texts"):
    ship_by_value(_module)

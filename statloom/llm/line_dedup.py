"""Removal of lines that many documents repeat, such as menus, notices and signatures.

Every line long enough to count gives a short record: a hash of its key, its document and its
position. The records are partitioned by ranges of hash and document and sorted, the document that
keeps its lines first. One pass over each range then streams through the runs of equal hashes: it
remembers the first document and passes on what later ones repeat. A line that is in a great share of
all documents spans several ranges; the two ends of each range report their counts, and these few
rows settle such lines.

The result is a compressed bitmap for each document that loses lines, not text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from statloom.runtime import cut_lineage, ship_by_value
from statloom.sources.tables import read_table

#: Code points of a key that counts, and in how many documents it must be to be a repeat.
LEAST_LENGTH, LEAST_DOCUMENTS = 20, 3
SPACE = " \t\n\v\f\r"

_NO_ID = -(1 << 63)
_DROPPED, _OPEN, _COUNT = 0, 1, 2
_RECORD = ["high", "low", "document", "text_key", "line"]


def line_key(line: str) -> str:
    """What two lines have in common that count as the same: no outer white space, A to Z as a to z."""
    return line.strip(SPACE).encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def _identified(documents: DataFrame) -> DataFrame:
    """``documents`` with ``document``, an id that is never null, and ``text_key``, which tells rows of one id apart."""
    text = F.coalesce("text", F.lit(""))
    return documents.withColumns({"document": F.coalesce("doc_id", F.lit(_NO_ID)), "text_key": F.xxhash64(text)})


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The record of each line of ``document``, ``text_key`` and ``text`` that is long enough."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part, rows, lines, digests = batch.slice(start, 256), [], [], []
            for row, text in enumerate(part.column("text")):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    key = line.strip(SPACE)
                    if len(key) >= LEAST_LENGTH:
                        rows.append(row)
                        lines.append(number)
                        digests.append(blake2b(key.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest())
            high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
            owner = pa.array(rows, pa.int64())
            columns = [high, low, part.column("document").take(owner), part.column("text_key").take(owner), pa.array(lines, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], _RECORD)


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any of ``columns``; the first does."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def _packed(kind: int, rows: np.ndarray, documents: int = 0) -> pa.RecordBatch:
    extra = [np.full(rows.shape[1], value, np.int64) for value in (kind, documents)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (*rows, *extra)], [*_RECORD, "kind", "documents"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stream one sorted range of records and pass on the repeats.

    Lines to drop have the kind ``_DROPPED``. The first run of the range may have begun in an earlier
    range, and the last may go on in the next: lines that this leaves unsettled have the kind ``_OPEN``,
    and both runs give a ``_COUNT`` row with their documents and the greatest of these. Rows are held
    only until a run has enough documents.
    """
    held = np.zeros((5, 0), np.int64)
    opening = run = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.hstack([held, np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])])
        high, low, document = rows[:3]
        new_key = _starts(high, low)
        starts = np.flatnonzero(new_key)
        counts = np.add.reduceat(_starts(high, low, document).astype(np.int64), starts)
        first = document[starts]
        if run and run["key"] == (high[0], low[0]):
            counts[0] += run["documents"] - (document[0] == run["last"])
            first[0] = run["first"]
        group = np.cumsum(new_key) - 1
        opens = opening is None or opening["key"] == (high[0], low[0])
        if opens:
            opening = {"key": (high[0], low[0]), "documents": counts[0], "first": first[0]}
            yield _packed(_OPEN, rows[:, group == 0])
        repeated = (counts[group] >= LEAST_DOCUMENTS) & (document != first[group]) & ~(opens & (group == 0))
        yield _packed(_DROPPED, rows[:, repeated])
        run = {"key": (high[-1], low[-1]), "documents": counts[-1], "first": first[-1], "last": document[-1]}
        settled = counts[-1] >= LEAST_DOCUMENTS or run["key"] == opening["key"]
        held = rows[:, :0] if settled else rows[:, group == group[-1]]
        if not settled:
            run = run | {"documents": 0, "last": None}
    if opening is None:
        return
    yield _packed(_OPEN, held)
    ends = [opening]
    if run["key"] != opening["key"]:
        ends.append(run if not held.shape[1] else run | {"documents": int(_starts(held[2]).sum())})
    for end in ends:
        yield _packed(_COUNT, np.array([[*end["key"], end["first"], 0, 0]], np.int64).T, int(end["documents"]))


@F.pandas_udf(BinaryType())
def _bitmap(dropped: pd.Series) -> pd.Series:
    def packed(lines: np.ndarray) -> bytes:
        keep = np.ones(-(-(int(max(lines)) + 1) // 8) * 8, np.uint8)
        keep[np.asarray(lines, np.int64)] = 0
        return zlib.compress(np.packbits(keep, bitorder="little").tobytes())

    return dropped.map(packed)


@F.pandas_udf(StringType())
def _kept(text: pd.Series, keep: pd.Series) -> pd.Series:
    def joined(text: str | None, keep: bytes | None) -> str | None:
        if text is None or keep is None:
            return text
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")
        return "\n".join(line for number, line in enumerate(text.split("\n")) if number >= len(bits) or bits[number])

    return pd.Series([joined(*pair) for pair in zip(text, keep)], dtype=object)


def keep_bitmaps(documents: DataFrame) -> DataFrame:
    """Which lines stay in each document that repeats lines of others.

    A line counts if its key has ``LEAST_LENGTH`` code points. If ``LEAST_DOCUMENTS`` documents or more
    have it, only the one with the greatest doc_id keeps it, in all its places. Returns document,
    text_key, n_dropped and ``keep``: compressed bits from the first line on, least bit first, 1 for a
    line that stays. Lines after the last bit stay too, and documents without a row keep everything.
    Rows that share an id, or have none, count as one document.
    """
    rows = _identified(documents.select("doc_id", "text")).select("document", "text_key", "text")
    records = rows.mapInArrow(_records, ", ".join(f"{c} long" for c in _RECORD))
    placed = records.repartitionByRange("high", "low", F.desc("document"))
    placed = placed.sortWithinPartitions("high", "low", F.desc("document"))
    found = cut_lineage(placed.mapInArrow(_repeats, ", ".join(f"{c} long" for c in (*_RECORD, "kind", "documents"))))
    ends = found.where(F.col("kind") == _COUNT).groupBy("high", "low").agg(F.sum("documents").alias("n"), F.max("document").alias("first"))
    # At most two rows for each range of records, whatever the size of the input.
    spanning = F.broadcast(ends.where(F.col("n") >= LEAST_DOCUMENTS).drop("n"))
    settled = found.where(F.col("kind") == _OPEN).join(spanning, ["high", "low"]).where("document != first")
    place = ["document", "text_key", "line"]
    dropped = found.where(F.col("kind") == _DROPPED).select(*place).union(settled.select(*place))
    lines = dropped.groupBy("document", "text_key").agg(F.collect_set("line").alias("lines"))
    return lines.select("document", "text_key", F.size("lines").cast("long").alias("n_dropped"), _bitmap("lines").alias("keep"))


def without_repeats(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``documents`` with the lines that stay as ``text``, and ``n_dropped``; null texts stay null."""
    marked = _identified(documents).join(bitmaps.select("document", "text_key", F.col("n_dropped").alias("dropped"), F.col("keep").alias("bits")), ["document", "text_key"], "left")
    # Texts that stay whole are not handed to Python.
    changed = _kept(F.when(F.col("bits").isNotNull(), F.col("text")), "bits")
    columns = [F.col(c) for c in documents.columns if c not in ("text", "n_dropped")]
    text = F.when(F.col("bits").isNull(), F.col("text")).otherwise(changed)
    return marked.select(*columns, text.alias("text"), F.coalesce("dropped", F.lit(0)).cast("long").alias("n_dropped"))


def _line_count(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long")


def dedupe_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from all documents: doc_id, n_lines before, n_dropped and a digest of the rest.

    A null or empty text is one empty line. A document that loses all its lines has an empty rest.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rest = without_repeats(docs.withColumn("n_lines", _line_count(F.col("text"))), keep_bitmaps(docs))
    return rest.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


ship_by_value(__name__)

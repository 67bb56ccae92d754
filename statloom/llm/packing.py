"""Best-fit packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut; every other one stays whole. Each partition packs its own
pieces best-fit, longest first. Sequences that come out nearly full are final. The others are merged
tree-wise: fewer and fewer partitions take the underfull sequences as items and pack them again. The
tree stops at one partition, or earlier when more merging no longer saves sequences, so no task ever
holds more than a bounded number of items.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.llm.texts import segments, small_batches
from statloom.runtime import cut_lineage, ship_by_value
from statloom.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"
CAPACITY = 2048
#: Sequences with at most this share of free places are final.
SLACK = 0.005
#: Partitions merged into one in each round, and the most pieces that one partition should hold.
FAN_IN, PIECES = 16, 1_000_000
#: How byte-level tokenizers split a text into words before they merge.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
PACKED_SCHEMA = PIECE_SCHEMA + ", sequence_id long, offset long, filled long"


class ByteTokens:
    """Token ids of texts under a byte-level BPE tokenizer, as little-endian 32-bit bytes.

    The definition is that of the tokenizers library. Where its merges come in the order of their
    ids, which is what tiktoken expects, tiktoken gives the same ids several times faster; any other
    definition is run by its own library.
    """

    def __init__(self, definition: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        parsed = json.loads(definition)
        self.special = {token["content"]: token["id"] for token in parsed["added_tokens"]}
        self.fast = self.tokenizer = None
        vocabulary = {token: number for token, number in parsed["model"]["vocab"].items() if token not in self.special}
        merged = ["".join(merge.split(" ") if isinstance(merge, str) else merge) for merge in parsed["model"]["merges"]]
        in_order = [vocabulary.get(token) for token in merged] == list(range(256, 256 + len(merged)))
        if in_order and not parsed["normalizer"] and parsed["pre_tokenizer"] == _BYTE_LEVEL:
            spelled = {char: byte for byte, char in zip(_printable_bytes(), map(chr, _printable_points()))}
            ranks = {bytes(spelled[char] for char in token): number for token, number in vocabulary.items()}
            self.fast = Encoding("packing", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=self.special)
        else:
            self.tokenizer = Tokenizer.from_str(definition)

    def ids(self, text: str) -> bytes:
        if not self.fast:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        parts = [text] if any(special in text for special in self.special) else segments(text)
        encoded = [part if i == 0 else f" {part}" for i, part in enumerate(parts)]
        return b"".join(self.fast.encode_to_numpy(part, allowed_special="all").tobytes() for part in encoded)


def _printable_bytes() -> list[int]:
    """All bytes, those that byte-level tokenizers spell as themselves first."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return plain + [byte for byte in range(256) if byte not in plain]


def _printable_points() -> list[int]:
    """The code points that spell the bytes of ``_printable_bytes``."""
    plain = _printable_bytes()[:188]
    return plain + list(range(0x100, 0x100 + 256 - len(plain)))


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first may be shorter than ``capacity``."""
    first = length % capacity or capacity
    return [(0, first)] + [(start, capacity) for start in range(first, length, capacity)]


def _tokenising(tokenizer: str, capacity: int, end_id: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """A function from batches of (doc_id, text) to their pieces."""

    def tokenised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = ByteTokens(tokenizer)
        end = array("I", [end_id]).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("object"), batch["text"]):
                ids = tokens.ids(text or "") + end
                for piece, (start, length) in enumerate(cut(len(ids) // 4, capacity)):
                    rows.append((doc_id, piece, start, length, zlib.crc32(ids[4 * start : 4 * (start + length)])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"]).astype({"doc_id": "Int64"})

    return tokenised


def pieces(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """The pieces of every (doc_id, text), tokenised whole and closed by ``end_id``; null is empty."""
    return documents.select("doc_id", "text").mapInPandas(_tokenising(tokenizer, capacity, end_id), PIECE_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item, longest item first, each into the fullest bin that still takes it."""
    bins = np.empty(len(lengths), dtype=np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has room r
    used = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, used = capacity, used, used + 1
        bins[item] = chosen
        if room > length:
            with_room[room - length].append(chosen)
            rooms |= 1 << (room - length)
    return bins


def _pack(rows: pd.DataFrame, capacity: int, first_id: int) -> pd.DataFrame:
    """Pack the sequences of ``rows`` again as items; offsets follow the order of the rows."""
    _, item = np.unique(rows["sequence_id"].to_numpy(), return_inverse=True)
    lengths = rows["length"].to_numpy()
    bins = best_fit(np.bincount(item, weights=lengths).astype(np.int64), capacity)[item]
    order = np.argsort(bins, kind="stable")
    bins, lengths = bins[order], lengths[order]
    ends = np.cumsum(lengths)
    opens = np.searchsorted(bins, bins)
    offset = ends - lengths - (ends - lengths)[opens]
    return rows.iloc[order].assign(sequence_id=bins + first_id, offset=offset, filled=np.bincount(bins, weights=lengths).astype(np.int64)[bins])


def _pack_partitions(rows: DataFrame, capacity: int, level: int, prepare: Callable = iter) -> DataFrame:
    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [batch for batch in prepare(batches) if len(batch)]
        if held:
            first_id = (level << 56) + (TaskContext.get().partitionId() << 32)
            rows = pd.concat(held, ignore_index=True)
            if level == 0:
                rows["sequence_id"] = np.arange(len(rows))
            rows["doc_id"] = rows["doc_id"].astype("Int64")
            yield _pack(rows, capacity, first_id)

    return rows.mapInPandas(packed, PACKED_SCHEMA)


def pack(items: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack rows of ``PIECE_SCHEMA`` into sequences of at most ``capacity`` tokens.

    Adds sequence_id, the offset in the sequence, gapless from 0, and how far the sequence is filled.
    An empty table gives an empty result.
    """
    return _merged(_pack_partitions(items, capacity, 0), capacity)


def pack_texts(documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """``pack`` of the ``pieces`` of ``documents``; one Python worker a task does both."""
    tokenised = _tokenising(tokenizer, capacity, end_id)
    return _merged(_pack_partitions(documents.select("doc_id", "text"), capacity, 0, tokenised), capacity)


def _merged(packed: DataFrame, capacity: int) -> DataFrame:
    """Sequences packed by partition, with the underfull ones packed again over ever fewer partitions."""
    with small_batches(packed.sparkSession):
        packed = cut_lineage(packed)
    partitions = max(1, packed.rdd.getNumPartitions())
    nearly_full = F.col("filled") >= int(capacity * (1 - SLACK))
    final, level, before = [], 0, None
    while True:
        sequences, rows = packed.where(~nearly_full).agg(F.count_if(F.col("offset") == 0), F.count("*")).first()
        if partitions == 1 or not rows or (before and sequences > 0.99 * before):
            return reduce(DataFrame.union, [*final, packed])
        final.append(packed.where(nearly_full))
        level, before = level + 1, sequences
        partitions = max(-(-partitions // FAN_IN), -(-rows // PIECES))
        packed = cut_lineage(_pack_partitions(packed.where(~nearly_full).repartition(partitions, "sequence_id"), capacity, level))


def _tokenizer(path: str | None) -> str:
    """The definition at ``path``, or else of ``TOKENIZER`` in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokenise every document and pack all of them into sequences of at most 2048 tokens.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset and
    filled. A null or empty text is a piece with only the end token; repeated rows are packed each.
    """
    return pack_texts(read_table(spark, data_dir, "documents"), _tokenizer(tokenizer_path))


def pack_rows(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the documents of ``docs`` into sequences, as ``pack_documents`` does for a whole table."""
    return pack_texts(docs, _tokenizer(tokenizer_path))


for _module in (__name__, "statloom.llm.texts"):
    ship_by_value(_module)

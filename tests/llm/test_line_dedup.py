"""Removal of repeated lines against a plain loop over all lines, on texts made up here."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from statloom.llm import line_dedup

DOCUMENTS = "doc_id long, text string, n_dropped string, keep string"


def expected(rows: list[tuple]) -> list[tuple]:
    owners = {}
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            owners.setdefault(line_dedup.line_key(line), set()).add(-1 if doc_id is None else doc_id)
    found = []
    for doc_id, text, *_ in rows:
        lines, kept = (text or "").split("\n"), []
        for line in lines:
            key = line_dedup.line_key(line)
            if len(key) < 20 or len(owners[key]) < 3 or max(owners[key]) == (-1 if doc_id is None else doc_id):
                kept.append(line)
        found.append((doc_id, len(lines), len(lines) - len(kept), sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(found, key=str)


def made_up_documents() -> list[tuple]:
    """Documents of common, rare and hot lines, with repeats inside a document and odd rows."""
    pick = random.Random(11)
    common = [f"Common Line number {i} of the corpus" for i in range(60)]
    rows = []
    for doc_id in range(400):
        lines = pick.choices(common, k=pick.randrange(6)) + [f"only in document {doc_id} and nowhere"] + ["short"] * pick.randrange(3)
        if doc_id % 3:
            lines += ["  THE HOT LINE that a great share has\t"] * pick.randrange(1, 4)
        pick.shuffle(lines)
        rows.append((doc_id, "\n".join(lines), "clash", None))
    for doc_id in (2001, 2002):
        rows.append((doc_id, "found in two documents only\n" * 2, None, None))
    rows += [(None, common[0], None, None), (500, None, None, None), (501, "", None, None), (502, "\n\n", None, None)]
    rows += [(503, common[1], None, None)] * 2 + [(503, common[2] + "\n" + common[1].upper(), None, None)]
    rows += [(504 + i, "ÄÖÜ äöü ÄÖÜ äöü ÄÖÜ" + "é" * i, None, None) for i in range(5)]
    return rows + [(600 + i, "Ärger mit der Zeile  im Text\r\n" + "x y" * 50_000, None, None) for i in range(4)]


@pytest.mark.parametrize("batch", ["7", "10000"])
def test_lines_are_dropped_as_by_a_plain_loop(spark, tmp_path, batch):
    """Small batches cut runs of equal lines at many places."""
    rows = made_up_documents()
    spark.createDataFrame(rows, DOCUMENTS).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, batch)
    try:
        got = [tuple(row) for row in line_dedup.dedupe_lines(spark, str(tmp_path)).collect()]
    finally:
        spark.conf.set(setting, before)
    assert sorted(got, key=str) == expected(rows)
    assert any(row[2] for row in got)


def test_a_line_that_spans_ranges_keeps_one_document(spark):
    """One line in nearly all records, so that it fills several ranges."""
    line = "a line that every document has"
    documents = spark.createDataFrame([(i, line, None, None) for i in range(5000)], DOCUMENTS).repartition(6)
    rest = line_dedup.without_repeats(documents, line_dedup.keep_bitmaps(documents))
    assert rest.columns == ["doc_id", "keep", "text", "n_dropped"]
    assert [row["doc_id"] for row in rest.where("text != ''").collect()] == [4999]


def test_no_documents_have_no_repeats(spark):
    assert line_dedup.keep_bitmaps(spark.createDataFrame([], DOCUMENTS)).count() == 0

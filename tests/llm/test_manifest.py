"""The Merkle manifest against a tree built by a plain loop, on rows made up here."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest

from statloom.llm import manifest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, path string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(row: tuple, text: str | None) -> str:
    doc_id, _, lang, source, n_chars, _ = row
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return digest("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and, for each, the joined siblings before and after it on every level."""
    paths, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            run = nodes[at - at % 16 : at - at % 16 + 16]
            paths[i].append(("".join(run[: at % 16]), "".join(run[at % 16 + 1 :])))
        nodes = [digest("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
        above = [at // 16 for at in above]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    trees = {}
    for row in rows:
        trees.setdefault(row[3], []).append((row[0] is not None, row[0] or 0, row_digest(row, row[1]), row))
    names = sorted(trees, key=lambda name: (name is not None, (name or "").encode()))
    lower = {name: climb([leaf for _, _, leaf, _ in sorted(trees[name], key=lambda t: t[:3])]) for name in names}
    root, upper = climb([lower[name][0] for name in names])
    found = []
    for place, name in enumerate(names):
        for (_, _, leaf, row), below in zip(sorted(trees[name], key=lambda t: t[:3]), lower[name][1]):
            path, text = below + upper[place], row[1]
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and text:
                text = "".join(c.lower() if c.isascii() else c for c in text)
            folded = row_digest(row, text)
            for before, after in path:
                folded = digest(before + folded + after)
            found.append((row[0], leaf, lower[name][0], root, digest("".join(b + a for b, a in path)), folded, folded == root))
    return found


def check(spark, folder, rows):
    spark.createDataFrame(rows, DOCUMENTS).repartition(5).write.parquet(str(folder / "documents.parquet"))
    got = [tuple(row) for row in manifest.manifest_documents(spark, str(folder)).collect()]
    assert sorted(got, key=str) == sorted(expected(rows), key=str)
    return got


@pytest.mark.parametrize("block_levels", [1, 3])
def test_manifest_equals_a_plain_tree(spark, tmp_path, monkeypatch, block_levels):
    """Small blocks let the exchange run over several rounds, with groups of unequal size."""
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", manifest.FANOUT**block_levels)
    rows = [(i, f"Text {i} Ärger", "en", "hot", i, "x") for i in range(4400 if block_levels == 1 else 300)]
    for number in range(35):
        rows += [(10_000 + 400 * number + i, "Some TEXT" if i else None, None, f"s{number}", None, None) for i in range(1 + 7 * number)]
    rows += [(5, "lower", "en", None, 1, "x"), (None, "No id", "en", None, 1, "x"), (7, "", "de", "", 0, "x"), (7, "", "de", "", 0, "x"), (7, "Long " * 50_000, "de", "é", 0, "x")]
    got = check(spark, tmp_path, rows)
    assert {row[6] for row in got} == {True, False}


def test_a_single_row_is_its_own_root(spark, tmp_path):
    (row,) = check(spark, tmp_path, [(1, "One", None, None, 3, None)])
    assert row[1] == row[2] == row[3] and row[4] == digest("")


def test_no_rows_have_no_manifest(spark, tmp_path):
    spark.createDataFrame([], DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    assert manifest.manifest_documents(spark, str(tmp_path)).collect() == []

"""Corpus operators on small rows made up here, against brute force, round trips or known answers."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from array import array

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from statloom.llm import fingerprints, html_text, language_id, licences, mixing, near_duplicates, packing, token_counts, toxicity, vector_search
from statloom.sources.tables import read_table

DOCUMENTS = "doc_id long, text string, lang string, source string, fingerprint string"


def made_up_words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdefghij", k=6)) for _ in range(n)]


def documents(spark, texts: list[str | None]):
    """Rows with an extra column whose name clashes with a result."""
    return spark.createDataFrame([(i, text, None, None, "x") for i, text in enumerate(texts)], DOCUMENTS)


@pytest.fixture
def data_dir(spark, tmp_path):
    def write(rows, name="documents"):
        rows.write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def test_near_duplicates_are_those_of_all_pairs(spark):
    """Words made up for the test: edits in place, new text at the end and cuts, around the limit."""
    pick, texts = random.Random(6), []
    for group in range(60):
        base = made_up_words(100 + group, 300)
        for _ in range(4):
            edited = list(base)
            for at in pick.sample(range(300), pick.randrange(4)):
                edited[at] = f"edit{pick.random()}"
            texts.append(" ".join(edited[pick.choice([0, 0, 15]) :] + made_up_words(pick.randrange(10**6), pick.choice([0, 10, 40, 60]))))
    rows = documents(spark, texts)
    idf = near_duplicates.inverse_frequencies(rows)
    sets, parent = [near_duplicates.shingles(text) for text in texts], list(range(len(texts)))
    linked = [(a, b) for a in range(len(texts)) for b in range(a) if near_duplicates.similarity(sets[a], sets[b], idf) >= near_duplicates.SIMILARITY]
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates.classes(rows).collect()}
    assert len(linked) > 100 and sum(found[a] == found[b] for a, b in linked) >= 0.98 * len(linked)
    for a, b in linked:
        low, high = sorted((parent[a], parent[b]))
        parent = [low if p == high else p for p in parent]
    assert all(parent[a] == parent[b] for a, b in found.items())


def test_texts_with_one_id_and_repeated_rows(spark):
    """Unrelated texts that share an id stay apart, and of equal rows one is kept."""
    one, other = " ".join(made_up_words(7, 50)), " ".join(made_up_words(8, 50))
    rows = spark.createDataFrame([(1, one, None, None, "x"), (1, other, None, None, "x"), (1, other, None, None, "x"), (2, one, None, None, "x"), (None, one, None, None, "x")], DOCUMENTS)
    assert sorted((row["doc_id"] or 0, row["text"]) for row in near_duplicates.keep_one_each(rows).collect()) == sorted([(0, one), (1, one), (1, other)])


def test_near_duplicates(spark):
    base, other = made_up_words(1, 400), made_up_words(2, 400)
    edited = base[:200] + ["changed"] + base[201:]
    texts = [" ".join(base), " ".join(other), " ".join(edited), " ".join(base), None, "", "...", "one two", "one two", " ".join(base[:200] + other[:200])]
    found = {row["doc_id"]: row["class_id"] for row in near_duplicates.classes(documents(spark, texts)).collect()}
    assert found == {0: 0, 1: 1, 2: 0, 3: 0, 4: 4, 5: 5, 6: 6, 7: 7, 8: 7, 9: 9}
    kept = near_duplicates.keep_one_each(documents(spark, texts))
    assert sorted(row["doc_id"] for row in kept.collect()) == [0, 1, 4, 5, 6, 7, 9]
    assert near_duplicates.classes(documents(spark, texts).limit(0)).count() == 0


def test_edited_copies_stay_with_their_original(spark):
    """Words made up for the test: each copy is like the original, but hardly like another copy."""
    base, pick, texts = made_up_words(3, 400), random.Random(4), []
    for copy in range(100):
        edited = list(base)
        for at in pick.sample(range(0, 400, 5), 5):
            edited[at] = f"edit{copy}"
        texts.append(" ".join(edited))
    texts.append(" ".join(base))
    assert {row["class_id"] for row in near_duplicates.classes(documents(spark, texts)).collect()} == {0}


def test_shingle_frequencies_are_summed_over_all_partitions(spark):
    texts = documents(spark, [f"one two three four five w{i}" for i in range(40)])
    by_parts = [near_duplicates.inverse_frequencies(texts.repartition(n)) for n in (1, 40)]
    assert (by_parts[0] == by_parts[1]).all() and by_parts[0].min() == 1 < by_parts[0].max()
    assert (near_duplicates.inverse_frequencies(texts.limit(0)) == 1).all()


def test_samples_agree_as_often_as_the_weighted_similarity():
    pick, sampler, agreed, expected = np.random.default_rng(3), near_duplicates.WeightedSampler(), [], []
    for _ in range(200):
        found, a = pick.integers(0, 1 << 63, 200, dtype=np.uint64), pick.gamma(2, 1, 200) + 0.1
        b = np.where(pick.random(200) < 0.85, a, pick.gamma(2, 1, 200) + 0.1)
        agreed.append((sampler.bands(found, a.astype("f4")) == sampler.bands(found, b.astype("f4"))).mean())
        expected.append((np.minimum(a, b).sum() / np.maximum(a, b).sum()) ** near_duplicates.ROWS)
    assert np.mean(agreed) == pytest.approx(np.mean(expected), abs=0.03)


def test_html_text():
    page = """<head><title>no</title></head><p>One<p>Two &amp; <b>three</b><div style="display: none">no</div>
    <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><td>long cell<td>x<tr><td>s<td>y</table><pre>a\n  b</pre>last<script>"</p>"</script>"""
    assert html_text.visible_text(page) == "One\n\nTwo & three\n\n- a\n- b\n  1. c\n\nlong cell  x\ns          y\n\na\n  b\n\nlast"
    assert html_text.visible_text(None) == html_text.visible_text("<!-- a -->") == ""
    assert html_text.visible_text("1 < 2 <b>and</i> more") == "1 < 2 and more"
    assert html_text.visible_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<p class=it's>don't stop <b>now</b>", "don't stop now"),
        ("<p title=it's>hello</p>", "hello"),
        ("<p title='a > b' lang = \"x>y\">hello</p>", "hello"),
        ('<svg><title>no</title><defs><text>no</text></defs><path d="M0 0"/><text>one</text><text>two</text></svg> three', "one two three"),
        ('<div style="visibility: hidden">no <b style="visibility:visible">yes</b> no</div>', "yes"),
        ("<table><tr><td colspan=2>a<td>b<tr><td>c<td>d<td>e</table>", "a     b\nc  d  e"),
        ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
        ("<table><tr><td colspan=1000>a<td>b<tr><td colspan=x>c</table>", "a  b\nc"),
        ("<table></table><table><tr></table>", ""),
    ],
)
def test_pages_with_odd_markup(page, text):
    """Markup made up for the test."""
    assert html_text.visible_text(page) == text


def test_licences(spark):
    texts = ["An MIT licence; the MIT-License. mit license", "Apache License, Version 2.0", "apache", None, "", "public license GNU General Public License"]
    rows = {row["doc_id"]: row for row in licences.scan(documents(spark, texts)).collect()}
    assert [rows[i]["n_base"] for i in range(6)] == [2, 1, 0, 0, 0, 1]
    assert (rows[0]["first_word"], rows[0]["last_word"], rows[0]["n_words"], rows[0]["base_labels"]) == (4, 6, 8, "mit")
    assert (rows[1]["labels"], rows[1]["score"]) == ("apache,apache-2.0", 1.0)
    assert (rows[5]["first_word"], rows[5]["base_labels"], rows[3]["first_word"], rows[3]["labels"]) == (3, "gpl", None, "")


def test_licence_phrases_must_stand_at_their_places(spark):
    """Notices made up for the test, with words between the key phrases changed or missing."""
    notice = "GNU General Public License as published by the Free Software Foundation, either version 3"
    texts = [
        "Python version 3 notes. The other tool is under the GNU General Public License",
        "see version 2 of the report",
        notice,
        notice.replace("Free Software", "Open Source"),
        "version 2 of the GNU General Public License. " * 2000,
        notice.replace("as published", "published"),
    ]
    rows = licences.scan(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row["labels"] for row in rows] == ["gpl", "", "gpl,gpl-3.0", "gpl,gpl-3.0", "gpl,gpl-2.0", "gpl"]
    assert [row["n_base"] for row in rows] == [1, 0, 1, 1, 2000, 1] and rows[1]["score"] == 0
    assert licences.scan(documents(spark, texts).limit(0)).count() == 0


def test_base_phrases_equal_brute_force(spark):
    """Texts made up of licence words in any order, so that phrases overlap, repeat and break off."""
    pick = random.Random(17)
    texts = [" ".join(pick.choices(["mit", "license", "apache", "general", "public", "GNU", "x"], k=pick.randrange(40))) for _ in range(300)]
    rows = {row["doc_id"]: row for row in licences.scan(documents(spark, texts + texts[:5])).collect()}
    for i, text in enumerate(texts):
        words = text.lower().split()
        places = {label: [at for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()] for label, [phrase] in licences.BASE.items()}
        every = sorted(sum(places.values(), []))
        expected = (len(every), every[0] if every else None, every[-1] if every else None, ",".join(sorted(k for k in places if places[k])))
        assert (rows[i]["n_base"], rows[i]["first_word"], rows[i]["last_word"], rows[i]["base_labels"]) == expected


def test_mixing_meets_targets(spark, data_dir):
    pick = random.Random(5)
    rows = [(i, "w " * pick.randint(0, 40), None, pick.choice(["a", "b", "b", "c", None]), None) for i in range(400)] + [(400, None, None, "a", None)]
    folder = data_dir(spark.createDataFrame(rows, DOCUMENTS))
    mixed = mixing.mix_sources(spark, folder).toPandas()
    again = mixing.mix_sources(spark, folder).toPandas()
    assert mixed.sort_values("doc_id")["taken"].tolist() == again.sort_values("doc_id")["taken"].tolist()
    assert len(mixed) == 401 and (mixed["taken"] <= 2 * mixed["size"]).all()
    source = {row[0]: row[3] for row in rows}
    sums = mixed.groupby(mixed["doc_id"].map(source), dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"))
    assert (abs(sums["taken"] - sums["target"]) <= 2).all() and (sums["target"] <= 2 * sums["size"] + 1e-6).all()
    assert sums["target"].sum() == pytest.approx(1.5 * mixed["size"].sum())


def test_vector_search_equals_brute_force(spark):
    pick = np.random.default_rng(7)
    vectors = pick.integers(-3, 4, (700, 8))
    rows = [(i, [float(x) / 256 for x in v]) for i, v in enumerate(vectors)] + [(1000, None), (1050, [float("nan")] * 8), (1100, [None] * 8)]
    table = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = vector_search.nearest(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 700, 50):
        ranked = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(700) if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(ranked, 1)]
    assert [tuple(row) for row in found] == expected


def test_repeated_ids_are_searched_and_found_each(spark):
    rows = [(50, [1.0, 0.0]), (50, [0.0, 1.0]), (7, [0.5, 0.25]), (7, [0.5, 0.25])]
    table = vector_search.quantised(spark.createDataFrame(rows, "vec_id long, embedding array<float>"))
    found = sorted(tuple(row) for row in vector_search.nearest(table, F.col("vec_id") == 50).collect())
    one, other = 128 * 256, 64 * 256
    assert found == sorted([(50, 1, 7, one), (50, 2, 7, one), (50, 3, 50, 0), (50, 1, 7, other), (50, 2, 7, other), (50, 3, 50, 0)])
    assert vector_search.nearest(table.limit(0), F.col("vec_id") == 50).count() == 0


def test_matches_can_be_counted_without_their_columns(spark):
    table = vector_search.quantised(spark.createDataFrame([(i, [i / 4, 1.0]) for i in range(4)], "vec_id long, embedding array<float>"))
    found = vector_search.nearest(table, F.col("vec_id") == 0, 2)
    assert found.count() == 2
    assert [row["score"] for row in found.select("score").orderBy("score").collect()] == [256 * 256] * 2


MADE_UP = ["a", "the", "'s", " ", "  ", "\n", "é", "▁", "12", "<|endoftext|>", "</s>", " ", "中文"]


def test_token_counts_equal_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.MODEL), "rb") as file:
        lengths = token_counts.TokenLengths(file.read())
    pick = random.Random(9)
    texts = ["".join(pick.choices(MADE_UP, k=pick.randint(0, 9))) for _ in range(2000)]
    for text in texts:
        assert lengths.count([text, "x"])[0] == len(lengths.processor.encode(text)), text


def test_deeply_nested_pages_keep_their_text():
    assert html_text.visible_text("<table><td>" * 3000 + "deep") == "deep"
    assert html_text.visible_text("<div>" * 3000 + "deep") == "deep"
    wide = html_text.visible_text(f"<table><tr><td>{'w' * 5000}<td>a<tr><td>b<td>c</table>")
    assert len(wide) < 5200 and wide.endswith("c")


def test_packing(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER), encoding="utf-8") as file:
        definition = file.read()
    tokenizer, pick = Tokenizer.from_str(definition), random.Random(11)
    texts = ["".join(pick.choices(MADE_UP, k=pick.randint(0, 60))) for _ in range(300)] + [None, ""]
    whole = [tokenizer.encode(text or "", add_special_tokens=False).ids + [0] for text in texts]
    packed = packing.pack(packing.pieces(documents(spark, texts), definition, 32), 32).toPandas()
    for doc_id, pieces in packed.sort_values("piece").groupby("doc_id"):
        assert pieces["length"].sum() == len(whole[doc_id]) and (pieces["length"][1:] == 32).all()
        for row in pieces.itertuples():
            assert zlib.crc32(array("I", whole[doc_id][row.start : row.start + row.length]).tobytes()) == row.ids_crc32
    for _, sequence in packed.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]] and sequence["length"].sum() <= 32
    assert packed["sequence_id"].nunique() <= 1.02 * packed["length"].sum() / 32 + 2
    at_once = packing.pack_texts(documents(spark, texts), definition, 32).toPandas()
    assert at_once.sort_values(["doc_id", "piece"]).reset_index(drop=True).equals(packed.sort_values(["doc_id", "piece"]).reset_index(drop=True))


def test_fingerprints(spark, data_dir):
    texts = [" ".join(made_up_words(i, 40)) for i in range(120)] + ["", None, "é"]
    texts[50] = texts[7]
    rows = {row["doc_id"]: row for row in fingerprints.fingerprint_documents(spark, data_dir(documents(spark, texts))).collect()}
    assert len(rows) == len(texts) and rows[50]["fingerprint"] == rows[7]["fingerprint"] and rows[50]["near_count"] == 1
    for i, text in enumerate(t or "" for t in texts):
        half = len(text) // 2
        edited = text[: len(text) - half] + (texts[(i + 1) % len(texts)] or "")[:half]
        assert rows[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and rows[i]["n_chars"] == len(text)


def test_repeated_documents_have_a_fingerprint_each(spark, data_dir):
    """Equal rows, an id with two texts, and a row without an id."""
    rows = [(1, "one two three")] * 4 + [(2, "four five"), (2, "six"), (None, None)]
    table = spark.createDataFrame([(i, text, None, None, "x") for i, text in rows], DOCUMENTS)
    found = fingerprints.fingerprint_documents(spark, data_dir(table)).collect()
    assert sorted((row["doc_id"] or 0, row["n_chars"]) for row in found) == sorted((i or 0, len(text or "")) for i, text in rows)
    assert len({row["fingerprint"] for row in found if row["doc_id"] == 1}) == 1
    assert fingerprints.fingerprint_documents(spark, data_dir(table.limit(0))).count() == 0


def test_fingerprint_bits_are_those_of_the_weighted_votes(spark):
    texts = ["one two two, three", "a", "", "É é " * 300]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {row["doc_id"]: row["fingerprint"] for row in fingerprints.fingerprinted(rows, ["doc_id"], "text").collect()}
    terms = rows.select("doc_id", F.explode(fingerprints.terms(F.col("text"))).alias("t"))
    terms = terms.select("doc_id", "t.a", "t.b", F.xxhash64("t.a", "t.b").alias("hash")).collect()
    for i in range(len(texts)):
        weighted = [(row["hash"], len(row["a"]) + len(row["b"] or "") + 1) for row in terms if row["doc_id"] == i]
        votes = [sum(weight if number >> bit & 1 else -weight for number, weight in weighted) for bit in range(64)]
        assert found[i] % (1 << 64) == sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)


def test_the_unlabelled_sample_stands_for_the_whole_corpus(spark):
    """Toxic documents are on both sides; ids that repeat count once."""
    rows = documents(spark, [f"text {i}" for i in range(20)])
    labels = spark.createDataFrame([(i, int(i < 5)) for i in range(10)] + [(1, 1)], "doc_id long, toxic int")
    sample = toxicity.training_sample(rows.union(rows), labels).toPandas()
    assert sorted(sample[sample["positive"]]["doc_id"]) == [0, 1, 2, 3, 4]
    assert sorted(sample[~sample["positive"]]["doc_id"]) == list(range(20))


def test_radius_search_equals_brute_force(spark):
    pick = random.Random(13)
    numbers = [pick.getrandbits(63) for _ in range(60)]
    numbers += [n ^ sum(1 << b for b in pick.sample(range(63), k)) for n in numbers for k in (1, 3, 4)]
    numbers = sorted(set(numbers))
    table = spark.createDataFrame([(n,) for n in numbers], "fingerprint long")
    found = sorted(tuple(row) for row in fingerprints.within_radius(table, table).collect())
    assert found == [(a, b) for a in numbers for b in numbers if (a ^ b).bit_count() <= fingerprints.RADIUS]


def test_languages_and_toxicity_on_held_out_rows(spark, sf_dir):
    truth = read_table(spark, sf_dir, "documents").select("doc_id", "lang")
    found = language_id.identify_languages(spark, sf_dir).where("held_out").join(truth, "doc_id").toPandas()
    assert (found["lang_pred"] == found["lang"]).mean() > 0.95
    labels = read_table(spark, sf_dir, "labels").where("toxic is not null")
    scored = toxicity.score_documents(spark, sf_dir).where("held_out").join(labels, "doc_id").toPandas()
    assert (scored["predicted"] == scored["toxic"]).mean() > 0.9


def test_odd_texts_have_scores():
    model = language_id.train_ftrl(["the cat and the dog"] * 5 + ["der hund und die katze"] * 5, ["en"] * 5 + ["de"] * 5)
    assert model.predict("the dog")[0] == "en" and model.predict(None) == model.predict("12 !") == ("und", 0.0)
    assert language_id.train_ftrl([], []).predict("text") == ("und", 0.0)
    assert 0 <= toxicity.train_non_negative([], [], 0.1).score(None) < 0.01

"""Operators on small made-up tables, checked against known answers and brute force."""

from __future__ import annotations

import difflib
import random

import numpy as np
from pyspark.sql import functions as F

from statloom.functions.cells import cell_to_hex, clean_cell_text, s2_cell, s2_leaf_ids, s2_parent_ids
from statloom.operators.components import min_label_components
from statloom.operators.diff import Check, diff_observations, point_summary, validate_summary
from statloom.operators.hierarchy import transitive_closure
from statloom.operators.similarity import similar_pairs
from statloom.plans.variables import variable_ids
from statloom.sources.tables import SCHEMAS

# S2 cells of two coordinates at levels 7, 8 and 9.
S2_KNOWN = [
    (58.125, 0.125, {7: "0x4628400000000000", 8: "0x4628100000000000", 9: "0x46281c0000000000"}),
    (70.125, 10.875, {7: "0x45e8c00000000000", 8: "0x45e8b00000000000", 9: "0x45e8ac0000000000"}),
]


def test_s2_known_answers_numpy():
    for lat, lng, levels in S2_KNOWN:
        leaf = s2_leaf_ids(np.array([lat]), np.array([lng]))
        for level, expected in levels.items():
            got = int(s2_parent_ids(leaf, level)[0]) & (2**64 - 1)
            assert f"0x{got:016x}" == expected


def test_s2_known_answers_spark(spark):
    df = spark.createDataFrame([(lat, lng) for lat, lng, _ in S2_KNOWN], "lat double, lng double")
    out = df.select("lat", *[cell_to_hex(s2_cell(F.col("lat"), F.col("lng"), lv)).alias(f"l{lv}") for lv in (7, 8, 9)]).collect()
    for row, (_, _, levels) in zip(sorted(out, key=lambda r: r["lat"]), S2_KNOWN):
        assert [row["l7"], row["l8"], row["l9"]] == [levels[7], levels[8], levels[9]]


def _obs(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["obs_records"])


def _row(obs_id, release, var, place, date, value, line=1, method=None, scaling=None):
    return (obs_id, release, "f.csv", line, var, place, date, method, None, None, value, scaling)


def test_diff_labels_and_text_comparison(spark):
    rows = [
        _row(1, "p", "v1", "a", "2020", "1"),
        _row(2, "c", "v1", "a", "2020", "1.0"),  # text differs: modified
        _row(3, "p", "v1", None, "2020", "5"),
        _row(4, "c", "v1", None, "2020", "5"),  # null place on both sides: same
        _row(5, "p", "v2", "b", "2021", "7"),  # deleted
        _row(6, "c", "v2", "c", "2021", "8"),  # added
        _row(7, "c", "v2", "c", "2021", "8", line=2),  # repeated key counted twice
    ]
    d = diff_observations(_obs(spark, rows), "p", "c")
    got = {(r["variable"], r["place"]): (r["diff"], r["prev_count"], r["curr_count"]) for r in d.collect()}
    assert got == {
        ("v1", "a"): ("modified", 1, 1),
        ("v1", None): ("same", 1, 1),
        ("v2", "b"): ("deleted", 1, 0),
        ("v2", "c"): ("added", 0, 2),
    }


def test_release_diffed_with_itself_is_all_same(spark):
    rows = [_row(i, r, f"v{i % 3}", f"p{i % 5}", "2020", str(i)) for i in range(30) for r in ("p",)]
    rows += [(i + 100, "c") + r[2:] for i, r in enumerate(rows)]
    summary = point_summary(diff_observations(_obs(spark, rows), "p", "c")).collect()
    assert all(r["same"] == r["total"] for r in summary)


def test_validation_flags_differing_unchanged_counts(spark):
    summary = spark.createDataFrame(
        [("a", 0, 0, 0, 3, 3), ("b", 0, 0, 0, 2, 2), ("c", 0, 0, 0, 3, 3), ("d", 0, 0, 0, 3, 3)],
        "variable string, added long, deleted long, modified long, same long, total long",
    )
    report = {r["test"]: r for r in validate_summary(summary, (Check("UNMODIFIED_COUNT"), Check("DELETED_COUNT", 1))).collect()}
    assert report["UNMODIFIED_COUNT"]["status"] == "FAILED"
    assert "UNMODIFIED_COUNT" in report["UNMODIFIED_COUNT"]["message"]
    assert report["DELETED_COUNT"]["status"] == "PASSED"
    assert report["DELETED_COUNT"]["message"] == ""


def test_closure_with_cycle_and_two_parents(spark):
    edges = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("d", "b"), ("d", "e")], "child string, parent string"
    )
    got = {(r["place"], r["ancestor"]): r["depth"] for r in transitive_closure(edges).collect()}
    assert got[("a", "c")] == 1
    assert got[("b", "a")] == 2
    assert got[("d", "a")] == 3
    assert got[("d", "c")] == 2
    assert all(p != a for p, a in got)


def _union_find(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    nodes = [f"n{i:03d}" for i in range(120)]
    pairs = [(rng.choice(nodes), rng.choice(nodes)) for _ in range(90)]
    edges = [(a, f"{a}|{b}") for a, b in pairs] + [(b, f"{a}|{b}") for a, b in pairs]
    e = spark.createDataFrame(edges, "node string, key string")
    labels = spark.createDataFrame([(n, n) for n in nodes], "node string, label string")
    for jump in (False, True):
        got = {r["node"]: r["label"] for r in min_label_components(e, labels, labels_are_nodes=jump).collect()}
        assert got == _union_find(nodes, pairs)


def test_similarity_join_equals_brute_force(spark):
    # Made-up organisation names with small spelling edits, in two blocks.
    rng = random.Random(3)
    stems = ["kilover energy co", "momer inc", "taanste llc", "dormervin corporation", "belanste llc", "quiten holdings"]
    names = []
    for block in ("x", "y"):
        for s in stems:
            for k in range(4):
                t = list(s)
                for _ in range(k):
                    i = rng.randrange(len(t))
                    t[i] = rng.choice("abcdefghijklmnopqrstuvwxyz ")
                names.append((f"{block}{len(names):03d}", block, "".join(t)))
    df = spark.createDataFrame(names, "id string, block string, text string")
    for t in (0.8, 0.9):
        got = {(r["id_a"], r["id_b"]) for r in similar_pairs(df, t).collect()}
        expected = set()
        for i, (ia, ba, ta) in enumerate(names):
            for ib, bb, tb in names[i + 1:]:
                a, b = (ia, ta), (ib, tb)
                if ba == bb:
                    lo, hi = sorted([a, b])
                    if difflib.SequenceMatcher(None, lo[1], hi[1]).ratio() >= t:
                        expected.add((lo[0], hi[0]))
        assert got == expected


def test_variable_id_known_answer(spark):
    sv = spark.createDataFrame(
        [
            ("sv/1", None, "StatisticalVariable", "dcs:Person", "age", "medianValue", None, None, ["gender: dcs:Female"], "d"),
            ("sv/2", None, "StatisticalVariable", "Person", "count", "measuredValue", None, "dcs:Count_Person",
             ["age: [25 34 Years]", "isHispanic: \"True\""], "d"),
            ("sv/3", "dcid:Legacy_Id", "StatisticalVariable", "Person", "count", "measuredValue", None, None, [], "d"),
        ],
        SCHEMAS["stat_vars"],
    )
    got = {r["node"]: r["variable"] for r in variable_ids(sv).collect()}
    assert got["sv/1"] == "Median_Age_Person_Female"
    assert got["sv/2"] == "Count_Person_25To34Years_IsHispanic_PerCapita"
    assert got["sv/3"] == "Legacy_Id"


def test_places_lie_in_one_of_their_own_states(spark, sf_dir):
    from statloom.plans.places import place_closure, points_in_places

    states = {}
    for row in place_closure(spark, sf_dir).where("ancestor rlike '^geo/X[A-Z]-[0-9]+$'").collect():
        states.setdefault(row["place"], set()).add(row["ancestor"])
    found = points_in_places(spark, sf_dir).collect()
    own = [(row["region"], states[row["place_id"]]) for row in found if row["place_id"] in states]
    assert len(own) > 100 and all(region in above for region, above in own)


def test_points_take_the_region_of_the_nearest_place(spark):
    from statloom.plans.places import locate_points

    # Made-up places: two states share a place, and one place lies beyond the date line.
    held = spark.createDataFrame([("s1", "a", 10.0, 10.0), ("s0", "b", 12.0, 10.0), ("s2", "c", 12.0, 10.0), ("s3", "d", 0.0, -179.5)], "region string, place string, latitude double, longitude double")
    rows = [(1, 10.9, 10.0), (2, 11.1, 10.0), (3, 0.0, 179.5), (4, 60.0, 60.0), (5, 10.0, 10.0), (6, None, 1.0)]
    points = spark.createDataFrame(rows, "id long, latitude double, longitude double")
    found = {r["id"]: (r["region"], r["nearest_place"]) for r in locate_points(points, held, ["id"], columns=72).collect()}
    assert found == {1: ("s1", "a"), 2: ("s0", "b"), 3: ("s3", "d"), 4: (None, None), 5: ("s1", "a"), 6: (None, None)}


def test_slice_per_file_over_many_partitions_equals_one_window(spark):
    from pyspark.sql import Window

    from statloom.plans.releases import slice_per_file

    # Made-up lines of three files, one of them far larger than the others, spread over 7 partitions.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") < 2500, "big.csv").when(F.col("id") < 2900, "mid.csv").otherwise("small.csv").alias("file"),
        (F.col("id") % 997).alias("line_no"),
        F.col("id").alias("rec"),
    ).repartition(7)
    got = slice_per_file(df, "file", ["line_no", "rec"], skip=3, cap=40)
    w = Window.partitionBy("file").orderBy("line_no", "rec")
    want = df.withColumn("row_in_file", F.row_number().over(w)).filter(F.col("row_in_file").between(4, 43))
    assert got.count() == 120
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_similar_pairs_of_ids_in_several_blocks(spark):
    rows = [("a", "x", "north mill"), ("a", "y", "north mill"), ("b", "y", "north mills"), ("c", "x", "river works"), ("b", "z", "north mills")]
    found = similar_pairs(spark.createDataFrame(rows, "id string, block string, text string"), 0.9)
    assert [(r["block"], r["id_a"], r["id_b"]) for r in found.collect()] == [("y", "a", "b")]


def test_closest_names_compare_each_text_of_a_state_once(spark, tmp_path, monkeypatch):
    from statloom.operators import similarity
    from statloom.plans import places

    compared = []
    pairs = similarity.similar_pairs
    monkeypatch.setattr(similarity, "similar_pairs", lambda names, threshold: compared.append(names.count()) or pairs(names, threshold))
    place = lambda i, name: {"place_id": f"p{i:03d}", "name": name, "place_type": "County", "contained_in": "s", "alt_names": []}
    rows = [place(i, "Alder County") for i in range(50)] + [place(50, "Elder County"), place(51, "Quite Another")]
    spark.createDataFrame(rows, SCHEMAS["places"]).write.parquet(str(tmp_path / "places.parquet"))
    found = {r["place_id"]: (r["match_place_id"], r["similarity"]) for r in places.closest_name_match(spark, str(tmp_path)).collect()}
    assert compared == [3]
    assert found["p000"] == found["p048"] == ("p049", 1.0) and found["p049"] == ("p048", 1.0)
    assert found["p050"][0] == "p049" and 0.9 < found["p050"][1] < 1 and found["p051"] == (None, None)


def test_long_hierarchies_and_cell_ids(spark):
    edges = spark.createDataFrame([(str(i), str(i + 1)) for i in range(70)], "child string, parent string")
    assert transitive_closure(edges).agg(F.max("depth")).first()[0] == 70
    cells = spark.createDataFrame([(" 0x4628 ",), ("0x46281000000000001",)], "cell string").select(clean_cell_text(F.col("cell")))
    assert [row[0] for row in cells.collect()] == ["0x4628000000000000", None]

"""Cubes, raster tiles, wrapped records, typed references and shares on data made up here."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from statloom.plans import events, places
from statloom.sources import cubes, raster


def test_cube_positions_become_codes(spark, tmp_path):
    """Two cubes with other dimensions and code lists; one value and one status are missing."""
    codes = lambda **lists: [{"id": name, "values": [{"id": v} for v in values]} for name, values in lists.items()]
    first = {
        "header": {"id": "A"},
        "structure": {"dimensions": {"series": codes(sex=["F", "M"], geo=["XB", "XA"]), "observation": codes(time=["2001", "2000"])}, "attributes": {"observation": codes(status=["u", "b"])}},
        "dataSets": [{"series": {"1:0": {"observations": {"0": [0, 1], "1": [2.5, None]}}, "0:1": {"observations": {"1": [None, 0]}}}}],
    }
    second = {"header": {"id": "B"}, "structure": {"dimensions": {"series": codes(kind=["k"]), "observation": codes(time=["1999"])}}, "dataSets": [{"series": {"0": {"observations": {"0": [7]}}}}, {"series": {}}]}
    (tmp_path / "cubes.json").write_text(json.dumps(first) + "\n" + json.dumps(second) + "\n")
    found = sorted(((r["cube"], dict(r["codes"]), r["value"]) for r in cubes.read_cubes(spark, str(tmp_path)).collect()), key=str)
    assert found == sorted([
        ("A", {"sex": "M", "geo": "XB", "time": "2001", "status": "b"}, 0.0), ("A", {"sex": "M", "geo": "XB", "time": "2000", "status": None}, 2.5),
        ("A", {"sex": "F", "geo": "XA", "time": "2000", "status": "u"}, None), ("B", {"kind": "k", "time": "1999"}, 7.0),
    ], key=str)


def test_tiles_expand_to_valid_points(spark):
    mark, nan = -1e30, float("nan")
    tiles = spark.createDataFrame(
        [("t1", [10.0, 91.0], [5.0, 5.25], [[1.0, mark], [3.0, 4.0]], [[0.0, nan], [1.0, 1.0]]), ("t2", [0.0], [181.0, 180.0], [[1.0, mark]], [[2.0, 0.0]]), ("t3", [], [], [], [])],
        "tile string, latitudes array<double>, longitudes array<double>, a array<array<double>>, b array<array<double>>",
    )
    found = {(r["latitude"], r["longitude"]): (r["tile"], r["a"], r["b"], r["dropped"]) for r in raster.expand_tiles(tiles, ["a", "b"], mark).collect()}
    assert found == {
        (10.0, 5.0): ("t1", 1.0, 0.0, None), (10.0, 5.25): ("t1", None, None, "no data"), (91.0, 5.0): ("t1", 3.0, 1.0, "latitude"),
        (91.0, 5.25): ("t1", 4.0, 1.0, "latitude"), (0.0, 181.0): ("t2", 1.0, 2.0, "longitude"), (0.0, 180.0): ("t2", None, 0.0, None),
    }


def test_pixels_cover_the_sphere(spark):
    rows = spark.range(180).select(raster.pixel_area_km2(F.col("id") - 89.5, 1.0).alias("area"))
    assert rows.agg(F.sum("area")).first()[0] * 360 == pytest.approx(510_065_884, rel=1e-6)


def test_references_are_typed_and_checked(spark):
    rows = [("geo/1", "country/XA, geo/2,,geo/1"), ("geo/1", "geo/2 "), ("geo/3", "wiki/Q1,plain,geo/a/b"), ("country/XA", None), ("geo/4", "Geo/1")]
    found = places.typed_references(spark.createDataFrame(rows, "place_id string, contained_in string"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("geo/1", "country", "XA", "countryId", "resolved"), ("geo/1", "geo", "2", "geoId", "dangling"), ("geo/1", "geo", "1", "geoId", "resolved"),
        ("geo/3", "wiki", "Q1", None, "unknown source"), ("geo/3", "", "plain", None, "unknown source"), ("geo/3", "geo", "a/b", "geoId", "dangling"),
        ("geo/4", "Geo", "1", None, "unknown source"),
    ], key=str)


def test_burns_repeat_but_burned_cells_count_once(spark):
    """Two cells of one region and one of another; the first burns twice in 2020 and once over new year."""
    one, two, far = 0x8700010000000000, 0x8700030000000000, 0x1E4A010000000000
    signed = lambda cell: cell - (1 << 64) if cell >> 63 else cell
    days = [(one, "2020-01-01", 1.0), (one, "2020-02-01", 3.0), (one, "2020-06-01", 2.0), (one, "2020-12-20", 2.25), (one, "2021-01-10", 0.5), (two, "2021-03-01", 4.0), (far, "2021-05-01", 0.0)]
    frame = spark.createDataFrame([(hex(c), signed(c), datetime.date.fromisoformat(d), a, 1) for c, d, a in days], "cell string, cell_id long, day date, area double, water int")
    found = {(r["region"], r["year"]): tuple(r)[2:] for r in events.burned_shares(frame).collect()}
    assert found == {
        ("0x8701000000000000", 2020): (0.5, 3, pytest.approx(2 / 3), pytest.approx(7.25 / 3)), ("0x8701000000000000", 2021): (0.5, 1, 1.0, 4.0),
        ("0x1e4b000000000000", 2020): (0.0, 0, None, None), ("0x1e4b000000000000", 2021): (1.0, 1, 0.0, 0.0),
    }
    assert events.burned_shares(frame.limit(0)).count() == 0

"""File readers and writers on small files written by the tests."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

SCHEMA = StructType([StructField("id", LongType()), StructField("name", StringType()), StructField("value", DoubleType())])


def _write(folder: str, name: str, text: str) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_feature_rings_are_oriented_and_broken_features_skipped(spark):
    from statloom.sources import geo

    folder = tempfile.mkdtemp(prefix="statloom-geo-")
    clockwise = [[0.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0], [0.0, 0.0]]
    hole_ccw = [[0.2, 0.2], [0.8, 0.2], [0.8, 0.8], [0.2, 0.8], [0.2, 0.2]]
    # Made-up features: one valid outline with a hole, one without geometry, one without a name.
    df = spark.createDataFrame(
        [("a", "Alpha", [clockwise, hole_ccw], "r1"), ("b", "Beta", None, "r1"), ("c", None, [clockwise], "r2")],
        "id string, name string, rings array<array<array<double>>>, region string",
    )
    geo.write_feature_collections(df, f"{folder}/out")
    got = geo.read_geo_features(spark, f"{folder}/out").collect()
    assert [(r["id"], r["name"], r["collection"], r["geometry_type"]) for r in got] == [("a", "Alpha", "r1", "Polygon")]
    outer, hole = got[0]["rings"]
    area = lambda ring: sum(a[0] * b[1] - b[0] * a[1] for a, b in zip(ring[:-1], ring[1:]))
    assert area(outer) > 0 and area(hole) < 0
    assert sorted(map(tuple, outer)) == sorted(map(tuple, clockwise))

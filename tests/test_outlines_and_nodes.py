"""Outlines with holes and parts, and changed node definitions, on rows made up here."""

from __future__ import annotations

import datetime

import numpy as np
from statloom.plans.variables import second_definitions


def test_the_second_definition_counts_not_the_last(spark):
    rows = [(3, "n", ["a: 3"], "z"), (1, "n", ["a: 1", "b: 1"], "x"), (2, "n", ["b: 1", "c: 2"], "y"), (4, "once", ["a: 1"], "x")]
    found = second_definitions(spark.createDataFrame(rows, "row_id long, node string, constraints array<string>, stat_type string")).collect()
    assert [tuple(r) for r in found] == [("n", ["c: 2"], ["a: 1"], "x", "y")]

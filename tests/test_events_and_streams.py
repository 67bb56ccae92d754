"""Hazard-event clustering scenario, packed sheets and stream restarts on made-up rows."""

from __future__ import annotations

import datetime
import os
import tempfile

import numpy as np
import pandas as pd

from statloom.functions.cells import s2_leaf_ids, s2_parent_ids
from statloom.sources.tables import SCHEMAS

T0 = datetime.datetime(2022, 10, 1, 12, 0, 0)


def _detections(spark, rows):
    full = [(i, c, d, a, 1, T0 + datetime.timedelta(hours=i), "MODIS") for i, (c, d, a) in enumerate(rows)]
    return spark.createDataFrame(full, SCHEMAS["detections"])


def test_adjacent_cells_cross_the_edges_of_faces(spark):
    """All cells of a coarse level: steps over shared corners, on the whole sphere."""
    from statloom.functions.cells import face_ij_to_cell, face_st_to_latlng
    from statloom.plans.events import adjacent_cells

    level = 3
    face, i, j = (axis.ravel() for axis in np.meshgrid(np.arange(6), np.arange(8), np.arange(8), indexing="ij"))
    cells = [f"0x{int(c) & (2**64 - 1):016x}" for c in face_ij_to_cell(face, i, j, level)]
    touching = {}
    for di, dj in ((0, 0), (0, 1), (1, 0), (1, 1)):
        lat, lng = np.radians(face_st_to_latlng(face, (i + di) / 8, (j + dj) / 8))
        corners = np.round(np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1), 6) + 0.0
        for cell, corner in zip(cells, map(tuple, corners)):
            touching.setdefault(corner, set()).add(cell)
    neighbours = {cell: set() for cell in cells}
    for group in touching.values():
        for cell in group:
            neighbours[cell] |= group - {cell}
    want = set()
    for cell, near in neighbours.items():
        want |= {(min(cell, other), max(cell, other), 1) for other in near}
        second = set().union(*(neighbours[other] for other in near)) - near - {cell}
        want |= {(min(cell, other), max(cell, other), 2) for other in second}
    rows = spark.createDataFrame([(text, int(c)) for text, c in zip(cells, face_ij_to_cell(face, i, j, level))], "cell string, cell_id long")
    got = [(r["cell_a"], r["cell_b"], r["hops"]) for r in adjacent_cells(rows, 2, level).collect()]
    assert len(got) == len(set(got)) and set(got) <= want
    # At each of the eight points where three faces meet, three pairs are nearer over the third face only.
    assert len(want - set(got)) == 3 * 8 and {hops for *_, hops in want - set(got)} == {2}


def test_grid_offsets_meet_the_known_neighbours(spark):
    # The eight level-10 neighbours of the cell holding (10, 20), as published for S2.
    import numpy as np

    from statloom.functions.cells import cell_face_ij, face_ij_to_cell, s2_leaf_ids, s2_parent_ids

    cell = s2_parent_ids(s2_leaf_ids(np.array([10.0]), np.array([20.0])), 10)
    face, i, j = cell_face_ij(cell, 10)
    got = {
        f"0x{int(face_ij_to_cell(face, i + di, j + dj, 10)[0]) & (2**64 - 1):016x}"
        for di in (-1, 0, 1)
        for dj in (-1, 0, 1)
        if (di, dj) != (0, 0)
    }
    assert got == {
        "0x10d7e10000000000", "0x10d7d90000000000", "0x10d7df0000000000", "0x1128230000000000",
        "0x11281f0000000000", "0x1128270000000000", "0x1128190000000000", "0x1128250000000000",
    }

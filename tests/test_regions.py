"""Region jobs without a SQL statement, compared with brute-force pandas versions on sf0.01."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from statloom.functions.cells import cell_face_ij, face_st_to_latlng
from statloom.plans import climate, events, places


@pytest.fixture(scope="module")
def nearest(spark, sf_dir):
    """A function from coordinates to the region of the nearest place in the same or a neighbouring cell."""
    held = places.state_places(spark, sf_dir)
    columns = places.grid_columns(held)
    rows = held.toPandas()
    cell = lambda lat, lng: (np.floor((lat + 90) / (360 / columns)), np.floor((lng + 180) / (360 / columns)))
    cy, cx = cell(rows["latitude"], rows["longitude"])

    def region(lat, lng):
        y, x = cell(lat, lng)
        near = rows[(abs(cy - y) <= 1) & (((cx - x + 1) % columns) <= 2)]
        if not len(near):
            return None
        a, b = np.radians([lat, lng]), np.radians(near[["latitude", "longitude"]].to_numpy())
        chord = np.sin((a[0] - b[:, 0]) / 2) ** 2 + np.cos(a[0]) * np.cos(b[:, 0]) * np.sin((a[1] - b[:, 1]) / 2) ** 2
        return min(zip(np.round(chord, 15), near["region"]))[1]

    return region


def _centre(cell_id):
    face, i, j = cell_face_ij(np.array([cell_id], dtype=np.int64), 10)
    lat, lng = face_st_to_latlng(face, (i + 0.5) / 1024, (j + 0.5) / 1024)
    return float(lat[0]), float(lng[0])


def test_zonal_mean_equals_brute_force(spark, sf_dir, nearest):
    grid = climate._grid(spark, sf_dir).toPandas()
    grid["region"] = [nearest(la, ln) for la, ln in zip(grid["latitude"], grid["longitude"])]
    grid = grid[grid["region"].notna()]
    grid["year"] = pd.to_datetime(grid["obs_day"]).dt.year
    want = grid.groupby(["region", "year"]).agg(pm25=("pm25", "mean"), tmax_c=("tmax_c", "mean"), points=("grid_id", "nunique"))
    got = climate.zonal_mean(spark, sf_dir).toPandas().set_index(["region", "year"]).sort_index()
    assert len(got) == len(want) > 0
    want = want.sort_index()
    assert np.allclose(got["pm25"], want["pm25"]) and np.allclose(got["tmax_c"], want["tmax_c"], equal_nan=True)
    assert (got["points"].to_numpy() == want["points"].to_numpy()).all()


def test_event_series_and_names_follow_the_members(spark, sf_dir, nearest):
    members = events.event_members(spark, sf_dir).toPandas()
    series = events.event_time_series(spark, sf_dir).toPandas()
    want = members.groupby(["event_id", "day"]).agg(cells=("cell", "size"), area=("area", "sum")).sort_index()
    got = series.set_index(["event_id", "day"]).sort_index()
    assert (got["cells"].to_numpy() == want["cells"].to_numpy()).all() and np.allclose(got["area"], want["area"])

    per_cell = members.groupby(["event_id", "cell_id"])["area"].max().reset_index()
    per_cell["region"] = [nearest(*_centre(c)) for c in per_cell["cell_id"]]
    by_region = per_cell[per_cell["region"].notna()].groupby(["event_id", "region"])["area"].sum().reset_index()
    best = {
        e: sorted(zip(-g["area"], g["region"]))[0][1] for e, g in by_region.groupby("event_id")
    }
    named = {r["event_id"]: r["place_id"] for r in events.name_events(spark, sf_dir).collect()}
    assert set(named) == set(members["event_id"])
    assert {e: p for e, p in named.items() if p is not None} == best


def test_relation_edges_equal_a_pandas_join(spark, sf_dir):
    from statloom.plans import organisations as org

    own = org._owners(spark, sf_dir).distinct().toPandas()
    reg = org.merge_entity_registry(spark, sf_dir).toPandas()
    cols = ["parent_company_name", "parent_co_street_address", "parent_co_zip"]
    key = lambda df: df[cols].astype(object).where(df[cols].notna(), "<null>").agg("|".join, axis=1)
    own["k"], reg["k"] = key(own), key(reg)
    joined = own.merge(reg[["k", "entity"]], on="k")
    observed = set(
        org.read_table(spark, sf_dir, "obs_records").select("observation_about").distinct().toPandas()["observation_about"].dropna()
    )
    joined["facility"] = "facility/" + joined["facility_id"].str.strip()
    joined = joined[joined["facility"].isin(observed)]
    joined["share"] = joined["parent_co_percent_own"].fillna(100.0)
    want = joined.groupby(["facility", "entity", "year"], dropna=False).agg(
        share=("share", "max"), name_variants=("parent_company_name", "nunique")
    )
    got = org.build_relation_edges(spark, sf_dir).toPandas().rename(columns={"company": "entity"})

    def rows(df):
        return sorted(
            (r.facility, r.entity, -1 if pd.isna(r.year) else int(r.year), round(float(r.share), 6), int(r.name_variants))
            for r in df.itertuples(index=False)
        )

    assert len(got) > 0
    assert rows(got) == rows(want.reset_index())


def test_quantile_cube_flattens_to_the_long_form(spark, sf_dir):
    got = climate.cube_to_observations(spark, sf_dir).toPandas()
    long = climate.yearly_quantiles(climate._grid(spark, sf_dir)).toPandas()
    want = sorted(
        (r.grid_id, int(r.year), name, round(float(r.q[i]), 6))
        for r in long.itertuples(index=False)
        if r.q is not None
        for i, name in climate.KEPT_QUANTILES.items()
        if r.q[i] is not None and not np.isnan(r.q[i])
    )
    assert len(want) > 0
    assert sorted((r.grid_id, int(r.year), r.quantile, round(float(r.value), 6)) for r in got.itertuples(index=False)) == want
    assert set(got["quantile"]) == set(climate.KEPT_QUANTILES.values())

"""Helpers that compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
import pandas as pd


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path).split(".")[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.date() if v.time() == datetime.time(0) else v
    if pd.isna(v) if not isinstance(v, (list, tuple, dict)) else False:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, columns: list[str] | None = None) -> None:
    got = spark_df.toPandas()
    columns = columns or list(got.columns)
    a, b = rows_of(got, columns), rows_of(expected, columns)
    if a != b:
        sa, sb = set(a), set(b)
        only_got = [r for r in a if r not in sb][:5]
        only_exp = [r for r in b if r not in sa][:5]
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result {only_got}; only expected {only_exp}"
        )

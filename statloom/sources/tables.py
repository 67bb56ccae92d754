"""Input tables of a data folder, read with explicit schemas.

Each table is one Parquet dataset ``<data_dir>/<name>.parquet``. Reading with a declared schema keeps
types stable across releases and lets the scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


S = StringType()
D = DoubleType()
L = LongType()
I = IntegerType()

SCHEMAS: dict[str, StructType] = {
    "obs_records": _schema(
        ("obs_id", L), ("release", S), ("source_file", S), ("line_no", L), ("variable_measured", S),
        ("observation_about", S), ("observation_date", S), ("measurement_method", S), ("unit", S),
        ("observation_period", S), ("value_text", S), ("scaling_factor", D),
    ),
    "stat_vars": _schema(
        ("node", S), ("dcid", S), ("type_of", S), ("population_type", S), ("measured_property", S),
        ("stat_type", S), ("measurement_qualifier", S), ("measurement_denominator", S),
        ("constraints", ArrayType(S)), ("description", S),
    ),
    "places": _schema(
        ("place_id", S), ("name", S), ("place_type", S), ("contained_in", S), ("latitude", D),
        ("longitude", D), ("code", S), ("alt_names", ArrayType(S)),
    ),
    "label_map": _schema(
        ("namespace", S), ("label_key", S), ("p1", S), ("v1", S), ("p2", S), ("v2", S), ("p3", S), ("v3", S),
    ),
    "sheet_cells": _schema(("file", S), ("sheet", S), ("row_idx", L), ("col_idx", I), ("cell_text", S)),
    "energy_series": _schema(
        ("series_id", S), ("name", S), ("units", S), ("f", S), ("geography", S), ("start", S), ("end", S),
        ("category_path", S), ("data", ArrayType(ArrayType(S))), ("last_updated", TimestampNTZType()),
    ),
    "incidents": _schema(
        ("incident_id", L), ("data_year", I), ("state_abbr", S), ("pub_agency_name", S),
        ("agency_type_name", S), ("bias_desc", S), ("offense_name", S), ("victim_types", S),
        ("location_name", S), ("total_offender_count", I), ("victim_count", I), ("adult_victim_count", I),
    ),
    "facility_owners": _schema(
        ("facility_id", S), ("year", I), ("parent_company_name", S), ("parent_co_street_address", S),
        ("parent_co_city", S), ("parent_co_state", S), ("parent_co_zip", S), ("parent_co_percent_own", D),
    ),
    "detections": _schema(
        ("det_id", L), ("s2_cell_id", S), ("date", S), ("area", D), ("water", I),
        ("received_at", TimestampNTZType()), ("sensor", S),
    ),
    "grid_daily": _schema(
        ("grid_id", S), ("latitude", D), ("longitude", D), ("obs_day", DateType()), ("tmax_c", D),
        ("precip_mm", D), ("pm25", D),
    ),
    "survey_cells": _schema(
        ("cell_id", L), ("survey", S), ("geo_id", S), ("period", S), ("column_name", S), ("value_text", S),
    ),
    "survey_spec": _schema(("spec_no", L), ("section", S), ("token", S), ("property", S), ("value", S)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))

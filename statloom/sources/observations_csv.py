"""Render observation tables as CSV shards with a column template, and read them back.

Columns that are null in every row are left out; one aggregation pass finds them. Shards are cut by
``maxRecordsPerFile``, which never splits a record, and every shard repeats the header. Backslash is
the escape character so quotes inside values survive the round trip, and doubles are written in
Spark's shortest exact form, so values read back equal the values written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

TEMPLATE_PROPERTY = {
    "variable": "variableMeasured",
    "place": "observationAbout",
    "date": "observationDate",
    "method": "measurementMethod",
    "unit": "unit",
    "period": "observationPeriod",
    "value": "value",
    "scaling_factor": "scalingFactor",
}

CSV_OPTIONS = {"header": "true", "escape": "\\", "quote": '"', "nullValue": "", "emptyValue": '""'}


def non_null_columns(df: DataFrame) -> list[str]:
    """Names of columns with at least one non-null value, found in a single pass."""
    counts = df.agg(*[F.count(F.col(c)).alias(c) for c in df.columns]).collect()[0]
    return [c for c in df.columns if counts[c] > 0]


def template_text(columns: list[str], table: str = "observations") -> str:
    """A template node mapping each written column to its observation property."""
    lines = ["Node: E:" + table + "->E0", "typeOf: dcs:StatVarObservation"]
    for c in columns:
        prop = TEMPLATE_PROPERTY.get(c, c)
        lines.append(f"{prop}: C:{table}->{c}")
    return "\n".join(lines) + "\n"


def write_observations_csv(df: DataFrame, folder: str, max_records_per_file: int = 100_000) -> list[str]:
    """Write ``df`` as CSV shards plus a one-file template; returns the written column list."""
    columns = non_null_columns(df)
    (
        df.select(*columns)
        .write.mode("errorifexists")
        .options(**CSV_OPTIONS)
        .option("maxRecordsPerFile", max_records_per_file)
        .csv(f"{folder}/csv")
    )
    spark = df.sparkSession
    spark.createDataFrame([(template_text(columns),)], "text string").coalesce(1).write.mode("errorifexists").text(
        f"{folder}/template"
    )
    return columns


def read_observations_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV shards written by ``write_observations_csv`` with the written columns' schema."""
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(f"{folder}/csv")

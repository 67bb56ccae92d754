"""Versioned table publishing with an append-only pointer log.

Each publish writes the data to a folder of its own (``data/version=<v>/attempt=<id>``), and only then
appends one row to the pointer log. Readers follow the newest pointer, so they never see a half-written
version; republishing a version writes a new attempt and moves the pointer to it, and a run that stops
before its pointer row leaves the previous complete version in place.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

POINTER_SCHEMA = StructType(
    [
        StructField("version", IntegerType(), False),
        StructField("attempt", StringType(), False),
        StructField("published_at_us", LongType(), False),
    ]
)


def publish_version(df: DataFrame, base: str, version: int) -> str:
    """Write ``df`` as ``version`` below ``base`` and then advance the pointer; returns the data folder."""
    attempt = uuid.uuid4().hex
    folder = f"{base}/data/version={version}/attempt={attempt}"
    df.write.mode("errorifexists").parquet(folder)
    spark = df.sparkSession
    pointer = spark.createDataFrame([(version, attempt, 0)], POINTER_SCHEMA).withColumn(
        "published_at_us", F.unix_micros(F.current_timestamp())
    )
    pointer.coalesce(1).write.mode("append").parquet(f"{base}/pointers")
    return folder


def read_latest(spark: SparkSession, base: str, schema: StructType | None = None) -> DataFrame:
    """Read the newest published version (highest version, then latest publish) with a version column."""
    latest = (
        spark.read.schema(POINTER_SCHEMA)
        .parquet(f"{base}/pointers")
        .orderBy(F.col("version").desc(), F.col("published_at_us").desc())
        .limit(1)
        .collect()
    )
    if not latest:
        raise FileNotFoundError(f"no version published under {base}")
    version, attempt = latest[0]["version"], latest[0]["attempt"]
    reader = spark.read.schema(schema) if schema is not None else spark.read
    data = reader.parquet(f"{base}/data/version={version}/attempt={attempt}")
    return data.withColumn("version", F.lit(version).cast("int"))

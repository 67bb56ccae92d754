"""Release cleaning: raw observation lines to canonical observations plus a reject table.

An observation key is (variable, place, date, method, unit, period). Grouping on the key treats
nulls as equal, which is the semantics publishers expect. Conflicting lines of one key are resolved
with ``max_by`` on the line position, which aggregates partially on the map side, so a hot place or
variable never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.functions.values import blank_to_null, is_missing_token, parse_value_text

OBS_KEY = ["variable", "place", "date", "method", "unit", "period"]
RAW_KEY = [
    "variable_measured",
    "observation_about",
    "observation_date",
    "measurement_method",
    "unit",
    "observation_period",
]
REJECT_REASONS = ["missing_variable", "missing_place", "missing_date", "missing_value", "unparseable_value"]


def tidy_release_rows(obs: DataFrame, release: str) -> DataFrame:
    """Trim the text fields of one release, parse values and label each row's first failure."""
    parsed = parse_value_text(F.col("value_text"))
    rows = obs.filter(F.col("release") == release).select(
        "obs_id",
        "release",
        "source_file",
        "line_no",
        blank_to_null(F.col("variable_measured")).alias("variable"),
        blank_to_null(F.col("observation_about")).alias("place"),
        blank_to_null(F.col("observation_date")).alias("date"),
        blank_to_null(F.col("measurement_method")).alias("method"),
        blank_to_null(F.col("unit")).alias("unit"),
        blank_to_null(F.col("observation_period")).alias("period"),
        "value_text",
        "scaling_factor",
        parsed.alias("parsed"),
    )
    reason = (
        F.when(F.col("variable").isNull(), "missing_variable")
        .when(F.col("place").isNull(), "missing_place")
        .when(F.col("date").isNull(), "missing_date")
        .when(F.col("parsed.reason") == "missing", "missing_value")
        .when(F.col("parsed.reason") == "unparseable", "unparseable_value")
    )
    return rows.withColumn("reason", reason).withColumn("value", F.col("parsed.value")).drop("parsed")


def accepted_observations(tidy: DataFrame) -> DataFrame:
    """One row per observation key among accepted rows; the greatest (source_file, line_no) wins."""
    winner = F.max_by(
        F.struct("value", "scaling_factor"),
        F.struct("source_file", "line_no", "obs_id"),
    )
    return (
        tidy.filter(F.col("reason").isNull())
        .groupBy(*OBS_KEY)
        .agg(winner.alias("w"))
        .select(*OBS_KEY, F.col("w.value").alias("value"), F.col("w.scaling_factor").alias("scaling_factor"))
    )


def rejected_rows(tidy: DataFrame) -> DataFrame:
    """Rows that cannot become observations, with the reason and the raw payload."""
    return tidy.filter(F.col("reason").isNotNull()).select(
        F.col("source_file").alias("source"),
        F.col("line_no").alias("row"),
        "obs_id",
        "reason",
        F.to_json(F.struct(*OBS_KEY, "value_text", "scaling_factor")).alias("payload"),
    )



def clean_release(obs: DataFrame, release: str) -> DataFrame:
    """Clean canonical observations of one release (lazy; nothing is written)."""
    return accepted_observations(tidy_release_rows(obs, release))


def reject_counts(tidy: DataFrame) -> DataFrame:
    """Rows per reject reason, for reasons that occur."""
    return tidy.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))


def keep_last_per_key(obs: DataFrame) -> DataFrame:
    """The last written raw row of each (release, key): greatest (source_file, line_no), then obs_id."""
    key = ["release", *RAW_KEY]
    return obs.groupBy(*key).agg(
        F.max_by("obs_id", F.struct("source_file", "line_no", "obs_id")).alias("obs_id")
    ).select("obs_id", *key)


def preferred_record(obs: DataFrame, release: str) -> DataFrame:
    """Per series point prefer a row with a method, then the latest file, then the longest value text."""
    order = F.struct(
        F.col("measurement_method").isNotNull(),
        F.col("source_file"),
        F.coalesce(F.length("value_text"), F.lit(0)),
        F.col("obs_id"),
    )
    return (
        obs.filter(F.col("release") == release)
        .groupBy("variable_measured", "observation_about", "observation_date")
        .agg(F.max_by(F.struct("obs_id", "value_text"), order).alias("w"))
        .select(
            F.col("variable_measured").alias("variable"),
            F.col("observation_about").alias("place"),
            F.col("observation_date").alias("date"),
            F.col("w.obs_id").alias("obs_id"),
            F.col("w.value_text").alias("value_text"),
        )
    )


def clean_numbers(obs: DataFrame) -> DataFrame:
    """Every raw row's parsed value, the value rounded half-even to 2 places and a failure reason."""
    p = parse_value_text(F.col("value_text"))
    return obs.select(
        "obs_id",
        p["value"].alias("value"),
        F.bround(p["value"], 2).alias("value_rounded"),
        p["reason"].alias("reason"),
    )


def drop_missing(obs: DataFrame) -> DataFrame:
    """Null out placeholder value texts and keep rows whose required fields are all present."""
    t = F.trim("value_text")
    cleaned = F.when(~is_missing_token(t), t)
    return (
        obs.select(
            "obs_id", "variable_measured", "observation_about", "observation_date", cleaned.alias("value_text")
        )
        .filter(
            F.col("variable_measured").isNotNull()
            & F.col("observation_about").isNotNull()
            & F.col("observation_date").isNotNull()
            & F.col("value_text").isNotNull()
        )
        .select("obs_id", "value_text")
    )


def rescale_units(observations: DataFrame, unit_map: DataFrame) -> DataFrame:
    """Apply scaling factors and a (unit, canonical_unit, multiplier) table to observation values.

    The unit map is a small dimension table; units absent from it are kept with multiplier 1.
    """
    joined = observations.join(F.broadcast(unit_map), on="unit", how="left")
    scaled = (
        F.col("value") * F.coalesce(F.col("scaling_factor"), F.lit(1.0)) * F.coalesce(F.col("multiplier"), F.lit(1.0))
    )
    return joined.select(
        *OBS_KEY,
        scaled.alias("scaled_value"),
        F.when(F.col("unit").isNull(), F.lit(None).cast("string"))
        .otherwise(F.coalesce(F.col("canonical_unit"), F.col("unit")))
        .alias("canonical_unit"),
    )

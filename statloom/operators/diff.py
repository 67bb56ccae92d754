"""Release comparison: label observation keys, summarise per variable and series, and gate a release.

Both releases are tagged and unioned, then grouped once on the six-part key. A single aggregation
replaces a full outer join: one shuffle, null key parts grouped together, and map-side partial
aggregation of counts and payload sets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statloom.operators.release import OBS_KEY, RAW_KEY

DIFF_LABELS = ["added", "deleted", "modified", "same"]


def diff_observations(obs: DataFrame, previous: str, current: str) -> DataFrame:
    """One row per key of either release: diff label and the row counts on each side.

    The payload (value_text, scaling_factor) is compared as text, so ``1`` differs from ``1.0``. A key
    is ``same`` when the sets of distinct payloads agree, ``modified`` otherwise.
    """
    payload = F.to_json(F.struct(F.col("value_text"), F.col("scaling_factor")))
    rows = obs.filter(F.col("release").isin(previous, current)).select(
        *[F.col(r).alias(o) for r, o in zip(RAW_KEY, OBS_KEY)],
        (F.col("release") == previous).alias("is_prev"),
        payload.alias("payload"),
    )
    grouped = rows.groupBy(*OBS_KEY).agg(
        F.count_if(F.col("is_prev")).alias("prev_count"),
        F.count_if(~F.col("is_prev")).alias("curr_count"),
        F.array_sort(F.collect_set(F.when(F.col("is_prev"), F.col("payload")))).alias("prev_set"),
        F.array_sort(F.collect_set(F.when(~F.col("is_prev"), F.col("payload")))).alias("curr_set"),
    )
    label = (
        F.when(F.col("prev_count") == 0, "added")
        .when(F.col("curr_count") == 0, "deleted")
        .when(F.col("prev_set") == F.col("curr_set"), "same")
        .otherwise("modified")
    )
    return grouped.select(*OBS_KEY, label.alias("diff"), "prev_count", "curr_count")


def point_summary(diff: DataFrame) -> DataFrame:
    """Keys per label and in total for each variable; a null variable is its own group."""
    counts = [F.count_if(F.col("diff") == lbl).alias(lbl) for lbl in DIFF_LABELS]
    return diff.groupBy("variable").agg(*counts).withColumn(
        "total", F.col("added") + F.col("deleted") + F.col("modified") + F.col("same")
    )


def series_summary(diff: DataFrame) -> DataFrame:
    """Per (variable, place) series: point counts per label and the series status."""
    counts = [F.count_if(F.col("diff") == lbl).alias(lbl) for lbl in DIFF_LABELS]
    total = F.col("added") + F.col("deleted") + F.col("modified") + F.col("same")
    status = (
        F.when(F.col("added") == total, "added")
        .when(F.col("deleted") == total, "deleted")
        .when(F.col("same") == total, "same")
        .otherwise("modified")
    )
    return diff.groupBy("variable", "place").agg(*counts).withColumn("status", status)


@dataclass(frozen=True)
class Check:
    """One release check: ``name`` is DELETED_COUNT, MODIFIED_COUNT, ADDED_COUNT or UNMODIFIED_COUNT."""

    name: str
    threshold: float | None = None


DEFAULT_CHECKS = (
    Check("DELETED_COUNT", 1000),
    Check("MODIFIED_COUNT"),
    Check("ADDED_COUNT"),
    Check("UNMODIFIED_COUNT"),
)

_COLUMN_OF = {"MODIFIED_COUNT": "modified", "ADDED_COUNT": "added", "UNMODIFIED_COUNT": "same"}


def validate_summary(summary: DataFrame, checks: tuple[Check, ...] = DEFAULT_CHECKS) -> DataFrame:
    """Evaluate the checks on a per-variable diff summary; one (test, status, message) row per check.

    DELETED_COUNT fails when total deletions exceed its threshold. The other checks fail when their
    count takes more than one distinct value across variables. All statistics come from one
    aggregation pass; the report is built from that single row without collecting it.
    """
    stats = summary.agg(
        F.sum("deleted").alias("deleted_total"),
        *[F.count_distinct(c).alias(f"{c}_values") for c in ("modified", "added", "same")],
    )
    reports = []
    for check in checks:
        if check.name == "DELETED_COUNT":
            limit = float(check.threshold if check.threshold is not None else 0)
            failed = F.coalesce(F.col("deleted_total"), F.lit(0)) > F.lit(limit)
            message = F.format_string(
                "DELETED_COUNT: %d deleted points exceed the threshold of %s",
                F.coalesce(F.col("deleted_total"), F.lit(0)),
                F.lit(f"{limit:g}"),
            )
        elif check.name in _COLUMN_OF:
            col = _COLUMN_OF[check.name]
            failed = F.col(f"{col}_values") > 1
            message = F.format_string(
                f"{check.name}: {col} counts differ between variables (%d distinct values)",
                F.col(f"{col}_values"),
            )
        else:
            raise ValueError(f"unknown check {check.name}")
        reports.append(
            F.struct(
                F.lit(check.name).alias("test"),
                F.when(failed, "FAILED").otherwise("PASSED").alias("status"),
                F.when(failed, message).otherwise(F.lit("")).alias("message"),
            )
        )
    return stats.select(F.explode(F.array(*reports)).alias("r")).select("r.*")


def sample_per_group(diff: DataFrame, k: int = 3) -> DataFrame:
    """Per (variable, diff): key count, up to ``k`` example places, and earliest, latest and one other date.

    Examples are the places with the smallest hash, so the choice is stable across runs. The
    ``row_number() <= k`` filter is planned as a partial group limit before the shuffle, which keeps
    even a hot group cheap.
    """
    from pyspark.sql import Window

    group = ["variable", "diff"]
    sizes = diff.groupBy(*group).agg(
        F.count(F.lit(1)).alias("size"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )

    def top_by_hash(column: str, n: int) -> DataFrame:
        distinct = diff.filter(F.col(column).isNotNull()).select(*group, column).distinct()
        w = Window.partitionBy(*group).orderBy(F.xxhash64(column), F.col(column))
        return (
            distinct.withColumn("rn", F.row_number().over(w))
            .filter(F.col("rn") <= n)
            .groupBy(*group)
            .agg(F.array_sort(F.collect_list(column)).alias(f"{column}_top"))
        )

    places = top_by_hash("place", k)
    dates = top_by_hash("date", 3)
    out = sizes.join(places, group, "left").join(dates, group, "left")
    other = F.try_element_at(
        F.filter(
            F.coalesce(F.col("date_top"), F.array().cast("array<string>")),
            lambda d: (d != F.col("first_date")) & (d != F.col("last_date")),
        ),
        F.lit(1),
    )
    date_list = F.array_sort(
        F.array_distinct(F.filter(F.array(F.col("first_date"), F.col("last_date"), other), lambda d: d.isNotNull()))
    )
    return out.select(
        *group,
        "size",
        F.coalesce(F.col("place_top"), F.array().cast("array<string>")).alias("places"),
        date_list.alias("dates"),
    )


def compare_key_sets(obs: DataFrame, previous: str, current: str) -> DataFrame:
    """Series keys (variable, place) of two releases: in both, or only in one."""
    keys = obs.filter(
        F.col("release").isin(previous, current)
        & F.col("variable_measured").isNotNull()
        & F.col("observation_about").isNotNull()
    )
    grouped = keys.groupBy(
        F.col("variable_measured").alias("variable"), F.col("observation_about").alias("place")
    ).agg(
        F.max((F.col("release") == previous).cast("int")).alias("p"),
        F.max((F.col("release") == current).cast("int")).alias("c"),
    )
    side = F.when((F.col("p") == 1) & (F.col("c") == 1), "both").when(F.col("p") == 1, "previous_only").otherwise(
        "current_only"
    )
    return grouped.select("variable", "place", side.alias("side"))


def union_vintages(frames: list[DataFrame]) -> DataFrame:
    """Append tables whose columns differ; missing columns become null; exact repeats appear once."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.distinct()

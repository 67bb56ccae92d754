"""Release jobs: import a release, report rejects, diff two releases, gate and publish them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from statloom.operators import diff as diffops
from statloom.operators import release as rel
from statloom.operators import reshape as ro
from statloom.runtime import work_dir
from statloom.sources import observations_csv, snapshot
from statloom.sources.tables import read_table

PREVIOUS = "2025-12"
CURRENT = "2026-06"

OBSERVATION_SCHEMA = StructType(
    [StructField(c, StringType()) for c in rel.OBS_KEY]
    + [StructField("value", DoubleType()), StructField("scaling_factor", DoubleType())]
)

# Shared SQL pieces (DuckDB) that state the cleaning rules of a release.
_TIDY_SQL = r"""
t AS (
  SELECT obs_id, release, source_file, line_no,
         NULLIF(trim(variable_measured), '') AS variable,
         NULLIF(trim(observation_about), '') AS place,
         NULLIF(trim(observation_date), '') AS date,
         NULLIF(trim(measurement_method), '') AS method,
         NULLIF(trim(unit), '') AS unit,
         NULLIF(trim(observation_period), '') AS period,
         trim(value_text) AS vt, scaling_factor
  FROM obs_records WHERE release = '{release}'),
p AS (
  SELECT *, replace(regexp_replace(vt, '\s+[A-Za-z]+$', ''), ',', '') AS num FROM t),
v AS (
  SELECT *,
    CASE WHEN vt IS NULL OR vt = '' OR vt IN (':', '(X)', '**', 'N', '-', '...') THEN 'missing'
         WHEN NOT regexp_matches(num, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'unparseable'
    END AS why,
    CASE WHEN regexp_matches(num, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
         THEN CAST(num AS DOUBLE) END AS num_value
  FROM p),
r AS (
  SELECT *, CASE WHEN variable IS NULL THEN 'missing_variable'
                 WHEN place IS NULL THEN 'missing_place'
                 WHEN date IS NULL THEN 'missing_date'
                 WHEN why = 'missing' THEN 'missing_value'
                 WHEN why = 'unparseable' THEN 'unparseable_value' END AS reason
  FROM v),
clean AS (
  SELECT variable, place, date, method, unit, period, num_value AS value, scaling_factor
  FROM (SELECT *, row_number() OVER (PARTITION BY variable, place, date, method, unit, period
                                     ORDER BY source_file DESC, line_no DESC, obs_id DESC) AS rn
        FROM r WHERE reason IS NULL)
  WHERE rn = 1)
"""


def clean_release_sql(release: str = CURRENT) -> str:
    """WITH-clause pieces whose ``clean`` relation is the cleaned release."""
    return _TIDY_SQL.format(release=release)


IMPORT_RELEASE_OBSERVATIONS_SQL = "WITH " + clean_release_sql() + " SELECT * FROM clean"

REJECT_REPORT_SQL = (
    "WITH " + clean_release_sql() + " SELECT reason, count(*) AS rows FROM r WHERE reason IS NOT NULL GROUP BY reason"
)

PROFILE_IMPORT_SQL = (
    "WITH "
    + clean_release_sql()
    + """ SELECT substr(date, 1, 4) AS year, count(*) AS observations,
    count(DISTINCT place) AS places, count(DISTINCT variable) AS variables FROM clean GROUP BY 1"""
)

CLEAN_NUMBERS_SQL = r"""
WITH t AS (SELECT obs_id, trim(value_text) AS vt FROM obs_records),
p AS (SELECT *, replace(regexp_replace(vt, '\s+[A-Za-z]+$', ''), ',', '') AS num FROM t),
v AS (SELECT obs_id,
        CASE WHEN vt IS NULL OR vt = '' OR vt IN (':', '(X)', '**', 'N', '-', '...') THEN 'missing'
             WHEN NOT regexp_matches(num, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN 'unparseable'
        END AS reason,
        num FROM p)
SELECT obs_id,
       CASE WHEN reason IS NULL THEN CAST(num AS DOUBLE) END AS value,
       CASE WHEN reason IS NULL THEN round_even(CAST(num AS DOUBLE), 2) END AS value_rounded,
       reason
FROM v
"""

DROP_MISSING_SQL = r"""
SELECT obs_id, trim(value_text) AS value_text FROM obs_records
WHERE variable_measured IS NOT NULL AND observation_about IS NOT NULL AND observation_date IS NOT NULL
  AND trim(value_text) IS NOT NULL AND trim(value_text) NOT IN ('', ':', '(X)', '**', 'N', '-', '...')
"""

KEEP_LAST_PER_KEY_SQL = """
SELECT obs_id, release, variable_measured, observation_about, observation_date, measurement_method, unit,
       observation_period
FROM (SELECT *, row_number() OVER (PARTITION BY release, variable_measured, observation_about, observation_date,
             measurement_method, unit, observation_period ORDER BY source_file DESC, line_no DESC, obs_id DESC) rn
      FROM obs_records) WHERE rn = 1
"""

PREFERRED_RECORD_SQL = """
SELECT variable_measured AS variable, observation_about AS place, observation_date AS date, obs_id, value_text
FROM (SELECT *, row_number() OVER (PARTITION BY variable_measured, observation_about, observation_date
             ORDER BY (measurement_method IS NOT NULL) DESC, source_file DESC, coalesce(length(value_text), 0) DESC,
                      obs_id DESC) rn
      FROM obs_records WHERE release = '2026-06') WHERE rn = 1
"""

DIFF_RELEASES_SQL = """
WITH k AS (
  SELECT variable_measured AS variable, observation_about AS place, observation_date AS date,
         measurement_method AS method, unit, observation_period AS period, release,
         coalesce(value_text, '<null>') || '|' || coalesce(CAST(scaling_factor AS VARCHAR), '<null>') AS payload
  FROM obs_records WHERE release IN ('2025-12', '2026-06')),
g AS (
  SELECT variable, place, date, method, unit, period,
         count(*) FILTER (WHERE release = '2025-12') AS prev_count,
         count(*) FILTER (WHERE release = '2026-06') AS curr_count,
         list_sort(list_distinct(list(payload) FILTER (WHERE release = '2025-12'))) AS ps,
         list_sort(list_distinct(list(payload) FILTER (WHERE release = '2026-06'))) AS cs
  FROM k GROUP BY ALL)
SELECT variable, place, date, method, unit, period,
       CASE WHEN prev_count = 0 THEN 'added' WHEN curr_count = 0 THEN 'deleted'
            WHEN ps = cs THEN 'same' ELSE 'modified' END AS diff,
       prev_count, curr_count
FROM g
"""

DIFF_POINT_SUMMARY_SQL = (
    "WITH d AS ("
    + DIFF_RELEASES_SQL
    + """) SELECT variable, count(*) FILTER (WHERE diff = 'added') AS added,
  count(*) FILTER (WHERE diff = 'deleted') AS deleted, count(*) FILTER (WHERE diff = 'modified') AS modified,
  count(*) FILTER (WHERE diff = 'same') AS same, count(*) AS total FROM d GROUP BY variable"""
)

DIFF_SERIES_SUMMARY_SQL = (
    "WITH d AS ("
    + DIFF_RELEASES_SQL
    + """), s AS (SELECT variable, place, count(*) FILTER (WHERE diff = 'added') AS added,
  count(*) FILTER (WHERE diff = 'deleted') AS deleted, count(*) FILTER (WHERE diff = 'modified') AS modified,
  count(*) FILTER (WHERE diff = 'same') AS same, count(*) AS n FROM d GROUP BY variable, place)
  SELECT variable, place, added, deleted, modified, same,
    CASE WHEN added = n THEN 'added' WHEN deleted = n THEN 'deleted' WHEN same = n THEN 'same'
         ELSE 'modified' END AS status FROM s"""
)

COMPARE_KEY_SETS_SQL = """
SELECT variable_measured AS variable, observation_about AS place,
  CASE WHEN bool_or(release = '2025-12') AND bool_or(release = '2026-06') THEN 'both'
       WHEN bool_or(release = '2025-12') THEN 'previous_only' ELSE 'current_only' END AS side
FROM obs_records
WHERE release IN ('2025-12', '2026-06') AND variable_measured IS NOT NULL AND observation_about IS NOT NULL
GROUP BY 1, 2
"""

UNION_VINTAGES_SQL = """
SELECT DISTINCT * FROM (
  SELECT release, variable_measured, observation_about, observation_date, value_text,
         CAST(NULL AS VARCHAR) AS unit, CAST(NULL AS DOUBLE) AS scaling_factor
  FROM obs_records WHERE release = '2025-12'
  UNION ALL
  SELECT release, variable_measured, observation_about, observation_date, value_text, unit, scaling_factor
  FROM obs_records WHERE release = '2026-06')
"""


def observations_of(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Cleaned observations of one release, computed lazily from the raw table."""
    return rel.clean_release(read_table(spark, data_dir, "obs_records"), release)


def import_release(spark: SparkSession, obs: DataFrame, out_dir: str, release: str) -> dict[str, int]:
    """Write the observations (partitioned by release), the rejects and the per-reason counts.

    The reject counts are gathered with ``DataFrame.observe`` while the rejects are written, so the
    raw rows are not scanned an extra time for them.
    """
    tidy = rel.tidy_release_rows(obs, release)
    (
        rel.accepted_observations(tidy)
        .withColumn("release", F.lit(release))
        .write.mode("overwrite")
        .partitionBy("release")
        .parquet(f"{out_dir}/observations")
    )
    seen = Observation("rejects")
    metrics = [F.count_if(F.col("reason") == r).alias(r) for r in rel.REJECT_REASONS]
    rel.rejected_rows(tidy).observe(seen, *metrics).write.mode("overwrite").parquet(f"{out_dir}/rejects")
    counts = {k: int(v) for k, v in seen.get.items()}
    spark.createDataFrame(
        [(k, v) for k, v in counts.items() if v > 0], "reason string, rows bigint"
    ).coalesce(1).write.mode("overwrite").parquet(f"{out_dir}/reject_counts")
    return counts


def import_release_observations(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Import one release into a fresh folder and return its observations read back."""
    out = work_dir(spark, "import_release")
    import_release(spark, read_table(spark, data_dir, "obs_records"), out, release)
    schema = StructType(OBSERVATION_SCHEMA.fields + [StructField("release", StringType())])
    return (
        spark.read.schema(schema)
        .parquet(f"{out}/observations")
        .filter(F.col("release") == release)
        .drop("release")
    )


def reject_report(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Rows rejected per reason, first failure winning."""
    return rel.reject_counts(rel.tidy_release_rows(read_table(spark, data_dir, "obs_records"), release))


def profile_import(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Observations, distinct places and distinct variables per year of a cleaned release."""
    obs = observations_of(spark, data_dir, release)
    return obs.groupBy(F.substring("date", 1, 4).alias("year")).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_distinct("place").alias("places"),
        F.count_distinct("variable").alias("variables"),
    )


def clean_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.clean_numbers(read_table(spark, data_dir, "obs_records"))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.drop_missing(read_table(spark, data_dir, "obs_records"))


def keep_last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return rel.keep_last_per_key(read_table(spark, data_dir, "obs_records"))


def preferred_record(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    return rel.preferred_record(read_table(spark, data_dir, "obs_records"), release)


UNIT_MULTIPLIERS = [("MetricTon", "Kilogram", 1000.0), ("KilowattHour", "KilowattHour", 1.0)]


def rescale_units(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Observation values in canonical units, via a unit multiplier table."""
    unit_map = spark.createDataFrame(UNIT_MULTIPLIERS, "unit string, canonical_unit string, multiplier double")
    return rel.rescale_units(observations_of(spark, data_dir, release), unit_map)


def _diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return diffops.diff_observations(read_table(spark, data_dir, "obs_records"), PREVIOUS, CURRENT)


def diff_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _diff(spark, data_dir)


def diff_point_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diffops.point_summary(_diff(spark, data_dir))


def diff_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diffops.series_summary(_diff(spark, data_dir))


def validate_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the diff, its summaries and the validation report into one folder; return the report.

    The diff is written once and both summaries are computed from the written table, so the raw
    releases are compared a single time.
    """
    out = work_dir(spark, "validate_release")
    _diff(spark, data_dir).write.mode("overwrite").parquet(f"{out}/diff")
    diff = spark.read.parquet(f"{out}/diff")
    diffops.point_summary(diff).write.mode("overwrite").parquet(f"{out}/point_summary")
    diffops.series_summary(diff).write.mode("overwrite").parquet(f"{out}/series_summary")
    summary = spark.read.parquet(f"{out}/point_summary")
    diffops.validate_summary(summary).coalesce(1).write.mode("overwrite").parquet(f"{out}/validation")
    return spark.read.parquet(f"{out}/validation")


def sample_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return diffops.sample_per_group(_diff(spark, data_dir))


def compare_key_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return diffops.compare_key_sets(read_table(spark, data_dir, "obs_records"), PREVIOUS, CURRENT)


def union_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The older release with four columns and the newer with six, appended into one table."""
    obs = read_table(spark, data_dir, "obs_records")
    base = ["release", "variable_measured", "observation_about", "observation_date", "value_text"]
    older = obs.filter(F.col("release") == PREVIOUS).select(*base)
    newer = obs.filter(F.col("release") == CURRENT).select(*base, "unit", "scaling_factor")
    return diffops.union_vintages([older, newer]).select(*base, "unit", "scaling_factor")


def publish_release_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the previous release as version 1 and the current as version 2; read the latest back."""
    base = work_dir(spark, "release_snapshots")
    snapshot.publish_version(observations_of(spark, data_dir, PREVIOUS), base, 1)
    snapshot.publish_version(observations_of(spark, data_dir, CURRENT), base, 2)
    return snapshot.read_latest(spark, base, OBSERVATION_SCHEMA)


def render_observations_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current release as CSV shards with a template and read the written rows back."""
    folder = work_dir(spark, "observations_csv")
    obs = observations_of(spark, data_dir, CURRENT)
    columns = observations_csv.write_observations_csv(obs, folder)
    schema = StructType([f for f in OBSERVATION_SCHEMA.fields if f.name in columns])
    back = observations_csv.read_observations_csv(spark, folder, schema)
    return back.select("variable", "place", "date", "value")


def derive_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISO period, first and last day covered and day count of every distinct observation date."""
    from statloom.functions.dates import period_struct

    dates = (
        read_table(spark, data_dir, "obs_records")
        .select(F.trim("observation_date").alias("date"))
        .filter(F.col("date").isNotNull())
        .distinct()
    )
    p = period_struct(F.col("date"))
    return dates.select("date", p["period"].alias("period"), p["start_date"].alias("start_date"),
                        p["end_date"].alias("end_date"), p["days"].alias("days"))


DERIVE_PERIODS_SQL = r"""
WITH d AS (SELECT DISTINCT trim(observation_date) AS date FROM obs_records WHERE observation_date IS NOT NULL),
s AS (SELECT date,
  CASE WHEN regexp_matches(date, '^[0-9]{4}$') THEN try_strptime(date || '-01-01', '%Y-%m-%d')
       WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}$') THEN try_strptime(date || '-01', '%Y-%m-%d')
       WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(date, '%Y-%m-%d') END::DATE AS start_date,
  CASE WHEN regexp_matches(date, '^[0-9]{4}$') THEN 'P1Y' WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}$') THEN 'P1M'
       WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN 'P1D' END AS p FROM d),
e AS (SELECT date, CASE WHEN start_date IS NOT NULL THEN p END AS period, start_date,
  CASE p WHEN 'P1Y' THEN (start_date + INTERVAL 1 YEAR - INTERVAL 1 DAY)::DATE
         WHEN 'P1M' THEN last_day(start_date) WHEN 'P1D' THEN start_date END AS end_date FROM s)
SELECT date, period, start_date, end_date, CAST(date_diff('day', start_date, end_date) + 1 AS INTEGER) AS days FROM e
"""


PERIOD_CATEGORIES = ("P1Y", "P1M", "P3M")


def split_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned current observations with the value routed to one column per observation period
    (``value_P1Y``, ``value_P1M``, ``value_P3M``) and ``value_no_period`` for a missing period;
    every row is kept and other periods leave all four columns null."""
    obs = observations_of(spark, data_dir)
    split = ro.split_by_category(obs, "period", "value", PERIOD_CATEGORIES, null_column="value_no_period")
    return split.select(*rel.OBS_KEY, *[f"value_{p}" for p in PERIOD_CATEGORIES], "value_no_period")


SPLIT_BY_CATEGORY_SQL = (
    "WITH "
    + clean_release_sql()
    + " SELECT variable, place, date, method, unit, period, "
    + ", ".join(f"CASE WHEN period = '{p}' THEN value END AS value_{p}" for p in PERIOD_CATEGORIES)
    + ", CASE WHEN period IS NULL THEN value END AS value_no_period FROM clean"
)


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series dimension of both releases: each (variable, place) pair once, missing places kept."""
    raw = read_table(spark, data_dir, "obs_records")
    keys = [F.col("variable_measured").alias("variable"), F.col("observation_about").alias("place")]
    previous = raw.filter(F.col("release") == PREVIOUS).select(*keys)
    current = raw.filter(F.col("release") == CURRENT).select(*keys)
    return previous.unionByName(current).distinct()


UNION_DISTINCT_SQL = f"""
SELECT DISTINCT variable_measured AS variable, observation_about AS place FROM obs_records
WHERE release IN ('{PREVIOUS}', '{CURRENT}')
"""


def slice_per_file(df: DataFrame, file: str, order: list[str], skip: int, cap: int) -> DataFrame:
    """Per ``file``, skip the first ``skip`` rows in ``order`` and keep at most the next ``cap``.

    A one-step window would sort a whole file in one task, however large. Here each input
    partition first keeps its own first ``skip + cap`` rows per file, so the per-file window
    that follows sees at most that many rows from every partition.
    """
    keep = skip + cap
    tagged = df.withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy(file, "_part").orderBy(*order)
    head = tagged.withColumn("_rn", F.row_number().over(local)).filter(F.col("_rn") <= keep).drop("_rn", "_part")
    per_file = Window.partitionBy(file).orderBy(*order)
    return head.withColumn("row_in_file", F.row_number().over(per_file)).filter(
        F.col("row_in_file").between(skip + 1, keep)
    )


def slice_rows(spark: SparkSession, data_dir: str, skip: int = 1, cap: int = 100) -> DataFrame:
    """Per source file, the raw lines after the first ``skip`` (by line number, then record id),
    at most ``cap`` of them: a bounded sample of every file for inspection."""
    raw = read_table(spark, data_dir, "obs_records")
    return slice_per_file(raw, "source_file", ["line_no", "obs_id"], skip, cap)


SLICE_ROWS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY line_no, obs_id) AS row_in_file
               FROM obs_records) WHERE row_in_file BETWEEN 2 AND 101
"""


def sort_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned current observations in (variable, place, date) order, nulls first, for stable files."""
    return observations_of(spark, data_dir).orderBy("variable", "place", "date", "method", "unit", "period")


SORT_OUTPUT_SQL = IMPORT_RELEASE_OBSERVATIONS_SQL

CANONICAL_NAMES = {
    "variable_measured": "variableMeasured",
    "observation_about": "observationAbout",
    "observation_date": "observationDate",
    "value_text": "value",
    "measurement_method": "measurementMethod",
    "unit": "unit",
    "observation_period": "observationPeriod",
    "scaling_factor": "scalingFactor",
}


def project_rename(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Raw rows of one release with only the observation columns, renamed to their canonical names."""
    raw = read_table(spark, data_dir, "obs_records").filter(F.col("release") == release)
    return raw.select(*CANONICAL_NAMES).withColumnsRenamed(CANONICAL_NAMES)


PROJECT_RENAME_SQL = (
    "SELECT "
    + ", ".join(f'{k} AS "{v}"' for k, v in CANONICAL_NAMES.items())
    + f" FROM obs_records WHERE release = '{CURRENT}'"
)


OBSERVATION_TEMPLATE = """
Node: E:obs->E0
typeOf: dcs:StatVarObservation
variableMeasured: C:obs->variable
observationAbout: C:obs->place
observationDate: C:obs->date
value: C:obs->value
measurementMethod: C:obs->method
unit: C:obs->unit
observationPeriod: C:obs->period
"""


def observation_node_id(key: list[str]) -> F.Column:
    """A stable node id of an observation: 'dc/o/' and the SHA-256 of its key parts."""
    return F.concat(F.lit("dc/o/"), F.sha2(F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("")) for c in key]), 256))


def expand_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned current observations expanded into graph triples by the observation template."""
    tpl = ro.parse_template(OBSERVATION_TEMPLATE, observation_node_id(rel.OBS_KEY))
    return ro.expand_template(observations_of(spark, data_dir), tpl)


EXPAND_TEMPLATE_SQL = (
    "WITH "
    + clean_release_sql()
    + """, n AS (SELECT *, 'dc/o/' || sha256(concat_ws('|', coalesce(variable, ''), coalesce(place, ''), coalesce(date, ''),
                     coalesce(method, ''), coalesce(unit, ''), coalesce(period, ''))) AS subject FROM clean),
tr AS (SELECT subject, 'typeOf' AS predicate, 'dcs:StatVarObservation' AS object FROM n
      UNION ALL SELECT subject, 'variableMeasured', variable FROM n
      UNION ALL SELECT subject, 'observationAbout', place FROM n
      UNION ALL SELECT subject, 'observationDate', date FROM n
      UNION ALL SELECT subject, 'value', CAST(value AS VARCHAR) FROM n
      UNION ALL SELECT subject, 'measurementMethod', method FROM n
      UNION ALL SELECT subject, 'unit', unit FROM n
      UNION ALL SELECT subject, 'observationPeriod', period FROM n)
SELECT * FROM tr WHERE object IS NOT NULL"""
)


def keep_first_last(spark: SparkSession, data_dir: str, which: str = "first") -> DataFrame:
    """The first written raw row of each observation key per release: smallest (source_file,
    line_no, obs_id), the whole row kept."""
    raw = read_table(spark, data_dir, "obs_records")
    return ro.keep_first_last(raw, ["release", *rel.RAW_KEY], ["source_file", "line_no", "obs_id"], which)


KEEP_FIRST_LAST_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY release, variable_measured, observation_about, observation_date,
         measurement_method, unit, observation_period ORDER BY source_file, line_no, obs_id) AS rn
  FROM obs_records) WHERE rn = 1
"""

MEMBER_PLACE_TYPES = ("Country", "State", "County", "City")


def filter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned current observations of gazetteer countries, states, counties and cities, without
    derived aggregate rows (methods starting 'dcAggregate/'); rows without a method are kept."""
    places = read_table(spark, data_dir, "places").filter(F.col("place_type").isin(*MEMBER_PLACE_TYPES)).select("place_id")
    obs = observations_of(spark, data_dir)
    return ro.filter_members(obs, "place", keep=places, exclude=F.col("method").startswith("dcAggregate/"))


FILTER_MEMBERS_SQL = (
    "WITH "
    + clean_release_sql()
    + """ SELECT * FROM clean
WHERE place IN (SELECT place_id FROM places WHERE place_type IN ('Country', 'State', 'County', 'City'))
  AND NOT coalesce(starts_with(method, 'dcAggregate/'), false)"""
)

"""Daily grid jobs: area-weighted means, exceedance days, cell merging, ranges, heatwaves and SPI.

Every grouping here is keyed by a grid point or a 1-degree box and a period, so partial aggregation
happens before each shuffle and no group grows with the number of points. Per-point time windows
(heatwave runs, SPI accumulations) are partitioned by grid point, whose history is bounded by the
calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.cells import degree_grid_id, floor_box_id, s2_cell, cell_to_hex
from statloom.functions.spi import spi
from statloom.operators import reshape as ro
from statloom.operators.reshape import pivot_wide, unpivot_long
from statloom.sources.tables import read_table

BASELINE_YEARS = (2015, 2019)
PANEL_YEARS = (2015, 2024)
PM25_THRESHOLDS = [12, 35.5, 55.5, 150.5, 250.5]


def _grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "grid_daily")


def weighted_mean_by_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily pm25 per 1-degree box, weighted by cos(latitude), over the box's whole weight.

    The denominator counts every distinct grid point of the box, with data that day or not. Box
    totals have one row per occupied 1-degree box, at most 64,800 on the globe, so they are broadcast.
    """
    g = _grid(spark, data_dir).withColumn("parent", floor_box_id(F.col("latitude"), F.col("longitude")))
    w = F.cos(F.radians("latitude"))
    totals = (
        g.select("parent", "grid_id", "latitude")
        .distinct()
        .groupBy("parent")
        .agg(F.sum(F.cos(F.radians("latitude"))).alias("total_weight"))
    )
    sums = (
        g.filter(F.col("pm25").isNotNull())
        .groupBy("parent", "obs_day")
        .agg(F.sum(F.col("pm25") * w).alias("weighted"))
    )
    return sums.join(F.broadcast(totals), "parent").select(
        "parent", "obs_day", (F.col("weighted") / F.col("total_weight")).alias("pm25")
    )


WEIGHTED_MEAN_BY_PARENT_SQL = """
WITH g AS (SELECT *, CAST(floor(latitude) AS BIGINT) || '_' || CAST(floor(longitude) AS BIGINT) AS parent
           FROM grid_daily),
t AS (SELECT parent, sum(cos(radians(latitude))) AS tw FROM (SELECT DISTINCT parent, grid_id, latitude FROM g)
      GROUP BY parent)
SELECT g.parent, obs_day, sum(pm25 * cos(radians(latitude))) / any_value(t.tw) AS pm25
FROM g JOIN t USING (parent) WHERE pm25 IS NOT NULL GROUP BY g.parent, obs_day
"""


def exceedance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days above each pm25 threshold per grid point and year, with the annual mean and maximum."""
    g = _grid(spark, data_dir)
    counts = [
        F.count_if(F.col("pm25") > t).alias("days_above_" + str(t).replace(".", "_")) for t in PM25_THRESHOLDS
    ]
    return g.groupBy("grid_id", F.year("obs_day").alias("year")).agg(
        *counts, F.avg("pm25").alias("mean_pm25"), F.max("pm25").alias("max_pm25")
    )


EXCEEDANCE_DAYS_SQL = """
SELECT grid_id, CAST(year(obs_day) AS INTEGER) AS year,
  count(*) FILTER (WHERE pm25 > 12) AS days_above_12, count(*) FILTER (WHERE pm25 > 35.5) AS days_above_35_5,
  count(*) FILTER (WHERE pm25 > 55.5) AS days_above_55_5, count(*) FILTER (WHERE pm25 > 150.5) AS days_above_150_5,
  count(*) FILTER (WHERE pm25 > 250.5) AS days_above_250_5, avg(pm25) AS mean_pm25, max(pm25) AS max_pm25
FROM grid_daily GROUP BY 1, 2
"""


def aggregate_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily points merged into 1-degree cells with per-column rules, and input and output filters."""
    g = _grid(spark, data_dir).filter(F.col("precip_mm").between(0, 500))
    cells = g.groupBy(floor_box_id(F.col("latitude"), F.col("longitude")).alias("cell"), "obs_day").agg(
        F.sum("precip_mm").alias("precip_mm"),
        F.max("tmax_c").alias("tmax_c"),
        F.avg("pm25").alias("pm25"),
        F.avg("latitude").alias("latitude"),
        F.avg("longitude").alias("longitude"),
        F.count(F.lit(1)).alias("points"),
    )
    return cells.filter((F.col("points") >= 1) & (F.col("precip_mm") > 0))


AGGREGATE_TO_CELLS_SQL = """
SELECT CAST(floor(latitude) AS BIGINT) || '_' || CAST(floor(longitude) AS BIGINT) AS cell, obs_day,
  sum(precip_mm) AS precip_mm, max(tmax_c) AS tmax_c, avg(pm25) AS pm25, avg(latitude) AS latitude,
  avg(longitude) AS longitude, count(*) AS points
FROM grid_daily WHERE precip_mm BETWEEN 0 AND 500 GROUP BY 1, 2 HAVING count(*) >= 1 AND sum(precip_mm) > 0
"""


def annual_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest minus lowest monthly mean tmax per grid point and year."""
    monthly = (
        _grid(spark, data_dir)
        .groupBy("grid_id", F.year("obs_day").alias("year"), F.month("obs_day").alias("m"))
        .agg(F.avg("tmax_c").alias("t"))
        .filter(F.col("t").isNotNull())
    )
    return monthly.groupBy("grid_id", "year").agg((F.max("t") - F.min("t")).alias("range"))


ANNUAL_RANGE_SQL = """
WITH m AS (SELECT grid_id, CAST(year(obs_day) AS INTEGER) AS year, month(obs_day) AS m, avg(tmax_c) AS t
           FROM grid_daily GROUP BY 1, 2, 3)
SELECT grid_id, year, max(t) - min(t) AS range FROM m WHERE t IS NOT NULL GROUP BY 1, 2
"""


def group_max_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's pm25 replaced by the maximum of its grid point and month; every row kept."""
    g = _grid(spark, data_dir).withColumn("month", F.date_format("obs_day", "yyyy-MM"))
    w = Window.partitionBy("grid_id", "month")
    return g.select("grid_id", "obs_day", "month", F.max("pm25").over(w).alias("pm25_max"))


GROUP_MAX_FILL_SQL = """
SELECT grid_id, obs_day, strftime(obs_day, '%Y-%m') AS month,
       max(pm25) OVER (PARTITION BY grid_id, strftime(obs_day, '%Y-%m')) AS pm25_max
FROM grid_daily
"""


def heat_thresholds(grid: DataFrame) -> DataFrame:
    """Per grid point, the mean over baseline years of each year's July-August 85th tmax percentile."""
    summer = grid.filter(
        F.year("obs_day").between(*BASELINE_YEARS) & F.month("obs_day").isin(7, 8) & F.col("tmax_c").isNotNull()
    )
    yearly = summer.groupBy("grid_id", F.year("obs_day").alias("year")).agg(
        F.percentile("tmax_c", 0.85).alias("p85")
    )
    return yearly.groupBy("grid_id").agg(F.avg("p85").alias("threshold"))


def baseline_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    return heat_thresholds(_grid(spark, data_dir))


BASELINE_PERCENTILE_SQL = """
WITH y AS (SELECT grid_id, year(obs_day) AS y, quantile_cont(tmax_c, 0.85) AS p FROM grid_daily
           WHERE year(obs_day) BETWEEN 2015 AND 2019 AND month(obs_day) IN (7, 8) AND tmax_c IS NOT NULL
           GROUP BY 1, 2)
SELECT grid_id, avg(p) AS threshold FROM y GROUP BY 1
"""


def heatwave_stats(grid: DataFrame) -> DataFrame:
    """Yearly heatwave count, mean length and mean excess per grid point (2015-2024 all present).

    Runs are gaps and islands: for hot days ordered by date, the day number minus the row number is
    constant within a run of consecutive days. A run belongs to the year of its first day.
    """
    days = grid.select("grid_id", "obs_day", "tmax_c").dropDuplicates(["grid_id", "obs_day"])
    hot = (
        days.join(heat_thresholds(grid), "grid_id")
        .filter(F.col("tmax_c") > F.col("threshold"))
        .withColumn("excess", F.col("tmax_c") - F.col("threshold"))
    )
    w = Window.partitionBy("grid_id").orderBy("obs_day")
    island = F.datediff("obs_day", F.lit("1970-01-01")) - F.row_number().over(w)
    runs = (
        hot.withColumn("island", island)
        .groupBy("grid_id", "island")
        .agg(F.min("obs_day").alias("start"), F.count(F.lit(1)).alias("length"), F.sum("excess").alias("excess"))
        .filter(F.col("length") >= 2)
    )
    yearly = runs.groupBy("grid_id", F.year("start").alias("year")).agg(
        F.count(F.lit(1)).alias("heatwaves"),
        F.avg("length").alias("mean_length"),
        (F.sum("excess") / F.sum("length")).alias("mean_excess"),
    )
    panel = grid.select("grid_id").distinct().withColumn("year", F.explode(F.sequence(F.lit(PANEL_YEARS[0]), F.lit(PANEL_YEARS[1]))))
    return panel.join(yearly, ["grid_id", "year"], "left").select(
        "grid_id",
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("heatwaves"), F.lit(0)).cast("long").alias("heatwaves"),
        "mean_length",
        "mean_excess",
    )


def heatwave_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return heatwave_stats(_grid(spark, data_dir))


HEATWAVE_RUNS_SQL = (
    "WITH th AS ("
    + BASELINE_PERCENTILE_SQL
    + """),
d AS (SELECT DISTINCT ON (grid_id, obs_day) grid_id, obs_day, tmax_c FROM grid_daily),
h AS (SELECT d.grid_id, obs_day, tmax_c - threshold AS ex FROM d JOIN th USING (grid_id) WHERE tmax_c > threshold),
i AS (SELECT *, date_diff('day', DATE '1970-01-01', obs_day)
                - row_number() OVER (PARTITION BY grid_id ORDER BY obs_day) AS isl FROM h),
r AS (SELECT grid_id, min(obs_day) AS s, count(*) AS len, sum(ex) AS ex FROM i GROUP BY grid_id, isl
      HAVING count(*) >= 2),
y AS (SELECT grid_id, year(s) AS year, count(*) AS n, avg(len) AS ml, sum(ex) / sum(len) AS me FROM r GROUP BY 1, 2),
p AS (SELECT g.grid_id, CAST(yy AS INTEGER) AS year FROM (SELECT DISTINCT grid_id FROM grid_daily) g,
      range(2015, 2025) t(yy))
SELECT p.grid_id, p.year, coalesce(y.n, 0) AS heatwaves, y.ml AS mean_length, y.me AS mean_excess
FROM p LEFT JOIN y ON p.grid_id = y.grid_id AND p.year = y.year
"""
)


def multi_year_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year blocks of the yearly heatwave statistics: counts summed, lengths averaged."""
    yearly = heatwave_stats(_grid(spark, data_dir))
    block = (F.lit(2015) + F.lit(5) * F.floor((F.col("year") - 2015) / 5)).cast("int")
    return yearly.groupBy("grid_id", block.alias("block")).agg(
        F.sum("heatwaves").alias("heatwaves"), F.avg("mean_length").alias("mean_length")
    )


MULTI_YEAR_BLOCKS_SQL = (
    "WITH hw AS ("
    + HEATWAVE_RUNS_SQL
    + """) SELECT grid_id, CAST(2015 + 5 * floor((year - 2015) / 5) AS INTEGER) AS block,
  sum(heatwaves) AS heatwaves, avg(mean_length) AS mean_length FROM hw GROUP BY 1, 2"""
)


def index_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct grid point's level-10 S2 cell and its 1-degree grid cell."""
    pts = _grid(spark, data_dir).select("grid_id", "latitude", "longitude").dropDuplicates(["grid_id"])
    return pts.select(
        "grid_id",
        cell_to_hex(s2_cell(F.col("latitude"), F.col("longitude"), 10)).alias("s2_cell"),
        degree_grid_id(F.col("latitude"), F.col("longitude"), 1).alias("grid_cell"),
    )


def precipitation_index(spark: SparkSession, data_dir: str, scales: tuple[int, ...] = (1, 12)) -> DataFrame:
    """Standardised precipitation index per grid point and month at each accumulation scale.

    Monthly totals are accumulated over the last ``k`` months (only when all ``k`` are present). For
    each point, calendar month and scale a gamma distribution with a zero mass is fitted to all
    years; the index is the normal quantile of a total's probability under that fit.
    """
    monthly = (
        _grid(spark, data_dir)
        .groupBy("grid_id", F.trunc("obs_day", "month").alias("month_start"))
        .agg(F.sum("precip_mm").alias("p"))
        .withColumn("mi", F.year("month_start") * 12 + F.month("month_start") - 1)
    )
    w = Window.partitionBy("grid_id").orderBy("mi")
    acc = monthly
    for k in scales:
        frame = w.rangeBetween(-(k - 1), 0)
        acc = acc.withColumn(
            f"acc_{k}", F.when(F.count("p").over(frame) == k, F.sum("p").over(frame))
        )
    out = acc.select("grid_id", "month_start")
    longs = acc.select(
        "grid_id",
        "month_start",
        F.explode(F.array(*[F.struct(F.lit(k).alias("scale"), F.col(f"acc_{k}").alias("x")) for k in scales])).alias("s"),
    ).select("grid_id", "month_start", "s.scale", "s.x")
    fit = (
        longs.filter(F.col("x").isNotNull())
        .groupBy("grid_id", F.month("month_start").alias("cm"), "scale")
        .agg(
            F.avg(F.when(F.col("x") > 0, F.col("x"))).alias("mean"),
            F.avg(F.when(F.col("x") > 0, F.log("x"))).alias("mean_log"),
            F.avg((F.col("x") <= 0).cast("double")).alias("q"),
        )
        .withColumn("a", F.log("mean") - F.col("mean_log"))
        .withColumn("shape", F.try_divide(F.lit(1) + F.sqrt(F.lit(1) + F.lit(4.0 / 3) * F.col("a")), F.lit(4) * F.col("a")))
        .withColumn("scale_param", F.try_divide("mean", "shape"))
    )
    keyed = longs.withColumn("cm", F.month("month_start"))
    scored = keyed.join(fit, ["grid_id", "cm", "scale"]).select(
        "grid_id", "month_start", "scale", spi("x", "shape", "scale_param", "q").alias("spi")
    )
    wide = scored.groupBy("grid_id", "month_start").pivot("scale", list(scales)).agg(F.first("spi"))
    for k in scales:
        wide = wide.withColumnRenamed(str(k), f"spi_{k}")
    return out.join(wide, ["grid_id", "month_start"], "left").select(
        "grid_id", F.date_format("month_start", "yyyy-MM").alias("month"), *[f"spi_{k}" for k in scales]
    )


# --- reshaping and rule filters -------------------------------------------------------------------

DAILY_MEASURES = ("tmax_c", "precip_mm", "pm25")
QUARTER_LABELS = [f"{m}_q{q}" for m in DAILY_MEASURES for q in range(1, 5)]


def pivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per grid point and year, the quarterly mean of each daily measure as one column per measure
    and quarter (``tmax_c_q1`` ... ``pm25_q4``); missing days are skipped by the mean."""
    g = _grid(spark, data_dir).select(
        "grid_id", F.year("obs_day").alias("year"), F.quarter("obs_day").alias("quarter"), *DAILY_MEASURES
    )
    long = unpivot_long(g, ["grid_id", "year", "quarter"], DAILY_MEASURES)
    label = F.concat(F.col("measure"), F.lit("_q"), F.col("quarter").cast("string"))
    return pivot_wide(long, ["grid_id", "year"], label, QUARTER_LABELS, F.col("value"), F.avg)


PIVOT_MEASURES_SQL = (
    "SELECT grid_id, year(obs_day) AS year, "
    + ", ".join(
        f"avg(CASE WHEN quarter(obs_day) = {q} THEN {m} END) AS {m}_q{q}" for m in DAILY_MEASURES for q in range(1, 5)
    )
    + " FROM grid_daily GROUP BY 1, 2"
)

ANNUAL_MEASURES = ("precip_total_mm", "smoke_days", "hot_days")


def annual_grid_measures(grid: DataFrame) -> DataFrame:
    """Per grid point and year: total precipitation, days with pm25 above 35.5 and days above 35 C."""
    return grid.groupBy("grid_id", F.year("obs_day").alias("year")).agg(
        F.sum("precip_mm").alias("precip_total_mm"),
        F.count_if(F.col("pm25") > 35.5).cast("double").alias("smoke_days"),
        F.count_if(F.col("tmax_c") > 35).cast("double").alias("hot_days"),
    )


def swap_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual grid measures turned so that years become columns: one row per grid point and measure.

    The year columns are the distinct years of the table, found by one pass over the date column
    alone (a calendar's worth of values), so the pivot runs as a single aggregation.
    """
    g = _grid(spark, data_dir)
    years = [r[0] for r in g.select(F.year("obs_day").alias("y")).distinct().orderBy("y").collect()]
    return ro.swap_axes(annual_grid_measures(g), ["grid_id"], "year", ANNUAL_MEASURES, years)


SWAP_AXES_SQL = """
WITH a AS (SELECT grid_id, year(obs_day) AS year, sum(precip_mm) AS precip_total_mm,
                  CAST(count(*) FILTER (WHERE pm25 > 35.5) AS DOUBLE) AS smoke_days,
                  CAST(count(*) FILTER (WHERE tmax_c > 35) AS DOUBLE) AS hot_days
           FROM grid_daily GROUP BY 1, 2),
l AS (SELECT * FROM a UNPIVOT INCLUDE NULLS (v FOR measure IN (precip_total_mm, smoke_days, hot_days)))
PIVOT l ON year USING sum(v) GROUP BY grid_id, measure
"""

GRID_RULES = {
    "grid_id": {"regex": r"^-?[0-9]+\.[0-9]+_-?[0-9]+\.[0-9]+$"},
    "tmax_c": {"min": -60.0, "max": 60.0},
    "precip_mm": {"min": 0.0, "max": 500.0},
    "pm25": {"min": 0.0, "max": 1000.0, "ignore": [999.0]},
}


def rule_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily grid rows that pass the plausibility rules of every measure; a missing value fails."""
    return ro.rule_filter(_grid(spark, data_dir), GRID_RULES)


RULE_FILTER_SQL = r"""
SELECT * FROM grid_daily
WHERE regexp_matches(grid_id, '^-?[0-9]+\.[0-9]+_-?[0-9]+\.[0-9]+$')
  AND tmax_c BETWEEN -60 AND 60 AND precip_mm BETWEEN 0 AND 500
  AND pm25 BETWEEN 0 AND 1000 AND pm25 <> 999
"""

COMPOSITE_WINDOW = ("2020-06-01", "2020-09-30")
COMPOSITE_BOX = (-90.0, -180.0, 90.0, 180.0)


def composite(
    grid: DataFrame,
    measure: str,
    start: str,
    end: str,
    box: tuple[float, float, float, float],
    threshold: float,
    mask: DataFrame | None = None,
) -> DataFrame:
    """Reduce each grid point's ``measure`` over [start, end] inside ``box`` (south, west, north, east).

    Gives min, max, mean, sum, first, last and count per point, and whether the mean reaches
    ``threshold``. With ``mask`` (a table of ``grid_id``), points on the mask are dropped first.
    """
    s, w, n, e = box
    g = grid.filter(
        F.col("obs_day").between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))
        & F.col("latitude").between(s, n)
        & F.col("longitude").between(w, e)
        & F.col(measure).isNotNull()
    )
    if mask is not None:
        g = g.join(mask.select("grid_id").distinct(), "grid_id", "left_anti")
    v = F.col(measure)
    return (
        g.groupBy("grid_id")
        .agg(
            F.min(v).alias("min"),
            F.max(v).alias("max"),
            F.avg(v).alias("mean"),
            F.sum(v).alias("sum"),
            F.min_by(v, "obs_day").alias("first"),
            F.max_by(v, "obs_day").alias("last"),
            F.count(v).alias("count"),
        )
        .withColumn("reaches_threshold", F.col("mean") >= threshold)
    )


def composite_pixels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire-season composite of fine particles per grid point, flagged where the mean reaches 12."""
    return composite(_grid(spark, data_dir), "pm25", *COMPOSITE_WINDOW, COMPOSITE_BOX, 12.0)


COMPOSITE_PIXELS_SQL = """
SELECT grid_id, min(pm25) AS min, max(pm25) AS max, avg(pm25) AS mean, sum(pm25) AS sum,
       arg_min(pm25, obs_day) AS first, arg_max(pm25, obs_day) AS last, count(pm25) AS count,
       avg(pm25) >= 12 AS reaches_threshold
FROM grid_daily
WHERE obs_day BETWEEN DATE '2020-06-01' AND DATE '2020-09-30' AND pm25 IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY grid_id
"""


def zonal_mean(spark: SparkSession, data_dir: str, region_type: str = "State") -> DataFrame:
    """Yearly mean of each daily grid measure over the grid points inside each region, nulls ignored.

    A point lies in the region that has the nearest place. Points are located once and the
    located points are joined back to the daily rows on the grid id.
    """
    from statloom.plans.places import locate_points, state_places

    g = _grid(spark, data_dir)
    pts = g.select("grid_id", "latitude", "longitude").distinct()
    located = locate_points(pts, state_places(spark, data_dir, region_type), ["grid_id", "latitude", "longitude"])
    inside = located.filter(F.col("region").isNotNull()).select("grid_id", "region").distinct()
    return (
        g.join(inside, "grid_id")
        .groupBy("region", F.year("obs_day").alias("year"))
        .agg(
            F.avg("tmax_c").alias("tmax_c"),
            F.avg("precip_mm").alias("precip_mm"),
            F.avg("pm25").alias("pm25"),
            F.count_distinct("grid_id").alias("points"),
        )
    )


CUBE_QUANTILES = [0.05, 0.17, 0.5, 0.83, 0.95, 0.99]
# The five kept quantiles of the cube and their names: position in CUBE_QUANTILES -> name.
KEPT_QUANTILES = {0: "p05", 1: "p17", 2: "p50", 3: "p83", 4: "p95"}


def yearly_quantiles(grid: DataFrame) -> DataFrame:
    """Per grid point and year, the CUBE_QUANTILES of daily maximum temperature (approximate)."""
    return grid.groupBy("grid_id", F.year("obs_day").alias("year")).agg(
        F.percentile_approx("tmax_c", CUBE_QUANTILES, 10000).alias("q")
    )


def quantile_cubes(grid: DataFrame) -> DataFrame:
    """Per grid point, a dense year-by-quantile array from its first to its last year (a year
    without data is an array of nulls); a point holds at most a calendar's worth of years."""
    per_year = yearly_quantiles(grid)
    span = per_year.groupBy("grid_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.map_from_entries(F.collect_list(F.struct("year", "q"))).alias("by_year"),
    )
    empty = F.array_repeat(F.lit(None).cast("double"), len(CUBE_QUANTILES))
    return span.select(
        "grid_id",
        "first_year",
        F.transform(
            F.sequence("first_year", "last_year"), lambda y: F.coalesce(F.element_at("by_year", y), empty)
        ).alias("cube"),
    )


def cube_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly temperature quantile cubes of the grid points flattened into observations of five
    named quantiles per point and year."""
    cubes = quantile_cubes(_grid(spark, data_dir))
    return ro.cube_to_observations(cubes, ["grid_id"], "cube", "first_year", KEPT_QUANTILES)

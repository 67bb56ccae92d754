"""Detection jobs: S2 pyramids, occupied-cell places, adjacency, hazard events and their outlines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions.cells import (
    cell_to_hex,
    clean_cell_text,
    haversine_km,
    hex_to_cell,
    near_places,
    ring_area_km2,
    s2_center,
    s2_level,
    s2_face_ij,
    s2_outline,
    s2_parent,
)
from statloom.operators import events as ev
from statloom.operators.reshape import apply_masks
from statloom.runtime import cut_lineage, work_dir
from statloom.sources.tables import read_table

PYRAMID_LEVELS = (8, 9, 10)


def _detections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "detections")


def cell_pyramid(spark: SparkSession, data_dir: str, levels: tuple[int, ...] = PYRAMID_LEVELS) -> DataFrame:
    """Detected area per month at several S2 levels: the finest level is aggregated once, then masked up."""
    d = _detections(spark, data_dir).select(clean_cell_text(F.col("s2_cell_id")).alias("cell"), "date", "area").distinct()
    finest = (
        d.withColumn("cell_id", hex_to_cell(F.col("cell")))
        .groupBy("cell_id", F.substring("date", 1, 7).alias("month"))
        .agg(F.sum("area").alias("area"), F.count(F.lit(1)).alias("detections"), F.max("area").alias("max_area"))
    )
    up = finest.select(
        "*", F.explode(F.array(*[F.struct(F.lit(lv).alias("level"), s2_parent(F.col("cell_id"), lv).alias("pid")) for lv in levels])).alias("p")
    )
    return up.groupBy("p.level", "p.pid", "month").agg(
        F.sum("area").alias("area"), F.sum("detections").alias("detections"), F.max("max_area").alias("max_area")
    ).select(F.col("level").cast("int").alias("level"), cell_to_hex(F.col("pid")).alias("cell"), "month", "area", "detections", "max_area")


def occupied_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    d = _detections(spark, data_dir).select(clean_cell_text(F.col("s2_cell_id")).alias("cell")).distinct()
    return d.withColumn("cell_id", hex_to_cell(F.col("cell"))).filter(F.col("cell_id").isNotNull())


def build_cell_places(spark: SparkSession, data_dir: str, parent_levels: tuple[int, ...] = (9, 8, 7, 6, 5)) -> DataFrame:
    """Dimension table of occupied cells: id, level, centre, outline, area and parent cells."""
    cells = occupied_cells(spark, data_dir).withColumn("level", s2_level(F.col("cell_id")))
    centre = s2_center(F.col("cell_id"), F.col("level"))
    outline = s2_outline(F.col("cell_id"), F.col("level"))
    return (
        cells.select(
            F.concat(F.lit("s2CellId/"), F.col("cell")).alias("place_id"),
            "cell",
            "level",
            centre.alias("c"),
            outline.alias("outline"),
            F.array(*[cell_to_hex(s2_parent(F.col("cell_id"), lv)) for lv in parent_levels]).alias("parents"),
        )
        .select(
            "place_id",
            "cell",
            "level",
            F.col("c.lat").alias("latitude"),
            F.col("c.lng").alias("longitude"),
            "outline",
            "parents",
        )
        .withColumn("area_km2", ring_area_km2(F.col("outline")))
    )


def cell_adjacency(spark: SparkSession, data_dir: str, hops: int = 2, level: int = 10) -> DataFrame:
    """Pairs of occupied cells within ``hops`` grid steps, with the centre distance.

    Each cell is placed on its face grid once and expanded to the places around it in Spark
    expressions; the equi-join on (face, i, j) meets every two nearby cells exactly once, also across
    the edge of a face, and never forms a pair of far-apart cells.
    """
    cells = occupied_cells(spark, data_dir).filter(s2_level(F.col("cell_id")) == level)
    return adjacent_cells(cells, hops, level)


def adjacent_cells(cells: DataFrame, hops: int = 2, level: int = 10) -> DataFrame:
    """Pairs of the given ``cells`` (cell, cell_id), all of one ``level``, within ``hops`` steps."""
    placed = cells.select(
        "cell", s2_face_ij(F.col("cell_id"), F.lit(level)).alias("g"), s2_center(F.col("cell_id"), F.lit(level)).alias("c")
    ).select("cell", "g.face", "g.i", "g.j", "c")
    near = near_places(placed, level, hops).where("hops > 0").withColumnsRenamed({"cell": "cell_x", "c": "cx"})
    pairs = near.join(placed.select(F.col("cell").alias("cell_y"), F.col("c").alias("cy"), "face", "i", "j"), ["face", "i", "j"])
    return pairs.select(
        F.least("cell_x", "cell_y").alias("cell_a"),
        F.greatest("cell_x", "cell_y").alias("cell_b"),
        "hops",
        haversine_km(F.col("cx.lat"), F.col("cx.lng"), F.col("cy.lat"), F.col("cy.lng")).alias("distance_km"),
    )


def event_members(spark: SparkSession, data_dir: str, cfg: ev.EventConfig = ev.EventConfig()) -> DataFrame:
    return ev.cluster_events(ev.clean_detections(_detections(spark, data_dir)), cfg)


def summarize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.summarize_events(event_members(spark, data_dir))


def build_hazard_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster detections into events, write members and summaries, and return the summaries.

    The membership table is written once and every summary reads it, so the clustering runs once.
    """
    out = work_dir(spark, "hazard_events")
    event_members(spark, data_dir).write.mode("overwrite").parquet(f"{out}/members")
    members = spark.read.parquet(f"{out}/members")
    summary = ev.summarize_events(members).withColumn(
        "name",
        F.concat(F.lit("Flood event at "), F.col("start_location"), F.lit(" from "), F.date_format("start_date", "yyyy-MM-dd")),
    )
    summary.write.mode("overwrite").parquet(f"{out}/events")
    return spark.read.parquet(f"{out}/events")


def event_place_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.event_place_statistics(event_members(spark, data_dir))


def dissolve_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.dissolve_footprints(event_members(spark, data_dir))


def last_report_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per received cell id and day, the latest non-null value of each measure by arrival.

    ``max_by`` skips rows whose ordering value is null, so ordering by arrival only where the
    measure is present gives each measure's last report in one partial aggregation.
    """
    d = _detections(spark, data_dir)

    def last(c: str):
        return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.struct("received_at", "det_id"))).alias(c)

    return d.groupBy("s2_cell_id", "date").agg(last("area"), last("water"))


LAST_REPORT_PER_DAY_SQL = """
SELECT s2_cell_id, date,
  arg_max(area, (received_at, det_id)) FILTER (WHERE area IS NOT NULL) AS area,
  arg_max(water, (received_at, det_id)) FILTER (WHERE water IS NOT NULL) AS water
FROM detections GROUP BY 1, 2
"""


def permanent_water_cells(detections: DataFrame) -> DataFrame:
    """Cells detected in every year the table covers: standing water rather than flooding.

    The number of years is one scalar aggregate; the per-cell year counts are a grouped distinct
    count, which combines on the map side.
    """
    years = detections.agg(F.count_distinct("year")).first()[0]
    return detections.groupBy("cell").agg(F.count_distinct("year").alias("years")).filter(F.col("years") == years)


def mask_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detections with permanent water masked out: every detection whose cell is wet in every year
    of the table is dropped, the rest are kept whole."""
    d = _detections(spark, data_dir).select(
        "det_id",
        clean_cell_text(F.col("s2_cell_id")).alias("cell"),
        "date",
        "area",
        "water",
        F.year(F.to_date("date")).alias("year"),
    )
    return apply_masks(d, "cell", ignore=permanent_water_cells(d)).drop("year")


MASK_POINTS_SQL = """
WITH d AS (SELECT det_id, rpad(lower(trim(s2_cell_id)), 18, '0') AS cell, date, area, water,
                  year(CAST(date AS DATE)) AS year FROM detections),
w AS (SELECT cell FROM d GROUP BY cell HAVING count(DISTINCT year) = (SELECT count(DISTINCT year) FROM d))
SELECT det_id, cell, date, area, water FROM d WHERE cell NOT IN (SELECT cell FROM w)
"""


def event_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hazard event and day: cells detected that day, their summed area and the largest water count."""
    members = event_members(spark, data_dir)
    return members.groupBy("event_id", "day").agg(
        F.count(F.lit(1)).alias("cells"), F.sum("area").alias("area"), F.max("water").alias("max_water")
    )


def _cell_regions(spark: SparkSession, data_dir: str, cells: DataFrame, level: int = 10, closure: DataFrame | None = None) -> DataFrame:
    """(cell_id, region): the state whose place is nearest to each cell's centre, if one is near."""
    from statloom.plans.places import locate_points, state_places

    centres = cells.select("cell_id").distinct().select("cell_id", s2_center(F.col("cell_id"), F.lit(level)).alias("c")).select(
        "cell_id", F.col("c.lat").alias("latitude"), F.col("c.lng").alias("longitude")
    )
    return locate_points(centres, state_places(spark, data_dir, closure=closure), ["cell_id"]).select("cell_id", "region")


def overlay_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detected area falling in each region and year: each detected cell counts once per day with
    its largest area, and belongs to the region containing its centre."""
    clean = ev.clean_detections(_detections(spark, data_dir))
    days = ev.cell_days(clean)
    regions = _cell_regions(spark, data_dir, days)
    return (
        days.join(regions.filter(F.col("region").isNotNull()), "cell_id")
        .groupBy("region", F.year("day").alias("year"))
        .agg(F.sum("area").alias("area"), F.count_distinct("cell_id").alias("cells"), F.count(F.lit(1)).alias("cell_days"))
    )


def name_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name each hazard event after the region holding most of its area, listing that region's
    ancestors nearest first; an event outside every region is named after its first cell."""
    return names_of_events(spark, data_dir, event_members(spark, data_dir))


def names_of_events(spark: SparkSession, data_dir: str, members: DataFrame) -> DataFrame:
    """``name_events`` over a given event membership table."""
    from statloom.plans.places import _places, place_closure

    closure = cut_lineage(place_closure(spark, data_dir))
    per_cell = members.groupBy("event_id", "cell", "cell_id").agg(F.max("area").alias("area"))
    regions = _cell_regions(spark, data_dir, per_cell, closure=closure)
    by_region = (
        per_cell.join(regions, "cell_id")
        .filter(F.col("region").isNotNull())
        .groupBy("event_id", "region")
        .agg(F.sum("area").alias("area"))
    )
    best = by_region.groupBy("event_id").agg(
        F.min_by("region", F.struct((-F.col("area")).alias("neg_area"), "region")).alias("place_id")
    )
    names = _places(spark, data_dir).groupBy("place_id").agg(F.min(F.trim("name")).alias("place_name"))
    ancestors = (
        closure
        .groupBy(F.col("place").alias("place_id"))
        .agg(F.array_sort(F.collect_list(F.struct("depth", "ancestor"))).alias("chain"))
        .select("place_id", F.transform("chain", lambda x: x["ancestor"]).alias("ancestors"))
    )
    start = members.groupBy("event_id").agg(
        F.min("day").alias("start_date"), F.min_by("cell", F.struct("day", "cell")).alias("start_cell")
    )
    named = start.join(best, "event_id", "left").join(names, "place_id", "left").join(ancestors, "place_id", "left")
    where = F.coalesce(F.col("place_name"), F.concat(F.lit("s2CellId/"), F.col("start_cell")))
    return named.select(
        "event_id",
        "place_id",
        "place_name",
        F.coalesce("ancestors", F.array().cast("array<string>")).alias("ancestors"),
        F.concat(F.lit("Flood event in "), where, F.lit(" from "), F.date_format("start_date", "yyyy-MM-dd")).alias("name"),
    )


def simplify_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event outlines simplified at 0.01, 0.05 and 0.1 degrees, with vertex counts."""
    return ev.simplify_boundaries(ev.dissolve_footprints(event_members(spark, data_dir)))


def write_feature_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event outlines written as one GeoJSON feature sequence per region (the region named for the
    event, or 'none'), rings oriented exterior-first, and read back."""
    from statloom.sources.geo import read_geo_features
    from statloom.sources.geo import write_feature_collections as write_features

    members = cut_lineage(event_members(spark, data_dir))
    outlines = ev.dissolve_footprints(members)
    names = names_of_events(spark, data_dir, members).select("event_id", "place_id", "name")
    features = outlines.join(names, "event_id").select(
        F.col("event_id").alias("id"), "name", "rings", F.regexp_replace(F.col("place_id"), "/", "_").alias("region")
    )
    out = work_dir(spark, "feature_collections")
    write_features(features, out)
    return read_geo_features(spark, out)


#: Severity from which a burn counts as high, and the level of the cells that are its regions.
HIGH_SEVERITY, REGION_LEVEL = 2.25, 6


def burned_shares(days: DataFrame, gap_days: int = 45) -> DataFrame:
    """Burned share and severity for every region and year, from the burnt ``days`` of cells.

    A burn is a run of days with gaps below ``gap_days``, in the year it starts. The share counts a cell
    once a year and relates to all cells of the region that ever burned; the severity measures count
    every burn, also a cell's second in a year. Years in which only other regions burned have zeros.
    """
    burns = ev.number_sessions(days, gap_days).groupBy("cell_id", "session").agg(F.year(F.min("day")).alias("year"), F.max("area").alias("severity"))
    burns = burns.withColumn("region", s2_parent(F.col("cell_id"), REGION_LEVEL))
    per_cell = burns.groupBy("region", "cell_id", "year").agg(
        F.count("*").alias("burns"), F.count_if(F.col("severity") >= HIGH_SEVERITY).alias("high"), F.sum("severity").alias("severity")
    )
    per_cell = cut_lineage(per_cell)
    yearly = per_cell.groupBy("region", "year").agg(F.count("*").alias("burned"), *[F.sum(c).alias(c) for c in ("burns", "high", "severity")])
    years = sorted(row["year"] for row in per_cell.select("year").distinct().collect())
    forest = per_cell.groupBy("region").agg(F.count_distinct("cell_id").alias("cells"))
    every = forest.withColumn("year", F.explode(F.array(*map(F.lit, years)).cast("array<int>")))
    joined = every.join(yearly, ["region", "year"], "left")
    return joined.select(
        cell_to_hex(F.col("region")).alias("region"), "year", (F.coalesce("burned", F.lit(0)) / F.col("cells")).alias("burned_share"),
        F.coalesce("burns", F.lit(0)).alias("burns"), (F.col("high") / F.col("burns")).alias("high_share"), (F.col("severity") / F.col("burns")).alias("mean_severity"),
    )


def burned_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Burned shares by region and year, with each run of detections in a cell as a burn and its area as severity."""
    return burned_shares(ev.cell_days(ev.clean_detections(_detections(spark, data_dir))))


BURNED_SHARE_SQL = """
WITH d AS (SELECT rpad(lower(trim(s2_cell_id)), 18, '0') AS cell, CAST(date AS DATE) AS day, max(area) AS area FROM detections WHERE area IS NOT NULL GROUP BY ALL),
g AS (SELECT *, CASE WHEN day - lag(day) OVER (PARTITION BY cell ORDER BY day) < 45 THEN 0 ELSE 1 END AS starts FROM d),
n AS (SELECT *, sum(starts) OVER (PARTITION BY cell ORDER BY day) AS session FROM g),
b AS (SELECT '0x' || substr(cell, 3, 3) || substr('1133557799bbddff', strpos('0123456789abcdef', substr(cell, 6, 1)), 1) || repeat('0', 12) AS region,
             cell, year(min(day)) AS year, max(area) AS severity FROM n GROUP BY cell, session),
f AS (SELECT region, count(DISTINCT cell) AS cells FROM b GROUP BY region),
e AS (SELECT f.*, y.year FROM f, (SELECT DISTINCT year FROM b) y)
SELECT e.region, e.year, count(DISTINCT b.cell) / any_value(e.cells) AS burned_share, count(b.cell) AS burns,
       CASE WHEN count(b.cell) > 0 THEN count(*) FILTER (WHERE severity >= 2.25) / count(b.cell) END AS high_share, avg(severity) AS mean_severity
FROM e LEFT JOIN b USING (region, year) GROUP BY e.region, e.year
"""

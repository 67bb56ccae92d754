"""Place jobs: hierarchy, rollups to ancestors, members, containment rules, ids and weighted rates."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.cells import haversine_km
from statloom.functions.names import name_keys
from statloom.operators.hierarchy import containment_edges, transitive_closure
from statloom.plans.releases import CURRENT, clean_release_sql, observations_of
from statloom.runtime import cut_lineage, work_dir
from statloom.sources.tables import read_table


def _places(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "places")


def place_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return transitive_closure(containment_edges(_places(spark, data_dir)))


def build_place_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (place, ancestor) pair of the multi-parent containment graph with its shortest depth."""
    return place_closure(spark, data_dir).select("place", "ancestor", F.col("depth").cast("int"))


BUILD_PLACE_HIERARCHY_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT place_id AS child, trim(p) AS parent
  FROM (SELECT place_id, unnest(string_split(contained_in, ',')) AS p FROM places)
  WHERE trim(p) <> '' AND trim(p) <> place_id),
c(place, ancestor, depth) AS (
  SELECT child, parent, 1 FROM e
  UNION
  SELECT c.place, e.parent, c.depth + 1 FROM c JOIN e ON c.ancestor = e.child
  WHERE c.place <> e.parent AND c.depth < 64)
SELECT place, ancestor, CAST(min(depth) AS INTEGER) AS depth FROM c GROUP BY place, ancestor
"""


def _typed(places: DataFrame, types: list[str]) -> DataFrame:
    return places.filter(F.col("place_type").isin(types)).select("place_id").distinct()


def rollup_places(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Sum county and city observations into every state, country and root ancestor.

    Observations are joined to the closure once; each (place, ancestor) pair occurs once in the
    closure, so a place reaching an ancestor along two paths adds once.
    """
    places = _places(spark, data_dir)
    leaves = _typed(places, ["County", "City"]).withColumnRenamed("place_id", "place")
    targets = _typed(places, ["State", "Country", "Place"]).withColumnRenamed("place_id", "ancestor")
    closure = place_closure(spark, data_dir).select("place", "ancestor").join(targets, "ancestor", "left_semi")
    obs = observations_of(spark, data_dir, release).join(leaves, "place", "left_semi")
    return (
        obs.join(closure, "place")
        .groupBy("variable", F.col("ancestor").alias("place"), "date")
        .agg(F.sum("value").alias("value"), F.count(F.lit(1)).alias("contributors"))
    )


ROLLUP_PLACES_SQL = (
    "WITH RECURSIVE "
    + clean_release_sql()
    + """,
e AS (
  SELECT DISTINCT place_id AS child, trim(p) AS parent
  FROM (SELECT place_id, unnest(string_split(contained_in, ',')) AS p FROM places)
  WHERE trim(p) <> '' AND trim(p) <> place_id),
c(place, ancestor, depth) AS (
  SELECT child, parent, 1 FROM e
  UNION
  SELECT c.place, e.parent, c.depth + 1 FROM c JOIN e ON c.ancestor = e.child
  WHERE c.place <> e.parent AND c.depth < 64),
anc AS (SELECT DISTINCT place, ancestor FROM c
        WHERE ancestor IN (SELECT place_id FROM places WHERE place_type IN ('State', 'Country', 'Place')))
SELECT o.variable, a.ancestor AS place, o.date, sum(o.value) AS value, count(*) AS contributors
FROM clean o JOIN anc a ON o.place = a.place
WHERE o.place IN (SELECT place_id FROM places WHERE place_type IN ('County', 'City'))
GROUP BY 1, 2, 3
"""
)


def collect_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parent's distinct county and city children, sorted and joined with commas."""
    places = _places(spark, data_dir)
    children = _typed(places, ["County", "City"]).withColumnRenamed("place_id", "child")
    edges = containment_edges(places).join(children, "child", "left_semi")
    return edges.groupBy("parent").agg(
        F.array_join(F.array_sort(F.collect_set("child")), ",").alias("members"),
        F.count_distinct("child").alias("n"),
    )


COLLECT_MEMBERS_SQL = """
WITH e AS (
  SELECT DISTINCT place_id AS child, trim(p) AS parent
  FROM (SELECT place_id, unnest(string_split(contained_in, ',')) AS p FROM places)
  WHERE trim(p) <> '' AND trim(p) <> place_id
    AND place_id IN (SELECT place_id FROM places WHERE place_type IN ('County', 'City')))
SELECT parent, string_agg(child, ',' ORDER BY child) AS members, count(*) AS n FROM e GROUP BY parent
"""

# Allowed (child type, parent type) pairs of containment edges.
ALLOWED_CONTAINMENT = [
    ("City", "County"),
    ("City", "State"),
    ("County", "State"),
    ("State", "Country"),
    ("Country", "Continent"),
    ("Continent", "Place"),
]


def filter_containment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct edges whose endpoint types form an allowed pair (any of an endpoint's rows qualifies)."""
    places = _places(spark, data_dir)
    types = places.select("place_id", "place_type").distinct()
    rules = spark.createDataFrame(ALLOWED_CONTAINMENT, "child_type string, parent_type string")
    edges = containment_edges(places)
    typed = (
        edges.join(types.toDF("child", "child_type"), "child")
        .join(types.toDF("parent", "parent_type"), "parent")
        .join(F.broadcast(rules), ["child_type", "parent_type"], "left_semi")
    )
    return typed.select("child", "parent").distinct()


FILTER_CONTAINMENT_SQL = """
WITH e AS (
  SELECT DISTINCT place_id AS child, trim(p) AS parent
  FROM (SELECT place_id, unnest(string_split(contained_in, ',')) AS p FROM places)
  WHERE trim(p) <> '' AND trim(p) <> place_id),
r(ct, pt) AS (VALUES ('City', 'County'), ('City', 'State'), ('County', 'State'), ('State', 'Country'),
                     ('Country', 'Continent'), ('Continent', 'Place'))
SELECT DISTINCT e.child, e.parent FROM e
JOIN places a ON a.place_id = e.child JOIN places b ON b.place_id = e.parent
JOIN r ON r.ct = a.place_type AND r.pt = b.place_type
"""

# Code width of each place level; other levels keep their code as given.
CODE_WIDTH = {"State": 2, "County": 5, "City": 5}


def format_place_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-pad codes to their level's width and prefix them; placeholders become null."""
    places = _places(spark, data_dir)
    width = F.create_map(*[x for k, v in CODE_WIDTH.items() for x in (F.lit(k), F.lit(v))])[F.col("place_type")]
    t = F.trim("code")
    padded = F.when(t.rlike("^[0-9]+$"), F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, "0")))
    code = F.when(t.isNull() | (t == ""), F.lit(None).cast("string")).when(width.isNotNull(), padded).otherwise(
        F.col("code")
    )
    return places.select("place_id", "name", code.alias("code")).withColumn(
        "formatted_id", F.when(F.col("code").isNotNull(), F.concat(F.lit("geoId/"), F.col("code")))
    )


FORMAT_PLACE_IDS_SQL = """
WITH w AS (SELECT place_id, name, code, trim(code) AS t,
  CASE place_type WHEN 'State' THEN 2 WHEN 'County' THEN 5 WHEN 'City' THEN 5 END AS width FROM places),
c AS (SELECT place_id, name,
  CASE WHEN t IS NULL OR t = '' THEN NULL
       WHEN width IS NOT NULL THEN CASE WHEN regexp_matches(t, '^[0-9]+$')
            THEN CASE WHEN length(t) >= width THEN t ELSE lpad(t, width, '0') END END
       ELSE code END AS code FROM w)
SELECT place_id, name, code, CASE WHEN code IS NOT NULL THEN 'geoId/' || code END AS formatted_id FROM c
"""


def normalize_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match keys and PascalCase ids of the distinct place names."""
    return name_keys(_places(spark, data_dir), "name")


def disambiguate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first claimant (by place_id, name) of a name-derived id keeps it; later ones get ``_n``."""
    places = _places(spark, data_dir).select("place_id", "name")
    keys = name_keys(places, "name").select("name", "pascal_id")
    cand = places.join(keys, "name", "left").withColumn("candidate", F.concat(F.lit("geo/"), F.col("pascal_id")))
    w = Window.partitionBy("candidate").orderBy("place_id", "name")
    n = F.row_number().over(w)
    return cand.select(
        "place_id",
        "name",
        F.when(n == 1, F.col("candidate")).otherwise(F.concat(F.col("candidate"), F.lit("_"), n.cast("string"))).alias(
            "new_id"
        ),
    )


def known_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observation places flagged by whether the gazetteer has them, with their row counts."""
    obs = read_table(spark, data_dir, "obs_records").filter(F.col("observation_about").isNotNull())
    counts = obs.groupBy(F.col("observation_about").alias("place")).agg(F.count(F.lit(1)).alias("rows"))
    known = _places(spark, data_dir).select(F.col("place_id").alias("place")).distinct().withColumn("k", F.lit(True))
    return counts.join(known, "place", "left").select(
        "place", F.coalesce(F.col("k"), F.lit(False)).alias("known"), "rows"
    )


KNOWN_ENTITIES_SQL = """
SELECT observation_about AS place,
       observation_about IN (SELECT place_id FROM places) AS known, count(*) AS rows
FROM obs_records WHERE observation_about IS NOT NULL GROUP BY 1
"""


def weighted_rate(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Weighted mean of the most frequent variable over each parent's children.

    The weights are the second most frequent variable, matched on place and date. Choosing the two
    variables reads only the per-variable counts (a catalogue-sized table).
    """
    obs = observations_of(spark, data_dir, release)
    top = (
        obs.groupBy("variable")
        .count()
        .orderBy(F.col("count").desc(), F.col("variable"))
        .limit(2)
        .collect()
    )
    if len(top) < 2:
        return spark.createDataFrame([], "parent string, date string, rate double")
    rate_var, weight_var = top[0]["variable"], top[1]["variable"]
    rates = obs.filter(F.col("variable") == rate_var).select("place", "date", F.col("value").alias("rate"))
    weights = obs.filter(F.col("variable") == weight_var).select("place", "date", F.col("value").alias("w"))
    edges = containment_edges(_places(spark, data_dir)).withColumnRenamed("child", "place")
    joined = rates.join(weights, ["place", "date"]).filter(F.col("w").isNotNull()).join(edges, "place")
    return joined.groupBy("parent", "date").agg(
        F.try_divide(F.sum(F.col("rate") * F.col("w")), F.sum("w")).alias("rate")
    )


WEIGHTED_RATE_SQL = (
    "WITH "
    + clean_release_sql()
    + """,
f AS (SELECT variable, count(*) AS n FROM clean GROUP BY variable ORDER BY n DESC, variable LIMIT 2),
rv AS (SELECT variable FROM f ORDER BY n DESC, variable LIMIT 1),
wv AS (SELECT variable FROM f ORDER BY n DESC, variable OFFSET 1),
e AS (
  SELECT DISTINCT place_id AS child, trim(p) AS parent
  FROM (SELECT place_id, unnest(string_split(contained_in, ',')) AS p FROM places)
  WHERE trim(p) <> '' AND trim(p) <> place_id)
SELECT e.parent, r.date,
  CASE WHEN sum(w.value) = 0 THEN NULL ELSE sum(r.value * w.value) / sum(w.value) END AS rate
FROM clean r JOIN clean w ON r.place = w.place AND r.date = w.date
JOIN e ON e.child = r.place
WHERE r.variable = (SELECT variable FROM rv) AND w.variable = (SELECT variable FROM wv) AND w.value IS NOT NULL
GROUP BY 1, 2
"""
)


def complete_panel(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Every state x year (2000-2024) x variable combination, with the observation value or null.

    The variable domain is a scalar subquery (a catalogue-sized array), so the panel is generated by
    exploding it per state instead of joining two tables without a condition.
    """
    states = _typed(_places(spark, data_dir), ["State"]).withColumnRenamed("place_id", "place")
    rows = observations_of(spark, data_dir, release).filter(F.length("date") == 4).join(states, "place", "left_semi")
    values = rows.groupBy("place", F.col("date").alias("year"), "variable").agg(F.max("value").alias("value"))
    variables = rows.select(F.array_sort(F.collect_set("variable"))).scalar()
    domain = (
        rows.select("place")
        .distinct()
        .withColumn("year", F.explode(F.sequence(F.lit(2000), F.lit(2024)).cast("array<string>")))
        .withColumn("variable", F.explode(variables))
    )
    return domain.join(values, ["place", "year", "variable"], "left").select("place", "year", "variable", "value")


COMPLETE_PANEL_SQL = (
    "WITH "
    + clean_release_sql()
    + """,
rows AS (SELECT * FROM clean WHERE length(date) = 4
         AND place IN (SELECT place_id FROM places WHERE place_type = 'State')),
vals AS (SELECT place, date AS year, variable, max(value) AS value FROM rows GROUP BY ALL),
d AS (SELECT s.place, CAST(y AS VARCHAR) AS year, vv.variable
      FROM (SELECT DISTINCT place FROM rows) s, range(2000, 2025) t(y), (SELECT DISTINCT variable FROM rows) vv)
SELECT d.place, d.year, d.variable, vals.value FROM d LEFT JOIN vals USING (place, year, variable)
"""
)


def fan_out_aliases(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Observations copied to every alternative name of their place, originals kept."""
    obs = observations_of(spark, data_dir, release).select("variable", "place", "date", "value")
    aliases = (
        _places(spark, data_dir)
        .select(F.col("place_id").alias("place"), F.explode("alt_names").alias("alias"))
        .filter(F.col("alias").isNotNull() & (F.col("alias") != ""))
        .distinct()
    )
    copies = obs.join(aliases, "place").select(
        "variable", F.concat(F.lit("alias/"), F.col("alias")).alias("place"), "date", "value"
    )
    return obs.unionByName(copies).distinct()


FAN_OUT_ALIASES_SQL = (
    "WITH "
    + clean_release_sql()
    + """,
a AS (SELECT DISTINCT place_id AS place, unnest(alt_names) AS alias FROM places)
SELECT DISTINCT * FROM (
  SELECT variable, place, date, value FROM clean
  UNION ALL
  SELECT c.variable, 'alias/' || a.alias, c.date, c.value FROM clean c JOIN a USING (place)
  WHERE a.alias IS NOT NULL AND a.alias <> '')
"""
)


# Suffixes dropped from candidate names when resolving a county name within its state.
COUNTY_SUFFIXES = [" County", " county", " Co.", " Parish", " District"]


def resolve_scoped_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """County names resolved within their first parent, by suffix variants and alternative names.

    Queries and candidate variants are reduced to match keys and joined on (parent, key); the
    resolution is the smallest matching place id, with the number of distinct matching places.
    """
    from statloom.functions.names import match_key

    places = _places(spark, data_dir)
    counties = places.filter(F.col("place_type") == "County").select(
        F.trim(F.try_element_at(F.split("contained_in", ","), F.lit(1))).alias("parent"),
        F.upper(F.regexp_replace("name", " County", "")).alias("query"),
    ).distinct()
    names = places.select(
        "place_id", F.explode(F.array_distinct(F.concat(F.array("name"), F.coalesce("alt_names", F.array().cast("array<string>"))))).alias("n")
    ).filter(F.col("n").isNotNull())
    variants = names.select(
        "place_id",
        F.explode(
            F.array_distinct(
                F.concat(
                    F.array("n"),
                    F.filter(
                        F.array(*[F.when(F.col("n").endswith(s), F.expr(f"substring(n, 1, length(n) - {len(s)})")) for s in COUNTY_SUFFIXES]),
                        lambda v: v.isNotNull(),
                    ),
                )
            )
        ).alias("variant"),
    )
    texts = variants.select("variant").unionByName(counties.select(F.col("query").alias("variant"))).distinct().withColumn(
        "key", match_key("variant")
    )
    edges = containment_edges(places).select(F.col("child").alias("place_id"), "parent")
    cand = variants.join(texts, "variant").join(edges, "place_id").select("parent", "key", "place_id").distinct()
    q = counties.join(texts.withColumnRenamed("variant", "query"), "query")
    return q.join(cand, ["parent", "key"], "left").groupBy("parent", "query").agg(
        F.min("place_id").alias("place_id"), F.count_distinct("place_id").alias("matches")
    )


def closest_name_match(spark: SparkSession, data_dir: str, threshold: float = 0.90) -> DataFrame:
    """Each county's closest other gazetteer name within its state, kept at similarity >= threshold.

    Names are compared by difflib's ratio on match keys, each text once in a state however many places
    have it. Candidate pairs come from the exact prefix filter of the similarity join, so no state
    compares all of its names pairwise.
    """
    from statloom.functions.names import match_key
    from statloom.operators.similarity import similar_pairs

    places = _places(spark, data_dir)
    state_of = places.select("place_id", F.trim(F.try_element_at(F.split("contained_in", ","), F.lit(1))).alias("state"), "place_type")
    names = places.select(
        "place_id",
        F.explode(F.array_distinct(F.concat(F.array("name"), F.coalesce("alt_names", F.array().cast("array<string>"))))).alias("name"),
    ).filter(F.col("name").isNotNull())
    keyed = names.join(state_of.select("place_id", "state").distinct(), "place_id").withColumn("text", match_key("name")).filter(
        F.col("text") != ""
    )
    items = cut_lineage(keyed.where("state is not null").select("state", "text", "place_id", "name").distinct())
    texts = items.groupBy(F.col("state").alias("block"), "text").agg(F.min(F.concat_ws("|", "place_id", "text")).alias("id"))
    texts = cut_lineage(texts)
    pairs = similar_pairs(texts, threshold)
    both = pairs.unionByName(pairs.select("block", F.col("id_b").alias("id_a"), F.col("id_a").alias("id_b"), "ratio"))
    both = both.unionByName(texts.select("block", F.col("id").alias("id_a"), F.col("id").alias("id_b"), F.lit(1.0).alias("ratio")))

    def best_two(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
        """The two places that come first for each ``key``: a place is never matched with itself."""
        one_each = rows.groupBy(*key, "c_place").agg(F.max(F.struct(*order, "c_name")).alias("c")).select(*key, "c.*")
        ranked = Window.partitionBy(*key).orderBy(*[F.desc(c) for c in order])
        return one_each.withColumn("nth", F.row_number().over(ranked)).where("nth <= 2").drop("nth")

    named = items.join(texts.withColumnRenamed("block", "state"), ["state", "text"]).select(
        F.col("state").alias("block"), "id", "place_id", "name"
    )
    holders = best_two(named.select("block", F.col("id").alias("id_b"), F.col("place_id").alias("c_place"), F.col("name").alias("c_name")), ["block", "id_b"], ["c_place"])
    close = best_two(both.join(holders, ["block", "id_b"]), ["block", "id_a"], ["ratio", "c_place"])
    m = named.toDF("block", "id_a", "q_place", "q_name").join(close, ["block", "id_a"]).filter(F.col("q_place") != F.col("c_place"))
    counties = places.filter(F.col("place_type") == "County").select(F.col("place_id").alias("q_place"), F.col("name").alias("q_name")).distinct()
    best = m.join(counties, ["q_place", "q_name"], "left_semi").groupBy("q_place", "q_name").agg(
        F.max_by(F.struct("c_place", "c_name", "ratio"), F.struct("ratio", F.col("c_place"))).alias("b")
    )
    return counties.join(best, ["q_place", "q_name"], "left").select(
        F.col("q_place").alias("place_id"),
        F.col("q_name").alias("name"),
        F.col("b.c_place").alias("match_place_id"),
        F.col("b.c_name").alias("match_name"),
        F.col("b.ratio").alias("similarity"),
    )


def region_boxes(places: DataFrame, closure: DataFrame, region_type: str = "State") -> DataFrame:
    """Outline of each region as the box around its descendants' coordinates, as a closed ring."""
    pts = places.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("place_id").alias("place"), "latitude", "longitude"
    ).distinct()
    regions = _typed(places, [region_type]).withColumnRenamed("place_id", "ancestor")
    boxes = (
        closure.join(regions, "ancestor", "left_semi")
        .join(pts, "place")
        .groupBy(F.col("ancestor").alias("region"))
        .agg(
            F.min("longitude").alias("w"), F.min("latitude").alias("s"),
            F.max("longitude").alias("e"), F.max("latitude").alias("n"),
        )
    )
    ring = F.array(
        F.array("w", "s"), F.array("e", "s"), F.array("e", "n"), F.array("w", "n"), F.array("w", "s")
    )
    return boxes.withColumn("ring", ring)


def region_places(places: DataFrame, closure: DataFrame, region_type: str = "State") -> DataFrame:
    """The located places of every region: region, place and its coordinates."""
    located = places.filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("place_id").alias("place"), "latitude", "longitude"
    ).distinct()
    regions = _typed(places, [region_type]).withColumnRenamed("place_id", "ancestor")
    return closure.join(regions, "ancestor", "left_semi").join(located, "place").select(
        F.col("ancestor").alias("region"), "place", "latitude", "longitude"
    )


def grid_columns(held: DataFrame, finest: float = 0.25, coarsest: float = 30.0) -> int:
    """How many square grid cells go around the equator so that each holds about one place."""
    side = math.sqrt(360 * 180 / max(held.count(), 1))
    return int(360 / min(max(side, finest), coarsest))


def locate_points(points: DataFrame, held: DataFrame, keys: list[str], columns: int | None = None) -> DataFrame:
    """Attach to each point (``latitude``, ``longitude``, unique by ``keys``) the region it lies in.

    A region is where its places are: a point belongs to the region of the nearest place of ``held``, as
    long as that place is in the point's grid cell or one next to it. Of several at the same distance the
    smallest region counts. Other points, and those without coordinates, have none. Points and places
    meet in an equi-join on the cells, whose size follows the number of places.
    """
    columns = columns or grid_columns(held)
    side = 360 / columns
    row, column = F.floor((F.col("latitude") + 90) / side), F.floor((F.col("longitude") + 180) / side)
    steps = F.array(*[F.struct(F.lit(dy).alias("dy"), F.lit(dx).alias("dx")) for dy in (-1, 0, 1) for dx in (-1, 0, 1)])
    near = held.select("region", "place", F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), row.alias("cy"), column.alias("cx"), F.explode(steps).alias("s"))
    near = near.select("region", "place", "lat", "lng", (F.col("cy") + F.col("s.dy")).alias("cy"), F.pmod(F.col("cx") + F.col("s.dx"), F.lit(columns)).alias("cx"))
    met = points.withColumns({"cy": row, "cx": F.pmod(column, F.lit(columns))}).join(near, ["cy", "cx"])
    met = met.withColumn("distance_km", haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lng")))
    best = met.groupBy(*keys).agg(F.min(F.struct("distance_km", "region", "place")).alias("b"))
    best = best.select(*keys, "b.region", F.col("b.place").alias("nearest_place"), "b.distance_km")
    return points.join(best, keys, "left")


def state_places(spark: SparkSession, data_dir: str, region_type: str = "State", closure: DataFrame | None = None) -> DataFrame:
    """The located places of every state, cut from their lineage so that they are found once."""
    closure = closure if closure is not None else place_closure(spark, data_dir)
    return cut_lineage(region_places(_places(spark, data_dir), closure, region_type))


def state_boxes(spark: SparkSession, data_dir: str, region_type: str = "State") -> DataFrame:
    """The box around each state's places."""
    return region_boxes(_places(spark, data_dir), place_closure(spark, data_dir), region_type)


def points_in_places(spark: SparkSession, data_dir: str, region_type: str = "State") -> DataFrame:
    """Attach to every coordinate in the gazetteer the state that it lies in."""
    pts = _places(spark, data_dir).filter(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "place_id", "latitude", "longitude"
    ).distinct()
    return locate_points(pts, state_places(spark, data_dir, region_type), ["place_id", "latitude", "longitude"])


def place_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct place codes found in the sources: incident states, owner states and the place
    headers of tab-separated sheets."""
    inc = read_table(spark, data_dir, "incidents").select(F.trim("state_abbr").alias("code"))
    own = read_table(spark, data_dir, "facility_owners").select(F.trim("parent_co_state").alias("code"))
    cells = read_table(spark, data_dir, "sheet_cells")
    heads = cells.filter((F.col("row_idx") == 0) & (F.col("col_idx") > 0) & F.col("file").endswith(".tsv")).select(
        F.trim("cell_text").alias("code")
    )
    return inc.unionByName(own).unionByName(heads).filter(F.col("code").isNotNull() & (F.col("code") != "")).distinct()


def lookup_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each place code by several identifier systems in order; the first system that hits
    wins: the code as a place id, 'geo/' + code, a country or state code, then a place name.

    Each system is a left join of the distinct codes to a gazetteer key table with one row per key
    (the smallest place id where a key is shared), so no code is duplicated by a system.
    """
    places = _places(spark, data_dir)
    codes = place_codes(spark, data_dir)
    by_id = places.select(F.col("place_id").alias("k"), F.col("place_id").alias("p")).distinct()
    by_code = (
        places.filter(F.col("place_type").isin("Country", "State"))
        .groupBy(F.upper(F.trim("code")).alias("k"))
        .agg(F.min("place_id").alias("p"))
    )
    by_name = places.groupBy(F.lower(F.trim("name")).alias("k")).agg(F.min("place_id").alias("p"))
    systems = [
        ("place_id", by_id, F.col("code")),
        ("geo_prefix", by_id, F.concat(F.lit("geo/"), F.col("code"))),
        ("code", by_code, F.upper(F.col("code"))),
        ("name", by_name, F.lower(F.col("code"))),
    ]
    out = codes
    for i, (name, table, key) in enumerate(systems):
        hit = table.select(F.col("k").alias(f"k{i}"), F.col("p").alias(f"p{i}"))
        out = out.join(hit, key == F.col(f"k{i}"), "left").drop(f"k{i}")
    place = F.coalesce(*[F.col(f"p{i}") for i in range(len(systems))])
    system = F.coalesce(*[F.when(F.col(f"p{i}").isNotNull(), F.lit(n)) for i, (n, _, _) in enumerate(systems)])
    return out.select("code", place.alias("place_id"), system.alias("system"))


LOOKUP_WITH_FALLBACK_SQL = """
WITH c AS (SELECT DISTINCT code FROM (
             SELECT trim(state_abbr) AS code FROM incidents
             UNION ALL SELECT trim(parent_co_state) FROM facility_owners
             UNION ALL SELECT trim(cell_text) FROM sheet_cells WHERE row_idx = 0 AND col_idx > 0 AND file LIKE '%.tsv')
           WHERE code IS NOT NULL AND code <> ''),
i AS (SELECT DISTINCT place_id AS k FROM places),
t AS (SELECT upper(trim(code)) AS k, min(place_id) AS p FROM places WHERE place_type IN ('Country', 'State') GROUP BY 1),
n AS (SELECT lower(trim(name)) AS k, min(place_id) AS p FROM places GROUP BY 1)
SELECT c.code, coalesce(i1.k, i2.k, t.p, n.p) AS place_id,
       CASE WHEN i1.k IS NOT NULL THEN 'place_id' WHEN i2.k IS NOT NULL THEN 'geo_prefix'
            WHEN t.p IS NOT NULL THEN 'code' WHEN n.p IS NOT NULL THEN 'name' END AS system
FROM c LEFT JOIN i i1 ON i1.k = c.code LEFT JOIN i i2 ON i2.k = 'geo/' || c.code
LEFT JOIN t ON t.k = upper(c.code) LEFT JOIN n ON n.k = lower(c.code)
"""


def resolve_place_paths(spark: SparkSession, data_dir: str, types: tuple[str, ...] = ("County", "City")) -> DataFrame:
    """Qualified names ('name, state, country', nearest ancestor first) of counties and cities and
    whether each resolves to one place: 'unique', 'duplicate' (several places share the path) or
    'missing_parent' (no state or country above the place, so the name cannot be qualified).

    Ancestors come from the containment closure; each place's chain holds at most its depth's worth
    of names, and each path group only the places that share it.
    """
    places = _places(spark, data_dir)
    names = places.groupBy("place_id").agg(F.min(F.trim("name")).alias("name"), F.min("place_type").alias("place_type"))
    parents = names.filter(F.col("place_type").isin("State", "Country")).select(
        F.col("place_id").alias("ancestor"), F.col("name").alias("ancestor_name")
    )
    chains = (
        place_closure(spark, data_dir)
        .join(parents, "ancestor")
        .groupBy(F.col("place").alias("place_id"))
        .agg(F.array_sort(F.collect_list(F.struct("depth", "ancestor_name"))).alias("chain"))
    )
    targets = names.filter(F.col("place_type").isin(*types)).join(chains, "place_id", "left")
    qualified = F.when(
        F.col("chain").isNotNull(),
        F.concat_ws(", ", F.col("name"), F.array_join(F.transform("chain", lambda x: x["ancestor_name"]), ", ")),
    ).otherwise(F.col("name"))
    grouped = targets.select(
        "place_id", qualified.alias("path"), F.col("chain").isNotNull().alias("qualified")
    ).groupBy(F.lower("path").alias("key"), "qualified").agg(
        F.min("path").alias("path"), F.array_sort(F.collect_set("place_id")).alias("place_ids")
    )
    status = (
        F.when(~F.col("qualified"), "missing_parent").when(F.size("place_ids") > 1, "duplicate").otherwise("unique")
    )
    return grouped.select("path", "place_ids", F.size("place_ids").alias("places"), status.alias("status"))


RESOLVE_PLACE_PATHS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT place_id AS child, trim(p) AS parent
  FROM (SELECT place_id, unnest(string_split(contained_in, ',')) AS p FROM places)
  WHERE trim(p) <> '' AND trim(p) <> place_id),
c(place, ancestor, depth) AS (
  SELECT child, parent, 1 FROM e
  UNION
  SELECT c.place, e.parent, c.depth + 1 FROM c JOIN e ON c.ancestor = e.child
  WHERE c.place <> e.parent AND c.depth < 64),
cl AS (SELECT place, ancestor, min(depth) AS depth FROM c GROUP BY place, ancestor),
nm AS (SELECT place_id, min(trim(name)) AS name, min(place_type) AS place_type FROM places GROUP BY place_id),
q AS (SELECT cl.place, string_agg(a.name, ', ' ORDER BY cl.depth, a.name) AS chain
      FROM cl JOIN nm a ON a.place_id = cl.ancestor WHERE a.place_type IN ('State', 'Country') GROUP BY cl.place),
t AS (SELECT nm.place_id, CASE WHEN q.chain IS NOT NULL THEN nm.name || ', ' || q.chain ELSE nm.name END AS path,
             q.chain IS NOT NULL AS qualified
      FROM nm LEFT JOIN q ON q.place = nm.place_id WHERE nm.place_type IN ('County', 'City')),
g AS (SELECT lower(path) AS key, qualified, min(path) AS path, list_sort(list(DISTINCT place_id)) AS place_ids FROM t GROUP BY 1, 2)
SELECT path, place_ids, len(place_ids) AS places,
       CASE WHEN NOT qualified THEN 'missing_parent' WHEN len(place_ids) > 1 THEN 'duplicate' ELSE 'unique' END AS status
FROM g
"""


#: Typed identifiers by the source that a reference names.
REFERENCE_PROPERTIES = {"country": "countryId", "geo": "geoId"}


def typed_references(places: DataFrame) -> DataFrame:
    """The distinct references 'source/id' that places make in ``contained_in``, typed and checked.

    A reference is 'unknown source' if its source has no typed identifier, 'dangling' if no place has the
    whole reference as its id, and 'resolved' otherwise. Without a slash, the source is empty.
    """
    items = places.select("place_id", F.explode(F.split("contained_in", ",")).alias("item")).withColumn("item", F.trim("item"))
    slash = F.instr("item", "/")
    references = items.where("item != ''").distinct().select(
        "place_id", "item", F.when(slash > 0, F.substring_index("item", "/", 1)).otherwise("").alias("source"),
        F.when(slash > 0, F.substr("item", slash + 1)).otherwise(F.col("item")).alias("ref_id"),
    )
    known = F.create_map(*[F.lit(x) for pair in REFERENCE_PROPERTIES.items() for x in pair])
    targets = places.select(F.col("place_id").alias("item"), F.lit(True).alias("found")).distinct()
    checked = references.withColumn("property", F.try_element_at(known, F.col("source"))).join(targets, "item", "left")
    status = F.when(F.col("property").isNull(), "unknown source").when(F.col("found").isNull(), "dangling").otherwise("resolved")
    return checked.select("place_id", "source", "ref_id", "property", status.alias("status"))


def extract_cross_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gazetteer's typed references and a count of references per unknown source; return the references."""
    folder = work_dir(spark, "cross_references")
    references = typed_references(_places(spark, data_dir))
    references.write.parquet(f"{folder}/references")
    written = spark.read.schema(references.schema).parquet(f"{folder}/references")
    unknown = written.where("status = 'unknown source'").groupBy("source").agg(F.count("*").alias("references"))
    unknown.write.parquet(f"{folder}/unknown_sources")
    return written


EXTRACT_CROSS_REFERENCES_SQL = """
WITH i AS (SELECT DISTINCT place_id, trim(x) AS item FROM (SELECT place_id, unnest(string_split(contained_in, ',')) AS x FROM places) WHERE trim(x) <> ''),
r AS (SELECT place_id, item, CASE WHEN contains(item, '/') THEN split_part(item, '/', 1) ELSE '' END AS source,
             CASE WHEN contains(item, '/') THEN substr(item, strpos(item, '/') + 1) ELSE item END AS ref_id FROM i)
SELECT place_id, source, ref_id, CASE source WHEN 'country' THEN 'countryId' WHEN 'geo' THEN 'geoId' END AS property,
       CASE WHEN source NOT IN ('country', 'geo') THEN 'unknown source'
            WHEN item IN (SELECT place_id FROM places) THEN 'resolved' ELSE 'dangling' END AS status
FROM r
"""

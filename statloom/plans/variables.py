"""Variable-node jobs: normalise, merge, filter, fingerprint and diff nodes; ids and vocabulary.

Nodes are handled as a triple table (node, property, value). Normalisation and grouping are native
expressions; no node is ever assembled on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.functions import nodes as N
from statloom.runtime import work_dir
from statloom.sources.tables import read_table

FIELDS = [
    "dcid",
    "type_of",
    "population_type",
    "measured_property",
    "stat_type",
    "measurement_qualifier",
    "measurement_denominator",
]


def _stat_vars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stat_vars")


def node_triples(stat_vars: DataFrame) -> DataFrame:
    """Normalised (node, property, value) triples of population_type, type_of and constraint items."""
    fields = F.array(
        F.struct(F.lit("population_type").alias("p"), F.col("population_type").alias("v")),
        F.struct(F.lit("type_of").alias("p"), F.col("type_of").alias("v")),
    )
    items = F.transform(
        F.coalesce(F.col("constraints"), F.array().cast("array<string>")),
        lambda it: F.struct(N.item_property(it).alias("p"), N.item_value(it).alias("v")),
    )
    return (
        stat_vars.select("node", F.explode(F.concat(fields, items)).alias("t"))
        .select(
            "node",
            F.trim(F.col("t.p")).alias("property"),
            N.normalize_value(F.col("t.v")).alias("value"),
        )
        .filter(F.col("property").isNotNull() & F.col("value").isNotNull())
    )


def normalize_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return node_triples(_stat_vars(spark, data_dir)).distinct()


NORMALIZE_NODES_SQL = r"""
WITH t AS (
  SELECT node, 'population_type' AS property, population_type AS v FROM stat_vars
  UNION ALL SELECT node, 'type_of', type_of FROM stat_vars
  UNION ALL SELECT node, regexp_extract(it, '^\s*([^:]*?)\s*:\s*(.*?)\s*$', 1),
                   regexp_extract(it, '^\s*([^:]*?)\s*:\s*(.*?)\s*$', 2)
  FROM (SELECT node, unnest(constraints) AS it FROM stat_vars) WHERE contains(it, ':'))
SELECT DISTINCT node, trim(property) AS property,
  regexp_replace(regexp_replace(trim(v), '^(dcs:|dcid:|schema:)', ''), '^"(.*)"$', '\1') AS value
FROM t WHERE v IS NOT NULL AND property IS NOT NULL
"""


def merge_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per node: sorted distinct stat types and sorted distinct trimmed constraint items."""
    sv = _stat_vars(spark, data_dir)
    items = sv.select("node", F.explode_outer("constraints").alias("item")).select("node", F.trim("item").alias("item"))
    types = sv.groupBy("node").agg(F.array_sort(F.collect_set("stat_type")).alias("stat_types"))
    cons = items.groupBy("node").agg(F.array_sort(F.collect_set("item")).alias("constraints"))
    return types.join(cons, "node", "full")


MERGE_NODES_SQL = """
WITH i AS (SELECT node, trim(unnest(constraints)) AS item FROM stat_vars),
t AS (SELECT node, list_sort(list_distinct(list(stat_type) FILTER (WHERE stat_type IS NOT NULL))) AS stat_types
      FROM stat_vars GROUP BY node),
c AS (SELECT node, list_sort(list_distinct(list(item))) AS constraints FROM i GROUP BY node)
SELECT t.node, t.stat_types, coalesce(c.constraints, []) AS constraints FROM t LEFT JOIN c USING (node)
"""


def filter_nodes(spark: SparkSession, data_dir: str, prop: str = "gender", value: str = "Female") -> DataFrame:
    """Nodes any of whose rows has the normalised constraint ``prop = value``."""
    t = node_triples(_stat_vars(spark, data_dir))
    return t.filter((F.col("property") == prop) & (F.col("value") == value)).select("node").distinct()


FILTER_NODES_SQL = (
    "WITH n AS (" + NORMALIZE_NODES_SQL + ") SELECT DISTINCT node FROM n WHERE property = 'gender' AND value = 'Female'"
)


def _row_fingerprints(sv: DataFrame) -> DataFrame:
    rows = sv.withColumn("row_id", F.monotonically_increasing_id())
    triples = node_triples(rows.select("row_id", F.col("row_id").cast("string").alias("node"), "population_type", "type_of", "constraints"))
    per_row = triples.groupBy(F.col("node").alias("rid")).agg(
        F.array_sort(F.collect_set(F.struct("property", "value"))).alias("pvs")
    )
    fp = rows.select(F.col("row_id").cast("string").alias("rid"), "node", "measured_property", "stat_type").join(per_row, "rid", "left")
    return fp.select(
        "node",
        F.sha2(F.to_json(F.struct("pvs", "measured_property", "stat_type")), 256).alias("fingerprint"),
    )


def match_by_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of distinct nodes (a < b) with a row of identical normalised definition."""
    fp = _row_fingerprints(_stat_vars(spark, data_dir)).distinct()
    a = fp.select(F.col("node").alias("node_a"), "fingerprint")
    b = fp.select(F.col("node").alias("node_b"), "fingerprint")
    return a.join(b, "fingerprint").filter(F.col("node_a") < F.col("node_b")).select("node_a", "node_b").distinct()


def diff_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For nodes defined more than once: constraint items added and deleted from the first to the second row.

    Definition order is the row order of the table, captured at scan time with an increasing id.
    """
    return second_definitions(_stat_vars(spark, data_dir).withColumn("row_id", F.monotonically_increasing_id()))


def second_definitions(sv: DataFrame) -> DataFrame:
    """What the second definition of each node, in the order of ``row_id``, changes in the first."""
    items = F.array_sort(
        F.array_distinct(
            F.transform(
                F.coalesce(F.col("constraints"), F.array().cast("array<string>")),
                lambda it: F.concat(F.trim(N.item_property(it)), F.lit(": "), N.normalize_value(N.item_value(it))),
            )
        )
    )
    defs = sv.select("node", "row_id", items.alias("items"), "stat_type")
    agg = defs.groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("row_id", "items", "stat_type"))).alias("definitions")
    )
    agg = agg.filter(F.size("definitions") > 1).withColumns({"first": F.col("definitions")[0], "second": F.col("definitions")[1]})
    return agg.select(
        "node",
        F.array_except("second.items", "first.items").alias("added"),
        F.array_except("first.items", "second.items").alias("deleted"),
        F.col("first.stat_type").alias("stat_type_before"),
        F.col("second.stat_type").alias("stat_type_after"),
    )


def derive_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-range constraint values that the label map does not know, with how many rows use them."""
    sv = _stat_vars(spark, data_dir)
    ns = r"^(dcs:|dcid:)"
    pairs = F.array_distinct(
        F.transform(
            F.coalesce(F.col("constraints"), F.array().cast("array<string>")),
            lambda it: F.struct(
                F.trim(N.item_property(it)).alias("property"), N.normalize_value(N.item_value(it), ns).alias("value")
            ),
        )
    )
    used = (
        sv.select(F.explode(pairs).alias("pv"))
        .select("pv.*")
        .filter(F.col("property").isNotNull() & F.col("value").isNotNull() & ~N.is_bracketed(F.col("value")))
    )
    lm = read_table(spark, data_dir, "label_map")
    known = (
        lm.select(F.explode(F.array("v1", "v2", "v3")).alias("v"))
        .filter(F.col("v").isNotNull())
        .select(N.normalize_value(F.col("v"), ns).alias("value"))
        .distinct()
    )
    return used.join(known, "value", "left_anti").groupBy("property", "value").agg(F.count(F.lit(1)).alias("uses"))


DERIVE_VOCABULARY_SQL = r"""
WITH rows AS (SELECT row_number() OVER () AS rid, constraints FROM stat_vars),
i AS (SELECT DISTINCT rid, trim(regexp_extract(it, '^\s*([^:]*?)\s*:\s*(.*?)\s*$', 1)) AS property,
        regexp_replace(regexp_replace(trim(regexp_extract(it, '^\s*([^:]*?)\s*:\s*(.*?)\s*$', 2)),
                       '^(dcs:|dcid:)', ''), '^"(.*)"$', '\1') AS value
      FROM (SELECT rid, unnest(constraints) AS it FROM rows) WHERE contains(it, ':')),
k AS (SELECT DISTINCT regexp_replace(regexp_replace(trim(v), '^(dcs:|dcid:)', ''), '^"(.*)"$', '\1') AS value
      FROM (SELECT v1 AS v FROM label_map UNION ALL SELECT v2 FROM label_map UNION ALL SELECT v3 FROM label_map)
      WHERE v IS NOT NULL)
SELECT property, value, count(*) AS uses FROM i
WHERE NOT regexp_matches(value, '^\[.*\]$') AND value NOT IN (SELECT value FROM k)
GROUP BY 1, 2
"""


def normalize_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bracketed constraint values parsed into bounds, a unit and a canonical name."""
    sv = _stat_vars(spark, data_dir)
    values = (
        sv.select(F.explode("constraints").alias("it"))
        .select(N.item_value(F.col("it")).alias("value"))
        .filter(F.col("value").isNotNull() & N.is_bracketed(F.col("value")))
        .distinct()
    )
    return N.with_quantity_parts(values, "value").select("value", "lo", "hi", "unit", "name")


def audit_variable_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids with two definitions, observed variables with no definition, defined variables never observed."""
    sv = _stat_vars(spark, data_dir)
    obs_vars = (
        read_table(spark, data_dir, "obs_records")
        .select(F.col("variable_measured").alias("variable"))
        .filter(F.col("variable").isNotNull())
        .distinct()
    )
    nodes = sv.select(F.col("node").alias("variable")).distinct()
    two = (
        sv.drop("description")
        .distinct()
        .groupBy(F.col("node").alias("variable"))
        .count()
        .filter(F.col("count") > 1)
        .select(F.lit("two_definitions").alias("issue"), "variable")
    )
    undefined = obs_vars.join(nodes, "variable", "left_anti").select(F.lit("undefined").alias("issue"), "variable")
    unused = nodes.join(obs_vars, "variable", "left_anti").select(F.lit("unused").alias("issue"), "variable")
    return two.unionByName(undefined).unionByName(unused)


AUDIT_VARIABLE_COVERAGE_SQL = """
WITH o AS (SELECT DISTINCT variable_measured AS v FROM obs_records WHERE variable_measured IS NOT NULL),
n AS (SELECT DISTINCT node AS v FROM stat_vars)
SELECT 'two_definitions' AS issue, node AS variable FROM (
  SELECT DISTINCT node, dcid, type_of, population_type, measured_property, stat_type, measurement_qualifier,
         measurement_denominator, constraints FROM stat_vars) GROUP BY node HAVING count(*) > 1
UNION ALL SELECT 'undefined', v FROM o WHERE v NOT IN (SELECT v FROM n)
UNION ALL SELECT 'unused', v FROM n WHERE v NOT IN (SELECT v FROM o)
"""


def variable_ids(stat_vars: DataFrame) -> DataFrame:
    """Canonical variable id of every node row, derived from its properties.

    Parts joined by ``_``: qualifier; statistic without ``Value`` (none for measuredValue); measured
    property; population; then constraint values ordered by case-folded property name. Ranges use
    their canonical names, booleans of ``is``/``has`` properties become Is/Not and Has/No, and a
    denominator appends PerCapita, Per<Property> or AsAFractionOf_<id>. A legacy ``dcid`` wins.
    """
    items = F.transform(
        F.coalesce(F.col("constraints"), F.array().cast("array<string>")),
        lambda it: F.struct(
            F.lower(F.trim(N.item_property(it))).alias("key"),
            F.trim(N.item_property(it)).alias("property"),
            N.normalize_value(N.item_value(it)).alias("value"),
        ),
    )
    rows = stat_vars.withColumn("items", F.array_sort(F.filter(items, lambda s: s["property"].isNotNull())))

    def constraint_token(s: Column) -> Column:
        prop, value = s["property"], s["value"]
        quantity = N.quantity_name(N.quantity_parts(value))
        rest = N.upper_first(F.regexp_replace(prop, r"^(is|has)", ""))
        boolean = (
            F.when(prop.startswith("is") & (value == "True"), F.concat(F.lit("Is"), rest))
            .when(prop.startswith("is") & (value == "False"), F.concat(F.lit("Not"), rest))
            .when(prop.startswith("has") & (value == "True"), F.concat(F.lit("Has"), rest))
            .when(prop.startswith("has") & (value == "False"), F.concat(F.lit("No"), rest))
        )
        return F.coalesce(boolean, F.when(N.is_bracketed(value), quantity), N.id_token(value))

    stat = F.regexp_replace(F.col("stat_type"), "Value$", "")
    stat_part = F.when(F.col("stat_type") == "measuredValue", F.lit(None)).otherwise(N.upper_first(stat))
    denom = N.normalize_value(F.col("measurement_denominator"))
    denom_part = (
        F.when(denom.isNull(), F.lit(None))
        .when(denom == "Count_Person", F.lit("PerCapita"))
        .when(denom.rlike("^[a-z]"), F.concat(F.lit("Per"), N.upper_first(denom)))
        .otherwise(F.concat(F.lit("AsAFractionOf_"), denom))
    )
    parts = F.concat(
        F.array(
            N.id_token(F.col("measurement_qualifier")),
            stat_part,
            N.id_token(F.col("measured_property")),
            N.id_token(F.col("population_type")),
        ),
        F.transform("items", constraint_token),
        F.array(denom_part),
    )
    generated = F.array_join(F.filter(parts, lambda p: p.isNotNull() & (p != "")), "_")
    legacy = N.normalize_value(F.col("dcid"))
    fields = F.map_filter(
        F.create_map(
            F.lit("populationType"), N.normalize_value(F.col("population_type")),
            F.lit("measuredProperty"), F.col("measured_property"),
            F.lit("statType"), F.col("stat_type"),
            F.lit("measurementQualifier"), F.col("measurement_qualifier"),
            F.lit("measurementDenominator"), denom,
        ),
        lambda k, v: v.isNotNull(),
    )
    # Fold the constraint items into the map; the first value of a repeated property wins.
    pvs = F.aggregate(
        "items",
        fields,
        lambda acc, s: F.when(
            F.map_contains_key(acc, s["property"]), acc
        ).otherwise(F.map_concat(acc, F.create_map(s["property"], s["value"]))),
    )
    return rows.select(
        "node",
        F.coalesce(legacy, generated).alias("variable"),
        pvs.alias("pvs"),
    )


def build_variable_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct variable catalogue: canonical id, its property map and the source nodes."""
    ids = variable_ids(_stat_vars(spark, data_dir))
    return (
        ids.withColumn("pv_list", F.array_sort(F.map_entries("pvs")))
        .groupBy("variable", "pv_list")
        .agg(F.array_sort(F.collect_set("node")).alias("nodes"))
        .select("variable", F.map_from_entries("pv_list").alias("pvs"), "nodes")
    )


GRAPH_FIELDS = ["dcid", "type_of", "population_type", "measured_property", "stat_type",
                "measurement_qualifier", "measurement_denominator"]


def render_node_text(stat_vars: DataFrame) -> DataFrame:
    """One text record per row: ``Node: <node>`` then ``prop: value`` lines, in column order."""
    lines = F.concat(
        F.array(F.concat(F.lit("Node: "), F.col("node"))),
        F.filter(
            F.array(*[F.concat(F.lit(f + ": "), F.col(f)) for f in GRAPH_FIELDS]), lambda x: x.isNotNull()
        ),
        F.coalesce(F.col("constraints"), F.array().cast("array<string>")),
        F.filter(F.array(F.concat(F.lit("description: "), F.col("description"))), lambda x: x.isNotNull()),
    )
    return stat_vars.select(F.concat(F.array_join(lines, "\n"), F.lit("\n")).alias("value"))


def parse_node_text(records: DataFrame) -> DataFrame:
    """Triples of blank-line-separated records; position is the line index within its record."""
    lines = F.filter(F.split(F.col("value"), r"\r?\n"), lambda x: F.trim(x) != "")
    exploded = records.select(lines.alias("lines")).filter(F.size("lines") > 0).select(
        F.trim(N.item_value(F.try_element_at("lines", F.lit(1)))).alias("node"),
        F.posexplode("lines").alias("position", "line"),
    )
    return exploded.select(
        "node",
        F.trim(N.item_property(F.col("line"))).alias("property"),
        F.trim(N.item_value(F.col("line"))).alias("value"),
        F.col("position").cast("long").alias("position"),
    )


def read_graph_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render variable nodes as text records, write them, and parse them back into triples."""
    folder = work_dir(spark, "graph_nodes")
    render_node_text(_stat_vars(spark, data_dir)).write.mode("errorifexists").text(folder)
    return parse_node_text(spark.read.option("lineSep", "\n\n").text(folder))


def raw_triples(stat_vars: DataFrame) -> DataFrame:
    """(node, property, value) triples as written: population_type, type_of and constraint items,
    trimmed but with their namespaces kept."""
    fields = F.array(
        F.struct(F.lit("population_type").alias("p"), F.col("population_type").alias("v")),
        F.struct(F.lit("type_of").alias("p"), F.col("type_of").alias("v")),
    )
    items = F.transform(
        F.coalesce(F.col("constraints"), F.array().cast("array<string>")),
        lambda it: F.struct(N.item_property(it).alias("p"), N.item_value(it).alias("v")),
    )
    return (
        stat_vars.select("node", F.explode(F.concat(fields, items)).alias("t"))
        .select("node", F.trim(F.col("t.p")).alias("property"), F.trim(F.col("t.v")).alias("value"))
        .filter(F.col("property").isNotNull() & F.col("value").isNotNull())
    )


def rewrite_triples(triples: DataFrame, rules: DataFrame) -> DataFrame:
    """Apply (kind, old, new) rules to triples: ``property`` renames a property, ``namespace``
    renames the prefix before a value's colon, then ``value`` renames a whole value.

    Rules are configuration of a few rows (one per old name, checked), joined by broadcast.
    """
    ns_pattern = r"^([A-Za-z]+):(.*)$"

    def kind(k: str) -> DataFrame:
        return F.broadcast(rules.filter(F.col("kind") == k).select(F.col("old").alias(f"{k}_old"), F.col("new").alias(f"{k}_new")))

    t = triples.join(kind("property"), F.col("property") == F.col("property_old"), "left").select(
        "node", F.coalesce("property_new", "property").alias("property"), "value"
    )
    ns = F.regexp_extract("value", ns_pattern, 1)
    t = t.withColumn("_ns", F.when(ns != "", ns)).join(kind("namespace"), F.col("_ns") == F.col("namespace_old"), "left")
    t = t.select(
        "node",
        "property",
        F.when(F.col("namespace_new").isNotNull(), F.concat("namespace_new", F.lit(":"), F.regexp_extract("value", ns_pattern, 2)))
        .otherwise(F.col("value"))
        .alias("value"),
    )
    return t.join(kind("value"), F.col("value") == F.col("value_old"), "left").select(
        "node", "property", F.coalesce("value_new", "value").alias("value")
    )


NODE_REWRITE_RULES = [
    ("property", "population_type", "populationType"),
    ("property", "type_of", "typeOf"),
    ("namespace", "dcs", "dcid"),
    ("value", '"True"', "True"),
]


def rewrite_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variable-node triples with properties, namespaces and values renamed by the rule list."""
    rules = spark.createDataFrame(NODE_REWRITE_RULES, "kind string, old string, new string")
    if rules.groupBy("kind", "old").count().filter(F.col("count") > 1).count():
        raise ValueError("a rule renames the same name twice")
    return rewrite_triples(raw_triples(_stat_vars(spark, data_dir)), rules).distinct()


REWRITE_NODES_SQL = r"""
WITH t AS (
  SELECT node, 'population_type' AS property, population_type AS v FROM stat_vars
  UNION ALL SELECT node, 'type_of', type_of FROM stat_vars
  UNION ALL SELECT node, regexp_extract(it, '^\s*([^:]*?)\s*:\s*(.*?)\s*$', 1),
                   regexp_extract(it, '^\s*([^:]*?)\s*:\s*(.*?)\s*$', 2)
  FROM (SELECT node, unnest(constraints) AS it FROM stat_vars) WHERE contains(it, ':')),
r AS (SELECT node, CASE trim(property) WHEN 'population_type' THEN 'populationType' WHEN 'type_of' THEN 'typeOf'
                    ELSE trim(property) END AS property,
             CASE WHEN regexp_extract(trim(v), '^([A-Za-z]+):(.*)$', 1) = 'dcs'
                  THEN 'dcid:' || regexp_extract(trim(v), '^([A-Za-z]+):(.*)$', 2) ELSE trim(v) END AS value
      FROM t WHERE v IS NOT NULL AND property IS NOT NULL)
SELECT DISTINCT node, property, CASE WHEN value = '"True"' THEN 'True' ELSE value END AS value FROM r
"""


def definition_key(sv: DataFrame) -> Column:
    """Text of a node definition with its constraint items trimmed and sorted; nulls keep their place."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in ("type_of", "population_type", "measured_property", "stat_type",
                                                       "measurement_qualifier", "measurement_denominator")]
    items = F.array_join(F.array_sort(F.transform(F.coalesce("constraints", F.array().cast("array<string>")), lambda x: F.trim(x))), ";")
    return F.concat_ws("|", *parts, items)


def new_nodes_only(spark: SparkSession, data_dir: str, published_release: str = "2025-12") -> DataFrame:
    """Catalogue nodes still to publish: nodes the published release never observed ('new') and
    observed nodes whose catalogue definitions conflict ('changed'); published, consistent nodes
    are dropped."""
    sv = _stat_vars(spark, data_dir)
    published = (
        read_table(spark, data_dir, "obs_records")
        .filter(F.col("release") == published_release)
        .select(F.col("variable_measured").alias("node"))
        .distinct()
    )
    defs = sv.groupBy("node").agg(F.count_distinct(definition_key(sv)).alias("definitions"))
    new = defs.join(published, "node", "left_anti").withColumn("reason", F.lit("new"))
    changed = defs.join(published, "node", "left_semi").filter(F.col("definitions") > 1).withColumn("reason", F.lit("changed"))
    return new.unionByName(changed)


NEW_NODES_ONLY_SQL = """
WITH d AS (SELECT node, count(DISTINCT concat_ws('|', coalesce(type_of, ''), coalesce(population_type, ''),
                  coalesce(measured_property, ''), coalesce(stat_type, ''), coalesce(measurement_qualifier, ''),
                  coalesce(measurement_denominator, ''),
                  array_to_string(list_sort(list_transform(coalesce(constraints, []), lambda x: trim(x))), ';'))) AS definitions
           FROM stat_vars GROUP BY node),
p AS (SELECT DISTINCT variable_measured AS node FROM obs_records WHERE release = '2025-12')
SELECT node, definitions, 'new' AS reason FROM d WHERE node NOT IN (SELECT node FROM p)
UNION ALL
SELECT node, definitions, 'changed' FROM d WHERE node IN (SELECT node FROM p) AND definitions > 1
"""

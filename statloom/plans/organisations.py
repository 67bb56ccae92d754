"""Owner and facility jobs: emission allocation, fuzzy name matching, deduplication and registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statloom.functions.names import match_key
from statloom.operators.components import min_label_components
from statloom.operators.similarity import similar_pairs
from statloom.plans.releases import CURRENT, clean_release_sql, observations_of
from statloom.runtime import cut_lineage
from statloom.sources.tables import read_table


def _owners(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "facility_owners")


def allocate_facility_emissions(spark: SparkSession, data_dir: str, release: str = CURRENT) -> DataFrame:
    """Facility values shared among that year's owners by ownership percentage, summed per company."""
    obs = observations_of(spark, data_dir, release).filter(F.col("place").startswith("facility/"))
    facts = obs.select(
        F.regexp_replace("place", "^facility/", "").alias("facility_id"),
        F.substring("date", 1, 4).cast("int").alias("year"),
        "variable",
        "value",
    )
    owners = (
        _owners(spark, data_dir)
        .distinct()
        .filter(F.col("year").isNotNull())
        .select(
            "facility_id",
            "year",
            F.trim("parent_company_name").alias("company"),
            F.coalesce(F.col("parent_co_percent_own"), F.lit(100.0)).alias("pct"),
        )
    )
    return (
        facts.join(owners, ["facility_id", "year"])
        .groupBy("company", "variable", "year")
        .agg(F.sum(F.col("value") * F.col("pct") / 100).alias("value"))
    )


ALLOCATE_FACILITY_EMISSIONS_SQL = (
    "WITH "
    + clean_release_sql()
    + """,
f AS (SELECT substr(place, 10) AS facility_id, CAST(substr(date, 1, 4) AS INTEGER) AS year, variable, value
      FROM clean WHERE starts_with(place, 'facility/')),
o AS (SELECT DISTINCT * FROM facility_owners WHERE year IS NOT NULL)
SELECT trim(o.parent_company_name) AS company, f.variable, f.year,
       sum(f.value * coalesce(o.parent_co_percent_own, 100) / 100) AS value
FROM f JOIN o ON f.facility_id = o.facility_id AND f.year = o.year GROUP BY 1, 2, 3
"""
)


def address_key(street, zip_code):
    return F.when(
        street.isNotNull() & zip_code.isNotNull(), F.concat(F.lower(F.trim(street)), F.lit("|"), F.trim(zip_code))
    )


def merge_entity_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner records that share a name key or an address key, transitively, as one entity.

    The entity label is the smallest name key in the component, found by minimum-label propagation
    over the record-key graph.
    """
    cols = ["parent_company_name", "parent_co_street_address", "parent_co_zip"]
    records = _owners(spark, data_dir).select(*cols).distinct()
    names = records.select("parent_company_name").distinct().withColumn("name_key", match_key("parent_company_name"))
    recs = records.join(names, "parent_company_name", "left").withColumn(
        "node", F.to_json(F.struct(*cols))
    )
    keys = recs.select(
        "node",
        F.explode(
            F.filter(
                F.array(
                    F.concat(F.lit("n:"), F.col("name_key")),
                    F.concat(F.lit("a:"), address_key(F.col("parent_co_street_address"), F.col("parent_co_zip"))),
                ),
                lambda k: k.isNotNull(),
            )
        ).alias("key"),
    )
    labels = recs.select("node", F.col("name_key").alias("label"))
    comp = min_label_components(keys, labels)
    return recs.join(comp, "node").select(*cols, F.col("label").alias("entity"))


def company_grams(df: DataFrame, key: str) -> DataFrame:
    """Words and distinct 4-character substrings of a name key, each with its first position."""
    words = F.filter(F.split(F.col(key), " "), lambda w: w != "")
    n = F.length(F.col(key))
    quads = F.when(n >= 4, F.transform(F.sequence(F.lit(1), n - 3), lambda i: F.substring(F.col(key), i, 4))).otherwise(
        F.array(F.col(key))
    )
    grams = F.concat(F.transform(words, lambda w: F.concat(F.lit("w:"), w)), F.transform(quads, lambda q: F.concat(F.lit("q:"), q)))
    return (
        df.select("name", F.posexplode(grams).alias("pos", "gram"))
        .groupBy("name", "gram")
        .agg(F.min("pos").alias("pos"))
    )


def ngram_match(spark: SparkSession, data_dir: str, k: int = 3, min_share: float = 0.8) -> DataFrame:
    """Top-``k`` matches of each company name among the distinct names, by shared words and 4-grams.

    A candidate must share at least max(1, 0.8 x query grams) grams; its score is the sum of the
    inverse gram frequencies, plus 10000 x (query grams - first matched position), plus 100 per
    matched gram. Only the rarest ``n - required + 1`` grams of a query are used to draw candidates,
    which loses no candidate that can reach the required share; candidates are then scored in full.
    """
    names = (
        _owners(spark, data_dir)
        .select(F.trim("parent_company_name").alias("name"))
        .filter(F.col("name") != "")
        .distinct()
        .withColumn("key", match_key("name"))
    )
    grams = cut_lineage(company_grams(names, "key"))
    freq = grams.groupBy("gram").agg(F.count(F.lit(1)).alias("f"))
    qg = grams.join(freq, "gram").withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("name")))
    need = F.greatest(F.lit(1), F.ceil(F.lit(min_share) * F.col("n")))
    rare = qg.withColumn("r", F.row_number().over(Window.partitionBy("name").orderBy("f", "gram"))).filter(
        F.col("r") <= F.col("n") - need + 1
    )
    cand = (
        rare.select(F.col("name").alias("query"), "gram")
        .join(grams.select(F.col("name").alias("match"), "gram"), "gram")
        .select("query", "match")
        .distinct()
    )
    q_all = qg.select(F.col("name").alias("query"), "gram", "pos", "f", "n")
    c_all = grams.select(F.col("name").alias("match"), "gram")
    scored = (
        cand.join(q_all, "query")
        .join(c_all, ["match", "gram"])
        .groupBy("query", "match")
        .agg(
            F.count(F.lit(1)).alias("matches"),
            F.sum(1.0 / F.col("f")).alias("rarity"),
            F.min("pos").alias("first_pos"),
            F.first("n").alias("n"),
        )
        .filter(F.col("matches") >= F.greatest(F.lit(1), F.ceil(F.lit(min_share) * F.col("n"))))
        .withColumn("score", F.col("rarity") + 10000 * (F.col("n") - F.col("first_pos")) + 100 * F.col("matches"))
    )
    w = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("match"))
    return (
        scored.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select(F.col("query").alias("name"), "match", "score", "rank")
    )


def dedupe_organisations(spark: SparkSession, data_dir: str, threshold: float = 0.8) -> DataFrame:
    """Owner ids linked when they share an address and their names are similar above ``threshold``.

    The id of a name is its normalised key. Of two linked ids the more frequent, then the longer,
    then the smaller wins; every id then follows its winners to the end of the chain by pointer
    jumping, so the final canonical id of a chain is its strongest member.
    """
    owners = _owners(spark, data_dir)
    names = owners.select("parent_company_name").distinct().withColumn("cid", match_key("parent_company_name"))
    rows = owners.join(names, "parent_company_name").filter(F.col("cid").isNotNull() & (F.col("cid") != ""))
    counts = rows.groupBy("cid").agg(F.count(F.lit(1)).alias("occurrences"))
    blocks = (
        rows.select("cid", address_key(F.col("parent_co_street_address"), F.col("parent_co_zip")).alias("block"))
        .filter(F.col("block").isNotNull())
        .distinct()
        .select(F.col("cid").alias("id"), "block", F.col("cid").alias("text"))
    )
    pairs = similar_pairs(blocks, threshold).select("id_a", "id_b").distinct()
    strength = counts.select(F.col("cid").alias("id"), F.struct("occurrences", F.length("cid").alias("len"), F.col("cid").alias("tie")).alias("s"))
    sa = strength.select(F.col("id").alias("id_a"), F.col("s").alias("sa"))
    sb = strength.select(F.col("id").alias("id_b"), F.col("s").alias("sb"))
    oriented = pairs.join(sa, "id_a").join(sb, "id_b").select(
        F.when(F.col("sa") < F.col("sb"), F.col("id_a")).otherwise(F.col("id_b")).alias("loser"),
        F.when(F.col("sa") < F.col("sb"), F.col("id_b")).otherwise(F.col("id_a")).alias("winner"),
        F.greatest("sa", "sb").alias("ws"),
    )
    pointer = cut_lineage(oriented.groupBy("loser").agg(F.max_by("winner", "ws").alias("winner")))
    while True:
        nxt = pointer.alias("p").join(pointer.alias("q"), F.col("p.winner") == F.col("q.loser"), "left").select(
            F.col("p.loser").alias("loser"), F.coalesce(F.col("q.winner"), F.col("p.winner")).alias("winner")
        )
        nxt = cut_lineage(nxt)
        changed = nxt.join(pointer, ["loser", "winner"], "left_anti")
        pointer = nxt
        if changed.isEmpty():
            break
    return (
        counts.join(pointer.withColumnRenamed("loser", "cid"), "cid", "left")
        .select(F.col("cid").alias("company_id"), F.coalesce("winner", "cid").alias("canonical_id"), "occurrences")
    )


def node_line(prop: str, value: F.Column, quoted: bool = False) -> F.Column:
    """``prop: value`` (the value in double quotes when ``quoted``), or null when the value is missing."""
    text = F.concat(F.lit('"'), F.regexp_replace(value, '"', "'"), F.lit('"')) if quoted else value
    return F.when(value.isNotNull() & (F.trim(value.cast("string")) != ""), F.concat(F.lit(f"{prop}: "), text.cast("string")))


REQUIRED_OWNER_FIELDS = ("facility_id", "parent_company_name")


def render_optional_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ownership row rendered as a node text: lines whose optional field is missing are left
    out, rows missing a required field (facility or company) are rejected with an empty text."""
    own = _owners(spark, data_dir).distinct()
    subject = F.concat(F.lit("Node: dcid:ownership/"), F.col("facility_id"), F.lit("_"), F.coalesce(F.col("year").cast("string"), F.lit("any")),
                       F.lit("_"), F.sha2(F.trim("parent_company_name"), 256))
    lines = [
        subject,
        F.lit("typeOf: dcs:Ownership"),
        node_line("facility", F.concat(F.lit("dcid:epaGhgrpFacilityId/"), F.col("facility_id"))),
        node_line("year", F.col("year").cast("string")),
        node_line("parentCompanyName", F.trim("parent_company_name"), quoted=True),
        node_line("streetAddress", F.trim("parent_co_street_address"), quoted=True),
        node_line("addressLocality", F.trim("parent_co_city"), quoted=True),
        node_line("addressRegion", F.trim("parent_co_state"), quoted=True),
        node_line("postalCode", F.trim("parent_co_zip"), quoted=True),
        node_line("percentOwned", F.col("parent_co_percent_own").cast("string")),
    ]
    complete = F.lit(True)
    for f in REQUIRED_OWNER_FIELDS:
        complete = complete & F.col(f).isNotNull() & (F.trim(F.col(f)) != "")
    return own.select(
        "facility_id",
        "year",
        "parent_company_name",
        F.when(complete, "rendered").otherwise("rejected").alias("status"),
        F.when(complete, F.concat_ws("\n", *lines)).otherwise(F.lit("")).alias("text"),
    )


RENDER_OPTIONAL_NODES_SQL = r"""
WITH o AS (SELECT DISTINCT * FROM facility_owners),
l AS (SELECT *, trim(parent_company_name) IS NOT NULL AND trim(parent_company_name) <> '' AND facility_id IS NOT NULL
              AND trim(facility_id) <> '' AS ok FROM o)
SELECT facility_id, year, parent_company_name, CASE WHEN ok THEN 'rendered' ELSE 'rejected' END AS status,
  CASE WHEN ok THEN concat_ws(chr(10),
    'Node: dcid:ownership/' || facility_id || '_' || coalesce(CAST(year AS VARCHAR), 'any') || '_' || sha256(trim(parent_company_name)),
    'typeOf: dcs:Ownership',
    'facility: dcid:epaGhgrpFacilityId/' || facility_id,
    CASE WHEN year IS NOT NULL THEN 'year: ' || CAST(year AS VARCHAR) END,
    CASE WHEN trim(parent_company_name) <> '' THEN 'parentCompanyName: "' || replace(trim(parent_company_name), '"', '''') || '"' END,
    CASE WHEN trim(parent_co_street_address) <> '' THEN 'streetAddress: "' || replace(trim(parent_co_street_address), '"', '''') || '"' END,
    CASE WHEN trim(parent_co_city) <> '' THEN 'addressLocality: "' || replace(trim(parent_co_city), '"', '''') || '"' END,
    CASE WHEN trim(parent_co_state) <> '' THEN 'addressRegion: "' || replace(trim(parent_co_state), '"', '''') || '"' END,
    CASE WHEN trim(parent_co_zip) <> '' THEN 'postalCode: "' || replace(trim(parent_co_zip), '"', '''') || '"' END,
    CASE WHEN parent_co_percent_own IS NOT NULL THEN 'percentOwned: ' || CAST(parent_co_percent_own AS VARCHAR) END)
  ELSE '' END AS text
FROM l
"""


def build_relation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ownership edges oriented from facility to owning company, with the year and share as evidence.

    The facility end resolves to the facility place observed in either release ('facility/<id>'),
    the company end to its registry entity (records sharing a name or address key). A pair with an
    unresolved end is dropped. Name variants of one company on one facility and year become one
    edge with the largest share; a missing share counts as 100.
    """
    cols = ["parent_company_name", "parent_co_street_address", "parent_co_zip"]
    own = _owners(spark, data_dir).distinct()
    registry = merge_entity_registry(spark, data_dir)
    cond = [own[c].eqNullSafe(registry[c]) for c in cols]
    resolved = own.join(registry, cond).select(
        F.concat(F.lit("facility/"), F.trim(own["facility_id"])).alias("facility"),
        registry["entity"].alias("company"),
        own["year"],
        F.coalesce(own["parent_co_percent_own"], F.lit(100.0)).alias("share"),
        own["parent_company_name"].alias("name"),
    )
    observed = (
        read_table(spark, data_dir, "obs_records")
        .select(F.col("observation_about").alias("facility"))
        .filter(F.col("facility").startswith("facility/"))
        .distinct()
    )
    return (
        resolved.join(observed, "facility", "left_semi")
        .groupBy("facility", "company", "year")
        .agg(F.max("share").alias("share"), F.count_distinct("name").alias("name_variants"))
    )

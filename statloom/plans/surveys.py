"""Survey jobs: wide tables whose column headers are made of parts, to observations.

A specification says what the parts of a header mean, which columns to leave out, and which count each
percentage is a share of. It is a small catalogue; the survey cells are the data that grow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statloom.runtime import cut_lineage, work_dir
from statloom.sources.tables import read_table

SEPARATOR = "!!"
DEFAULT = "_DEFAULT"

_MEASUREMENT, _POPULATION, _PARTS = 1, 0, 2


def _rules(spec: DataFrame, section: str) -> DataFrame:
    return spec.where(F.col("section") == section)


def _chosen(columns: DataFrame, rules: DataFrame) -> DataFrame:
    """The measurement rules of each column: of the token that is its whole name, else of the first part with one, else the default."""
    names = F.concat(F.array(F.struct(F.lit(-1).alias("at"), F.col("column_name").alias("token"))),
                     F.transform("parts", lambda part, i: F.struct(i.alias("at"), part.alias("token"))),
                     F.array(F.struct(F.size("parts").alias("at"), F.lit(DEFAULT).alias("token"))))
    hits = columns.select("column_name", F.inline(names)).join(rules, "token")
    first = hits.groupBy("column_name").agg(F.min("at").alias("at"))
    return hits.join(first, ["column_name", "at"]).select("column_name", "property", "value", F.lit(_MEASUREMENT).alias("step"), F.lit(0).alias("at"), "spec_no")


def _population(columns: DataFrame, rules: DataFrame) -> DataFrame:
    """populationType by the first token that occurs inside a part; the rules, a few of the catalogue, become one expression."""
    tokens = rules.orderBy("spec_no").select("token", "value").collect()
    occurs = lambda token: F.exists("parts", lambda part: part.contains(token))
    inside = [F.when(occurs(token), F.struct(F.lit(value).cast("string").alias("v"))) for token, value in tokens if token != DEFAULT]
    default = next((value for token, value in tokens if token == DEFAULT), None)
    value = F.coalesce(*inside, F.struct(F.lit(default).cast("string").alias("v")))["v"]
    return columns.select("column_name", F.lit("populationType").alias("property"), value.alias("value"), F.lit(_POPULATION).alias("step"), F.lit(0).alias("at"), F.lit(0).alias("spec_no"))


def define_columns(names: DataFrame, spec: DataFrame) -> DataFrame:
    """The definition of each column of ``names`` (column_name) by the rules of ``spec``, as 'property=value;...'.

    Columns with an ignored part are left out, and so is a column that another one, named by one more
    part, is declared a special case of. Later rules override earlier ones: measurement, then each part
    from the left. A rule without a property or value sets nothing.
    """
    columns = names.select("column_name").distinct().withColumn("parts", F.split("column_name", SEPARATOR))
    own = F.explode(F.array_distinct(F.concat("parts", F.array("column_name")))).alias("token")
    ignored = columns.select("column_name", own).join(_rules(spec, "ignore"), "token", "left_semi")
    columns = columns.join(ignored, "column_name", "left_anti")
    parts = columns.select("column_name", F.posexplode("parts").alias("at", "part"))
    pvs = _rules(spec, "pvs").withColumn("key", F.lower("token"))
    of_parts = parts.join(pvs, F.lower("part") == F.col("key")).select("column_name", "property", "value", F.lit(_PARTS).alias("step"), "at", "spec_no")
    given = reduce(DataFrame.unionByName, [_chosen(columns, _rules(spec, "measurement")), _population(columns, _rules(spec, "population")), of_parts])
    given = given.where("property is not null and value is not null")
    last = given.groupBy("column_name", "property").agg(F.max_by("value", F.struct("step", "at", "spec_no")).alias("value"))
    pairs = F.transform(F.sort_array(F.collect_list(F.struct("property", "value"))), lambda p: F.concat(p["property"], F.lit("="), p["value"]))
    defined = columns.select("column_name").join(last.groupBy("column_name").agg(F.array_join(pairs, ";").alias("definition")), "column_name", "left")

    special = _rules(spec, "specialization").select("token", F.col("value").alias("general")).distinct()
    final, rest = F.element_at("parts", -1), F.slice("parts", 1, F.size("parts") - 1)
    special = columns.where(F.size("parts") > 1).select(final.alias("token"), rest.alias("rest")).join(special, "token").where(F.array_contains("rest", F.col("general")))
    replaced = special.select(F.array_join("rest", SEPARATOR).alias("column_name"))
    return defined.join(replaced, "column_name", "left_anti").select("column_name", F.coalesce("definition", F.lit("")).alias("definition"))


def map_header_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """The definition of the variable that each survey column measures."""
    return define_columns(read_table(spark, data_dir, "survey_cells"), read_table(spark, data_dir, "survey_spec"))


MAP_HEADER_SPEC_SQL = """
WITH c0 AS (SELECT DISTINCT column_name, string_split(column_name, '!!') AS parts FROM survey_cells),
c AS (SELECT * FROM c0 WHERE NOT EXISTS (SELECT 1 FROM survey_spec s WHERE section = 'ignore'
        AND (s.token = column_name OR list_contains(parts, s.token)))),
p AS (SELECT column_name, generate_subscripts(parts, 1) AS pos, unnest(parts) AS part FROM c),
m AS (SELECT column_name, s.*, 0 AS pos FROM c JOIN survey_spec s ON s.section = 'measurement' AND s.token = column_name
      UNION ALL SELECT column_name, s.*, pos FROM p JOIN survey_spec s ON s.section = 'measurement' AND s.token = part
      UNION ALL SELECT column_name, s.*, 1000000 FROM c, survey_spec s WHERE s.section = 'measurement' AND s.token = '_DEFAULT'),
m1 AS (SELECT * FROM m QUALIFY rank() OVER (PARTITION BY column_name ORDER BY pos) = 1),
u AS (SELECT column_name, s.value FROM c JOIN survey_spec s ON s.section = 'population'
        AND (s.token = '_DEFAULT' OR len(list_filter(parts, lambda x: contains(x, s.token))) > 0)
      QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY s.token = '_DEFAULT', s.spec_no) = 1),
g AS (SELECT column_name, property, value, 1 AS step, 0 AS pos, spec_no FROM m1
      UNION ALL SELECT column_name, 'populationType', value, 0, 0, 0 FROM u
      UNION ALL SELECT column_name, property, value, 2, pos, spec_no FROM p JOIN survey_spec s ON s.section = 'pvs' AND lower(s.token) = lower(part)),
l AS (SELECT column_name, property, value FROM g WHERE property IS NOT NULL AND value IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY column_name, property ORDER BY step DESC, pos DESC, spec_no DESC) = 1),
r AS (SELECT array_to_string(parts[:-2], '!!') AS removed FROM c JOIN survey_spec s ON s.section = 'specialization'
      WHERE s.token = parts[-1] AND list_contains(parts[:-2], s.value))
SELECT c.column_name, coalesce(string_agg(property || '=' || value, ';' ORDER BY property), '') AS definition
FROM c LEFT JOIN l USING (column_name) WHERE c.column_name NOT IN (SELECT removed FROM r) GROUP BY ALL
"""

_BOUND = r"\s*([+-]?[0-9][0-9,.]*)%?\s*"
RANGE = rf"\s*\({_BOUND}-{_BOUND}\)$"


def _plain(text: Column) -> Column:
    """A plain decimal number, without thousands commas and a percent sign; null for other texts."""
    bare = F.replace(F.regexp_replace(F.trim(text), r"\s*%$", ""), F.lit(","), F.lit(""))
    return F.when(bare.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"), bare.try_cast("double"))


def survey_number(text: Column) -> Column:
    """``struct<number, lower, upper>`` of texts such as '1,204', '70.8%' and '70.8 (68.4-73.4)'."""
    trimmed = F.trim(text)
    bound = lambda i: _plain(F.when(trimmed.rlike(RANGE), F.regexp_extract(trimmed, RANGE, i)))
    return F.struct(_plain(F.regexp_replace(trimmed, RANGE, "")).alias("number"), bound(1).alias("lower"), bound(2).alias("upper"))


def record_numbers(cells: DataFrame, spec: DataFrame) -> DataFrame:
    """The number in every survey cell, next to the count that it is a share of.

    Of cells sent again only the latest counts. All cells of one record (survey, geo_id, period) meet in
    one shuffle; a record is as wide as its survey. ``count_column`` is null for columns that are no
    percentage, and ``denominator`` where that column holds no number.
    """
    record = ["survey", "geo_id", "period"]
    shares = _rules(spec, "denominator").groupBy(F.col("token").alias("column_name")).agg(F.min_by(F.struct("value"), "spec_no").alias("of"))
    shares = shares.select("column_name", F.col("of.value").alias("count_column"), F.lit(True).alias("is_share"))
    latest = cells.repartition(*record).groupBy(*record, "column_name").agg(F.max(F.struct("cell_id", "value_text")).alias("last"))
    parsed = latest.join(F.broadcast(shares), "column_name", "left").withColumn("parsed", survey_number(F.col("last.value_text")))
    cell = F.struct("column_name", "last.cell_id", "last.value_text", "parsed.*", "count_column", F.coalesce("is_share", F.lit(False)).alias("is_share"))
    whole = parsed.groupBy(*record).agg(F.collect_list(cell).alias("cells"))
    numbers = F.map_from_entries(F.transform("cells", lambda c: F.struct(c["column_name"], c["number"])))
    whole = whole.withColumn("numbers", numbers)
    paired = F.transform("cells", lambda c: c.withField("denominator", F.try_element_at("numbers", F.coalesce(c["count_column"], F.lit("")))))
    return whole.select(*record, F.inline(paired))


def _share(number: str) -> Column:
    return F.round(F.col(number) / 100 * F.col("denominator"), 3)


def percent_to_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every percentage of the surveys with the count that it stands for."""
    cells = record_numbers(read_table(spark, data_dir, "survey_cells"), read_table(spark, data_dir, "survey_spec"))
    shares = cells.where("is_share and number is not null")
    return shares.select("survey", "geo_id", "period", "column_name", F.col("number").alias("percent"), "denominator", _share("number").alias("count"))


_NUMBERS_SQL = r"""
l AS (SELECT * FROM survey_cells QUALIFY row_number() OVER (PARTITION BY survey, geo_id, period, column_name ORDER BY cell_id DESC) = 1),
t AS (SELECT *, trim(value_text) AS t, '\s*\(\s*([+-]?[0-9][0-9,.]*)%?\s*-\s*([+-]?[0-9][0-9,.]*)%?\s*\)$' AS range FROM l),
b AS (SELECT *, replace(regexp_replace(trim(regexp_replace(t, range, '')), '\s*%$', ''), ',', '') AS bare,
        CASE WHEN regexp_matches(t, range) THEN replace(regexp_extract(t, range, 1), ',', '') END AS low,
        CASE WHEN regexp_matches(t, range) THEN replace(regexp_extract(t, range, 2), ',', '') END AS high FROM t),
n AS (SELECT survey, geo_id, period, column_name, cell_id, TRY_CAST(low AS DOUBLE) AS lower, TRY_CAST(high AS DOUBLE) AS upper,
        CASE WHEN regexp_matches(bare, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(bare AS DOUBLE) END AS number FROM b),
s AS (SELECT token, arg_min(value, spec_no) AS count_column FROM survey_spec WHERE section = 'denominator' GROUP BY token),
r AS (SELECT n.*, s.token IS NOT NULL AS is_share, d.number AS denominator
      FROM n LEFT JOIN s ON s.token = n.column_name
      LEFT JOIN n d ON d.column_name = s.count_column AND d.survey = n.survey AND d.geo_id = n.geo_id AND d.period = n.period)
"""

PERCENT_TO_COUNT_SQL = f"""
WITH {_NUMBERS_SQL}
SELECT survey, geo_id, period, column_name, number AS percent, denominator, round(number / 100 * denominator, 3) AS count
FROM r WHERE is_share AND number IS NOT NULL
"""

MONTHS = ["january", "february", "march", "april", "may", "june", "july", "august", "september", "october", "november", "december"]


def survey_date(period: Column) -> Column:
    """ISO partial date of a survey period; null for any other text.

    Years stay, 'YYYY-YY' school years become March of the second year, 'YYYY Mnn' and 'Month YYYY' their
    month, and epoch milliseconds the UTC day.
    """
    text = F.trim(period)
    year = F.left(text, F.lit(4)).try_cast("int")
    follows = F.right(text, F.lit(2)).try_cast("int") == (year + 1) % 100
    name = F.lower(F.regexp_extract(text, r"^([A-Za-z]+)\s+[0-9]{4}$", 1))
    month = F.array_position(F.array(*map(F.lit, MONTHS)), name)
    days = F.floor(F.when(text.rlike("^[0-9]{12,13}$"), text.try_cast("long")) / 86_400_000).cast("int")
    return (
        F.when(text.rlike("^[0-9]{4}$"), text)
        .when(text.rlike("^[0-9]{4}-[0-9]{2}$") & follows, F.concat((year + 1).cast("string"), F.lit("-03")))
        .when(text.rlike("^[0-9]{4} M(0[1-9]|1[0-2])$"), F.concat(F.left(text, F.lit(4)), F.lit("-"), F.right(text, F.lit(2))))
        .when(month > 0, F.concat(F.right(text, F.lit(4)), F.lit("-"), F.lpad(month.cast("string"), 2, "0")))
        .when(days.isNotNull(), F.date_add(F.lit("1970-01-01").cast("date"), days).cast("string"))
    )


def survey_observations(cells: DataFrame, definitions: DataFrame) -> DataFrame:
    """The cells of ``record_numbers`` that belong to a defined column, with date, value and bounds.

    ``reason`` says why a cell gives no observation: 'no number', 'no count' for a percentage without
    its count, or 'unknown period'.
    """
    own = cells.join(F.broadcast(definitions), "column_name")
    measured = lambda name: F.when(F.col("is_share"), _share(name)).otherwise(F.col(name))
    own = own.withColumns({"date": survey_date(F.col("period")), "found": measured("number"), "low": measured("lower"), "high": measured("upper")})
    reason = F.when(F.col("number").isNull(), "no number").when(F.col("found").isNull(), "no count").when(F.col("date").isNull(), "unknown period")
    return own.select(
        "survey", F.col("geo_id").alias("place"), "date", F.col("definition").alias("variable"), F.col("found").alias("value"),
        F.col("low").alias("lower"), F.col("high").alias("upper"), "is_share", "cell_id", "column_name", "period", "value_text", reason.alias("reason"),
    )


def import_survey_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of all surveys, percentages converted to counts.

    Writes the observations, the definitions of the variables they use and the rejected cells with a
    reason, and returns the written observations. If several cells give one observation, a reported
    number wins over a converted percentage, then the latest cell.
    """
    folder = work_dir(spark, "survey_tables")
    cells, spec = read_table(spark, data_dir, "survey_cells"), read_table(spark, data_dir, "survey_spec")
    definitions = cut_lineage(define_columns(cells, spec))
    found = cut_lineage(survey_observations(record_numbers(cells, spec), definitions))
    key = ["survey", "place", "date", "variable"]
    best = found.where("reason is null").groupBy(*key).agg(
        F.max(F.struct((~F.col("is_share")).alias("reported"), "cell_id", "value", "lower", "upper")).alias("b")
    )
    observations = best.select(*key, "b.value", "b.lower", "b.upper")
    observations.write.parquet(f"{folder}/observations")
    found.where("reason is not null").select("survey", "place", "period", "column_name", "value_text", "cell_id", "reason").write.parquet(f"{folder}/rejected_cells")
    written = spark.read.schema(observations.schema).parquet(f"{folder}/observations")
    definitions.join(written.select(F.col("variable").alias("definition")).distinct(), "definition", "left_semi").write.parquet(f"{folder}/variables")
    return written


IMPORT_SURVEY_TABLES_SQL = rf"""
WITH {_NUMBERS_SQL},
h AS ({MAP_HEADER_SPEC_SQL}),
v AS (SELECT r.survey, r.geo_id AS place, trim(period) AS p, h.definition AS variable, is_share, cell_id,
        CASE WHEN is_share THEN round(number / 100 * denominator, 3) ELSE number END AS value,
        CASE WHEN is_share THEN round(lower / 100 * denominator, 3) ELSE lower END AS lower,
        CASE WHEN is_share THEN round(upper / 100 * denominator, 3) ELSE upper END AS upper
      FROM r JOIN h USING (column_name)),
d AS (SELECT *, CASE WHEN regexp_matches(p, '^[0-9]{{4}}$') THEN p
        WHEN regexp_matches(p, '^[0-9]{{4}}-[0-9]{{2}}$') AND CAST(p[-2:] AS INT) = (CAST(p[:4] AS INT) + 1) % 100 THEN (CAST(p[:4] AS INT) + 1) || '-03'
        WHEN regexp_matches(p, '^[0-9]{{4}} M(0[1-9]|1[0-2])$') THEN p[:4] || '-' || p[-2:]
        WHEN try_strptime(p, '%B %Y') IS NOT NULL THEN strftime(try_strptime(p, '%B %Y'), '%Y-%m')
        WHEN regexp_matches(p, '^[0-9]{{12,13}}$') THEN strftime(make_timestamp(CAST(p AS BIGINT) * 1000), '%Y-%m-%d') END AS date FROM v)
SELECT survey, place, date, variable, value, lower, upper FROM d WHERE value IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY survey, place, date, variable ORDER BY is_share, cell_id DESC) = 1
"""

"""The layouts of the source sheets, and the job that maps all of them with one mapper."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from statloom.operators import table_mapper as mapper
from statloom.operators.sheets import METHOD_DEFAULT, METHOD_DEFINITION_DIFFERS, METHOD_LOW_RELIABILITY
from statloom.operators.table_mapper import Layout, Rule
from statloom.plans import sheets
from statloom.runtime import work_dir
from statloom.sources.tables import read_table

_NUMBER = r"[+-]?(?:[0-9]+(?:\\.[0-9]*)?|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?"

#: Workbooks of yearly wages: states down, years across, footnote marks in headers and values.
WAGE_WORKBOOK = Layout(
    name="wage_workbook",
    marker="file LIKE '%.xlsx' AND col_idx = 0 AND lower(text) = 'state'",
    headers=[Rule("col_idx > 0", {"date": "nullif(regexp_extract(text, '([0-9]{4})', 1), '')"})],
    labels=[Rule("col_idx = 0 AND text <> ''", {"place": "concat('geo/', text)", "variable": "'MinimumWage_Person'"})],
    values=[Rule("col_idx > 0", {"value": r"regexp_replace(regexp_replace(text, '^\\$', ''), '\\s*\\[[^\\]]*\\]$', '')"})],
    last_row_per="sheet",
)

#: Wide tables: one row per place and measure, one column per quarter among columns of attributes.
WIDE_QUARTERLY = Layout(
    name="wide_quarterly",
    marker="row_idx = 0 AND col_idx = 1 AND text = 'GeoFIPS'",
    headers=[Rule("text RLIKE '^[0-9]{4}:Q[1-4]$'", {"date": "concat(left(text, 4), '-', lpad(3 * int(right(text, 1)), 2, '0'))"})],
    labels=[
        Rule("header = 'GeoFIPS'", {"place": r"""concat('geoId/', regexp_replace(cell_text, '[\\s"]', ''))"""}),
        Rule("header = 'Description'", {"variable": "text"}),
    ],
    values=[Rule("header RLIKE '^[0-9]{4}:Q[1-4]$'", {"value": "text"})],
    last_row_per="file",
)

#: Tables whose first column packs four dimensions and the time; the other columns are places.
PACKED_DIMENSIONS = Layout(
    name="packed_dimensions",
    marker="row_idx = 0 AND col_idx = 0 AND startswith(text, 'isced97,bmi,sex,age,time')",
    headers=[Rule("col_idx > 0", {"place": "text"})],
    labels=[
        Rule("col_idx = 0", {
            "variable": "array_join(transform(slice(split(cell_text, ','), 1, 4), part -> trim(part)), '_')",
            "date": "trim(get(split(cell_text, ','), 4))",
        })
    ],
    values=[
        Rule("col_idx > 0", {
            "value": rf"regexp_extract(text, '^({_NUMBER})\\s*[A-Za-z]*$', 1)",
            "flag": rf"nullif(regexp_extract(text, '^(?:{_NUMBER}|:)\\s*([A-Za-z]+)$', 1), '')",
        })
    ],
    methods={"d": METHOD_DEFINITION_DIFFERS, "u": METHOD_LOW_RELIABILITY},
    default_method=METHOD_DEFAULT,
)

LAYOUTS = [WAGE_WORKBOOK, WIDE_QUARTERLY, PACKED_DIMENSIONS]


def table_to_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations of all sheets, whatever their layout.

    Writes them with a count of the cells dropped for each missing property, and returns the written
    observations.
    """
    folder = work_dir(spark, "table_to_observations")
    seen = Observation("missing properties")
    mapped = mapper.map_tables(read_table(spark, data_dir, "sheet_cells"), LAYOUTS).observe(seen, *mapper.missing_counts(LAYOUTS))
    found = mapper.observations(mapped, LAYOUTS)
    found.write.parquet(f"{folder}/observations")
    dropped = [(*name.split("/"), count) for name, count in seen.get.items()]
    spark.createDataFrame(dropped, "layout string, property string, cells long").coalesce(1).write.parquet(f"{folder}/dropped_cells")
    return spark.read.schema(found.schema).parquet(f"{folder}/observations")


TABLE_TO_OBSERVATIONS_SQL = f"""
WITH wages AS ({sheets.IMPORT_WAGE_WORKBOOKS_SQL}),
quarters AS ({sheets.IMPORT_WIDE_QUARTERLY_SHEETS_SQL}),
packed AS ({sheets.IMPORT_PACKED_DIMENSION_SHEETS_SQL}),
a AS (SELECT file, observationAbout AS place, observationDate AS date, variableMeasured AS variable, value, NULL AS method FROM wages
      UNION ALL SELECT file, GeoId, Quarter, Description, value, NULL FROM quarters
      UNION ALL SELECT file, geo, time, SV, observation, Measurement_Method FROM packed)
SELECT * FROM a WHERE place <> '' AND date <> '' AND variable <> ''
QUALIFY row_number() OVER (PARTITION BY file, place, date, variable ORDER BY value DESC, method) = 1
"""

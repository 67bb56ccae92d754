"""The configured table mapper on sheets made up here, with answers worked out by hand."""

from __future__ import annotations

from statloom.operators import table_mapper
from statloom.operators.table_mapper import Layout, Rule
from statloom.plans.layouts import LAYOUTS

CELLS = "file string, sheet string, row_idx long, col_idx int, cell_text string"


def sheet(file: str, rows: list[list[str | None]], name: str = "") -> list[tuple]:
    return [(file, name, i, j, text) for i, row in enumerate(rows) for j, text in enumerate(row)]


def observed(spark, cells, layouts):
    frame = spark.createDataFrame(cells, CELLS)
    mapped = table_mapper.map_tables(frame, layouts)
    counts = mapped.agg(*table_mapper.missing_counts(layouts)).first().asDict()
    found = table_mapper.observations(mapped, layouts).select("file", "place", "date", "variable", "value", "method").collect()
    return sorted(map(tuple, found)), {name: n for name, n in counts.items() if n}


def test_a_cell_overrides_its_row_and_a_row_its_column(spark):
    layout = Layout(
        name="override", marker="text = 'id'", headers=[Rule("col_idx > 0", {"date": "text", "place": "'column'", "variable": "'v'"})],
        labels=[Rule("col_idx = 0 AND text <> ''", {"place": "text"})],
        values=[Rule("col_idx > 0", {"value": "split(text, '@')[0]", "place": "get(split(text, '@'), 1)"})],
    )
    found, missing = observed(spark, sheet("f", [["id", "2001"], ["", "1"], ["row", "2"], ["row", "3@cell"]]), [layout])
    assert [row[1:5] for row in found] == [("cell", "2001", "v", 3.0), ("column", "2001", "v", 1.0), ("row", "2001", "v", 2.0)] and not missing


def test_no_cells_give_no_observations(spark):
    assert observed(spark, [], LAYOUTS) == ([], {})

"""One mapper from sheets of any layout to observations, driven by a configuration per layout.

A layout says how its sheets are recognised and which properties their cells give. Cells of the header
row give properties to their column, label cells to their row, and data cells to themselves; every data
cell then combines the three into an observation. All texts are SQL expressions over a cell's columns:
``file``, ``sheet``, ``row_idx``, ``col_idx``, ``text`` (the trimmed cell) and ``header`` (the trimmed
header cell of its column). Sheets of all layouts go through the same few joins in one pass.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statloom.functions.values import to_number

SHEET = ["file", "sheet"]
#: What an observation needs; ``flag`` is optional.
REQUIRED = ("place", "date", "variable", "value")
PROPERTIES = (*REQUIRED, "flag")


@dataclass(frozen=True)
class Rule:
    """Cells for which ``when`` holds give ``properties``, each by its expression."""

    when: str
    properties: dict[str, str]


@dataclass(frozen=True)
class Layout:
    """How to read the sheets whose header row has a cell for which ``marker`` holds.

    ``values`` tells the data cells; other cells below the header only label their row. ``methods`` maps
    a letter in the flag of any point of a series to the method of all its points, first match first.
    Where a sheet or file, as ``last_row_per`` says, repeats an observation, only its last row counts.
    """

    name: str
    marker: str
    headers: Sequence[Rule]
    labels: Sequence[Rule]
    values: Sequence[Rule]
    methods: dict[str, str] = field(default_factory=dict)
    default_method: str | None = None
    last_row_per: str | None = None


def _given(layouts: Iterable[Layout], part: Callable[[Layout], Sequence[Rule]], name: str) -> Column:
    """The property ``name`` that a cell gives by the first rule of its sheet's layout that fits."""
    found = [
        F.when((F.col("layout") == layout.name) & F.expr(rule.when), F.expr(rule.properties[name]).cast("string"))
        for layout in layouts
        for rule in part(layout)
        if name in rule.properties
    ]
    return F.coalesce(*found) if found else F.lit(None).cast("string")


def _is(layouts: Iterable[Layout], part: Callable[[Layout], Sequence[Rule]]) -> Column:
    fits = [(F.col("layout") == layout.name) & F.expr(rule.when) for layout in layouts for rule in part(layout)]
    return F.coalesce(F.array_max(F.array(F.lit(False), *[F.coalesce(fit, F.lit(False)) for fit in fits])), F.lit(False))


def recognised(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """The cells at or below the header row of every sheet that a layout fits, the first one first."""
    marks = F.array_compact(F.array(*[F.when(F.expr(layout.marker), F.lit(i)) for i, layout in enumerate(layouts)]))
    sheets = cells.withColumn("mark", F.array_min(marks)).where("mark is not null")
    sheets = sheets.groupBy(*SHEET).agg(F.min(F.struct("mark", F.col("row_idx").alias("header_row"))).alias("m"))
    names = F.array(*[F.lit(layout.name) for layout in layouts])
    sheets = sheets.select(*SHEET, F.get(names, F.col("m.mark")).alias("layout"), "m.header_row")
    return cells.join(sheets, SHEET).where("row_idx >= header_row")


def map_tables(cells: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """Every data cell of ``cells`` (file, sheet, row_idx, col_idx, cell_text) with its properties.

    A cell's own properties come before those of its row, and these before those of its column. A
    property that nothing gives is null. Returns layout, the cell's place, and place, date, variable,
    value (a number), flag and method. Sheets that no layout fits are left out.
    """
    placed = recognised(cells.withColumn("text", F.trim("cell_text")), layouts)
    on_column, on_row = [*SHEET, "col_idx"], [*SHEET, "row_idx"]
    heads = placed.where("row_idx = header_row")
    given = lambda part, prefix: [_given(layouts, part, name).alias(f"{prefix}_{name}") for name in PROPERTIES]
    heads = heads.select(*on_column, F.col("text").alias("header"), *given(lambda layout: layout.headers, "column"))
    body = placed.where("row_idx > header_row").join(heads, on_column, "left")
    labels = body.where(_is(layouts, lambda layout: layout.labels)).select(*on_row, "col_idx", *given(lambda layout: layout.labels, "row"))
    first = lambda name: F.min_by(name, F.when(F.col(name).isNotNull(), F.col("col_idx"))).alias(name)
    labels = labels.groupBy(*on_row).agg(*[first(f"row_{name}") for name in PROPERTIES])
    data = body.where(_is(layouts, lambda layout: layout.values)).join(labels, on_row, "left")
    own = {name: _given(layouts, lambda layout: layout.values, name) for name in PROPERTIES}
    merged = data.select("layout", *on_row, "col_idx", *[F.coalesce(own[n], f"row_{n}", f"column_{n}").alias(n) for n in PROPERTIES])
    merged = merged.withColumn("value", to_number(F.col("value")))
    series = Window.partitionBy("file", "place", "variable")
    methods = []
    for layout in layouts:
        mine = F.col("layout") == layout.name
        methods += [F.when(mine & F.max(F.col("flag").contains(letter)).over(series), F.lit(m)) for letter, m in layout.methods.items()]
        methods.append(F.when(mine, F.lit(layout.default_method).cast("string")))
    return merged.withColumn("method", F.coalesce(*methods))


def _missing(name: str) -> Column:
    return F.col(name).isNull() | (F.col(name).cast("string") == "")


def missing_counts(layouts: Sequence[Layout]) -> list[Column]:
    """Aggregates over mapped cells: how many lack each required property, named ``<layout>/<property>``."""
    return [F.count_if((F.col("layout") == layout.name) & _missing(name)).alias(f"{layout.name}/{name}") for layout in layouts for name in REQUIRED]


def observations(mapped: DataFrame, layouts: Sequence[Layout]) -> DataFrame:
    """One observation per (file, place, date, variable) of ``mapped`` cells that have all of these and a value.

    Repeats within a sheet or file go by its layout first. Of what remains, for instance from two sheets
    of a file, the greatest value counts, then the smallest method.
    """
    complete = mapped
    for name in REQUIRED:
        complete = complete.where(~_missing(name))
    whole = {part: F.col("layout").isin([layout.name for layout in layouts if layout.last_row_per == part]) for part in ("sheet", "file")}
    sheet, row = F.when(~whole["file"], F.col("sheet")), F.when(~whole["file"] & ~whole["sheet"], F.col("row_idx"))
    key = ["file", "place", "date", "variable"]
    last = complete.groupBy(*key, sheet.alias("within"), row.alias("row")).agg(F.max(F.struct("row_idx", "value", "method")).alias("last"))
    best = last.select(*key, "last.value", "last.method").groupBy(*key)
    return best.agg(F.min(F.struct((-F.col("value")).alias("least"), F.col("method").isNull(), "method", "value")).alias("b")).select(*key, "b.value", "b.method")

"""Statistical data cubes in JSON, whose series are keyed by positions in code lists.

A cube message (SDMX-JSON) lists the codes of every dimension once. A series key such as ``0:3:1``
holds a position in each list, an observation key the position of its time, and an observation its
value and the positions of its attributes. Keys differ from cube to cube, so they are read as maps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_COMPONENTS = "array<struct<id:string,values:array<struct<id:string>>>>"
CUBE_SCHEMA = f"""
    header struct<id:string>,
    structure struct<dimensions:struct<series:{_COMPONENTS},observation:{_COMPONENTS}>,attributes:struct<observation:{_COMPONENTS}>>,
    dataSets array<struct<series:map<string,struct<observations:map<string,array<double>>>>>>
"""


def _codes(components: Column, position: Column) -> Column:
    """(component, code) for each of ``components``; ``position`` gives the place in the i-th code list."""
    return F.transform(components, lambda c, i: F.struct(c["id"].alias("component"), F.get(c["values"], position(i))["id"].alias("code")))


def decode_cubes(cubes: DataFrame) -> DataFrame:
    """One row per observation of ``cubes``: cube, ``codes`` (from component to code) and value.

    Positions are resolved inside each cube, so no code list is copied to the rows. An attribute without
    a position has a null code, and an observation without a value a null value.
    """
    dims, attributes = F.col("structure.dimensions"), F.col("structure.attributes.observation")

    def of_series(series: Column) -> Column:
        at = F.split(series["key"], ":")
        own = _codes(dims["series"], lambda i: F.get(at, i).try_cast("int"))
        return F.transform(F.map_entries(series["value"]["observations"]), lambda o: F.struct(
            F.map_from_entries(F.concat(
                own,
                _codes(dims["observation"], lambda i: F.get(F.split(o["key"], ":"), i).try_cast("int")),
                _codes(F.coalesce(attributes, F.array().cast(_COMPONENTS)), lambda i: F.get(o["value"], i + 1).try_cast("int")),
            )).alias("codes"),
            F.get(o["value"], F.lit(0)).alias("value"),
        ))

    sets = F.flatten(F.transform("dataSets", lambda s: F.flatten(F.transform(F.map_entries(s["series"]), of_series))))
    return cubes.select(F.col("header.id").alias("cube"), F.inline(sets))


def read_cubes(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """The observations of a folder of cube messages, one message a line."""
    return decode_cubes(spark.read.schema(CUBE_SCHEMA).json(path))

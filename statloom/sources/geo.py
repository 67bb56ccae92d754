"""GeoJSON features: consistent ring direction, a writer of one collection per region, a reader.

A region's collection is written as GeoJSON text sequences (one Feature per line, RFC 8142) in the
region's own folder. Every task writes its own rows into the folders of the regions it holds, so a
region with most of the features is still written in parallel (as several files) and no
collection is ever assembled in one task or on the driver. The reader takes any folder of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_POLYGON = "array<array<array<double>>>"
FEATURE_SCHEMA = """
    type string, id string, properties struct<name:string,region:string>, geometry struct<type:string,coordinates:string>
"""


def signed_area(ring: Column) -> Column:
    """Twice the signed planar area of a closed ring of [x, y] points (positive when counter-clockwise)."""
    edges = F.arrays_zip(F.slice(ring, 1, F.size(ring) - 1).alias("a"), F.slice(ring, 2, F.size(ring) - 1).alias("b"))
    return F.aggregate(edges, F.lit(0.0), lambda acc, e: acc + e["a"][0] * e["b"][1] - e["b"][0] * e["a"][1])


def _inside(inner: Column, ring: Column) -> Column:
    """Whether a ring lies in another one, by the middle of its first edge; rings may touch but never cross."""
    x, y = (inner[0][0] + inner[1][0]) / 2, (inner[0][1] + inner[1][1]) / 2
    edges = F.arrays_zip(F.slice(ring, 1, F.size(ring) - 1).alias("a"), F.slice(ring, 2, F.size(ring) - 1).alias("b"))

    def crossed(odd: Column, e: Column) -> Column:
        (ax, ay), (bx, by) = ((e[end][0], e[end][1]) for end in "ab")
        return odd != (((ay > y) != (by > y)) & (x < ax + (y - ay) * (bx - ax) / F.when(ay != by, by - ay).otherwise(1)))

    return F.aggregate(edges, F.lit(False), crossed)


def polygons(rings: Column) -> Column:
    """The parts of an outline, each a counter-clockwise ring followed by its clockwise holes, as GeoJSON asks.

    ``rings`` are closed and may run either way. A ring within an odd number of others is a hole, and
    belongs to the smallest part around it.
    """
    around = F.transform(rings, lambda r: F.struct(
        F.abs(signed_area(r)).alias("area"), r.alias("ring"), F.size(F.filter(rings, lambda other: (other != r) & _inside(r, other))).alias("depth")
    ))
    turned = lambda r, sign: F.when(signed_area(r) * sign < 0, F.reverse(r)).otherwise(r)
    parts = F.array_sort(F.filter(around, lambda r: r["depth"] % 2 == 0))
    holes = F.transform(F.filter(around, lambda r: r["depth"] % 2 == 1), lambda h: F.struct(
        turned(h["ring"], -1).alias("ring"), F.get(F.filter(parts, lambda p: _inside(h["ring"], p["ring"])), F.lit(0)).alias("part")
    ))
    return F.transform(parts, lambda p: F.concat(F.array(turned(p["ring"], 1)), F.transform(F.filter(holes, lambda h: h["part"] == p), lambda h: h["ring"])))


def write_feature_collections(features: DataFrame, path: str, region: str = "region") -> None:
    """Write features (``id``, ``name``, ``rings``, ``region``) as one GeoJSON sequence per region.

    An outline of one part becomes a Polygon, one of several parts a MultiPolygon.
    """
    parts = features.withColumn("_parts", polygons(F.col("rings")))
    single = F.size("_parts") == 1
    head = F.to_json(F.struct(F.lit("Feature").alias("type"), F.col("id"), F.struct(F.col("name"), F.col(region).alias("region")).alias("properties")))
    geometry = F.when(single, F.concat(F.lit('"Polygon","coordinates":'), F.to_json(F.col("_parts")[0]))).otherwise(
        F.concat(F.lit('"MultiPolygon","coordinates":'), F.to_json("_parts"))
    )
    whole = F.concat(F.regexp_replace(head, r"\}$", ""), F.coalesce(F.concat(F.lit(',"geometry":{"type":'), geometry, F.lit("}")), F.lit(',"geometry":null')), F.lit("}"))
    features = parts.withColumn("_feature", whole)
    feature = F.col("_feature")
    (
        features.select(F.coalesce(F.col(region), F.lit("none")).alias(region), feature.alias("value"))
        .write.mode("overwrite")
        .partitionBy(region)
        .text(path)
    )


def read_geo_features(spark: SparkSession, path: str) -> DataFrame:
    """Features of GeoJSON sequence files; features lacking an id, a name or a geometry are skipped.

    ``polygons`` has the parts of each outline with their holes, ``rings`` all rings in the same order.
    The folder name of a region collection is read back as ``collection``.
    """
    raw = spark.read.schema(FEATURE_SCHEMA).json(path).withColumn("input_file", F.col("_metadata.file_path"))
    told = F.col("geometry.coordinates")
    parts = F.when(F.col("geometry.type") == "Polygon", F.array(F.from_json(told, _POLYGON))).when(
        F.col("geometry.type") == "MultiPolygon", F.from_json(told, f"array<{_POLYGON}>")
    )
    usable = raw.withColumn("polygons", parts).filter(
        (F.col("type") == "Feature")
        & F.col("id").isNotNull()
        & F.col("properties.name").isNotNull()
        & (F.size(F.flatten("polygons")) > 0)
    )
    return usable.select(
        "id",
        F.col("properties.name").alias("name"),
        F.col("properties.region").alias("region"),
        F.col("geometry.type").alias("geometry_type"),
        F.flatten("polygons").alias("rings"),
        "polygons",
        F.regexp_extract("input_file", r"/region=([^/]+)/", 1).alias("collection"),
    )

"""Raster tiles with several bands, expanded into points.

A tile holds the ``latitudes`` of its rows, the ``longitudes`` of its columns and one two-dimensional
array for each band. Places without a value hold a no-data mark.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def pixel_area_km2(latitude: Column, degrees: float) -> Column:
    """Area of a pixel ``degrees`` wide and high around a latitude, on a sphere."""
    edge = lambda shift: F.sin(F.radians(F.greatest(F.least(latitude + shift, F.lit(90.0)), F.lit(-90.0))))
    return (edge(degrees / 2) - edge(-degrees / 2)) * (math.radians(degrees) * EARTH_RADIUS_KM**2)


def expand_tiles(tiles: DataFrame, bands: Sequence[str], no_data: float, pixel_degrees: float = 0.25) -> DataFrame:
    """One row per place of every tile: latitude, longitude, the tile's other columns, ``bands`` and area.

    ``dropped`` says why a place is no point: 'latitude' or 'longitude' out of range, or 'no data' in any
    band; it is null for points. Bands without data are null.
    """
    kept = [c for c in tiles.columns if c not in ("latitudes", "longitudes", *bands)]
    value = lambda band, i, j: F.get(F.get(F.col(band), i), j)
    measured = lambda band, i, j: F.when((value(band, i, j) != no_data) & ~F.isnan(value(band, i, j)), value(band, i, j)).alias(band)
    places = F.flatten(F.transform("latitudes", lambda latitude, i: F.transform("longitudes", lambda longitude, j: F.struct(
        latitude.alias("latitude"), longitude.alias("longitude"), *[measured(band, i, j) for band in bands]
    ))))
    points = tiles.select(*kept, F.inline(places))
    within = lambda name, most: F.coalesce(F.col(name).between(-most, most), F.lit(False))
    dropped = (
        F.when(~within("latitude", 90), "latitude").when(~within("longitude", 180), "longitude")
        .when(F.coalesce(*bands).isNull(), "no data")
    )
    return points.select("latitude", "longitude", *kept, *bands, pixel_area_km2(F.col("latitude"), pixel_degrees).alias("area"), dropped.alias("dropped"))

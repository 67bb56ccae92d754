"""Grid cells: S2 cell ids from coordinates, S2 parents by bit masks, and degree-grid ids.

S2 ids are unsigned 64-bit numbers. Inside Spark they are carried as signed ``long`` (the same 64
bits) so that parents are plain bitwise expressions; on output they are written as ``0x`` plus 16
lower-case hex digits. The leaf id of a coordinate needs the face projection and the Hilbert-curve
walk of the S2 definition, which is done by a vectorised NumPy kernel in a pandas UDF.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, LongType, StructField, StructType

from statloom.runtime import ship_by_value

ship_by_value(__name__)

MAX_LEVEL = 30
_SWAP, _INVERT = 1, 2
# Hilbert-curve position of each (i bit, j bit) quadrant for the four orientations.
_IJ_TO_POS = np.array([[0, 1, 3, 2], [0, 3, 1, 2], [2, 3, 1, 0], [2, 1, 3, 0]], dtype=np.int64)
# Orientation change after visiting each position.
_POS_TO_ORIENTATION = np.array([_SWAP, 0, 0, _INVERT | _SWAP], dtype=np.int64)


def _uv_to_st(u: np.ndarray) -> np.ndarray:
    root = 0.5 * np.sqrt(1 + 3 * np.abs(u))
    return np.where(u >= 0, root, 1 - root)


def s2_leaf_ids(lat_deg: np.ndarray, lng_deg: np.ndarray) -> np.ndarray:
    """Level-30 S2 cell ids (as signed int64 bit patterns) of coordinates in degrees."""
    lat = np.radians(np.asarray(lat_deg, dtype=np.float64))
    lng = np.radians(np.asarray(lng_deg, dtype=np.float64))
    x, y, z = np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)
    comps = np.stack([x, y, z])
    axis = np.argmax(np.abs(comps), axis=0)
    negative = comps[axis, np.arange(axis.size)] < 0
    face = axis + 3 * negative
    u = np.empty_like(x)
    v = np.empty_like(x)
    for f, (uu, vv) in enumerate(
        [
            (y / x, z / x),
            (-x / y, z / y),
            (-x / z, -y / z),
            (z / x, y / x),
            (z / y, -x / y),
            (-y / z, -x / z),
        ]
    ):
        m = face == f
        u[m], v[m] = uu[m], vv[m]
    size = 1 << MAX_LEVEL
    i = np.clip(np.floor(_uv_to_st(u) * size), 0, size - 1).astype(np.int64)
    j = np.clip(np.floor(_uv_to_st(v) * size), 0, size - 1).astype(np.int64)
    orientation = face & _SWAP
    pos = np.zeros(x.shape, dtype=np.uint64)
    for bit in range(MAX_LEVEL - 1, -1, -1):
        ij = (((i >> bit) & 1) << 1) | ((j >> bit) & 1)
        p = _IJ_TO_POS[orientation, ij]
        pos = (pos << np.uint64(2)) | p.astype(np.uint64)
        orientation = orientation ^ _POS_TO_ORIENTATION[p]
    ids = (face.astype(np.uint64) << np.uint64(61)) | (pos << np.uint64(1)) | np.uint64(1)
    return ids.view(np.int64)


def s2_parent_ids(ids: np.ndarray, level: int) -> np.ndarray:
    lsb = np.uint64(1) << np.uint64(2 * (MAX_LEVEL - level))
    u = np.asarray(ids).view(np.uint64)
    return ((u & ~(lsb - np.uint64(1)) & ~lsb) | lsb).view(np.int64)


@F.pandas_udf(LongType())
def s2_leaf(lat: pd.Series, lng: pd.Series) -> pd.Series:
    ok = lat.notna() & lng.notna()
    out = pd.Series(pd.NA, index=lat.index, dtype="Int64")
    if ok.any():
        out[ok] = s2_leaf_ids(lat[ok].to_numpy(), lng[ok].to_numpy())
    return out


def s2_cell(lat: Column, lng: Column, level: int) -> Column:
    """The level-``level`` S2 cell id (signed long bits) containing each coordinate."""
    return s2_parent(s2_leaf(lat, lng), level)


def s2_parent(cell: Column, level: int) -> Column:
    """Parent at ``level``: keep the top 3 + 2*level bits, set the next bit, clear the rest."""
    lsb = 1 << (2 * (MAX_LEVEL - level))
    keep = -(lsb << 1)
    keep_signed = keep if keep < (1 << 63) else keep - (1 << 64)
    return cell.bitwiseAND(F.lit(keep_signed)).bitwiseOR(F.lit(lsb))


def s2_level(cell: Column) -> Column:
    """Level of an S2 id: 30 minus half the number of trailing zero bits."""
    lowest = cell.bitwiseAND(-cell)
    return (F.lit(MAX_LEVEL) - (F.log2(lowest.cast("double")).cast("int") / 2)).cast("int")


def hex_to_cell(text: Column) -> Column:
    """Parse ``0x`` plus 16 hex digits as the signed long with the same 64 bits."""
    digits = F.regexp_replace(F.lower(F.trim(text)), "^0x", "")
    unsigned = F.conv(digits, 16, 10).cast("decimal(20,0)")
    two63 = F.lit(Decimal(2**63)).cast("decimal(20,0)")
    two64 = F.lit(Decimal(2**64)).cast("decimal(20,0)")
    signed = F.when(unsigned >= two63, unsigned - two64).otherwise(unsigned)
    return F.when(digits.rlike("^[0-9a-f]{1,16}$"), signed.cast("long"))


def cell_to_hex(cell: Column) -> Column:
    """``0x`` plus 16 lower-case hex digits of the id's 64 bits."""
    return F.concat(F.lit("0x"), F.lpad(F.lower(F.hex(cell)), 16, "0"))


def clean_cell_text(text: Column) -> Column:
    """Lower-case a received cell id and right-pad it with zeros to ``0x`` plus 16 digits.

    A longer text is no cell id and gives null.
    """
    return F.when(F.length(F.trim(text)) <= 18, F.rpad(F.lower(F.trim(text)), 18, "0"))


def degree_grid_id(lat: Column, lng: Column, degrees: int = 1) -> Column:
    """``grid_<d>/<lat>_<lng>`` with each coordinate truncated toward zero to a multiple of ``d``."""
    la = (lat / degrees).cast("int") * degrees
    ln = (lng / degrees).cast("int") * degrees
    return F.concat(F.lit(f"grid_{degrees}/"), la.cast("string"), F.lit("_"), ln.cast("string"))


def floor_box_id(lat: Column, lng: Column) -> Column:
    """``<floor(lat)>_<floor(lng)>``: the 1-degree box of a coordinate."""
    return F.concat(F.floor(lat).cast("string"), F.lit("_"), F.floor(lng).cast("string"))


# Inverse of the Hilbert table: the (i bit, j bit) quadrant at each position, per orientation.
_POS_TO_IJ = np.zeros((4, 4), dtype=np.int64)
for _o in range(4):
    for _ij in range(4):
        _POS_TO_IJ[_o, _IJ_TO_POS[_o, _ij]] = _ij


def cell_face_ij(ids: np.ndarray, level: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Face and (i, j) grid coordinates, at ``level``, of S2 ids given as int64 bit patterns."""
    u = np.asarray(ids, dtype=np.int64).view(np.uint64)
    face = (u >> np.uint64(61)).astype(np.int64)
    orientation = face & _SWAP
    i = np.zeros(u.shape, dtype=np.int64)
    j = np.zeros(u.shape, dtype=np.int64)
    for k in range(level):
        pos = ((u >> np.uint64(59 - 2 * k)) & np.uint64(3)).astype(np.int64)
        ij = _POS_TO_IJ[orientation, pos]
        i = (i << 1) | (ij >> 1)
        j = (j << 1) | (ij & 1)
        orientation = orientation ^ _POS_TO_ORIENTATION[pos]
    return face, i, j


def face_ij_to_cell(face: np.ndarray, i: np.ndarray, j: np.ndarray, level: int) -> np.ndarray:
    """S2 ids (int64 bit patterns) of the level-``level`` cells at (face, i, j)."""
    face = np.asarray(face, dtype=np.int64)
    orientation = face & _SWAP
    pos = np.zeros(face.shape, dtype=np.uint64)
    for bit in range(level - 1, -1, -1):
        ij = (((i >> bit) & 1) << 1) | ((j >> bit) & 1)
        p = _IJ_TO_POS[orientation, ij]
        pos = (pos << np.uint64(2)) | p.astype(np.uint64)
        orientation = orientation ^ _POS_TO_ORIENTATION[p]
    shift = np.uint64(61 - 2 * level)
    ids = (face.astype(np.uint64) << np.uint64(61)) | (pos << shift) | (np.uint64(1) << np.uint64(60 - 2 * level))
    return ids.view(np.int64)


def _st_to_uv(s: np.ndarray) -> np.ndarray:
    return np.where(s >= 0.5, (4 * s * s - 1) / 3, (1 - 4 * (1 - s) * (1 - s)) / 3)


def face_st_to_latlng(face: np.ndarray, s: np.ndarray, t: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Degrees of the points at face coordinates (s, t) in [0, 1]."""
    u, v = _st_to_uv(s), _st_to_uv(t)
    x = np.empty_like(u)
    y = np.empty_like(u)
    z = np.empty_like(u)
    table = [
        (1, u, v), (-u, 1, v), (-u, -v, 1), (-1, -v, -u), (v, -1, -u), (v, u, -1),
    ]
    for f, (xx, yy, zz) in enumerate(table):
        m = face == f
        x[m] = np.broadcast_to(xx, u.shape)[m]
        y[m] = np.broadcast_to(yy, u.shape)[m]
        z[m] = np.broadcast_to(zz, u.shape)[m]
    lat = np.degrees(np.arctan2(z, np.hypot(x, y)))
    lng = np.degrees(np.arctan2(y, x))
    return lat, lng


@F.pandas_udf(StructType([StructField("lat", DoubleType()), StructField("lng", DoubleType())]))
def s2_center(cell: pd.Series, level: pd.Series) -> pd.DataFrame:
    lat = np.full(len(cell), np.nan)
    lng = np.full(len(cell), np.nan)
    for lv in np.unique(level.to_numpy()):
        m = level.to_numpy() == lv
        face, i, j = cell_face_ij(cell.to_numpy()[m], int(lv))
        size = float(1 << int(lv))
        la, ln = face_st_to_latlng(face, (i + 0.5) / size, (j + 0.5) / size)
        lat[m], lng[m] = la, ln
    return pd.DataFrame({"lat": lat, "lng": lng})


@F.pandas_udf(ArrayType(ArrayType(DoubleType())))
def s2_outline(cell: pd.Series, level: pd.Series) -> pd.Series:
    """Closed ring of [lng, lat] corners of each cell."""
    out = []
    for c, lv in zip(cell.to_numpy(), level.to_numpy()):
        face, i, j = cell_face_ij(np.array([c]), int(lv))
        size = float(1 << int(lv))
        si = np.array([i[0], i[0] + 1, i[0] + 1, i[0], i[0]]) / size
        tj = np.array([j[0], j[0], j[0] + 1, j[0] + 1, j[0]]) / size
        la, ln = face_st_to_latlng(np.full(5, face[0]), si, tj)
        out.append([[float(a), float(b)] for a, b in zip(ln, la)])
    return pd.Series(out)


def spherical_ring_area_km2(ring: list[list[float]], radius_km: float = 6371.0088) -> float:
    """Area of a small closed ring of [lng, lat] degrees on the sphere (projected shoelace)."""
    lng = np.radians([p[0] for p in ring])
    lat = np.radians([p[1] for p in ring])
    lat0 = float(np.mean(lat[:-1]))
    x = lng * np.cos(lat0)
    return float(abs(np.dot(x[:-1], lat[1:]) - np.dot(x[1:], lat[:-1])) / 2 * radius_km**2)


@F.pandas_udf(DoubleType())
def ring_area_km2(ring: pd.Series) -> pd.Series:
    return pd.Series([spherical_ring_area_km2(list(r)) if r is not None else np.nan for r in ring], dtype=float)


FACE_IJ = StructType([StructField("face", IntegerType()), StructField("i", LongType()), StructField("j", LongType())])


@F.pandas_udf(FACE_IJ)
def s2_face_ij(cell: pd.Series, level: pd.Series) -> pd.DataFrame:
    """Face and (i, j) grid coordinates of each cell at its given level (vectorised per level)."""
    face = np.zeros(len(cell), dtype=np.int32)
    i = np.zeros(len(cell), dtype=np.int64)
    j = np.zeros(len(cell), dtype=np.int64)
    lv = level.to_numpy()
    ids = cell.to_numpy()
    for value in np.unique(lv):
        m = lv == value
        f, ii, jj = cell_face_ij(ids[m], int(value))
        face[m], i[m], j[m] = f, ii, jj
    return pd.DataFrame({"face": face, "i": i, "j": j})


def grid_offsets(hops: int, half: bool = False) -> Column:
    """Literal array of (di, dj, hops) steps within ``hops`` king moves, (0, 0) included.

    With ``half`` only (0, 0) and the steps that come first in (di, dj) order are kept, so a
    self-join over the offsets meets every unordered pair of distinct grid cells exactly once.
    """
    steps = [
        (di, dj)
        for di in range(-hops, hops + 1)
        for dj in range(-hops, hops + 1)
        if not half or (di, dj) == (0, 0) or di > 0 or (di == 0 and dj > 0)
    ]
    return F.array(
        *[F.struct(F.lit(di).alias("di"), F.lit(dj).alias("dj"), F.lit(max(abs(di), abs(dj))).alias("hops")) for di, dj in steps]
    )


# Normal, u and v axis of each face, as signed numbers of the x, y and z axes.
_FACE_AXES = [(1, 2, 3), (2, -1, 3), (3, -1, -2), (-1, -3, -2), (-2, -3, 1), (-3, 2, 1)]


def _edge_table() -> list[dict[str, list]]:
    """For the high and low u and v edge of each face: the face beyond, and how the grids meet there."""
    edges = []
    for along_u in (True, False):
        for sign in (1, -1):
            rows = {"face": [], "on_i": [], "high": [], "same": []}
            for normal, u, v in _FACE_AXES:
                outward, other = (sign * u, v) if along_u else (sign * v, u)
                beyond = next(f for f, axes in enumerate(_FACE_AXES) if axes[0] == outward)
                _, beyond_u, beyond_v = _FACE_AXES[beyond]
                on_i = abs(beyond_u) == abs(normal)
                rows["face"].append(beyond)
                rows["on_i"].append(on_i)
                rows["high"].append((beyond_u if on_i else beyond_v) == normal)
                rows["same"].append((beyond_v if on_i else beyond_u) == other)
            edges.append(rows)
    return edges


def across_edges(face: Column, i: Column, j: Column, size: int, reach: int) -> Column:
    """Where a cell within ``reach`` of its face's edges lies on the grids of the faces beyond them.

    The places are an array of ``struct<face, i, j>``. They lie just outside the other face's own ``size``
    by ``size`` cells, so that steps over an edge count like steps inside a face.
    """
    places = []
    for edge, (rows, along, other) in enumerate(zip(_edge_table(), (i, i, j, j), (j, j, i, i))):
        depth = along if edge % 2 else size - 1 - along
        told = {name: F.get(F.array(*map(F.lit, values)), face) for name, values in rows.items()}
        across = F.when(told["high"], size + depth).otherwise(-1 - depth)
        level = F.when(told["same"], other).otherwise(size - 1 - other)
        placed = F.struct(
            told["face"].cast("int").alias("face"), F.when(told["on_i"], across).otherwise(level).cast("long").alias("i"),
            F.when(told["on_i"], level).otherwise(across).cast("long").alias("j"),
        )
        places.append(F.when(depth < reach, placed))
    return F.array_compact(F.array(*places))


def near_places(placed: DataFrame, level: int, hops: int) -> DataFrame:
    """Every place within ``hops`` steps of each row's cell, the rows having a cell's face, i and j.

    The rows keep their other columns and get ``hops``, the steps to the place. Joined with ``placed`` on
    (face, i, j), they meet every two cells once, also on both sides of a face's edge. Steps between two
    faces are counted over the edge that they share. Where three faces meet, a way over the third one can
    be a step shorter; it is not used.
    """
    rest = [c for c in placed.columns if c not in ("face", "i", "j")]
    moved = lambda rows, half: rows.select(*rest, "face", "i", "j", F.explode(grid_offsets(hops, half=half)).alias("o")).select(
        *rest, "face", (F.col("i") + F.col("o.di")).alias("i"), (F.col("j") + F.col("o.dj")).alias("j"), F.col("o.hops").alias("hops")
    )
    beyond = placed.select(*rest, F.col("face").alias("own"), F.explode(across_edges(F.col("face"), F.col("i"), F.col("j"), 1 << level, hops)).alias("p"))
    return moved(placed, True).unionByName(moved(beyond.where("p.face > own").select(*rest, "p.*"), False))


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance between coordinates in degrees."""
    dlat, dlng = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlng / 2), 2)
    return F.lit(2 * 6371.0088) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))

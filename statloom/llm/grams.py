"""Vectorised character and word-start features of whole texts, for use inside Spark tasks.

A text becomes one array of lower-case code points in which every character that is no letter counts
as a space, so hashes of all its character n-grams take a few numpy passes and no per-word Python.
"""

from __future__ import annotations

import numpy as np

from statloom.llm.texts import segments

#: Code points handled at once; longer texts go through in overlapping pieces of this size.
PIECE = 1 << 20

_SPACE = np.uint32(32)
_MIX = np.uint32(0x9E3779B1)
_tables: dict[str, np.ndarray] = {}


def _table(kind: str) -> np.ndarray:
    """Which of the first 65,536 code points pass str.``kind``; later ones pass all."""
    if kind not in _tables:
        _tables[kind] = np.array([getattr(chr(i), kind)() for i in range(1 << 16)])
    return _tables[kind]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def folded(text: str, kind: str = "isalpha") -> np.ndarray:
    """Lower-case code points of ``text`` between two spaces, with a space for each non-letter.

    With the kind 'isalnum', digits stay too.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype=np.uint32)
    return np.where(_table(kind)[np.minimum(points, 0xFFFF)], points, _SPACE)


def _buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    return mixed >> np.uint32(32 - bits)


def character_counts(text: str, sizes: tuple[int, ...], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the character n-grams of ``text`` and how often each occurs."""
    total = np.zeros(1 << bits, dtype=np.int64)
    for start in range(0, max(len(text), 1), PIECE):
        points = folded(text[start : start + PIECE + max(sizes) - 1])
        hashes = np.zeros(len(points), dtype=np.uint32)
        for n in range(1, max(sizes) + 1):
            if len(points) < n:
                break
            hashes = (hashes[: len(points) - n + 1] + points[n - 1 :] + np.uint32(n)) * _MIX
            if n in sizes:
                total += np.bincount(_buckets(hashes, bits), minlength=1 << bits)
    found = np.flatnonzero(total)
    return found, total[found]


def word_start_buckets(text: str, sizes: tuple[int, ...], bits: int) -> np.ndarray:
    """Distinct hash buckets of the first n letters of each word, for each n; short words whole."""
    parts = []
    for start in range(0, max(len(text), 1), PIECE):
        points = folded(text[start : start + PIECE])
        padded = np.concatenate([points, np.full(max(sizes), _SPACE)])
        at = np.flatnonzero((points[1:] != _SPACE) & (points[:-1] == _SPACE)) + 1
        hashes, inside = np.zeros(len(at), dtype=np.uint32), np.ones(len(at), dtype=bool)
        for n in range(1, max(sizes) + 1):
            letter = padded[at + n - 1]
            inside &= letter != _SPACE
            hashes = (hashes + np.where(inside, letter, np.uint32(0)) + np.uint32(1)) * _MIX
            if n in sizes:
                parts.append(_buckets(hashes + np.uint32(n), bits))
    return np.unique(np.concatenate(parts))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd base, and of its inverse, modulo 2 ** 64."""
    if "powers" not in _tables or len(_tables["powers"]) < n:
        size = 1 << max(n, 1 << 12).bit_length()
        base = 0x9E3779B97F4A7C15
        for name, factor in (("powers", base), ("inverses", pow(base, -1, 1 << 64))):
            factors = np.full(size, factor, dtype=np.uint64)
            factors[0] = 1
            _tables[name] = np.multiply.accumulate(factors)
    return _tables["powers"][:n], _tables["inverses"][:n]


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, a run of letters and digits, in order."""
    parts = []
    for part in segments(text, PIECE):
        points = folded(part, "isalnum")
        inside = points != _SPACE
        bounds = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        starts, ends = bounds[::2], bounds[1::2]
        powers, inverses = _powers(len(points))
        sums = np.cumsum(points * powers)
        hashes = (sums[ends - 1] - sums[starts - 1]) * inverses[starts]
        parts.append((hashes ^ (hashes >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93))
    return np.concatenate(parts)

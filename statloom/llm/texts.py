"""Helpers that bound the memory of tasks that take texts apart."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

#: Characters taken apart at once.
SEGMENT = 1 << 20
#: Bytes of texts that Spark hands to a Python worker at once.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_CLEAN_SPACE = re.compile(r"(?<=\S) (?=\S)")


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Bound the texts in a Python worker's memory for the actions inside; the setting is put back."""
    before = spark.conf.get(_BATCH_SETTING)
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(_BATCH_SETTING, before)


def segments(text: str, size: int = SEGMENT) -> Iterator[str]:
    """``text`` cut about every ``size`` characters at a single space, which is left out."""
    start = 0
    while len(text) - start > size:
        cut = _CLEAN_SPACE.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.end()
    yield text[start:] if start else text


def groups(texts: Iterable[str | None], size: int = SEGMENT) -> Iterator[list[str]]:
    """Runs of consecutive texts with about ``size`` characters together; null becomes empty."""
    run: list[str] = []
    total = 0
    for text in texts:
        run.append(text or "")
        total += len(run[-1])
        if total >= size:
            yield run
            run, total = [], 0
    if run:
        yield run

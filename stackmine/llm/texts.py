"""Arrow text batches as NumPy byte buffers, and sampling of labelled rows."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a batch, and the bounds of its rows in them; null is empty."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def row_spans(bounds: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``limit`` bytes; a longer row is a range of its own."""
    start = 0
    while start < len(bounds) - 1:
        stop = int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1
        yield start, (stop := max(stop, start + 1))
        start = stop


def text_slices(texts: pa.Array, limit: int = 1 << 21) -> Iterator[list[str]]:
    """The texts of a batch as lists of at most ``limit`` bytes each; null is empty."""
    for start, stop in row_spans(byte_buffer(texts)[1], limit):
        yield [t or "" for t in texts.slice(start, stop - start).to_pylist()]


def int_lists(buffers: list[bytes]) -> pa.Array:
    """One ``array<int>`` row per buffer of little-endian 32-bit integers."""
    bounds = np.fromiter(itertools.accumulate((len(b) // 4 for b in buffers), initial=0),
                         np.int32, len(buffers) + 1)
    values = pa.Array.from_buffers(pa.int32(), int(bounds[-1]), [None, pa.py_buffer(b"".join(buffers))])
    return pa.ListArray.from_arrays(pa.array(bounds), values)


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a key's text falls into one of ``folds`` folds; false for null."""
    return F.coalesce(F.pmod(F.crc32(key.cast("string")), F.lit(folds)) == fold, F.lit(False))


def sample_per_label(rows: DataFrame, label: str, order: Column, limit: int) -> DataFrame:
    """At most ``limit`` rows per label, those first in a hashed order.

    Spark applies limits of up to 1,000 (``spark.sql.optimizer.windowGroupLimitThreshold``)
    in every task before the shuffle, so a label that holds most rows still sends only
    ``limit`` rows per task.
    """
    ranked = rows.withColumn("_rank", F.row_number().over(Window.partitionBy(label).orderBy(order)))
    return ranked.where(F.col("_rank") <= limit).drop("_rank")


def unused(columns: list[str], name: str) -> str:
    """``name``, with underscores before it until no given column is called so."""
    while name.lower() in {c.lower() for c in columns}:
        name = f"_{name}"
    return name

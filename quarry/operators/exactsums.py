"""Sums of products over all rows that come out the same on every run.

Adding doubles gives slightly different results in different orders, and Spark adds
in the order in which tasks finish.  A model fitted step by step can drift apart from
that.  So values are first rounded to whole multiples of a power of two, chosen per
column so that they have at most 20 bits.  Products and sums are then whole numbers,
which add up alike in any order and over any layout of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 20
ROWS = 1 << 12        # products have 40 bits, so this many rows add up exactly in a double

Pieces = Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def units(most: np.ndarray) -> np.ndarray:
    """The power of two that each column is a multiple of, given its largest absolute value."""
    return 2.0 ** (np.frexp(np.asarray(most, float))[1] - BITS)


def feature_matrix(batch: pa.RecordBatch, column: str = "features") -> np.ndarray:
    """Rows of an array column as a matrix; a NaN or missing number counts as 0."""
    flat = batch.column(column).flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.nan_to_num(flat.reshape(batch.num_rows, -1), nan=0.0)


def column_most(rows: DataFrame, column: str, width: int) -> np.ndarray:
    """Largest absolute value at each position of an array column."""
    value = [F.max(F.abs(F.nanvl(F.get(column, F.lit(i)), F.lit(0.0)))) for i in range(width)]
    return np.array([v or 0.0 for v in rows.agg(*value).first()]) if width else np.zeros(0)


def product_sums(rows: DataFrame, pieces: Pieces, slots: int, shape: tuple[int, int]) -> np.ndarray:
    """For each slot the sum of ``left.T @ right`` over all rows, as slots x shape.

    ``pieces`` turns an Arrow batch into (slot, left, right), both with whole numbers of at most
    20 bits.  Each task returns one total per cell, whatever the number of its rows.
    """
    size = shape[0] * shape[1]

    def run(batches):
        held: dict[int, np.ndarray] = {}
        for batch in batches:
            for slot, left, right in pieces(batch) if batch.num_rows else ():
                for i in range(0, len(left), ROWS):
                    part = (left[i:i + ROWS].T @ right[i:i + ROWS]).astype(np.int64).ravel()
                    total = held.setdefault(slot, np.zeros((2, size), np.int64))
                    total += part >> 32, part & 0xFFFFFFFF      # halves, so that no sum overflows
        for slot, (high, low) in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(slot * size + np.arange(size)), pa.array(high), pa.array(low)],
                names=["cell", "high", "low"])
    sums = (rows.mapInArrow(run, "cell long, high long, low long").groupBy("cell")
            .agg(F.sum("high").alias("high"), F.sum("low").alias("low")).toPandas())
    out = np.zeros(slots * size)
    out[sums["cell"].to_numpy(int)] = sums["high"] * 2.0 ** 32 + sums["low"]
    return out.reshape(slots, *shape)

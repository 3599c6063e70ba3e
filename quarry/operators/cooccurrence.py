"""Co-occurrence statistics of item pairs over users, as a distributed Gram matrix.

For users u, items i, j and preference values x(u, i), the pair statistics are

* ``n``   = number of users with both i and j,
* ``sxy`` = Σ x(u,i)·x(u,j) over those users,
* ``sxx`` = Σ x(u,i)² and ``syy`` = Σ x(u,j)² over those users,

and the diagonal (i = j) holds the per-item totals over all of the item's users.
Cosine, co-occurrence and Euclidean similarities all follow from these sums.

Items are numbered from 0.  Users' baskets (one entry per user and item) are
grouped once, then each task adds up the outer products of its baskets and emits
one row per cell.  With few items the cells are a matrix.  With many, only cells
that occur are held, merged from time to time, and handed on when there are too
many of them, so that memory stays bounded for any number of items.  Cells are
summed across tasks with an ordinary (partially aggregated) ``groupBy``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAIR_SCHEMA = "i int, j int, n long, sxy double, sxx double, syy double"

MATRIX_CELLS = 1 << 24     # up to 4,096 items the cells are held as a matrix
HELD_CELLS = 1 << 22
PAIRS_AT_ONCE = 1 << 22


def user_baskets(prefs: DataFrame, user_col: str, idx_col: str,
                 value_col: str | None = None) -> DataFrame:
    """One row per user: ``u``, the item indices ``idx`` and their values ``val`` (1 if none)."""
    val = F.col(value_col).cast("double") if value_col else F.lit(1.0)
    return (prefs.select(F.col(user_col).alias("u"), F.col(idx_col).cast("int").alias("x"),
                         val.alias("v"))
            .groupBy("u").agg(F.collect_list(F.struct("x", "v")).alias("b"))
            .select("u", F.col("b.x").alias("idx"), F.col("b.v").alias("val")))


def basket_entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Basket sizes, and the indices and values of all baskets in a row."""
    lengths = np.diff(batch.column("idx").offsets.to_numpy()).astype(np.int64)
    return (lengths, batch.column("idx").flatten().to_numpy().astype(np.int64),
            batch.column("val").flatten().to_numpy(zero_copy_only=False).astype(float))


def _pairs(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every entry with every entry of its own basket, so many pairs at a time."""
    each = np.repeat(lengths, lengths)                          # partners of each entry
    start = np.repeat(np.cumsum(lengths) - lengths, lengths)
    total, low = np.cumsum(each), 0
    while low < len(each):
        done = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, done + PAIRS_AT_ONCE, "right")))
        n = each[low:high]
        first = np.repeat(np.arange(low, high), n)
        place = np.arange(len(first)) - np.repeat(np.cumsum(n) - n, n)
        yield first, np.repeat(start[low:high], n) + place
        low = high


class MatrixCells:
    """All cells of a small item set."""

    def __init__(self, m: int) -> None:
        self.sums = np.zeros((4, m * m))

    def add(self, code: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        for total, weights in zip(self.sums, (None, a * b, a * a, b * b)):
            total += np.bincount(code, weights, len(total))

    def take(self, last: bool) -> tuple[np.ndarray, np.ndarray]:
        code = np.flatnonzero(self.sums[0]) if last else np.zeros(0, int)
        return code, self.sums[:, code]


class SparseCells:
    """The cells that occur among many items."""

    def __init__(self) -> None:
        self.code, self.sums = np.zeros(0, np.int64), np.zeros((4, 0))
        self.more: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def add(self, code: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
        self.more.append(self._merged(code, np.array([np.ones(len(a)), a * b, a * a, b * b])))
        self.waiting += len(self.more[-1][0])
        if self.waiting > HELD_CELLS:
            self._merge()

    @staticmethod
    def _merged(code: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(code, kind="stable")
        code = code[order]
        first = np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)])
        return code[first], np.add.reduceat(sums[:, order], first, axis=1) if len(first) else sums

    def _merge(self) -> None:
        codes, sums = zip((self.code, self.sums), *self.more)
        self.code, self.sums = self._merged(np.concatenate(codes), np.concatenate(sums, axis=1))
        self.more, self.waiting = [], 0

    def take(self, last: bool) -> tuple[np.ndarray, np.ndarray]:
        if last:
            self._merge()
        elif len(self.code) <= HELD_CELLS:
            return self.code[:0], self.sums[:, :0]
        out = self.code, self.sums
        self.code, self.sums = self.code[:0], self.sums[:, :0]
        return out


def pair_statistics(prefs: DataFrame, user_col: str, idx_col: str, n_items: int,
                    value_col: str | None = None) -> DataFrame:
    """Pair statistics (see module doc) for items indexed ``0 .. n_items-1``.

    ``prefs`` holds one row per (user, item index), with an optional value
    column; without it every preference is 1.  Returns (i, j, n, sxy, sxx, syy)
    for every ordered pair with a common user, the diagonal included.
    """
    m = max(int(n_items), 1)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = MatrixCells(m) if m * m <= MATRIX_CELLS else SparseCells()

        def rows(last):
            code, sums = cells.take(last)
            i, j = np.divmod(code, m)
            return pa.RecordBatch.from_arrays(
                [pa.array(i.astype(np.int32)), pa.array(j.astype(np.int32)),
                 pa.array(sums[0].astype(np.int64)), *map(pa.array, sums[1:])],
                names=["i", "j", "n", "sxy", "sxx", "syy"])
        for batch in batches:
            lengths, idx, val = basket_entries(batch)
            for first, second in _pairs(lengths):
                cells.add(idx[first] * m + idx[second], val[first], val[second])
                yield rows(last=False)
        yield rows(last=True)
    return (user_baskets(prefs, user_col, idx_col, value_col).drop("u")
            .mapInArrow(fold, PAIR_SCHEMA).groupBy("i", "j")
            .agg(F.sum("n").alias("n"), F.sum("sxy").alias("sxy"),
                 F.sum("sxx").alias("sxx"), F.sum("syy").alias("syy")))

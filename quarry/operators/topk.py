"""Global top-k of counted keys, and membership filters against a top-k set."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A top-k table is broadcast to the scan side of membership joins only when k
# is at most this; beyond it the planner chooses the join (AQE may still
# broadcast it once its size is known).
BROADCAST_MAX_K = 1_000_000


def top_k(counts: DataFrame, key_col: str, count_col: str, k: int) -> DataFrame:
    """The k rows with the largest ``count_col``, ties by ``key_col`` ascending.

    Adds ``rank`` (1..k).  ``orderBy + limit`` plans as a TakeOrderedAndProject:
    every task keeps its own k best rows and only those reach the final merge,
    so the single-partition step sees at most k rows per task.
    """
    best = counts.orderBy(F.desc(count_col), F.asc(key_col)).limit(k)
    w = Window.orderBy(F.desc(count_col), F.asc(key_col))
    return best.withColumn("rank", F.row_number().over(w))


def top_k_by_rows(df: DataFrame, key_col: str, k: int, count_name: str = "n") -> DataFrame:
    """Top k keys by their row count: columns rank, key, count."""
    counts = df.groupBy(key_col).agg(F.count(F.lit(1)).alias(count_name))
    return top_k(counts, key_col, count_name, k).select("rank", key_col, count_name)


def pinned(top: DataFrame) -> DataFrame:
    """A top-k table as fixed rows, so that its later uses don't count the keys again.

    For the k rows of a top-k only: they pass through the Spark driver.
    """
    return top.sparkSession.createDataFrame(top.collect(), top.schema)


def _small(df: DataFrame, k: int) -> DataFrame:
    return F.broadcast(df) if k <= BROADCAST_MAX_K else df


def keep_members(df: DataFrame, top: DataFrame, key_col: str, k: int) -> DataFrame:
    """Rows of ``df`` whose key is in the top-k table (left semi join)."""
    return df.join(_small(top.select(key_col), k), key_col, "left_semi")


def drop_members(df: DataFrame, top: DataFrame, key_col: str, k: int) -> DataFrame:
    """Rows of ``df`` whose key is not in the top-k table (left anti join)."""
    return df.join(_small(top.select(key_col), k), key_col, "left_anti")


def with_member_index(df: DataFrame, top: DataFrame, key_col: str, k: int,
                      idx_col: str = "idx") -> DataFrame:
    """Rows of ``df`` in the top-k set, with the member's 0-based rank index."""
    index = top.select(key_col, (F.col("rank") - 1).cast("int").alias(idx_col))
    return df.join(_small(index, k), key_col, "inner")

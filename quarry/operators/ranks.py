"""Ranks of values without sorting in one task: scores that cut rows into equal shares, and numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.sources.versions import Versions


def share_score(df: DataFrame, column: str, shares: int = 5) -> Column:
    """Score from 1 to ``shares``: 1 + the whole part of shares * b / n.

    n is the number of rows and b the number of rows with a strictly smaller value.
    The distinct values are sorted by ranges and counted, so a value that many rows share
    is one row.  Only the smallest value of each score comes back, and rows are compared with
    these.  The column may have any type with an order and must not hold nulls.
    """
    counted = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    versions = Versions(df.sparkSession, "ranks")
    ranges = versions.put(counted.repartitionByRange("value")
                          .withColumn("part", F.spark_partition_id()))
    sizes = sorted(tuple(r) for r in ranges.groupBy("part").agg(F.sum("n")).collect())
    total, before = 0, {}
    for part, size in sizes:
        before[part] = total
        total += size
    if not total:
        return F.lit(1)
    offsets = df.sparkSession.createDataFrame(list(before.items()), "part int, before long")
    window = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    smaller = F.col("before") + F.coalesce(F.sum("n").over(window), F.lit(0))
    scored = ranges.join(F.broadcast(offsets), "part").select(
        "value", F.expr(f"{shares}L").alias("shares"), smaller.alias("smaller"))
    score = F.floor(F.col("shares") * F.col("smaller") / F.lit(total)) + 1
    bounds = scored.groupBy(score.alias("score")).agg(F.min("value").alias("least")).collect()
    versions.drop()
    out = F.lit(1)
    for r in sorted(bounds, key=lambda b: b.score):
        out = F.when(F.col(column) >= F.lit(r.least), F.lit(int(r.score))).otherwise(out)
    return out


def dense_numbers(df: DataFrame, column: str) -> DataFrame:
    """(column, number): the distinct values in ascending order, numbered from 0 without gaps.

    Each range of values is numbered on its own and starts where the ranges before it end.
    The table is stored, so that all its uses see the same numbers.
    """
    versions = Versions(df.sparkSession, "numbers")
    ranges = versions.put(df.select(column).distinct().repartitionByRange(column)
                          .withColumn("part", F.spark_partition_id()))
    total, offsets = 0, []
    for part, size in sorted(tuple(r) for r in ranges.groupBy("part").count().collect()):
        offsets.append((part, total))
        total += size
    before = F.broadcast(df.sparkSession.createDataFrame(offsets, "part int, before int"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(column)) - 1
    return versions.put(ranges.join(before, "part").select(
        column, (F.col("before") + place).alias("number")))

"""Column statistics computed as one wide aggregate, then unpivoted.

Computing every column's statistics in a single ``agg`` reads the data once,
is partially aggregated in every task and shuffles one small row per task;
the one-row result is then turned into one row per column.  This avoids both
one job per column and unpivoting the data itself (which would multiply the
rows by the number of columns before aggregating).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _unpivot_one_row(wide: DataFrame, cols: list[str], fields: list[str],
                     name_col: str) -> DataFrame:
    entries = [F.struct(F.lit(c).alias(name_col),
                        *[F.col(f"{c}__{f}").alias(f) for f in fields]) for c in cols]
    return wide.select(F.inline(F.array(*entries)))


def missing_aware_stats(df: DataFrame, cols: list[str], name_col: str = "score") -> DataFrame:
    """Per column: present, missing (null or NaN), mean, stdev (population), min, max.

    The four value statistics are over present values and null when none is present.
    """
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count(v).alias(f"{c}__present"),
                 F.count_if(v.isNull()).alias(f"{c}__missing"),
                 F.avg(v).alias(f"{c}__mean"), F.stddev_pop(v).alias(f"{c}__stdev"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max")]
    return _unpivot_one_row(df.agg(*aggs), cols,
                            ["present", "missing", "mean", "stdev", "min", "max"], name_col)


def stats_by_flag(df: DataFrame, cols: list[str], flag: Column,
                  name_col: str = "score") -> DataFrame:
    """Per column: missing over all rows, mean where flag is true / false, and the difference."""
    aggs = []
    for c in cols:
        v = F.when(~F.isnan(F.col(c)), F.col(c))
        aggs += [F.count_if(v.isNull()).alias(f"{c}__missing"),
                 F.avg(F.when(flag, v)).alias(f"{c}__mean_match"),
                 F.avg(F.when(~flag, v)).alias(f"{c}__mean_nonmatch")]
    out = _unpivot_one_row(df.agg(*aggs), cols, ["missing", "mean_match", "mean_nonmatch"],
                           name_col)
    return out.withColumn("delta", F.col("mean_match") - F.col("mean_nonmatch"))


def column_summary(df: DataFrame, cols: list[str], name_col: str = "column") -> DataFrame:
    """Per column: n (non-null), mean, min, max, sample variance (null when n < 2)."""
    aggs = []
    for c in cols:
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                 F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                 F.var_samp(v).alias(f"{c}__variance")]
    out = _unpivot_one_row(df.agg(*aggs), cols, ["n", "mean", "min", "max", "variance"],
                           name_col)
    return out.withColumn("variance", F.when(F.col("n") >= 2, F.col("variance")))


def column_moments(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with mean and sample standard deviation of each column (``c__mean``, ``c__sd``)."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}__mean"), F.stddev_samp(c).alias(f"{c}__sd")]
    return df.agg(*aggs)

"""Profile of a delivery of raw tables, to be looked at before the jobs run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import table_path

RAW_TABLES = ["install_log", "user_tags", "pay_orders", "profile_snapshots", "match_pairs", "movies",
              "genres", "viewers", "ratings", "web_pages", "bike_hours"]


def _exact_text(field: T.StructField) -> Column:
    """A text that is equal for equal values only; long texts are told apart by SHA-256."""
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return (c + 0.0).cast("string")          # makes -0.0 equal to 0.0
    if isinstance(field.dataType, T.TimestampType):
        return F.unix_micros(c).cast("string")
    if isinstance(field.dataType, T.StringType):
        return F.when(F.length(c) <= 40, F.concat(F.lit("="), c)).otherwise(F.sha2(c, 256))
    return c.cast("string")


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Missing, distinct and dominant values of every column, counted exactly.

    Values are counted before the columns are summed up, so a value that fills a column is
    one row per task in the shuffle.  A column of a table without rows has zeros.
    """
    spark = next(iter(tables.values())).sparkSession
    names = [(t, f.name) for t, df in tables.items() for f in df.schema]
    none = spark.createDataFrame(names, "table_name string, column_name string").select(
        "*", F.lit(None).cast("string").alias("value"), F.lit(0).cast("long").alias("n"))
    cells = [df.select(F.lit(t).alias("table_name"), F.inline(F.array(*(
        F.struct(F.lit(f.name).alias("column_name"), _exact_text(f).alias("value")) for f in df.schema))))
        for t, df in tables.items()]
    counts = reduce(DataFrame.unionByName, cells).groupBy("table_name", "column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    present = F.col("value").isNotNull()
    return counts.unionByName(none).groupBy("table_name", "column_name").agg(
        F.sum("n").alias("rows"), F.sum(F.when(present, 0).otherwise(F.col("n"))).alias("nulls"),
        F.count_if(present).alias("distinct_values"),
        F.coalesce(F.max(F.when(present, F.col("n"))), F.lit(0)).alias("top_count"))


def raw_data_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of all raw tables as delivered, without cleaning."""
    return profile_columns({t: spark.read.parquet(table_path(base_dir, t)) for t in RAW_TABLES})

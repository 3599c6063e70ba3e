"""Labelled rows as text lines: the label, a comma, then the features between blanks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.cleaning import NUMBER_PATTERN, split_valid


def write_labelled(df: DataFrame, path: str) -> None:
    """Write (label, features) rows, replacing the folder; numbers keep their exact value."""
    line = F.concat_ws(",", F.col("label").cast("double").cast("string"),
                       F.concat_ws(" ", F.col("features").cast("array<double>").cast("array<string>")))
    df.select(line.alias("value")).write.mode("overwrite").text(path)


def read_labelled(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """(label, features) rows, and the lines that are not of this form as (value, reason)."""
    parts = F.split("value", ",", -1)
    numbers = F.filter(F.split(F.get(parts, F.lit(1)), " +"), lambda x: x != "")
    lines = spark.read.text(path).withColumn("parts", parts).withColumn("numbers", numbers)
    is_number = lambda x: F.coalesce(x.rlike(NUMBER_PATTERN), F.lit(False))
    reason = (F.when(F.size("parts") != 2, "not_two_parts")
              .when(~is_number(F.col("parts")[0]), "bad_label")
              .when(~F.forall("numbers", is_number), "bad_feature"))
    good, bad = split_valid(lines.withColumn("reason", reason))
    return (good.select(F.col("parts")[0].cast("double").alias("label"),
                        F.col("numbers").cast("array<double>").alias("features")),
            bad.select("value", "reason"))

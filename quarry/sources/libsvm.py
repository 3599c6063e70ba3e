"""Labelled sparse rows in LIBSVM text format (``label index:value ...``, 1-based)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_libsvm(spark: SparkSession, path: str, num_features: int | None = None) -> DataFrame:
    """(label double, features vector).  Give ``num_features`` to skip the extra pass
    Spark otherwise makes to find the largest index."""
    reader = spark.read.format("libsvm")
    if num_features:
        reader = reader.option("numFeatures", num_features)
    return reader.load(path)


def write_libsvm(df: DataFrame, path: str) -> None:
    """Write (label, features) rows as LIBSVM text (the folder is replaced)."""
    df.select("label", "features").write.mode("overwrite").format("libsvm").save(path)

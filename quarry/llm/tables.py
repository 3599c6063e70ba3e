"""Stored intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quarry.session import scratch_path
from quarry.sources.versions import write_once


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor re-reads the files instead of
    computing the table again, and later steps see the same rows each time.
    The shuffles behind the table are freed.
    """
    path = scratch_path(df.sparkSession, name)
    write_once(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

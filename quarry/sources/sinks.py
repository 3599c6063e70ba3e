"""Table and file sinks used by the jobs.

All writers replace what they own: a whole table, or only the partitions the
new rows touch (dynamic partition overwrite), so a rerun never adds a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  files_per_partition: int | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing the previous version as a whole."""
    writer_df = df.coalesce(files_per_partition) if files_per_partition else df
    writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions present.

    No repartition on the partition columns is done on purpose: a day holding a
    large share of the rows would then be written by a single task.  Each task
    writes its own files per partition value instead.
    """
    (df.write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def write_text_lines(df: DataFrame, line_col: str, path: str) -> None:
    """Write one text line per row (the folder is replaced)."""
    df.select(F.col(line_col).alias("value")).write.mode("overwrite").text(path)


def write_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write a table as a CSV folder, one file per task (the folder is replaced)."""
    df.write.mode("overwrite").option("header", header).csv(path)

"""Installs and distinct users per (day, app), kept current from an arriving install log.

Structured Streaming reads raw install rows as they land.  Per micro-batch:

* invalid rows (bad day, null or blank app) go to the quarantine folder;
* valid rows are stored by install day under ``rows/merged=0/batch_id=N``;
* the result partitions of the days the batch touched are counted again from the
  stored rows of those days, each distinct row once, and replaced.

Re-sent copies share all columns, the arrival time included, so they disappear when
a day is counted.  No watermark is involved: a row counts however late it arrives
and in whatever order the files are read.

Once a day has rows from many batches, they are written together under ``merged=1``
and later batches read that file instead.  A day is a set of rows, so a batch that
runs again after a failure changes nothing: it replaces its own folders, and never
trusts a merge of its own failed attempt.  Progress lives in the stream's checkpoint.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from quarry.sources.cleaning import clean_installs, install_log_quarantine
from quarry.sources.tables import SCHEMAS

MERGE_AFTER = 8      # batches that may add to a day before its rows are merged


def raw_install_stream(spark: SparkSession, folder: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Raw install rows from Parquet files landing in ``folder``, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS["install_log"])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _parts(stored: DataFrame) -> set[tuple[int, int, str]]:
    """Batch, 1 if merged, and day of each folder that holds rows of a stored table.

    The names of its files tell them; a query for these columns would pass over every row.
    """
    names = (re.search(r"/merged=(\d)/batch_id=(\d+)/install_day=([^/]+)/", f) for f in stored.inputFiles())
    return {(int(n[2]), int(n[1]), n[3]) for n in names}


def _process_batch(out_dir: str, merge_after: int):
    rows_dir = os.path.join(out_dir, "rows")
    result_dir = os.path.join(out_dir, "result")
    quarantine_dir = os.path.join(out_dir, "quarantine")

    def folder(merged: int, batch_id: int) -> str:
        return os.path.join(rows_dir, f"merged={merged}", f"batch_id={batch_id}")

    def store(rows: DataFrame, merged: int, batch_id: int) -> None:
        rows.write.mode("overwrite").partitionBy("install_day").parquet(folder(merged, batch_id))

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        install_log_quarantine(batch).write.mode("overwrite").parquet(
            os.path.join(quarantine_dir, f"batch_id={batch_id}"))
        fresh = clean_installs(batch)
        store(fresh, 0, batch_id)
        batch.unpersist()
        session = batch.sparkSession
        days = {day for *_, day in _parts(session.read.schema(fresh.schema).parquet(folder(0, batch_id)))}
        if not days:
            return

        kind = StructType([*fresh.schema.fields, StructField("merged", IntegerType()),
                           StructField("batch_id", LongType())])
        number = F.col("batch_id")
        stored = session.read.schema(kind).option("basePath", rows_dir).parquet(os.path.join(
            rows_dir, "merged=*", "batch_id=*", f"install_day={{{','.join(sorted(days))}}}"))
        # Each day's last merge and the number of batches since then.
        parts = {p for p in _parts(stored) if p[:2] < (batch_id, 1)}
        base = dict.fromkeys(days, -1) | {day: n for n, merged, day in sorted(parts) if merged}
        since = Counter(day for n, merged, day in parts if not merged and n > base[day])
        day_text = F.col("install_day").cast("string")
        base_of = F.create_map(*map(F.lit, chain.from_iterable(base.items())))
        current = stored.where((number >= base_of[day_text]) & (
            (number < batch_id) | (F.col("merged") == 0))).select(*fresh.columns).distinct()
        due = [day for day in days if since[day] >= merge_after]
        if due:
            store(current.where(day_text.isin(due)), 1, batch_id)
        per_day = (current.groupBy("install_day", "app", "uid")
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .groupBy("install_day", "app")
                   .agg(F.sum("rows").alias("installs"), F.count("uid").alias("users")))
        (per_day.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("install_day").parquet(result_dir))

    return run


def start_install_counts(raw: DataFrame, out_dir: str, checkpoint_path: str,
                         available_now: bool = True,
                         merge_after: int = MERGE_AFTER) -> StreamingQuery:
    """Start the counting query on a streaming DataFrame of raw install rows.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and picks up new files as they land.
    """
    writer = (raw.writeStream.foreachBatch(_process_batch(out_dir, merge_after))
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def install_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current (install_day, app, installs, users) table written by the stream."""
    result = spark.read.parquet(os.path.join(out_dir, "result"))
    return result.select(F.col("install_day").cast("date").alias("install_day"), "app",
                         F.col("installs").cast("long").alias("installs"),
                         F.col("users").cast("long").alias("users"))


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every invalid row as it arrived, with the reason."""
    return spark.read.parquet(os.path.join(out_dir, "quarantine"))

"""Validation of raw rows: a clean output and a quarantine output with a reason.

Each ``*_checked`` function returns the input with a ``reason`` column that is
null for valid rows; :func:`split_valid` turns that into the two outputs, so the
checks are evaluated once per row in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def iso_day(col: str | Column) -> Column:
    """The date of a ``yyyy-MM-dd`` string that names a real calendar day, else null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def strip_space(col: str | Column) -> Column:
    """Text without the white space around it: blanks, tabs and line ends."""
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(" \t\n\r\f\v"))


def normalised_app(col: str | Column) -> Column:
    """Package name with surrounding white space removed and lower-cased."""
    return F.lower(strip_space(col))


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check (a check is a condition that must hold)."""
    out = F.lit(None).cast("string")
    for cond, reason in reversed(checks):
        out = F.when(~F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()))


def install_log_checked(raw: DataFrame) -> DataFrame:
    """Raw install rows with ``reason`` set for rows that cannot be used."""
    return raw.withColumn("reason", first_failure(
        (iso_day("upload_date").isNotNull(), "bad_upload_date"),
        (F.col("app").isNotNull(), "null_app"),
        (F.length(normalised_app("app")) > 0, "blank_app"),
    ))


def valid_installs(raw: DataFrame) -> DataFrame:
    """Valid install rows as (install_day, uid, app, ingest_ts), re-sent copies included."""
    valid = raw.where(iso_day("upload_date").isNotNull()
                      & (F.length(normalised_app("app")) > 0))
    return valid.select(iso_day("upload_date").alias("install_day"), F.col("uid"),
                        normalised_app("app").alias("app"), F.col("ingest_ts"))


def clean_installs(raw: DataFrame) -> DataFrame:
    """Valid install rows as (install_day, uid, app, ingest_ts), re-sent copies once.

    Re-sent copies are equal in every column, so they are dropped with a
    distinct over the four output columns; that aggregate is partially
    applied before its shuffle, and its key includes uid and the arrival time,
    so a popular app or a busy day does not concentrate in one task.
    """
    return valid_installs(raw).dropDuplicates(["install_day", "uid", "app", "ingest_ts"])


def install_log_quarantine(raw: DataFrame) -> DataFrame:
    """Invalid raw install rows with their original values and a reason."""
    return split_valid(install_log_checked(raw))[1]

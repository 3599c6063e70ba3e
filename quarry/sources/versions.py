"""Intermediate tables in the shared checkpoint folder that are deleted once they have served."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from quarry.session import scratch_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """File system and inner path of a shared folder given as a URI or a plain path."""
    if "://" not in path and not path.startswith("file:"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(path)


def write_once(df: DataFrame, path: str) -> None:
    """Write a table as Parquet and free the disk that its shuffles took.

    Spark keeps shuffle files until the driver's garbage collector finds that their plan is gone.
    In a job of many steps they would pile up to several times the input.
    """
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, None)
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            conf.unset(SHUFFLE_CLEANUP)
        else:
            conf.set(SHUFFLE_CLEANUP, before)


class Versions:
    """A table that each round of a loop writes anew.

    Once a version is stored, the one before it has served its purpose and is deleted,
    so disk use does not grow with the number of rounds.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self.spark, self.name, self.path = spark, name, None

    def put(self, df: DataFrame) -> DataFrame:
        path = scratch_path(self.spark, self.name)
        write_once(df, path)
        self.drop()
        self.path = path
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self) -> None:
        """Delete the current version."""
        if self.path:
            system, inner = file_system(self.path)
            system.delete_dir(inner)
            self.path = None

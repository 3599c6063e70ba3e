"""Tables written between the steps of a job leave no shuffle files behind."""

import glob
import time

from pyspark.sql import functions as F

from quarry.sources.versions import SHUFFLE_CLEANUP, Versions


def _shuffle_files(spark):
    env = spark._jvm.org.apache.spark.SparkEnv.get()
    folders = env.blockManager().diskBlockManager().localDirsString()
    return {f for d in folders for f in glob.glob(f"{d}/*/shuffle_*.data")}


def test_stored_table_frees_its_shuffles(spark):
    before = _shuffle_files(spark)
    setting = spark.conf.get(SHUFFLE_CLEANUP, None)
    versions = Versions(spark, "freed")
    table = versions.put(spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count())
    deadline = time.monotonic() + 10
    while (left := _shuffle_files(spark) - before) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not left
    assert spark.conf.get(SHUFFLE_CLEANUP, None) == setting
    assert {r["count"] for r in table.collect()} == {100}
    versions.drop()

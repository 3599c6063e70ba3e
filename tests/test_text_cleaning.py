"""White space, number text and read errors.  All values are made up for the tests."""

import os

import pytest

from quarry.plans import profiles
from quarry.sources.cleaning import install_log_checked, normalised_app


def test_app_names_lose_all_surrounding_space(spark):
    rows = [("2016-03-01", "u1", "\tCom.A.b \r\n"), ("2016-03-01", "u1", "\t")]
    df = spark.createDataFrame(rows, "upload_date string, uid string, app string")
    assert df.select(normalised_app("app")).first()[0] == "com.a.b"
    assert [r.reason for r in install_log_checked(df).collect()] == [None, "blank_app"]


def test_upsert_keeps_orders_when_the_table_is_damaged(spark, tmp_out):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    orders = profiles.snapshot_orders_flatten(spark, odd).limit(40)
    path = os.path.join(tmp_out, "orders")
    profiles.orders_upsert_job(spark, orders, path, buckets=2)
    files = [os.path.join(d, f) for d, _, names in os.walk(path) for f in names
             if f.endswith(".parquet")]
    for file in files:
        with open(file, "r+b") as f:
            f.write(b"damaged")
            f.seek(-8, os.SEEK_END)
            f.write(b"damaged!")
    sizes = {f: os.path.getsize(f) for f in files}
    with pytest.raises(Exception):
        profiles.orders_upsert_job(spark, orders, path, buckets=2)
    assert {f: os.path.getsize(f) for f in files} == sizes

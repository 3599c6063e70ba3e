"""User reports against reference SQL, and laws that their results keep."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators.ranks import share_score
from quarry.plans import users as U
from tests.compare import assert_same_rows
from tests.conftest import data_dir, odd_dir

CASES = [(name, getattr(U, f"{name.upper()}_SQL")) for name in (
    "install_retention", "payment_conversion", "payer_rfm_segments", "user_overview",
    "tag_training_set")]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, where, name, sql):
    base = odd_dir() if where == "odd" else data_dir(where)
    assert assert_same_rows(getattr(U, name)(spark, base), base, sql, digits=4) > 0


def test_equal_values_get_equal_scores(spark):
    values = [0] * 40 + list(range(1, 61))
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = {r.v: r.s for r in df.select("v", share_score(df, "v").alias("s")).collect()}
    assert got == {v: 1 + 5 * sum(w < v for w in values) // len(values) for v in values}
    assert df.limit(0).select(share_score(df.limit(0), "v")).count() == 0


def test_overview_table_is_replaced(spark, tmp_out):
    base = data_dir("sf0.001")
    first = U.user_overview_job(spark, base, f"{tmp_out}/overview").count()
    assert U.user_overview_job(spark, base, f"{tmp_out}/overview").count() == first > 0


def test_return_prediction_ranks_users_and_ignores_the_future(spark, tmp_out):
    base = data_dir("sf0.01")
    quality = U.user_return_prediction_job(spark, base, f"{tmp_out}/rows", f"{tmp_out}/model")
    events = U.installs(spark, base)
    users = U.users_before(events, U.PREDICT_FROM)
    assert quality >= U.ranking_quality(users, "log_installs") - 0.02
    saved = {r.uid: r.return_probability for r in spark.read.parquet(f"{tmp_out}/rows").collect()}
    past = U.predict_returns(events.where(F.col("install_day") < F.lit(U.PREDICT_FROM)))[0].collect()
    assert {r.uid: r.return_probability for r in past} == saved and not any(r.returned for r in past)
    again = PipelineModel.load(f"{tmp_out}/model").transform(users).count()
    assert again == len(saved) == events.where(F.col("install_day") < F.lit(U.PREDICT_FROM)).select(
        "uid").distinct().count()


def test_return_prediction_with_one_outcome_or_no_users(spark):
    schema = "uid string, install_day date, app string"
    events = spark.createDataFrame([("a", date(2016, 3, 1), "x"), ("b", date(2016, 3, 20), "x")], schema)
    got = {r.uid: (r.return_probability, r.returned) for r in U.predict_returns(events)[0].collect()}
    assert got == {"a": (0.0, False), "b": (0.0, False)}
    late = events.where("uid = 'b'")
    assert [r.return_probability for r in U.predict_returns(late)[0].collect()] == [None]


def test_learning_and_predicting_take_one_pass_over_the_installs(spark):
    rows = [(f"u{i % 40}", date(2016, 3, 1 + (i * 7) % 30), f"app{i % 3}") for i in range(400)]
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch
    schema = "uid string, install_day date, app string"
    events = spark.createDataFrame(rows, schema).mapInArrow(count, schema)
    assert len(U.predict_returns(events)[0].collect()) == 40
    assert passed.value == len(rows)


def test_features_of_a_user(spark):
    schema = "uid string, install_day date, app string"
    events = spark.createDataFrame([("a", date(2016, 3, d), app) for d, app in (
        (1, "x"), (1, "x"), (1, "y"), (12, "x"), (18, "z"), (24, "w"))], schema)
    got = [[round(r.asDict()[c], 6) for c in U.RETURN_FEATURES] + [r.returned]
           for day in (date(2016, 3, 17), date(2016, 3, 25))
           for r in U.users_before(events, day).collect()]
    logs = [[math.log1p(n) for n in ns] for ns in ((4, 2, 2, 1), (6, 4, 4, 2))]
    assert got == [[*(round(x, 6) for x in logs[0]), 5.0, 16.0, True],
                   [*(round(x, 6) for x in logs[1]), 1.0, 24.0, False]]


def test_tags_meet_late_installs_only_once_known(spark, tmp_out):
    # Made-up installs of one user, one of them four days late, and tags on many days.
    at = "2016-03-%02d 05:00:00"
    spark.createDataFrame([("2016-03-01", "a", "x", at % 1), ("2016-03-02", "a", "y", at % 6)],
                          "upload_date string, uid string, app string, ts string").select(
        "upload_date", "uid", "app", F.to_timestamp("ts").alias("ingest_ts")).write.parquet(
        f"{tmp_out}/install_log.parquet")
    spark.createDataFrame([("a", f"2016-03-{d:02d}", 1.0) for d in range(1, 12)],
                          "uid string, dt string, score double").write.parquet(f"{tmp_out}/user_tags.parquet")
    got = {r.day.day: (r.installs_7d, r.apps_7d, r.last_install_day and r.last_install_day.day)
           for r in U.tag_training_set(spark, tmp_out).collect()}
    assert got == {1: (0, 0, None), **{d: (1, 1, 1) for d in range(2, 7)}, 7: (2, 2, 2), 8: (2, 2, 2),
                   9: (1, 1, 2), 10: (0, 0, 2), 11: (0, 0, 2)}


def test_training_rows_take_one_pass_over_the_installs(spark, monkeypatch, tmp_out):
    # Made-up installs: a user whose tag comes weeks later, one without a name, one without tags.
    rows = [("a", date(2016, 3, 1), "x", datetime(2016, 3, 1, 5)), ("a", date(2016, 3, 2), "x", None),
            ("a", date(2016, 3, 2), "y", datetime(2016, 3, 2, 5)), (None, date(2016, 3, 1), "x", None),
            ("c", date(2016, 3, 1), "x", datetime(2016, 3, 1, 5))]
    schema = "uid string, install_day date, app string, ingest_ts timestamp"
    passed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            passed.add(batch.num_rows)
            yield batch
    events = spark.createDataFrame(rows, schema).mapInArrow(count, schema)
    monkeypatch.setattr(U, "installs", lambda *_: events)
    spark.createDataFrame(
        [("a", "2016-03-04", 0.2), ("a", "2016-03-04", 0.7), ("a", "2016-03-25", 0.1), ("a", None, 1.0),
         ("b", "2016-03-04", -1.0), ("b", "2016-03-05", None), (None, "2016-03-04", 0.5)],
        "uid string, dt string, score double").write.parquet(f"{tmp_out}/user_tags.parquet")
    got = {(r.uid, r.day.day): tuple(r)[2:] for r in U.tag_training_set(spark, tmp_out).collect()}
    assert got == {("a", 4): (0.7, 1, 3, 2, date(2016, 3, 2)), ("a", 25): (0.1, 0, 0, 0, date(2016, 3, 2)),
                   ("b", 4): (-1.0, 0, 0, 0, None), (None, 4): (0.5, 0, 0, 0, None)}
    assert passed.value == len(rows)

import json

import pytest
from pyspark.sql import functions as F

from quarry.operators import profile as P
from quarry.plans import profiles
from tests.compare import assert_same_rows
from tests.conftest import data_dir, odd_dir

ORDER_SCHEMA = ("uid string, order_id string, create_date string, payment_way string, "
                "amount double, is_submit int, is_apply int, is_apply_success int")


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_user_profile_matches_sql(spark, where):
    base = data_dir(where) if where != "odd" else odd_dir()
    n = assert_same_rows(profiles.user_profile(spark, base), base, profiles.USER_PROFILE_SQL)
    assert n > 0


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_incremental_profile_matches_sql(spark, where):
    base = data_dir(where) if where != "odd" else odd_dir()
    assert_same_rows(profiles.user_profile_incremental(spark, base), base,
                     profiles.USER_PROFILE_INCREMENTAL_SQL)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_snapshot_flatten_matches_sql(spark, where):
    base = data_dir(where) if where != "odd" else odd_dir()
    assert_same_rows(profiles.snapshot_orders_flatten(spark, base), base,
                     profiles.SNAPSHOT_ORDERS_FLATTEN_SQL)


def test_profile_updates_like_the_order_stream(spark):
    o1 = ("Peter", "111", "2016-01-01 10:00:00.000", "alipay", 200.0, 1, 1, 0)
    o2 = ("Peter", "222", "2016-01-02 10:00:00.000", None, 150.0, 1, 1, 0)
    o3 = ("Peter", "333", "2016-01-03 10:00:00.000", "weichat", 400.0, 1, 1, 0)
    one = P.build_profiles(_orders(spark, [o1])).collect()[0]
    assert (one.total_order_count, one.total_amount, one.used_payment) == (1, 200.0, ["alipay"])
    two = P.build_profiles(_orders(spark, [o1, o2])).collect()[0]
    assert (two.total_order_count, two.total_amount, len(two.used_payment)) == (2, 350.0, 1)
    dup = P.build_profiles(_orders(spark, [o1, o2, o2])).collect()[0]
    assert (dup.total_order_count, dup.total_amount, len(dup.used_payment)) == (2, 350.0, 1)
    merged = P.build_profiles(_orders(spark, [o1, o2, o2, o3])).collect()[0]
    assert (merged.total_order_count, merged.total_amount) == (3, 750.0)
    assert merged.used_payment == ["alipay", "weichat"]
    assert merged.payment_counts == {"alipay": 1, "weichat": 1}


def test_corrected_resend_keeps_earliest_then_larger_amount(spark):
    rows = [("u", "1", "2016-01-01 10:00:00.000", "PW1", 10.0, 1, 1, 0),
            ("u", "1", "2016-01-01 10:00:00.000", "PW2", 30.0, 1, 1, 0),
            ("u", "1", "2016-01-02 10:00:00.000", "PW3", 99.0, 1, 1, 0),
            ("u", "2", "2016-01-01 10:00:00.000", None, None, 1, 1, 0),
            ("u", "2", "2016-01-01 10:00:00.000", "PW1", 5.0, 1, 1, 0)]
    p = P.build_profiles(_orders(spark, rows)).collect()[0]
    assert p.total_order_count == 2
    assert p.total_amount == 35.0
    assert p.used_payment == ["PW1", "PW2", "PW3"]
    assert p.payment_counts == {"PW1": 1, "PW2": 1}


def test_profile_does_not_depend_on_layout(spark):
    base = data_dir("sf0.01")
    orders = P.orders_from_pay_orders(spark.read.parquet(f"{base}/pay_orders.parquet"))
    a = sorted(map(tuple, P.build_profiles(orders).collect()), key=str)
    b = sorted(map(tuple, P.build_profiles(orders.repartition(7).orderBy(F.rand(3))).collect()),
               key=str)
    assert a == b


def test_json_documents_round_trip(spark):
    # Five orders of one user; one lacks a payment way and an amount.
    rows = [("Peter", "1", "2016-01-01 10:00:00.000", "alipay", 300.0, 1, 1, 0),
            ("Peter", "2", "2016-01-02 10:00:00.000", "alipay", 282.5, 1, 1, 0),
            ("Peter", "3", "2016-01-03 10:00:00.000", "card", 400.0, 1, 0, 0),
            ("Peter", "4", "2016-01-04 10:00:00.000", "weichat", 400.0, 1, 1, 0),
            ("Peter", "5", "2016-01-05 10:00:00.000", None, None, 0, 0, 0)]
    out = P.profiles_with_json(_orders(spark, rows)).collect()[0]
    lite = json.loads(out.profile_json)
    assert lite["consumeAbility"] == {"totalOrderCount": 5, "totalAmount": 1382.5}
    assert lite["consumeHabit"]["usedPayment"] == ["alipay", "card", "weichat"]
    orders = json.loads(out.orders_json)
    assert set(orders) == {"1", "2", "3", "4", "5"}
    assert "paymentWay" not in orders["5"] and "orderAmount" not in orders["5"]
    assert orders["1"]["isApplySuccess"] == 0
    snap = spark.createDataFrame([(out.uid, out.profile_json, out.orders_json, "2016-01-31")],
                                 "uid string, profile_json string, orders_json string, "
                                 "snapshot_date string")
    check = P.snapshot_consistency(snap).collect()[0]
    assert (check.parsed, check.count_ok, check.amount_ok, check.ways_ok) == (True,) * 4
    restored = P.build_profiles(P.snapshot_orders(snap)).collect()[0]
    assert (restored.total_order_count, restored.total_amount) == (5, 1382.5)


def test_incremental_law_any_split(spark):
    base = data_dir("sf0.01")
    orders = P.orders_from_pay_orders(spark.read.parquet(f"{base}/pay_orders.parquet"))
    full = sorted(map(tuple, P.build_profiles(orders).collect()), key=str)
    early = orders.where("create_date < '2016-03-15'")
    snap = (P.profiles_with_json(early)
            .select("uid", "profile_json", "orders_json", F.lit("2016-03-14").alias("snapshot_date")))
    # Some orders sit in both the snapshot and the new input.
    new = orders.where("create_date >= '2016-03-01'")
    again = P.build_profiles(P.snapshot_orders(snap).unionByName(new))
    assert sorted(map(tuple, again.collect()), key=str) == full


def test_invalid_snapshots_are_quarantined(spark):
    # Made-up snapshot rows; the second one is cut short on purpose.
    snap = spark.createDataFrame(
        [("a", '{"uid":"a","consumeAbility":{"totalOrderCount":1,"totalAmount":2.0},'
               '"consumeHabit":{"paymentway":{},"usedPayment":[]}}',
          '{"9":{"orderId":"9","uid":"a","createDate":"2015-01-01 00:00:00.000",'
          '"orderAmount":2.0,"isSubmit":1,"isApply":1,"isApplySuccess":0}}', "2015-12-31"),
         ("b", '{"uid":"b","consumeAbility":{"totalOrd', '{"8":{"orderId":"8"', "2015-12-31")],
        "uid string, profile_json string, orders_json string, snapshot_date string")
    q = P.snapshot_quarantine(snap).collect()
    assert [r.uid for r in q] == ["b"]
    assert [r.uid for r in P.snapshot_orders(snap).collect()] == ["a"]
    check = {r.uid: r for r in P.snapshot_consistency(snap).collect()}
    assert check["b"].parsed is False and check["b"].count_ok is None
    assert check["a"].count_ok and check["a"].amount_ok and check["a"].ways_ok


def test_orders_upsert_is_idempotent(spark, tmp_out):
    base = data_dir("sf0.01")
    new = P.orders_table_rows(P.orders_from_pay_orders(
        spark.read.parquet(f"{base}/pay_orders.parquet")))
    path = f"{tmp_out}/orders"
    profiles.orders_upsert_job(spark, profiles.snapshot_orders_flatten(spark, base), path)
    first = profiles.orders_upsert_job(spark, new, path).drop("bucket")
    a = sorted(map(tuple, first.collect()), key=str)
    assert first.groupBy("uid", "order_id").count().where("count > 1").count() == 0
    second = profiles.orders_upsert_job(spark, new, path).drop("bucket")
    assert sorted(map(tuple, second.collect()), key=str) == a
    expected = sorted(map(tuple, profiles.orders_upsert(spark, base).collect()), key=str)
    assert a == expected

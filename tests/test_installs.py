import pytest
from pyspark.sql import functions as F

from quarry.operators import basket as B
from quarry.operators import itemcf
from quarry.operators.topk import top_k_by_rows
from quarry.plans import installs as Q
from quarry.sources import cleaning
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir, odd_dir

CASES = [
    ("install_log_ingest", Q.INSTALL_LOG_INGEST_SQL, False),
    ("install_log_overview", Q.INSTALL_LOG_OVERVIEW_SQL, False),
    ("installs_by_date", Q.INSTALLS_BY_DATE_SQL, True),
    ("new_installs", Q.NEW_INSTALLS_SQL, False),
    ("top_apps_of_day", Q.TOP_APPS_OF_DAY_SQL, False),
    ("app_pair_support_confidence", Q.APP_PAIR_SUPPORT_CONFIDENCE_SQL, False),
    ("app_cooccurrence_similarity", Q.APP_COOCCURRENCE_SIMILARITY_SQL, False),
    ("app_recommendations", Q.APP_RECOMMENDATIONS_SQL, False),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, where, name, sql, ordered):
    base = odd_dir() if where == "odd" else data_dir(where)
    assert_same_rows(getattr(Q, name)(spark, base), base, sql, ordered=ordered)


def test_pair_support_with_low_thresholds(spark):
    base = data_dir("sf0.01")
    sql = (Q.APP_PAIR_SUPPORT_CONFIDENCE_SQL
           .replace("support > 0.1 and conf_ab > 0.3 and conf_ba > 0.3",
                    "support > 0.005 and conf_ab > 0.05 and conf_ba > 0.05"))
    df = Q.app_pair_support_confidence(spark, base, min_support=0.005, min_confidence=0.05)
    assert assert_same_rows(df, base, sql) > 0


def test_support_rounds_up_exactly(spark):
    df = spark.createDataFrame([(15, 100), (1, 3), (2, 10000), (10000, 10000)], "n long, d long")
    got = [r.s for r in df.select(B.round_up(F.col("n"), F.col("d")).alias("s")).collect()]
    assert got == [0.15, 0.3334, 0.0002, 1.0]


def test_cleaning_rules(spark):
    # Made-up raw rows covering each quarantine reason.
    raw = spark.createDataFrame(
        [("2016-03-01", "u1", " Com.A.B ", None), ("2016-03-01", "u1", "com.a.b", None),
         ("2016/03/01", "u1", "com.a.b", None), ("20160301", "u2", "com.a.b", None),
         ("2016-02-30", "u2", "com.a.b", None), ("2016-03-02", "u2", None, None),
         ("2016-03-02", "u2", "   ", None)],
        "upload_date string, uid string, app string, ingest_ts timestamp")
    clean = cleaning.clean_installs(raw).collect()
    assert [(r.uid, r.app) for r in clean] == [("u1", "com.a.b")]
    reasons = sorted(r.reason for r in cleaning.install_log_quarantine(raw).collect())
    assert reasons == ["bad_upload_date"] * 3 + ["blank_app", "null_app"]


def test_ingest_job_rerun_adds_nothing(spark, tmp_out):
    base = data_dir("sf0.001")
    clean, quarantine = f"{tmp_out}/clean", f"{tmp_out}/quarantine"
    Q.install_log_ingest_job(spark, base, clean, quarantine)
    first = spark.read.parquet(clean).count()
    Q.install_log_ingest_job(spark, base, clean, quarantine)
    assert spark.read.parquet(clean).count() == first == Q.install_log_ingest(spark, base).count()
    assert spark.read.parquet(quarantine).where("reason is null").count() == 0


def test_new_items_keeps_repeated_rows(spark):
    ev = spark.createDataFrame([("u", "a", 1), ("u", "a", 2), ("u", "a", 2), ("u", "b", 2),
                                ("u", "c", 2), ("u", "d", 2), ("u", "e", 2), ("v", "a", 2)],
                               "uid string, app string, day int")
    rows = {r.uid: r for r in B.new_items(ev, "uid", "app", "day", 1, 2).collect()}
    assert rows["u"].new_apps == ["b", "c", "d", "e"] and rows["u"].new_rows == 4
    assert rows["u"].first3 == "b;c;d" and rows["v"].new_rows == 1


BASKETS = ["r z h k p", "z y x w v u t s", "s x o n r", "x z y m t s q e", "z", "x z y r q t p"]


def test_frequent_sets_and_rules_golden(spark):
    df = spark.createDataFrame([(sorted(set(b.split())),) for b in BASKETS], "items array<string>")
    sets, _ = B.frequent_itemsets(df, 0.5)
    got = {tuple(r.items): r.freq for r in sets.collect()}
    assert len(got) == 18
    assert got[("z",)] == 5 and got[("x",)] == 4
    assert got[("t", "x", "y", "z")] == 3 and got[("s", "x")] == 3
    rules = B.association_rules(sets, F.lit(len(BASKETS)), 0.8).collect()
    assert len(rules) == 23
    for r in rules:
        assert r.confidence >= 0.8 and r.support == pytest.approx(
            got[tuple(sorted(r.antecedent + r.consequent))] / 6)


def test_frequent_sets_match_brute_force(spark):
    base = data_dir("sf0.01")
    day, k, support = "2016-03-26", 100, 0.01
    sets = Q.app_frequent_itemsets(spark, base, day, k, support)
    got = {tuple(r.items): r.freq for r in sets.collect()}
    sql = f"""with {Q.CLEAN_INSTALLS_CTE}, {Q._TOP_CTE.format(day=day, k=k)},
      b as (select uid, app from p), nb as (select count(distinct uid) as n from b),
      s1 as (select app as a, count(*) as f from b group by app),
      s2 as (select x.app as a, y.app as c, count(*) as f from b x join b y
             on x.uid = y.uid and x.app < y.app group by 1, 2),
      s3 as (select x.app as a, y.app as c, z.app as d, count(*) as f from b x
             join b y on x.uid = y.uid and x.app < y.app
             join b z on z.uid = y.uid and y.app < z.app group by 1, 2, 3)
      select [a] as items, f from s1, nb where f >= ceil({support} * n)
      union all select [a, c], f from s2, nb where f >= ceil({support} * n)
      union all select [a, c, d], f from s3, nb where f >= ceil({support} * n)"""
    _, rows = duckdb_rows(base, sql)
    expected = {tuple(r[0]): r[1] for r in rows}
    assert max(map(len, got)) <= 3
    assert got == expected and len(got) > 10


def test_cooccurrence_fixture(spark):
    prefs = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 1), (2, 3), (3, 3), (3, 4), (4, 2), (4, 4), (5, 1), (5, 2),
         (5, 3), (6, 4)], "user int, item int").withColumn("idx", F.col("item") - 1)
    sims = {(r.i + 1, r.j + 1): r.similarity
            for r in itemcf.item_similarity(prefs, "user", "idx", 4).collect()}
    assert sims[(1, 2)] == pytest.approx(2 / 3) and sims[(2, 1)] == pytest.approx(2 / 3)
    assert sims[(1, 3)] == pytest.approx(2 / 3) and sims[(2, 3)] == pytest.approx(1 / 3)
    assert (1, 4) not in sims and len(sims) == 10
    recs = itemcf.recommend(prefs, itemcf.item_similarity(prefs, "user", "idx", 4),
                            "user", "idx")
    got = {(r.user, r.j + 1): float(r.score) for r in recs.collect()}
    expected = {(1, 3): 1.0, (1, 4): 1 / 3, (2, 2): 1.0, (2, 4): 1 / 3, (3, 1): 2 / 3,
                (3, 2): 2 / 3, (4, 1): 2 / 3, (4, 3): 2 / 3, (5, 4): 2 / 3, (6, 2): 1 / 3,
                (6, 3): 1 / 3}
    assert got.keys() == expected.keys()
    for key, v in expected.items():
        assert got[key] == pytest.approx(v, abs=1e-9)


def test_recommendations_exclude_owned_and_are_symmetric(spark):
    base = data_dir("sf0.01")
    sims = Q.app_cooccurrence_similarity(spark, base)
    asym = sims.alias("a").join(sims.alias("b"), (F.col("a.app_i") == F.col("b.app_j"))
                                & (F.col("a.app_j") == F.col("b.app_i")))
    assert asym.where(F.abs(F.col("a.similarity") - F.col("b.similarity")) > 1e-12).count() == 0
    recs = Q.app_recommendations(spark, base)
    owned = Q.installs(spark, base, ["2016-03-26"]).select("uid", "app").distinct()
    assert recs.join(owned, ["uid", "app"], "left_semi").count() == 0
    assert recs.groupBy("uid").count().where("count > 30").count() == 0


def test_sample_is_seeded_and_from_recommended_users(spark):
    base = data_dir("sf0.01")
    a = sorted(r.uid for r in Q.sample_recommended_users(spark, base).collect())
    b = sorted(r.uid for r in Q.sample_recommended_users(spark, base).collect())
    assert a == b and len(a) == len(set(a)) == 100
    recs = Q.app_recommendations(spark, base).select("uid").distinct()
    assert spark.createDataFrame([(u,) for u in a], "uid string").join(
        recs, "uid", "left_anti").count() == 0


def test_approx_users_within_bounds(spark):
    base = data_dir("sf0.1")
    got = Q.approx_users_per_app(spark, base)
    exact = Q.installs(spark, base).groupBy("install_day", "app").agg(
        F.countDistinct("uid").alias("exact"))
    j = got.join(exact, ["install_day", "app"], "full_outer")
    assert j.where("approx_users is null or exact is null").count() == 0
    bad = j.where("(exact < 100 and approx_users <> exact) or "
                  "abs(approx_users - exact) > 0.05 * exact").count()
    assert bad == 0
    assert j.agg(F.max("exact")).first()[0] > 100


def test_top_k_ties_by_key(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), ("c",)], "app string")
    got = [(r.rank, r.app, r.n) for r in top_k_by_rows(df, "app", 2).collect()]
    assert got == [(1, "c", 2), (2, "a", 1)]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_install_log_quarantine_matches_sql(spark, where):
    from quarry.plans import installs as P
    base = odd_dir() if where == "odd" else data_dir(where)
    assert_same_rows(P.install_log_quarantine(spark, base), base, P.INSTALL_LOG_QUARANTINE_SQL)

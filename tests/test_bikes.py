import math

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import DecisionTreeRegressionModel, LinearRegressionModel
from pyspark.sql import functions as F

from quarry.plans import bikes as Q
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir, odd_dir

CASES = [
    ("bike_hours_ingest", Q.BIKE_HOURS_INGEST_SQL),
    ("bike_hours_quarantine", Q.BIKE_HOURS_QUARANTINE_SQL),
    ("bike_column_summary", Q.BIKE_COLUMN_SUMMARY_SQL),
    ("bike_zscore", Q.BIKE_ZSCORE_SQL),
    ("bike_center_columns", Q.BIKE_CENTER_COLUMNS_SQL),
    ("bike_minmax", Q.BIKE_MINMAX_SQL),
    ("bike_temp_fit_per_station", Q.BIKE_TEMP_FIT_PER_STATION_SQL),
    ("bike_one_hot_features", Q.BIKE_ONE_HOT_FEATURES_SQL),
    ("bike_nearest_center", Q.BIKE_NEAREST_CENTER_SQL),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, where, name, sql):
    base = odd_dir() if where == "odd" else data_dir(where)
    assert_same_rows(getattr(Q, name)(spark, base), base, sql)


def test_ingest_job_quarantines_and_replaces(spark, tmp_out):
    base = odd_dir()
    out = Q.bike_hours_ingest_job(spark, base, f"{tmp_out}/t", f"{tmp_out}/q")
    raw = spark.read.parquet(f"{base}/bike_hours.parquet").count()
    bad = spark.read.parquet(f"{tmp_out}/q")
    n_bad = bad.count()
    assert out.count() + n_bad == raw
    assert bad.where("reason is null").count() == 0
    Q.bike_hours_ingest_job(spark, base, f"{tmp_out}/t", f"{tmp_out}/q")
    assert spark.read.parquet(f"{tmp_out}/t").count() == raw - n_bad


def test_ingest_flags_each_inconsistency(spark):
    # Made-up hours: one valid row and one row per failed check.
    rows = [(1, "2011-01-02", 1, 0, 5, 1, 3, 2, 5),     # valid: Sunday
            (2, "2011-01-02", 2, 0, 5, 1, 3, 2, 5),     # month disagrees
            (3, "2011-01-02", 1, 1, 5, 1, 3, 2, 5),     # weekday disagrees
            (4, "2011-01-02", 1, 0, 24, 1, 3, 2, 5),    # hour out of range
            (5, "2011-01-02", 1, 0, 5, 5, 3, 2, 5),     # weather code out of range
            (6, "2011-01-02", 1, 0, 5, 1, 3, 2, 6),     # cnt != casual + registered
            (7, "2011-02-30", 2, 3, 5, 1, 3, 2, 5)]     # not a calendar day
    df = spark.createDataFrame(rows, "instant long, dteday string, mnth int, weekday int, "
                                     "hr int, weathersit int, casual int, registered int, "
                                     "cnt int")
    got = {r.instant: r.reason for r in Q.bike_hours_checked(df).collect()}
    assert got == {1: None, 2: "month_mismatch", 3: "weekday_mismatch", 4: "bad_hour",
                   5: "bad_weathersit", 6: "count_mismatch", 7: "bad_day"}


def test_demand_regression_and_saved_models(spark, tmp_out):
    base = data_dir("sf0.1")
    rows = Q.bike_demand_regression_job(spark, base, f"{tmp_out}/m").collect()
    assert len(rows) == 5
    assert all(math.isfinite(r.rmse) and r.rmse > 0 for r in rows)
    feats = Q._vectors(spark, base)
    train, test = Q.E.split_by_hash(feats, ["instant"], Q.SPLIT_SEED, 0.2)
    mean = train.agg(F.avg("label")).first()[0]
    base_rmse = test.agg(F.sqrt(F.avg((F.col("label") - mean) ** 2))).first()[0]
    tree = [r for r in rows if r.model == "decision_tree"][0]
    assert tree.rmse < base_rmse
    LinearRegressionModel.load(f"{tmp_out}/m/linear_regression-0")
    DecisionTreeRegressionModel.load(f"{tmp_out}/m/decision_tree-4")


def test_regression_grid_flags_one_best_per_model(spark, tmp_out):
    base = data_dir("sf0.01")
    rows = Q.bike_regression_grid_job(spark, base, f"{tmp_out}/g").collect()
    assert len(rows) == 15
    for family in ("linear_regression", "decision_tree"):
        fam = [r for r in rows if r.model == family]
        best = [r for r in fam if r.best]
        assert len(best) == 1 and best[0].rmse == min(r.rmse for r in fam)
    LinearRegressionModel.load(f"{tmp_out}/g/linear_regression")
    DecisionTreeRegressionModel.load(f"{tmp_out}/g/decision_tree")


def test_pca_regression_by_k(spark):
    rows = Q.pca_regression_by_k(spark, data_dir("sf0.01")).collect()
    assert [r.k for r in rows] == [2, 3, 4, 5, 6, 7]
    assert all(math.isfinite(r.rmse) for r in rows)


def test_weather_clusters_job(spark, tmp_out):
    base = odd_dir()
    out = Q.bike_weather_clusters_job(spark, base, f"{tmp_out}/txt", f"{tmp_out}/km")
    model = KMeansModel.load(f"{tmp_out}/km")
    pts = out.join(spark.read.parquet(f"{base}/bike_hours.parquet"), "instant").collect()
    centres = model.clusterCenters()
    for r in pts:
        d = [(r.temp - c[0]) ** 2 + (r.hum - c[1]) ** 2 for c in centres]
        assert d[r.cluster] <= min(d) + 1e-12
        assert r.line == f"{r.temp:.4f},{r.hum:.4f},{r.cluster}"
    _, exp = duckdb_rows(base, "select count(*) from bike_hours "
                               "where temp is not null and hum is not null")
    assert len(pts) == exp[0][0] and len({r.cluster for r in pts}) == 10
    # With one cluster the cost is the total squared distance to the mean.
    xs = np.array([(r.temp, r.hum) for r in pts])
    cost = sum(min((t - c[0]) ** 2 + (h - c[1]) ** 2 for c in centres) for t, h in xs)
    assert cost < ((xs - xs.mean(axis=0)) ** 2).sum()
    Q.bike_weather_clusters_job(spark, base, f"{tmp_out}/txt", f"{tmp_out}/km")
    assert spark.read.text(f"{tmp_out}/txt").count() == len(pts)


def test_weather_pca_matches_numpy(spark, tmp_out):
    base = odd_dir()
    got = Q.bike_weather_pca_job(spark, base, f"{tmp_out}/csv", f"{tmp_out}/proj").collect()
    _, rows = duckdb_rows(base, "select temp, atemp, hum, windspeed from bike_hours where "
                                "temp is not null and atemp is not null and hum is not null "
                                "and windspeed is not null")
    x = np.array(rows, dtype=float)
    vals, vecs = np.linalg.eigh(np.cov(x, rowvar=False))
    order = np.argsort(vals)[::-1]
    for r in got:
        j = order[r.component]
        i = Q.WEATHER_COLUMNS.index(r.feature)
        assert math.isclose(abs(r.weight), abs(vecs[i, j]), abs_tol=1e-6)
        assert math.isclose(r.explained, vals[j] / vals.sum(), abs_tol=1e-9)
    assert len(got) == 8
    assert spark.read.parquet(f"{tmp_out}/proj").count() == len(rows)
    assert spark.read.option("header", True).csv(f"{tmp_out}/csv").count() == 8

"""Gradient descents against plain numpy, and the sweeps built on them. Rows are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.descent import (LinearModel, Penalised, Sampled, count_hits, fit_linear_paths,
                                      fit_logistic_paths)
from quarry.operators.evaluate import confusion_matrices
from quarry.plans import bikes, tags
from quarry.sources.labelled_text import read_labelled, write_labelled
from tests.conftest import data_dir, odd_dir

ROWS = "features array<double>, label double"


def labelled(spark, x, y):
    return spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], ROWS)


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1200, 4)) * [1, 5, 100, 0] + [0, 3, 1000, 7]        # the last never varies
    return x, x[:, 0] + x[:, 1] / 5 + rng.normal(size=1200)


def standardised(x):
    spread = x.std(0, ddof=1)
    return np.c_[np.ones(len(x)), (x - x.mean(0)) / np.where(spread == 0, np.inf, spread)]


def plain_logistic(x, y, setting, iterations):
    z = standardised(x)
    w = np.zeros(z.shape[1])
    for t in range(1, iterations + 1):
        step = setting.step / math.sqrt(t)
        gradient = z.T @ (1 / (1 + np.exp(-z @ w)) - y) / len(y)
        l2 = setting.strength if setting.penalty == "l2" else 0
        w = w - step * (gradient + l2 * np.append(0, w[1:]))
        if setting.penalty == "l1":
            w[1:] = [math.copysign(max(abs(v) - step * setting.strength, 0), v) for v in w[1:]]
    return z @ w


def test_logistic_paths_equal_numpy(spark, points):
    x, y = points[0], (points[1] > 0.6).astype(float)
    settings = [Penalised(1.0), Penalised(0.1, "l2", 1.0), Penalised(1.0, "l1", 0.1), Penalised(10.0, "l1", 10.0)]
    df = labelled(spark, x, y).cache()
    fitted = fit_logistic_paths(df, settings, (1, 7))
    for (setting, t), model in fitted.items():
        margins = model.intercept + x @ np.array(model.coefficients)
        assert np.allclose(margins, plain_logistic(x, y, setting, t), atol=2e-4), (setting, t)
    assert fitted[settings[3], 7].coefficients == [0.0] * 4
    again = fit_logistic_paths(df.orderBy(F.rand(1)).repartition(3), settings, (1, 7))
    assert again == fitted                                  # to the last bit, in any order
    for (tp, fp, tn, fn), model in zip(count_hits(df, list(fitted.values())), fitted.values()):
        positive = model.intercept + x @ np.array(model.coefficients) > 0
        assert (tp, fp, tn, fn) == ((positive & (y == 1)).sum(), (positive & (y == 0)).sum(),
                                    (~positive & (y == 0)).sum(), (~positive & (y == 1)).sum())


def test_linear_paths(spark, points):
    x, y = points
    train, test = labelled(spark, x[:900], y[:900]), labelled(spark, x[900:], y[900:])
    settings = [Sampled(0.5), Sampled(0.5, 0.5), Sampled(50.0)]
    fitted = fit_linear_paths(train, test, settings, (5, 300))
    z, w = standardised(x[:900]), np.zeros(5)
    for t in range(1, 6):
        w = w - 0.5 / math.sqrt(t) * z.T @ (z @ w - y[:900]) / 900
    model, rmse = fitted[settings[0], 5]
    predicted = model.intercept + x @ np.array(model.coefficients)
    assert np.allclose(predicted[:900], z @ w, atol=1e-4)
    assert math.isclose(rmse, np.sqrt(np.mean((predicted[900:] - y[900:]) ** 2)), rel_tol=1e-4)
    best = np.linalg.lstsq(z, y[:900], rcond=None)[0]
    assert np.allclose(fitted[settings[1], 300][0].coefficients[0], best[1] / x[:900, 0].std(ddof=1), atol=0.02)
    assert fitted[settings[2], 300][1] is None or fitted[settings[2], 300][1] > 1e10    # it ran away
    assert fit_linear_paths(train.repartition(5), test.repartition(2), settings, (5, 300)) == fitted
    assert fit_linear_paths(train, test.limit(0), settings, (1,))[settings[0], 1][1] is None


def test_descents_without_rows(spark):
    none = spark.createDataFrame([], ROWS)
    assert fit_logistic_paths(none, [Penalised(1.0)], (2,)) == {(Penalised(1.0), 2): LinearModel(0.0, [])}
    assert fit_linear_paths(none, none, [Sampled(1.0)], (2,)) == {(Sampled(1.0), 2): (LinearModel(0.0, []), None)}


def test_labelled_text_keeps_numbers(spark, tmp_out):
    rows = [([0.1, -1e-300, 1 / 3], 1.0), ([5.0], -0.0), ([], 2.5)]
    df = spark.createDataFrame(rows, ROWS)
    write_labelled(df, f"{tmp_out}/a")
    back, bad = read_labelled(spark, f"{tmp_out}/a")
    assert sorted(map(repr, back.select("features", "label").collect())) == sorted(map(repr, df.collect()))
    assert bad.count() == 0
    spark.createDataFrame([("1,2 x",), ("a,1",), ("1 2",), (" ,1",), ("3,1  2",)], "value string").write.text(f"{tmp_out}/b")
    good, bad = read_labelled(spark, f"{tmp_out}/b")
    assert [tuple(r) for r in good.collect()] == [(3.0, [1.0, 2.0])]
    assert {r.value: r.reason for r in bad.collect()} == {
        "1,2 x": "bad_feature", "a,1": "bad_label", "1 2": "not_two_parts", " ,1": "bad_label"}


def write_tags(spark, folder, users=400):
    """One day's log and tags in which heavy installers have the high scores."""
    log = [("2016-03-29", f"u{u}", f"app{a}") for u in range(users) for a in range(1 + 12 * (u % 3))]
    spark.createDataFrame(log, "upload_date string, uid string, app string").withColumn(
        "ingest_ts", F.lit("2016-03-29 10:00:00").cast("timestamp")).write.parquet(f"{folder}/install_log.parquet")
    spark.createDataFrame([(f"u{u}", "2016-03-29", [0.1, 0.7, 1.5][u % 3]) for u in range(users)],
                          "uid string, dt string, score double").write.parquet(f"{folder}/user_tags.parquet")


def test_full_grid(spark, tmp_out):
    write_tags(spark, tmp_out)
    rows = tags.install_tag_full_grid(spark, tmp_out).collect()
    assert len({r[:4] for r in rows}) == 300 and rows[0][:4] == (0.001, 1, "none", 0.001)
    assert len({(r.tp + r.fn, r.fp + r.tn) for r in rows}) == 1
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].precision == max(r.precision for r in rows) >= 0.9
    assert best[0] == next(r for r in rows if r.precision == best[0].precision)
    free = {}
    for r in rows:
        assert r.precision == (r.tp + r.tn) / (r.tp + r.fp + r.tn + r.fn)
        if r.updater == "none":
            free.setdefault(r[1:4], set()).add(r[4:9])
    assert all(len(v) == 1 for v in free.values())


def test_confusion_matrices(spark, tmp_out):
    write_tags(spark, tmp_out)
    rows = tags.install_tag_confusion_matrix(spark, tmp_out).collect()
    assert len({r[:5] for r in rows}) == len(rows) == 108
    right = sum(r.users for r in rows if r.label == r.predicted)
    assert right >= 0.9 * sum(r.users for r in rows) > 0
    per_label = {}
    for r in rows:
        per_label.setdefault((r[:3], r.label), []).append(r.users)
    totals = {}
    for (_, label), users in per_label.items():
        totals.setdefault(label, set()).add(sum(users))
    assert all(len(t) == 1 for t in totals.values())
    pred = spark.createDataFrame([(0, 1.0, 0), (0, 1.0, 2), (2, 2.0, 2)], "label int, a double, b int")
    found = confusion_matrices(pred, {7: "a", 8: "b"}, 3)
    assert len(found) == 18 and {k: n for k, n in found.items() if n} == {
        (7, 0, 1): 2, (7, 2, 2): 1, (8, 0, 0): 1, (8, 0, 2): 1, (8, 2, 2): 1}


def test_minibatch_regression(spark, tmp_out):
    rows = bikes.bike_minibatch_regression(spark, data_dir("sf0.01"), tmp_out).collect()
    assert [r[:3] for r in rows] == [(i, s, b) for i in (100, 200, 500) for s in (0.1, 0.5, 1.0) for b in (1.0, 0.5)]
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].rmse == min(r.rmse for r in rows if r.rmse is not None)
    validation = read_labelled(spark, f"{tmp_out}/validation")[0]
    model = LinearModel.load(spark, f"{tmp_out}/model")
    error = validation.select(F.sqrt(F.avg(F.pow(model.margin("features") - F.col("label"), F.lit(2.0))))).first()[0]
    assert math.isclose(error, best[0].rmse, rel_tol=1e-4)
    mean = read_labelled(spark, f"{tmp_out}/train")[0].agg(F.avg("label")).first()[0]
    assert error < validation.select(F.sqrt(F.avg(F.pow(F.col("label") - mean, F.lit(2.0))))).first()[0]
    assert bikes.bike_minibatch_regression(spark, data_dir("sf0.01")).collect() == rows


def test_errors_on_later_hours(spark, tmp_out):
    hours = spark.read.parquet(f"{odd_dir()}/bike_hours.parquet")
    rows = bikes.bike_regression_errors_by_model(spark, odd_dir(), f"{tmp_out}/m").collect()
    assert [r.model for r in rows] == ["linear_regression", "decision_tree"]
    later = hours.where("try_to_date(dteday) >= '2012-10-01'").count()
    assert all(r.hours == later and r.rmse < r.baseline_rmse for r in rows)
    # Later counts play no part in the fit: with all of them doubled, settings stay the same.
    changed = hours.withColumn("cnt", F.when(F.col("dteday") >= "2012-10-01", F.col("cnt") * 2).otherwise(F.col("cnt")))
    changed.write.parquet(f"{tmp_out}/x/bike_hours.parquet")
    assert [r.setting for r in bikes.bike_regression_errors_by_model(spark, f"{tmp_out}/x").collect()] == [r.setting for r in rows]
    hours.where("dteday < '2012-10-01'").write.parquet(f"{tmp_out}/y/bike_hours.parquet")
    assert {(r.hours, r.rmse, r.baseline_rmse) for r in bikes.bike_regression_errors_by_model(spark, f"{tmp_out}/y").collect()} == {(0, None, None)}

import pytest

from quarry.operators.stats import missing_aware_stats
from quarry.plans import matching as M
from quarry.plans import tags as G
from tests.compare import assert_same_rows
from tests.conftest import data_dir, odd_dir

CASES = [
    (G, "user_install_features", G.USER_INSTALL_FEATURES_SQL, False),
    (G, "user_features_without_top_apps", G.USER_FEATURES_WITHOUT_TOP_APPS_SQL, False),
    (G, "user_app_multi_hot", G.USER_APP_MULTI_HOT_SQL, False),
    (G, "user_tag_duplicate_keys", G.USER_TAG_DUPLICATE_KEYS_SQL, True),
    (G, "tag_score_buckets", G.TAG_SCORE_BUCKETS_SQL, False),
    (M, "match_pairs_ingest", M.MATCH_PAIRS_INGEST_SQL, False),
    (M, "match_value_counts", M.MATCH_VALUE_COUNTS_SQL, True),
    (M, "match_score_stats", M.MATCH_SCORE_STATS_SQL, False),
    (M, "match_score_stats_by_flag", M.MATCH_SCORE_STATS_BY_FLAG_SQL, False),
    (M, "match_score_threshold_counts", M.MATCH_SCORE_THRESHOLD_COUNTS_SQL, False),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name,sql,ordered", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, where, mod, name, sql, ordered):
    base = odd_dir() if where == "odd" else data_dir(where)
    assert_same_rows(getattr(mod, name)(spark, base), base, sql, ordered=ordered)


def test_missing_aware_stats_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), 2.0), (3.0, 4.0)], "a double, b double")
    rows = {r.score: r for r in missing_aware_stats(df, ["a", "b"]).collect()}
    assert (rows["a"].present, rows["a"].missing, rows["a"].mean) == (2, 1, 2.0)
    assert (rows["b"].present, rows["b"].missing, rows["b"].max) == (2, 1, 4.0)


def test_unreadable_scores_are_quarantined(spark):
    # Made-up comparison rows: one readable, one with a broken score, one with a broken flag.
    cols = ", ".join(f"{c} string" for c in M.MATCH_SCORE_COLUMNS)
    good = ["1", "?", "0.5", "0", "1", "1", "0", "1", "1"]
    raw = spark.createDataFrame(
        [(1, 2, *good, "TRUE"), (1, 3, "x1", *good[1:], "FALSE"), (2, 3, *good, "maybe")],
        f"id_1 long, id_2 long, {cols}, is_match string")
    typed, bad = M.parse_pairs(raw)
    assert [(r.id_1, r.id_2, r.cmp_fname_c2, r.is_match) for r in typed.collect()] == [
        (1, 2, None, True)]
    assert sorted(r.reason for r in bad.collect()) == ["bad_cmp_fname_c1", "bad_is_match"]


def test_logistic_regression_sweep_shape(spark):
    out = G.install_tag_logistic_regression(spark, data_dir("sf0.01")).collect()
    assert len(out) == 1 + len(G.LR_ITERATIONS) + len(G.LR_REGULARISATION)
    assert all(0.0 <= r.auc <= 1.0 and r.test_rows > 0 for r in out)


def test_naive_bayes_sweep_shape(spark):
    out = G.install_tag_naive_bayes(spark, data_dir("sf0.01")).collect()
    assert len(out) == len(G.NB_TYPES) * len(G.NB_LAMBDAS)
    assert all(r.tp + r.fp + r.tn + r.fn > 0 and 0.0 <= r.accuracy <= 1.0 for r in out)


def test_tree_sweep_rows(spark):
    from quarry.plans import tags as T
    rows = T.install_tag_tree_sweep(spark, data_dir("sf0.01")).collect()
    assert len(rows) == 12
    assert {(r.impurity, r.max_depth, r.max_bins) for r in rows} == {
        (i, d, b) for i in ("gini", "entropy") for d in (2, 3) for b in (16, 32, 64)}
    for r in rows:
        assert r.test_rows > 0
        assert 0.0 <= r.accuracy <= 1.0 and 0.0 <= r.weighted_recall <= 1.0
        # Label-weighted recall equals accuracy.
        assert abs(r.accuracy - r.weighted_recall) < 1e-9


def test_confusion_matrix_counts_cells(spark):
    from quarry.plans import tags as T
    # Made-up predictions for three classes.
    pred = spark.createDataFrame([(0.0, 0.0), (0.0, 1.0), (2.0, 2.0), (2.0, 2.0), (1.0, 0.0)],
                                 "label double, prediction double")
    got = {(r.label, r.prediction): r["count"] for r in T.confusion_matrix(pred).collect()}
    assert got == {(0, 0): 1, (0, 1): 1, (2, 2): 2, (1, 0): 1}

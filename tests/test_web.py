import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from quarry.operators.woe import WoeEncoder, WoeError, WoeModel
from quarry.plans import web as Q
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_dir, odd_dir

CASES = [
    ("web_pages_features", Q.WEB_PAGES_FEATURES_SQL),
    ("web_category_index", Q.WEB_CATEGORY_INDEX_SQL),
    ("web_token_counts", Q.WEB_TOKEN_COUNTS_SQL),
    ("web_tfidf_terms", Q.WEB_TFIDF_TERMS_SQL),
    ("web_woe_table", Q.WOE_TABLE_SQL),
    ("woe_information_value", Q.WOE_INFORMATION_VALUE_SQL),
    ("woe_transform", Q.WOE_TRANSFORM_SQL),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, where, name, sql):
    base = odd_dir() if where == "odd" else data_dir(where)
    assert_same_rows(getattr(Q, name)(spark, base), base, sql)


def _murmur3_x86_32(data: bytes, seed: int) -> int:
    """Textbook MurmurHash3 x86_32, signed result."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed & mask
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i:i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[n:]
    for i in reversed(range(len(tail))):
        k = (k << 8) | tail[i]
    if tail:
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_hashed_term_counts_follow_murmur3(spark):
    base = odd_dir()
    got = {(r.urlid, r.bucket): r["count"] for r in Q.web_hashed_term_counts(spark, base).collect()}
    toks = Q.page_tokens(spark.read.parquet(f"{base}/web_pages.parquet")).collect()
    want: dict = {}
    for r in toks:
        for t in r.tokens:
            b = _murmur3_x86_32(t.encode("utf-8"), 42) % 1000
            want[(r.urlid, b)] = want.get((r.urlid, b), 0) + 1
    assert got == want


def test_one_of_k_vectors(spark):
    base = odd_dir()
    idx = {r.category: r.idx for r in Q.web_category_index(spark, base).collect()}
    feats = {r.urlid: r for r in Q.web_pages_features(spark, base).collect()}
    rows = Q.web_one_of_k_features(spark, base).collect()
    assert len(rows) == len(feats)
    for r in rows:
        f = feats[r.urlid]
        head = [0.0] * len(idx)
        head[idx[f.category]] = 1.0
        assert list(r.vector) == head + list(f.features) and r.label == f.label


def test_body_parsing_and_tokens(spark):
    # Made-up boilerplate with doubled inner quotes, mixed case and runs of spaces.
    raw = '"{""title"": ""t"", ""body"": ""Ab  cd\\tAB \\""x\\"" ""}"'
    df = spark.createDataFrame([(1, raw), (2, '"{""title"": ""no body""}"')],
                               "urlid long, boilerplate string")
    got = {r.urlid: r.tokens for r in Q.page_tokens(df).collect()}
    assert got == {1: ["ab", "cd", "ab", '"x"'], 2: []}


def test_word_vectors_are_finite(spark):
    base = odd_dir()
    rows = Q.web_word_vectors(spark, base).collect()
    n = spark.read.parquet(f"{base}/web_pages.parquet").count()
    assert len(rows) == n
    assert all(len(r.vector) == 3 and all(math.isfinite(x) for x in r.vector) for r in rows)


def test_page_classifiers_with_saved_models(spark, tmp_out):
    rows = Q.web_page_classifiers_job(spark, data_dir("sf0.1"), f"{tmp_out}/m").collect()
    assert len(rows) == 10
    for r in rows:
        assert r.tp + r.fp + r.tn + r.fn > 0 and 0.0 <= r.roc_hard <= 1.0
        if r.eval_set == "test":
            assert r.accuracy >= 0.45
    LogisticRegressionModel.load(f"{tmp_out}/m/logistic_regression-test")
    PipelineModel.load(f"{tmp_out}/m/logistic_regression_scaled_categories-test")


def test_classifier_tuning_rows(spark):
    rows = Q.web_classifier_tuning(spark, data_dir("sf0.01")).collect()
    settings = [r for r in rows if r.param != "choice"]
    assert len(settings) == 4 + 5 + 5 + 14 + 5
    choices = [r for r in rows if r.param == "choice"]
    assert {r.family for r in choices} == {"logistic_regression", "decision_tree_entropy",
                                           "decision_tree_gini", "naive_bayes"}
    for c in choices:
        fam = [r for r in settings if r.family == c.family]
        assert c.auc == max(r.auc for r in fam)
    assert all(0.0 <= r.auc <= 1.0 for r in rows)


def test_text_classifier_cv(spark, tmp_out):
    base = data_dir("sf0.1")
    pred, metrics = Q.web_text_classifier_cv_job(spark, base, f"{tmp_out}/p")
    assert metrics.count() == 6 and metrics.agg(F.max("cv_auc")).first()[0] >= 0.5
    rows = pred.collect()
    assert len(rows) == spark.read.parquet(f"{base}/web_pages.parquet").count()
    assert all(r.prediction == (1 if r.probability > 0.5 else 0) for r in rows)
    PipelineModel.load(f"{tmp_out}/p")


def test_woe_encoder_validation_and_round_trip(spark, tmp_out):
    # Made-up categories, one unseen at fit time and one null.
    df = spark.createDataFrame([(1, "a", 1), (2, "a", 0), (3, "b", 1), (4, None, 0)],
                               "id long, cat string, y int")
    with pytest.raises(WoeError):
        WoeEncoder("cat", "y", None).fit(df)
    with pytest.raises(WoeError):
        WoeEncoder("cat", "y", "cat").fit(df)
    with pytest.raises(WoeError):
        WoeEncoder("cat", "y", "w").fit(df.where("y = 1"))
    model = WoeEncoder("cat", "y", "w").fit(df)
    model.save(f"{tmp_out}/woe")
    again = WoeModel.load(spark, f"{tmp_out}/woe")
    new = spark.createDataFrame([(5, "c"), (6, None), (7, "b")], "id long, cat string")
    a = sorted(model.transform(new).collect())
    b = sorted(again.transform(new).collect())
    assert a == b
    got = {r.id: r.w for r in a}
    assert got[5] is None
    assert math.isclose(got[6], math.log((0.01 / 2) / (1.01 / 2)))
    assert math.isclose(got[7], math.log((1.01 / 2) / (0.01 / 2)))


def test_woe_transform_job_reloads(spark, tmp_out):
    base = odd_dir()
    out = Q.woe_transform_job(spark, base, f"{tmp_out}/w")
    assert_same_rows(out, base, Q.WOE_TRANSFORM_SQL)

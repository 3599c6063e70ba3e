import math

import numpy as np

from quarry.plans import modelling as Q
from quarry.plans.web import parse_features
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from tests.conftest import data_dir, odd_dir


def test_param_override_is_used(spark):
    base = data_dir("sf0.01")
    data = parse_features(spark.read.parquet(f"{base}/web_pages.parquet")).select(
        "urlid", array_to_vector("features").alias("features"),
        F.col("label").cast("double").alias("label"))
    model = Q.fit_with_override(data)
    assert Q.used_parameters(model) == {"maxIter": 30, "regParam": 0.1, "threshold": 0.55,
                                        "probabilityCol": "my_probability"}
    rows = Q.text_classifier_param_override(spark, base).collect()
    assert len(rows) == data.count()
    assert all(r.prediction == (1 if r.my_probability > 0.55 else 0) for r in rows)


def test_face_pca_matches_numpy(spark):
    base = odd_dir()
    emb = spark.read.parquet(f"{base}/embeddings.parquet")
    out, explained = Q.principal_components(emb, "vec_id", "embedding", Q.vector_width(emb, "embedding"))
    rows = {r.vec_id: r.components for r in out.collect()}
    src = {r.vec_id: r.embedding for r in emb.where("embedding is not null").collect()}
    assert set(rows) == set(src)
    x = np.array([src[i] for i in sorted(src)], dtype=float)
    vals = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    assert np.allclose(explained, vals[:10] / vals.sum(), atol=1e-6)
    assert all(len(v) == 10 and all(math.isfinite(c) for c in v) for v in rows.values())
    assert Q.face_image_pca(spark, base).count() == len(src)


def test_vectors_of_another_width_are_told_apart(spark):
    # Made-up vectors: twenty of length 3, and four that can't join them.
    rows = [(i, [float(i % 3), float(i % 5), float(i)]) for i in range(20)]
    rows += [(20, [1.0] * 4), (21, [1.0] * 4), (22, None), (23, [1.0, None, 2.0])]
    df = spark.createDataFrame(rows, "id long, v array<double>")
    assert Q.vector_width(df, "v") == 3
    assert Q.principal_components(df, "id", "v", 3, 2)[0].count() == 20
    bad = Q.vectors_checked(df, "v", 3).where("reason is not null").collect()
    assert {r.id: r.reason for r in bad} == {20: "other_width", 21: "other_width",
                                             22: "null_vector", 23: "null_component"}


def test_cluster_points_separates_far_groups(spark):
    # Made-up points: two tight groups far apart.
    pts = [(i, 0.0 + i * 0.01, 0.0) for i in range(10)] + \
          [(100 + i, 50.0 + i * 0.01, 50.0) for i in range(10)]
    df = spark.createDataFrame(pts, "id long, x double, y double")
    got = {r.id: r.cluster for r in Q.cluster_points(df, k=2).collect()}
    assert len({got[i] for i in range(10)}) == 1 and len({got[100 + i] for i in range(10)}) == 1
    assert got[0] != got[100]


def test_sigmoid_scoring_equals_numpy(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40, 3))
    y = rng.integers(0, 2, size=40).astype(float)
    df = spark.createDataFrame([([float(v) for v in row], float(l)) for row, l in zip(x, y)],
                               "features array<double>, label double")
    w = Q.random_weights(3, seed=5)
    got = Q.sigmoid_scoring_rmse(df, w).first()
    z = (x - x.mean(axis=0)) / x.std(axis=0, ddof=1)
    s = 1.0 / (1.0 + np.exp(-(w[0] + z @ np.array(w[1:]))))
    assert math.isclose(got.rmse, float(np.sqrt(np.mean((s - y) ** 2))), rel_tol=1e-9)

"""Model-fitting jobs on prepared inputs: a logistic regression fitted with a
parameter map that overrides its set parameters, principal components of
image vectors, k-means on 2-D points, sigmoid scoring of a standardised
matrix, and an elastic-net search over labelled sparse rows.

The functions take DataFrames, so the same code serves any table that
carries the named columns; all fitting is ``pyspark.ml`` on the executors.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import PCA, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluate as E
from quarry.operators.descent import margin
from quarry.plans.web import parse_features
from quarry.sources.cleaning import first_failure, split_valid
from quarry.sources.tables import read_table

SEED = 42
OVERRIDE_ITERATIONS, OVERRIDE_REG, OVERRIDE_THRESHOLD = 30, 0.1, 0.55
FACE_COMPONENTS = 10
BLOB_K, BLOB_ITERATIONS = 10, 100
ELASTIC_REG = [0.1, 0.01]
ELASTIC_INTERCEPT = [False, True]
ELASTIC_MIX = [0.0, 0.5, 1.0]


# ---------------------------------------------------------------- parameter override

def fit_with_override(data: DataFrame) -> LogisticRegressionModel:
    """Logistic regression set to 10 iterations and regularisation 0.01, fitted with a
    map that replaces them (30, 0.1), sets threshold 0.55 and renames the probability."""
    lr = LogisticRegression(maxIter=10, regParam=0.01)
    overrides = {lr.maxIter: OVERRIDE_ITERATIONS, lr.regParam: OVERRIDE_REG,
                 lr.threshold: OVERRIDE_THRESHOLD, lr.probabilityCol: "my_probability"}
    return lr.fit(data, overrides)


def used_parameters(model: LogisticRegressionModel) -> dict[str, float]:
    """The parameters the fitted model reports."""
    return {"maxIter": model.getOrDefault("maxIter"), "regParam": model.getOrDefault("regParam"),
            "threshold": model.getThreshold(), "probabilityCol": model.getProbabilityCol()}


def text_classifier_param_override(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: probability of label 1 and the 0/1 prediction at the overriding threshold."""
    data = parse_features(read_table(spark, base_dir, "web_pages")).select(
        "urlid", array_to_vector("features").alias("features"),
        F.col("label").cast("double").alias("label"))
    model = fit_with_override(data)
    return model.transform(data).select(
        "urlid", vector_to_array("my_probability")[1].alias("my_probability"),
        F.col("prediction").cast("int").alias("prediction"))


# ---------------------------------------------------------------- image vectors

def vector_width(vectors: DataFrame, vec_col: str) -> int:
    """The commonest length of the vectors; of equally common ones, the longest."""
    width = F.size(vec_col)
    row = (vectors.where(width > 0).groupBy(width.alias("w")).count()
           .orderBy(F.desc("count"), F.desc("w")).first())
    return row["w"] if row else 0


def vectors_checked(vectors: DataFrame, vec_col: str, width: int) -> DataFrame:
    """Rows with ``reason`` set where the vector can't be used at this width."""
    return vectors.withColumn("reason", first_failure(
        (F.col(vec_col).isNotNull(), "null_vector"),
        (F.size(vec_col) == width, "other_width"),
        (~F.exists(vec_col, lambda x: x.isNull()), "null_component")))


def principal_components(vectors: DataFrame, id_col: str, vec_col: str, width: int,
                         k: int = FACE_COMPONENTS) -> tuple[DataFrame, list[float]]:
    """Each usable vector projected on its first k principal components, and the
    share of variance each component explains.  :func:`vectors_checked` tells which
    vectors are usable and why others are not."""
    rows = (split_valid(vectors_checked(vectors, vec_col, width))[0]
            .select(id_col, array_to_vector(F.col(vec_col).cast("array<double>")).alias("v")))
    model = PCA(k=min(k, width), inputCol="v", outputCol="pcs").fit(rows)
    out = model.transform(rows).select(id_col, vector_to_array("pcs").alias("components"))
    return out, [float(x) for x in model.explainedVariance.toArray()]


def face_image_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every image vector reduced to its first ten principal components."""
    images = read_table(spark, base_dir, "embeddings")
    return principal_components(images, "vec_id", "embedding", vector_width(images, "embedding"))[0]


def face_image_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Image vectors left out of the principal components, with the reason."""
    images = read_table(spark, base_dir, "embeddings")
    width = vector_width(images, "embedding")
    return split_valid(vectors_checked(images, "embedding", width))[1].select("vec_id", "reason")


# ---------------------------------------------------------------- clustering of points

def cluster_points(points: DataFrame, k: int = BLOB_K, seed: int = SEED) -> DataFrame:
    """(id, x, y, cluster, line 'x,y,cluster') for points (id, x, y) clustered by k-means."""
    feats = points.select("id", "x", "y", array_to_vector(F.array("x", "y")).alias("features"))
    model = KMeans(k=k, maxIter=BLOB_ITERATIONS, seed=seed).fit(feats)
    return model.transform(feats).select(
        "id", "x", "y", F.col("prediction").cast("int").alias("cluster"),
        F.format_string("%.4f,%.4f,%d", "x", "y", "prediction").alias("line"))


# ---------------------------------------------------------------- sigmoid scoring

def sigmoid_scoring_rmse(rows: DataFrame, weights: list[float]) -> DataFrame:
    """Standardise ``features``, prepend an intercept of 1.0, score sigmoid(w·x) and
    report the root mean squared error against ``label`` (one row)."""
    vec = rows.select(array_to_vector("features").alias("f"), F.col("label").cast("double"))
    scaled = StandardScaler(inputCol="f", outputCol="s", withMean=True, withStd=True) \
        .fit(vec).transform(vec)
    x = F.concat(F.array(F.lit(1.0)), vector_to_array("s"))
    score = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin(x, weights)))
    return (scaled.select((score - F.col("label")).alias("e"))
            .agg(F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
                 F.count(F.lit(1)).alias("rows")))


def random_weights(dim: int, seed: int = SEED) -> list[float]:
    """dim + 1 seeded standard-normal weights (intercept first)."""
    return [float(w) for w in np.random.default_rng(seed).normal(size=dim + 1)]


# ---------------------------------------------------------------- elastic net on sparse rows

def elastic_net_search(data: DataFrame, seed: int = SEED, test_fraction: float = 0.1):
    """Pick regularisation, intercept and mixing of a linear regression on an 80/20
    train-validation split of the training rows, then predict the held-out rows.

    Rows need ``label`` and a vector ``features``; the held-out rows are chosen by
    a seeded hash of the row's features and label, so they do not depend on layout.
    Returns (held-out predictions, validation rmse per grid point).
    """
    keyed = data.withColumn("_k", F.to_json(F.struct(vector_to_array("features").alias("f"),
                                                     "label")))
    train, test = E.split_by_hash(keyed, ["_k"], seed, test_fraction)
    lr = LinearRegression(maxIter=100)
    grid = (ParamGridBuilder().addGrid(lr.regParam, ELASTIC_REG)
            .addGrid(lr.fitIntercept, ELASTIC_INTERCEPT)
            .addGrid(lr.elasticNetParam, ELASTIC_MIX).build())
    tvs = TrainValidationSplit(estimator=lr, estimatorParamMaps=grid,
                               evaluator=RegressionEvaluator(metricName="rmse"),
                               trainRatio=0.8, seed=seed)
    model = tvs.fit(train.drop("_k"))
    spark = data.sparkSession
    metrics = spark.createDataFrame(
        [(float(pm[lr.regParam]), bool(pm[lr.fitIntercept]), float(pm[lr.elasticNetParam]),
          float(m)) for pm, m in zip(grid, model.validationMetrics)],
        "reg_param double, fit_intercept boolean, elastic_net double, rmse double")
    pred = model.bestModel.transform(test.drop("_k")).select("label", "prediction")
    return pred, metrics

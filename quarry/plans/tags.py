"""User-tag jobs: per-user install features joined to a daily tag label, and the
classifiers trained on them; plus checks and bucketing of the tag table itself.
"""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier, NaiveBayes
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluate as E
from quarry.operators.descent import LinearModel, Penalised, count_hits, fit_logistic_paths
from quarry.operators.features import indices_to_vector, sorted_index
from quarry.operators.topk import drop_members, top_k_by_rows
from quarry.plans.installs import installs
from quarry.sources.tables import read_table

FEATURE_DAY = "2016-03-29"
SPLIT_SEED = 42


def day_labels(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    """uid, label: 1 when the user's largest non-null score of the day is > 0.5."""
    tags = read_table(spark, base_dir, "user_tags")
    return (tags.where((F.col("dt") == day) & F.col("score").isNotNull())
            .groupBy("uid").agg(F.max("score").alias("s"))
            .select("uid", F.when(F.col("s") > 0.5, 1).otherwise(0).cast("int").alias("label")))


def per_user_counts(ev: DataFrame) -> DataFrame:
    """uid, installs (rows), apps (distinct apps), in two partially aggregated steps."""
    per_app = ev.groupBy("uid", "app").agg(F.count(F.lit(1)).alias("r"))
    return per_app.groupBy("uid").agg(F.sum("r").alias("installs"),
                                      F.count(F.lit(1)).alias("apps"))


def user_install_features(spark: SparkSession, base_dir: str, day: str = FEATURE_DAY) -> DataFrame:
    """Per tagged user of the day: install rows, distinct apps and the 0/1 label."""
    counts = per_user_counts(installs(spark, base_dir, [day]))
    return (counts.join(day_labels(spark, base_dir, day), "uid")
            .select("uid", "installs", "apps", "label"))


def user_features_without_top_apps(spark: SparkSession, base_dir: str, day: str = FEATURE_DAY,
                                   k: int = 20) -> DataFrame:
    """As :func:`user_install_features` after removing rows of the day's top k apps."""
    ev = installs(spark, base_dir, [day])
    kept = drop_members(ev, top_k_by_rows(ev, "app", k), "app", k)
    return (per_user_counts(kept).join(day_labels(spark, base_dir, day), "uid")
            .select("uid", "installs", "apps", "label"))


def user_app_multi_hot(spark: SparkSession, base_dir: str, day: str = FEATURE_DAY) -> DataFrame:
    """Per tagged user: label, vocabulary size and ascending indices of the user's apps."""
    ev = installs(spark, base_dir, [day]).select("uid", "app")
    index = sorted_index(ev, "app")
    n_apps = index.select(F.count(F.lit(1)).cast("int")).scalar()
    user_idx = (ev.distinct().join(index, "app")
                .groupBy("uid").agg(F.array_sort(F.collect_list("idx")).alias("app_indices")))
    return (user_idx.join(day_labels(spark, base_dir, day), "uid")
            .select("uid", "label", n_apps.alias("num_apps"), "app_indices"))


def user_tag_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """(uid, dt) pairs on more than one row of the tag table, most repeated first."""
    tags = read_table(spark, base_dir, "user_tags")
    return (tags.groupBy("uid", "dt").agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .orderBy(F.desc("rows"), F.asc("uid"), F.asc_nulls_first("dt")))


def tag_score_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each tag row with a 0/1 label (> 0.5) and a three-way bucket (< 0.5, <= 1, > 1)."""
    s = F.col("score")
    label = F.when(s.isNull(), None).when(s > 0.5, 1).otherwise(0)
    bucket = F.when(s.isNull(), None).when(s < 0.5, 0).when(s <= 1, 1).otherwise(2)
    return read_table(spark, base_dir, "user_tags").select(
        "uid", "dt", "score", label.cast("int").alias("label"), bucket.cast("int").alias("bucket"))


LR_DEFAULT = (20, 0.1, 0.0)
LR_ITERATIONS = (1, 5, 10, 50)
LR_REGULARISATION = (0.001, 0.01, 0.1, 1.0, 10.0)


def _lr_settings():
    it, step, reg = LR_DEFAULT
    yield it, step, reg
    for i in LR_ITERATIONS:
        yield i, step, reg
    for r in LR_REGULARISATION:
        yield it, step, r


def _label_split(spark: SparkSession, base_dir: str, day: str,
                 seed: int) -> tuple[DataFrame, DataFrame]:
    """Cached (features, label) rows of 60 % and 40 % of the tagged users, by a hash of uid."""
    rows = user_install_features(spark, base_dir, day).select(
        "uid", F.array(F.col("installs").cast("double"), F.col("apps").cast("double"))
        .alias("features"), "label")
    train, test = E.split_by_hash(rows, ["uid"], seed, 0.4)
    return train.cache(), test.cache()


def install_tag_logistic_regression(spark: SparkSession, base_dir: str,
                                    day: str = FEATURE_DAY, seed: int = SPLIT_SEED,
                                    model_path: str | None = None) -> DataFrame:
    """Logistic regression of the tag label on (installs, apps), one row per setting.

    The split is a seeded hash of uid (60 % train).  All settings are fitted together by
    gradient descent over all training rows; regularisation is an L2 penalty.  Precision and
    recall are of label 1 at probability threshold 0.5; the area under ROC is computed from
    the scores.  With ``model_path`` the default setting's model is saved there.
    """
    train, test = _label_split(spark, base_dir, day, seed)
    settings = list(_lr_settings())
    paths = {reg: Penalised(step, "l2", reg) for _, step, reg in settings}
    fitted = fit_logistic_paths(train, list(paths.values()),
                                tuple(sorted({it for it, _, _ in settings})))
    models = [fitted[paths[reg], it] for it, _, reg in settings]
    if model_path:
        models[0].save(spark, model_path)
        models[0] = LinearModel.load(spark, model_path)
    out = []
    for setting, model, (tp, fp, tn, fn) in zip(settings, models, count_hits(test, models)):
        auc = E.area_under_roc(test.select("label", model.margin("features").alias("raw")),
                               raw_col="raw")
        out.append((*setting, tp + fp + tn + fn, tp / (tp + fp) if tp + fp else None,
                    tp / (tp + fn) if tp + fn else None, auc))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(out, "iterations int, step double, reg_param double, "
                                      "test_rows bigint, precision double, recall double, "
                                      "auc double")


GRID_REGULARISATION = (0.001, 0.01, 0.1, 1.0, 10.0)
GRID_ITERATIONS = (1, 5, 10, 50)
GRID_PENALTIES = ("none", "l2", "l1")
GRID_STEPS = (0.001, 0.01, 0.1, 1.0, 10.0)


def install_tag_full_grid(spark: SparkSession, base_dir: str, day: str = FEATURE_DAY,
                          seed: int = SPLIT_SEED) -> DataFrame:
    """Logistic regression of the tag label on (installs, apps) for each point of a full grid.

    One row per regularisation, number of iterations, penalty and step, with the confusion
    counts of the test users.  ``precision`` is the share of users predicted right, null without
    test users.  ``best`` marks the highest one, ties to the first in grid order.  The 300 points
    lie on 55 paths of 50 iterations, since without a penalty its strength plays no part; all
    paths advance together.
    """
    grid = [(reg, it, penalty, step) for reg in GRID_REGULARISATION for it in GRID_ITERATIONS
            for penalty in GRID_PENALTIES for step in GRID_STEPS]
    paths = [Penalised(step, penalty, 0.0 if penalty == "none" else reg)
             for reg, _, penalty, step in grid]
    train, test = _label_split(spark, base_dir, day, seed)
    fitted = fit_logistic_paths(train, list(dict.fromkeys(paths)), GRID_ITERATIONS)
    counts = dict(zip(fitted, count_hits(test, list(fitted.values()))))
    train.unpersist()
    test.unpersist()
    rows = []
    for path, point in zip(paths, grid):
        tp, fp, tn, fn = counts[path, point[1]]
        users = tp + fp + tn + fn
        rows.append((*point, tp, fp, tn, fn, (tp + tn) / users if users else None))
    best = max(range(len(rows)), key=lambda i: (rows[i][-1] or 0.0, -i))
    return spark.createDataFrame(
        [(*row, i == best) for i, row in enumerate(rows)],
        "reg_param double, iterations int, updater string, step double, tp bigint, fp bigint, "
        "tn bigint, fn bigint, precision double, best boolean")


NB_TYPES = ("multinomial", "bernoulli")
NB_LAMBDAS = (0.001, 0.01, 0.1, 1.0, 10.0)


def install_tag_naive_bayes(spark: SparkSession, base_dir: str, day: str = FEATURE_DAY,
                            seed: int = SPLIT_SEED) -> DataFrame:
    """Naive Bayes on binary app vectors, per (model type, smoothing): test accuracy and counts."""
    mh = user_app_multi_hot(spark, base_dir, day)
    rows = mh.select("uid", F.col("label").cast("double").alias("label"),
                     indices_to_vector(F.col("num_apps"), F.col("app_indices")).alias("features"))
    train, test = E.split_by_hash(rows, ["uid"], seed, 0.4)
    train, test = train.cache(), test.cache()
    out = []
    for kind in NB_TYPES:
        for lam in NB_LAMBDAS:
            model = NaiveBayes(smoothing=lam, modelType=kind).fit(train)
            m = E.hard_metrics(E.confusion_counts(model.transform(test))).first()
            out.append((kind, lam, m.accuracy, m.tp, m.fp, m.tn, m.fn))
    return spark.createDataFrame(out, "model_type string, lambda double, accuracy double, "
                                      "tp bigint, fp bigint, tn bigint, fn bigint")


_CLEAN_DAY_CTE = """
c as (
  select distinct cast(upload_date as date) as install_day, uid, lower(trim(app)) as app, ingest_ts
  from install_log
  where upload_date = '{day}' and try_strptime(upload_date, '%Y-%m-%d') is not null
    and app is not null and length(trim(app)) > 0),
l as (select uid, case when max(score) > 0.5 then 1 else 0 end as label
      from user_tags where dt = '{day}' and score is not null group by uid)"""

# Reference SQL (DuckDB): per tagged user of 2016-03-29, installs, distinct apps, label.
USER_INSTALL_FEATURES_SQL = f"""with {_CLEAN_DAY_CTE.format(day=FEATURE_DAY)}
select c.uid, count(*) as installs, count(distinct app) as apps, cast(max(l.label) as integer) as label
from c join l on l.uid = c.uid group by c.uid"""

# Reference SQL (DuckDB): the same after removing the day's 20 most installed apps.
USER_FEATURES_WITHOUT_TOP_APPS_SQL = f"""with {_CLEAN_DAY_CTE.format(day=FEATURE_DAY)},
t as (select app from c group by app order by count(*) desc, app limit 20)
select c.uid, count(*) as installs, count(distinct app) as apps, cast(max(l.label) as integer) as label
from c join l on l.uid = c.uid where c.app not in (select app from t) group by c.uid"""

# Reference SQL (DuckDB): ascending indices of each tagged user's apps of the day.
USER_APP_MULTI_HOT_SQL = f"""with {_CLEAN_DAY_CTE.format(day=FEATURE_DAY)},
v as (select app, cast(row_number() over (order by app) - 1 as integer) as idx
      from (select distinct app from c) q),
n as (select cast(count(*) as integer) as num_apps from v),
u as (select uid, list_sort(list(distinct v.idx)) as app_indices from c join v on v.app = c.app
      group by uid)
select u.uid, l.label, n.num_apps, u.app_indices from u join l on l.uid = u.uid cross join n"""

# Reference SQL (DuckDB): repeated (uid, dt) pairs of the tag table.
USER_TAG_DUPLICATE_KEYS_SQL = """
select uid, dt, count(*) as rows from user_tags group by uid, dt having count(*) > 1
order by rows desc, uid, dt nulls first"""

# Reference SQL (DuckDB): label and bucket of every tag row.
TAG_SCORE_BUCKETS_SQL = """
select uid, dt, score,
       cast(case when score is null then null when score > 0.5 then 1 else 0 end as integer) as label,
       cast(case when score is null then null when score < 0.5 then 0 when score <= 1 then 1
                 else 2 end as integer) as bucket
from user_tags"""


TREE_IMPURITIES = ("gini", "entropy")
TREE_DEPTHS = (2, 3)
TREE_BINS = (16, 32, 64)


def day_buckets(spark: SparkSession, base_dir: str, day: str) -> DataFrame:
    """uid, bucket: three-way bucket (< 0.5, <= 1, > 1) of the user's largest score of the day."""
    tags = read_table(spark, base_dir, "user_tags")
    s = F.col("s")
    return (tags.where((F.col("dt") == day) & F.col("score").isNotNull())
            .groupBy("uid").agg(F.max("score").alias("s"))
            .select("uid", F.when(s < 0.5, 0).when(s <= 1, 1).otherwise(2)
                    .cast("double").alias("label")))


def confusion_matrix(pred: DataFrame) -> DataFrame:
    """(label, prediction, count) cells of a prediction table; rows are labels."""
    return (pred.groupBy(F.col("label").cast("int").alias("label"),
                         F.col("prediction").cast("int").alias("prediction"))
            .agg(F.count(F.lit(1)).alias("count")))


def _bucket_split(spark: SparkSession, base_dir: str, day: str,
                  seed: int) -> tuple[DataFrame, DataFrame]:
    """Cached (features, label) vectors of 60 % and 40 % of the users, by a hash of uid."""
    counts = per_user_counts(installs(spark, base_dir, [day]))
    rows = VectorAssembler(inputCols=["installs", "apps"], outputCol="features").transform(
        counts.join(day_buckets(spark, base_dir, day), "uid")
        .select("uid", F.col("installs").cast("double").alias("installs"),
                F.col("apps").cast("double").alias("apps"), "label"))
    train, test = E.split_by_hash(rows, ["uid"], seed, 0.4)
    return train.cache(), test.cache()


def _tree_settings():
    return [(impurity, depth, bins) for impurity in TREE_IMPURITIES for depth in TREE_DEPTHS
            for bins in TREE_BINS]


def install_tag_confusion_matrix(spark: SparkSession, base_dir: str, day: str = FEATURE_DAY,
                                 seed: int = SPLIT_SEED) -> DataFrame:
    """Confusion matrix of each decision tree that predicts a user's three-way tag bucket.

    One row per tree setting, label and prediction (0 to 2), with the number of test users, 0 if
    there are none.  All trees predict in one pass over the test users.  Without training users
    every prediction is 0.
    """
    train, test = _bucket_split(spark, base_dir, day, seed)
    scored, settings = test.select("features", "label"), _tree_settings()
    some = not train.isEmpty()
    for i, (impurity, depth, bins) in enumerate(settings):
        if some:
            model = DecisionTreeClassifier(impurity=impurity, maxDepth=depth, maxBins=bins,
                                           seed=seed, predictionCol=f"p{i}").fit(train)
            scored = model.transform(scored).drop("rawPrediction", "probability")
        else:
            scored = scored.withColumn(f"p{i}", F.lit(0.0))
    counts = E.confusion_matrices(scored, {i: f"p{i}" for i in range(len(settings))}, 3)
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        [(*settings[i], label, predicted, n) for (i, label, predicted), n in counts.items()],
        "impurity string, max_depth int, max_bins int, label int, predicted int, users bigint")


def install_tag_tree_sweep(spark: SparkSession, base_dir: str, day: str = FEATURE_DAY,
                           seed: int = SPLIT_SEED) -> DataFrame:
    """Decision trees predicting the user's three-way tag bucket from (installs, apps).

    One row per (impurity, depth, bins) of the sweep, with test accuracy and the
    label-weighted precision and recall; the split is a seeded hash of uid
    (60 % train).
    """
    train, test = _bucket_split(spark, base_dir, day, seed)
    out = []
    for impurity, depth, bins in _tree_settings():
        model = DecisionTreeClassifier(impurity=impurity, maxDepth=depth, maxBins=bins,
                                       seed=seed).fit(train)
        pred = model.transform(test)
        metric = {m: MulticlassClassificationEvaluator(metricName=m).evaluate(pred)
                  for m in ("accuracy", "weightedPrecision", "weightedRecall")}
        out.append((impurity, depth, bins, test.count(), metric["accuracy"],
                    metric["weightedPrecision"], metric["weightedRecall"]))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(out, "impurity string, max_depth int, max_bins int, "
                                      "test_rows bigint, accuracy double, "
                                      "weighted_precision double, weighted_recall double")

"""Web-page jobs: parsing the quoted page table, category index and one-of-k
features, body tokens with counts, tf-idf and hashed term frequencies, word
vectors, evergreen classifiers with sweeps and a cross-validated text model,
and weight of evidence of the page category.

Every raw value keeps its surrounding double quotes; the body lives in the
``boilerplate`` JSON with its inner quotes doubled.  Parsing is built-in string
and JSON expressions, so it runs in whole-stage codegen at the scan.  Token
statistics are grouped aggregates with partial aggregation, so a token found
in every page is combined in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       NaiveBayes)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import (HashingTF, RegexTokenizer, StandardScaler, StringIndexer,
                                StringIndexerModel, Word2Vec)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import evaluate as E
from quarry.operators.descent import Penalised, fit_logistic_paths
from quarry.operators.features import frequency_index, indicators
from quarry.operators.woe import WoeEncoder, WoeModel, information_value, woe_table
from quarry.session import scratch_path
from quarry.sources.cleaning import NUMBER_PATTERN
from quarry.sources.tables import WEB_NUMERIC_COLUMNS, read_table

SPLIT_SEED = 42
HASH_BUCKETS = 1000
WORD_VECTOR_SIZE = 3

# Sweeps of the classifier tuning job.
SWEEP_ITERATIONS = [1, 5, 10, 50]
SWEEP_STEPS = [0.001, 0.01, 0.1, 1.0, 10.0]
SWEEP_L2 = [0.001, 0.01, 0.1, 1.0, 10.0]
SWEEP_DEPTHS = [1, 2, 3, 4, 5, 10, 20]
SWEEP_SMOOTHING = [0.001, 0.01, 0.1, 1.0, 10.0]
# Grid of the cross-validated text classifier.
TEXT_HASH_SIZES = [10, 100, 1000]
TEXT_REG_PARAMS = [0.1, 0.01]


def unquote(col: str | Column) -> Column:
    """The value without one pair of surrounding double quotes (unchanged otherwise)."""
    c = F.col(col) if isinstance(col, str) else col
    inner = F.substring(c, F.lit(2), F.length(c) - 2)
    return F.when(c.startswith('"') & c.endswith('"') & (F.length(c) >= 2), inner).otherwise(c)


def page_body(boilerplate: str | Column) -> Column:
    """Body text of the boilerplate JSON (quotes removed, doubled quotes undone); '' if absent."""
    text = F.replace(unquote(boilerplate), F.lit('""'), F.lit('"'))
    return F.coalesce(F.get_json_object(text, "$.body"), F.lit(""))


def tokens(text: Column) -> Column:
    """Lower-cased tokens split on runs of white space, empty tokens dropped."""
    return F.filter(F.split(F.lower(text), r"\s+"), lambda t: F.length(t) > 0)


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "web_pages")


def parse_features(pages: DataFrame) -> DataFrame:
    """(urlid, category, features, features_nonneg, label) of each raw page row."""
    def number(name: str) -> Column:
        text = unquote(name)       # a cast alone would also take "1d" and "NaN"
        return F.coalesce(F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")), F.lit(0.0))

    values = [number(c) for c in WEB_NUMERIC_COLUMNS]
    feats = F.array(*values)
    return pages.select(
        "urlid", unquote("alchemy_category").alias("category"), feats.alias("features"),
        F.transform(feats, lambda v: F.greatest(v, F.lit(0.0))).alias("features_nonneg"),
        unquote("label").cast("int").alias("label"))


def web_pages_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label, category and the 22 numeric features of every page ('?' and junk as 0.0)."""
    return parse_features(_pages(spark, base_dir))


def category_index(pages: DataFrame) -> DataFrame:
    """(category, idx, pages): categories numbered in ascending order from 0.

    The ranking window runs over the per-category counts, one row per
    category, after a partially aggregated count.
    """
    counts = (pages.groupBy(unquote("alchemy_category").alias("category"))
              .agg(F.count(F.lit(1)).alias("pages")))
    idx = F.row_number().over(Window.orderBy("category")) - 1
    return counts.select("category", idx.cast("int").alias("idx"), "pages")


def web_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return category_index(_pages(spark, base_dir))


def one_of_k(parsed: DataFrame, categories: list[str]) -> DataFrame:
    """(urlid, vector, label): one indicator per known category, then the features."""
    indicators = [F.when(F.col("category") == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0))
                  for c in categories]
    return parsed.select("urlid", F.concat(F.array(*indicators), F.col("features"))
                         .alias("vector"), "label")


def _categories(pages: DataFrame) -> list[str]:
    """Distinct categories in ascending order (a fitted index: one row per category)."""
    return [r.category for r in category_index(pages).orderBy("idx").collect()]


def web_one_of_k_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: K category indicators (all kept) followed by the 22 numeric features."""
    pages = _pages(spark, base_dir)
    return one_of_k(parse_features(pages), _categories(pages))


# ---------------------------------------------------------------- body text

def page_tokens(pages: DataFrame) -> DataFrame:
    """(urlid, tokens) of every page body."""
    return pages.select("urlid", tokens(page_body("boilerplate")).alias("tokens"))


def term_frequencies(pages: DataFrame) -> DataFrame:
    """(urlid, token, tf): occurrences of each token in each page."""
    return (page_tokens(pages).select("urlid", F.explode("tokens").alias("token"))
            .groupBy("urlid", "token").agg(F.count(F.lit(1)).alias("tf")))


def web_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct token: total occurrences and the number of pages holding it."""
    tf = term_frequencies(_pages(spark, base_dir))
    return tf.groupBy("token").agg(F.sum("tf").alias("occurrences"),
                                   F.count(F.lit(1)).alias("pages"))


def web_tfidf_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """tf, idf = ln((m + 1) / (df + 1)) and tf·idf of every (page, token) present."""
    pages = _pages(spark, base_dir)
    m = pages.select("urlid").distinct().count()
    tf = term_frequencies(pages)
    df = tf.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(F.lit(float(m + 1)) / (F.col("df") + 1))
    return (tf.join(df, "token")
            .select("urlid", "token", "tf", idf.alias("idf"), (F.col("tf") * idf).alias("tfidf")))


def web_hashed_term_counts(spark: SparkSession, base_dir: str,
                           buckets: int = HASH_BUCKETS) -> DataFrame:
    """(urlid, bucket, count): tokens per hash bucket (MurmurHash3 x86_32, seed 42)."""
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=buckets).transform(
        page_tokens(_pages(spark, base_dir)))
    return (hashed.select("urlid", F.posexplode(vector_to_array("tf")).alias("bucket", "c"))
            .where(F.col("c") > 0)
            .select("urlid", F.col("bucket").cast("int").alias("bucket"),
                    F.col("c").cast("long").alias("count")))


def web_word_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean 3-dimensional word vector of each page (learned with every token kept)."""
    toks = page_tokens(_pages(spark, base_dir))
    model = Word2Vec(vectorSize=WORD_VECTOR_SIZE, minCount=0, seed=SPLIT_SEED,
                     inputCol="tokens", outputCol="v").fit(toks)
    return model.transform(toks).select("urlid", vector_to_array("v").alias("vector"))


def _text_rows(pages: DataFrame) -> DataFrame:
    return pages.select("urlid", page_body("boilerplate").alias("text"),
                        unquote("label").cast("double").alias("label"))


def _text_cv(spark: SparkSession, base_dir: str):
    rows = _text_rows(_pages(spark, base_dir)).cache()
    tok = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"\s+", gaps=True,
                         toLowercase=True, minTokenLength=1)
    htf = HashingTF(inputCol="tokens", outputCol="features")
    lr = LogisticRegression(maxIter=50)
    grid = (ParamGridBuilder().addGrid(htf.numFeatures, TEXT_HASH_SIZES)
            .addGrid(lr.regParam, TEXT_REG_PARAMS).build())
    cv = CrossValidator(estimator=Pipeline(stages=[tok, htf, lr]), estimatorParamMaps=grid,
                        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC"),
                        numFolds=2, seed=SPLIT_SEED)
    model = cv.fit(rows)
    metrics = spark.createDataFrame(
        [(int(pm[htf.numFeatures]), float(pm[lr.regParam]), float(m))
         for pm, m in zip(grid, model.avgMetrics)],
        "num_features int, reg_param double, cv_auc double")
    return rows, model.bestModel, metrics


def _text_predictions(rows: DataFrame, model: PipelineModel) -> DataFrame:
    return model.transform(rows).select(
        "urlid", F.col("label").cast("int").alias("label"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"))


def web_text_classifier_cv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per page: probability of label 1 from the cross-validated text pipeline."""
    rows, best, _ = _text_cv(spark, base_dir)
    return _text_predictions(rows, best)


def web_text_classifier_cv_job(spark: SparkSession, base_dir: str, model_path: str):
    """Save the chosen pipeline; return (predictions of the reloaded model, metrics per grid point)."""
    rows, best, metrics = _text_cv(spark, base_dir)
    best.write().overwrite().save(model_path)
    return _text_predictions(rows, PipelineModel.load(model_path)), metrics


def web_category_frequency_vectors(spark: SparkSession, base_dir: str,
                                   model_dir: str | None = None) -> DataFrame:
    """Each page's category, its frequency rank and indicators without the last category.

    ``model_dir`` gets the encoder before the fit (``/unfitted``) and after it (``/fitted``), both
    reloaded before use.  The fitted one encodes other pages alike and stops at a new category.
    """
    model_dir = model_dir or scratch_path(spark, "category-encoder")
    pages = _pages(spark, base_dir).select("urlid", unquote("alchemy_category").alias("category"))
    if pages.isEmpty():
        return spark.createDataFrame([], "urlid bigint, category string, idx int, vector array<double>")
    frequency_index("category", "rank").write().overwrite().save(f"{model_dir}/unfitted")
    fitted = StringIndexer.load(f"{model_dir}/unfitted").fit(pages)
    fitted.write().overwrite().save(f"{model_dir}/fitted")
    fitted = StringIndexerModel.load(f"{model_dir}/fitted")
    return fitted.transform(pages).select(
        "urlid", "category", F.col("rank").cast("int").alias("idx"),
        indicators(F.col("rank"), fitted).alias("vector"))


# ---------------------------------------------------------------- classifiers

def _model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = _pages(spark, base_dir)
    parsed = parse_features(pages)
    cats = _categories(pages)
    return (one_of_k(parsed, cats).join(parsed.select("urlid", "features", "features_nonneg"),
                                        "urlid")
            .select("urlid", F.col("label").cast("double").alias("label"),
                    array_to_vector("features").alias("features"),
                    array_to_vector("features_nonneg").alias("features_nonneg"),
                    array_to_vector("vector").alias("cat_vector")))


def _classifiers() -> list[tuple[str, object]]:
    scaled_lr = Pipeline(stages=[
        StandardScaler(inputCol="cat_vector", outputCol="scaled", withMean=True, withStd=True),
        LogisticRegression(featuresCol="scaled", maxIter=100)])
    return [
        ("logistic_regression", LogisticRegression(featuresCol="features", maxIter=100)),
        ("linear_svm", LinearSVC(featuresCol="features", maxIter=100)),
        ("naive_bayes", NaiveBayes(featuresCol="features_nonneg")),
        ("decision_tree", DecisionTreeClassifier(featuresCol="features", maxDepth=5,
                                                 impurity="entropy", seed=SPLIT_SEED)),
        ("logistic_regression_scaled_categories", scaled_lr),
    ]


def _classify(spark: SparkSession, base_dir: str, model_dir: str | None) -> DataFrame:
    data = _model_inputs(spark, base_dir).cache()
    train, test = E.split_by_hash(data, ["urlid"], SPLIT_SEED, 0.2)
    out = None
    for name, estimator in _classifiers():
        for eval_set, fit_on, score_on in (("train", data, data), ("test", train, test)):
            model = estimator.fit(fit_on)
            if model_dir is not None:
                path = f"{model_dir}/{name}-{eval_set}"
                model.write().overwrite().save(path)
                model = type(model).load(path)
            row = (E.hard_metrics(E.confusion_counts(model.transform(score_on)))
                   .select(F.lit(name).alias("model"), F.lit(eval_set).alias("eval_set"),
                           "accuracy", "roc_hard", "pr_hard", "tp", "fp", "tn", "fn"))
            out = row if out is None else out.unionByName(row)
    return spark.createDataFrame(out.collect(), out.schema)


def web_page_classifiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, hard-prediction areas and confusion counts of five page classifiers."""
    return _classify(spark, base_dir, None)


def web_page_classifiers_job(spark: SparkSession, base_dir: str, model_dir: str) -> DataFrame:
    """As :func:`web_page_classifiers`, scoring models saved to and reloaded from disk."""
    return _classify(spark, base_dir, model_dir)


def web_classifier_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test area under ROC of each swept setting, and a choice row per family.

    The logistic sweeps are gradient descents on the one-of-k vectors, all fitted together
    (step 1.0 and 10 iterations unless swept; L2 only in its own sweep); trees and naive
    Bayes use their ``pyspark.ml`` estimators.
    """
    data = (_model_inputs(spark, base_dir)
            .withColumn("categories", vector_to_array("cat_vector")).cache())
    train, test = E.split_by_hash(data, ["urlid"], SPLIT_SEED, 0.2)
    train, test = train.cache(), test.cache()
    rows: list[tuple[str, str, str, float]] = []
    sweeps = ([("iterations", it, Penalised(1.0), it) for it in SWEEP_ITERATIONS]
              + [("step", step, Penalised(step), 10) for step in SWEEP_STEPS]
              + [("l2", l2, Penalised(1.0, "l2", l2), 10) for l2 in SWEEP_L2])
    models = fit_logistic_paths(train.select(F.col("categories").alias("features"), "label"),
                                list(dict.fromkeys(s for _, _, s, _ in sweeps)),
                                tuple(sorted({it for *_, it in sweeps})))
    for param, value, setting, it in sweeps:
        scored = test.select("label", models[setting, it].margin("categories").alias("raw"))
        rows.append(("logistic_regression", param, str(value),
                     E.area_under_roc(scored, raw_col="raw")))
    for impurity in ("entropy", "gini"):
        for depth in SWEEP_DEPTHS:
            tree = DecisionTreeClassifier(featuresCol="features", maxDepth=depth,
                                          impurity=impurity, seed=SPLIT_SEED).fit(train)
            rows.append((f"decision_tree_{impurity}", "maxDepth", str(depth),
                         E.area_under_roc(tree.transform(test), raw_col="probability")))
    for s in SWEEP_SMOOTHING:
        nb = NaiveBayes(featuresCol="features_nonneg", smoothing=s).fit(train)
        rows.append(("naive_bayes", "smoothing", str(s),
                     E.area_under_roc(nb.transform(test), raw_col="probability")))
    for d in (data, train, test):
        d.unpersist()
    best: dict[str, int] = {}
    for i, (family, _, _, auc) in enumerate(rows):
        if family not in best or auc > rows[best[family]][3]:
            best[family] = i
    out = [(f, p, v, a, i in best.values()) for i, (f, p, v, a) in enumerate(rows)]
    out += [(f, "choice", f"{rows[i][1]}={rows[i][2]}", rows[i][3], True)
            for f, i in best.items()]
    return spark.createDataFrame(out, "family string, param string, value string, "
                                      "auc double, best boolean")


# ---------------------------------------------------------------- weight of evidence

def _labelled_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pages(spark, base_dir).select(
        "urlid", unquote("alchemy_category").alias("category"),
        unquote("label").cast("int").alias("label"))


def web_woe_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """(category, c1, c0, p1, p0, woe) of the page category against the label."""
    return woe_table(_labelled_categories(spark, base_dir), "category", "label")


def woe_information_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Information value of the page category (one row)."""
    return information_value(web_woe_table(spark, base_dir))


def woe_transform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's category replaced by its weight of evidence (fitted on all pages)."""
    rows = _labelled_categories(spark, base_dir)
    model = WoeEncoder("category", "label", "woe").fit(rows)
    return model.transform(rows).select("urlid", "category", "woe")


def woe_transform_job(spark: SparkSession, base_dir: str, model_path: str) -> DataFrame:
    """Fit, save the encoder with its table, reload it and transform every page."""
    rows = _labelled_categories(spark, base_dir)
    WoeEncoder("category", "label", "woe").fit(rows).save(model_path)
    return WoeModel.load(spark, model_path).transform(rows).select("urlid", "category", "woe")


# ---------------------------------------------------------------- reference SQL

_UNQ = "case when {0} like '\"%\"' and length({0}) >= 2 then substr({0}, 2, length({0}) - 2) else {0} end"
_BODY = ("coalesce(json_extract_string(replace(" + _UNQ.format("boilerplate")
         + ", '\"\"', '\"'), '$.body'), '')")
_TOKENS = f"""t as (select urlid, tok as token from web_pages,
      unnest(regexp_split_to_array(lower({_BODY}), '\\s+')) as u(tok) where tok <> '')"""

# Reference SQL (DuckDB): parsed page features.
WEB_PAGES_FEATURES_SQL = "select urlid, " + _UNQ.format("alchemy_category") + \
    " as category, [" + ", ".join(
        f"coalesce(try_cast({_UNQ.format(c)} as double), 0.0)" for c in WEB_NUMERIC_COLUMNS) + \
    "] as features, [" + ", ".join(
        f"greatest(coalesce(try_cast({_UNQ.format(c)} as double), 0.0), 0.0)"
        for c in WEB_NUMERIC_COLUMNS) + "] as features_nonneg, cast(" + \
    _UNQ.format("label") + " as integer) as label from web_pages"

# Reference SQL (DuckDB): category numbering.
WEB_CATEGORY_INDEX_SQL = f"""
with c as (select {_UNQ.format('alchemy_category')} as category, count(*) as pages
           from web_pages group by 1)
select category, cast(row_number() over (order by category) - 1 as integer) as idx, pages
from c"""

# Reference SQL (DuckDB): token frequencies.
WEB_TOKEN_COUNTS_SQL = f"""with {_TOKENS}
select token, count(*) as occurrences, count(distinct urlid) as pages from t group by token"""

# Reference SQL (DuckDB): tf-idf per page and token.
WEB_TFIDF_TERMS_SQL = f"""with {_TOKENS},
tf as (select urlid, token, count(*) as tf from t group by all),
df as (select token, count(*) as df from tf group by token),
m as (select count(distinct urlid) as m from web_pages)
select tf.urlid, tf.token, tf.tf, ln((m.m + 1) / (df.df + 1)) as idf,
       tf.tf * ln((m.m + 1) / (df.df + 1)) as tfidf
from tf join df using (token), m"""

_WOE = f"""c as (select {_UNQ.format('alchemy_category')} as category,
                 cast({_UNQ.format('label')} as integer) as label from web_pages),
tot as (select nullif(count(*) filter (where label = 1), 0) as t1,
               nullif(count(*) filter (where label = 0), 0) as t0 from c),
w as (select category, count(*) filter (where label = 1) as c1,
             count(*) filter (where label = 0) as c0 from c group by category),
wt as (select category, c1, c0, c1 / t1 as p1, c0 / t0 as p0,
              ln(((c1 + 0.01) / t1) / ((c0 + 0.01) / t0)) as woe from w, tot)"""

# Reference SQL (DuckDB): weight of evidence per category.
WOE_TABLE_SQL = f"with {_WOE} select category, c1, c0, p1, p0, woe from wt"

# Reference SQL (DuckDB): information value of the category.
WOE_INFORMATION_VALUE_SQL = f"""with {_WOE}
select case when count(*) filter (where woe is null) > 0 then null
            else sum(woe * (p1 - p0)) end as iv from wt"""

# Reference SQL (DuckDB): each page's category replaced by its weight of evidence.
WOE_TRANSFORM_SQL = f"""with {_WOE}
select p.urlid, {_UNQ.format('p.alchemy_category')} as category, wt.woe
from web_pages p left join wt
  on wt.category is not distinct from {_UNQ.format('p.alchemy_category')}"""

# Reference SQL (DuckDB): rank and indicators of each page's category.
WEB_CATEGORY_FREQUENCY_VECTORS_SQL = f"""
with p as (select urlid, {_UNQ.format('alchemy_category')} as category from web_pages),
c as (select category, cast(row_number() over (order by count(*) desc, category) - 1 as integer) as idx
      from p group by category),
k as (select count(*) as n from c)
select urlid, p.category, idx,
       list_transform(range(0, k.n - 1), lambda x: case when x = idx then 1.0::double else 0.0::double end) as vector
from p join c on c.category = p.category, k"""

"""Hourly bike-hire jobs: ingest with quarantine, column statistics and
scaling, per-station least squares, one-of-k regression features, regression
models with error reports and grid search, k-means and nearest-centre
assignment, and principal components of the weather columns.

Whole-table statistics (means, deviations, ranges, category lists, the 4x4
covariance) are single aggregates whose result has a size fixed by the number
of columns, never by the number of rows; they are fitted first and then
applied to every row as literals, the way a fitted ``pyspark.ml`` model is.
Per-row work stays in built-in expressions inside whole-stage codegen.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluate as E
from quarry.operators.descent import Sampled, fit_linear_paths
from quarry.session import scratch_path
from quarry.sources.cleaning import first_failure, iso_day, split_valid
from quarry.sources.labelled_text import read_labelled, write_labelled
from quarry.sources.sinks import replace_table, write_csv, write_text_lines
from quarry.sources.tables import read_table

WEATHER_COLUMNS = ["temp", "atemp", "hum", "windspeed"]
SUMMARY_COLUMNS = WEATHER_COLUMNS + ["casual", "registered", "cnt"]
CATEGORY_COLUMNS = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday",
                    "weathersit"]
SPLIT_SEED = 42
KMEANS_K, KMEANS_ITERATIONS, KMEANS_SEED = 10, 100, 42
DEFAULT_CENTRES = [(0.2, 0.4), (0.5, 0.6), (0.8, 0.8), (0.3, 0.9)]

# Regression settings: (regParam, elasticNetParam) of the linear model.
LINEAR_SETTINGS = [(0.0, 0.0), (0.0, 1.0), (0.1, 0.0), (0.1, 1.0)]
TREE_DEPTH, TREE_BINS = 5, 32
# Grid of the validation search, in the order ties are broken.
GRID_LINEAR = [(reg, mix) for reg in (0.001, 0.1, 10.0) for mix in (0.0, 0.5, 1.0)]
GRID_TREE = [(depth, bins) for depth in (3, 5, 10) for bins in (16, 32)]


def _hours(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "bike_hours")


# ---------------------------------------------------------------- ingest

def bike_hours_checked(raw: DataFrame) -> DataFrame:
    """Raw rows with ``reason`` set for the first failed consistency check."""
    day = iso_day("dteday")
    return raw.withColumn("reason", first_failure(
        (day.isNotNull(), "bad_day"),
        (F.month(day) == F.col("mnth"), "month_mismatch"),
        (F.dayofweek(day) - 1 == F.col("weekday"), "weekday_mismatch"),
        (F.col("hr").between(0, 23), "bad_hour"),
        (F.col("weathersit").between(1, 4), "bad_weathersit"),
        (F.col("cnt") == F.col("casual") + F.col("registered"), "count_mismatch"),
    ))


def _typed_hours(valid: DataFrame) -> DataFrame:
    return valid.select(
        "instant", "station_id", iso_day("dteday").alias("day"), "hr", "weathersit", "temp",
        "atemp", F.when(F.col("hum") != 0.0, F.col("hum")).alias("hum"), "windspeed", "cnt")


def bike_hours_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid hours, typed, with a humidity of exactly 0.0 (sensor fault) as null."""
    return _typed_hours(split_valid(bike_hours_checked(_hours(spark, base_dir)))[0])


def bike_hours_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw hours that fail a consistency check, with the reason of the first failure."""
    return split_valid(bike_hours_checked(_hours(spark, base_dir)))[1]


def bike_hours_ingest_job(spark: SparkSession, base_dir: str, table_path: str,
                          quarantine_path: str) -> DataFrame:
    """Write the typed table and the quarantined rows with reasons (both replaced on rerun)."""
    checked = bike_hours_checked(_hours(spark, base_dir))
    valid, bad = split_valid(checked)
    replace_table(bad, quarantine_path)
    replace_table(_typed_hours(valid), table_path)
    return spark.read.parquet(table_path)


# ---------------------------------------------------------------- column statistics

def _stats_row(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Mean and sample deviation of each column: one aggregate, one small row."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_samp(c).alias(f"{c}_sd")]
    return df.agg(*aggs).first().asDict()


def bike_column_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """n, mean, min, max and sample variance of each weather and count column."""
    hours = _hours(spark, base_dir)
    per_column = [
        F.struct(F.lit(c).alias("column"), F.count(c).alias("n"),
                 F.avg(c).alias("mean"), F.min(c).cast("double").alias("min"),
                 F.max(c).cast("double").alias("max"), F.var_samp(c).alias("variance"))
        for c in SUMMARY_COLUMNS]
    return (hours.agg(F.array(*per_column).alias("s"))
            .select(F.inline("s")))


def bike_zscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """(x - mean) / sample sd per weather column; 0.0 when the sd is 0, null kept."""
    hours = _hours(spark, base_dir)
    st = _stats_row(hours, WEATHER_COLUMNS)

    def z(c: str) -> Column:
        mean, sd = st[f"{c}_mean"], st[f"{c}_sd"]
        if sd == 0.0:
            return F.when(F.col(c).isNotNull(), F.lit(0.0))
        return ((F.col(c) - F.lit(mean)) / F.lit(sd)).cast("double")

    return hours.select("instant", *[z(c).alias(f"{c}_z") for c in WEATHER_COLUMNS])


def bike_center_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """x - mean per weather column (means over non-null values), null kept."""
    hours = _hours(spark, base_dir)
    st = _stats_row(hours, WEATHER_COLUMNS)
    return hours.select(
        "instant",
        *[(F.col(c) - F.lit(st[f"{c}_mean"]).cast("double")).alias(f"{c}_c")
          for c in WEATHER_COLUMNS])


def bike_minmax(spark: SparkSession, base_dir: str) -> DataFrame:
    """cnt rescaled to [0, 1] by the table's range; cnt itself when the range is 0."""
    hours = _hours(spark, base_dir)
    lo, hi = hours.agg(F.min("cnt"), F.max("cnt")).first()
    cnt = F.col("cnt").cast("double")
    scaled = cnt if lo == hi else (cnt - F.lit(float(lo))) / F.lit(float(hi - lo))
    return hours.select("instant", scaled.alias("scaled"))


def bike_temp_fit_per_station(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per station: least-squares slope and intercept of cnt on temp.

    One grouped aggregate with partial aggregation before the shuffle, so a
    station holding a large share of the hours is combined map-side.
    """
    fit = (_hours(spark, base_dir).groupBy("station_id")
           .agg(F.count(F.lit(1)).alias("n"),
                F.covar_pop("temp", "cnt").alias("cov"), F.var_pop("temp").alias("var"),
                F.avg("temp").alias("mt"), F.avg("cnt").alias("mc")))
    slope = F.when(F.col("var") > 0, F.col("cov") / F.col("var"))
    return fit.select("station_id", "n", slope.alias("slope"),
                      (F.col("mc") - slope * F.col("mt")).alias("intercept"))


# ---------------------------------------------------------------- regression features

def category_values(hours: DataFrame) -> dict[str, list[int]]:
    """Distinct values of each category column, ascending (one aggregate)."""
    row = hours.agg(*[F.array_sort(F.collect_set(c)).alias(c)
                      for c in CATEGORY_COLUMNS]).first()
    return {c: list(row[c]) for c in CATEGORY_COLUMNS}


def one_hot_features(hours: DataFrame, categories: dict[str, list[int]]) -> DataFrame:
    """(instant, features, label): k indicators per category column, then the weather."""
    parts: list[Column] = []
    for c in CATEGORY_COLUMNS:
        parts += [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
                  for v in categories[c]]
    parts += [F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in WEATHER_COLUMNS]
    return hours.select("instant", F.array(*parts).alias("features"),
                        F.col("cnt").cast("double").alias("label"))


def bike_one_hot_features(spark: SparkSession, base_dir: str) -> DataFrame:
    hours = _hours(spark, base_dir)
    return one_hot_features(hours, category_values(hours))


def _vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    return (bike_one_hot_features(spark, base_dir)
            .select("instant", array_to_vector("features").alias("features"), "label"))


def _linear(reg: float, mix: float) -> LinearRegression:
    return LinearRegression(regParam=reg, elasticNetParam=mix, fitIntercept=True, maxIter=100)


def _tree(depth: int, bins: int) -> DecisionTreeRegressor:
    return DecisionTreeRegressor(impurity="variance", maxDepth=depth, maxBins=bins,
                                 seed=SPLIT_SEED)


def _regression_models() -> list[tuple[str, str, object]]:
    models = [("linear_regression", f"regParam={reg},elasticNetParam={mix}", _linear(reg, mix))
              for reg, mix in LINEAR_SETTINGS]
    models.append(("decision_tree", f"maxDepth={TREE_DEPTH},maxBins={TREE_BINS}",
                   _tree(TREE_DEPTH, TREE_BINS)))
    return models


def _fit_and_score(spark: SparkSession, base_dir: str, model_dir: str | None):
    data = _vectors(spark, base_dir)
    train, test = E.split_by_hash(data, ["instant"], SPLIT_SEED, 0.2)
    train, test = train.cache(), test.cache()
    rows = []
    for family, setting, estimator in _regression_models():
        model = estimator.fit(train)
        if model_dir is not None:
            path = f"{model_dir}/{family}-{len(rows)}"
            model.write().overwrite().save(path)
            model = type(model).load(path)
        err = E.regression_errors(model.transform(test)).first()
        rows.append((family, setting, err.mse, err.rmse, err.mae, err.rmsle))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(
        rows, "model string, setting string, mse double, rmse double, mae double, "
              "rmsle double")


def bike_demand_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out mse, rmse, mae and rmsle of each linear and tree setting (80/20 hash split)."""
    return _fit_and_score(spark, base_dir, None)


def bike_demand_regression_job(spark: SparkSession, base_dir: str,
                               model_dir: str) -> DataFrame:
    """As :func:`bike_demand_regression`, scoring models saved to and reloaded from disk."""
    return _fit_and_score(spark, base_dir, model_dir)


def _search(data: DataFrame):
    """Validation rmse of every grid point, and the best estimator of each model with its place."""
    train, valid = E.split_by_hash(data, ["instant"], SPLIT_SEED, 0.25)
    train, valid = train.cache(), valid.cache()
    grid = ([("linear_regression", f"regParam={r},elasticNetParam={m}", _linear(r, m))
             for r, m in GRID_LINEAR]
            + [("decision_tree", f"maxDepth={d},maxBins={b}", _tree(d, b))
               for d, b in GRID_TREE])
    rows, best = [], {}
    for family, setting, estimator in grid:
        rmse = E.regression_errors(estimator.fit(train).transform(valid)).first().rmse
        rows.append([family, setting, rmse, False])
        if family not in best or rmse < rows[best[family]][2]:
            best[family] = len(rows) - 1
    for i in best.values():
        rows[i][3] = True
    train.unpersist()
    valid.unpersist()
    return rows, {family: (grid[i][2], grid[i][1]) for family, i in best.items()}


def _grid_search(spark: SparkSession, base_dir: str, model_dir: str | None) -> DataFrame:
    data = _vectors(spark, base_dir)
    rows, best = _search(data)
    if model_dir is not None:
        for family, (estimator, _) in best.items():
            estimator.fit(data).write().overwrite().save(f"{model_dir}/{family}")
    return spark.createDataFrame([tuple(r) for r in rows],
                                 "model string, setting string, rmse double, best boolean")


def bike_regression_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation rmse of every grid point (75/25 hash split), best per model flagged."""
    return _grid_search(spark, base_dir, None)


def bike_regression_grid_job(spark: SparkSession, base_dir: str, model_dir: str) -> DataFrame:
    """Grid search, then the best setting of each model refitted on all rows and saved."""
    return _grid_search(spark, base_dir, model_dir)


LATER_FROM = "2012-10-01"


def bike_regression_errors_by_model(spark: SparkSession, base_dir: str, model_dir: str | None = None,
                                    later_from: str = LATER_FROM) -> DataFrame:
    """Errors of the grid's winners on later hours, which played no part in choosing them.

    Settings are searched for and the winners fitted on the hours before ``later_from``; the
    models are saved, reloaded and scored on all others.  ``baseline_rmse`` is the error of
    predicting the earlier hours' mean.  Rows without a real day are left out.  Errors are null
    without later hours; without at least one earlier hour on each side of the grid's split there
    is nothing to fit, and no row.
    """
    model_dir = model_dir or scratch_path(spark, "bike-models")
    hours = _hours(spark, base_dir).withColumn("day", iso_day("dteday"))
    before, after = (hours.where(c) for c in (F.col("day") < later_from, F.col("day") >= later_from))
    categories = category_values(before)
    earlier, later = (one_hot_features(h, categories).select(
        "instant", array_to_vector("features").alias("features"), "label").cache()
        for h in (before, after))
    if any(side.isEmpty() for side in E.split_by_hash(earlier, ["instant"], SPLIT_SEED, 0.25)):
        return spark.createDataFrame([], LATER_ERRORS)
    mean = earlier.agg(F.sum("label") / F.count("label")).first()[0]
    baseline = E.regression_errors(later.withColumn("prediction", F.lit(mean))).first().rmse
    rows, count = [], later.count()
    for family, (estimator, setting) in _search(earlier)[1].items():
        path = f"{model_dir}/{family}"
        model = estimator.fit(earlier)
        model.write().overwrite().save(path)
        err = E.regression_errors(type(model).load(path).transform(later)).first()
        rows.append((family, setting, count, err.mse, err.rmse, err.mae, err.rmsle, baseline))
    earlier.unpersist()
    later.unpersist()
    return spark.createDataFrame(rows, LATER_ERRORS)


LATER_ERRORS = ("model string, setting string, hours bigint, mse double, rmse double, mae double, "
                "rmsle double, baseline_rmse double")

BATCH_ITERATIONS = (100, 200, 500)
BATCH_STEPS = (0.1, 0.5, 1.0)
BATCH_SHARES = (1.0, 0.5)


def bike_minibatch_regression(spark: SparkSession, base_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """Linear regression of hourly hires by gradient descent on random shares of the rows.

    The one-of-k rows are written to ``work_dir`` as labelled text lines and read back (75 % to
    train, the rest to validate, by a hash of the hour).  One row per number of iterations, step
    and share, with the validation rmse; ``best`` marks the lowest, ties to the first.  The best
    model is saved in ``work_dir``/model.
    """
    work_dir = work_dir or scratch_path(spark, "bike-minibatch")
    sides = []
    for name, side in zip(("train", "validation"), E.split_by_hash(
            bike_one_hot_features(spark, base_dir), ["instant"], SPLIT_SEED, 0.25)):
        write_labelled(side, f"{work_dir}/{name}")
        sides.append(read_labelled(spark, f"{work_dir}/{name}")[0].cache())
    grid = [(it, step, share) for it in BATCH_ITERATIONS for step in BATCH_STEPS
            for share in BATCH_SHARES]
    fitted = fit_linear_paths(*sides, [Sampled(t, b) for t in BATCH_STEPS for b in BATCH_SHARES],
                              BATCH_ITERATIONS, SPLIT_SEED)
    found = [fitted[Sampled(step, share), it] for it, step, share in grid]
    best = min(range(len(grid)), key=lambda i: (math.inf if found[i][1] is None else found[i][1], i))
    found[best][0].save(spark, f"{work_dir}/model")
    for side in sides:
        side.unpersist()
    return spark.createDataFrame(
        [(*point, rmse, i == best) for i, (point, (_, rmse)) in enumerate(zip(grid, found))],
        "iterations int, step double, batch_fraction double, rmse double, best boolean")


def pca_regression_by_k(spark: SparkSession, base_dir: str,
                        ks: tuple[int, ...] = (2, 3, 4, 5, 6, 7)) -> DataFrame:
    """Test rmse of linear regression on the first k principal components, per k.

    Components are fitted on the training side of the 80/20 hash split only.
    """
    data = _vectors(spark, base_dir)
    train, test = E.split_by_hash(data, ["instant"], SPLIT_SEED, 0.2)
    train, test = train.cache(), test.cache()
    rows = []
    for k in ks:
        pipe = Pipeline(stages=[PCA(k=k, inputCol="features", outputCol="pcs"),
                                LinearRegression(featuresCol="pcs", maxIter=100)])
        rmse = E.regression_errors(pipe.fit(train).transform(test)).first().rmse
        rows.append((k, rmse))
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, "k int, rmse double")


# ---------------------------------------------------------------- clustering

def _weather_points(spark: SparkSession, base_dir: str) -> DataFrame:
    hours = _hours(spark, base_dir).where(F.col("temp").isNotNull() & F.col("hum").isNotNull())
    return VectorAssembler(inputCols=["temp", "hum"], outputCol="features").transform(
        hours.select("instant", "temp", "hum"))


def _cluster_lines(points: DataFrame, model: KMeansModel) -> DataFrame:
    return (model.transform(points)
            .select("instant", F.col("prediction").cast("int").alias("cluster"),
                    F.format_string("%.4f,%.4f,%d", "temp", "hum", "prediction")
                    .alias("line")))


def fit_weather_kmeans(points: DataFrame, k: int = KMEANS_K) -> KMeansModel:
    return KMeans(k=k, maxIter=KMEANS_ITERATIONS, seed=KMEANS_SEED).fit(points)


def bike_weather_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """(instant, cluster, 'temp,hum,cluster') of every hour with both values."""
    points = _weather_points(spark, base_dir).cache()
    return _cluster_lines(points, fit_weather_kmeans(points))


def bike_weather_clusters_job(spark: SparkSession, base_dir: str, text_path: str,
                              model_path: str) -> DataFrame:
    """Write the point lines as text (folder replaced) and save the fitted centres."""
    points = _weather_points(spark, base_dir).cache()
    model = fit_weather_kmeans(points)
    model.write().overwrite().save(model_path)
    out = _cluster_lines(points, model)
    write_text_lines(out, "line", text_path)
    return out


def nearest_centre(temp: Column, hum: Column,
                   centres: list[tuple[float, float]]) -> tuple[Column, Column]:
    """(index, squared distance) of the nearest centre, ties to the lower index."""
    dists = F.array(*[(temp - F.lit(float(t))) ** 2 + (hum - F.lit(float(h))) ** 2
                      for t, h in centres])
    best = F.array_min(dists)
    return (F.array_position(dists, best) - 1).cast("int"), best


def bike_nearest_center(spark: SparkSession, base_dir: str,
                        centres: list[tuple[float, float]] | None = None) -> DataFrame:
    """Each hour with temp and hum, assigned to the nearest given (temp, hum) centre."""
    centres = centres or DEFAULT_CENTRES
    hours = _hours(spark, base_dir).where(F.col("temp").isNotNull() & F.col("hum").isNotNull())
    idx, dist = nearest_centre(F.col("temp"), F.col("hum"), centres)
    return hours.select("instant", idx.alias("cluster"), dist.alias("distance"))


# ---------------------------------------------------------------- principal components

def _weather_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    complete = _hours(spark, base_dir)
    for c in WEATHER_COLUMNS:
        complete = complete.where(F.col(c).isNotNull())
    return VectorAssembler(inputCols=WEATHER_COLUMNS, outputCol="weather").transform(
        complete.select("instant", *WEATHER_COLUMNS))


def _component_table(spark: SparkSession, model) -> DataFrame:
    matrix = model.pc.toArray()
    explained = model.explainedVariance.toArray()
    rows = [(j, feature, float(matrix[i, j]), float(explained[j]))
            for j in range(matrix.shape[1]) for i, feature in enumerate(WEATHER_COLUMNS)]
    return spark.createDataFrame(
        rows, "component int, feature string, weight double, explained double")


def bike_weather_pca(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Long-form weights of the first k components (from 0) and their explained share."""
    model = PCA(k=k, inputCol="weather", outputCol="projected").fit(
        _weather_rows(spark, base_dir))
    return _component_table(spark, model)


def bike_weather_pca_job(spark: SparkSession, base_dir: str, csv_path: str,
                         projected_path: str, k: int = 2) -> DataFrame:
    """Write the component table as CSV and every complete hour projected onto it."""
    rows = _weather_rows(spark, base_dir)
    model = PCA(k=k, inputCol="weather", outputCol="projected").fit(rows)
    components = _component_table(spark, model)
    write_csv(components, csv_path)
    replace_table(model.transform(rows).select(
        "instant", vector_to_array("projected").alias("projected")), projected_path)
    return components


# ---------------------------------------------------------------- reference SQL

# Reference SQL (DuckDB): valid, typed hours.
BIKE_HOURS_INGEST_SQL = """
select instant, station_id, cast(dteday as date) as day, hr, weathersit, temp, atemp,
       case when hum = 0.0 then null else hum end as hum, windspeed, cnt
from bike_hours
where regexp_full_match(dteday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  and try_cast(dteday as date) is not null
  and month(try_cast(dteday as date)) = mnth
  and dayofweek(try_cast(dteday as date)) = weekday
  and hr between 0 and 23 and weathersit between 1 and 4
  and cnt = casual + registered"""

# Reference SQL (DuckDB): quarantined hours with their reason.
BIKE_HOURS_QUARANTINE_SQL = """
with c as (
  select *, case when regexp_full_match(dteday, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 then try_cast(dteday as date) end as d from bike_hours),
r as (
  select * exclude (d),
         case when d is null then 'bad_day'
              when month(d) <> mnth or mnth is null then 'month_mismatch'
              when dayofweek(d) <> weekday or weekday is null then 'weekday_mismatch'
              when not coalesce(hr between 0 and 23, false) then 'bad_hour'
              when not coalesce(weathersit between 1 and 4, false) then 'bad_weathersit'
              when not coalesce(cnt = casual + registered, false) then 'count_mismatch'
         end as reason
  from c)
select * from r where reason is not null"""

# Reference SQL (DuckDB): per-column summary.
BIKE_COLUMN_SUMMARY_SQL = " union all ".join(
    f"select '{c}' as \"column\", count({c}) as n, avg({c}) as mean, "
    f"cast(min({c}) as double) as min, cast(max({c}) as double) as max, "
    f"var_samp({c}) as variance from bike_hours" for c in SUMMARY_COLUMNS)

_STATS = ", ".join(f"avg({c}) as {c}_m, stddev_samp({c}) as {c}_s" for c in WEATHER_COLUMNS)

# Reference SQL (DuckDB): z-scores of the weather columns.
BIKE_ZSCORE_SQL = f"""with s as (select {_STATS} from bike_hours)
select instant, """ + ", ".join(
    f"case when {c} is null then null when s.{c}_s = 0 then 0.0 "
    f"else ({c} - s.{c}_m) / s.{c}_s end as {c}_z" for c in WEATHER_COLUMNS) + \
    " from bike_hours, s"

# Reference SQL (DuckDB): centred weather columns.
BIKE_CENTER_COLUMNS_SQL = f"""with s as (select {_STATS} from bike_hours)
select instant, """ + ", ".join(f"{c} - s.{c}_m as {c}_c" for c in WEATHER_COLUMNS) + \
    " from bike_hours, s"

# Reference SQL (DuckDB): hire counts scaled to [0, 1].
BIKE_MINMAX_SQL = """with s as (select min(cnt) as lo, max(cnt) as hi from bike_hours)
select instant, case when s.hi = s.lo then cast(cnt as double)
                     else (cnt - s.lo) / cast(s.hi - s.lo as double) end as scaled
from bike_hours, s"""

# Reference SQL (DuckDB): least-squares line per station.
BIKE_TEMP_FIT_PER_STATION_SQL = """
with f as (select station_id, count(*) as n, covar_pop(temp, cnt) as c, var_pop(temp) as v,
                  avg(temp) as mt, avg(cnt) as mc from bike_hours group by station_id)
select station_id, n, case when v > 0 then c / v end as slope,
       mc - (case when v > 0 then c / v end) * mt as intercept from f"""

# Reference SQL (DuckDB): one-of-k features.
BIKE_ONE_HOT_FEATURES_SQL = "with " + ", ".join(
    f"v_{c} as (select list(distinct {c} order by {c}) as vals from bike_hours)"
    for c in CATEGORY_COLUMNS) + """
select instant, """ + " || ".join(
    f"list_transform(v_{c}.vals, lambda x: case when x = {c} then 1.0 else 0.0 end)::double[]"
    for c in CATEGORY_COLUMNS) + " || [" + ", ".join(
    f"coalesce({c}, 0.0)" for c in WEATHER_COLUMNS) + \
    "]::double[] as features, cast(cnt as double) as label from bike_hours, " + ", ".join(
    f"v_{c}" for c in CATEGORY_COLUMNS)

# Reference SQL (DuckDB): nearest of the default centres.
BIKE_NEAREST_CENTER_SQL = """
with d as (select instant, [""" + ", ".join(
    f"(temp - {t}) ^ 2 + (hum - {h}) ^ 2" for t, h in DEFAULT_CENTRES) + """] as ds
           from bike_hours where temp is not null and hum is not null)
select instant, cast(list_position(ds, list_min(ds)) - 1 as integer) as cluster,
       list_min(ds) as distance from d"""

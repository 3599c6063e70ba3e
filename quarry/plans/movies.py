"""Film-rating jobs: latest ratings, catalogue lookups, wide rating table,
item-based similarity and recommendations, popularity and factorisation
baselines with ranking quality, and a reproducible train/test split.

Preferences are each viewer's latest rating of a film (re-ratings merged,
ties of the time to the higher rating).  The merge is one aggregate keyed by
(viewer, film) with a partial aggregate before the shuffle, so a film rated
by a large share of viewers does not concentrate in one task.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import evaluate as E
from quarry.operators import itemcf
from quarry.operators.linalg import cosine_top_k
from quarry.operators.ranks import dense_numbers
from quarry.operators.topk import pinned, top_k, with_member_index
from quarry.session import checkpoint_dir
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table

SPLIT_SEED = 42
TEST_FRACTION = 0.2
ALS_RANK, ALS_ITERATIONS, ALS_REG, ALS_SEED = 50, 10, 0.1, 42
MOST_ID = 2**31 - 1          # ALS takes 32-bit ids only


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One row per (user_id, movie_id): latest rating (ties to the higher one), times rated."""
    best = F.max(F.struct("rated_at", "rating"))
    return (ratings.groupBy("user_id", "movie_id")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("times_rated"))
            .select("user_id", "movie_id", F.col("b.rating").alias("rating"),
                    F.col("b.rated_at").alias("rated_at"), "times_rated"))


def ratings_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each viewer's latest rating of each film, with the number of rows merged."""
    return latest_ratings(read_table(spark, base_dir, "ratings"))


def ratings_latest_job(spark: SparkSession, base_dir: str, table_path: str) -> DataFrame:
    """Write the merged ratings (the table is replaced on every run)."""
    replace_table(ratings_latest(spark, base_dir), table_path)
    return spark.read.parquet(table_path)


def viewer_ratings_with_titles(spark: SparkSession, base_dir: str,
                               viewer: int = 789) -> DataFrame:
    """Every rating row of one viewer whose film is in the catalogue, with its title."""
    read_table(spark, base_dir, "ratings").createOrReplaceTempView("ratings_v")
    read_table(spark, base_dir, "movies").createOrReplaceTempView("movies_v")
    return spark.sql(
        "select r.user_id, r.movie_id, m.title, r.rating "
        "from ratings_v r join movies_v m on m.movie_id = r.movie_id "
        "where r.user_id = :viewer", args={"viewer": viewer})


def movie_title_lookup(spark: SparkSession, base_dir: str, movie_id: int = 567) -> DataFrame:
    """Title of one film (no row when the id is absent)."""
    return (read_table(spark, base_dir, "movies")
            .where(F.col("movie_id") == F.lit(movie_id)).select("title"))


def viewer_sample_self_join(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Viewers whose id is among the n smallest ids, joined back to the viewer table.

    The ordered sample is a top-n (each task keeps n rows), so the broadcast
    side of the semi join has at most n rows.
    """
    viewers = read_table(spark, base_dir, "viewers")
    sample = viewers.select("user_id").orderBy("user_id").limit(n)
    return viewers.join(F.broadcast(sample), "user_id", "left_semi")


def movie_genre_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of each film's flagged genres, in genre id order (empty when none)."""
    movies = read_table(spark, base_dir, "movies")
    genres = read_table(spark, base_dir, "genres")
    flags = movies.select("movie_id", F.posexplode(F.split("genre_flags", r"\|"))
                          .alias("genre_id", "flag")).where(F.col("flag") == "1")
    named = (flags.join(genres, "genre_id")
             .groupBy("movie_id")
             .agg(F.array_sort(F.collect_list(F.struct("genre_id", "genre_name"))).alias("g")))
    return (movies.select("movie_id", "title").join(named, "movie_id", "left")
            .select("movie_id", "title",
                    F.coalesce(F.transform("g", lambda e: e["genre_name"]),
                               F.array().cast("array<string>")).alias("genre_names")))


def viewer_sql_functions(spark: SparkSession, base_dir: str, k: int = 2) -> DataFrame:
    """Every viewer with a SQL-defined function of the id and a k-means cluster of the id.

    ``doubled_id`` is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``),
    which Catalyst inlines as an expression, so it runs in whole-stage codegen
    with no Python per row.  The cluster comes from a k-means model (k
    clusters, 20 iterations) fitted on the ids and applied with ``transform``:
    a fitted model is used on a column through the model, not through a row UDF.
    """
    read_table(spark, base_dir, "viewers").createOrReplaceTempView("viewers_v")
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION doubled_id(id BIGINT) RETURNS BIGINT "
              "RETURN id * 2")
    rows = spark.sql("select user_id, doubled_id(user_id) as doubled_id from viewers_v")
    feats = VectorAssembler(inputCols=["user_id"], outputCol="f").transform(rows)
    model = KMeans(k=k, maxIter=20, seed=ALS_SEED, featuresCol="f").fit(feats)
    return model.transform(feats).select("user_id", "doubled_id",
                                         F.col("prediction").cast("int").alias("cluster"))


def rated_movies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rating row with film title and viewer attributes (unknown film or viewer dropped)."""
    ratings = read_table(spark, base_dir, "ratings")
    movies = read_table(spark, base_dir, "movies").select("movie_id", "title")
    viewers = read_table(spark, base_dir, "viewers").select("user_id", "age", "gender",
                                                           "occupation")
    return (ratings.join(movies, "movie_id").join(viewers, "user_id")
            .select("user_id", "movie_id", "rating", "rated_at", "title", "age", "gender",
                    "occupation"))


def rated_movies_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return rated_movies(spark, base_dir)


def rated_movies_job(spark: SparkSession, base_dir: str, table_path: str) -> DataFrame:
    """Write the wide rating table, replacing the previous version as a whole."""
    replace_table(rated_movies(spark, base_dir), table_path)
    return spark.read.parquet(table_path)


def _selected_prefs(spark: SparkSession, base_dir: str, k: int):
    """Latest preferences of the k films with most raters, with the films' 0-based index."""
    prefs = latest_ratings(read_table(spark, base_dir, "ratings"))
    raters = prefs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    top = pinned(top_k(raters, "movie_id", "raters", k))
    return prefs, with_member_index(prefs, top, "movie_id", k), top


def _film_pairs(sims: DataFrame, top: DataFrame) -> DataFrame:
    ids = F.broadcast(top.select((F.col("rank") - 1).cast("int").alias("idx"), "movie_id"))
    return (sims.join(ids.withColumnRenamed("idx", "i").withColumnRenamed("movie_id", "movie_i"),
                      "i")
            .join(ids.withColumnRenamed("idx", "j").withColumnRenamed("movie_id", "movie_j"),
                  "j"))


def _similarity(spark: SparkSession, base_dir: str, k: int, kind: str) -> DataFrame:
    _, sel, top = _selected_prefs(spark, base_dir, k)
    sims = itemcf.item_similarity(sel, "user_id", "idx", k, kind, "rating")
    return (_film_pairs(sims, top).where(F.col("movie_i") < F.col("movie_j"))
            .select("movie_i", "movie_j", F.col("n").alias("co_raters"), "similarity"))


def movie_cosine_similarity(spark: SparkSession, base_dir: str, k: int = 200) -> DataFrame:
    """Cosine similarity of film pairs i < j among the k most rated films."""
    return _similarity(spark, base_dir, k, "cosine")


def movie_euclidean_similarity(spark: SparkSession, base_dir: str, k: int = 200) -> DataFrame:
    """Euclidean similarity n / (1 + distance over co-raters) of film pairs i < j."""
    return _similarity(spark, base_dir, k, "euclidean")


def _cf_scores(spark: SparkSession, base_dir: str, k: int, n: int | None = None) -> DataFrame:
    _, sel, top = _selected_prefs(spark, base_dir, k)
    sims = itemcf.item_similarity(sel, "user_id", "idx", k, "cosine", "rating")
    scores = itemcf.recommend(sel, sims, "user_id", "idx", n, "rating", n_items=k)
    ids = F.broadcast(top.select((F.col("rank") - 1).cast("int").alias("j"), "movie_id"))
    return scores.join(ids, "j").select("user_id", "movie_id", "score")


def movie_cf_recommend_topn(spark: SparkSession, base_dir: str, k: int = 200,
                            n: int = 10) -> DataFrame:
    """The n best unrated films per viewer by item-based cosine scores."""
    ranked = itemcf.keep_top_n(_cf_scores(spark, base_dir, k, n), "user_id", "movie_id", n)
    return ranked.select("user_id", "movie_id", F.col("score").cast("double").alias("score"),
                         F.col("rank").cast("int").alias("rank"))


def movie_cf_recommend_all(spark: SparkSession, base_dir: str, k: int = 200) -> DataFrame:
    """Every item-based score of an unrated selected film, ordered by viewer and score."""
    return (_cf_scores(spark, base_dir, k)
            .select("user_id", "movie_id", F.col("score").cast("double").alias("score"))
            .orderBy("user_id", F.desc("score"), "movie_id"))


def _rated_counts(prefs: DataFrame) -> DataFrame:
    return prefs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_actual"))


def popularity_map_at_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """AP@k of the k most rated films for every viewer, then their mean (user_id null)."""
    prefs = latest_ratings(read_table(spark, base_dir, "ratings")).select("user_id", "movie_id")
    raters = prefs.groupBy("movie_id").agg(F.count(F.lit(1)).alias("raters"))
    top = top_k(raters, "movie_id", "raters", k).select("movie_id", "rank")
    hits = prefs.join(F.broadcast(top), "movie_id").select("user_id", "rank")
    return E.average_precision_at_k(hits, _rated_counts(prefs), "user_id", k)


def ratings_hash_split(spark: SparkSession, base_dir: str,
                       test_fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Every rating row with side 'train' or 'test', fixed per (user_id, movie_id) and seed."""
    return read_table(spark, base_dir, "ratings").select(
        "user_id", "movie_id", "rating", "rated_at",
        E.hash_side(["user_id", "movie_id"], seed, test_fraction).alias("side"))


@dataclass(frozen=True)
class RatingModel:
    """Factors of what ratings add to their mean, and how much of it to believe.

    Factors are kept under 32-bit ids.  Where viewers or films have larger ids, ``numbers``
    holds a table (id, number) for that column, and the factors are kept under the numbers.
    """

    factors: ALSModel
    mean: float
    weight: float = 1.0
    numbers: dict[str, DataFrame] = field(default_factory=dict)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``, and ``known``: false for a new viewer or film, which gets the mean."""
        ids = F.struct("user_id", "movie_id").alias("ids")
        others = [c for c in pairs.columns if c not in ("user_id", "movie_id")]
        asked = with_numbers(pairs.select("*", ids), self.numbers)
        learned = F.nanvl("prediction", F.lit(0.0))
        return self.factors.transform(asked).select(
            "ids.*", *others, (F.lit(self.mean) + F.lit(self.weight) * learned).alias("prediction"),
            (~F.isnan("prediction")).alias("known"))

    def with_ids(self, rows: DataFrame, column: str) -> DataFrame:
        """Rows of the fitted factors with the viewers' or films' own ids in ``column``."""
        if column not in self.numbers:
            return rows.withColumn(column, F.col(column).cast("long"))
        own = self.numbers[column].withColumnRenamed(column, "own_id")
        return (rows.join(own, F.col(column) == F.col("number"))
                .withColumn(column, F.col("own_id")).drop("own_id", "number"))

    def film_factors(self) -> DataFrame:
        """(id, features) of every film."""
        factors = self.factors.itemFactors.withColumnRenamed("id", "movie_id")
        return self.with_ids(factors, "movie_id").withColumnRenamed("movie_id", "id")

    def save(self, path: str) -> None:
        """Save the model, replacing an earlier one."""
        self.factors.write().overwrite().save(path)
        scale = self.factors.userFactors.sparkSession.createDataFrame(
            [(self.mean, self.weight, list(self.numbers))],
            "mean double, weight double, numbered array<string>")
        scale.write.parquet(f"{path}/scale")
        for column, table in self.numbers.items():
            table.write.parquet(f"{path}/numbers_{column}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        scale = spark.read.parquet(f"{path}/scale").first()
        return cls(ALSModel.load(path), scale["mean"], scale["weight"],
                   {c: spark.read.parquet(f"{path}/numbers_{c}") for c in scale["numbered"]})


def with_numbers(pairs: DataFrame, numbers: dict[str, DataFrame]) -> DataFrame:
    """Pairs with 32-bit ids: numbered ones by their table; -1 stands for an unknown id."""
    for column in ("user_id", "movie_id"):
        if column in numbers:
            pairs = (pairs.join(numbers[column], column, "left")
                     .withColumn(column, F.coalesce("number", F.lit(-1))).drop("number"))
        else:
            fits = F.col(column).between(0, MOST_ID)
            pairs = pairs.withColumn(column, F.when(fits, F.col(column)).otherwise(-1).cast("int"))
    return pairs


def _als_input(spark: SparkSession, base_dir: str) -> DataFrame:
    return (latest_ratings(read_table(spark, base_dir, "ratings"))
            .select("user_id", "movie_id", F.col("rating").cast("double").alias("rating")))


def fit_factors(ratings: DataFrame) -> RatingModel:
    """Factorise ratings less their mean (rank 50, 10 iterations, regularisation 0.1).

    ALS cuts its lineage every few iterations by checkpointing into the
    session's shared checkpoint folder.  Ids that it cannot take are numbered first.
    """
    checkpoint_dir(ratings.sparkSession)
    columns = ["user_id", "movie_id"]
    fits = [F.every(F.col(c).between(0, MOST_ID)).alias(c) for c in columns]
    known = ratings.agg(F.avg("rating").alias("mean"), *fits).first()
    mean = known["mean"] or 0.0
    numbers = {c: dense_numbers(ratings, c) for c in columns if known[c] is False}
    als = ALS(rank=ALS_RANK, maxIter=ALS_ITERATIONS, regParam=ALS_REG, seed=ALS_SEED,
              userCol="user_id", itemCol="movie_id", ratingCol="rating",
              coldStartStrategy="nan", checkpointInterval=5)
    centred = ratings.withColumn("rating", F.col("rating") - F.lit(mean))
    return RatingModel(als.fit(with_numbers(centred, numbers)), mean, numbers=numbers)


def fit_ratings(ratings: DataFrame) -> RatingModel:
    """Factorise ratings and weigh the learned part.

    Where ratings hold little structure, factors mostly learn noise.  A tenth of the
    given pairs is set aside for a trial fit; the weight, from 0 to 1, is the one with
    the least squared error there.  The model itself then learns from all pairs.
    """
    pairs = ["user_id", "movie_id"]
    part, check = E.split_by_hash(ratings, pairs, SPLIT_SEED + 1, 0.1)
    trial = fit_factors(part)
    learned, left = F.col("prediction") - F.lit(trial.mean), F.col("rating") - F.lit(trial.mean)
    shared, own = trial.predict(check).agg(F.sum(learned * left), F.sum(learned * learned)).first()
    weight = min(1.0, max(0.0, shared / own)) if own else 0.0
    return replace(fit_factors(ratings), weight=weight)


def als_top_films(spark: SparkSession, base_dir: str, model: RatingModel, n: int = 10) -> DataFrame:
    """(user_id, rank, movie_id, title, predicted) for the n best films of every viewer."""
    recs = model.factors.recommendForAllUsers(n)
    flat = recs.select("user_id", F.posexplode("recommendations").alias("pos", "r")).select(
        "user_id", (F.col("pos") + 1).cast("int").alias("rank"),
        F.col("r.movie_id").alias("movie_id"),
        (F.lit(model.mean) + F.lit(model.weight) * F.col("r.rating")).alias("predicted"))
    titles = read_table(spark, base_dir, "movies").select("movie_id", "title")
    return (model.with_ids(model.with_ids(flat, "movie_id"), "user_id").join(titles, "movie_id", "left")
            .select("user_id", "rank", "movie_id", "title", "predicted"))


def als_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 10 films per viewer from the factorisation, with titles."""
    return als_top_films(spark, base_dir, fit_ratings(_als_input(spark, base_dir)))


def holdout_error(ratings: DataFrame) -> DataFrame:
    """Held-out RMSE of the factorisation and of the training-mean baseline (one row).

    The held-out 20 % of (viewer, film) pairs is chosen by the hash split.  Both errors
    cover all of them; ``scored`` counts the pairs whose viewer and film are known.
    """
    train, test = E.split_by_hash(ratings, ["user_id", "movie_id"], SPLIT_SEED, TEST_FRACTION)
    model = fit_ratings(train)
    error, plain = F.col("prediction") - F.col("rating"), F.lit(model.mean) - F.col("rating")
    return model.predict(test).agg(
        F.sqrt(F.avg(error * error)).alias("rmse"), F.count_if("known").alias("scored"),
        F.sqrt(F.avg(plain * plain)).alias("baseline_rmse"), F.count("*").alias("test_pairs"))


def als_holdout_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well the factorisation predicts held-out ratings, beside the training mean."""
    return holdout_error(_als_input(spark, base_dir))


def als_recommendations_job(spark: SparkSession, base_dir: str, table_path: str,
                            model_path: str) -> DataFrame:
    """Fit, save and reload the model, write the recommendation table (replaced), and
    return the held-out error report."""
    fit_ratings(_als_input(spark, base_dir)).save(model_path)
    reloaded = RatingModel.load(spark, model_path)
    replace_table(als_top_films(spark, base_dir, reloaded), table_path)
    return als_holdout_error(spark, base_dir)


def film_neighbours(item_factors: DataFrame, n: int = 10) -> DataFrame:
    """(movie_id, rank, neighbour_id, cosine): the n most similar films by factor cosine."""
    return cosine_top_k(item_factors, "id", "features", n).select(
        F.col("id").alias("movie_id"), "rank", "neighbour_id", "cosine")


def als_movie_neighbours(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """For each film, the n films with the most similar learned factors."""
    return film_neighbours(fit_factors(_als_input(spark, base_dir)).film_factors(), n)


def als_map_at_k(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """AP@k of each viewer's factorisation top-k against the viewer's rated films."""
    recs = als_recommendations(spark, base_dir).select("user_id", "movie_id", "rank")
    prefs = latest_ratings(read_table(spark, base_dir, "ratings")).select("user_id", "movie_id")
    hits = recs.join(prefs, ["user_id", "movie_id"]).select("user_id", "rank")
    return E.average_precision_at_k(hits, _rated_counts(prefs), "user_id", k)


_LATEST_CTE = """
p as (
  select user_id, movie_id, rating, rated_at,
         count(*) over (partition by user_id, movie_id) as times_rated
  from ratings
  qualify row_number() over (partition by user_id, movie_id
                             order by rated_at desc, rating desc) = 1)"""

_SELECTED_CTE = _LATEST_CTE + """,
t as (select movie_id from p group by movie_id order by count(*) desc, movie_id limit {k}),
sp as (select user_id, movie_id, rating from p where movie_id in (select movie_id from t)),
nn as (select movie_id, sum(rating * rating) as nn from sp group by movie_id),
pr as (select a.movie_id as movie_i, b.movie_id as movie_j, count(*) as co_raters,
              sum(a.rating * b.rating) as sxy, sum((a.rating - b.rating) ^ 2) as d2
       from sp a join sp b on a.user_id = b.user_id and a.movie_id < b.movie_id
       group by a.movie_id, b.movie_id)"""

# Reference SQL (DuckDB): latest rating per viewer and film.
RATINGS_LATEST_SQL = f"with {_LATEST_CTE} select user_id, movie_id, rating, rated_at, times_rated from p"

# Reference SQL (DuckDB): one viewer's ratings with titles.
VIEWER_RATINGS_WITH_TITLES_SQL = """
select r.user_id, r.movie_id, m.title, r.rating
from ratings r join movies m on m.movie_id = r.movie_id where r.user_id = 789"""

# Reference SQL (DuckDB): title of one film.
MOVIE_TITLE_LOOKUP_SQL = "select title from movies where movie_id = 567"

# Reference SQL (DuckDB): viewers among the 10 smallest ids.
VIEWER_SAMPLE_SELF_JOIN_SQL = """
select user_id, age, gender, occupation, zip_code from viewers
where user_id in (select user_id from viewers order by user_id limit 10)"""

# Reference SQL (DuckDB): genre names of each film from its flags.
MOVIE_GENRE_NAMES_SQL = """
with f as (select movie_id, unnest(string_split(genre_flags, '|')) as flag,
                  generate_subscripts(string_split(genre_flags, '|'), 1) - 1 as pos from movies),
n as (select f.movie_id, list(g.genre_name order by g.genre_id) as names
      from f join genres g on g.genre_id = f.pos where f.flag = '1' group by f.movie_id)
select m.movie_id, m.title, coalesce(n.names, []::varchar[]) as genre_names
from movies m left join n on n.movie_id = m.movie_id"""

# Reference SQL (DuckDB): the wide rating table.
RATED_MOVIES_TABLE_SQL = """
select r.user_id, r.movie_id, r.rating, r.rated_at, m.title, v.age, v.gender, v.occupation
from ratings r join movies m on m.movie_id = r.movie_id join viewers v on v.user_id = r.user_id"""

# Reference SQL (DuckDB): cosine similarity of the 200 most rated films.
MOVIE_COSINE_SIMILARITY_SQL = f"""with {_SELECTED_CTE.format(k=200)}
select pr.movie_i, pr.movie_j, pr.co_raters, pr.sxy / sqrt(a.nn * b.nn) as similarity
from pr join nn a on a.movie_id = pr.movie_i join nn b on b.movie_id = pr.movie_j"""

# Reference SQL (DuckDB): Euclidean similarity of the 200 most rated films.
MOVIE_EUCLIDEAN_SIMILARITY_SQL = f"""with {_SELECTED_CTE.format(k=200)}
select movie_i, movie_j, co_raters, co_raters / (1 + sqrt(d2)) as similarity from pr"""

_CF_SCORES_CTE = _SELECTED_CTE.format(k=200) + """,
sim as (select pr.movie_i as a, pr.movie_j as b, pr.sxy / sqrt(x.nn * y.nn) as s
        from pr join nn x on x.movie_id = pr.movie_i join nn y on y.movie_id = pr.movie_j),
both_ways as (select a, b, s from sim union all select b, a, s from sim),
sc as (select sp.user_id, w.b as movie_id,
              sum(cast(w.s * sp.rating as decimal(38,15))) as score
       from sp join both_ways w on w.a = sp.movie_id group by sp.user_id, w.b),
un as (select * from sc where not exists (
         select 1 from sp o where o.user_id = sc.user_id and o.movie_id = sc.movie_id))"""

# Reference SQL (DuckDB): the 10 best item-based recommendations per viewer.
MOVIE_CF_RECOMMEND_TOPN_SQL = f"""with {_CF_SCORES_CTE},
rk as (select *, row_number() over (partition by user_id order by score desc, movie_id) as rank
       from un)
select user_id, movie_id, cast(score as double) as score, cast(rank as integer) as rank
from rk where rank <= 10"""

# Reference SQL (DuckDB): every item-based recommendation score, ordered.
MOVIE_CF_RECOMMEND_ALL_SQL = f"""with {_CF_SCORES_CTE}
select user_id, movie_id, cast(score as double) as score from un
order by user_id, score desc, movie_id"""

# Reference SQL (DuckDB): AP@10 of the most-popular list per viewer, then the mean.
POPULARITY_MAP_AT_K_SQL = f"""with {_LATEST_CTE},
t as (select movie_id, row_number() over (order by count(*) desc, movie_id) as rk
      from p group by movie_id qualify rk <= 10),
h as (select p.user_id, t.rk, row_number() over (partition by p.user_id order by t.rk) as c
      from p join t on t.movie_id = p.movie_id),
s as (select user_id, sum(c / rk) as s from h group by user_id),
a as (select user_id, count(*) as n from p group by user_id),
ap as (select a.user_id, case when s.s is null then 0.0 else s.s / least(a.n, 10) end as apk
       from a left join s on s.user_id = a.user_id)
select user_id, apk from ap union all select null, avg(apk) from ap"""

import math

import numpy as np
import pytest
from pyspark.ml.recommendation import ALSModel
from pyspark.sql import functions as F

from quarry.operators.linalg import cosine_top_k
from quarry.plans import movies as Q
from tests.compare import assert_same_rows
from tests.conftest import data_dir, odd_dir

CASES = [
    ("ratings_latest", Q.RATINGS_LATEST_SQL, False),
    ("viewer_ratings_with_titles", Q.VIEWER_RATINGS_WITH_TITLES_SQL, False),
    ("movie_title_lookup", Q.MOVIE_TITLE_LOOKUP_SQL, False),
    ("viewer_sample_self_join", Q.VIEWER_SAMPLE_SELF_JOIN_SQL, False),
    ("movie_genre_names", Q.MOVIE_GENRE_NAMES_SQL, False),
    ("rated_movies_table", Q.RATED_MOVIES_TABLE_SQL, False),
    ("movie_cosine_similarity", Q.MOVIE_COSINE_SIMILARITY_SQL, False),
    ("movie_euclidean_similarity", Q.MOVIE_EUCLIDEAN_SIMILARITY_SQL, False),
    ("movie_cf_recommend_topn", Q.MOVIE_CF_RECOMMEND_TOPN_SQL, False),
    ("movie_cf_recommend_all", Q.MOVIE_CF_RECOMMEND_ALL_SQL, True),
    ("popularity_map_at_k", Q.POPULARITY_MAP_AT_K_SQL, False),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, where, name, sql, ordered):
    base = odd_dir() if where == "odd" else data_dir(where)
    assert_same_rows(getattr(Q, name)(spark, base), base, sql, ordered=ordered)


def test_lookups_find_rows_at_a_larger_scale(spark):
    base = data_dir("sf0.1")
    assert_same_rows(Q.movie_title_lookup(spark, base), base, Q.MOVIE_TITLE_LOOKUP_SQL)
    assert assert_same_rows(Q.viewer_ratings_with_titles(spark, base), base,
                            Q.VIEWER_RATINGS_WITH_TITLES_SQL) > 0


def test_latest_rating_ties_go_to_the_higher_rating(spark):
    # Made-up ratings: a re-rating at the same time and a later re-rating.
    df = spark.createDataFrame(
        [(1, 10, 3, "1998-01-01 00:00:00"), (1, 10, 5, "1998-01-01 00:00:00"),
         (1, 10, 5, "1998-01-01 00:00:00"), (2, 10, 4, "1998-01-01 00:00:00"),
         (2, 10, 1, "1998-02-01 00:00:00")],
        "user_id long, movie_id long, rating int, rated_at string"
    ).withColumn("rated_at", F.to_timestamp("rated_at"))
    got = {(r.user_id, r.rating, r.times_rated) for r in Q.latest_ratings(df).collect()}
    assert got == {(1, 5, 3), (2, 1, 2)}


def test_hash_split_share_and_stability(spark):
    base = data_dir("sf0.1")
    sides = Q.ratings_hash_split(spark, base)
    per_pair = sides.groupBy("user_id", "movie_id").agg(F.countDistinct("side").alias("s"))
    assert per_pair.where("s > 1").count() == 0
    pairs = per_pair.count()
    test_pairs = sides.where("side = 'test'").select("user_id", "movie_id").distinct().count()
    assert pairs >= 10_000 and abs(test_pairs / pairs - 0.2) <= 0.01
    again = Q.ratings_hash_split(spark, base).repartition(7)
    assert again.exceptAll(sides).count() == 0 and sides.count() == again.count()


def test_cosine_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(70, 5))
    vecs[5] = vecs[4] * 2.0  # an exact tie in direction
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)],
                               "id long, vec array<double>")
    got = {(r.id, r.rank): (r.neighbour_id, r.cosine)
           for r in cosine_top_k(df, "id", "vec", 4, block_size=16).collect()}
    unit = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = unit @ unit.T
    for i in range(len(vecs)):
        order = sorted((j for j in range(len(vecs)) if j != i), key=lambda j: (-sims[i, j], j))
        for rank, j in enumerate(order[:4], start=1):
            nb, cos = got[(i, rank)]
            assert math.isclose(cos, sims[i, j], abs_tol=1e-9)
            assert nb == j or math.isclose(sims[i, nb], sims[i, j], abs_tol=1e-12)
    assert len(got) == 70 * 4


def test_als_job_saves_model_writes_table_and_reports_error(spark, tmp_out):
    base = data_dir("sf0.01")
    report = Q.als_recommendations_job(spark, base, f"{tmp_out}/recs", f"{tmp_out}/model").first()
    assert 0.0 < report.rmse < 5.0 and 0.0 < report.baseline_rmse < 5.0
    assert 0 < report.scored <= report.test_pairs
    recs = spark.read.parquet(f"{tmp_out}/recs")
    viewers = spark.read.parquet(f"{base}/ratings.parquet").select("user_id").distinct().count()
    assert recs.select("user_id").distinct().count() == viewers
    assert recs.groupBy("user_id").count().where("count <> 10").count() == 0
    assert ALSModel.load(f"{tmp_out}/model").rank == Q.ALS_RANK
    first_count = recs.count()
    Q.als_recommendations_job(spark, base, f"{tmp_out}/recs", f"{tmp_out}/model")
    assert spark.read.parquet(f"{tmp_out}/recs").count() == first_count


def test_als_neighbours_and_map(spark):
    base = data_dir("sf0.01")
    nb = Q.als_movie_neighbours(spark, base)
    assert nb.where("movie_id = neighbour_id or cosine < -1 or cosine > 1").count() == 0
    assert nb.groupBy("movie_id").count().where("count > 10").count() == 0
    apk = Q.als_map_at_k(spark, base).collect()
    assert all(0.0 <= r.apk <= 1.0 for r in apk)
    assert sum(r.user_id is None for r in apk) == 1


def test_viewer_sql_functions(spark):
    base = odd_dir()
    rows = Q.viewer_sql_functions(spark, base).collect()
    assert len(rows) == spark.read.parquet(f"{base}/viewers.parquet").count()
    assert all(r.doubled_id == 2 * r.user_id for r in rows)
    # k-means on one dimension splits the ids into two intervals.
    spans = {}
    for r in rows:
        lo, hi = spans.get(r.cluster, (r.user_id, r.user_id))
        spans[r.cluster] = (min(lo, r.user_id), max(hi, r.user_id))
    (a_lo, a_hi), (b_lo, b_hi) = sorted(spans.values())
    assert len(spans) == 2 and a_hi < b_lo


def test_als_holdout_error(spark):
    r = Q.als_holdout_error(spark, data_dir("sf0.01")).first()
    assert 0.0 < r.rmse < 5.0 and 0 < r.scored <= r.test_pairs


def test_factorisation_beats_the_mean_where_ratings_have_structure(spark):
    # Made-up ratings: viewers and films lean one of two ways, and half of all pairs are rated.
    rng = np.random.default_rng(8)
    viewer, film = rng.choice([-1, 1], 80), rng.choice([-1, 1], 60)
    rows = [(u, m, float(3 + 1.5 * viewer[u] * film[m] + rng.normal(0, 0.2)))
            for u in range(80) for m in range(60) if rng.random() < 0.5]
    r = Q.holdout_error(spark.createDataFrame(rows, "user_id long, movie_id long, rating double")).first()
    assert r.rmse < 0.5 * r.baseline_rmse and r.scored == r.test_pairs


def test_factorisation_takes_ids_beyond_32_bits(spark, tmp_out):
    # Made-up ratings: viewers and films lean one of two ways; all ids are large.
    rng = np.random.default_rng(8)
    far, lean = 1 << 40, [-1, 1]
    rows = [(far + 1000 * u, far + m, int(3 + 2 * lean[u % 2] * lean[m % 2]), "1998-01-01")
            for u in range(40) for m in range(30) if rng.random() < 0.6]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating int, day string")
    ratings.select("user_id", "movie_id", "rating", F.to_timestamp("day").alias("rated_at")).write.parquet(
        f"{tmp_out}/ratings.parquet")
    spark.createDataFrame([(far + m, f"Film {m}", "0|1") for m in range(30)],
                          "movie_id long, title string, genre_flags string").selectExpr(
        "movie_id", "title", "string(null) as release_date", "string(null) as video_release_date",
        "'' as imdb_url", "genre_flags").write.parquet(f"{tmp_out}/movies.parquet")
    Q.fit_ratings(Q._als_input(spark, tmp_out)).save(f"{tmp_out}/model")
    model = Q.RatingModel.load(spark, f"{tmp_out}/model")
    recs = Q.als_top_films(spark, tmp_out, model).collect()
    assert {r.user_id for r in recs} == {r[0] for r in rows} and len(recs) == 400
    assert all(r.title == f"Film {r.movie_id - far}" for r in recs)
    assert all((r.user_id - far) // 1000 % 2 == r.movie_id % 2 for r in recs)
    apk = Q.als_map_at_k(spark, tmp_out).collect()
    assert {r.user_id for r in apk} == {r[0] for r in rows} | {None}
    assert all(0.0 < r.apk <= 1.0 for r in apk)
    near = Q.film_neighbours(model.film_factors()).where("rank = 1").collect()
    assert len(near) == 30 and all(r.movie_id % 2 == r.neighbour_id % 2 for r in near)
    asked = spark.createDataFrame([(far, far), (5, far)], "user_id long, movie_id long")
    assert {(r.user_id, r.known) for r in model.predict(asked).collect()} == {(far, True), (5, False)}
    error = Q.als_holdout_error(spark, tmp_out).first()
    assert error.rmse < error.baseline_rmse and error.scored == error.test_pairs

"""Install-log jobs: ingest, overview, daily counts, new installs, top apps,
pair rules, frequent app sets, app similarity and daily recommendations.

All jobs read the raw ``install_log`` and clean it the same way (valid
``yyyy-MM-dd`` day, app trimmed and lower-cased, re-sent copies once; see
:mod:`quarry.sources.cleaning`).  Jobs about one or two days filter the raw
``upload_date`` by its string value first: a valid day is written exactly in
that form, so the filter is equivalent and is pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import basket as B
from quarry.operators import itemcf
from quarry.operators.topk import pinned, top_k_by_rows
from quarry.sources import cleaning
from quarry.sources.delimited import parse_delimited, read_lines
from quarry.sources.sinks import overwrite_partitions, replace_table
from quarry.sources.tables import SCHEMAS, read_table

TOP_DAY = "2016-03-26"


def installs(spark: SparkSession, base_dir: str, days: list[str] | None = None) -> DataFrame:
    """Clean installs (install_day, uid, app, ingest_ts), optionally of some days only."""
    raw = read_table(spark, base_dir, "install_log")
    if days is not None:
        raw = raw.where(F.col("upload_date").isin(list(days)))
    return cleaning.clean_installs(raw)


def install_log_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean install table."""
    return installs(spark, base_dir)


def install_log_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw install rows that cannot be used, with the reason of the first failed check."""
    return cleaning.install_log_quarantine(read_table(spark, base_dir, "install_log"))


def install_log_ingest_job(spark: SparkSession, base_dir: str, clean_path: str,
                           quarantine_path: str) -> None:
    """Write the clean table partitioned by install_day and the quarantined rows.

    Days present in this run's input are overwritten (dynamic partition
    overwrite), so a rerun leaves the same table and never doubles a row.
    """
    raw = read_table(spark, base_dir, "install_log")
    overwrite_partitions(cleaning.clean_installs(raw), clean_path, ["install_day"])
    replace_table(cleaning.install_log_quarantine(raw), quarantine_path)


def install_log_text_import(spark: SparkSession, text_path: str,
                            quarantine_path: str) -> DataFrame:
    """Typed rows of an install log delivered as tab-separated text, unchanged and uncleaned.

    Records that do not fit the log's columns, or lack a readable arrival time, go to
    ``quarantine_path`` with their text and a reason; the folder is replaced.
    """
    rows, rejected = parse_delimited(read_lines(spark, text_path), SCHEMAS["install_log"],
                                     required=("ingest_ts",))
    replace_table(rejected, quarantine_path)
    return rows


def install_log_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row: installs, distinct users, distinct apps, distinct days."""
    return installs(spark, base_dir).agg(
        F.count(F.lit(1)).alias("installs"),
        F.countDistinct("uid").alias("users"),
        F.countDistinct("app").alias("apps"),
        F.countDistinct("install_day").alias("days"))


def installs_by_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Installs per day, busiest first."""
    return (installs(spark, base_dir).groupBy("install_day")
            .agg(F.count(F.lit(1)).alias("installs"))
            .orderBy(F.desc("installs"), F.asc("install_day")))


def new_installs(spark: SparkSession, base_dir: str, day1: str = "2016-03-29",
                 day2: str = "2016-03-30") -> DataFrame:
    """Per user, the apps of day2 the user did not install on day1."""
    ev = installs(spark, base_dir, [day1, day2])
    out = B.new_items(ev, "uid", "app", "install_day", F.to_date(F.lit(day1)),
                      F.to_date(F.lit(day2)))
    return out.select("uid", "new_app_count", "new_rows", "new_apps", "first3")


def _day_top(spark: SparkSession, base_dir: str, day: str, k: int):
    ev = installs(spark, base_dir, [day])
    return ev, pinned(top_k_by_rows(ev, "app", k, "installs"))


def top_apps_of_day(spark: SparkSession, base_dir: str, day: str = TOP_DAY,
                    k: int = 1000) -> DataFrame:
    """The k most installed apps of the day with their install counts."""
    _, top = _day_top(spark, base_dir, day, k)
    return top.select(F.col("rank").cast("int").alias("rank"), "app", "installs")


def app_pair_support_confidence(spark: SparkSession, base_dir: str, day: str = TOP_DAY,
                                k: int = 1000, min_support: float = 0.1,
                                min_confidence: float = 0.3) -> DataFrame:
    """Support and two-way confidence of app pairs among the day's top k apps."""
    ev, top = _day_top(spark, base_dir, day, k)
    prefs = B.member_prefs(ev, top, "uid", "app", k)
    return B.pair_support_confidence(prefs, top, "uid", "app", k, min_support, min_confidence)


def _day_baskets(spark: SparkSession, base_dir: str, day: str, k: int) -> DataFrame:
    ev, top = _day_top(spark, base_dir, day, k)
    return B.baskets(B.member_prefs(ev, top, "uid", "app", k), "uid", "app")


def app_frequent_itemsets(spark: SparkSession, base_dir: str, day: str = TOP_DAY,
                          k: int = 100, min_support: float = 0.2) -> DataFrame:
    """Frequent app sets among the users' baskets of top apps."""
    sets, _ = B.frequent_itemsets(_day_baskets(spark, base_dir, day, k), min_support)
    return sets


def app_association_rules(spark: SparkSession, base_dir: str, day: str = TOP_DAY,
                          k: int = 100, min_support: float = 0.2,
                          min_confidence: float = 0.8) -> DataFrame:
    """Single-consequent association rules of the day's frequent app sets."""
    bask = _day_baskets(spark, base_dir, day, k)
    sets, _ = B.frequent_itemsets(bask, min_support)
    return B.association_rules(sets, bask.select(F.count(F.lit(1))).scalar(), min_confidence)


def _day_similarity(spark: SparkSession, base_dir: str, day: str, k: int):
    ev, top = _day_top(spark, base_dir, day, k)
    prefs = B.member_prefs(ev, top, "uid", "app", k)
    sims = itemcf.item_similarity(prefs, "uid", "idx", k, "cooccurrence")
    return prefs, top, sims


def app_cooccurrence_similarity(spark: SparkSession, base_dir: str, day: str = TOP_DAY,
                                k: int = 100) -> DataFrame:
    """Co-occurrence similarity of ordered pairs of the day's top k apps."""
    _, top, sims = _day_similarity(spark, base_dir, day, k)
    named = B.named_pairs(sims, top, "app", k)
    return named.select(F.col("item_i").alias("app_i"), F.col("item_j").alias("app_j"),
                        F.col("n").alias("cooccur_users"), "similarity")


def app_recommendations(spark: SparkSession, base_dir: str, day: str = TOP_DAY,
                        k: int = 100, n: int = 30) -> DataFrame:
    """The n best unseen top apps per user, scored by co-occurrence similarity."""
    prefs, top, sims = _day_similarity(spark, base_dir, day, k)
    scores = itemcf.recommend(prefs, sims, "uid", "idx", n, n_items=k)
    names = F.broadcast(top.select((F.col("rank") - 1).cast("int").alias("j"), "app"))
    ranked = itemcf.keep_top_n(scores.join(names, "j"), "uid", "app", n)
    return ranked.select("uid", "app", F.col("score").cast("double").alias("score"),
                         F.col("rank").cast("int").alias("rank"))


def sample_users(users: DataFrame, user_col: str, n: int, seed: int) -> DataFrame:
    """A seeded sample of n distinct users, without replacement.

    Users are ordered by a seeded hash and the first n taken: the draw depends
    only on the user ids and the seed, not on partitioning, and each task keeps
    at most n candidates before the final merge.
    """
    distinct = users.select(user_col).distinct()
    return (distinct.orderBy(F.xxhash64(F.col(user_col), F.lit(seed)), F.col(user_col))
            .limit(n))


def sample_recommended_users(spark: SparkSession, base_dir: str, n: int = 100,
                             seed: int = 10) -> DataFrame:
    """A seeded sample of users who received recommendations."""
    return sample_users(app_recommendations(spark, base_dir), "uid", n, seed)


def app_recommendations_job(spark: SparkSession, base_dir: str, table_path: str,
                            sample_path: str, day: str = TOP_DAY, k: int = 100,
                            n: int = 30, sample_n: int = 100, seed: int = 10) -> DataFrame:
    """Daily job: write the recommendation table (replaced) and a user sample."""
    replace_table(app_recommendations(spark, base_dir, day, k, n), table_path)
    recs = spark.read.parquet(table_path)
    replace_table(sample_users(recs, "uid", sample_n, seed), sample_path, files_per_partition=1)
    return recs


def approx_users_per_app(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Approximate distinct users per (install_day, app) from HLL sketches.

    Sketches are built with ``hll_sketch_agg``; they merge across partitions
    (and could be stored and merged across days with ``hll_union_agg``).  With
    lgConfigK = 14 the relative standard error is about 0.8 %, and small
    counts are kept as exact coupon lists inside the sketch.

    Re-sent copies repeat a (user, day, app) already counted, so they cannot
    change a distinct count: the rows are validated and normalised but not
    de-duplicated, which saves a shuffle of the whole log.  The sketch
    aggregate is partial, so a hot app is folded into one sketch per task.
    """
    raw = read_table(spark, base_dir, "install_log")
    day, app = cleaning.iso_day("upload_date"), cleaning.normalised_app("app")
    valid = raw.where(day.isNotNull() & (F.length(app) > 0))
    return (valid.groupBy(day.alias("install_day"), app.alias("app"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", lg_k)).alias("approx_users")))


CLEAN_INSTALLS_CTE = """
c as (
  select distinct cast(upload_date as date) as install_day, uid, lower(trim(app)) as app, ingest_ts
  from install_log
  where regexp_full_match(upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    and try_strptime(upload_date, '%Y-%m-%d') is not null
    and app is not null and length(trim(app)) > 0)"""

# Reference SQL (DuckDB): quarantined raw rows with their reason.
INSTALL_LOG_QUARANTINE_SQL = """
select * from (
  select upload_date, uid, app, ingest_ts,
         case when not (regexp_full_match(upload_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        and try_strptime(upload_date, '%Y-%m-%d') is not null)
                   or upload_date is null then 'bad_upload_date'
              when app is null then 'null_app'
              when length(lower(trim(app))) = 0 then 'blank_app' end as reason
  from install_log) where reason is not null"""

# Reference SQL (DuckDB): the clean install table.
INSTALL_LOG_INGEST_SQL = f"with {CLEAN_INSTALLS_CTE} select install_day, uid, app, ingest_ts from c"

# Reference SQL (DuckDB): one-row overview of the clean install log.
INSTALL_LOG_OVERVIEW_SQL = f"""with {CLEAN_INSTALLS_CTE}
select count(*) as installs, count(distinct uid) as users, count(distinct app) as apps,
       count(distinct install_day) as days from c"""

# Reference SQL (DuckDB): installs per day, busiest first.
INSTALLS_BY_DATE_SQL = f"""with {CLEAN_INSTALLS_CTE}
select install_day, count(*) as installs from c group by install_day
order by installs desc, install_day"""

# Reference SQL (DuckDB): apps new on 2016-03-30 compared with 2016-03-29, per user.
NEW_INSTALLS_SQL = f"""with {CLEAN_INSTALLS_CTE},
d1 as (select distinct uid, app from c where install_day = date '2016-03-29'),
n as (select uid, app, count(*) as r from c
      where install_day = date '2016-03-30'
        and not exists (select 1 from d1 where d1.uid = c.uid and d1.app = c.app)
      group by uid, app)
select uid, count(*) as new_app_count, cast(sum(r) as bigint) as new_rows,
       list_sort(list(app)) as new_apps,
       array_to_string(list_sort(list(app))[1:3], ';') as first3
from n group by uid"""

_TOP_CTE = """
d as (select app, count(*) as installs from c where install_day = date '{day}' group by app),
t as (select cast(row_number() over (order by installs desc, app) as integer) as rank, app, installs
      from d qualify row_number() over (order by installs desc, app) <= {k}),
p as (select distinct uid, app from c
      where install_day = date '{day}' and app in (select app from t))"""

# Reference SQL (DuckDB): top 1000 apps of 2016-03-26.
TOP_APPS_OF_DAY_SQL = f"""with {CLEAN_INSTALLS_CTE}, {_TOP_CTE.format(day=TOP_DAY, k=1000)}
select rank, app, installs from t"""

# Reference SQL (DuckDB): pair support and confidences among the top 1000 apps.
APP_PAIR_SUPPORT_CONFIDENCE_SQL = f"""with {CLEAN_INSTALLS_CTE}, {_TOP_CTE.format(day=TOP_DAY, k=1000)},
nn as (select count(distinct uid) as n from p),
ua as (select app, count(*) as u from p group by app),
pr as (select x.app as a, y.app as b, count(*) as f from p x join p y
       on x.uid = y.uid and x.app < y.app group by x.app, y.app),
o as (select pr.a as app_a, pr.b as app_b, pr.f as pair_users,
             cast((pr.f * 10000 + nn.n - 1) // nn.n as double) / 10000 as support,
             pr.f / ua1.u as conf_ab, pr.f / ua2.u as conf_ba
      from pr, nn, ua ua1, ua ua2 where ua1.app = pr.a and ua2.app = pr.b)
select * from o where support > 0.1 and conf_ab > 0.3 and conf_ba > 0.3"""

_SIM_CTE = """
nu as (select app, count(*) as n from p group by app),
pr as (select x.app as i, y.app as j, count(*) as f from p x join p y
       on x.uid = y.uid and x.app <> y.app group by x.app, y.app),
s as (select pr.i as app_i, pr.j as app_j, pr.f as cooccur_users,
             pr.f / sqrt(a.n * b.n) as similarity
      from pr join nu a on a.app = pr.i join nu b on b.app = pr.j)"""

# Reference SQL (DuckDB): co-occurrence similarity among the top 100 apps.
APP_COOCCURRENCE_SIMILARITY_SQL = f"""with {CLEAN_INSTALLS_CTE}, {_TOP_CTE.format(day=TOP_DAY, k=100)},
{_SIM_CTE}
select app_i, app_j, cooccur_users, similarity from s"""

# Reference SQL (DuckDB): 30 best unseen top apps per user.
APP_RECOMMENDATIONS_SQL = f"""with {CLEAN_INSTALLS_CTE}, {_TOP_CTE.format(day=TOP_DAY, k=100)},
{_SIM_CTE},
r as (select p.uid, s.app_j as app, sum(cast(s.similarity as decimal(38,15))) as score
      from p join s on s.app_i = p.app group by p.uid, s.app_j),
k as (select r.*, row_number() over (partition by uid order by score desc, app) as rk
      from r where not exists (select 1 from p o where o.uid = r.uid and o.app = r.app))
select uid, app, cast(score as double) as score, cast(rk as integer) as rank
from k where rk <= 30"""

# Reference SQL (DuckDB): exact distinct users per day and app (the estimate's target).
APPROX_USERS_PER_APP_SQL = f"""with {CLEAN_INSTALLS_CTE}
select install_day, app, count(distinct uid) as approx_users from c group by install_day, app"""

"""Reports and training rows about users over all sources: installs, tags and payments."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import profile as P
from quarry.operators.ranks import share_score
from quarry.plans.installs import CLEAN_INSTALLS_CTE, installs
from quarry.sources.cleaning import iso_day, valid_installs
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table
from quarry.sources.versions import Versions


def install_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many users first seen on a day install again each later day.

    A user comes down to the set of days with an install, which repeated rows don't change.
    """
    users = valid_installs(read_table(spark, base_dir, "install_log")).groupBy("uid").agg(
        F.collect_set("install_day").alias("days"))
    active = (users.select(F.array_min("days").alias("cohort_day"), F.explode("days").alias("day"))
              .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_later"))
              .agg(F.count(F.lit(1)).alias("active_users")))
    first = F.when(F.col("days_later") == 0, F.col("active_users"))
    cohort = F.max(first).over(Window.partitionBy("cohort_day"))
    return active.withColumn("cohort_users", cohort).select(
        "cohort_day", "days_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def payment_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month, pay type and subtype: orders, how many were submitted and applied, and their amount.

    Rows of an order are merged first, so copies and corrections count once.
    """
    group = ["month", "pay_type", "pay_subtype"]
    orders = (read_table(spark, base_dir, "pay_orders").where("inblacklist = 0")
              .groupBy(F.substring("creationdate", 1, 7).alias("month"),
                       F.col("formattedpaytype").alias("pay_type"),
                       F.col("formattedsubpaytype").alias("pay_subtype"), "uid", "orderid")
              .agg(F.max(F.coalesce(F.col("issubmitg") == 1, F.lit(False))).alias("submitted"),
                   F.max(F.coalesce(F.col("applypays") == 1, F.lit(False))).alias("applied"),
                   F.max("amount").alias("amount")))
    return orders.groupBy(*group).agg(
        F.count(F.lit(1)).alias("orders"), F.count_if("submitted").alias("submitted"),
        F.count_if("applied").alias("applied"),
        F.try_divide(F.count_if("applied"), F.count_if("submitted")).alias("apply_rate"),
        F.sum(F.coalesce("amount", F.lit(0.0))).alias("amount"))


def payer_rfm_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score paying users from 1 to 5 by last order, number of orders and amount."""
    kept = P.kept_orders(P.orders_from_pay_orders(read_table(spark, base_dir, "pay_orders")))
    users = Versions(spark, "payers").put(kept.groupBy("uid").agg(
        F.max("create_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
        F.round(F.sum(F.coalesce("amount", F.lit(0.0))), 2).alias("amount")))
    scores = ["recency", "frequency", "monetary"]
    scored = users.select("*", *(share_score(users, c).alias(s) for c, s in zip(
        ["last_order", "orders", "amount"], scores)))
    segments = scored.groupBy(*scores).agg(F.count(F.lit(1)).alias("segment_users"))
    return scored.join(F.broadcast(segments), scores).select(       # at most 125 segments
        *users.columns, *scores, "segment_users")


def user_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user over all sources: installs, latest tag score and payment totals."""
    apps = installs(spark, base_dir).groupBy("uid", "app").agg(
        F.count(F.lit(1)).alias("n"), F.max("install_day").alias("day"))
    installed = apps.groupBy("uid").agg(F.sum("n").alias("installs"), F.count(F.lit(1)).alias("apps"),
                                        F.max("day").alias("last_install_day"))
    scored = F.when(F.col("score").isNotNull(), F.struct("dt", "score"))
    tagged = read_table(spark, base_dir, "user_tags").groupBy("uid").agg(F.max(scored).alias("last"))
    paid = P.build_profiles(P.orders_from_pay_orders(read_table(spark, base_dir, "pay_orders")))
    wide = (installed.join(tagged.select("uid", F.col("last.score").alias("tag_score")), "uid", "full")
            .join(paid.select("uid", "total_order_count", "total_amount"), "uid", "full"))
    zero = {"installs": 0, "apps": 0, "total_order_count": 0, "total_amount": 0.0}
    return wide.fillna(zero).select("uid", "installs", "apps", "last_install_day", "tag_score",
                                    "total_order_count", "total_amount")


def user_overview_job(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Build the overview and replace its table as a whole."""
    replace_table(user_overview(spark, base_dir), path)
    return spark.read.parquet(path)


def _utc_day(ts: str) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def tag_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user tag with only those install features that were known before the tagged day.

    An install is known from the day after both its own day and its arrival, and counts for
    the seven days after its own day.  It meets its user's tagged days as one array and goes on
    to those it counts for, or without its app to the next one: no user's installs are paired
    with all of the user's tags, and one join serves the counts and the last install day.
    """
    day = iso_day("dt")
    tags = (read_table(spark, base_dir, "user_tags").where(F.col("score").isNotNull() & day.isNotNull())
            .groupBy("uid", day.alias("day")).agg(F.max("score").alias("score")))
    tagged = tags.groupBy("uid").agg(F.collect_list("day").alias("days"))
    known = installs(spark, base_dir).select(
        "uid", "app", "install_day",
        F.date_add(F.greatest("install_day", _utc_day("ingest_ts")), 1).alias("known"))
    last_use = F.date_add("install_day", 7)
    in_use = F.filter("days", lambda d: d.between(F.col("known"), last_use))
    next_day = F.array_min(F.filter("days", lambda d: d >= F.col("known")))
    met = (known.join(tagged, "uid")
           .select("uid", "app", "install_day", F.explode(F.array_union(in_use, F.array(next_day))).alias("day"))
           .where("day is not null")
           .withColumn("app", F.when(F.col("day") <= last_use, F.col("app")))
           .groupBy("uid", "day", "app").agg(F.count("app").alias("n"), F.max("install_day").alias("latest"))
           .groupBy("uid", "day").agg(F.sum("n").alias("installs_7d"), F.count("app").alias("apps_7d"),
                                      F.max("latest").alias("latest")))
    so_far = Window.partitionBy("uid").orderBy("day")
    return tags.join(met, ["uid", "day"], "left").select(
        "uid", "day", "score", (F.col("score") > 0.5).cast("int").alias("label"),
        F.coalesce("installs_7d", F.lit(0)).alias("installs_7d"),
        F.coalesce("apps_7d", F.lit(0)).alias("apps_7d"),
        F.max("latest").over(so_far).alias("last_install_day"))


LEARN_FROM, PREDICT_FROM = date(2016, 3, 17), date(2016, 3, 24)
RETURN_FEATURES = ["log_installs", "log_apps", "log_active_days", "log_recent", "idle_days", "known_days"]


def users_before_each(events: DataFrame, *cut_offs: date) -> list[DataFrame]:
    """For each cut-off day, its users: those with an install before it.

    Users have features from that time and ``returned``: whether they install again within
    the seven days from the cut-off.  One pass over the installs serves all cut-offs: it counts
    them by a user's days and by a user's apps.  The result, a row per user, is stored.
    """
    day = F.col("install_day")
    events = events.where(day < F.lit(max(cut_offs) + timedelta(days=7)))
    by_app = F.grouping("install_day") == 1
    counts = events.groupingSets([["uid", "install_day"], ["uid", "app"]], "uid", "install_day", "app").agg(
        F.count(F.lit(1)).alias("n"), F.when(by_app, F.min("install_day")).alias("first_use"))

    def log_of(c: Column) -> Column:
        return F.log1p(F.coalesce(c, F.lit(0)).cast("double"))

    def user_at(cut_off: date) -> Column:
        cut = F.lit(cut_off)
        before = day < cut
        return F.struct(
            log_of(F.sum(F.when(before, F.col("n")))).alias("log_installs"),
            log_of(F.count_if(F.col("first_use") < cut)).alias("log_apps"),
            log_of(F.count_if(before)).alias("log_active_days"),
            log_of(F.sum(F.when(before & (day >= F.date_sub(cut, 7)), F.col("n")))).alias("log_recent"),
            F.datediff(cut, F.max(F.when(before, day))).cast("double").alias("idle_days"),
            F.datediff(cut, F.min(F.when(before, day))).cast("double").alias("known_days"),
            F.max(~before & (day < F.date_add(cut, 7))).alias("returned"))

    users = Versions(events.sparkSession, "users").put(
        counts.groupBy("uid").agg(*(user_at(c).alias(f"at_{i}") for i, c in enumerate(cut_offs))))
    return [users.select("uid", f"at_{i}.*").where("known_days is not null")
            for i in range(len(cut_offs))]


def users_before(events: DataFrame, cut_off: date) -> DataFrame:
    """The users of one cut-off day."""
    return users_before_each(events, cut_off)[0]


def fit_return_model(users: DataFrame) -> PipelineModel | None:
    """Logistic regression of ``returned``; None unless both outcomes occur."""
    if users.select("returned").distinct().count() < 2:
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=RETURN_FEATURES, outputCol="features"),
                            LogisticRegression(labelCol="label", regParam=1e-3)]).fit(
        users.withColumn("label", F.col("returned").cast("double")))


def predict_returns(events: DataFrame, learn_from: date = LEARN_FROM, predict_from: date = PREDICT_FROM
                    ) -> tuple[DataFrame, PipelineModel | None]:
    """(uid, return_probability, returned) at the second day, by a model learned at the first.

    If the first week knows one outcome only, every probability is its share of returns.
    """
    past, users = users_before_each(events, learn_from, predict_from)
    model = fit_return_model(past)
    if model is None:
        share = past.agg(F.avg(F.col("returned").cast("double"))).first()[0]
        scored = users.withColumn("return_probability", F.lit(share).cast("double"))
    else:
        scored = model.transform(users).withColumn(
            "return_probability", F.round(vector_to_array("probability")[1], 9))
    return scored.select("uid", "return_probability", "returned"), model


def user_return_prediction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each app user installs again within the coming week, learned from the weeks before."""
    return predict_returns(installs(spark, base_dir))[0]


def ranking_quality(scored: DataFrame, score: str = "return_probability") -> float:
    """Area under the ROC curve of a score for ``returned``."""
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label").evaluate(
        scored.withColumn("label", F.col("returned").cast("double")))


def user_return_prediction_job(spark: SparkSession, base_dir: str, table_path: str,
                               model_path: str) -> float:
    """Write predictions and the model, if there is one; report the area under ROC."""
    scored, model = predict_returns(installs(spark, base_dir))
    if model is not None:
        model.write().overwrite().save(model_path)
    replace_table(scored, table_path)
    return ranking_quality(spark.read.parquet(table_path))


# Reference SQL (DuckDB): users of each first day who install again on later days.
INSTALL_RETENTION_SQL = f"""with {CLEAN_INSTALLS_CTE},
f as (select uid, min(install_day) as cohort_day from c group by uid),
a as (select cohort_day, cast(install_day - cohort_day as int) as days_later,
             count(distinct uid) as active_users
      from c join f using (uid) group by all),
s as (select cohort_day, count(*) as cohort_users from f group by cohort_day)
select cohort_day, days_later, cohort_users, active_users, active_users / cohort_users as retention
from a join s using (cohort_day)"""

# Reference SQL (DuckDB): orders by month and pay type.
PAYMENT_CONVERSION_SQL = """
with o as (
  select substr(creationdate, 1, 7) as month, formattedpaytype as pay_type,
         formattedsubpaytype as pay_subtype, uid, orderid, bool_or(issubmitg = 1) as s,
         bool_or(applypays = 1) as a, max(amount) as amount
  from pay_orders where inblacklist = 0 group by all)
select month, pay_type, pay_subtype, count(*) as orders, count(*) filter (s) as submitted,
       count(*) filter (a) as applied,
       count(*) filter (a) / nullif(count(*) filter (s), 0) as apply_rate,
       sum(coalesce(amount, 0)) as amount
from o group by month, pay_type, pay_subtype"""

_KEPT_CTE = """
k as (
  select * from pay_orders where inblacklist = 0
  qualify row_number() over (
    partition by uid, orderid
    order by try_strptime(creationdate, '%Y-%m-%d %H:%M:%S.%g') nulls first, creationdate,
             amount desc nulls last) = 1)"""

# Reference SQL (DuckDB): paying users scored by rank.
PAYER_RFM_SEGMENTS_SQL = f"""with {_KEPT_CTE},
u as (select uid, max(creationdate) as last_order, count(*) as orders,
             round(sum(coalesce(amount, 0)), 2) as amount from k group by uid),
s as (select *,
        cast(1 + 5 * (rank() over (order by last_order) - 1) // (select count(*) from u) as int) as recency,
        cast(1 + 5 * (rank() over (order by orders) - 1) // (select count(*) from u) as int) as frequency,
        cast(1 + 5 * (rank() over (order by amount) - 1) // (select count(*) from u) as int) as monetary
      from u)
select *, count(*) over (partition by recency, frequency, monetary) as segment_users from s"""

# Reference SQL (DuckDB): one row per user over all sources.
USER_OVERVIEW_SQL = f"""with {CLEAN_INSTALLS_CTE}, {_KEPT_CTE},
i as (select uid, count(*) as installs, count(distinct app) as apps, max(install_day) as last_install_day
      from c group by uid),
t as (select uid, score as tag_score from user_tags where score is not null
      qualify row_number() over (partition by uid order by dt desc, score desc) = 1),
p as (select uid, count(*) as total_order_count, sum(coalesce(amount, 0)) as total_amount
      from k group by uid),
u as (select uid from c union select uid from user_tags union select uid from k)
select uid, coalesce(installs, 0) as installs, coalesce(apps, 0) as apps, last_install_day, tag_score,
       coalesce(total_order_count, 0) as total_order_count, coalesce(total_amount, 0) as total_amount
from u left join i using (uid) left join t using (uid) left join p using (uid)"""

# Reference SQL (DuckDB): tags with the install features known before their day.
TAG_TRAINING_SET_SQL = f"""with {CLEAN_INSTALLS_CTE},
t as (select uid, cast(try_strptime(dt, '%Y-%m-%d') as date) as day, max(score) as score from user_tags
      where score is not null and regexp_full_match(dt, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        and try_strptime(dt, '%Y-%m-%d') is not null
      group by all)
select t.uid, day, score, cast(score > 0.5 as int) as label,
       count(c.uid) filter (install_day >= day - 7) as installs_7d,
       count(distinct app) filter (install_day >= day - 7) as apps_7d,
       max(install_day) as last_install_day
from t left join c on c.uid = t.uid and install_day < day and ingest_ts < day
group by t.uid, day, score"""

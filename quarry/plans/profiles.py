"""Payment-profile jobs: build, encode as JSON, restore from snapshots, merge orders.

Each query function takes ``(spark, base_dir)`` where ``base_dir`` holds the
input tables, and returns a lazy DataFrame.  The ``*_job`` functions add the
writes a scheduled run does (table replaced, quarantine written).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import profile as P
from quarry.sources.sinks import replace_table
from quarry.sources.tables import read_table


def _new_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.orders_from_pay_orders(read_table(spark, base_dir, "pay_orders"))


def user_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-user profile from non-blacklisted payment orders."""
    return P.build_profiles(_new_orders(spark, base_dir))


def user_profile_job(spark: SparkSession, base_dir: str, table_path: str) -> DataFrame:
    """Build the profiles and replace the profile table as a whole."""
    profiles = user_profile(spark, base_dir)
    replace_table(profiles, table_path)
    return spark.read.parquet(table_path)


def user_profile_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """uid, lite profile JSON and order-map JSON per user."""
    return P.profiles_with_json(_new_orders(spark, base_dir))


def user_profile_json_job(spark: SparkSession, base_dir: str, table_path: str) -> DataFrame:
    replace_table(user_profile_json(spark, base_dir), table_path)
    return spark.read.parquet(table_path)


def _union_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    saved = P.snapshot_orders(read_table(spark, base_dir, "profile_snapshots"))
    return saved.unionByName(_new_orders(spark, base_dir))


def user_profile_incremental(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profiles restored from their snapshots and updated with the new orders."""
    return P.build_profiles(_union_orders(spark, base_dir))


def user_profile_incremental_job(spark: SparkSession, base_dir: str, snapshot_path: str,
                                 quarantine_path: str) -> DataFrame:
    """Quarantine unreadable snapshots and write the updated profiles as the new snapshot.

    The new snapshot has the layout of ``profile_snapshots`` (uid, profile_json,
    orders_json, snapshot_date), so the next run can restore from it.  Writing
    goes to a path of its own, never over the input being read; a rerun on the
    same input writes the same table.
    """
    snapshots = read_table(spark, base_dir, "profile_snapshots")
    replace_table(P.snapshot_quarantine(snapshots), quarantine_path, files_per_partition=1)
    orders = _union_orders(spark, base_dir)
    last_day = orders.select(F.max(F.substring("create_date", 1, 10)).alias("d"))
    new_snapshot = (P.profiles_with_json(orders)
                    .crossJoin(F.broadcast(last_day))
                    .select("uid", "profile_json", "orders_json",
                            F.col("d").alias("snapshot_date")))
    replace_table(new_snapshot, snapshot_path)
    return P.build_profiles(P.snapshot_orders(spark.read.parquet(snapshot_path)))


def snapshot_orders_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed row per saved order of the parseable order maps."""
    snaps = read_table(spark, base_dir, "profile_snapshots")
    return P.orders_table_rows(P.snapshot_orders(snaps, require_profile=False))


def snapshot_orders_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count of snapshot rows whose order map does not parse, by reason."""
    snaps = read_table(spark, base_dir, "profile_snapshots")
    return (P.snapshot_quarantine(snaps, require_profile=False)
            .groupBy("reason").agg(F.count("*").alias("rows")))


def snapshot_consistency_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each saved lite profile agrees with its saved order map."""
    return P.snapshot_consistency(read_table(spark, base_dir, "profile_snapshots"))


def orders_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Saved orders merged with the new raw orders, first version of each order kept."""
    existing = snapshot_orders_flatten(spark, base_dir)
    new = P.orders_table_rows(_new_orders(spark, base_dir))
    return P.upsert_orders(existing, new)


def orders_upsert_job(spark: SparkSession, new_orders: DataFrame, table_path: str,
                      buckets: int = 64) -> DataFrame:
    """Merge ``new_orders`` (stored layout) into the order table at ``table_path`` in place.

    The table is partitioned by ``bucket`` = hash of (uid, order_id) mod
    ``buckets``; only the buckets that receive new rows are read, merged and
    rewritten (dynamic partition overwrite).  The merged rows are checkpointed
    before the write, so the plan no longer reads the files being replaced.
    Merging the same rows again rewrites the same content.  Only a missing path
    counts as a first run; any other read error ends the job before it writes.
    """
    from quarry.session import checkpoint_dir
    checkpoint_dir(spark)
    bucket = F.pmod(F.xxhash64("uid", "order_id"), F.lit(buckets)).cast("int")
    new_b = new_orders.withColumn("bucket", bucket)
    touched = new_b.select("bucket").distinct()
    try:
        existing = spark.read.parquet(table_path)
        existing = existing.join(F.broadcast(touched), "bucket", "left_semi")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise               # a table that can't be read must not be replaced
        existing = spark.createDataFrame([], new_b.schema)
    merged = (P.upsert_orders(existing.drop("bucket"), new_b.drop("bucket"))
              .withColumn("bucket", bucket)
              .checkpoint(eager=True))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(table_path))
    return spark.read.parquet(table_path)


# Reference SQL (DuckDB) for the profile built from non-blacklisted orders.
USER_PROFILE_SQL = """
with r as (select * from pay_orders where inblacklist = 0),
k as (
  select * from (
    select r.*, row_number() over (
        partition by uid, orderid
        order by try_strptime(creationdate, '%Y-%m-%d %H:%M:%S.%g') nulls first, creationdate,
                 amount desc nulls last, paymentwayidg nulls first,
                 issubmitg nulls first, applypays nulls first) as rn
    from r) z
  where rn = 1),
t as (select uid, count(*) as total_order_count, sum(coalesce(amount, 0.0)) as total_amount
      from k group by uid),
w as (select uid, list_sort(list(distinct paymentwayidg)) as used_payment
      from r where paymentwayidg is not null group by uid),
c as (select uid, map_from_entries(list(struct_pack(k := paymentwayidg, v := n))) as payment_counts
      from (select uid, paymentwayidg, count(*) as n from k
            where paymentwayidg is not null group by uid, paymentwayidg) q
      group by uid)
select t.uid, t.total_order_count, t.total_amount,
       coalesce(w.used_payment, []::varchar[]) as used_payment,
       coalesce(c.payment_counts, map([]::varchar[], []::bigint[])) as payment_counts
from t left join w on w.uid = t.uid left join c on c.uid = t.uid
"""

# Reference SQL (DuckDB): one row per saved order of the parseable order maps.
SNAPSHOT_ORDERS_FLATTEN_SQL = """
with v as (
  select uid, orders_json from profile_snapshots
  where json_valid(orders_json) and json_type(orders_json) = 'OBJECT'),
e as (select uid, orders_json, unnest(json_keys(orders_json)) as order_id from v),
o as (select uid, order_id, json_extract(orders_json, '$."' || order_id || '"') as d from e)
select uid, order_id,
       strptime(d ->> 'createDate', '%Y-%m-%d %H:%M:%S.%g') as create_ts,
       d ->> 'paymentWay' as payment_way,
       cast(d ->> 'orderAmount' as double) as amount,
       cast(d ->> 'isSubmit' as integer) as is_submit,
       cast(d ->> 'isApply' as integer) as is_apply,
       cast(d ->> 'isApplySuccess' as integer) as is_apply_success
from o
"""

# Reference SQL (DuckDB): profiles over saved orders of fully parseable snapshots
# together with the new non-blacklisted orders.
USER_PROFILE_INCREMENTAL_SQL = """
with v as (
  select uid, orders_json from profile_snapshots
  where json_valid(orders_json) and json_type(orders_json) = 'OBJECT'
    and json_valid(profile_json) and json_type(profile_json) = 'OBJECT'),
e as (select uid, orders_json, unnest(json_keys(orders_json)) as order_id from v),
s as (select uid, order_id, json_extract(orders_json, '$."' || order_id || '"') as d from e),
r as (
  select uid, order_id as orderid, d ->> 'createDate' as creationdate,
         d ->> 'paymentWay' as paymentwayidg, cast(d ->> 'orderAmount' as double) as amount,
         cast(d ->> 'isSubmit' as integer) as issubmitg, cast(d ->> 'isApply' as integer) as applypays
  from s
  union all
  select uid, orderid, creationdate, paymentwayidg, amount, issubmitg, applypays
  from pay_orders where inblacklist = 0),
k as (
  select * from (
    select r.*, row_number() over (
        partition by uid, orderid
        order by try_strptime(creationdate, '%Y-%m-%d %H:%M:%S.%g') nulls first, creationdate,
                 amount desc nulls last, paymentwayidg nulls first,
                 issubmitg nulls first, applypays nulls first) as rn
    from r) z
  where rn = 1),
t as (select uid, count(*) as total_order_count, sum(coalesce(amount, 0.0)) as total_amount
      from k group by uid),
w as (select uid, list_sort(list(distinct paymentwayidg)) as used_payment
      from r where paymentwayidg is not null group by uid),
c as (select uid, map_from_entries(list(struct_pack(k := paymentwayidg, v := n))) as payment_counts
      from (select uid, paymentwayidg, count(*) as n from k
            where paymentwayidg is not null group by uid, paymentwayidg) q
      group by uid)
select t.uid, t.total_order_count, t.total_amount,
       coalesce(w.used_payment, []::varchar[]) as used_payment,
       coalesce(c.payment_counts, map([]::varchar[], []::bigint[])) as payment_counts
from t left join w on w.uid = t.uid left join c on c.uid = t.uid
"""

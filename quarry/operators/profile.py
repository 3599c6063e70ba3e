"""Per-user payment profiles built from order rows.

An order is identified by ``(uid, order_id)``.  Raw order feeds re-send rows
(exact copies, and corrections with another amount), so every profile figure
is computed from one *kept* row per order: the one with the earliest creation
time, ties to the larger amount (a missing amount lowest).  Because the kept
row is chosen by an order-independent rule before anything is summed, the
profile does not depend on how the rows are partitioned or ordered, and
re-running with the same rows (or merging a saved profile with orders it
already holds) never changes a value.

The plan is three aggregations with a shrinking key: ``(uid, order_id)`` →
``(uid, way)`` → ``uid``.  Each is partially aggregated before its shuffle,
so a user holding a large share of all orders is spread over many tasks in
the first step and arrives at the last one as a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.json_schemas import LITE_PROFILE_DOC, ORDER_MAP_DOC

ORDER_COLUMNS = ["uid", "order_id", "create_date", "payment_way", "amount",
                 "is_submit", "is_apply", "is_apply_success"]

CREATE_DATE_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"

PROFILE_SCHEMA = ("uid string, total_order_count bigint, total_amount double, "
                  "used_payment array<string>, payment_counts map<string,bigint>")


def orders_from_pay_orders(pay_orders: DataFrame) -> DataFrame:
    """Non-blacklisted raw payment rows in the common order layout."""
    return (pay_orders
            .where(F.col("inblacklist") == 0)
            .select(F.col("uid"), F.col("orderid").alias("order_id"),
                    F.col("creationdate").alias("create_date"),
                    F.col("paymentwayidg").alias("payment_way"),
                    F.col("amount"),
                    F.col("issubmitg").alias("is_submit"),
                    F.col("applypays").alias("is_apply"),
                    F.lit(0).alias("is_apply_success")))


def _kept_order_key(create_date: Column, amount: Column) -> Column:
    """Sort key whose minimum is the kept row: earliest time, then larger amount."""
    ts = F.try_to_timestamp(create_date, F.lit(CREATE_DATE_FORMAT))
    amount_key = F.when(amount.isNull(), F.lit(float("inf"))).otherwise(-amount)
    return F.struct(ts.alias("ts"), create_date.alias("raw"), amount_key.alias("amt"))


def kept_orders(orders: DataFrame) -> DataFrame:
    """One row per ``(uid, order_id)``: the kept version, plus the set of ways seen.

    ``ways_seen`` holds every non-null payment way of any row of the order, since
    a re-sent row still tells which ways the user has used.
    """
    payload = F.struct(*[F.col(c) for c in ORDER_COLUMNS[2:]])
    key = F.struct(_kept_order_key(F.col("create_date"), F.col("amount")).alias("k"),
                   payload.alias("p"))
    return (orders
            .groupBy("uid", "order_id")
            .agg(F.min(key).alias("kept"),
                 F.collect_set("payment_way").alias("ways_seen"))
            .select("uid", "order_id", "kept.p.*", "ways_seen"))


def build_profiles(orders: DataFrame) -> DataFrame:
    """Profiles from order rows in the common layout (see :data:`ORDER_COLUMNS`).

    Columns: uid, total_order_count, total_amount, used_payment (ascending
    distinct ways over all rows), payment_counts (way -> kept orders with it).
    """
    kept = kept_orders(orders)
    # One row per (order, way it touches); the kept way's row is "primary" and
    # carries the order's count and amount.  A kept null way gets its own row.
    ways = F.array_union(F.col("ways_seen"), F.array(F.col("payment_way")))
    per_order_way = (kept
                     .select("uid", "amount", F.col("payment_way").alias("kept_way"),
                             F.explode(ways).alias("way"))
                     .withColumn("primary", F.col("way").eqNullSafe(F.col("kept_way"))))
    per_way = (per_order_way
               .groupBy("uid", "way")
               .agg(F.count_if("primary").alias("n_kept"),
                    F.sum(F.when(F.col("primary"), F.coalesce("amount", F.lit(0.0))))
                    .alias("amount")))
    entry = F.when(F.col("way").isNotNull() & (F.col("n_kept") > 0),
                   F.struct(F.col("way"), F.col("n_kept")))
    return (per_way
            .groupBy("uid")
            .agg(F.sum("n_kept").alias("total_order_count"),
                 F.sum("amount").alias("total_amount"),
                 F.array_sort(F.collect_list("way")).alias("used_payment"),
                 F.collect_list(entry).alias("entries"))
            .select("uid", "total_order_count",
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
                    "used_payment",
                    F.map_from_entries(F.array_sort("entries")).alias("payment_counts")))


def orders_map_json(orders: DataFrame, salt_buckets: int = 64) -> DataFrame:
    """Per uid, a JSON object ``orderId -> order document`` of the kept orders.

    The document of one user is encoded in ``salt_buckets`` fragments keyed by a
    hash of the order id, so a user with very many orders is encoded by many
    tasks; the final step only concatenates the fragments.  Null ``paymentWay``
    and ``orderAmount`` are left out of the documents.
    """
    kept = kept_orders(orders)
    doc = F.struct(F.col("order_id").alias("orderId"), F.col("uid"),
                   F.col("create_date").alias("createDate"),
                   F.col("payment_way").alias("paymentWay"),
                   F.col("amount").alias("orderAmount"),
                   F.col("is_submit").alias("isSubmit"),
                   F.col("is_apply").alias("isApply"),
                   F.col("is_apply_success").alias("isApplySuccess"))
    fragments = (kept
                 .withColumn("salt", F.pmod(F.xxhash64("order_id"), F.lit(salt_buckets)))
                 .groupBy("uid", "salt")
                 .agg(F.to_json(F.map_from_entries(F.collect_list(
                     F.struct(F.col("order_id"), doc)))).alias("frag"))
                 .select("uid", F.expr("substring(frag, 2, length(frag) - 2)").alias("inner")))
    return (fragments
            .where(F.length("inner") > 0)
            .groupBy("uid")
            .agg(F.concat(F.lit("{"), F.array_join(F.array_sort(F.collect_list("inner")), ","),
                          F.lit("}")).alias("orders_json")))


def profiles_with_json(orders: DataFrame) -> DataFrame:
    """uid, profile_json (lite profile), orders_json (map of kept orders)."""
    lite = build_profiles(orders).select("uid", lite_profile_json().alias("profile_json"))
    return lite.join(orders_map_json(orders), "uid", "inner")


def lite_profile_json() -> Column:
    """The lite profile document of :func:`build_profiles` columns as a JSON string."""
    return F.to_json(F.struct(
        F.col("uid"),
        F.struct(F.col("total_order_count").alias("totalOrderCount"),
                 F.col("total_amount").alias("totalAmount")).alias("consumeAbility"),
        F.struct(F.col("payment_counts").alias("paymentway"),
                 F.col("used_payment").alias("usedPayment")).alias("consumeHabit")))


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse both JSON columns of saved profiles; ``parsed`` tells whether both are objects."""
    return (snapshots
            .withColumn("profile", F.from_json("profile_json", LITE_PROFILE_DOC))
            .withColumn("orders", F.from_json("orders_json", ORDER_MAP_DOC))
            .withColumn("profile", F.when(_is_json_object("profile_json"), F.col("profile")))
            .withColumn("orders", F.when(_is_json_object("orders_json"), F.col("orders")))
            .withColumn("parsed", F.col("profile").isNotNull() & F.col("orders").isNotNull()))


def _is_json_object(col: str) -> Column:
    # from_json turns a malformed document into a struct of nulls; the key list
    # of the outermost object is null unless the whole text is a JSON object.
    return F.json_object_keys(col).isNotNull()


def snapshot_orders(snapshots: DataFrame, require_profile: bool = True) -> DataFrame:
    """Saved orders of the parseable snapshots, in the common order layout.

    With ``require_profile`` a row counts only when its lite profile parses too
    (restoring a profile needs both documents); otherwise a parseable order map
    is enough.  The uid is the snapshot row's uid; absent fields are null.
    """
    parsed = parse_snapshots(snapshots)
    parsed = parsed.where("parsed" if require_profile else "orders is not null")
    return (parsed
            .select("uid", F.explode("orders").alias("order_id", "o"))
            .select("uid", "order_id",
                    F.col("o.createDate").alias("create_date"),
                    F.col("o.paymentWay").alias("payment_way"),
                    F.col("o.orderAmount").alias("amount"),
                    F.col("o.isSubmit").alias("is_submit"),
                    F.col("o.isApply").alias("is_apply"),
                    F.col("o.isApplySuccess").alias("is_apply_success")))


def snapshot_quarantine(snapshots: DataFrame, require_profile: bool = True) -> DataFrame:
    """Snapshot rows whose JSON does not parse, with the reason."""
    parsed = parse_snapshots(snapshots)
    if not require_profile:
        parsed = parsed.withColumn("parsed", F.col("orders").isNotNull())
    reason = (F.when(F.col("profile").isNull() & F.col("orders").isNull(), "both_json_invalid")
              .when(F.col("profile").isNull(), "profile_json_invalid")
              .otherwise("orders_json_invalid"))
    return (parsed.where(~F.col("parsed"))
            .select("uid", "profile_json", "orders_json", "snapshot_date",
                    reason.alias("reason")))


def snapshot_consistency(snapshots: DataFrame) -> DataFrame:
    """Per snapshot row: whether the lite profile agrees with its order map."""
    p = parse_snapshots(snapshots)
    orders = F.map_values("orders")
    amount_sum = F.aggregate(orders, F.lit(0.0),
                             lambda acc, o: acc + F.coalesce(o["orderAmount"], F.lit(0.0)))
    ways = F.array_sort(F.array_distinct(F.filter(F.transform(orders, lambda o: o["paymentWay"]),
                                                  lambda w: w.isNotNull())))
    ability = F.col("profile.consumeAbility")
    used = F.col("profile.consumeHabit.usedPayment")

    def when_parsed(c: Column) -> Column:
        return F.when(F.col("parsed"), c)

    return p.select(
        "uid", "parsed",
        when_parsed(F.coalesce(ability["totalOrderCount"] == F.size("orders"), F.lit(False)))
        .alias("count_ok"),
        when_parsed(F.coalesce(F.abs(ability["totalAmount"] - amount_sum) <= 0.01, F.lit(False)))
        .alias("amount_ok"),
        when_parsed(F.coalesce(used == ways, F.lit(False))).alias("ways_ok"))


def orders_table_rows(orders: DataFrame) -> DataFrame:
    """Common order layout → stored order table layout (typed create_ts)."""
    return orders.select(
        "uid", "order_id",
        F.try_to_timestamp("create_date", F.lit(CREATE_DATE_FORMAT)).alias("create_ts"),
        "payment_way", "amount",
        F.col("is_submit").cast("int").alias("is_submit"),
        F.col("is_apply").cast("int").alias("is_apply"),
        F.col("is_apply_success").cast("int").alias("is_apply_success"))


def upsert_orders(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Merge new order rows into the stored order table: one row per (uid, order_id).

    Kept: the earliest create_ts, ties to the larger amount (null lowest), then
    to the existing row.  Merging the same new rows again changes nothing.
    Both inputs are in the stored layout (:func:`orders_table_rows`).
    """
    cols = ["create_ts", "payment_way", "amount", "is_submit", "is_apply", "is_apply_success"]
    amount_key = F.when(F.col("amount").isNull(), F.lit(float("inf"))).otherwise(-F.col("amount"))
    both = (existing.withColumn("src", F.lit(0))
            .unionByName(new.withColumn("src", F.lit(1))))
    key = F.struct(F.struct(F.col("create_ts").alias("t"), amount_key.alias("a"),
                            F.col("src").alias("s")).alias("k"),
                   F.struct(*cols).alias("p"))
    return (both.groupBy("uid", "order_id").agg(F.min(key).alias("m"))
            .select("uid", "order_id", "m.p.*"))

"""Basket analytics over (user, item) events: new items, pair rules, frequent sets."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.cooccurrence import pair_statistics
from quarry.operators.topk import BROADCAST_MAX_K, with_member_index


def round_up(ratio_num: Column, ratio_den: Column, places: int = 4) -> Column:
    """num/den rounded up (towards +infinity) to ``places`` decimals, exactly.

    Integer ceiling division avoids the off-by-one of ``ceil(x * 10^p)`` when
    ``x * 10^p`` carries a floating-point error above an integer.
    """
    scale = 10 ** places
    num = ratio_num.cast("long") * F.lit(scale)
    den = ratio_den.cast("long")
    return ((num + den - F.lit(1)) / den).cast("long").cast("double") / F.lit(float(scale))


def new_items(events: DataFrame, user_col: str, item_col: str, day_col: str,
              day1, day2) -> DataFrame:
    """Per user, the items of ``day2`` that the user did not have on ``day1``.

    Columns: user, new_app_count, new_rows, new_apps (ascending), first3.
    ``new_rows`` counts the day-2 rows of the new pairs.  The difference is a
    left anti join on (user, item), which keeps every day-2 row of a new pair
    (a multiset difference, unlike EXCEPT).
    """
    before = events.where(F.col(day_col) == F.lit(day1)).select(user_col, item_col).distinct()
    after = events.where(F.col(day_col) == F.lit(day2))
    fresh = after.join(before, [user_col, item_col], "left_anti")
    per_pair = fresh.groupBy(user_col, item_col).agg(F.count(F.lit(1)).alias("rows"))
    return (per_pair.groupBy(user_col)
            .agg(F.count(F.lit(1)).alias("new_app_count"),
                 F.sum("rows").alias("new_rows"),
                 F.array_sort(F.collect_list(item_col)).alias("new_apps"))
            .withColumn("first3", F.array_join(F.slice("new_apps", 1, 3), ";")))


def member_prefs(events: DataFrame, top: DataFrame, user_col: str, item_col: str,
                 k: int) -> DataFrame:
    """Distinct (user, item, idx) of events whose item is in the top-k table."""
    pairs = events.select(user_col, item_col).distinct()
    return with_member_index(pairs, top, item_col, k)


def named_pairs(stats: DataFrame, top: DataFrame, item_col: str, k: int) -> DataFrame:
    """Attach item names to (i, j) pair statistics through the top-k index."""
    names = top.select((F.col("rank") - 1).cast("int").alias("idx"), F.col(item_col))
    small = F.broadcast(names) if k <= BROADCAST_MAX_K else names
    return (stats
            .join(small.withColumnRenamed("idx", "i").withColumnRenamed(item_col, "item_i"), "i")
            .join(small.withColumnRenamed("idx", "j").withColumnRenamed(item_col, "item_j"), "j"))


def pair_support_confidence(prefs: DataFrame, top: DataFrame, user_col: str, item_col: str,
                            k: int, min_support: float, min_confidence: float) -> DataFrame:
    """Support and both confidences of item pairs a < b among the top-k items.

    ``prefs`` are distinct (user, item, idx) rows (see :func:`member_prefs`).
    support = pair users / users with any member item, rounded up to 4 places;
    conf_ab = pair users / users of a; conf_ba = pair users / users of b.
    """
    stats = pair_statistics(prefs, user_col, "idx", k)
    users = prefs.select(F.countDistinct(user_col)).scalar()
    # Users per item come from the preferences, so that the pairs are added up only once.
    per_item = prefs.groupBy("idx").agg(F.count(F.lit(1)).alias("users"))
    small = F.broadcast(per_item) if k <= BROADCAST_MAX_K else per_item
    pairs = (named_pairs(stats.where("i <> j"), top, item_col, k)
             .where(F.col("item_i") < F.col("item_j"))
             .join(small.toDF("i", "n_a"), "i").join(small.toDF("j", "n_b"), "j")
             .withColumn("n_users", users))
    out = pairs.select(
        F.col("item_i").alias("app_a"), F.col("item_j").alias("app_b"),
        F.col("n").alias("pair_users"),
        round_up(F.col("n"), F.col("n_users")).alias("support"),
        (F.col("n") / F.col("n_a")).alias("conf_ab"),
        (F.col("n") / F.col("n_b")).alias("conf_ba"))
    return out.where((F.col("support") > min_support) & (F.col("conf_ab") > min_confidence)
                     & (F.col("conf_ba") > min_confidence))


def baskets(prefs: DataFrame, user_col: str, item_col: str) -> DataFrame:
    """One row per user: the ascending distinct items of the user."""
    return (prefs.groupBy(user_col)
            .agg(F.array_sort(F.collect_set(item_col)).alias("items")))


def frequent_itemsets(basket_df: DataFrame, min_support: float,
                      num_partitions: int | None = None):
    """FP-growth over a basket column ``items``; returns (itemsets, fitted model).

    Item sets are reported with ascending items; freq = baskets containing them.
    A set is frequent when it occurs in at least ceil(min_support * baskets).
    """
    fp = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=0.0)
    if num_partitions:
        fp = fp.setNumPartitions(num_partitions)
    model = fp.fit(basket_df)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"),
                                     F.col("freq").cast("long").alias("freq"))
    return sets, model


def association_rules(freq_sets: DataFrame, n_baskets: Column,
                      min_confidence: float) -> DataFrame:
    """Rules S \\ {c} -> {c} for frequent sets S (size >= 2) with confidence >= min.

    Computed from the frequent-set table itself (one row per set and consequent),
    joined back to the antecedent's and the consequent's frequencies:
    confidence = freq(S)/freq(S\\{c}), lift = confidence/(freq({c})/B),
    support = freq(S)/B.  ``n_baskets`` is the basket count B (a scalar column).
    """
    sets = freq_sets.where(F.size("items") >= 2)
    split = sets.select(F.col("items").alias("s_items"), F.col("freq").alias("f_s"),
                        F.explode("items").alias("c"))
    split = split.select("f_s", "c",
                         F.array_remove("s_items", F.col("c")).alias("antecedent"))
    ante = freq_sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("f_a"))
    single = (freq_sets.where(F.size("items") == 1)
              .select(F.col("items")[0].alias("c"), F.col("freq").alias("f_c")))
    rules = (split.join(ante, "antecedent").join(F.broadcast(single), "c")
             .withColumn("B", n_baskets))
    conf = F.col("f_s") / F.col("f_a")
    return (rules
            .select("antecedent", F.array(F.col("c")).alias("consequent"),
                    conf.alias("confidence"),
                    (conf / (F.col("f_c") / F.col("B"))).alias("lift"),
                    (F.col("f_s") / F.col("B")).alias("support"))
            .where(F.col("confidence") >= min_confidence))

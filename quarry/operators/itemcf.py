"""Item-based collaborative filtering: item similarities and recommendations.

Similarities are computed from the pair statistics of
:mod:`quarry.operators.cooccurrence` over numbered items:

* ``cooccurrence``: n(i,j) / sqrt(n(i) · n(j)) on distinct (user, item) pairs;
* ``cosine``: Σ x·y over co-raters / sqrt(Σ x² over all raters of i · same for j);
* ``euclidean``: n / (1 + sqrt(Σ (x - y)² over co-raters)), which may exceed 1.

Recommendations score an unseen item j for user u as Σ sim(i, j) · pref(u, i)
over the user's items i.  A similarity table with a proven bound of 4 million rows
goes to every task as a matrix: a task scores whole baskets, leaves out what the
user has and, if only the best are wanted, passes on no others.  A larger table is
joined.  Scores are summed exactly as fixed-point longs (each contribution rounded
to 12 decimals), so that equal scores stay equal whatever the order of summation,
and the per-user ranking ties on the item key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.cooccurrence import basket_entries, pair_statistics, user_baskets
from quarry.operators.topk import BROADCAST_MAX_K

SIMILARITIES = ("cooccurrence", "cosine", "euclidean")

# Similarity tables up to this many rows are held by every task.
MATRIX_MAX_ROWS = 4_000_000

# Scores that a task computes at a time.
_SCORES_AT_ONCE = 1 << 22

# Fixed-point scale of summed scores (12 decimals).
_SCORE_SCALE = 10.0 ** 12


def item_similarity(prefs: DataFrame, user_col: str, idx_col: str, n_items: int,
                    kind: str = "cooccurrence", value_col: str | None = None) -> DataFrame:
    """Similarity of ordered item pairs i != j with a common user.

    Returns (i, j, n, similarity) with item indices; ``prefs`` holds one row
    per (user, item index) and, for the weighted kinds, a preference value.
    """
    if kind not in SIMILARITIES:
        raise ValueError(f"unknown similarity {kind!r}; expected one of {SIMILARITIES}")
    weighted = kind != "cooccurrence"
    if weighted and value_col is None:
        raise ValueError(f"{kind} similarity needs a preference value column")
    stats = pair_statistics(prefs, user_col, idx_col, n_items,
                            value_col if weighted else None)
    pairs = stats.where("i <> j")
    # Per-item totals straight from the preferences (one partially aggregated
    # group-by), so the pair statistics are computed once, not once per side.
    x = F.col(value_col).cast("double") if weighted else F.lit(1.0)
    diag = (prefs.groupBy(F.col(idx_col).cast("int").alias("d"))
            .agg(F.count(F.lit(1)).alias("nd"), F.sum(x * x).alias("norm")))
    if kind == "euclidean":
        dist2 = F.greatest(F.col("sxx") + F.col("syy") - 2 * F.col("sxy"), F.lit(0.0))
        return pairs.select("i", "j", "n", (F.col("n") / (1 + F.sqrt(dist2))).alias("similarity"))
    small = F.broadcast(diag) if n_items <= BROADCAST_MAX_K else diag
    di = small.select(F.col("d").alias("i"), F.col("nd").alias("n_i"),
                                  F.col("norm").alias("norm_i"))
    dj = small.select(F.col("d").alias("j"), F.col("nd").alias("n_j"),
                                  F.col("norm").alias("norm_j"))
    joined = pairs.join(di, "i").join(dj, "j")
    if kind == "cooccurrence":
        sim = F.col("n") / F.sqrt(F.col("n_i").cast("double") * F.col("n_j"))
    else:
        sim = F.col("sxy") / F.sqrt(F.col("norm_i") * F.col("norm_j"))
    return joined.select("i", "j", "n", sim.alias("similarity"))


def _score_baskets(baskets: DataFrame, sims: DataFrame, n_items: int,
                   n: int | None) -> DataFrame:
    """(u, j, score) of the items that are similar to a user's items and not among them."""
    table = sims.select("i", "j", "similarity").toPandas()           # at most n_items² rows
    matrix = np.full((n_items, n_items), np.nan)
    matrix[table["i"], table["j"]] = table["similarity"]
    known = ~np.isnan(matrix)
    scaled = np.where(known, matrix, 0.0)
    user = baskets.schema["u"].dataType.simpleString()

    def run(batches):
        for batch in batches:
            lengths, idx, val = basket_entries(batch)
            ends, low = np.cumsum(lengths), 0
            while low < len(lengths):
                begin = ends[low] - lengths[low]
                high = max(low + 1, int(np.searchsorted(
                    ends, begin + _SCORES_AT_ONCE // n_items, "right")))
                mine = slice(begin, ends[high - 1])
                starts = ends[low:high] - lengths[low:high] - begin
                part = np.floor(scaled[idx[mine]] * val[mine, None] * _SCORE_SCALE + 0.5)
                score = np.add.reduceat(part.astype(np.int64), starts, axis=0)
                fresh = np.logical_or.reduceat(known[idx[mine]], starts, axis=0)
                fresh[np.repeat(np.arange(high - low), lengths[low:high]), idx[mine]] = False
                if n is not None and n < n_items:       # keep ties with the n-th best
                    least = np.partition(np.where(fresh, -score, np.iinfo(np.int64).max), n - 1,
                                         axis=1)[:, n - 1]
                    fresh &= -score <= least[:, None]
                u, j = np.nonzero(fresh)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("u").take(pa.array(u + low)), pa.array(j.astype(np.int32)),
                     pa.array(score[u, j] / _SCORE_SCALE)], names=["u", "j", "score"])
                low = high
    return baskets.mapInArrow(run, f"u {user}, j int, score double")


def recommend(prefs: DataFrame, sims: DataFrame, user_col: str, idx_col: str,
              n: int | None = None, value_col: str | None = None,
              n_items: int | None = None) -> DataFrame:
    """Score unseen items per user from item similarities.

    ``prefs``: one row per (user, item index) with an optional value (1 if
    absent).  ``sims``: (i, j, similarity).  Returns (user, j, score).  With ``n``,
    items worse than a user's n-th best may be missing; :func:`keep_top_n` then
    settles ties.  ``n_items`` bounds the rows of ``sims`` by its square; without
    it, or above :data:`MATRIX_MAX_ROWS`, the table is joined.
    """
    if n_items is not None and n_items * n_items <= MATRIX_MAX_ROWS:
        baskets = user_baskets(prefs, user_col, idx_col, value_col)
        return _score_baskets(baskets, sims, n_items, n).withColumnRenamed("u", user_col)
    pref = F.col(value_col).cast("double") if value_col else F.lit(1.0)
    p = prefs.select(F.col(user_col).alias("u"), F.col(idx_col).alias("i"), pref.alias("p"))
    s = sims.select("i", "j", F.col("similarity").alias("s"))
    # Each contribution is fixed to 12 decimals, then summed exactly.
    contrib = p.join(s, "i").select(
        "u", "j", F.round(F.col("s") * F.col("p") * F.lit(_SCORE_SCALE)).cast("long").alias("c"))
    scores = contrib.groupBy("u", "j").agg((F.sum("c") / F.lit(_SCORE_SCALE)).alias("score"))
    owned = p.select("u", F.col("i").alias("j"))
    unseen = scores.join(owned, ["u", "j"], "left_anti")
    return unseen.withColumnRenamed("u", user_col)


def keep_top_n(scores: DataFrame, user_col: str, item_col: str, n: int) -> DataFrame:
    """The n highest scores per user, ties by item ascending; adds ``rank``.

    The window partitions by user; a user's candidates are bounded by the
    item cap, so no partition holds more than k rows of one user.
    """
    w = Window.partitionBy(user_col).orderBy(F.desc("score"), F.asc(item_col))
    return (scores.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n))

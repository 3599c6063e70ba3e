"""Evaluation of predictions as single aggregates over (label, prediction[, score]) rows."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hash_side(key_cols: list[str], seed: int, test_fraction: float) -> Column:
    """'test' for a fixed share of keys, decided by a seeded hash of the key only.

    The same key lands on the same side on every run, whatever the partitioning
    or row order; all rows of a key fall on one side.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols], F.lit(seed)), F.lit(10_000))
    return F.when(bucket < F.lit(int(round(test_fraction * 10_000))), F.lit("test")) \
        .otherwise(F.lit("train"))


def split_by_hash(df: DataFrame, key_cols: list[str], seed: int,
                  test_fraction: float) -> tuple[DataFrame, DataFrame]:
    side = hash_side(key_cols, seed, test_fraction)
    tagged = df.withColumn("_side", side)
    return (tagged.where("_side = 'train'").drop("_side"),
            tagged.where("_side = 'test'").drop("_side"))


def confusion_counts(pred: DataFrame, label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """One row: tp, fp, tn, fn for 0/1 labels and predictions."""
    y = F.col(label_col).cast("int")
    p = F.col(prediction_col).cast("int")
    return pred.agg(F.count_if((p == 1) & (y == 1)).alias("tp"),
                    F.count_if((p == 1) & (y == 0)).alias("fp"),
                    F.count_if((p == 0) & (y == 0)).alias("tn"),
                    F.count_if((p == 0) & (y == 1)).alias("fn"))


def confusion_matrices(pred: DataFrame, predictions: dict[int, str], classes: int,
                       label_col: str = "label") -> dict[tuple[int, int, int], int]:
    """Rows per (model, label, predicted class) for several prediction columns, in one pass.

    Labels and predictions are whole numbers from 0.  Cells without rows are there with 0.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(i).alias("model"), F.col(c).cast("int").alias("p"))
                                for i, c in predictions.items()])).alias("cell")
    counts = (pred.select(F.col(label_col).cast("int").alias("label"), cells)
              .groupBy("cell.model", "label", "cell.p").count().collect())   # at most one per cell
    out = {(i, y, p): 0 for i in predictions for y in range(classes) for p in range(classes)}
    return out | {(r.model, r.label, r.p): r["count"] for r in counts}


def hard_metrics(counts: DataFrame) -> DataFrame:
    """Accuracy, precision, recall and areas under ROC and PR of hard 0/1 predictions.

    With one threshold the ROC curve is (0,0)-(FPR,TPR)-(1,1), so its area is
    (TPR + 1 - FPR) / 2.  The PR curve runs from (0, p) through (r, p) to
    (1, P/(P+N)), so its area is r·p + (1 - r)·(p + P/(P+N)) / 2 with r = recall
    and p = precision (1.0 when nothing is predicted positive).
    """
    tp, fp, tn, fn = (F.col(c).cast("double") for c in ("tp", "fp", "tn", "fn"))
    pos, neg = tp + fn, fp + tn
    tpr = F.try_divide(tp, pos)
    fpr = F.try_divide(fp, neg)
    precision = F.coalesce(F.try_divide(tp, tp + fp), F.lit(1.0))
    base = F.try_divide(pos, pos + neg)
    return counts.select(
        "*",
        F.try_divide(tp + tn, pos + neg).alias("accuracy"),
        F.try_divide(tp, tp + fp).alias("precision"),
        tpr.alias("recall"),
        ((tpr + 1 - fpr) / 2).alias("roc_hard"),
        (tpr * precision + (1 - tpr) * (precision + base) / 2).alias("pr_hard"))


def area_under_roc(pred: DataFrame, label_col: str = "label",
                   raw_col: str = "rawPrediction") -> float:
    """Area under ROC from scores (Spark's evaluator over all thresholds)."""
    ev = BinaryClassificationEvaluator(labelCol=label_col, rawPredictionCol=raw_col,
                                       metricName="areaUnderROC")
    return float(ev.evaluate(pred.withColumn(label_col, F.col(label_col).cast("double"))))


def regression_errors(pred: DataFrame, label_col: str = "label",
                      prediction_col: str = "prediction") -> DataFrame:
    """One row: mse, rmse, mae, rmsle (negative predictions count as 0 in the log error)."""
    y = F.col(label_col).cast("double")
    p = F.col(prediction_col).cast("double")
    err = p - y
    log_err = F.log1p(F.greatest(p, F.lit(0.0))) - F.log1p(F.greatest(y, F.lit(0.0)))
    return (pred.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                     F.avg(log_err * log_err).alias("msle"))
            .select("mse", F.sqrt("mse").alias("rmse"), "mae",
                    F.sqrt("msle").alias("rmsle")))


def average_precision_at_k(hits: DataFrame, actual_counts: DataFrame, user_col: str,
                           k: int) -> DataFrame:
    """AP@k per user and, in a last row with a null user, the mean over users.

    ``hits``: (user, rank) for every predicted position rank <= k whose item
    is in the user's actual set.  ``actual_counts``: (user, n_actual) for
    every user to be scored.  AP@k = Σ over hit positions p of (hits up to p)
    / p, divided by min(n_actual, k); 1.0 when the actual set is empty and 0.0
    without a hit.  Hits per user are at most k, so collecting them is bounded.
    """
    per_user_hits = (hits.where(F.col("rank") <= k).groupBy(user_col)
                     .agg(F.array_sort(F.collect_list(F.col("rank").cast("double")))
                          .alias("ranks")))
    precisions = F.aggregate(F.transform("ranks", lambda p, i: (i + 1) / p),
                             F.lit(0.0), lambda acc, x: acc + x)
    apk = (F.when(F.col("n_actual") == 0, F.lit(1.0))
           .when(F.col("ranks").isNull(), F.lit(0.0))
           .otherwise(precisions / F.least(F.col("n_actual"), F.lit(k)).cast("double")))
    per_user = (actual_counts.join(per_user_hits, user_col, "left")
                .select(user_col, apk.alias("apk")))
    mean = per_user.agg(F.avg("apk").alias("apk")).select(
        F.lit(None).cast(per_user.schema[user_col].dataType).alias(user_col), "apk")
    return per_user.unionByName(mean)

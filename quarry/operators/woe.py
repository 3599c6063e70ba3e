"""Weight of evidence of a categorical column against a binary label.

For a category with c1 rows of label 1 and c0 rows of label 0, out of T1 and
T0 rows in total, woe = ln(((c1 + 0.01) / T1) / ((c0 + 0.01) / T0)); the
0.01 keeps a category seen in one class only finite.  The information value
of the column is Σ woe · (c1/T1 - c0/T0).

The table is one grouped aggregate (partial aggregation before the shuffle,
so a category holding most rows is combined map-side) plus the two class
totals.  Applying it is an equi-join on the category with null-safe equality,
so the null category finds its own row; Spark broadcasts the table when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles
otherwise.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SMOOTHING = 0.01


class WoeError(ValueError):
    """Encoder parameters or input that do not allow a fit."""


def woe_table(df: DataFrame, category_col: str, label_col: str) -> DataFrame:
    """(category, c1, c0, p1, p0, woe); p and woe are null for a class with no rows."""
    y = F.col(label_col)
    counts = (df.groupBy(F.col(category_col).alias("category"))
              .agg(F.count_if(y == 1).alias("c1"), F.count_if(y == 0).alias("c0")))
    t1, t0 = df.agg(F.count_if(y == 1), F.count_if(y == 0)).first()
    t1 = F.lit(float(t1)) if t1 else F.lit(None).cast("double")
    t0 = F.lit(float(t0)) if t0 else F.lit(None).cast("double")
    woe = F.log(((F.col("c1") + SMOOTHING) / t1) / ((F.col("c0") + SMOOTHING) / t0))
    return counts.select("category", "c1", "c0", (F.col("c1") / t1).alias("p1"),
                         (F.col("c0") / t0).alias("p0"), woe.alias("woe"))


def information_value(table: DataFrame) -> DataFrame:
    """One row: Σ woe · (p1 - p0) over the table, null when any woe is null."""
    return table.agg(
        F.when(F.count_if(F.col("woe").isNull()) > 0, F.lit(None).cast("double"))
        .otherwise(F.sum(F.col("woe") * (F.col("p1") - F.col("p0")))).alias("iv"))


class WoeEncoder:
    """Estimator: ``fit`` learns the table of one category column against a 0/1 label."""

    def __init__(self, input_col: str | None = None, label_col: str | None = None,
                 output_col: str | None = None):
        self.input_col, self.label_col, self.output_col = input_col, label_col, output_col

    def _validate(self, df: DataFrame) -> None:
        for name, value in (("input column", self.input_col), ("label column", self.label_col),
                            ("output column", self.output_col)):
            if not value:
                raise WoeError(f"the {name} is not set")
        for col in (self.input_col, self.label_col):
            if col not in df.columns:
                raise WoeError(f"column {col} is not in the input")
        if self.output_col in df.columns:
            raise WoeError(f"output column {self.output_col} already exists")

    def fit(self, df: DataFrame) -> WoeModel:
        self._validate(df)
        y = F.col(self.label_col)
        t1, t0 = df.agg(F.count_if(y == 1), F.count_if(y == 0)).first()
        if not t1 or not t0:
            raise WoeError(f"label class {1 if not t1 else 0} has no row")
        table = woe_table(df, self.input_col, self.label_col)
        return WoeModel(self.input_col, self.output_col, table)


class WoeModel:
    """The fitted table; ``transform`` adds the woe of each row's category (null if unseen)."""

    def __init__(self, input_col: str, output_col: str, table: DataFrame):
        self.input_col, self.output_col, self.table = input_col, output_col, table

    def transform(self, df: DataFrame) -> DataFrame:
        if self.output_col in df.columns:
            raise WoeError(f"output column {self.output_col} already exists")
        t = self.table.select(F.col("category").alias("_woe_category"),
                              F.col("woe").alias(self.output_col))
        joined = df.join(t, df[self.input_col].eqNullSafe(t["_woe_category"]), "left")
        return joined.drop("_woe_category")

    def save(self, path: str) -> None:
        """Write the table as Parquet and the column names as a one-line JSON file."""
        spark = self.table.sparkSession
        self.table.write.mode("overwrite").parquet(os.path.join(path, "table"))
        meta = json.dumps({"input_col": self.input_col, "output_col": self.output_col})
        spark.createDataFrame([(meta,)], "value string").write.mode(
            "overwrite").text(os.path.join(path, "metadata"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> WoeModel:
        meta = json.loads(spark.read.text(os.path.join(path, "metadata")).first().value)
        table = spark.read.parquet(os.path.join(path, "table"))
        return WoeModel(meta["input_col"], meta["output_col"], table)

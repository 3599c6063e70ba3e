"""Feature preparation: category indices, one-of-k and multi-hot vectors, scaling."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer, StringIndexerModel
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bits of monotonically_increasing_id that hold the row position in a partition.
_ROW_BITS = 33


def sorted_index(values: DataFrame, col: str, idx_col: str = "idx") -> DataFrame:
    """Position (from 0) of each distinct value of ``col`` in ascending order.

    Works for vocabularies of any size without a single-partition window: the
    distinct values are range-partitioned and sorted, checkpointed so their
    layout is fixed, and each row's index is its partition's offset (a running
    sum over the per-partition counts, one row per partition) plus its
    position inside the partition.
    """
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    ordered = (distinct.repartitionByRange(col).sortWithinPartitions(col)
               .withColumn("_mid", F.monotonically_increasing_id())
               .checkpoint(eager=True))
    with_pid = ordered.withColumn("_pid", F.shiftright("_mid", _ROW_BITS))
    sizes = with_pid.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid", (F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n")).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid"), _ROW_BITS)
    return (with_pid.join(F.broadcast(offsets), "_pid")
            .select(col, (F.col("_off") + local).cast("int").alias(idx_col)))


def small_sorted_index(values: DataFrame, col: str, idx_col: str = "idx") -> DataFrame:
    """Ascending index of the distinct values of a column with a small domain.

    One window over the distinct values; use only where the number of values
    is bounded (categories, calendar fields), else :func:`sorted_index`.
    """
    distinct = values.select(col).distinct()
    w = Window.orderBy(F.col(col).asc_nulls_first())
    return distinct.withColumn(idx_col, (F.row_number().over(w) - 1).cast("int"))


def indices_to_vector(size: Column | int, indices: Column) -> Column:
    """Binary sparse vector of ``size`` with ones at ``indices`` (ascending ints).

    A small per-row helper: Spark SQL has no expression that builds an ML
    vector from an index array.
    """
    @F.udf(VectorUDT())
    def build(n, idx):
        return SparseVector(int(n), list(idx), [1.0] * len(idx))

    return build(size if isinstance(size, Column) else F.lit(size), indices)


def one_of_k(value: Column, categories: list) -> list[Column]:
    """One indicator column (1.0 / 0.0) per category, all k kept."""
    return [F.when(value == F.lit(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in categories]


def frequency_index(category_col: str, index_col: str) -> StringIndexer:
    """Unfitted index of a text column by how often its values occur.

    Fitted, it adds the value's rank from 0, most frequent first, ties in ascending order.  A
    value that it has not seen, or null, stops the job.
    """
    return StringIndexer(inputCol=category_col, outputCol=index_col, handleInvalid="error",
                         stringOrderType="frequencyDesc")


def indicators(index: Column, fitted: StringIndexerModel) -> Column:
    """1.0 at the position of the index and 0.0 elsewhere; the last category has no position."""
    # Not OneHotEncoder, which refuses a column with a single category.
    places = [F.when(index == i, F.lit(1.0)).otherwise(F.lit(0.0))
              for i in range(len(fitted.labels) - 1)]
    return F.array(*places).cast("array<double>")


def fixed_codes(value: Column, codes: dict[str, int]) -> Column:
    """The agreed code of each name; a name without one, or null, stops the job."""
    out = F.raise_error(F.concat(F.lit("no code for "), F.coalesce(value, F.lit("null")))).cast("int")
    for name, code in codes.items():
        out = F.when(value == name, F.lit(code)).otherwise(out)
    return out

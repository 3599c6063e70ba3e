"""Vector operators over array columns: exact cosine top-k neighbours.

Vectors are put into blocks of similar ones: the signs of a few random projections
give each vector a code, and neighbouring codes share a block.  A block is one row,
with its vectors packed.  It also knows its centre and radius, and for each vector
the k-th best cosine inside the block.  No vector of another block can be nearer than
the two balls allow, so a pair of blocks is compared only if that bound reaches the
k-th best cosine of some vector.  No row per vector pair is ever emitted, and the
number of blocks has a fixed bound: beyond it blocks grow, not their number.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

CODE_BITS = 12
MOST_BLOCKS = 20_000
ROWS_AT_ONCE = 1 << 22       # cosines computed at a time
MARGIN = 1e-9                # far above the rounding of a product of unit vectors
BLOCK = ("block int, ids array<long>, units binary, centre array<double>, radius double, "
         "floors binary, least double")


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows scaled to length 1; zero vectors stay zero."""
    rows = np.array(column.to_pylist(), float).reshape(len(column), -1)
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return np.divide(rows, length, out=np.zeros_like(rows), where=length > 0)


def _coded(vectors: DataFrame) -> DataFrame:
    """Add the code: equal signs along the same random directions."""
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                units = _units(batch.column("vec"))
                directions = np.random.default_rng(5).normal(size=(units.shape[1], CODE_BITS))
                code = (units @ directions > 0) @ (1 << np.arange(CODE_BITS))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), batch.column("vec"), pa.array(code.astype(np.int32))],
                    names=["id", "vec", "code"])
    return vectors.mapInArrow(run, "id long, vec array<double>, code int")


def _best(ids: np.ndarray, units: np.ndarray, other_ids: np.ndarray, others: np.ndarray, k: int):
    """For some rows at a time: their range, neighbours' places by rank, and all cosines."""
    step = max(1, ROWS_AT_ONCE // max(len(other_ids), 1))
    for low in range(0, len(ids), step):
        cosines = units[low:low + step] @ others.T
        cosines[ids[low:low + step, None] == other_ids[None, :]] = -np.inf
        order = np.lexsort((np.broadcast_to(other_ids, cosines.shape), -cosines), axis=1)[:, :k]
        yield slice(low, low + step), order, np.take_along_axis(cosines, order, 1)


def _pack(k: int):
    def run(table: pa.Table) -> pa.Table:
        ids, units = table["id"].to_numpy(), _units(table["vec"].combine_chunks())
        centre, floors = units.mean(0), np.full(len(ids), -np.inf)
        for rows, _, cosines in _best(ids, units, ids, units, k):
            if cosines.shape[1] == k:
                floors[rows] = cosines[:, -1]
        radius = np.sqrt(((units - centre) ** 2).sum(1).max())
        return pa.table({"block": pa.array([table["block"][0].as_py()], pa.int32()), "ids": [ids.tolist()],
                         "units": [units.tobytes()], "centre": [centre.tolist()], "radius": [radius],
                         "floors": [floors.tobytes()], "least": [floors.min()]})
    return run


def partner_blocks(centres: np.ndarray, radii: np.ndarray, least: np.ndarray,
                   block: int) -> np.ndarray:
    """Blocks that may hold a nearer neighbour for some vector of the given block."""
    lengths = np.linalg.norm(centres, axis=1)
    most = (centres @ centres[block] + radii * lengths[block] + radii[block] * lengths
            + radii * radii[block])
    near = most + MARGIN >= least[block]
    near[block] = True
    return np.flatnonzero(near)


def cosine_top_k(vectors: DataFrame, id_col: str, vec_col: str, k: int,
                 block_size: int = 1024) -> DataFrame:
    """For every vector, the k other vectors with the highest cosine.

    Returns (id, rank, neighbour_id, cosine), ranks 1..k, ties by neighbour id
    ascending; the vector itself is never its own neighbour.  A zero vector has
    cosine 0 with all others.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    coded = _coded(vectors.select(F.col(id_col).cast("long").alias("id"),
                                  F.col(vec_col).cast("array<double>").alias("vec")))
    # One row per code, so this running total is short.
    codes = coded.groupBy("code").agg(F.count(F.lit(1)).alias("n")).toPandas().sort_values("code")
    size = max(block_size, math.ceil(codes["n"].sum() / MOST_BLOCKS))
    codes["before"] = codes["n"].cumsum() - codes["n"]
    places = F.broadcast(spark.createDataFrame(codes.astype("int64").values.tolist() or [],
                                               "code int, n long, before long"))
    place = F.col("before") + F.pmod(F.xxhash64("id"), "n")
    blocks = (coded.join(places, "code")
              .select((place / size).cast("int").alias("block"), "id", "vec")
              .groupBy("block").applyInArrow(_pack(k), BLOCK).checkpoint())
    balls = blocks.select("block", "centre", "radius", "least").toPandas()      # MOST_BLOCKS rows
    if balls.empty:
        return spark.createDataFrame([], f"{id_col} long, rank int, neighbour_id long, cosine double")
    numbers, centres = balls["block"].to_numpy(), np.array(balls["centre"].tolist(), float)
    radii, least = balls["radius"].to_numpy(float), balls["least"].to_numpy(float)
    asks = spark.createDataFrame(
        [(int(n), numbers[partner_blocks(centres, radii, least, i)].tolist())
         for i, n in enumerate(numbers)], "block int, partners array<int>")
    asking = blocks.select("block", "ids", "units", "floors").join(asks, "block").select(
        "ids", "units", "floors", F.explode("partners").alias("partner"))
    pairs = asking.join(blocks.select(F.col("block").alias("partner"), F.col("ids").alias("other_ids"),
                                      F.col("units").alias("others")), "partner")

    def compare(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids, other_ids = np.array(row["ids"]), np.array(row["other_ids"])
                units, others = (np.frombuffer(row[c]).reshape(len(i), -1)
                                 for c, i in (("units", ids), ("others", other_ids)))
                floors = np.frombuffer(row["floors"])
                for rows, order, cosines in _best(ids, units, other_ids, others, k):
                    x, y = np.nonzero(np.isfinite(cosines) & (cosines + MARGIN >= floors[rows, None]))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids[rows][x]), pa.array(other_ids[order[x, y]]),
                         pa.array(np.clip(cosines[x, y], -1.0, 1.0))],
                        names=["id", "neighbour_id", "cosine"])
    w = Window.partitionBy("id").orderBy(F.desc("cosine"), F.asc("neighbour_id"))
    return (pairs.select("ids", "units", "floors", "other_ids", "others")
            .mapInArrow(compare, "id long, neighbour_id long, cosine double")
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("id").alias(id_col), F.col("rank").cast("int").alias("rank"),
                    "neighbour_id", "cosine"))

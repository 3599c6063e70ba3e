"""Near-duplicate vectors by spherical-cap filters.

A filter is a direction; a vector passes it if their product exceeds a
threshold.  Directions form a product code: one code word for each half of the
dimensions, so that a few hundred code words stand for many thousand filters.
A vector's filters are listed from the sorted products of its two halves,
without trying them all.  One fixed random rotation comes first: it spreads each
vector evenly over both halves, even if most of its numbers are zero.  Near vectors
pass mostly the same filters, so pairs are compared within filters only, in double
precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.operators.components import connected_components

CODE_WORDS = 128
DEVIATIONS = 2.9       # threshold, in standard deviations of a random direction's product
LEAST_FILTERS = 6      # a vector that passes fewer takes its best ones
CHUNK = 2048


class CapFilters:
    """The product code for vectors of one length."""

    def __init__(self, width: int, seed: int = 11) -> None:
        rng = np.random.default_rng(seed)
        cut = width // 2
        turned, upper = np.linalg.qr(np.random.default_rng(seed + 1).standard_normal((width, width)))
        turned *= np.where(np.diag(upper) < 0, -1, 1)      # makes every rotation equally likely
        self.codes = []        # turned back, so that they apply to the vectors as they are
        for size, half in ((cut, turned[:, :cut]), (width - cut, turned[:, cut:])):
            code = rng.standard_normal((CODE_WORDS, max(size, 1)))[:, :size]
            norm = np.sqrt((code ** 2).sum(1, keepdims=True))
            self.codes.append(half @ (code / np.where(norm == 0, 1, norm) / np.sqrt(2)).T)
        self.threshold = DEVIATIONS / np.sqrt(width)

    def passed(self, units: np.ndarray) -> list[np.ndarray]:
        """Sorted filter numbers of each unit vector."""
        head, tail = units @ self.codes[0], units @ self.codes[1]
        order = np.argsort(-tail, axis=1)
        out = []
        for a, b, rank in zip(head, tail, order):
            best = b[rank]
            threshold = self.threshold
            while True:
                # Each head code takes the leading tail codes that still reach the threshold.
                many = np.searchsorted(-best, a - threshold, "right")
                if many.sum() >= LEAST_FILTERS:
                    break
                threshold -= 0.02
            first = np.repeat(np.arange(CODE_WORDS), many)
            nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            out.append(np.sort(first * CODE_WORDS + rank[nth]))
        return out


def _filter_rows(distinct: DataFrame) -> DataFrame:
    """One row per vector and filter passed, with all the vector's filters."""
    def run(batches):
        codes: dict[int, CapFilters] = {}
        for batch in batches:
            rows, filters = [], []
            vectors = batch.column("embedding").to_pylist()
            widths = np.array([len(v) for v in vectors])
            for width in np.unique(widths).tolist():
                which = np.flatnonzero(widths == width)
                units = np.array([vectors[i] for i in which], np.float64)
                units /= np.sqrt((units ** 2).sum(1, keepdims=True))
                code = codes.setdefault(width, CapFilters(width))
                rows += which.tolist()
                filters += code.passed(units)
            counts = [len(f) for f in filters]
            take = pa.array(np.repeat(np.array(rows, np.int64), counts))
            lists = pa.array([f.astype(np.int32).tobytes() for f in filters], pa.binary())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(take) for c in ("label", "rep", "weight", "embedding")),
                 lists.take(pa.array(np.repeat(np.arange(len(filters)), counts))),
                 pa.array(np.concatenate([*filters, np.zeros(0, np.int64)]).astype(np.int32))],
                names=["label", "rep", "weight", "embedding", "filters", "filter"])
    label = distinct.schema["label"].dataType.simpleString()
    return distinct.mapInArrow(run, f"label {label}, rep long, weight long, "
                                    "embedding array<double>, filters binary, filter int")


def _first_shared(filters: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest filter that both vectors of each pair pass."""
    wide = max(map(len, filters))
    table = np.full((len(filters), wide), np.iinfo(np.int32).max, np.int32)
    for i, f in enumerate(filters):
        table[i, :len(f)] = f
    out = np.empty(len(a), np.int32)
    step = max(1, 20_000_000 // (wide * wide))
    for k in range(0, len(a), step):
        x, y = table[a[k:k + step]], table[b[k:k + step]]
        shared = (x[:, :, None] == y[:, None, :]).any(2)
        out[k:k + step] = x[np.arange(len(x)), shared.argmax(1)]
    return out


def _compare(least: float):
    """Links within every filter of one group of filters."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("label", "ascending"), ("filter", "ascending"),
                               ("low", "ascending"), ("high", "ascending")])
        rep, weight = table["rep"].to_numpy(), table["weight"].to_numpy()
        chunk, low, high = (table[c].to_numpy() for c in ("chunk", "low", "high"))
        number, label = table["filter"].to_numpy(), table["label"].to_numpy(zero_copy_only=False)
        vectors = table["embedding"].to_pylist()
        filters = [np.frombuffer(f, np.int32) for f in table["filters"].to_pylist()]
        change = ((number[1:] != number[:-1]) | (label[1:] != label[:-1])
                  | (low[1:] != low[:-1]) | (high[1:] != high[:-1]))
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), len(rep)]
        found: dict[tuple[int, int], int] = {}
        for begin, end in zip(cuts, cuts[1:]):
            if end - begin < 2:
                continue
            widths = np.array([len(v) for v in vectors[begin:end]])
            for width in np.unique(widths).tolist():
                rows = begin + np.flatnonzero(widths == width)
                units = np.array([vectors[i] for i in rows], np.float64)
                units /= np.sqrt((units ** 2).sum(1, keepdims=True))
                a, b = np.nonzero(np.triu(units @ units.T >= least, 1))
                a, b = rows[a], rows[b]
                if low[begin] != high[begin]:        # two chunks: only pairs across them
                    across = chunk[a] != chunk[b]
                    a, b = a[across], b[across]
                if len(a) == 0:
                    continue
                # A pair that meets in several filters counts in the first of them.
                mine = _first_shared(filters[begin:end], a - begin, b - begin) == number[begin]
                a, b = a[mine], b[mine]
                tie = np.minimum(rep[a], rep[b])
                for x, y, t in ((a, b, tie), (b, a, tie)):
                    for node, n, to in zip(rep[x].tolist(), weight[y].tolist(), t.tolist()):
                        found[node, to] = found.get((node, to), 0) + n
        keys = np.array(list(found), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[:, 0], "b": keys[:, 1],
                         "n": np.array(list(found.values()), np.int64)})
    return run


def vector_groups(vectors: DataFrame, least: float = 0.93, chunk: int = CHUNK) -> DataFrame:
    """Groups of vectors of one label connected by cosine similarity of at least ``least``.

    Takes vec_id, embedding, label.  Returns vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable) and kept (first of its
    group).  A vector links with nothing if its label or vec_id is null or its
    embedding is null, empty or zero or holds a null, NaN or infinite number.
    Equal vectors are merged first and counted in full.  A filter that very many
    vectors pass is split into chunks, and each pair of chunks is a piece of work.
    """
    numbers = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", "label", numbers.alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(
        finite & F.exists("embedding", lambda x: x != 0), F.lit(False)))
    rows = rows.withColumn("digest", F.when(usable, F.xxhash64("label", "embedding")))
    distinct = stored(rows.where(usable).groupBy("label", "embedding", "digest").agg(
        F.min("vec_id").alias("rep"), F.count("*").alias("weight")), "vectors")
    passed = stored(_filter_rows(distinct), "filters")
    sizes = passed.groupBy("label", "filter").agg(
        F.ceil(F.count("*") / chunk).cast("int").alias("chunks")).where("chunks > 0")
    parts = max(1, passed.count() // 40_000)
    paired = (passed.join(sizes, ["label", "filter"])
              .withColumn("chunk", F.pmod(F.xxhash64("rep"), "chunks").cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
              .withColumn("low", F.least("chunk", "other"))
              .withColumn("high", F.greatest("chunk", "other"))
              .withColumn("part", F.pmod(F.xxhash64("label", "filter", "low", "high"), F.lit(parts))))
    links = stored(paired.select("label", "filter", "rep", "weight", "embedding", "filters", "chunk",
                                 "low", "high", "part").groupBy("part")
                   .applyInArrow(_compare(least), "a long, b long, n long"), "links")
    counts = links.groupBy("a").agg(F.sum("n").alias("n"))
    groups = connected_components(links)
    merged = (distinct.join(counts, F.col("rep") == F.col("a"), "left")
              .join(groups, F.col("rep") == F.col("node"), "left")
              .select(F.col("label").alias("l"), F.col("embedding").alias("e"),
                      F.col("digest").alias("d"),
                      (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                      F.coalesce("component", "rep").alias("component_id")))
    same = (F.col("digest") == F.col("d")) & (F.col("label") == F.col("l")) & (
        F.col("embedding") == F.col("e"))
    return rows.join(merged, same, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))

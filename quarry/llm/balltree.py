"""Exact ranked search with ball trees over sparse word weights.

A document is a vector with a whole number for each word it shares with the queries.
Its score for a query is the sum over the query's words.  Documents are gathered into
trees of nested balls.  No document in a ball can score more than the ball's centre
does, plus its radius times the length of the query.  The search opens the most
promising ball first and ends when no ball left can reach the worst result kept.
Bounds are rounded up and scores are whole numbers, so results and ties are exact.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

LEAF_DOCUMENTS = 64
TREE_DOCUMENTS = 1 << 14
TREE_WORDS = 1 << 22          # a tree is also closed at this many entries, to bound its memory
ITEMS_AT_ONCE = 1000
PIECE_BYTES = 1 << 20
POWER_STEPS = 3
LAST_ID = np.iinfo(np.int64).max      # stands for a missing document id, which sorts last

# Letters and digits of ASCII and all other characters make words; A-Z count as a-z.
_FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text, piece by piece, so that memory stays small for long ones."""
    text = text.translate(_FOLD)
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def _word_counts(documents: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document its length in words, and how often each numbered word occurs in it."""
    def run(batches):
        for batch in batches:
            lengths, words, counts = [], [], []
            for text in batch.column("text"):
                length, found = 0, Counter()
                for terms in term_lists(text.as_py() or b""):
                    length += len(terms)
                    found.update([number[t] for t in terms if t in number])
                lengths.append(length)
                words.append(list(found.keys()))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(lengths, pa.int64()),
                 pa.array(words, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "length", "words", "counts"])
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        run, "doc_id long, length long, words array<int>, counts array<long>")


class BallTree:
    """Balls over documents given as rows of (word, value) entries; no row may be empty."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, words: np.ndarray,
                 values: np.ndarray, vocabulary: int) -> None:
        self.vocabulary = vocabulary
        self.lengths, self.words, self.values = lengths, words, values
        self.starts = np.cumsum(lengths) - lengths
        self.norms = np.add.reduceat(values.astype(np.float64) ** 2, self.starts)
        self.nodes: list[tuple] = []     # (centre words, centre values, radius, children or rows)
        order = self._grow(np.arange(len(ids)))
        # Lay the documents out leaf by leaf, so that a leaf reads one slice.
        entries = self._entries(order)
        self.ids, self.lengths = ids[order], lengths[order]
        self.words, self.values = words[entries], values[entries]
        self.starts = np.append(0, np.cumsum(self.lengths))

    def _entries(self, rows: np.ndarray) -> np.ndarray:
        """Positions of all entries of some rows, row after row."""
        n = self.lengths[rows]
        return np.repeat(self.starts[rows] - (np.cumsum(n) - n), n) + np.arange(n.sum())

    def _grow(self, rows: np.ndarray) -> np.ndarray:
        """Add the ball of these rows and those inside it; returns the rows in leaf order."""
        done, todo, node_rows = [], [rows], 0
        random = np.random.default_rng(0)
        while todo:                      # depth first, so leaves come in the order of their rows
            rows = todo.pop()
            entries, n = self._entries(rows), self.lengths[rows]
            words, values = self.words[entries], self.values[entries].astype(np.float64)
            begins = np.cumsum(n) - n
            centre = np.bincount(words, values, self.vocabulary) / len(rows)

            def along(point):
                return np.add.reduceat(values * point[words], begins)
            squares = self.norms[rows] + centre @ centre
            # Rounding can hide a small distance between long vectors: allow for it.
            from_centre = squares - 2 * along(centre) + 1e-11 * squares
            used = np.flatnonzero(centre)
            ball = (used, centre[used], math.sqrt(max(from_centre.max(), 0)))
            if len(rows) <= LEAF_DOCUMENTS:
                self.nodes.append((*ball, (node_rows, node_rows + len(rows))))
                node_rows += len(rows)
                done.append(rows)
                continue

            # Cut across the direction in which the rows differ most, found by a few power steps
            # from a random one: documents on one subject then stay together.
            direction = random.standard_normal(self.vocabulary)
            for _ in range(POWER_STEPS):
                offset = along(direction) - centre @ direction
                direction = np.bincount(words, values * np.repeat(offset, n), self.vocabulary)
                direction /= np.abs(direction).max(initial=1)
            halves = np.argpartition(along(direction), len(rows) // 2)
            self.nodes.append((*ball, None))
            todo += [rows[halves[len(rows) // 2:]], rows[halves[:len(rows) // 2]]]
        self._link()
        return np.concatenate(done)

    def _link(self) -> None:
        """Children of each inner ball: nodes stand parent first, then left and right subtree."""
        self.children: dict[int, tuple[int, int]] = {}
        roots: list[int] = []
        for i in reversed(range(len(self.nodes))):
            if self.nodes[i][3] is None:
                self.children[i] = (roots.pop(), roots.pop())
            roots.append(i)

    def search(self, query: np.ndarray, best: Best) -> None:
        """Offer ``best`` every document that can be among the best for these words."""
        asked = np.zeros(self.vocabulary, bool)
        asked[query] = True
        length = math.sqrt(len(query))

        def bound(i):
            words, values, radius, _ = self.nodes[i]
            return (values[asked[words]].sum() + length * radius) * (1 + 1e-9) + 1
        heap = [(-bound(0), 0)]
        while heap:
            most, i = heapq.heappop(heap)
            if -most < best.least:
                return
            if i in self.children:
                for child in self.children[i]:
                    if (b := bound(child)) >= best.least:
                        heapq.heappush(heap, (-b, child))
                continue
            low, high = self.nodes[i][3]
            begin, end = self.starts[low], self.starts[high]
            hits = np.where(asked[self.words[begin:end]], self.values[begin:end], 0)
            best.offer(np.add.reduceat(hits, self.starts[low:high] - begin), self.ids[low:high])


class Best:
    """The highest scores above 0 so far, smaller ids first among equals."""

    def __init__(self, top: int) -> None:
        self.top, self.least = top, 1
        self.scores = self.ids = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        good = scores >= self.least
        if good.any():
            scores = np.concatenate([self.scores, scores[good]])
            ids = np.concatenate([self.ids, ids[good]])
            keep = np.lexsort((ids, -scores))[:self.top]
            self.scores, self.ids = scores[keep], ids[keep]
            if len(keep) == self.top:
                self.least = int(self.scores[-1])


def _trees(batches: Iterator[pa.RecordBatch], weights: np.ndarray) -> Iterator[BallTree]:
    """Ball trees over the documents of a task, each of a bounded size."""
    held, documents, entries = [], 0, 0

    def tree():
        ids, lengths, words, values = map(np.concatenate, zip(*held))
        return BallTree(ids, lengths, words, values, len(weights))
    for batch in batches:
        lengths = np.diff(batch.column("words").offsets.to_numpy()).astype(np.int64)
        if not lengths.any():
            continue
        words = batch.column("words").flatten().to_numpy()
        counts = batch.column("counts").flatten().to_numpy()
        level = np.repeat(batch.column("level").to_numpy(), lengths)
        values = weights[words] * (1_000_000_000 * counts // (1000 * counts + 20 * level))
        ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
        held.append((ids[lengths > 0], lengths[lengths > 0], words, values))
        documents, entries = documents + len(held[-1][0]), entries + len(words)
        if documents >= TREE_DOCUMENTS or entries >= TREE_WORDS:
            yield tree()
            held, documents, entries = [], 0, 0
    if held:
        yield tree()


def _search_block(documents: DataFrame, items: list, item_type: str, top: int) -> DataFrame:
    """The best documents of each task for each of a bounded number of items."""
    number: dict[bytes, int] = {}
    queries = []
    for item in items:
        terms = {t for text in item.texts for piece in term_lists(text.encode()) for t in piece}
        queries.append(np.array([number.setdefault(t, len(number)) for t in sorted(terms)], int))
    counted = stored(_word_counts(documents, number), "word-counts")
    total = counted.agg(F.count_if(F.col("length") > 0).alias("n"),
                        F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
    weights = np.zeros(len(number), np.int64)
    for r in counted.select(F.explode("words").alias("w")).groupBy("w").count().collect():
        weights[r.w] = math.floor(1000 * math.log((2 * total.n + 2) / (2 * r["count"] + 1)))
    ids = [item.item_id for item in items]

    def run(batches):
        best = [Best(top) for _ in queries]
        for tree in _trees(batches, weights):
            for query, found in zip(queries, best):
                if len(query):
                    tree.search(query, found)
        for item, found in zip(ids, best):
            if len(found.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(found.ids), item_arrow),
                     pa.array(found.ids, mask=found.ids == LAST_ID), pa.array(found.scores)],
                    names=["item_id", "doc_id", "score"])
    item_arrow = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[item_type]
    # Half of the length counts as given, the other half in relation to the mean length.
    level = F.expr(f"50 + (50 * cast(length as decimal(19, 0)) * {total.n}) div {total.words or 1}")
    return counted.where(F.size("words") > 0).select(
        "doc_id", "words", "counts", level.cast("long").alias("level")).mapInArrow(
        run, f"item_id {item_type}, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, top: int = 50) -> DataFrame:
    """The ``top`` best documents for each item by the words they share.

    Takes doc_id and text, and item_id and text; other columns play no part.  Returns item_id,
    rank (from 1), doc_id and score.  Rare words count more, and so do words that are frequent in
    a short document.  Only scores above 0 count; equal scores stand by rising doc_id, a missing
    one last.  Repeated documents are ranked one by one.  Rows that share an item_id, also those
    without one, are one item with the words of all of them; an item without words has no results.
    Documents without words match nothing, but empty tables do no harm.

    Items are searched for in blocks of 1,000, and the documents are read once for each block.
    """
    item_type = items.schema["item_id"].dataType.simpleString()
    rows = items.groupBy("item_id").agg(F.collect_set("text").alias("texts")).toLocalIterator()
    blocks = [_search_block(documents, block, item_type, top)
              for block in batched(rows, ITEMS_AT_ONCE)]
    if not blocks:
        return documents.sparkSession.createDataFrame(
            [], f"item_id {item_type}, rank int, doc_id long, score long")
    by_score = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (reduce(DataFrame.union, blocks).withColumn("rank", F.row_number().over(by_score))
            .where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score"))

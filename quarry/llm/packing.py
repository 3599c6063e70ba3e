"""Pack documents into training sequences of fixed length by best-fit decreasing.

Pieces are placed from the longest to the shortest, each into the open sequence
with the least room that still holds it.  A segment tree over the possible room
sizes finds that sequence in logarithmic time.  Pieces of one length are
interchangeable, so the plan works on the number of pieces of each length: its
size depends on the sequence length and not on the corpus.  Executors then turn
a piece's length and its rank among pieces of that length into its place.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.tokens import shared_encoder


class RoomTree:
    """Segment tree over room sizes 0..capacity that finds the least occupied size >= x."""

    def __init__(self, capacity: int) -> None:
        self.width = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.width)

    def mark(self, room: int, occupied: bool) -> None:
        node = room + self.width
        self.any[node] = occupied
        while node > 1:
            node //= 2
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]

    def least_from(self, room: int) -> int | None:
        """Smallest occupied room of at least ``room``, or None."""
        node = room + self.width
        while not self.any[node]:
            while node & 1:            # a right child: go up until a right neighbour exists
                node //= 2
            if node == 0:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        return node - self.width


@dataclass
class PackingPlan:
    """Where the pieces go: runs of pieces of one length in runs of alike sequences."""

    sequences: int = 0
    length: list[int] = field(default_factory=list)
    rank: list[int] = field(default_factory=list)       # first rank of the run
    sequence: list[int] = field(default_factory=list)   # first sequence of the run
    each: list[int] = field(default_factory=list)       # pieces put into each sequence
    offset: list[int] = field(default_factory=list)     # where the first of them begins

    def add(self, *run: int) -> None:
        for column, value in zip((self.length, self.rank, self.sequence, self.each, self.offset),
                                 run):
            column.append(value)


def plan_packing(counts: dict[int, int], capacity: int) -> PackingPlan:
    """Best-fit decreasing over ``counts`` pieces of each length."""
    plan, tree = PackingPlan(), RoomTree(capacity)
    open_runs: dict[int, list[tuple[int, int]]] = {}   # room: runs (first sequence, how many)

    def put(room: int, first: int, many: int) -> None:
        if many and room:
            open_runs.setdefault(room, []).append((first, many))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.least_from(length)
            if room is None:
                room, first, many = capacity, plan.sequences, -(-left // (capacity // length))
                plan.sequences += many
            else:
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    tree.mark(room, False)
            # The tightest sequence stays the tightest until no piece of this length fits.
            each = min(left, room // length)
            used = min(many, left // each)
            plan.add(length, rank, first, each, capacity - room)
            put(room - each * length, first, used)
            put(room, first + used, many - used)
            rank, left = rank + used * each, left - used * each
    return plan


def cut_pieces(documents: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode all documents and cut those longer than ``capacity`` into pieces.

    All pieces but a document's first are full.  ``task`` and ``task_rank`` number
    the pieces of each length within the task that made them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], np.uint32)
        for batch in batches:
            doc_ids = batch.column(0)
            for found in shared_encoder(tokenizer).encode(batch.column(1)):
                sizes = np.diff(found.bounds) + 1
                pieces = -(-sizes // capacity)
                row = np.repeat(np.arange(len(sizes)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = sizes - (pieces - 1) * capacity
                start = np.where(piece, first[row] + (piece - 1) * capacity, 0)
                length = np.where(piece, capacity, first[row])
                crc = []
                for r, s, n in zip(row.tolist(), start.tolist(), length.tolist()):
                    a, b = int(found.bounds[r]) + s, int(found.bounds[r + 1])
                    value = zlib.crc32(found.ids[a:min(a + n, b)].tobytes())
                    crc.append(zlib.crc32(end.tobytes(), value) if a + n > b else value)
                order = np.argsort(length, kind="stable")
                by_length = length[order]
                within = np.arange(len(order)) - np.searchsorted(by_length, by_length)
                rank = np.empty(len(order), np.int64)
                rank[order] = seen[by_length] + within
                seen += np.bincount(length, minlength=capacity + 1)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": doc_ids.take(pa.array(found.first_row + row)),
                    "piece": pa.array(piece, pa.int32()), "start": start, "length": length,
                    "ids_crc32": pa.array(crc, pa.int64()),
                    "task": pa.array(np.full(len(row), task), pa.int32()), "task_rank": rank})
    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids_crc32 long, "
             "task int, task_rank long")


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 0,
                   capacity: int = 2048) -> DataFrame:
    """Give every piece of every document its sequence and its offset there.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id, offset.  A null
    text is empty and holds the end token only; rows that repeat are packed as
    often as they occur; an empty table gives an empty result.
    """
    pieces = stored(cut_pieces(documents, tokenizer, end_id, capacity), "pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("length").orderBy("task")
    before = per_task.select("length", "task",
                             (F.sum("n").over(earlier) - F.col("n")).alias("before"))
    totals = per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()  # <= capacity rows
    plan = plan_packing({r.length: r.n for r in totals}, capacity)
    run_length, run_rank = np.array(plan.length, np.int64), np.array(plan.rank, np.int64)
    order = np.lexsort((run_rank, run_length))
    columns = [np.array(c, np.int64)[order] for c in
               (plan.length, plan.rank, plan.sequence, plan.each, plan.offset)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, sequences, each, offsets = columns
        keys = lengths << 48 | ranks
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(keys, length << 48 | rank, "right") - 1
            nth = rank - ranks[at]
            kept = batch.schema.names[:5]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequences[at] + nth // each[at]),
                 pa.array(offsets[at] + nth % each[at] * length)],
                names=[*kept, "sequence_id", "offset"])

    ranked = pieces.join(before, ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("before") + F.col("task_rank")).alias("rank"))
    return ranked.mapInArrow(place, "doc_id long, piece int, start long, length long, "
                                    "ids_crc32 long, sequence_id long, offset long")

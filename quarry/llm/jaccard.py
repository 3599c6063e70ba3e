"""Exact Jaccard join of documents on word n-grams, in metric space.

Jaccard distance is a metric, so a pivot's distances bound all others.  Yet two
unrelated documents are at distance 1 from each other and from every pivot.
Pivots can only tell near texts apart, so the join has two levels:

1. *Blocks.*  Linked sets x and y differ in at most d elements, and d follows
   from their sizes.  Cut the hash range into more than d parts: then x and y are
   equal in some part.  Documents that share a part's contents fall into one
   block; links never leave a block.
2. *Regions.*  Pivots cut a large block into Voronoi regions: each document belongs
   to its nearest pivot.  By the triangle inequality, a document can only link into
   another region if its distances to the two pivots differ by at most twice the link
   radius; such documents are copied there.  What is far from all pivots forms a region
   of its own.  Regions are joined in the same way until a task can hold them.

Neither level loses a link.  Equal sets are merged first.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.words import mix, shingle_hashes, word_batches
from quarry.operators.components import connected_components

REGION_SHINGLES = 4_000_000      # a task joins regions up to this size at once
COMMON_SHARE = 1 / 2000          # a shingle in more documents than this is common
HELD_SHINGLES = 1 << 19
SIGNATURES_AT_ONCE = 1 << 18
PASSES = 2                       # passes over the texts in search of equal signatures
FILTER_BITS = 1 << 26
LEVELS = 16
PIVOTS = 8
NEAR = 0.5                       # documents beyond this distance from all pivots are far
MEMBER = "block long, key long, team long, shingles binary"


# -- shingle sets ---------------------------------------------------------------

def _shingle_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for batch in word_batches(texts):
        cuts = batch.bounds.tolist()
        for i in range(batch.texts):
            yield batch.first_row + i, shingle_hashes(batch.hashes[cuts[i]:cuts[i + 1]], size)


def set_key(shingles: np.ndarray) -> int:
    """64-bit hash of a whole shingle set, as a signed number."""
    total = mix(np.array([shingles.sum(dtype=np.uint64) + np.uint64(len(shingles))]))
    return int(total.view(np.int64)[0])


def shingle_summaries(documents: DataFrame, size: int) -> DataFrame:
    """Per document: doc_id, n_shingles and the hash of its shingle set (null if empty)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            named = batch.column(0).is_valid().to_pylist()
            sets = [(len(s), set_key(s) if len(s) and named[row] else None)
                    for row, s in _shingle_sets(batch.column(1), size)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([n for n, _ in sets], pa.int64()),
                 pa.array([k for _, k in sets], pa.int64())], names=["doc_id", "n_shingles", "key"])
    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, key long")


# -- blocks -----------------------------------------------------------------------

@cache
def size_classes(percent: int) -> list[tuple[int, int, int]]:
    """Classes of set sizes: (least size, parts, parts that need not be compared).

    Partners of a set lie in its own class or a neighbouring one.
    """
    out, low = [], 1
    while low < 1 << 40:
        high = max(low + 1, low * 101 // percent)
        differ = 2 * (high - 1) * (100 - percent) // (100 + percent)
        spare = 2 + differ // 2 if differ else 0
        out.append((low, differ + 1 + spare, spare))
        low = high
    return out


@cache
def _part_edges(parts: int) -> np.ndarray:
    return np.array([(k << 64) // parts for k in range(1, parts)], np.uint64)


def part_signatures(shingles: np.ndarray, percent: int, turn: int = 0,
                    common: np.ndarray = np.zeros(0, np.uint64)) -> np.ndarray:
    """Hashes of the contents of parts, for each class in which partners may be.

    Linked sets are equal in more parts than ``spare``.  So each set can leave out its ``spare``
    smallest parts, which say least: one equal part remains that neither leaves out.  A set with
    more empty parts than that is cut in another way as well, and so are all its partners whose
    equal parts are empty.  The first cut does without the ``common`` shingles, which can only
    make two sets more alike.  Another ``turn`` gives signatures independent of the first ones.
    """
    classes, lows = size_classes(percent), _class_lows(percent)
    own = int(np.searchsorted(lows, len(shingles), "right")) - 1
    wanted = [own]
    if 100 * len(shingles) >= percent * classes[own + 1][0]:
        wanted.append(own + 1)
    rare = shingles
    if len(common):
        rare = shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles]
    out = []
    for c in wanted:
        _, parts, spare = classes[c]
        for level in range(turn * LEVELS, (turn + 1) * LEVELS):
            cut = rare if level == 0 else np.sort(mix(shingles + np.uint64(level)))
            sums = np.concatenate([[np.uint64(0)], np.cumsum(cut)])
            ends = np.concatenate([[0], np.searchsorted(cut, _part_edges(parts)), [len(cut)]])
            signs = mix(sums[ends[1:]] - sums[ends[:-1]]
                        + np.arange(parts, dtype=np.uint64) + np.uint64((c << 48) + (level << 32)))
            sizes = np.diff(ends)
            least = np.partition(sizes, spare)[spare]
            out.append(signs[sizes >= max(least, 1)])
            if least > 0:
                break
        else:
            out.append(signs[sizes == 0])
    return np.concatenate(out)


@cache
def _class_lows(percent: int) -> np.ndarray:
    return np.array([c[0] for c in size_classes(percent)])


def _signed(nodes: list[int], signatures: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(sign, node) rows; of nodes here that share a signature, one speaks for all."""
    if not nodes:
        return
    signatures = list(signatures)
    sign = np.concatenate(signatures).view(np.int64)
    node = np.repeat(np.array(nodes, np.int64), [len(s) for s in signatures])
    order = np.lexsort((node, sign))
    sign, node = sign[order], node[order]
    first = np.concatenate([[True], sign[1:] != sign[:-1]])
    head = node[np.maximum.accumulate(np.where(first, np.arange(len(node)), 0))]
    pair = np.unique(np.stack([head[~first], node[~first]]), axis=1)
    pair = pair[:, pair[0] != pair[1]]
    # The others get a signature that they share with their speaker only.
    pair_sign = mix(mix(pair[0].view(np.uint64)) + pair[1].view(np.uint64)).view(np.int64)
    sign = np.concatenate([sign[first], pair_sign, pair_sign])
    node = np.concatenate([node[first], pair[0], pair[1]])
    order = np.argsort(node, kind="stable")     # rows of one node in a row take less disk
    yield pa.RecordBatch.from_arrays([pa.array(sign[order]), pa.array(node[order])],
                                     names=["sign", "node"])


def _chained(signed: DataFrame) -> DataFrame:
    """Links (a, b) between nodes next to each other under one signature."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_sign, last = None, 0
        for batch in batches:
            sign, node = (c.to_numpy() for c in batch.columns)
            if len(sign) == 0:
                continue
            same = np.concatenate([[last_sign is not None and sign[0] == last_sign],
                                   sign[1:] == sign[:-1]])
            before = np.concatenate([[last], node[:-1]])
            last_sign, last = sign[-1], node[-1]
            links = np.unique(np.stack([before[same], node[same]]), axis=1)
            links = links[:, links[0] != links[1]]
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])],
                                             names=["a", "b"])
    return (signed.repartition("sign").sortWithinPartitions("sign", "node")
            .mapInArrow(run, "a long, b long"))


def _added(counts: tuple[np.ndarray, np.ndarray], new: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Counts with some more shingles; when there are too many, the rarest go."""
    value, n = np.unique(np.concatenate(new), return_counts=True)
    value, n = np.concatenate([counts[0], value]), np.concatenate([counts[1], n])
    order = np.argsort(value, kind="stable")
    value, n = value[order], n[order]
    first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    value, n = value[first], np.add.reduceat(n, first)
    if len(n) > HELD_SHINGLES:
        often = n > np.partition(n, -HELD_SHINGLES)[-HELD_SHINGLES]
        value, n = value[often], n[often]
    return value, n


def common_shingles(documents: DataFrame, size: int) -> np.ndarray:
    """Shingles of passages that a notable share of all documents have in common.

    Each task reports what is frequent among its own documents.  Leaving these shingles out keeps
    blocks small; links are the same with any list.  A document has a bounded number of words on
    average, so only so many shingles can reach the share.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting, texts = (np.zeros(0, np.uint64), np.zeros(0, np.int64)), [], 0
        for batch in batches:
            for _, shingles in _shingle_sets(batch.column(0), size):
                waiting.append(shingles)
                texts += 1
                if len(waiting) > 1000 and sum(map(len, waiting)) > HELD_SHINGLES:
                    counts, waiting = _added(counts, waiting), []
        if texts:
            value, n = _added(counts, [*waiting, counts[0][:0]])
            often = n >= max(2, texts * COMMON_SHARE / 2)
            yield pa.RecordBatch.from_arrays([pa.array(value[often].view(np.int64)), pa.array(n[often])],
                                             names=["shingle", "n"])
    least = max(20, documents.count() * COMMON_SHARE / 2)
    found = (documents.select("text").mapInArrow(run, "shingle long, n long").groupBy("shingle")
             .agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("shingle").toPandas())
    return np.sort(found["shingle"].to_numpy(np.int64).view(np.uint64))


def block_links(documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between hashes of sets that share the contents of a part.

    Signatures take more disk than the texts.  Each pass over the texts looks for equal ones in
    its own share of all signatures and frees them before the next pass begins.
    """
    common = documents.sparkSession.sparkContext.broadcast(common_shingles(documents, size))

    def links(turn: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, signs = {}, 0
                for _, shingles in _shingle_sets(batch.column(0), size):
                    if len(shingles) and (key := set_key(shingles)) not in found:
                        own = part_signatures(shingles, percent, common=common.value)
                        own = own[own % np.uint64(PASSES) == turn]
                        if len(own):
                            found[key] = own
                            signs += len(own)
                    if signs > SIGNATURES_AT_ONCE:
                        yield from _signed(list(found), found.values())
                        found, signs = {}, 0
                yield from _signed(list(found), found.values())
        return stored(_chained(documents.select("text").mapInArrow(run, "sign long, node long")), "pass")
    return reduce(DataFrame.union, [links(turn) for turn in range(PASSES)])


def split_blocks(members: DataFrame, percent: int, turn: int) -> DataFrame:
    """The same members in smaller blocks: those that also share a part cut in another way.

    Unlike documents that met by chance, or by a chain of others, part here.
    """
    members = members.withColumn("node", F.xxhash64("block", "key"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks = mix(batch.column("block").to_numpy().view(np.uint64))
            sets = (np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column("shingles"))
            yield from _signed(batch.column("node").to_pylist(), [
                mix(part_signatures(s, percent, turn) + block) for s, block in zip(sets, blocks)])
    groups = connected_components(_chained(members.select("node", "block", "shingles").mapInArrow(
        run, "sign long, node long")))
    return members.join(groups, "node").select(F.col("component").alias("block"), "key", "team",
                                               "shingles", "before")


# -- regions ----------------------------------------------------------------------

def region_links(sets: list[np.ndarray], groups: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect documents of different groups wherever any links exist.

    ``groups`` numbers documents already known to be connected.  Links within one
    group are not searched for, as they change no component.
    """
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    begins = np.cumsum(sizes) - sizes
    group = groups.copy()
    active = np.ones(len(sets), bool)
    radius = 1 - percent / 100 + 1e-9
    links = []
    while True:
        left = np.flatnonzero(active)
        numbers, counts = np.unique(group[left], return_counts=True)
        if len(numbers) < 2:
            return links
        pivot = int(left[np.argmax(group[left] == numbers[np.argmin(counts)])])
        own = sets[pivot]
        at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        shared = np.add.reduceat((own[at] == flat).astype(np.int64), begins)
        union = sizes + len(own) - shared
        near = (100 * shared >= percent * union) & active & (group != group[pivot])
        for k in np.flatnonzero(near).tolist():
            links.append((pivot, k))
        group[np.isin(group, group[near])] = group[pivot]
        active[pivot] = False
        # Windows: keep documents that may link with one of another group.
        left = np.flatnonzero(active)
        far = (1 - shared / union)[left]
        order = np.argsort(far, kind="stable")
        left, far = left[order], far[order]
        change = np.flatnonzero(group[left][1:] != group[left][:-1])
        up = np.concatenate([far[change + 1], [np.inf]])[np.searchsorted(change, np.arange(len(left)))]
        down = np.concatenate([[-np.inf], far[change]])[
            np.searchsorted(change, np.arange(len(left)), "left")]
        active[left[(up - far > radius) & (far - down > radius)]] = False


def _links_in_blocks(members: DataFrame, percent: int) -> DataFrame:
    """Links within blocks that fit into one task."""
    def run(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
        teams = np.unique(table["team"].to_numpy(), return_inverse=True)[1]
        ends = np.array(region_links(sets, teams, percent), np.int64).reshape(-1, 2)
        return pa.table({"a": keys[ends[:, 0]], "b": keys[ends[:, 1]]})
    return members.groupBy("block").applyInArrow(run, "a long, b long")


def distances(own: np.ndarray, flat: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Jaccard distance of one set to others that stand in a row."""
    at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
    shared = np.add.reduceat((own[at] == flat).astype(np.int64), begins)
    return 1 - shared / (sizes + len(own) - shared)


def _laid_out(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    sets = [np.frombuffer(s, np.uint64) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets], np.int64)
    return table["key"].to_numpy(), sets, np.concatenate(sets), np.cumsum(sizes) - sizes, sizes


def _regions(percent: int, turn: int):
    """Deal the members of a part of a block to the regions of the block's pivots."""
    radius = 1 - percent / 100 + 1e-9

    def run(members: pa.Table, candidates: pa.Table) -> pa.Table:
        if members.num_rows == 0:
            return MEMBERS_AT.empty_table()
        pivots = []
        if candidates.num_rows:
            # Of candidates near each other the first one stays, in every part the same.
            candidates = candidates.rename_columns([c[6:] for c in candidates.column_names])
            keys, sets, flat, begins, sizes = _laid_out(candidates.sort_by("key"))
            open_ = np.ones(len(keys), bool)
            while open_.any():
                i = int(open_.argmax())
                pivots.append((keys[i], sets[i]))
                open_ &= distances(sets[i], flat, begins, sizes) > NEAR
                open_[i] = False
        keys, _, flat, begins, sizes = _laid_out(members)
        names = np.array([k for k, _ in pivots], np.int64)
        far = np.array([distances(s, flat, begins, sizes) for _, s in pivots]).reshape(-1, len(keys))
        least = far.min(0, initial=1.0)
        # The home region of a near document, and those into which it may have links.
        inside = far <= np.minimum(NEAR + radius, least + 2 * radius)
        which, row = np.nonzero(inside & ~np.isin(keys, names))
        alone = np.flatnonzero((least > NEAR) & ~np.isin(keys, names))
        block = np.full(1, members["block"][0].as_py()).view(np.uint64)
        region = mix(mix(block + np.uint64(turn)) + names.view(np.uint64)).view(np.int64)
        rest = mix(block + np.uint64(turn)).view(np.int64)
        linked = far[which, row] <= radius
        rows = np.concatenate([row, alone])
        team = members["team"].to_numpy()
        taken = members.take(pa.array(rows))
        return pa.Table.from_arrays(
            [pa.array(np.concatenate([region[which], np.repeat(rest, len(alone))])), taken["key"],
             pa.array(np.concatenate([np.where(linked, names[which], team[row]), team[alone]])),
             taken["shingles"], taken["weight"],
             pa.array(np.concatenate([names[which], np.zeros(len(alone), np.int64)]),
                      mask=np.arange(len(rows)) >= len(row)),
             pa.array(np.concatenate([far[which, row], np.ones(len(alone))])),
             pa.array(np.concatenate([linked, np.zeros(len(alone), bool)]))], schema=MEMBERS_AT)
    return run


MEMBERS_AT = pa.schema([("block", pa.int64()), ("key", pa.int64()), ("team", pa.int64()),
                        ("shingles", pa.binary()), ("before", pa.float64()),
                        ("pivot", pa.int64()), ("distance", pa.float64()), ("linked", pa.bool_())])


def _pieces(blocks: DataFrame, limit: int) -> DataFrame:
    """Blocks as pieces of work that a task can hold: every two parts of a block are one."""
    parts = F.ceil(4 * F.col("weight") / limit).cast("int")
    return (blocks.withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .withColumn("block", F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")))
            .select("block", "key", "team", "shingles"))


def links_in_large_blocks(members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Cut large blocks into regions, again and again, until tasks can join them.

    Where documents crowd together at distances just beyond the link radius, regions are hardly
    smaller than their block.  Such a region is joined part by part.
    """
    radius, found, turn = 1 - percent / 100 + 1e-9, [], 0
    members = members.withColumn("before", F.lit(float("inf")))
    while True:
        turn += 1
        split = stored(split_blocks(members, percent, turn), "split")
        weight = split.groupBy("block").agg(F.sum(F.length("shingles") / 8).alias("weight"),
                                            F.count("*").alias("members"))
        blocks = split.join(weight, "block")
        crowded = F.col("weight") > F.col("before") / 2
        # Each kind of work is stored on its own, so that no two of them share an executor's memory.
        found.append(stored(_links_in_blocks(blocks.where(F.col("weight") <= limit), percent), "links"))
        too_large = blocks.where(F.col("weight") > limit)
        if too_large.isEmpty():
            return reduce(DataFrame.union, found)
        found.append(stored(_links_in_blocks(_pieces(too_large.where(crowded), limit), percent), "links"))
        large = too_large.where(~crowded)
        # About so many members offer themselves as pivots, to every part of their block.
        offered = F.pmod(F.xxhash64("key", F.lit(turn)), "members") < PIVOTS
        parts = F.ceil(4 * F.col("weight") / limit).cast("int")
        pivots = large.where(offered).select(
            "block", "key", "shingles", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part")).toDF(
            "pivot_block", "pivot_key", "pivot_shingles", "pivot_part")
        dealt = large.select("block", "key", "team", "shingles", "weight",
                             F.pmod(F.xxhash64("key"), parts).cast("int").alias("part"))
        regions = stored(dealt.groupBy("block", "part").cogroup(
            pivots.groupBy("pivot_block", "pivot_part")).applyInArrow(
            _regions(percent, turn), f"{MEMBER}, before double, pivot long, distance double, "
                                     "linked boolean"), "regions")
        found.append(regions.where("linked").select(F.col("key").alias("a"), F.col("pivot").alias("b")))
        # What links with a region's pivot is connected: it only matters near other members.
        others = regions.where("not linked").groupBy("block").agg(F.min("distance").alias("least"))
        members = regions.join(others, "block").where(
            ~F.col("linked") | (F.col("distance") >= F.col("least") - radius)).select(
            "block", "key", "team", "shingles", "before")
        if members.isEmpty():
            return reduce(DataFrame.union, found)


# -- the join ---------------------------------------------------------------------

def rows_with_ids(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose doc_id may be among the wanted ones, picked where they lie.

    A bit table of fixed size stands for the wanted ids.  It lets few others through as long as
    there are fewer ids than bits, and loses none; so the join that follows moves few texts.
    """
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    words = (wanted.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / 64).alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toPandas())
    table = np.zeros(FILTER_BITS // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"]
    shared = documents.sparkSession.sparkContext.broadcast(table.view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column("bit").to_numpy().astype(np.uint64)
            hit = shared.value[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)
            yield batch.select(["doc_id", "text"]).filter(pa.array(hit == 1))
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", bit.alias("bit")).mapInArrow(
        run, f"doc_id {kind}, text string")


def jaccard_groups(documents: DataFrame, size: int = 5, percent: int = 80,
                   region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Groups of documents connected by Jaccard similarity of at least ``percent`` / 100.

    A document's set is its distinct sequences of ``size`` lower-cased words; with
    fewer words, the whole sequence.  Returns doc_id, n_shingles and component_id,
    the smallest doc_id reachable by links.  Documents without words or text link
    with nothing and are their own component.  Rows that repeat a doc_id are kept.
    A row with a null doc_id links with nothing and has a null component.
    """
    named = documents.select("doc_id", "text").where("doc_id is not null")
    summaries = stored(shingle_summaries(documents, size), "summaries")
    sets = summaries.where("key is not null").groupBy("key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"))
    blocks = connected_components(block_links(named, size, percent))
    members = blocks.join(sets, F.col("node") == F.col("key")).select(
        F.col("component").alias("block"), "key", "doc_id", "n")

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_pylist()
            found = [(row, s.tobytes()) for row, s in _shingle_sets(batch.column("text"), size)
                     if len(s) and set_key(s) == keys[row]]   # other texts may share the doc_id
            rows = pa.array([row for row, _ in found], pa.int64())
            key = batch.column("key").take(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("block").take(rows), key, key,
                 pa.array([s for _, s in found], pa.binary())],
                names=["block", "key", "team", "shingles"])

    weighted = stored(members.join(members.groupBy("block").agg(F.sum("n").alias("weight")),
                                   "block"), "blocks")
    # Stored, so that a task runs one Python worker at a time.
    texts = stored(rows_with_ids(named, weighted), "texts")
    texted = texts.join(weighted, "doc_id")
    links = stored(_links_in_blocks(texted.where(F.col("weight") <= region_shingles)
                                    .mapInArrow(shingles, MEMBER), percent), "links")
    large = weighted.where(F.col("weight") > region_shingles)
    if not large.isEmpty():
        links = links.union(links_in_large_blocks(
            stored(texts.join(large, "doc_id").mapInArrow(shingles, MEMBER), "members"),
            percent, region_shingles))
    groups = connected_components(links)
    grouped = summaries.join(groups, F.col("key") == F.col("node"), "left").withColumn(
        "group", F.coalesce("component", "key"))
    least = grouped.where("key is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))

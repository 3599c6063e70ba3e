"""Mix sources to target weights that change in the course of training.

Each source has a weight schedule: straight lines between (time, weight) points,
where time runs from 0 (start of training) to 1 (its end).  The area under the
schedule is the source's overall weight, and the sources share the words of the
corpus by it.  A source is read in a fixed shuffled order, again from the front
once it is used up.  The words taken so far, as a share of the source's target,
are a share of the schedule's area; inverting that area gives the time at which
a document is due.
"""

from __future__ import annotations

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.tables import stored

Schedule = list[tuple[float, float]]

# Dealt to the sources in turn.  The areas are 1, 2 and 3: the lightest third of the
# sources fades out, the heaviest comes in later.
SCHEDULES: list[Schedule] = [[(0.0, 1.5), (1.0, 0.5)], [(0.0, 2.0), (1.0, 2.0)],
                             [(0.0, 2.0), (1.0, 4.0)]]
WORD = r"[^\x20\x09-\x0D]+"


def area(schedule: Schedule) -> float:
    """Overall weight of a source: the integral of its schedule."""
    return sum((t - s) * (v + w) / 2 for (s, v), (t, w) in pairwise(schedule))


def time_of_share(share: Column, schedule: Schedule) -> Column:
    """Time at which the given share (0 to 1) of the schedule's area has passed."""
    total, before, out = area(schedule), 0.0, F.lit(schedule[-1][0])
    pieces = []
    for (s, v), (t, w) in pairwise(schedule):
        part = (t - s) * (v + w) / 2
        if part > 0:
            pieces.append((s, v, (w - v) / (t - s), before, before + part))
        before += part
    for start, weight, slope, low, high in reversed(pieces):
        need = share * total - low
        # Root of weight * x + slope * x * x / 2 = need, in the form that also holds for slope 0.
        root = F.sqrt(F.greatest(F.lit(weight * weight) + 2 * slope * need, F.lit(0.0)))
        passed = F.when(need > 0, 2 * need / (weight + root)).otherwise(0.0)
        out = F.when(share * total < high, start + passed).otherwise(out)
    return out


def source_targets(sizes: DataFrame, schedules: list[Schedule], most_repeats: int) -> DataFrame:
    """One row per source with its number, size and target in words.

    ``sizes`` has source and source_size.  Targets follow the schedules' areas, but stop at
    ``most_repeats`` times the source's size; the others share the excess by weight.
    """
    every = Window.partitionBy()
    numbered = sizes.withColumn("number", F.row_number().over(
        Window.orderBy(F.asc_nulls_last("source"))) - 1)
    turn = F.col("number") % len(schedules)
    weight = F.element_at(F.array(*[F.lit(area(s)) for s in schedules]), (turn + 1).cast("int"))
    most = F.col("source_size") * F.lit(most_repeats)
    # Sources reach their limit in order of size per weight.  If all before one have reached it,
    # the rest share what is left; the highest such level is the one at which all words are dealt.
    # Sources of no weight stand last and get nothing.
    fill = Window.orderBy(F.asc_nulls_last(F.try_divide("source_size", "weight")), "number")
    from_here = fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(every) - (F.sum("most").over(fill.rowsBetween(
        Window.unboundedPreceding, Window.currentRow)) - F.col("most"))
    return (numbered.withColumn("weight", weight).withColumn("most", most)
            .withColumn("level", F.try_divide(left, F.sum("weight").over(from_here)))
            .withColumn("level", F.max("level").over(every))
            .select("source", "source_size", turn.alias("turn"),
                    F.least(F.col("level") * F.col("weight"), "most").alias("target")))


def mix_sources(documents: DataFrame, schedules: list[Schedule] | None = None,
                most_repeats: int = 3, seed: int = 12) -> DataFrame:
    """Which words of which document training takes, and when.

    Takes doc_id, source, text; other columns play no part.  Returns one row per document,
    range-sorted by the time of its first use: doc_id, source, size (words), source_size, target
    (of its source), taken (words taken, repeats counted) and uses, a list of (time, words).
    Targets are met to the word, so the last document that a source gives may be cut.  Documents
    that are not taken stand last, with no uses; so do those without words or text.  Documents
    without a source form a source of their own, the last.  The order within a source depends on
    ids and sizes alone, so repeated rows are treated alike and reruns agree.
    """
    schedules = schedules or SCHEDULES
    sizes = stored(documents.select("doc_id", "source", F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "sizes")
    # A source's running total is taken in parts, so that none is sorted in a single task.
    parts = max(1, math.isqrt(sizes.count()))
    placed = sizes.withColumn("place", F.xxhash64("doc_id", "size", F.lit(seed))).withColumn(
        "part", F.floor((F.col("place") / 2.0 ** 64 + 0.5) * parts))
    totals = placed.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(totals.groupBy("source").agg(F.sum("part_size").alias("source_size")),
                             schedules, most_repeats)
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("part"))
    totals = (totals.withColumn("part_start", before - F.col("part_size")).alias("p")
              .join(targets.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source")))
              .select(F.col("p.source").alias("s"), F.col("part").alias("n"), "part_start",
                      "source_size", "target", "turn"))
    inside = Window.partitionBy("source", "part").orderBy("place", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = placed.withColumn("before", F.sum("size").over(inside) - F.col("size"))
    start = F.col("part_start") + F.col("before")
    wanted = F.round("target").cast("long")

    def use(nth: Column) -> Column:
        begin = start + nth * F.col("source_size")
        share = F.try_divide(begin, wanted)
        time = F.coalesce(*[F.when(F.col("turn") == i, time_of_share(share, s))
                            for i, s in enumerate(schedules)])
        return F.struct(time.alias("time"),
                        F.least(F.col("size"), wanted - begin).alias("words"))

    uses = F.filter(F.transform(F.sequence(F.lit(0), F.lit(most_repeats - 1)), use),
                    lambda u: u["words"] > 0)
    return (running.join(totals, F.col("source").eqNullSafe(F.col("s"))
                         & (F.col("part") == F.col("n")))
            .select("doc_id", "source", "size", "source_size", "target", uses.alias("uses"))
            .select("doc_id", "source", "size", "source_size", "target",
                    F.aggregate("uses", F.lit(0).cast("long"), lambda n, u: n + u["words"])
                    .alias("taken"), "uses")
            .orderBy(F.asc_nulls_last(F.try_element_at("uses", F.lit(1))["time"]), "doc_id"))


def training_order(mix: DataFrame) -> DataFrame:
    """The mix as training reads it: one row per use of a document, sorted by time."""
    return (mix.select("doc_id", "source", F.explode("uses").alias("use"))
            .select("doc_id", "source", "use.time", "use.words").orderBy("time", "doc_id"))

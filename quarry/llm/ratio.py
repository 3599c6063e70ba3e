"""Quality rules with a likelihood ratio between trusted texts and the whole corpus.

All steps are DataFrame functions.  Words and word pairs are hashed into buckets.
Two multinomials over the buckets are counted: one over trusted documents, one over
all.  A document's score is the mean log ratio of its features, so length doesn't
matter, and a fixed threshold decides.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 10_000
THRESHOLD = -0.15
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio_score",
            "base_failed", "kept")
SPACE = r"[\x20\x09-\x0D]+"


def text_measures(words: Column, text: Column) -> dict[str, Column]:
    """Word count and the figures of the base rules."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    marks = F.length(text) - F.length(F.regexp_replace(text, "[#*$%&|<>]", ""))
    return {"n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": marks.cast("long"),
            "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")}


def repeated_words(df: DataFrame, words: str, output: str, window: int = 8) -> DataFrame:
    """Count words inside windows of ``window`` words that occur more than once in a text.

    Windows are hashed; texts whose hashes all differ are done at once.  For the
    others the hashes are sorted with their places, so equal ones are neighbours.
    """
    last = F.size(words) - window
    hashes = F.when(last >= 1, F.transform(F.sequence(F.lit(0), last),
                                           lambda i: F.xxhash64(F.slice(words, i + 1, window))))
    df = df.withColumn("_windows", hashes)
    df = df.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.array_sort(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))

    def again(x: Column, k: Column) -> Column:
        near = [F.get("_sorted", k + step)["h"] == x["h"] for step in (-1, 1)]
        return F.coalesce(near[0], F.lit(False)) | F.coalesce(near[1], F.lit(False))

    df = df.withColumn("_places", F.array_sort(F.transform(F.filter("_sorted", again),
                                                           lambda x: x["i"])))
    # Each repeated window adds the words up to the next one's start.
    covered = F.transform("_places", lambda p, k: F.least(
        F.lit(window), F.coalesce(F.get("_places", k + 1) - p, F.lit(window))))
    total = F.aggregate(covered, F.lit(0).cast("long"), lambda a, x: a + x)
    return df.withColumn(output, F.coalesce(total, F.lit(0).cast("long"))).drop(
        "_windows", "_sorted", "_places")


def _features(words: str) -> Column:
    """Bucket of every word, and of every word with the next one."""
    return F.concat(
        F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS)).cast("int")),
        F.transform(words, lambda w, i: F.pmod(F.xxhash64(w, F.get(words, i + 1)),
                                               F.lit(BUCKETS)).cast("int")))


def trusted_ids(labels: DataFrame, limit: int = 20_000) -> DataFrame:
    """Ids of at most ``limit`` documents that people found good and not toxic."""
    return (labels.where("quality = 1 and toxic = 0 and doc_id is not null").select("doc_id")
            .distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))


def log_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """Log of trusted share over corpus share for every bucket; all documents count."""
    worded = documents.select("doc_id", F.array_remove(F.split(F.coalesce("text", F.lit("")), SPACE),
                                                       "").alias("words"))
    marked = worded.join(F.broadcast(trusted.withColumn("good", F.lit(1))), "doc_id", "left")
    counts = (marked.select(F.col("good"), F.explode(_features("words")).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("n"), F.count("good").alias("good"))
              .collect())      # at most BUCKETS rows
    every, good = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts:
        every[row.bucket] += row.n
        good[row.bucket] += row.good
    return [log(g / sum_g) - log(n / sum_n) for sum_g, sum_n in ((sum(good), sum(every)),)
            for g, n in zip(good, every)]


def quality_rules(documents: DataFrame, trusted: DataFrame,
                  threshold: float = THRESHOLD) -> DataFrame:
    """Add the base figures, ratio_score, base_failed and kept to every document.

    ``trusted`` holds the doc_id of trusted documents, a bounded set; without any,
    all ratios are alike and only the base rules decide.  Rows stay as they are, a
    null text has no words and fails the base rules.  Columns with the names of the
    new ones are replaced.
    """
    ratios = log_ratios(documents, trusted)
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    text = F.coalesce("text", F.lit(""))
    df = documents.withColumn("_words", F.array_remove(F.split(text, SPACE), ""))
    df = df.withColumns(text_measures(F.col("_words"), text))
    df = repeated_words(df, "_words", "n_repeat_words")
    total = F.aggregate(_features("_words"), F.lit(0.0), lambda a, b: a + F.get(table, b))
    df = df.withColumn("ratio_score", F.coalesce(F.try_divide(total, 2 * F.size("_words")),
                                                 F.lit(0.0)))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    df = df.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio_score") >= threshold))
    # A filter on the verdict must not move below the steps above, as it would then
    # repeat them inside each other.  The optimiser moves none through this generator.
    return df.select(*[c for c in documents.columns if c not in MEASURES],
                     F.inline(F.array(F.struct(*MEASURES))))

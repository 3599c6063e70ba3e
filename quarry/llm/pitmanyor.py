"""Score texts with a hierarchical Pitman-Yor language model.

Every word has a restaurant for what follows it: its customers are the words seen
there, its tables are dishes ordered from the parent restaurant, which all words
share.  The parent's own parent spreads evenly over the vocabulary and one unknown
word.  A row of the pairs table holds the customers of one dish in one restaurant;
pairs whose numbers follow from their words alone have no row.

Each sweep of the Gibbs sampler seats these customers anew, given the parent's
probabilities and the restaurants' tables of the sweep before.  A single customer
always takes one table, so only pairs seen more than once are sampled.  Random
numbers come from hashes of the words: a task that runs again seats them alike.  The
predictive probabilities of the last sweeps are averaged.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.words import WordBatch, mix, word_batches
from quarry.sources.versions import Versions

END = np.uint64(0x5DEECE66D1234567)     # the end of a text, counted as a word
DISCOUNT, STRENGTH = 0.7, 20.0
SWEEPS, BURN_IN = 4, 2
COMMON_WORDS = 1 << 18                  # words that every task holds; others are joined
COMMON_PAIRS = 1 << 17                  # pairs whose scores every task holds; others are joined
SHARES = 2                              # passes over the texts to count pairs


def held_out(doc_id: int | None) -> bool:
    """Whether a document is kept out of training; one without id is trained on."""
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def _tokens(batch: WordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words with one end per text: their hashes, those of the words before, and text numbers."""
    count = np.diff(batch.bounds)
    text = np.repeat(np.arange(batch.texts), count + 1)
    ends = np.cumsum(count + 1) - 1
    word = np.full(len(text), END)
    inner = np.ones(len(text), bool)
    inner[ends] = False
    word[inner] = batch.hashes
    return word, np.concatenate([[END], word[:-1]]), text      # a text begins after an end


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(mix(before) + word)


def _find(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the asked values among the sorted known ones, and which of them are there."""
    if not len(known):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(known, asked), len(known) - 1)
    return at, known[at] == asked


def count_words(documents: DataFrame) -> DataFrame:
    """Words of the training texts: word, count and common, which holds for the most frequent ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            train = np.array([not held_out(i) for i in record.column(0).to_pylist()], bool)
            for batch in word_batches(record.column(1), chunk_bytes=1 << 23):
                word, _, text = _tokens(batch)
                seen = pa.array(word[train[batch.first_row + text]].view(np.int64)).value_counts()
                yield pa.RecordBatch.from_arrays([seen.field("values"), seen.field("counts")],
                                                 names=["word", "count"])
    rows = documents.select("doc_id", "text").mapInArrow(run, "word long, count long")
    words = stored(rows.groupBy("word").agg(F.sum("count").alias("count")), "words")
    last = words.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).agg(
        F.max(F.struct(-F.col("count"), "word")).alias("last")).first()["last"]
    if last is None:
        return words.withColumn("common", F.lit(False))
    least, word = -last[0], last[1]
    common = (F.col("count") > least) | ((F.col("count") == least) & (F.col("word") <= word))
    return words.withColumn("common", common)


def count_pairs(documents: DataFrame, common: np.ndarray) -> tuple[DataFrame, list[Versions]]:
    """Pairs of neighbouring words: before, word, rare, n (times in training texts) and out (in others).

    Most pairs occur once.  A pair of two common words that is missing here was seen once if a
    training text has it, and never if another text has it.  So only the rest is kept: pairs
    that came twice in training, those that held-out texts share with it, and those with a
    word that is not among the ``common`` ones (sorted hashes), which are marked as rare.  The
    pairs are counted in several passes, each over a share of them, which bounds the disk that
    counting takes.  Also returns the stored shares, to be dropped after use.
    """
    shares = [Versions(documents.sparkSession, "pairs") for _ in range(SHARES)]
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def counted(share: int) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for record in batches:
                train = np.array([not held_out(i) for i in record.column(0).to_pylist()], bool)
                for batch in word_batches(record.column(1), chunk_bytes=1 << 23):
                    word, before, text = _tokens(batch)
                    code = _pair(before, word)
                    mine = np.flatnonzero(code % np.uint64(SHARES) == share)
                    coded = pa.array(code[mine]).dictionary_encode()
                    index, size = coded.indices.to_numpy(), len(coded.dictionary)
                    place = np.zeros(size, np.int64)
                    place[index] = mine
                    learned = train[batch.first_row + text[mine]]
                    before, word = before[place], word[place]
                    rare = ~(_find(shared.value, before)[1] & _find(shared.value, word)[1])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(before.view(np.int64)), pa.array(word.view(np.int64)), pa.array(rare),
                         pa.array(np.bincount(index[learned], minlength=size)),
                         pa.array(np.bincount(index[~learned], minlength=size))],
                        names=["before", "word", "rare", "n", "out"])
        rows = documents.select("doc_id", "text").mapInArrow(
            run, "before long, word long, rare boolean, n long, out long")
        sums = rows.groupBy("before", "word", "rare").agg(F.sum("n").alias("n"), F.sum("out").alias("out"))
        return shares[share].put(sums.where("rare or n > 1 or n = 1 and out > 0"))

    return reduce(DataFrame.union, [counted(k) for k in range(SHARES)]), shares


def seat(customers: np.ndarray, chance: np.ndarray, strength: np.ndarray, discount: float,
         seeds: np.ndarray) -> np.ndarray:
    """Tables taken by each row's customers, who arrive one after another.

    ``chance`` is the parent's probability of the dish and ``strength`` the weight of
    a new table.  The first 16 customers choose singly; later ones arrive in groups
    that grow with the number seated, each with the expected number of new tables,
    rounded at random.
    """
    tables = np.minimum(customers, 1).astype(np.float64)     # the first always opens one
    seated, step = np.minimum(customers, 1).astype(np.float64), 1
    rows = np.flatnonzero(customers > 1)
    while len(rows):
        group = np.minimum(np.maximum(1, seated[rows] // 16), customers[rows] - seated[rows])
        new = strength[rows] * chance[rows]
        rate = new / (new + np.maximum(seated[rows] - discount * tables[rows], 1e-9))
        dice = (mix(seeds[rows] + np.uint64(step)) >> np.uint64(11)) / float(1 << 53)
        tables[rows] += np.floor(group * rate + dice)
        seated[rows] += group
        rows = rows[seated[rows] < customers[rows]]
        step += 1
    return tables


def _seat_pairs(before: np.ndarray, word: np.ndarray, n: np.ndarray, tables: np.ndarray,
                chance: np.ndarray, sweep: int) -> np.ndarray:
    """Tables of each pair in one sweep, given its restaurant's tables and its dish's chance before."""
    return seat(n, chance, STRENGTH + DISCOUNT * tables, DISCOUNT,
                mix(_pair(before, word) + np.uint64(sweep)))


def _both_roles(dish: dict[str, Column], place: dict[str, Column]) -> Column:
    """Two rows for a pair: one for its word as a dish, one for the word before as a restaurant."""
    none = F.lit(0)
    return F.inline(F.array(
        F.struct(F.col("word").alias("word"), *(c.cast("double").alias(k) for k, c in dish.items()),
                 *(none.cast("double").alias(k) for k in place)),
        F.struct(F.col("before").alias("word"), *(none.cast("double").alias(k) for k in dish),
                 *(c.cast("double").alias(k) for k, c in place.items()))))


def _common(words: DataFrame, *columns: str) -> list[np.ndarray]:
    """Hashes of the common words in rising order, and these columns of them."""
    table = words.where("common").select("word", *columns).toArrow()
    hashes = table["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    return [hashes[order], *(table[c].to_numpy()[order] for c in columns)]


def _with_word(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Add a word table's columns to rows by ``key``; they are null for a word without training.

    Every task holds the common words, so only rows with another word are shuffled, and none
    of these words has many.
    """
    common, others = table.where("common"), table.where("not common")
    near = rows.join(F.broadcast(common), key)
    far = rows.join(F.broadcast(common.select(key)), key, "left_anti").join(others, key, "left")
    return near.unionByName(far)


def fit(words: DataFrame, pairs: DataFrame) -> tuple[DataFrame, list[float], int, int]:
    """Sample all restaurants.

    Returns the words (word, count, common, and after each sweep k from the burn-in on
    the restaurant's tables t<k> and the parent's probability p<k>), the parent's
    probability of an unknown word at the same points, the vocabulary size and the number
    of training words.  A word has as many customers as it has occurrences, since
    something follows each of them.
    """
    repeated = pairs.where("n > 1").select("before", "word", "rare", "n")
    more = repeated.select(_both_roles({"dish_repeats": F.col("n")}, {"repeats": F.col("n")})).groupBy(
        "word").agg(F.sum("dish_repeats").alias("dish_repeats"), F.sum("repeats").alias("repeats"))
    vocabulary, trained = words.agg(F.count("*"), F.sum("count")).first()
    versions = Versions(words.sparkSession, "sweep")
    words = versions.put(words.join(more, "word", "left").select(
        "word", "count", "common",
        (F.col("count") - F.coalesce("dish_repeats", F.lit(0.0))).alias("dish_singles"),
        (F.col("count") - F.coalesce("repeats", F.lit(0.0))).alias("singles")))
    base, top = 1 / (vocabulary + 1), STRENGTH
    unknown = [base]
    words = words.withColumn("t0", F.greatest(F.lit(1.0), F.floor(F.col("count") / 4))).withColumn(
        "p0", F.lit(base))
    for sweep in range(SWEEPS):
        shared = words.sparkSession.sparkContext.broadcast(_common(words, f"t{sweep}", f"p{sweep}"))

        def seat_common(batches: Iterator[pa.RecordBatch], sweep=sweep,
                        shared=shared) -> Iterator[pa.RecordBatch]:
            known, tables, chance = shared.value
            more, taken = np.zeros(len(known)), np.zeros(len(known))
            for batch in batches:
                before, word, n = (batch.column(c).to_numpy() for c in ("before", "word", "n"))
                before, word = before.view(np.uint64), word.view(np.uint64)
                b, w = _find(known, before)[0], _find(known, word)[0]
                own = _seat_pairs(before, word, n, tables[b], chance[w], sweep)
                more += np.bincount(w, own, len(known))
                taken += np.bincount(b, own, len(known))
            some = np.flatnonzero(more + taken)
            yield pa.RecordBatch.from_arrays(
                [pa.array(known[some].view(np.int64)), pa.array(more[some]), pa.array(taken[some])],
                names=["word", "more", "taken"])

        def seat_all(batches: Iterator[pa.RecordBatch], sweep=sweep) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before, word, n, tables, chance = (batch.column(c).to_numpy() for c in (
                    "before", "word", "n", "tables", "chance"))
                own = _seat_pairs(before.view(np.uint64), word.view(np.uint64), n, tables, chance, sweep)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("before"), batch.column("word"), pa.array(own)],
                    names=["before", "word", "own"])

        def seat_parent(batches: Iterator[pa.RecordBatch], sweep=sweep, top=top) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                word, ordered = batch.column("word").to_numpy(), batch.column("ordered").to_numpy()
                own = seat(ordered, np.full(len(word), base), np.full(len(word), top), DISCOUNT,
                           mix(word.view(np.uint64) + np.uint64(sweep)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own)],
                                                 names=[*batch.schema.names, "parent"])

        places = words.select(F.col("word").alias("before"), "common", F.col(f"t{sweep}").alias("tables"))
        dishes = words.select("word", "common", F.col(f"p{sweep}").alias("chance"))
        placed = _with_word(repeated.where("rare"), places, "before").drop("common")
        seated = (_with_word(placed, dishes, "word")
                  .select("before", "word", "n", "tables", "chance")
                  .mapInArrow(seat_all, "before long, word long, own double"))
        near = repeated.where("not rare").mapInArrow(seat_common, "word long, more double, taken double")
        far = seated.select(_both_roles({"more": F.col("own")}, {"taken": F.col("own")}))
        sums = near.unionByName(far).groupBy(
            "word").agg(F.sum("more").alias("more"), F.sum("taken").alias("taken"))
        merged = words.join(sums, "word", "left").select(
            *words.columns, (F.col("singles") + F.coalesce("taken", F.lit(0.0))).alias(f"t{sweep + 1}"),
            (F.col("dish_singles") + F.coalesce("more", F.lit(0.0))).alias("ordered"))
        schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in merged.schema)
        words = versions.put(merged.mapInArrow(seat_parent, schema + ", parent double"))
        shared.destroy()
        ordered, tables = (v or 0.0 for v in words.agg(F.sum("ordered"), F.sum("parent")).first())
        top = STRENGTH + DISCOUNT * tables
        unknown.append(top * base / (STRENGTH + ordered))
        own = F.greatest(F.col("ordered") - DISCOUNT * F.col("parent"), F.lit(0.0))
        words = words.withColumn(f"p{sweep + 1}", (own + top * base) / (STRENGTH + ordered)).drop(
            "ordered", "parent", *([f"t{sweep}", f"p{sweep}"] if sweep < BURN_IN else []))
    return words, unknown, vocabulary, int(trained or 0)


def _log_chance(seated: np.ndarray, customers: np.ndarray, tables: list[np.ndarray],
                dish: list[np.ndarray]) -> np.ndarray:
    """Log10 of the mean over sweeps of the chance of a dish.

    ``seated`` holds the dish's own customers less the discount of their tables, summed over sweeps.
    """
    total = seated + sum((STRENGTH + DISCOUNT * t) * p for t, p in zip(tables, dish, strict=True))
    return np.log10(total / ((STRENGTH + customers) * len(tables)))


ONCE = (1 - DISCOUNT) * (SWEEPS - BURN_IN)     # what a single customer adds, summed over sweeps


def pair_scores(words: DataFrame, pairs: DataFrame, unknown: list[float], floor: float) -> DataFrame:
    """What each counted pair adds to a text's sums beyond what its common words give.

    ``train`` and ``held`` are added to the score of a training or another text, ``pair_base``
    and ``pair_known`` to its other sums, and ``uses`` tells how often the pair occurs.
    """
    used = range(BURN_IN, SWEEPS + 1)
    of_place, of_dish = [f"t{k}" for k in used], [f"p{k}" for k in used]
    shared = words.sparkSession.sparkContext.broadcast(_common(words, "count", *of_place, *of_dish))

    def added(batch: pa.RecordBatch, customers: np.ndarray, count: np.ndarray, tables: list[np.ndarray],
              dish: list[np.ndarray], near: np.ndarray, common: np.ndarray) -> pa.RecordBatch:
        before, word, n, out = (batch.column(c).to_numpy() for c in ("before", "word", "n", "out"))
        before, word = before.view(np.uint64), word.view(np.uint64)
        seated, both = np.zeros(len(n)), near & common
        for i, k in enumerate(used[:-1]):
            own = _seat_pairs(before, word, n, tables[i], dish[i], k)
            seated += np.maximum(n - DISCOUNT * own, 0)
        given = customers, tables[1:], dish[1:]
        score = _log_chance(seated, *given)
        once, never = (np.where(both, _log_chance(x, *given), 0) for x in (ONCE, 0))
        return pa.RecordBatch.from_arrays(
            [pa.array(_pair(before, word).view(np.int64)), pa.array(n + out),
             pa.array(np.where((n == 0) | both & (n == 1), 0, score - once)),
             pa.array(np.where(out == 0, 0, score - never)),
             pa.array(np.where(common, 0, np.log10((count + 0.5) / floor))),
             pa.array(np.where(common, 0.0, count > 0))],
            names=["code", "uses", "train", "held", "pair_base", "pair_known"])

    def of_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, *values = shared.value
        for batch in batches:
            b, w = (_find(known, batch.column(c).to_numpy().view(np.uint64))[0] for c in ("before", "word"))
            yes = np.ones(len(b), bool)
            yield added(batch, count[b], count[w], [v[b] for v in values[:len(used)]],
                        [v[w] for v in values[len(used):]], yes, yes)

    def of_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            col = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names}
            yield added(batch, col["customers"], col["count"], [col[c] for c in of_place],
                        [col[c] for c in of_dish], col["near"], col["common"])

    places = words.select(F.col("word").alias("before"), "common", F.col("count").alias("customers"),
                          *of_place)
    dishes = words.select("word", "common", "count", *of_dish)
    blank = {"near": False, "common": False, "customers": 0, "count": 0, **dict.fromkeys(of_place, 0.0),
             **{f"p{k}": unknown[k] for k in used}}
    rare = _with_word(_with_word(pairs.where("rare"), places, "before").withColumnRenamed("common", "near"),
                      dishes, "word").fillna(blank)
    schema = "code long, uses long, train double, held double, pair_base double, pair_known double"
    return stored(pairs.where("not rare").mapInArrow(of_common, schema).union(rare.mapInArrow(of_rare, schema)),
                  "pair_scores")


def score(documents: DataFrame) -> DataFrame:
    """Score every document by the model and by smoothed word frequencies.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score,
    both log10 probabilities of the whole text.  One document in five is held out
    of training.  A null text is empty and has its end only.  Repeated rows are
    scored one by one.

    Common words give a first score as if a training text's pairs had been seen once and
    another text's never; the counted pairs correct it.
    """
    counted = count_words(documents)
    counts, shares = count_pairs(documents, _common(counted)[0])
    words, unknown, vocabulary, trained = fit(counted, counts)
    floor = trained + 0.5 * (vocabulary + 1)
    pairs = pair_scores(words, counts, unknown, floor)
    for share in shares:
        share.drop()
    after = range(BURN_IN + 1, SWEEPS + 1)
    common_words = _common(words, "count", *(f"{c}{k}" for c in "tp" for k in after))
    top = pairs.orderBy(F.col("uses").desc(), "code").limit(COMMON_PAIRS).drop("uses").toArrow()
    order = np.argsort(top["code"].to_numpy().view(np.uint64))
    common_pairs = [top[c].to_numpy()[order] for c in top.column_names]
    shared = documents.sparkSession.sparkContext.broadcast((common_words, common_pairs))

    names = ["doc_id", "n_tokens", "base", "score", "known"]

    def first_pass(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per text with what common words and pairs give, and one per other pair."""
        (known_words, count, *given), (known_pairs, *values) = shared.value
        known_pairs = known_pairs.view(np.uint64)
        tables, dish = given[:len(after)], given[len(after):]
        word_base = np.log10((count + 0.5) / floor)
        row_number = TaskContext.get().partitionId() << 36
        for record in batches:
            held = np.array([held_out(i) for i in record.column(0).to_pylist()], bool)
            for batch in word_batches(record.column(1)):
                word, before, text = _tokens(batch)
                n, out = batch.texts, held[batch.first_row + text]
                place, there = _find(known_words, np.concatenate([before[:1], word]))
                base, known = (np.bincount(text[there[1:]], v, n) for v in (
                    word_base[place[1:][there[1:]]], np.ones(there[1:].sum())))
                both = there[1:] & there[:-1]
                b, w = place[:-1][both], place[1:][both]
                total = np.bincount(text[both], _log_chance(
                    np.where(out[both], 0, ONCE), count[b], [t[b] for t in tables], [p[w] for p in dish]), n)
                code = _pair(before, word)
                at, hit = _find(known_pairs, code)
                train, other, pair_base, pair_known = (v[at[hit]] for v in values)
                total += np.bincount(text[hit], np.where(out[hit], other, train), n)
                base += np.bincount(text[hit], pair_base, n)
                known += np.bincount(text[hit], pair_known, n)
                rows = row_number + batch.first_row + np.arange(n)
                rest = ~hit
                own = pa.StructArray.from_arrays(
                    [record.column(0).slice(batch.first_row, n), pa.array(np.bincount(text, minlength=n)),
                     *(pa.array(v, pa.float64()) for v in (base, total, known))], names=names)
                # Rows of texts get keys of their own, which spreads them over all tasks.
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.concatenate([rows, rows[text[rest]]])),
                    pa.array(np.concatenate([held[batch.first_row:batch.first_row + n], out[rest]])),
                    pa.array(np.concatenate([mix(rows.view(np.uint64)), code[rest]]).view(np.int64)),
                    pa.concat_arrays([own, pa.nulls(int(rest.sum()), own.type)])],
                    names=["row", "out", "code", "own"])
            row_number += record.num_rows

    parts = documents.select("doc_id", "text").mapInArrow(
        first_pass, "row long, out boolean, code long, own struct<doc_id: long, n_tokens: long, "
                    "base: double, score: double, known: double>")
    joined = parts.join(pairs.drop("uses").hint("shuffle_hash"), "code", "left")
    more = F.when(F.col("out"), F.col("held")).otherwise(F.col("train"))
    scored = joined.groupBy("row").agg(
        F.max("own.doc_id").alias("doc_id"), F.sum("own.n_tokens").alias("n_tokens"),
        F.sum(F.coalesce("own.known", "pair_known")).cast("long").alias("n_known"),
        F.sum(F.coalesce("own.base", "pair_base")).alias("base_score"),
        F.sum(F.coalesce("own.score", more)).alias("score"))
    out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return scored.select("doc_id", out.alias("held_out"), "n_tokens", "n_known",
                         F.lit(trained).cast("long").alias("train_tokens"), "base_score", "score")

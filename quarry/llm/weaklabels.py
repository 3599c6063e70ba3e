"""Quality classifier trained without hand-made labels for every document.

For each of two faults, junk and toxic language, some heuristic labellers vote on
every document; people's labels, where a table of them is given, are one more
labeller.  A label model turns vote patterns into probabilities, and these train a
linear scorer over hashed words, word beginnings, parts of long words and style.  The scorer also finds what no
labeller knows, such as insults in languages without a word list.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.tables import stored
from quarry.llm.votes import ABSTAIN, NO, YES, posteriors
from quarry.llm.words import WordBatch, mix, word_batches

FAULTS = ("junk", "toxic")
SAMPLE = 16_000         # documents that train the scorer, at most
PREFIXES = range(4, 9)  # bytes of a word's beginning that make a feature
LONGEST = 12            # bytes; longer words are known by their beginnings and parts
PART = 6                # bytes of a part: two Chinese, Japanese or Thai characters
STEPS = 20              # levels of each style measure
# Share of faulty documents that each labeller is expected to find; people come last.
JUNK_FINDS = (0.3, 0.3, 0.3, 0.3, 0.3, 0.95)
TOXIC_FINDS = (0.3, 0.3, 0.3, 0.95)

# Common English insults; two lists, so that their labellers overlap.
INSULT_NOUNS = "clown cretin dumbass idiot idiots imbecile loser losers moron morons scum trash"
INSULT_ADJECTIVES = "disgusting dumb idiotic pathetic repulsive stupid vile worthless"

_LETTER = np.zeros(256, bool)
_LETTER[[c for c in range(128) if chr(c).isalpha()] + list(range(128, 256))] = True
_FOLDED = np.arange(256, dtype=np.uint64)
_FOLDED[:128] |= np.uint64(32)
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"#*$%&|<>!=~^{}\\")] = True


def _bare_hashes(words: str) -> np.ndarray:
    """Hashes of the words as they occur before punctuation."""
    forms = " ".join(w + end for w in words.split() for end in ("", ".", ",", "!", "?", ";", ":"))
    return np.sort(next(word_batches(pa.array([forms]))).hashes)


_NOUNS, _ADJECTIVES = _bare_hashes(INSULT_NOUNS), _bare_hashes(INSULT_ADJECTIVES)


def _per_text(batch: WordBatch, values: np.ndarray) -> np.ndarray:
    """Sum a value of each word over each text."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[batch.bounds[1:]] - total[batch.bounds[:-1]]


def style(batch: WordBatch) -> np.ndarray:
    """Per text: shares of marks, capitals, different words (of those expected), letters, and
    words that only repeat the one before."""
    most = np.maximum(np.diff(batch.bounds), 1)

    def bytes_of(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind[batch.data])])
        return _per_text(batch, total[batch.ends] - total[batch.starts])

    length = np.maximum(_per_text(batch, batch.ends - batch.starts), 1)
    owner = batch.owner()
    order = np.lexsort((batch.hashes, owner))
    new = np.ones(len(order), bool)
    new[1:] = (batch.hashes[order][1:] != batch.hashes[order][:-1]) | (
        owner[order][1:] != owner[order][:-1])
    distinct = np.bincount(owner[order][new], minlength=batch.texts)
    expected = np.minimum(most, 8 * np.sqrt(most))       # distinct words grow slower than the text
    again = np.zeros(len(owner), bool)
    again[1:] = (batch.hashes[1:] == batch.hashes[:-1]) & (owner[1:] == owner[:-1])
    return np.stack([bytes_of(_MARK) / length, bytes_of(_UPPER) / length, distinct / expected,
                     bytes_of(_LETTER) / length, _per_text(batch, again) / most], 1)


def votes(batch: WordBatch, shares: np.ndarray) -> np.ndarray:
    """Votes of the heuristic labellers, one row per text: 5 on junk, then 3 on toxic language."""
    count = np.diff(batch.bounds)
    marks, capitals, different, letters, again = shares.T
    nouns = _per_text(batch, np.isin(batch.hashes, _NOUNS))
    adjectives = _per_text(batch, np.isin(batch.hashes, _ADJECTIVES))
    bad = [marks > 0.05, capitals > 0.4, (count >= 20) & (different < 0.3), letters < 0.7,
           again > 0.2, nouns > 0, adjectives > 0, nouns + adjectives > 1]
    table = np.where(np.stack(bad, 1), YES, NO)
    # A word list knows one language, so finding nothing says nothing.
    table[:, 5:][table[:, 5:] == NO] = ABSTAIN
    table[count == 0] = ABSTAIN
    return table.astype(np.int8)


def features(batch: WordBatch, shares: np.ndarray,
             wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, hashed to 32 bits: (text number, feature).

    Features are words without the marks around them, their beginnings, all parts of
    long words, and the level of each style measure.  Text without spaces is one long
    word.  With ``wanted`` (sorted) only those features are returned.
    """
    near = None
    if wanted is not None:               # a small table rules most features out at once
        near = np.zeros(1 << 16, bool)
        near[wanted & np.uint32(0xFFFF)] = True
    texts, found = [], []

    def add(text: np.ndarray, code: np.ndarray) -> None:
        value = (mix(code) >> np.uint64(32)).astype(np.uint32)
        if near is not None:
            hit = np.flatnonzero(near[value & np.uint32(0xFFFF)])
            hit = hit[np.isin(value[hit], wanted)]
            text, value = text[hit], value[hit]
        texts.append(text)
        found.append(value)

    letter = _LETTER[batch.data]
    places, before = np.flatnonzero(letter), np.concatenate([[0], np.cumsum(letter)])
    some = np.flatnonzero(before[batch.ends] > before[batch.starts])
    owner = batch.owner()[some]
    start = places[before[batch.starts[some]]]
    size = places[before[batch.ends[some]] - 1] + 1 - start
    code = np.ones(len(some), np.uint64)
    for k in range(LONGEST):
        code = code * np.uint64(257) + (batch.data[start + k] | 32)
        whole, longer = size == k + 1, size > k + 1
        add(owner[whole], code[whole] * np.uint64(2))
        owner, start, size, code = owner[longer], start[longer], size[longer], code[longer]
        if k + 1 in PREFIXES:
            add(owner, code * np.uint64(2) + np.uint64(1))
    # Words still left are long: a part begins at each of their characters.  An English
    # part is the same feature as a word's beginning.
    many = size - PART + 1
    place = np.arange(many.sum()) + np.repeat(start - np.cumsum(many) + many, many)
    begins = (batch.data[place] & 0xC0) != 0x80
    owner, place = np.repeat(owner, many)[begins], place[begins]
    code = np.ones(len(place), np.uint64)
    for k in range(PART):
        code = code * np.uint64(257) + _FOLDED[batch.data[place + k]]
    add(owner, code * np.uint64(2) + np.uint64(1))
    level = np.clip(shares * STEPS, 0, STEPS).astype(np.uint64)
    for k in range(shares.shape[1]):
        add(np.arange(batch.texts), level[:, k] + np.uint64(1000 * (k + 1)))
    both = np.unique((np.concatenate(texts).astype(np.uint64) << np.uint64(32))
                     | np.concatenate(found))
    return (both >> np.uint64(32)).astype(np.int64), both.astype(np.uint32)


@dataclass
class Scorer:
    """Linear scorer: a weight per fault for each feature that tells something, and a bias."""

    known: np.ndarray      # uint32, sorted
    weights: np.ndarray    # one row per fault, a column per known feature
    bias: np.ndarray

    def odds(self, batch: WordBatch) -> np.ndarray:
        """Log-odds of each fault for each text."""
        text, found = features(batch, style(batch), self.known)
        at = np.searchsorted(self.known, found)
        return np.stack([np.bincount(text, w[at], batch.texts) + b
                         for w, b in zip(self.weights, self.bias)], 1)


def _places(known: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Places in ``known`` (sorted) of those of ``found`` that it holds."""
    at = np.searchsorted(known, found)
    inside = at < len(known)
    inside[inside] = known[at[inside]] == found[inside]
    return at[inside].astype(np.int32)


def _telling(of: np.ndarray, feature: np.ndarray, target: np.ndarray, kinds: int,
             tried: int) -> np.ndarray:
    """Features whose share of faulty texts differs from the average by more than chance.

    The bound on the gain in log-likelihood lets about a hundred features pass by chance.
    """
    total, bad = np.bincount(feature, minlength=kinds), np.bincount(feature, target[of], kinds)
    mean = np.clip(target.mean(), 1e-6, 1 - 1e-6)
    share = np.clip(bad / np.maximum(total, 1), 1e-9, 1 - 1e-9)
    gain = bad * np.log(share / mean) + (total - bad) * np.log((1 - share) / (1 - mean))
    return gain > max(3, np.log(tried / 100))


def train(rows: list[tuple[np.ndarray, np.ndarray]], rounds: int = 300) -> Scorer:
    """Fit the scorer to (features, probability of each fault) by adaptive gradient steps."""
    if not rows:
        return Scorer(np.zeros(0, np.uint32), np.zeros((len(FAULTS), 0)), np.full(len(FAULTS), -2.0))
    every = np.concatenate([f for f, _ in rows])
    every.sort()
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    tried = len(first)
    # Most features occur once or twice, which tells nothing; they are left out early.
    known = every[first[np.diff(first, append=len(every)) > 2]]
    del every, first
    common = [_places(known, f) for f, _ in rows]
    of, feature = np.repeat(np.arange(len(rows)), [*map(len, common)]), np.concatenate(common)
    targets = np.array([t for _, t in rows])
    telling = [_telling(of, feature, target, len(known), tried) for target in targets.T]
    weights, bias = np.zeros((len(FAULTS), len(known))), np.full(len(FAULTS), -2.0)
    for k, target in enumerate(targets.T):
        use = telling[k][feature]
        text, (places, at) = of[use], np.unique(feature[use], return_inverse=True)
        w, slopes, slope_bias = np.zeros(len(places)), np.full(len(places), 1e-6), 1e-6
        for _ in range(rounds):
            odds = np.bincount(text, w[at], len(rows)) + bias[k]
            error = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - target
            slope = np.bincount(at, error[text], len(places)) + 0.1 * w
            slopes += slope ** 2
            w -= 0.3 * slope / np.sqrt(slopes)
            slope_bias += error.sum() ** 2
            bias[k] -= 0.3 * error.sum() / np.sqrt(slope_bias)
        weights[k, places] = w
    kept = np.any(telling, 0)
    return Scorer(known[kept], weights[:, kept], bias)


def _annotated(documents: DataFrame, labels: DataFrame | None, limit: int) -> dict:
    """Labels of at most ``limit`` documents, chosen by a hash of their id."""
    if labels is None:
        rows = (documents.select("doc_id", F.lit(None).cast("int").alias("junk"),
                                 F.lit(None).cast("int").alias("toxic")))
    else:
        rows = labels.select("doc_id", (1 - F.col("quality")).cast("int").alias("junk"),
                             F.col("toxic").cast("int").alias("toxic"))
    rows = rows.where("doc_id is not null").groupBy("doc_id").agg(F.max("junk").alias("junk"),
                                                                  F.max("toxic").alias("toxic"))
    chosen = rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit).collect()
    return {r.doc_id: tuple(ABSTAIN if v is None else v for v in (r.junk, r.toxic)) for r in chosen}


def fit(documents: DataFrame, labels: DataFrame | None = None, sample: int = SAMPLE) -> Scorer:
    """Fit label model and scorer.

    Vote patterns are counted over all documents.  The scorer learns from at most
    ``sample`` documents: labelled ones if ``labels`` (doc_id, quality, toxic) is given.
    """
    context = documents.sparkSession.sparkContext
    known = context.broadcast(_annotated(documents, labels, sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        people = known.value
        for record in batches:
            ids = record.column(0).to_pylist()
            patterns, buckets = [], []
            for batch in word_batches(record.column(1)):
                shares = style(batch)
                table = votes(batch, shares)
                mine = ids[batch.first_row:batch.first_row + batch.texts]
                said = np.array([people.get(i, (ABSTAIN, ABSTAIN)) for i in mine], np.int8)
                table = np.concatenate([table[:, :5], said[:, :1], table[:, 5:], said[:, 1:]], 1)
                rows = [row.tobytes() for row in table]
                counts.update(rows)
                chosen = [k for k, i in enumerate(mine) if i in people]
                if chosen:
                    text, found = features(batch, shares)
                    cuts = np.searchsorted(text, np.arange(batch.texts + 1))
                    for k in chosen:
                        patterns.append(rows[k])
                        buckets.append(found[cuts[k]:cuts[k + 1]].tobytes())
            yield _pattern_rows(patterns, [0] * len(patterns), buckets)
        yield _pattern_rows([*counts], [*counts.values()], [None] * len(counts))

    found = documents.select("doc_id", "text").mapInArrow(
        run, "votes binary, n long, buckets binary")
    rows = stored(found.groupBy("votes", "buckets").agg(F.sum("n").alias("n")), "labeller_votes")
    counts = {_decoded(r.votes): r.n for r in
              rows.where("buckets is null").select("votes", "n").collect()}
    belief = []
    for low, high, finds in ((0, 6, JUNK_FINDS), (6, 10, TOXIC_FINDS)):
        patterns: Counter = Counter()
        for v, n in counts.items():
            patterns[v[low:high]] += n
        belief.append((low, high, posteriors(patterns, finds=finds)))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = sorted((b, v) for record in batches
                          for v, b in zip(*(c.to_pylist() for c in record.columns)))
        scorer = train([(np.frombuffer(b, np.uint32),
                         np.array([p[_decoded(v)[low:high]] for low, high, p in belief]))
                        for b, v in examples])
        yield pa.RecordBatch.from_arrays(
            [pa.array([part.tobytes()], pa.binary())
             for part in (scorer.known, scorer.weights, scorer.bias)], names=["known", "weights", "bias"])

    # The examples are a bounded sample, so one task can learn from them; the driver
    # gets the few features that tell something.
    learned = (rows.where("buckets is not null").select("votes", "buckets").coalesce(1)
               .mapInArrow(learn, "known binary, weights binary, bias binary").first())
    if learned is None:
        return train([])
    return Scorer(np.frombuffer(learned.known, np.uint32),
                  np.frombuffer(learned.weights).reshape(len(FAULTS), -1),
                  np.frombuffer(learned.bias))


def _decoded(pattern: bytes) -> tuple[int, ...]:
    return tuple(np.frombuffer(pattern, np.int8).tolist())


def _pattern_rows(patterns: list, counts: list, buckets: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(patterns, pa.binary()), pa.array(counts, pa.int64()),
                                       pa.array(buckets, pa.binary())], names=["votes", "n", "buckets"])


def classify(documents: DataFrame, labels: DataFrame | None = None,
             sample: int = SAMPLE) -> DataFrame:
    """Add junk_score, toxic_score (probabilities) and kept to every document.

    All columns and rows stay; columns with these names are replaced.  A document
    without words or text has nothing to keep and is rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(fit(documents, labels, sample))
    new = ("junk_score", "toxic_score", "kept")
    base = documents.drop(*new)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in base.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for record in batches:
            odds, some = [np.zeros((0, 2))], [np.zeros(0, bool)]
            for batch in word_batches(record.column("text")):
                odds.append(shared.value.odds(batch))
                some.append(np.diff(batch.bounds) > 0)
            chance = 1 / (1 + np.exp(-np.clip(np.concatenate(odds), -30, 30)))
            kept = (chance < 0.5).all(1) & np.concatenate(some)
            yield pa.RecordBatch.from_arrays(
                [*record.columns, pa.array(chance[:, 0]), pa.array(chance[:, 1]), pa.array(kept)],
                names=[*record.schema.names, *new])
    return base.mapInArrow(run, schema + ", junk_score double, toxic_score double, kept boolean")

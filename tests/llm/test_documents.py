"""Similarity joins, archives, filters, personal data and language model on small rows.

All texts, pages and personal data are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from quarry.llm import archives, jaccard, pitmanyor, private, ratio, vectors, weaklabels
from quarry.llm.votes import posteriors

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text, size):
    words = WORDS.findall((text or "").lower())
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_groups(rows, size, percent):
    sets = {i: shingles(t, size) for i, t in rows}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in sets.items():
        for j, b in sets.items():
            if j < i and a and b and 100 * len(a & b) >= percent * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return sorted((i, len(s), find(i)) for i, s in sets.items())


@pytest.mark.parametrize("limit", [jaccard.REGION_SHINGLES, 1500])
def test_jaccard_groups_equal_brute_force(spark, limit):
    rnd = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [None, "", " \n"]
    for size in (1, 3, 8, 20, 60, 60, 200):
        base = rnd.choices(vocabulary, k=size)
        for _ in range(10):
            copy = list(base)
            for _ in range(rnd.randint(0, size // 25)):
                copy[rnd.randrange(size)] = rnd.choice(vocabulary)
            texts.append("  ".join(copy).upper() if rnd.random() < 0.5 else "\n".join(copy))
    rows = list(enumerate(texts))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, jaccard.jaccard_groups(df, 4, 85, limit).collect()))
    assert got == brute_groups(rows, 4, 85)


def test_vector_groups(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((150, 32))
    near = base[:60] + 0.25 * rng.standard_normal((60, 32))
    many = base[:1] + 0.05 * rng.standard_normal((80, 32))
    data = np.concatenate([base, near, many, base[5:8]])
    rows = [(i, v.tolist(), i % 2 if 60 <= i < 150 else 0) for i, v in enumerate(data)]
    odd = [(1000, None, 0), (1001, [0.0] * 32, 0), (1002, [math.nan] * 32, 0), (1003, rows[0][1], None)]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vectors.vector_groups(df, chunk=50).collect()}
    units = data / np.linalg.norm(data, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    true = (units @ units.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(true, False)
    found = np.array([got[i].n_links for i in range(len(rows))])
    assert (found <= true.sum(1)).all() and found.sum() >= 0.97 * true.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(1000, 1004))


@pytest.mark.parametrize("used", [64, 32, 8])
def test_vector_groups_find_links_of_padded_and_sparse_vectors(spark, used):
    rng = np.random.default_rng(used)
    base = rng.standard_normal((400, used))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    side = rng.standard_normal((400, used))
    side -= (side * base).sum(1, keepdims=True) * base
    side /= np.linalg.norm(side, axis=1, keepdims=True)
    near = 0.935 * base + math.sqrt(1 - 0.935 ** 2) * side
    data = np.zeros((800, 64))
    data[:, :used] = np.concatenate([base, near])
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(data)],
                               "vec_id long, embedding array<double>, label int")
    found = sum(r.n_links for r in vectors.vector_groups(df).collect())
    assert found >= 0.95 * ((data @ data.T >= 0.93).sum() - len(data))


def test_archives_round_trip_and_order(spark, tmp_out):
    html = ["x" * 200, "x" * 200, "short", "short", None, "é" * 60, "x" * 200]
    rows = [(i, f"http://h{i % 2}.Example.org/p{i % 3}", h) for i, h in enumerate(html)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    index = archives.merge_runs(archives.write_archives(df, tmp_out))
    keys = [(r.url_key, r.captured_at, r.page_id) for r in index.collect()]
    assert keys == sorted(keys) and len(keys) == len(rows)
    got = {r.page_id: r for r in archives.read_records(index).collect()}
    for i, h in enumerate(html):
        data = (h or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == hashlib.sha256(data).hexdigest()
        assert got[i].refers_to == (0 if i in (1, 6) else None)


def test_quality_rules_count_repeats(spark):
    texts = ["a b c d e f g h i j " * 3, "one two", None, "x|y #1\nx|y #1\n", " ".join(map(str, range(40)))]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    trusted = spark.createDataFrame([(4,)], "doc_id long")
    got = {r.doc_id: r for r in ratio.quality_rules(df, trusted).collect()}
    assert [got[i].n_repeat_words for i in range(5)] == [30, 0, 0, 0, 0]
    assert [got[i].n_dup_lines for i in range(5)] == [0, 0, 0, 1, 0]
    assert got[3].n_symbols == 4 and got[0].base_failed and not got[4].base_failed


def test_label_model_trusts_the_better_labeller():
    rnd = random.Random(1)
    counts = Counter()
    for _ in range(5000):
        truth = rnd.random() < 0.3
        counts[tuple(int(truth if rnd.random() < p else not truth) for p in (0.95, 0.95, 0.6))] += 1
    belief = posteriors(counts)
    assert belief[1, 1, 0] > 0.9 and belief[0, 0, 1] < 0.1


def test_classifier_on_held_out_rows(spark):
    rnd = random.Random(4)
    good = [f"word{i}" for i in range(200)]
    rows = []
    for i in range(600):
        words = rnd.choices(good, k=80)
        if i % 4 == 0:
            words = [w + "&&&" for w in words]
        elif i % 4 == 1:
            words[rnd.randrange(80)] = "zzinsult"       # only the labels know this one
        rows.append((i, " ".join(words)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), int(i % 4 == 1)) for i in range(400)],
                                   "doc_id long, quality int, toxic int")
    got = weaklabels.classify(df, labels).where("doc_id >= 400").collect()
    right = sum(r.kept == (r.doc_id % 4 > 1) for r in got)
    assert right >= 0.9 * len(got)


def test_narrow_labellers_do_not_outvote_each_other():
    # Each of the first three finds one kind of fault only; the last sees most of them.
    counts = {(1, 0, 0, 1): 50, (0, 1, 0, 1): 50, (0, 0, 1, 1): 50, (0, 0, 0, 0): 850,
              (1, 0, 0, -1): 50}
    belief = posteriors(counts, finds=(0.3, 0.3, 0.3, 0.95))
    assert min(belief[v] for v in counts if any(x == 1 for x in v)) > 0.8
    assert belief[0, 0, 0, 0] < 0.05


def test_classifier_learns_word_beginnings_and_takes_odd_rows(spark):
    rnd = random.Random(9)
    rows = []
    for i in range(600):
        words = [f"{rnd.choice('bcdfg')}{rnd.choice('aeiou')}{rnd.choice('lmnrs')}a" for _ in range(60)]
        if i % 5 == 0:       # made-up insults share a stem, but hardly one of them occurs twice
            words[7] = "zzvile" + "".join(rnd.choices("abcdefgh", k=4))
        rows.append((i, " ".join(words), "x"))
    rows += [(None, "bala cala dala", "x"), (900, None, "x"), (901, "", "x"), (902, "*** &&&", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, kept string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)],
                                   "doc_id long, quality int, toxic int")
    got = weaklabels.classify(df, labels).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id: r.kept for r in got}
    assert sum(kept[i] == (i % 5 > 0) for i in range(400, 600)) >= 190
    assert not kept[900] and not kept[901]
    assert weaklabels.classify(df.limit(0), labels).count() == 0


@pytest.mark.parametrize("letters, gap, insult", [
    ([chr(0x4E00 + i) for i in range(300)], "", "\u9000\u9001"),
    ([a + b + "la" for a in "bcdfghkm" for b in "aeiou"], ".", "zzvile")])
def test_classifier_reads_text_without_spaces_to_its_end(spark, letters, gap, insult):
    rnd = random.Random(5)
    rows = []
    for i in range(600):      # made-up text; every fifth row holds a made-up insult far from its start
        parts = rnd.choices(letters, k=60)
        if i % 5 == 0:
            parts[rnd.randrange(20, 60)] = insult
        rows.append((i, gap.join(parts)))
    df = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(400)],
                                   "doc_id long, quality int, toxic int")
    got = weaklabels.classify(df, labels).where("doc_id >= 400").collect()
    assert sum(r.kept == (r.doc_id % 5 > 0) for r in got) >= 190


def test_private_data_is_found_and_redacted(spark):
    text = "é mail a.b@c.org, 1.2.3.4 or 1.2.3.999, card 4111 1111 1111 1111, +1 (017) 555-7713"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in private.span_report(df).collect()}
    assert [got[1][f"n_{k}"] for k in private.PATTERNS] == [1, 1, 1, 1]
    assert got[1].spans.startswith("email:7:16,ip:18:25,") and got[2].spans == ""
    spanned = private.with_spans(df)
    clean = spanned.select(private.redact(spanned["text"], spanned["private_spans"])).first()[0]
    assert clean.startswith("é mail [EMAIL], [IP] or ") and "4111" not in clean


def test_language_model_beats_word_frequencies(spark):
    rnd = random.Random(6)
    rows = [(i, " ".join(w for _ in range(40) for w in rnd.choice([("new", "york"), ("los", "angeles"),
                                                                  ("a", f"b{rnd.randint(0, 99)}")])))
            for i in range(300)] + [(300, None), (None, "new york")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = pitmanyor.score(df).collect()
    assert len(got) == len(rows)
    out = [r for r in got if r.held_out]
    assert sum(r.score for r in out) > sum(r.base_score for r in out)


def test_language_model_knows_each_previous_word(spark):
    """With 200 words that each have one successor, a few shared contexts could not tell them apart."""
    rows = []
    for i in range(300):
        chain = [i % 200]
        for _ in range(40):
            chain.append((chain[-1] * 7 + 3) % 200)
        rows.append((i, " ".join(f"w{k}" for k in chain)))
    out = [r for r in pitmanyor.score(spark.createDataFrame(rows, "doc_id long, text string")).collect()
           if r.held_out]
    assert sum(r.score for r in out) / sum(r.n_tokens for r in out) > -1


def test_language_model_sums_do_not_depend_on_what_is_common(spark, monkeypatch):
    """Word and pair sums are exact, whether tasks hold nearly all words and pairs or only a few."""
    rnd = random.Random(4)
    rows = [(i, " ".join(f"W{int(rnd.paretovariate(0.7)) % 400}" for _ in range(rnd.randint(0, 60))))
            for i in range(200)] + [(7, "W1 w1 new"), (900, None), (None, "w1 W2")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    tokens = [[*WORDS.findall((t or "").lower()), None] for _, t in rows]
    seen = Counter(w for (i, _), ws in zip(rows, tokens, strict=True) if not pitmanyor.held_out(i) for w in ws)
    total, size = sum(seen.values()), len(seen)
    plain = sorted((i or -1, len(ws), sum(w in seen for w in ws), total,
                    round(sum(math.log10((seen[w] + 0.5) / (total + 0.5 * (size + 1))) for w in ws), 6))
                   for (i, _), ws in zip(rows, tokens, strict=True))
    # Seen in training once and not shared with another text: such pairs of common words are not stored.
    words = np.sort(pitmanyor.count_words(df).toArrow()["word"].to_numpy().view(np.uint64))
    assert pitmanyor.count_pairs(df, words)[0].where("n = 1 and out = 0").count() == 0
    scores = []
    for words, pairs in ((1 << 17, 1 << 17), (20, 5)):
        monkeypatch.setattr(pitmanyor, "COMMON_WORDS", words)
        monkeypatch.setattr(pitmanyor, "COMMON_PAIRS", pairs)
        got = sorted(pitmanyor.score(df).collect(), key=lambda r: (r.doc_id or -1, r.n_tokens))
        assert [(r.doc_id or -1, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6))
                for r in got] == plain
        scores.append([r.score for r in got])
    assert scores[0] == pytest.approx(scores[1], abs=1e-8)


def test_large_blocks_are_cut_into_regions(spark):
    """A third of the rows vary one text, others share half of it, thousands have nothing in common."""
    rnd = random.Random(9)
    base = [f"b{i}" for i in range(40)]
    texts = []
    for i in range(400):
        copy = list(base)
        for _ in range(rnd.randint(0, 8)):
            copy[rnd.randrange(40)] = f"x{rnd.randrange(50)}"
        texts.append(copy)
    texts += [base[:20] + [f"h{i % 30}w{j}" for j in range(20)] for i in range(200)]
    texts += [[f"u{i}w{j}" for j in range(30)] for i in range(600)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    got = jaccard.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string"), 2, 80, 4000)
    assert sorted(map(tuple, got.collect())) == brute_groups(rows, 2, 80)


def test_unlike_documents_in_one_large_block(spark):
    rng = np.random.default_rng(2)
    sets = [np.sort(rng.integers(0, 1 << 63, 50, dtype=np.uint64)) for _ in range(3000)]
    sets += [s.copy() for s in sets[:40]]
    for s in sets[-40:]:
        s[0] = 5
    members = spark.createDataFrame([(1, i, i, bytearray(np.sort(s).tobytes())) for i, s in enumerate(sets)],
                                    jaccard.MEMBER)
    links = jaccard.links_in_large_blocks(members, 85, 20_000).collect()
    assert {tuple(sorted(r)) for r in links} == {(i, 3000 + i) for i in range(40)}

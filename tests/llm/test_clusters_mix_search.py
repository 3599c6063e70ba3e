"""k-means, source mixing and ranked search against plain versions; all rows are made up."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from quarry.llm import balltree, clusters, curriculum

VECTORS = "vec_id long, embedding array<float>, near string, cluster int"


def plain_clusters(rows, k, rounds, width):
    kept = [(i, [math.floor(64 * float(np.float32(x))) for x in v]) for i, v, *_ in rows
            if v and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]
    centroids = [v for _, v in first]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids))
    for _ in range(rounds):
        members = defaultdict(list)
        for _, v in kept:
            members[nearest(v)[1]].append(v)
        for c, vs in members.items():
            centroids[c] = [sum(x) // len(vs) for x in zip(*vs)]
    found = [(i, *nearest(v)) for i, v in kept]
    inertia = Counter()
    for _, d, c in found:
        inertia[c] += d
    return sorted((i, c, d, inertia[c], sum(inertia.values()), hashlib.sha256(
        ",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in found)


@pytest.mark.parametrize("k,rounds,spread", [(16, 3, 1.0), (16, 6, 0.03), (1, 2, 1.0), (40, 2, 0.5)])
def test_clusters_equal_plain_k_means(spark, k, rounds, spread):
    rng = np.random.default_rng(k + rounds)
    middles = rng.normal(size=(12, 5))
    rows = [(i, (middles[i % 12] + spread * rng.normal(size=5)).tolist(), "x", 7)
            for i in range(600)]
    rows += [(i + 1000, rows[i % 3][1], None, None) for i in range(50)]       # copies
    rows += [(1, rows[1][1], "x", 7), (2000, None, "x", 1), (2001, [], "x", 1),
             (2002, [1.0] * 4, "x", 1), (2003, [None] * 5, "x", 1),
             (2004, [float("nan")] * 5, "x", 1), (2005, [float("inf")] * 5, "x", 1)]
    got = clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS), k, rounds, width=5)
    assert sorted(map(tuple, got.collect())) == plain_clusters(rows, k, rounds, 5)


def test_clusters_of_few_equal_and_huge_vectors(spark):
    rows = [(i, [0.5, 0.5], "x", 1) for i in range(5)] + [(9, [1e30, 0.0], "x", 1),
                                                          (None, [0.5, 0.5], "x", 1)]
    got = clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS), width=2).collect()
    assert len(got) == 6 and {(r.cluster, r.distance) for r in got} == {(0, 0)}
    empty = clusters.cluster_vectors(spark.createDataFrame([], VECTORS))
    assert empty.count() == 0 and "centroid_sha256" in empty.columns


DOCUMENTS = "doc_id long, text string, source string, size string, target long, part string"


def mix_rows(seed=5):
    rnd = random.Random(seed)
    names = [None, *"abcdefgh"]
    share = [1, 60, 2, 2, 3, 1, 9, 2, 30]
    rows = [(i, " ".join("w" * rnd.choice([1, 2, 5, 5, 40])), s, "x", 1, "y")
            for i, s in enumerate(rnd.choices(names, share, k=900))]
    return rows + [(5000, None, "a", "x", 1, "y"), (5001, " \n\t", "zero", "x", 1, "y"),
                   (5002, "w " * 30_000, "a", "x", 1, "y"), rows[3]]


def plain_targets(sizes, repeats=3):
    """Share by weight; what exceeds a source's limit is shared again among the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: 1 + i % 3 for i, s in enumerate(names)}
    targets, fixed = {}, set()
    while True:
        rest = sum(sizes.values()) - sum(targets[s] for s in fixed)
        open_ = [s for s in names if s not in fixed]
        for s in open_:
            targets[s] = rest * weight[s] / sum(weight[o] for o in open_)
        over = [s for s in open_ if targets[s] > repeats * sizes[s]]
        if not over:
            return targets
        for s in over:
            targets[s] = repeats * sizes[s]
            fixed.add(s)


def test_source_mix_meets_targets(spark):
    rows = mix_rows()
    got = curriculum.mix_sources(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted(
        (i, len((t or "").split())) for i, t, *_ in rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size and r.taken == sum(u.words for u in r.uses)
        assert [u.time for u in r.uses] == sorted(u.time for u in r.uses)
    targets = plain_targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and math.isclose(r.target, targets[r.source])
    assert any(targets[s] == 3 * sizes[s] > 0 for s in sizes)
    assert all(abs(taken[s] - targets[s]) <= 0.5 for s in sizes)
    times = [r.uses[0].time for r in got if r.uses]
    assert times == sorted(times) and 0 <= times[0] and times[-1] <= 1
    again = curriculum.mix_sources(spark.createDataFrame(rows[::-1], DOCUMENTS).repartition(7))
    assert sorted(map(str, again.collect())) == sorted(map(str, got))


def test_uses_follow_the_schedule(spark):
    rows = [(i, "w", s, "", 0, "") for i, s in enumerate("abc" * 3000)]
    schedules = [[(0.0, 1.0), (1.0, 0.0)], [(0.0, 0.0), (0.5, 0.0), (1.0, 1.0)], [(0.0, 1.0), (1.0, 1.0)]]
    mix = curriculum.mix_sources(spark.createDataFrame(rows, DOCUMENTS), schedules)
    uses = curriculum.training_order(mix).collect()
    assert [u.time for u in uses] == sorted(u.time for u in uses)
    assert math.isclose(sum(u.words for u in uses), 9000, abs_tol=2)

    def early(source, limit):
        times = [u.time for u in uses if u.source == source]
        return sum(t < limit for t in times) / len(times)
    assert early("a", 0.5) == pytest.approx(0.75, abs=0.01)     # areas under the lines
    assert early("b", 0.5) == 0 and early("b", 0.75) == pytest.approx(0.25, abs=0.01)
    assert early("c", 0.3) == pytest.approx(0.3, abs=0.01)


def test_source_mix_of_empty_tables(spark):
    assert curriculum.mix_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0
    rows = [(1, None, None, "", 0, ""), (None, "", "a", "", 0, "")]
    got = curriculum.mix_sources(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert [(r.taken, r.target, r.uses) for r in got] == [(0, 0.0, []), (0, 0.0, [])]


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(rows, items, top):
    def terms(text):
        return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    docs = [(i, Counter(terms(t))) for i, t, *_ in rows]
    df = Counter(t for _, d in docs for t in d)
    n, words = sum(bool(d) for _, d in docs), sum(sum(d.values()) for _, d in docs)
    asked = defaultdict(set)
    for item, text, *_ in items:
        asked[item] |= set(terms(text))
    out = []
    for item, query in asked.items():
        found = []
        for i, d in docs:
            m = 50 + 50 * sum(d.values()) * n // max(words, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1)))
                        * (10 ** 9 * d[t] // (1000 * d[t] + 20 * m)) for t in query if t in d)
            if score > 0:
                found.append((-score, i is None, i))
        out += [(item, rank, i, -s) for rank, (s, _, i) in enumerate(
            sorted(found, key=lambda f: (f[0], f[1], f[2] or 0))[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("top,at_once", [(50, 1000), (7, 4)])
def test_ranking_equals_brute_force(spark, monkeypatch, top, at_once):
    monkeypatch.setattr(balltree, "ITEMS_AT_ONCE", at_once)
    rnd = random.Random(top)
    vocabulary = [f"{rnd.choice(['Ärger', 'x', 'ÉT', '東', 'q'])}{i}" for i in range(400)]
    weights = [1 / (i + 1) for i in range(400)]
    rows = [(i, rnd.choice([" ", "-", "\n"]).join(rnd.choices(vocabulary, weights, k=rnd.choice(
        [1, 5, 30, 30, 200]))), 1, "s") for i in range(2500)]
    rows += [(i + 5000, rows[i % 5][1].upper(), 1, "s") for i in range(200)]       # copies
    rows += [(9000, None, 1, "s"), (9001, " ,;\x00", 1, "s"), (None, rows[0][1], 1, "s"), rows[7],
             (9002, "x0 " * 400_000 + vocabulary[9], 1, "s")]
    items = [(i, " ".join(rnd.choices(vocabulary, k=rnd.choice([1, 3, 20]))), "r") for i in range(9)]
    items += [(20, rows[0][1], "r"), (20, rows[0][1], "r"), (20, "q7 x8", "r"), (21, None, "r"),
              (22, "...", "r"), (None, rows[4][1], "r"), (23, "unheard of", "r")]
    got = balltree.ranked_documents(
        spark.createDataFrame(rows, "doc_id long, text string, words int, score string").repartition(3),
        spark.createDataFrame(items, "item_id long, text string, rank string"), top)
    assert sorted(map(tuple, got.collect()), key=str) == plain_ranking(rows, items, top)


def test_ranking_of_empty_tables(spark):
    documents = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert balltree.ranked_documents(documents, items.limit(0)).count() == 0
    assert balltree.ranked_documents(documents.limit(0), items).count() == 0


def test_search_leaves_balls_closed(monkeypatch):
    rng = np.random.default_rng(0)
    lengths = np.full(4096, 8)
    topic = np.repeat(np.arange(4096) % 64, 8)             # each topic has words of its own
    words, values = topic * 8 + np.tile(np.arange(8), 4096), rng.integers(500, 1000, 4096 * 8)
    tree = balltree.BallTree(np.arange(4096), lengths, words, values, 512)
    best, offered = balltree.Best(10), []
    offer = best.offer
    best.offer = lambda scores, ids: (offered.append(len(ids)), offer(scores, ids))
    tree.search(np.arange(8), best)
    scores = np.where(topic == 0, values, 0).reshape(-1, 8).sum(1)
    assert best.ids.tolist() == np.lexsort((np.arange(4096), -scores))[:10].tolist()
    assert sum(offered) < 1024

"""Pair statistics for many items, basket scores and nearest vectors, on made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest

from quarry.operators import cooccurrence, itemcf, linalg


def made_up_prefs(items, users=300, seed=1):
    rnd = random.Random(seed)
    rows = [(u, i, float(rnd.randint(1, 5))) for u in range(users)
            for i in {int(items * rnd.random() ** 3) for _ in range(rnd.choice([1, 4, 12]))}]
    return rows + [(users, i, 2.0) for i in range(0, items, 7)]        # one user has very many


def plain_pairs(rows):
    by_user, out = {}, Counter()
    for u, i, v in rows:
        by_user.setdefault(u, []).append((i, v))
    for basket in by_user.values():
        for i, a in basket:
            for j, b in basket:
                for part, x in enumerate((1, a * b, a * a, b * b)):
                    out[i, j, part] += x
    return {(i, j): tuple(out[i, j, part] for part in range(4)) for i, j, _ in out}


@pytest.mark.parametrize("items,held,at_once", [(60, None, None), (5000, None, None), (5000, 2000, 500)])
def test_pair_statistics(spark, monkeypatch, items, held, at_once):
    fold = cooccurrence.pair_statistics
    if held:      # many merges and early emissions; workers see these values through the closure
        class Small(cooccurrence.SparseCells):
            def add(self, code, a, b):
                super().add(code, a, b)
                self._merge()

            def take(self, last):
                out = self.code, self.sums
                self.code, self.sums = self.code[:0], self.sums[:, :0]
                return out
        monkeypatch.setattr(cooccurrence, "SparseCells", Small)
        monkeypatch.setattr(cooccurrence, "PAIRS_AT_ONCE", at_once)
    rows = made_up_prefs(items)
    df = spark.createDataFrame(rows, "u long, i int, v double").repartition(3)
    got = {(r.i, r.j): (r.n, r.sxy, r.sxx, r.syy) for r in fold(df, "u", "i", items, "v").collect()}
    assert got == plain_pairs(rows)


def test_sparse_cells_hand_on_what_is_too_much(monkeypatch):
    monkeypatch.setattr(cooccurrence, "HELD_CELLS", 50)
    rng, cells, total, parts = np.random.default_rng(0), cooccurrence.SparseCells(), Counter(), 0
    seen = Counter()
    for step in range(40):
        code = rng.integers(0, 300, 30)
        cells.add(code, np.ones(30), np.ones(30))
        total.update(code.tolist())
        for last in {False, step == 39}:
            out, sums = cells.take(last)
            parts += len(out) > 0
            seen.update(dict(zip(out.tolist(), sums[0])))
    assert seen == total and parts > 2


@pytest.mark.parametrize("n", [None, 1, 5])
def test_basket_scores_equal_joined_scores(spark, n):
    rows = made_up_prefs(40, 200)
    df = spark.createDataFrame(rows, "u long, i int, v double")
    sims = itemcf.item_similarity(df, "u", "i", 40, "cosine", "v").cache()
    joined = itemcf.recommend(df, sims, "u", "i", value_col="v")
    scored = itemcf.recommend(df, sims, "u", "i", n, "v", n_items=40)
    if n:
        joined, scored = (itemcf.keep_top_n(s, "u", "j", n).drop("rank") for s in (joined, scored))
    assert sorted(map(tuple, scored.collect())) == sorted(map(tuple, joined.collect()))


@pytest.mark.parametrize("k,size", [(3, 40), (50, 16), (5, 1024)])
def test_nearest_vectors_equal_brute_force(spark, k, size):
    rng = np.random.default_rng(k)
    middles = rng.normal(size=(20, 6))
    rows = np.array([middles[i % 20] + 0.1 * rng.normal(size=6) for i in range(400)])
    rows[7], rows[8] = 0, rows[9]                                   # a zero vector and a copy
    df = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "id long, v array<double>")
    units = rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
    cosines = units @ units.T
    np.fill_diagonal(cosines, -9)
    got = {(r.id, r.rank): r.cosine for r in linalg.cosine_top_k(df, "id", "v", k, size).collect()}
    best = -np.sort(-cosines, axis=1)[:, :k]
    assert len(got) == 400 * k
    assert all(abs(got[i, r + 1] - best[i, r]) < 1e-9 for i in range(400) for r in range(k))


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0])], "id long, v array<double>")
    assert [(r.id, r.neighbour_id) for r in linalg.cosine_top_k(df, "id", "v", 5).collect()] == [(1, 2), (2, 1)]
    assert linalg.cosine_top_k(df.limit(0), "id", "v", 5).count() == 0


def test_far_blocks_are_not_compared():
    centres = np.array([[1.0, 0.0], [0.0, 1.0], [0.9, 0.1]])
    found = linalg.partner_blocks(centres, np.full(3, 0.05), np.full(3, 0.8), 0)
    assert found.tolist() == [0, 2]

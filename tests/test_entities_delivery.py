"""Entities against plain union-find, match weights against plain Python, and the delivery profile."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from quarry.plans import delivery
from quarry.plans import matching as M
from quarry.sources.tables import MATCH_SCORE_COLUMNS
from tests.conftest import data_dir, odd_dir

PAIR_SCHEMA = "id_1 long, id_2 long, " + ", ".join(f"{c} double" for c in MATCH_SCORE_COLUMNS)


def plain_entities(rows):
    root = {}

    def find(x):
        root.setdefault(x, x)
        while root[x] != x:
            x = root[x]
        return x
    for r in rows:
        a, b = sorted((find(r.id_1), find(r.id_2)))
        if sum(r[c] or 0.0 for c in M.THRESHOLD_COLUMNS) >= 4:
            root[b] = a
    sizes = Counter(map(find, list(root)))
    return sorted((x, find(x), sizes[find(x)]) for x in root)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_entities_equal_union_find(spark, where):
    base = odd_dir() if where == "odd" else data_dir(where)
    got = sorted(map(tuple, M.match_entities(spark, base).collect()))
    assert got == plain_entities(M.match_pairs_ingest(spark, base).collect())


def test_long_chains_and_repeated_pairs_are_one_entity(spark):
    strong, weak = [1.0] * 9, [0.0] * 9
    chain = [(i, i + 1, *strong) if i % 2 else (i + 1, i, *strong) for i in range(1, 200)]
    random.Random(2).shuffle(chain)
    pairs = spark.createDataFrame([*chain, chain[0], (300, 300, *strong), (300, 5, *weak)], PAIR_SCHEMA)
    got = {r.record_id: (r.entity_id, r.records) for r in M.resolve_entities(pairs).collect()}
    assert got == {**{i: (1, 200) for i in range(1, 201)}, 300: (300, 1)}
    assert M.resolve_entities(pairs.limit(0)).count() == 0


def plain_weights(rows):
    share, m, u = 0.01, dict.fromkeys(MATCH_SCORE_COLUMNS, 0.9), dict.fromkeys(MATCH_SCORE_COLUMNS, 0.1)
    for _ in range(50):
        ws = []
        for r in rows:
            a, b = share, 1 - share
            for c in MATCH_SCORE_COLUMNS:
                if r[c] is not None:
                    a, b = (a * m[c], b * u[c]) if r[c] >= 0.9 else (a * (1 - m[c]), b * (1 - u[c]))
            ws.append(a / (a + b))
        share = sum(ws) / len(ws)
        for c in MATCH_SCORE_COLUMNS:
            for rates, part in ((m, ws), (u, [1 - w for w in ws])):
                seen = sum(w for w, r in zip(part, rows) if r[c] is not None)
                if seen:
                    agreed = sum(w for w, r in zip(part, rows) if r[c] is not None and r[c] >= 0.9)
                    rates[c] = min(max(agreed / seen, 1e-6), 1 - 1e-6)
    return {c: (m[c], u[c], math.log2(m[c] / u[c]), share) for c in MATCH_SCORE_COLUMNS}


def test_match_weights_equal_plain_rounds(spark, tmp_out):
    rows = M.match_pairs_ingest(spark, odd_dir()).collect()
    got = {r.field: tuple(r)[1:] for r in M.match_weights_job(spark, odd_dir(), f"{tmp_out}/w").collect()}
    for field, want in plain_weights(rows).items():
        assert got[field] == pytest.approx(want, rel=1e-6, abs=1e-9)
    scored = spark.read.parquet(f"{tmp_out}/w")
    assert scored.count() == len(rows) and scored.where("w between 0 and 1").count() == len(rows)
    assert M.learn_match_weights(scored.limit(0)).count() == 0


def test_delivery_profile_counts_exactly(spark):
    nan = float("nan")
    df = spark.createDataFrame([("a", 0.0), ("A", -0.0), ("", nan), (None, nan), ("a" * 50, nan)],
                               "t string, x double")
    got = {(r.table_name, r.column_name): tuple(r)[2:]
           for r in delivery.profile_columns({"one": df, "none": df.limit(0)}).collect()}
    assert got == {("one", "t"): (5, 1, 4, 1), ("one", "x"): (5, 0, 2, 3),
                   ("none", "t"): (0, 0, 0, 0), ("none", "x"): (0, 0, 0, 0)}


def test_delivery_profile_covers_all_columns(spark):
    base = odd_dir()
    got = delivery.raw_data_profile(spark, base).collect()
    assert len(got) == sum(len(spark.read.parquet(f"{base}/{t}.parquet").columns) for t in delivery.RAW_TABLES)
    assert all(r.distinct_values <= r.rows - r.nulls >= r.top_count for r in got)


def test_learned_matching_beside_the_threshold(spark, tmp_out):
    base = data_dir("sf0.01")
    rows = {r.model: r for r in M.match_pair_classifier_job(
        spark, base, f"{tmp_out}/scored", f"{tmp_out}/model").collect()}
    learned, fixed = rows["learned"], rows["threshold"]
    assert learned.tp + learned.fn == fixed.tp + fixed.fn > 0
    assert learned.fp + learned.tn == fixed.fp + fixed.tn > 0
    assert min(learned.precision, learned.recall) >= 0.8
    assert sorted(M.match_pair_classifier(spark, base).collect()) == sorted(rows.values())
    assert spark.read.parquet(f"{tmp_out}/scored").count() == M.match_pairs_ingest(spark, base).count()
    one_kind = M.match_pairs_ingest(spark, base).where("not is_match")
    assert M.fit_match_classifier(one_kind) is None
    assert M.compare_match_models(M.with_learned_probability(one_kind.limit(0), None)).count() == 2

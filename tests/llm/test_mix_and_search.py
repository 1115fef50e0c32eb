"""Source mixing and top-k search against direct computation."""

import math
import random

import pytest
from pyspark.sql import functions as F

from aerolake.llm import source_mix, top_k_search


def _targets(sizes, weights=(5, 2, 1), most=3.0):
    """Share the total by weight, cap, and share the rest again."""
    names = sorted((n for n in sizes if n is not None), key=lambda n: n.encode()) + [None] * (None in sizes)
    weight = {name: weights[k % len(weights)] for k, name in enumerate(names)}
    capped = {}
    while True:
        free = [n for n in names if n not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        share = {n: left * weight[n] / sum(weight[m] for m in free) for n in free}
        over = [n for n in free if share[n] > most * sizes[n]]
        if not over:
            return capped | share
        capped |= {n: most * sizes[n] for n in over}


@pytest.mark.parametrize("group", [4096, 8])
def test_sources_meet_their_targets_and_reruns_agree(spark, monkeypatch, group):
    monkeypatch.setattr(source_mix, "GROUP", group)
    draw = random.Random(2)
    rows = []
    for source, count in (("b", 300), ("a", 40), ("é", 60), (None, 25), ("tiny", 2), ("empty", 1)):
        for _ in range(count):
            rows.append((len(rows), source, 0 if source == "empty" else draw.choice([1, 5, 80, 300]), 9.0))
    rows.append((len(rows), "a", None, 9.0))
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, size bigint, target double")
    found = source_mix.copies(docs, F.col("size")).collect()
    assert len(found) == len(rows)
    again = source_mix.copies(docs.repartition(7), F.col("size")).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, again))
    source_of = {r[0]: r[1] for r in rows}
    sizes = {name: sum(r[2] or 0 for r in rows if r[1] == name) for name in {r[1] for r in rows}}
    expected = _targets(sizes)
    for name in sizes:
        own = [r for r in found if source_of[r.doc_id] == name]
        assert all(r.source_size == sizes[name] and math.isclose(r.target, expected[name]) for r in own)
        assert all(0 <= r.copies <= 3 for r in own)
        assert abs(sum(r.copies * r.size for r in own) - expected[name]) <= max(r.size for r in own) / 2 + 1e-6
    assert source_mix.copies(docs.limit(0), F.col("size")).count() == 0


def test_top_k_equals_scoring_every_pair(spark, monkeypatch):
    monkeypatch.setattr(top_k_search, "QUERY_BLOCK", 3)
    draw = random.Random(4)
    rows = [(k, [draw.choice([0.0, 0.5, -0.25, 0.001, draw.random()]) for _ in range(5)], 1) for k in range(230)]
    rows += [(300, [0.0] * 5, 1), (301, [], 1), (302, [0.5], 1)] + [(400 + k, rows[0][1], 1) for k in range(30)]
    vectors = {key: [math.floor(1024 * x) for x in values] for key, values, _ in rows}
    odd = [(500, None, 1), (501, [None, 1.0], 1), (600, [float("nan")], 1), (601, [float("inf")], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, score int")
    found = top_k_search.top_k(table, F.col("vec_id") % 100 == 0).collect()
    expected = set()
    for query in (k for k in vectors if k % 100 == 0):
        scores = [(-sum(a * b for a, b in zip(vectors[query], v)), k) for k, v in vectors.items() if k != query]
        expected |= {(query, n + 1, k, -s) for n, (s, k) in enumerate(sorted(scores)[:10])}
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert top_k_search.top_k(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0

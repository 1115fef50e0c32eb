"""Ranked search by words against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from aerolake.llm import lexical_search
from aerolake.llm.queries import benchmark_search

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda c: c[0].lower(), word) for word in _WORD.findall(text or "")]


def _expected(docs, items, k):
    terms = [(key, Counter(_terms(text))) for key, text in docs]
    lengths = [sum(own.values()) for _, own in terms]
    count, total = sum(n > 0 for n in lengths), sum(lengths)
    holding = Counter(term for _, own in terms for term in own)
    asked = {}
    for key, text in items:
        if key is not None:
            asked.setdefault(key, set()).update(_terms(text))
    found = set()
    for item, own in asked.items():
        scores = []
        for (key, held), n in zip(terms, lengths):
            if key is None:
                continue
            m = 10 + (90 * n * count) // total
            score = 0
            for term in own & held.keys():
                weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holding[term] + 1)))
                score += weight * ((10**9 * held[term]) // (1000 * held[term] + 8 * m))
            if score > 0:
                scores.append((-score, key))
        found |= {(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k])}
    return found


def _corpus():
    draw = random.Random(9)
    words = [f"w{int(200 * draw.random() ** 3)}" for _ in range(2000)] + ["Straße", "ÉTÉ", "AB", "ab", "x9"]
    text = lambda n: " ".join(draw.choice(words) for _ in range(n)).replace(" w1", ",\nW1")
    docs = [(k, text(draw.choice([1, 5, 30, 200]))) for k in range(600)]
    docs += [(700, None), (701, ""), (702, "... !"), (703, text(20_000)), (None, text(9))]
    docs += [(800 + k, docs[3][1]) for k in range(40)]
    items = [(k, text(draw.choice([1, 3, 25]))) for k in range(30)]
    items += [(40, None), (41, " ?"), (42, "unseen"), (43, docs[3][1]), (44, "w1"), (44, "w2 ab"), (None, "w1")]
    return docs, items


@pytest.mark.parametrize("bucket, block", [(4096, 4096), (16, 20)])
def test_results_equal_scoring_everything(spark, monkeypatch, bucket, block):
    monkeypatch.setattr(lexical_search, "BUCKET", bucket)
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", block)
    docs, items = _corpus()
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    found = lexical_search.best_documents(table, asked).collect()
    assert len(found) == len({tuple(r) for r in found})
    assert {tuple(r) for r in found} == _expected(docs, items, 10)


def test_empty_tables_and_the_registered_form(spark, scratch):
    docs, items = _corpus()
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    asked = spark.createDataFrame(items, "item_id bigint, text string")
    assert lexical_search.best_documents(table.limit(0), asked).count() == 0
    assert lexical_search.best_documents(table, asked.limit(0)).count() == 0
    table.write.parquet(f"{scratch}/documents.parquet")
    asked.write.parquet(f"{scratch}/benchmark.parquet")
    found = benchmark_search(spark, scratch)
    assert dict(found.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert {tuple(r) for r in found.collect()} == _expected(docs, items, 10)

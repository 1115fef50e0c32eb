"""Benchmark passages in documents against a search over all windows."""

import random
import re

import pytest

from aerolake.llm import decontaminate


def _words(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def _shared(text, items):
    words, hit, found = _words(text), set(), set()
    for key, item in items:
        item_words = _words(item)
        size = min(10, len(item_words))
        windows = {tuple(item_words[k : k + size]) for k in range(len(item_words) - size + 1)} if size else set()
        for k in range(len(words) - size + 1):
            if tuple(words[k : k + size]) in windows:
                hit.update(range(k, k + size))
                found.add(key)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block_bytes", [1 << 24, 300])
def test_shared_passages_equal_a_search_over_all_windows(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    draw = random.Random(1)
    some = lambda n: [draw.choice(["the", "of", "Über", "a1", "x", "Été", "zebra"] + [f"t{k}" for k in range(20)]) for _ in range(n)]
    items = [(k, " ".join(some(draw.choice([3, 7, 9, 10, 11, 40])))) for k in range(12)]
    items += [(50, items[5][1]), (51, "...!"), (52, None), (53, ""), (54, "lonely")]
    rows = [(0, None, 1), (1, "", 1), (2, "-- , --", 1), (3, "lonely", 1), (4, "the of " * 2000, 1)]
    for k in range(5, 60):
        body = some(draw.randrange(60))
        for _ in range(draw.randrange(3)):
            piece = _words(draw.choice(items)[1])
            cut = draw.randrange(len(piece) + 1)
            at = draw.randrange(len(body) + 1)
            body[at:at] = piece[cut : cut + draw.choice([9, 10, 11, 60])]
        rows.append((k, draw.choice([" ", ", "]).join(body), 1))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shared int")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for row in decontaminate.with_shared_passages(docs, benchmark).collect():
        hit = sum(b - a for a, b in zip(row.shared.starts, row.shared.ends))
        assert (row.shared.n_words, hit, row.shared["items"]) == _shared(dict((r[0], r[1]) for r in rows)[row.doc_id], items), row
    assert decontaminate.with_shared_passages(docs.limit(0), benchmark).count() == 0
    alone = decontaminate.with_shared_passages(docs, benchmark.limit(0)).collect()
    assert len(alone) == len(rows) and not any(row.shared["items"] for row in alone)

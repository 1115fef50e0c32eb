"""Importance resampling against a plain statement of its formulas."""

import math
import random
import re
import zlib
from collections import Counter
from hashlib import sha256

from aerolake.llm import resampling
from aerolake.llm.queries import benchmark_like_documents


def _features(text):
    lowered = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    runs = [" ".join(words[k : k + n]) for n in (1, 2, 3) for k in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(run.encode()) % 10000 for run in runs]


def _expected(docs, target):
    own = [(key, *_features(text)) for key, text in docs]
    s = Counter(b for _, _, buckets in own for b in buckets)
    t = Counter(b for text in target for b in _features(text)[1])
    all_s, all_t = s.total(), t.total()
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000))))
    rows = []
    for key, n_words, buckets in own:
        weight = sum(map(gain, buckets))
        h = int(sha256(f"42:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append((key, n_words, len(buckets), weight, score))
    eligible = sorted((-score, key) for key, n, _, _, score in rows if n >= 20)
    rank = {key: k + 1 for k, (_, key) in enumerate(eligible[: 5 * len(eligible) // 100])}
    return sorted((key, n, weight, score, rank.get(key)) for key, _, n, weight, score in rows)


def _corpus():
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)] + ["Straße", "ÉTÉ", "AB", "x9y"]
    text = lambda n: draw.choice([" ", ", ", "\n--"]).join(draw.choice(words) for _ in range(n))
    docs = [(k, text(draw.choice([1, 2, 3, 19, 20, 60]))) for k in range(400)]
    docs += [(500, None), (501, ""), (502, " ."), (503, text(30_000))] + [(600 + k, docs[5][1]) for k in range(60)]
    return docs, [text(30) for _ in range(9)] + [None, "", docs[5][1], docs[5][1]]


def test_ranks_and_scores_equal_the_formulas(spark, scratch):
    docs, target = _corpus()
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id bigint, text string, rank string").repartition(3)
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    found = resampling.resample(table, wanted)
    assert [kind for _, kind in found.dtypes] == ["bigint"] * 5
    assert sorted(map(tuple, found.collect())) == _expected(docs, target)
    table.write.parquet(f"{scratch}/documents.parquet")
    wanted.write.parquet(f"{scratch}/benchmark.parquet")
    assert sorted(map(tuple, benchmark_like_documents(spark, scratch).collect())) == _expected(docs, target)


def test_empty_tables_repeated_rows_and_missing_ids(spark):
    docs, target = _corpus()
    table = spark.createDataFrame(docs, "doc_id bigint, text string")
    wanted = spark.createDataFrame([(text,) for text in target], "text string")
    assert resampling.resample(table.limit(0), wanted).count() == 0
    alone = resampling.resample(table, wanted.limit(0)).collect()
    assert sorted(map(tuple, alone)) == _expected(docs, [])
    text = " ".join(f"w{k}" for k in range(40))
    repeated = spark.createDataFrame([(5, text)] * 40 + [(None, text)] * 2, "doc_id bigint, text string")
    found = resampling.resample(repeated, wanted).collect()
    assert len(found) == 42 and sorted(r["rank"] for r in found if r["rank"]) == [1, 2]

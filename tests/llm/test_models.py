"""Learned operators on small made-up corpora: held-out accuracy and defined odd cases."""

import itertools
import math
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerolake.llm import context_tree, language_id, toxicity, url_filter
from aerolake.llm.queries import toxicity_scores

SYLLABLES = {"aa": "ka ro mi tu ne".split(), "bb": "schü ber gen ei lich".split(), "cc": "да не ко ла ми".split()}


def _sentence(draw, lang, count):
    return " ".join("".join(draw.choices(SYLLABLES[lang], k=draw.randrange(1, 4))) for _ in range(count))


def test_languages_of_held_out_and_mixed_texts(spark):
    draw = random.Random(1)
    rows = [(k, lang := draw.choice("aa bb cc".split()), _sentence(draw, lang, 40)) for k in range(300)]
    rows += [(900, None, "ka ro"), (901, "aa", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string")
    model = spark.sparkContext.broadcast(language_id.train(docs.where("doc_id < 200 or doc_id >= 900")))
    assert model.value.languages == ["aa", "bb", "cc"]
    found = docs.where("doc_id between 200 and 299").select("lang", language_id.languages(F.col("text"), model).alias("f"))
    assert all(r.lang == r.f.lang and r.f.share > 0.9 for r in found.collect())
    mixed = _sentence(draw, "aa", 30) + ". " + _sentence(draw, "cc", 50) + " 12 " + _sentence(draw, "bb", 20)
    odd = [(mixed,), (None,), ("",), ("12 -- …",), ("ka" * 100_000,)]
    column = language_id.languages(F.col("text"), model)
    texts = spark.createDataFrame(odd, "text string")
    first, *nothing, long = [r[0] for r in texts.select(column).collect()]
    assert [(s.lang, s.words) for s in first.spans] == [("aa", 30), ("cc", 50), ("bb", 20)] and first.lang == "cc"
    assert all((r.lang, r.share, r.spans) == ("und", 0.0, []) for r in nothing) and long.lang == "aa"
    untaught = spark.sparkContext.broadcast(language_id.train(docs.limit(0)))
    assert {r[0].lang for r in texts.select(language_id.languages(F.col("text"), untaught)).collect()} == {"und"}


def test_the_labelled_path_is_the_best_of_all():
    draw = np.random.default_rng(2)
    scores = draw.normal(0, 12, (9, 2))
    offsets = np.array([0, 4, 4, 9])
    labels = language_id._paths(scores, offsets)
    for begin, end in zip(offsets, offsets[1:]):
        value = lambda path: sum(scores[begin + k, c] for k, c in enumerate(path)) - language_id.SWITCH * sum(
            a != b for a, b in zip(path, path[1:])
        )
        best = max(itertools.product((0, 1), repeat=end - begin), key=value)
        assert tuple(labels[begin:end]) == best


def test_toxic_texts_are_told_from_ordinary_ones(spark):
    draw = random.Random(3)
    rows, marks = [], []
    for k in range(600):
        words = _sentence(draw, "aa", 60).split()
        if k % 4 == 0:  # made-up insults
            for _ in range(4):
                words.insert(draw.randrange(60), draw.choice(["grobulon", "snarfwit", "blezzard"]))
        rows.append((k, " ".join(words)))
        marks.append((k, int(k % 4 == 0)))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, ""), (1002, "ka" * 50_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame(marks + [(0, 1), (1, None), (7777, 1), (None, 1)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels.where("doc_id < 400 or doc_id is null"))
    column = toxicity.toxicity(F.col("text"), spark.sparkContext.broadcast(model))
    scores = {r.doc_id: r.s for r in docs.select("doc_id", column.alias("s")).collect()}
    held = [k for k in range(400, 600)]
    assert sum((scores[k] >= 0.5) == (k % 4 == 0) for k in held) >= 0.95 * len(held)
    assert all(0 <= scores[k] < 0.5 for k in (1000, 1001, 1002))
    nothing = toxicity.train(docs, labels.limit(0))
    assert nothing.toxic == b"" and nothing.score(np.zeros((1, 3)))[0] < 0.5


def test_held_out_labels_are_mostly_met(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    held_out = toxicity_scores(spark, folder).where("held_out")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = held_out.join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()
    shares = {row.toxic: row.share for row in rows}
    assert shares[1] >= 0.7 and shares[0] <= 0.015


def test_insults_quoted_in_ordinary_texts_still_mark_toxic_ones(spark):
    draw = random.Random(6)
    rows, marks = [], []
    for k in range(900):
        words = _sentence(draw, "aa", 60).split()
        # Made-up insults; one ordinary text in fifty quotes all of them once.
        insults = ["grobulon", "snarfwit", "blezzard"]
        for insult in draw.choices(insults, k=4) if k % 3 == 0 else insults if k % 50 == 1 else []:
            words.insert(draw.randrange(60), insult)
        rows.append((k, " ".join(words)))
        marks.append((k, int(k % 3 == 0)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.train(docs, spark.createDataFrame(marks[:700], "doc_id bigint, toxic int"))
    scores = model.score(np.array([model.savings(text) for _, text in rows[700:]], float))
    found = [score >= 0.5 for score, (_, toxic) in zip(scores, marks[700:]) if toxic]
    assert sum(found) >= 0.9 * len(found)


def test_rules_and_spelling_judge_urls(spark):
    draw = random.Random(4)
    good = [f"https://{draw.choice('abcd')}news{k}.example.com/library/{k}" for k in range(150)]
    bad = [f"http://x{k}.spam.net/casino-win-{k}?q=://" for k in range(150)]
    odd = [None, "", "no scheme", "https://EXAMPLE.com", "ftp://Www.Example.Com/en/a#b", "://com/x", "https://notspam.net/casino"]
    other = ["https://qnews.example.org/library/7", "http://y9.other.org/casino-win-5"]
    rows = [(k, url, "x") for k, url in enumerate(good + bad + odd + other)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, rule string")
    found = {r.page_id: r for r in url_filter.judge(pages, ["com/"], ["spam.net/", "example.com/en/"]).collect()}
    odd_rows = [found[300 + k] for k in range(len(odd))]
    assert [(r.host, r.path, r.rule) for r in odd_rows] == [
        ("", "", None), ("", "", None), ("", "", None), ("example.com", "", None),
        ("www.example.com", "/en/a", "example.com/en/"), ("com", "/x", "com/"), ("notspam.net", "/casino", None),
    ]
    assert [found[k].verdict for k in (0, 150, 304, 307, 308)] == ["allow", "block", "block", "allow", "block"]
    assert {r.verdict for r in url_filter.judge(pages.where("page_id >= 307"), ["com/"], []).collect()} == {"allow"}


def test_context_tree_matches_its_definition(spark, monkeypatch):
    """A direct recursion over the tree gives the same log probabilities."""
    depth = context_tree.DEPTH
    train = ["abab abab", "abba", None, "", "ba"]
    tests = ["ab abba", "", None, "zz é"]
    rows = [(k, text) for k, text in enumerate(train + tests)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in context_tree.score_texts(docs, F.col("doc_id") < len(train)).collect()}

    def symbols(text):
        spelled = b"".join(w + b" " for w in (text or "").encode().split())
        padded = b"\xff" * depth + spelled + b"\xff"
        return [(padded[k : k + depth], padded[k + depth]) for k in range(len(spelled) + 1)]

    counts = {}
    for text in train:
        for context, byte in symbols(text):
            for k in range(8):
                for d in range(depth + 1):
                    seen = counts.setdefault((context[depth - d :], (1 << k) | byte >> (8 - k)), [0, 0])
                    seen[byte >> (7 - k) & 1] += 1
    log_block = lambda a, b: math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    def weighed(context, node):
        own = log_block(*counts[context, node])
        if len(context) == depth:
            return own
        longer = sum(weighed(c, n) for c, n in counts if n == node and len(c) == len(context) + 1 and c[1:] == context)
        return math.log(0.5 * math.exp(own) + 0.5 * math.exp(longer))

    def one(context, node, d=0):
        here = context[depth - d :]
        a, b = counts[here, node]
        own = (b + 0.5) / (a + b + 1)
        if d == depth or (context[depth - d - 1 :], node) not in counts:
            return own
        share = 0.5 * math.exp(log_block(a, b) - weighed(here, node))
        return share * own + (1 - share) * one(context, node, d + 1)

    for key, text in rows:
        total = 0.0
        for context, byte in symbols(text):
            for k in range(8):
                node = (1 << k) | byte >> (8 - k)
                p = one(context, node) if (b"", node) in counts else 0.5
                total += math.log10(p if byte >> (7 - k) & 1 else 1 - p)
        assert math.isclose(found[key].score, total, rel_tol=1e-6), (text, found[key].score, total)
    # Nine words or ends in training: abab twice, abba, ba and five ends; five kinds with the end.
    assert found[5].train_tokens == 9 and (found[5].n_tokens, found[5].n_known) == (3, 2)
    expected = math.log10(1 / 14) + math.log10(2 / 14) + math.log10(6 / 14)
    assert math.isclose(found[5].base_score, expected)
    assert context_tree.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_rare_contexts_of_a_large_corpus_have_their_own_estimates(spark):
    texts = ["ka ro " * 600_000] + ["qabcdx", "rabcdy"] * 4 + ["qabcdx", "qabcdy"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.score for r in context_tree.score_texts(docs, F.col("doc_id") < 9).collect()}
    assert found[9] > found[10] + 0.5

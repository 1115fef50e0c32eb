"""Every stage of the corpus pipeline on a small made-up folder of tables."""

import random

import corpus_pipeline


def test_stages_act_and_keep_columns(spark, scratch):
    draw = random.Random(1)
    sentence = lambda n=80: " ".join("".join(draw.choices("ka ro mi tu ne so".split(), k=3)) for _ in range(n))
    rows = []
    for k in range(200):
        insult = " grobulon" if k % 10 == 0 else ""  # made up
        rows.append((k, f"menu of the site\n{sentence(40)}{insult} {sentence(40)}{insult} ka", "xx", f"s{k % 2}", k))
    item = sentence(20)
    rows += [(300, rows[1][1], "xx", "s1", 0), (301, f"{sentence()} {item}", "xx", "s1", 0)]
    rows += [(302, None, None, None, None), (303, "", "xx", None, 0), (None, sentence(), "xx", "s0", 0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = [(k, int(k % 10 == 0)) for k in range(200)]
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left[name] = docs.collect()
        assert stage(spark, docs.limit(0), scratch).count() == 0
    ids = {name: {r.doc_id for r in found} for name, found in left.items()}
    clean = {k for k in range(200) if k % 10}
    assert ids["toxicity"] == clean | {300, 301, 302, 303, None}
    assert not any("menu" in (r.text or "") for r in left["boilerplate lines"])
    assert ids["near-duplicates"] == clean | {301, 302, None}
    assert ids["benchmark text"] == clean | {302, None}
    assert ids["source mix"] <= clean | {302, None} and len(ids["source mix"]) > 50


def test_documents_without_an_id_are_mixed_like_others(spark, scratch):
    rows = [(None if k % 2 else k, f"text number {k}", "s0") for k in range(40)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    # One source is its own target: every document is taken once.
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch).collect()
    assert sorted(r.text for r in mixed) == sorted(text for _, text, _ in rows)


def test_rows_are_judged_one_by_one(spark, scratch):
    draw = random.Random(2)
    texts = [" ".join(f"w{draw.randrange(9000)}" for _ in range(60)) for _ in range(4)]
    # Equal rows, an id with two texts, and copies without an id.
    rows = [(1, texts[0])] * 3 + [(1, texts[1]), (2, texts[2]), (None, texts[2]), (None, texts[3]), (None, texts[3])]
    rows = [(key, text, "s0", k, k) for k, (key, text) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, copy int, row int")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted(
        [(1, texts[0]), (1, texts[1]), (2, texts[2]), (0, texts[3])]
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch)
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect()), key=lambda r: r[3]) == rows

"""The operators applied to a folder of tables; each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import (
    context_tree,
    decontaminate,
    language_id,
    lexical_search,
    line_dedup,
    packing,
    pseudonyms,
    resampling,
    simhash,
    source_mix,
    top_k_search,
    toxicity,
    url_filter,
)
from aerolake.session import read_table

#: Demonstration key; production jobs pass their own secret.
PSEUDONYM_KEY = "demonstration key"

ALLOWED_URLS = ("com/", "www.example.com/en/")
BLOCKED_URLS = ("example.com/en/", "net/es/", "net/fr/")


def _remainder(divisor: int) -> Column:
    """A stable split of documents: CRC-32 of the id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; null has none."""
    gaps = F.translate(text, "\t\n\x0b\x0c\r", " " * 5)
    # A word begins wherever a visible character follows a blank or the start.
    starts = F.length(F.regexp_replace(gaps, "[^ ]++", "x")) - F.length(F.regexp_replace(gaps, "[^ ]++", ""))
    return F.coalesce(starts, F.lit(0)).cast("bigint")


def lines_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that its source repeats on many pages."""
    docs = read_table(spark, folder, "documents")
    return line_dedup.drop_boilerplate(docs, "source").select("doc_id", "source", "text")


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document occurs in benchmark items, and in which."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.with_shared_passages(docs, read_table(spark, folder, "benchmark"))
    spans = F.zip_with("shared.ends", "shared.starts", lambda end, start: end - start)
    n_hit = F.aggregate(spans, F.lit(0).cast("bigint"), lambda total, n: total + n)
    items = F.array_sort(F.transform("shared.items", lambda item: item.cast("string")))
    return found.select(
        "doc_id",
        F.col("shared.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("shared.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal numbers, dates and mail names replaced."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymize(docs, PSEUDONYM_KEY)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labels."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_remainder(5) != 0)
    model = spark.sparkContext.broadcast(toxicity.train(docs, labels))
    scored = docs.select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    docs = read_table(spark, folder, "documents")
    mixed = source_mix.copies(docs, word_count(F.col("text")))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's log probability under a context tree and under token counts."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = context_tree.score_texts(docs, _remainder(7) != 2)
    return scored.select(
        "doc_id", (~F.col("is_training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        "base_score", "score",
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products of every hundredth vector with all others."""
    vectors = read_table(spark, folder, "embeddings")
    return top_k_search.top_k(vectors, F.col("vec_id") % 100 == 0)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return groups.select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every page's URL is accepted, by rule or by its spelling."""
    return url_filter.judge(read_table(spark, folder, "pages"), ALLOWED_URLS, BLOCKED_URLS)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's main language, learned from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(5) == 0
    model = spark.sparkContext.broadcast(language_id.train(docs.where(~held_out)))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.languages(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.share").alias("score"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    docs = read_table(spark, folder, "documents")
    return lexical_search.best_documents(docs, read_table(spark, folder, "benchmark"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 2048 tokens.

    The tokenizer is ``word_bpe_49k.json`` in the folder that ``TOKENIZER_DIR`` names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packing.token_pieces(read_table(spark, folder, "documents"), file.read())
    pieces = pieces.select(
        "doc_id", "piece", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
    )
    return packing.packed(pieces)


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to benchmark texts, and the five percent drawn by it."""
    return resampling.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

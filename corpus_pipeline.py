"""Turn a table of documents into a training corpus.

Toxic documents go first, then the boilerplate lines of each source, then all
but one document of every group of near-duplicates, then documents that quote
benchmark items. The rest is mixed so that sources reach their target weights.

Each stage takes (spark, docs, folder), where ``folder`` holds the tables that
the documents belong to, and returns a DataFrame. Extra columns pass through. Rows
are judged one by one, also where they repeat an id or have none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolake.llm import decontaminate, line_dedup, simhash, source_mix, toxicity
from aerolake.llm.queries import word_count
from aerolake.llm.staging import staged
from aerolake.session import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that are more likely toxic than not."""
    model = spark.sparkContext.broadcast(toxicity.train(docs, read_table(spark, folder, "labels")))
    return docs.where(toxicity.toxicity(F.col("text"), model) < 0.5)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that a source repeats on many of its pages."""
    return line_dedup.drop_boilerplate(docs, "source")


def _numbered(docs: DataFrame) -> DataFrame:
    """``row``, a number of its own for every row, and the row itself as ``doc``."""
    doc = F.struct(*[docs[name] for name in docs.columns]).alias("doc")
    return staged(docs.select(F.monotonically_increasing_id().alias("row"), doc), "numbered_documents")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every near-duplicate group: the smallest id, or the first row if ids are equal.

    A document without an id stays only where none of its group has one.
    """
    docs = _numbered(docs)
    groups = simhash.near_duplicates(docs.select("row", "doc.text"), "row")
    groups = groups.select(F.col("doc_id").alias("member"), "component_id")
    # Only groups of several rows are looked at further.
    several = groups.groupBy(F.col("component_id").alias("group")).agg(F.count("*").alias("n")).where("n > 1")
    members = groups.join(several, F.col("component_id") == F.col("group")).select("group", "member")
    ids = docs.select("row", F.col("doc.doc_id").alias("doc_id"))
    members = staged(members.join(ids, F.col("member") == F.col("row")).drop("row"), "near_duplicates")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "member")
    keepers = members.groupBy("group").agg(F.min_by("member", order).alias("keeper"))
    extra = members.join(keepers, "group").where("member != keeper").select("member")
    # The same join at every size: extra documents grow with the input.
    return docs.join(extra.hint("shuffle_hash"), F.col("row") == F.col("member"), "left_anti").select("doc.*")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = docs.select(F.struct(*[docs[name] for name in docs.columns]).alias("doc"), docs["text"].alias("text"))
    found = decontaminate.with_shared_passages(found, read_table(spark, folder, "benchmark"))
    return found.where(F.size("shared.items") == 0).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents until each source has its share of all words.

    Every row is one copy.
    """
    docs = _numbered(docs)
    sized = docs.select("row", "doc.source", "doc.text")
    counts = source_mix.copies(sized, word_count(F.col("text")), doc_id="row").where("copies > 0")
    counts = staged(counts.select(F.col("doc_id").alias("of"), F.col("copies").cast("int").alias("copies")), "document_copies")
    # One row for every document: never a table to send everywhere. Only the counts are
    # held in memory; whole texts would be spilled if they had to be sorted.
    joined = docs.join(counts.hint("shuffle_hash"), F.col("row") == F.col("of"))
    return joined.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("boilerplate lines", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each to what the last one wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

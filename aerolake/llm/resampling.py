"""Draw the documents that look most like a target collection, by importance weights.

Every run of one to three words is a feature and falls into one of a fixed
number of buckets by its CRC-32. A bucket's gain tells how much more frequent it
is in the target than in all documents; a document's weight is the sum of its
features' gains. Gumbel noise, fixed by the document's id, turns the weights into
a draw without replacement: the highest sums are taken.

Features are scanned with overlapping regular expression matches over text
whose separators are single blanks, so each match is a feature's bytes as they are.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from itertools import chain
from operator import itemgetter

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.staging import staged
from aerolake.llm.text_arrays import ALPHANUMERIC, LOWER
from aerolake.operators.ranking import global_rank
from aerolake.session import work_folder

#: A-Z to a-z, and a blank for every byte that parts words.
_CLEAN = np.where(ALPHANUMERIC, LOWER, 32).astype(np.uint8).tobytes()
#: From every blank, the next three, two and one whole words; at the end of a text, those left.
_RUNS = regex.compile(rb" ((([^ ]++)(?: [^ ]++)?+)(?: [^ ]++)?+)")
_runs_of = itemgetter(1, 2, 3)


def text_buckets(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words of a text and the bucket of each of its features."""
    words = (text or "").encode("utf-8", "replace").translate(_CLEAN).split()
    matches = _RUNS.finditer(b" " + b" ".join(words), overlapped=True)
    sums = np.fromiter(map(zlib.crc32, chain.from_iterable(map(_runs_of, matches))), np.uint32).reshape(-1, 3)
    # The last words begin no longer runs.
    found = np.concatenate([sums[:-2, 0], sums[:-1, 1], sums[:, 2]])
    return len(words), (found % buckets).astype("<u2")


def features(text: Column, buckets: int) -> Column:
    """``n_words`` and ``buckets`` of a text: its features' buckets as unsigned 16-bit numbers."""

    @F.arrow_udf("n_words bigint, buckets binary")
    def of(texts: pa.Array) -> pa.Array:
        counts, found = [], []
        for text in texts:
            n, own = text_buckets(text.as_py(), buckets)
            counts.append(n)
            found.append(own.tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(found, pa.binary())], names=["n_words", "buckets"]
        )

    return of(text)


def _totals(found: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for own in batch.column(0):
                total += np.bincount(np.frombuffer(own.as_py(), "<u2"), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counted = found.select("buckets").mapInArrow(count, "bucket bigint, n bigint")
    # At most one row a bucket comes to the driver.
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(buckets, np.int64)
    for row in rows:
        total[row.bucket] = row.n
    return total


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's add-one shares in target and source."""
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_source / ((s + 1) * all_target)))
            for s, t in zip(source.tolist(), target.tolist())
        ],
        np.int64,
    )


def _weight(buckets: Column, known: Broadcast) -> Column:
    @F.arrow_udf("bigint")
    def of(column: pa.Array) -> pa.Array:
        return pa.array([int(known.value[np.frombuffer(own.as_py(), "<u2")].sum()) for own in column], pa.int64())

    return of(buckets)


def resample(
    docs: DataFrame,
    target: DataFrame,
    share: int = 5,
    least_words: int = 20,
    buckets: int = 10_000,
    seed: int = 42,
    doc_id: str = "doc_id",
    text: str = "text",
    target_text: str = "text",
) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``share`` percent of the documents with at least ``least_words`` words are
    drawn: those with the highest scores, ties to smaller ids, ranked from 1.
    All others have a null rank. Words are runs of letters, digits and characters
    beyond ASCII, with A-Z lower-cased; null and empty texts have none and
    weigh 0. The noise depends on ``seed`` and the id only, so reruns agree;
    rows that repeat an id share it and are ranked one by one. A row without an id
    has the noise of an empty one. ``buckets`` is at most 65,536.
    """
    found = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), features(F.col(text), buckets).alias("found"))
    found = staged(found.select("doc_id", "found.*"), "document_features")
    wanted = target.select(features(F.col(target_text), buckets).alias("found")).select("found.buckets")
    known = gains(_totals(found, buckets), _totals(wanted, buckets))
    weight = _weight(F.col("buckets"), docs.sparkSession.sparkContext.broadcast(known))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("bigint")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / float(1 << 32))))
    scored = found.select(
        "doc_id", "n_words", (F.octet_length("buckets") / 2).cast("bigint").alias("n_features"), weight.alias("weight"),
        noise.alias("noise"),
    )
    scored = scored.select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + F.col("noise")).alias("score"))
    scored = staged(scored, "document_scores")
    is_eligible = F.col("n_words") >= least_words
    eligible = scored.where(is_eligible)
    drawn = share * eligible.count() // 100
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc("score"), F.asc("doc_id")]
    ranked = global_rank(eligible, order, parts, "place", stage=work_folder(spark, "ranked_documents"))
    rank = F.when(F.col("place") <= drawn, F.col("place"))
    columns = ["doc_id", "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).union(
        scored.where(~is_eligible).select(*columns, F.lit(None).cast("bigint"))
    )

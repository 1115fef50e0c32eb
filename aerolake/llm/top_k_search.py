"""Exact search for the best inner products, term at a time.

Every non-zero component of a vector is a posting of its term. A query walks
through its own terms and adds its weight times theirs to a dense array of
scores, one cell for each candidate at hand. The best cells are then picked by
partition selection and merged over all candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Queries sent to the executors at once; more are taken in turns.
QUERY_BLOCK = 4096


def _matrix(column: pa.Array, scale: float) -> np.ndarray:
    """Rows of whole numbers floor(scale * x); shorter rows end in zeros."""
    lengths = column.value_lengths().to_numpy()
    values = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    rows = np.zeros((len(column), int(lengths.max(initial=0))), np.int64)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = values.astype(np.int64)
    return rows


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids, in order."""
    at = np.arange(len(scores))
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        at = np.flatnonzero(scores >= least)
    return at[np.lexsort((ids[at], -scores[at]))[:k]]


def _searcher(
    block: Broadcast, k: int, scale: float
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        query_ids, queries = block.value
        empty = np.zeros(0, np.int64)
        best = [(empty, empty)] * len(query_ids)
        for batch in batches:
            ids = batch.column(0).to_numpy()
            rows = _matrix(batch.column(1), scale)
            postings = []
            for weights in rows.T:
                held = np.flatnonzero(weights)
                postings.append((slice(None) if len(held) == len(weights) else held, weights[held]))
            for q, query in enumerate(queries):
                scores = np.zeros(len(ids), np.int64)
                for term in np.flatnonzero(query[: len(postings)]):
                    held, weights = postings[term]
                    scores[held] += query[term] * weights
                others = np.flatnonzero(ids != query_ids[q])
                top = others[_best(ids[others], scores[others], k)]
                seen_ids = np.concatenate([best[q][0], ids[top]])
                seen_scores = np.concatenate([best[q][1], scores[top]])
                top = _best(seen_ids, seen_scores, k)
                best[q] = seen_ids[top], seen_scores[top]
        found = [len(ids) for ids, _ in best]
        columns = [np.repeat(query_ids, found)]
        columns += [np.concatenate([empty, *(pair[i] for pair in best)]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    return search


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, vec_id: str = "vec_id", vector: str = "embedding",
    scale: float = 1024.0,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's ``k`` best rows.

    Components x count as floor(``scale`` * x); a score is their inner product
    as a bigint. The rows that ``is_query`` marks are queries, and every row
    with another id is a candidate. Ties go to the smaller id. Vectors that are
    null or hold a null or non-finite component, and rows without an id, take
    no part. A shorter vector counts as if zeros followed. Rows that repeat a
    query's id ask once, with one of their vectors.
    """
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    known = F.col(vec_id).isNotNull() & F.col(vector).isNotNull() & ~bad
    rows = vectors.where(known)
    candidates = rows.select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    queries = rows.where(is_query).select(F.col(vec_id).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    queries = queries.groupBy("id").agg(F.min("vector").alias("vector"))
    count = 1 + queries.count() // QUERY_BLOCK
    parts = []
    for part in range(count):
        block = queries.where(F.pmod(F.xxhash64("id"), F.lit(count)) == part).toArrow().combine_chunks()
        ids, packed = block.column("id").to_numpy(), _matrix(block.column("vector").combine_chunks(), scale)
        sent = vectors.sparkSession.sparkContext.broadcast((ids, packed))
        parts.append(
            candidates.mapInArrow(_searcher(sent, k, scale), "query_id bigint, id bigint, score bigint")
        )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")

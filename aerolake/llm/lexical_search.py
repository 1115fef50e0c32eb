"""Exact ranked search by words, over documents in order of vector length.

A document is a vector of whole-number impacts, one for each query term that it
holds, and a score is its inner product with the query's term weights. The
longest vectors are searched first and set a bar for every query. Documents are
taken in buckets of similar length. By the Cauchy-Schwarz inequality no score in
a bucket exceeds query length times vector length, so a query passes over buckets
that stay below its bar. Within a bucket, a document's heaviest query terms and
what they leave of both lengths bound its score in the same way. Only documents
that could still reach the bar are scored, in whole numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerolake.llm.staging import staged
from aerolake.llm.text_arrays import ALPHANUMERIC, LOWER, hashes, pieces, words

#: Items and bytes of their texts that are searched for at once; more are taken in turns.
BLOCK_ITEMS, BLOCK_BYTES = 4096, 1 << 24
#: Documents in a bucket, and impacts sorted by vector length at once.
BUCKET, RUN = 4096, 1 << 22
#: Share of all vectors, the longest, that sets the first bars.
FIRST = 0.02
#: Share of a query's length that its heaviest terms leave for the bound.
REST = 0.4
_SLACK = 1 + 1e-9
_VECTOR = "doc_id bigint, n bigint, terms array<int>, values array<bigint>"


def _terms(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the words of some texts and the offsets between texts."""
    for data, bounds in pieces(texts):
        data = LOWER[data]
        starts, ends, offsets = words(data, bounds, ALPHANUMERIC)
        yield hashes(data, starts, ends), offsets


def _counted(vocabulary: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per document: its number of words, and which terms of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        for batch in batches:
            done = 0
            for found, offsets in _terms(batch.column(1)):
                rows = len(offsets) - 1
                owner = np.repeat(np.arange(rows), np.diff(offsets))
                term = np.minimum(np.searchsorted(known, found), len(known) - 1)
                held = known[term] == found
                keys, times = np.unique(owner[held] * len(known) + term[held], return_counts=True)
                cuts = pa.array(np.searchsorted(keys, np.arange(rows + 1) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(done, rows),
                        pa.array(np.diff(offsets)),
                        pa.ListArray.from_arrays(cuts, pa.array((keys % len(known)).astype(np.int32))),
                        pa.ListArray.from_arrays(cuts, pa.array(times)),
                    ],
                    names=["doc_id", "n", "terms", "values"],
                )
                done += rows

    return count


def _with_impacts(documents: int, all_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turn counts into impacts, which fall with the document's length, and add the vector's length."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, terms, times = batch.column(1).to_numpy(), batch.column(2), batch.column(3).flatten().to_numpy()
            sizes = terms.value_lengths().to_numpy()
            relative = 10 + (90 * n * documents) // all_words
            impacts = (1_000_000_000 * times) // (1000 * times + 8 * np.repeat(relative, sizes))
            squares = np.concatenate(([0.0], np.cumsum(impacts.astype(float) ** 2)))
            cuts = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), terms, pa.ListArray.from_arrays(pa.array(cuts), pa.array(impacts)),
                    pa.array(np.sqrt(np.maximum(np.diff(squares[cuts]), 0)) * _SLACK),
                ],
                names=["doc_id", "terms", "impacts", "length"],
            )

    return weigh


@dataclass
class Query:
    """An item's terms, heaviest first, with their whole-number weights."""

    item_id: int
    terms: np.ndarray
    weights: np.ndarray

    def __post_init__(self) -> None:
        left = np.append(np.cumsum(self.weights[::-1].astype(float) ** 2)[::-1], 0.0)
        #: The query's length without its first 0, 1, 2, ... terms.
        self.rest = np.sqrt(left) * _SLACK
        self.heavy = int(np.argmax(self.rest <= REST * self.rest[0]))


class _Bucket:
    """Vectors of similar length, by document and by term."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> None:
        self.ids, self.lengths, self.sizes, self.terms, self.impacts = ids, lengths, sizes, terms, impacts
        self.begins = np.cumsum(sizes) - sizes
        order = np.argsort(terms, kind="stable")
        self.by_term, self.holders = terms[order], np.repeat(np.arange(len(ids)), sizes)[order]
        self.term_impacts = impacts[order].astype(float)

    def hopeful(self, query: Query, bar: int) -> np.ndarray:
        """Documents whose heaviest query terms leave a score of ``bar`` possible."""
        score, squares = np.zeros(len(self.ids)), self.lengths**2
        heavy = query.terms[: query.heavy]
        low, high = (np.searchsorted(self.by_term, heavy, side) for side in ("left", "right"))
        for a, b, weight in zip(low.tolist(), high.tolist(), query.weights.tolist()):
            impacts, holders = self.term_impacts[a:b], self.holders[a:b]
            score[holders] += weight * impacts
            squares[holders] -= impacts**2
        # What rounding took from the squares is less than this share of the whole.
        left = np.sqrt(np.maximum(squares, 0) + 1e-9 * self.lengths**2)
        return np.flatnonzero((score + query.rest[query.heavy] * left) * _SLACK >= bar)

    def scores(self, chosen: np.ndarray, weight_of: np.ndarray) -> np.ndarray:
        """The exact scores of the chosen documents."""
        sizes = self.sizes[chosen]
        ends = np.cumsum(sizes)
        at = np.repeat(self.begins[chosen] - (ends - sizes), sizes) + np.arange(sizes.sum())
        sums = np.concatenate(([0], np.cumsum(weight_of[self.terms[at]] * self.impacts[at])))
        return sums[ends] - sums[ends - sizes]


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[_Bucket]:
    """A task's vectors, sorted by length in runs of bounded size and cut into buckets."""

    def of(run: list[pa.RecordBatch]) -> Iterator[_Bucket]:
        table = pa.Table.from_batches(run).sort_by([("length", "descending")])
        for k in range(0, table.num_rows, BUCKET):
            part = table.slice(k, BUCKET).combine_chunks()
            terms, impacts = (part.column(name).combine_chunks() for name in ("terms", "impacts"))
            yield _Bucket(
                part.column("doc_id").to_numpy(), part.column("length").to_numpy(), terms.value_lengths().to_numpy(),
                terms.flatten().to_numpy(), impacts.flatten().to_numpy(),
            )

    run, held = [], 0
    for batch in batches:
        run.append(batch)
        held += len(batch.column(1).flatten())
        if held > RUN:
            yield from of(run)
            run, held = [], 0
    if run:
        yield from of(run)


def _searcher(
    known: Broadcast, size: int, k: int
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best ``k`` documents of each query among a task's own, given the bars to reach."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, bars = known.value
        bars = bars.copy()
        reach = np.array([query.rest[0] for query in queries])
        empty = np.zeros(0, np.int64)
        best = [(empty, empty)] * len(queries)
        weight_of = np.zeros(size, np.int64)
        for bucket in _buckets(batches):
            for q in np.flatnonzero(reach * bucket.lengths[0] * _SLACK >= bars).tolist():
                query = queries[q]
                chosen = bucket.hopeful(query, int(bars[q]))
                weight_of[query.terms] = query.weights
                scores = bucket.scores(chosen, weight_of)
                weight_of[query.terms] = 0
                enough = scores >= bars[q]
                if not enough.any():
                    continue
                ids = np.concatenate([best[q][0], bucket.ids[chosen[enough]]])
                scores = np.concatenate([best[q][1], scores[enough]])
                top = np.lexsort((ids, -scores))[:k]
                best[q] = ids[top], scores[top]
                if len(top) == k:
                    bars[q] = max(bars[q], scores[top[-1]])
        found = [len(ids) for ids, _ in best]
        columns = [np.repeat([query.item_id for query in queries], found).astype(np.int64)]
        columns += [np.concatenate([empty, *(pair[i] for pair in best)]) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["item_id", "doc_id", "score"])

    return search


def _items(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """``item_id``, ``text`` and ``block``; blocks hold a bounded number of items and bytes."""
    items = items.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(text).alias("text"))
    items = items.where("item_id is not null and text is not null")
    count, size = items.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    blocks = 1 + max(count // BLOCK_ITEMS, int(size) // BLOCK_BYTES)
    return staged(items.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)).cast("int")), "items", "block")


def _ranked(parts: list[DataFrame], k: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return reduce(DataFrame.union, parts).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search_block(docs: DataFrame, block: pa.Table, k: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of candidates that hold each item's best ``k``."""
    context = docs.sparkSession.sparkContext
    order = np.argsort(block.column("item_id").to_numpy(), kind="stable")
    ids = block.column("item_id").to_numpy()[order]
    found = list(_terms(block.column("text").combine_chunks().take(pa.array(order))))
    sizes = np.concatenate([np.diff(offsets) for _, offsets in found])
    vocabulary, term = np.unique(np.concatenate([terms for terms, _ in found]), return_inverse=True)
    if not len(vocabulary):
        return docs.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")

    vectors = staged(docs.mapInArrow(_counted(context.broadcast(vocabulary)), _VECTOR), "term_counts")
    documents, all_words = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    # One row a term of the block's items.
    holding = vectors.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).toArrow()
    weights = np.zeros(len(vocabulary), np.int64)
    for of, n in zip(holding.column("term").to_pylist(), holding.column("n").to_pylist()):
        weights[of] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    queries = []
    owner = np.repeat(ids, sizes)
    for item in np.unique(owner).tolist():
        own = np.unique(term[np.searchsorted(owner, item) : np.searchsorted(owner, item, "right")])
        own = own[weights[own] > 0]
        own = own[np.argsort(-weights[own], kind="stable")]
        if len(own):
            queries.append(Query(item, own, weights[own]))

    weigh = _with_impacts(documents, max(int(all_words), 1))
    held = vectors.where("doc_id is not null and size(terms) > 0")
    held = held.mapInArrow(weigh, "doc_id bigint, terms array<int>, impacts array<bigint>, length double")
    held = staged(held, "impact_vectors")
    cut = held.agg(F.percentile_approx("length", 1 - FIRST)).first()[0] or 0.0

    def search(rows: DataFrame, bars: np.ndarray) -> DataFrame:
        searcher = _searcher(context.broadcast((queries, bars)), len(vocabulary), k)
        return rows.mapInArrow(searcher, "item_id bigint, doc_id bigint, score bigint")

    # A score counts from 1 up.
    bars = np.ones(len(queries), np.int64)
    first = staged(_ranked([search(held.where(F.col("length") >= cut), bars)], k), "first_results")
    reached = {row.item_id: row.score for row in first.where(F.col("rank") == k).collect()}
    bars = np.array([reached.get(query.item_id, 1) for query in queries], np.int64)
    return first.drop("rank").union(search(held.where(F.col("length") < cut), bars))


def best_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``k`` best documents.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z
    lower-cased. A term weighs more the fewer documents hold it; its impact on a
    document grows with its occurrences, ever more slowly, and falls with the
    document's length relative to the mean. Only scores above 0 count, and ties go
    to the smaller id. Null and empty texts hold no term. Rows that share an item's
    id are one item with the terms of all; rows without an item id ask nothing.
    Documents without an id count in the statistics but are not found. Rows that
    repeat a document are ranked one by one.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    asked = _items(items, item_id, item_text)
    parts = []
    for (block,) in asked.select("block").distinct().orderBy("block").collect():
        texts = asked.where(F.col("block") == block).select("item_id", "text").toArrow()
        parts.append(_search_block(rows, texts, k))
    if not parts:
        return docs.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    return _ranked(parts, k).select("item_id", "rank", "doc_id", "score")

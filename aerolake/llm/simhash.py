"""Near-duplicate texts by SimHash fingerprints compared bit slice by bit slice.

Equal fingerprints are folded into one first. Two fingerprints that differ in
at most three of 64 bits agree on at least two of five bit blocks, so the
fingerprints are bucketed under each of the ten pairs of blocks and compared
within the buckets. There, bit k of 64 fingerprints lies in one machine word:
an exclusive or and a carry-save counter update 64 distances at a time, and
words whose distances all exceed the radius are abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.components import components
from aerolake.llm.staging import staged
from aerolake.llm.text_arrays import LOWER, pieces, single_spaced

#: Fingerprints differ in this many bits at most when they are linked.
RADIUS = 3
#: A larger bucket is cut into parts, and every two parts are compared by themselves.
PART = 2048
_BLOCKS = RADIUS + 2
_SEED = 42


def fingerprints(column: pa.Array, shingle: int) -> np.ndarray:
    """The 64-bit SimHash of every text, from its runs of ``shingle`` words."""
    found = np.zeros(len(column), np.uint64)
    done = 0
    for data, bounds in pieces(column):
        spaced, _, starts, ends, offsets = single_spaced(LOWER[data], bounds)
        texts = spaced.tobytes()
        counts = np.diff(offsets)
        runs = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
        heads = np.repeat(offsets[:-1] - (np.cumsum(runs) - runs), runs) + np.arange(runs.sum())
        tails = np.minimum(heads + shingle, np.repeat(offsets[1:], runs)) - 1
        digest = xxhash.xxh64_intdigest
        values = np.fromiter(
            (digest(texts[a:b], _SEED) for a, b in zip(starts[heads].tolist(), ends[tails].tolist())),
            np.uint64,
            len(heads),
        )
        filled = np.flatnonzero(runs)
        if len(filled):
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones = np.add.reduceat(bits, (np.cumsum(runs) - runs)[filled], axis=0, dtype=np.int64)
            major = np.packbits(ones * 2 > runs[filled][:, None], axis=1, bitorder="little")
            found[done + filled] = major.view(np.uint64).ravel()
        done += len(counts)
    return found


def simhash(text: Column, shingle: int = 3) -> Column:
    """The SimHash of a text as a bigint holding 64 bits.

    A-Z are lower-cased, words are split at ASCII white space, and each run of
    ``shingle`` words, repeats included, votes with its XXH64 (seed 42) on
    every bit. A text of fewer words has one run; a null or blank text has
    fingerprint zero.
    """

    @F.arrow_udf("bigint")
    def of(column: pa.Array) -> pa.Array:
        return pa.array(fingerprints(column, shingle).view(np.int64))

    return of(text)


def _close_pairs(
    values: np.ndarray, begins: np.ndarray, sizes: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs within ``radius`` bits among members of the same group.

    Group g holds the ``sizes[g]`` values from ``begins[g]`` on.
    """
    widths = (sizes + 63) // 64
    first_word = np.cumsum(widths) - widths
    member = np.arange(len(values)) - np.repeat(begins, sizes)
    own_word = np.repeat(first_word, sizes) + member // 64
    lane = (member % 64).astype(np.uint64)
    by_word = np.searchsorted(own_word, np.arange(widths.sum()))
    planes = np.stack(
        [
            np.bitwise_or.reduceat(((values >> np.uint64(k)) & np.uint64(1)) << lane, by_word)
            for k in range(64)
        ]
    )
    filled = np.bitwise_or.reduceat(np.uint64(1) << lane, by_word)
    # Each value meets its own word and the later words of its group.
    ahead = np.repeat(first_word + widths, sizes) - own_word
    stops = np.cumsum(ahead)
    at = 0
    while at < len(values):
        to = max(at + 1, int(np.searchsorted(stops, (stops[at - 1] if at else 0) + (1 << 17), side="right")))
        many = ahead[at:to]
        value = np.repeat(np.arange(at, to), many)
        word = np.repeat(own_word[at:to] - (np.cumsum(many) - many), many) + np.arange(many.sum())
        own = word == own_word[value]
        later = ~np.uint64(0) << lane[value] << np.uint64(1)
        beyond = ~np.where(own, filled[word] & later, filled[word])
        counter = [np.zeros(len(value), np.uint64) for _ in range(radius.bit_length())]
        for k in range(64):
            if k % 8 == 0:
                alive = np.flatnonzero(~beyond)
                if len(alive) < len(value):
                    value, word, beyond = value[alive], word[alive], beyond[alive]
                    counter = [digit[alive] for digit in counter]
                if not len(value):
                    break
            ones = -((values[value] >> np.uint64(k)) & np.uint64(1))
            carry = planes[k][word] ^ ones
            for digit in range(len(counter)):
                counter[digit], carry = counter[digit] ^ carry, counter[digit] & carry
            beyond |= carry
        if len(value):
            # A radius of 2**n - 1 overflows exactly when a distance exceeds it.
            hits = np.unpackbits((~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            row, bit = np.nonzero(hits)
            group_begin = np.repeat(begins, sizes)[value[row]]
            group_word = np.repeat(first_word, sizes)[value[row]]
            yield value[row], group_begin + (word[row] - group_word) * 64 + bit
        at = to


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked members one label, the lowest index among them."""
    while True:
        a, b = labels[a], labels[b]
        apart = a != b
        if not apart.any():
            return
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels[labels], labels):
            labels[:] = labels[labels]


def _links_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that connect close members of each group; rows arrive grouped by ``bucket``."""

    def linked(table: pa.Table) -> pa.RecordBatch:
        key, bits, node = (table.column(k).to_numpy() for k in ("bucket", "bits", "node"))
        begins = np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1])))
        sizes = np.diff(np.append(begins, len(key)))
        labels = np.arange(len(key))
        for a, b in _close_pairs(bits.view(np.uint64), begins, sizes, RADIUS):
            _merge(labels, a, b)
        moved = np.flatnonzero(labels != np.arange(len(key)))
        a, b = node[moved], node[labels[moved]]
        return pa.RecordBatch.from_arrays(
            [pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["high", "low"]
        )

    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column("bucket").to_numpy()
        last = len(key) - int(np.argmax(key[::-1] != key[-1])) if key[0] != key[-1] else 0
        if last or (held and held[-1].column("bucket")[-1].as_py() != key[0]):
            yield linked(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield linked(pa.Table.from_batches(held))


def _buckets(prints: DataFrame) -> DataFrame:
    """``bits``, ``node`` and ``bucket``, once for each group to compare them in."""
    width = [64 * k // _BLOCKS for k in range(_BLOCKS + 1)]
    masks = [((1 << b) - (1 << a)) for a, b in zip(width, width[1:])]
    signed = [m - (1 << 64) if m >> 63 else m for m in (x | y for x, y in combinations(masks, 2))]
    keys = F.array(*[F.xxhash64(F.lit(k), F.col("bits").bitwiseAND(F.lit(m))) for k, m in enumerate(signed)])
    rows = prints.select("bits", "node", F.explode(keys).alias("key"))
    sizes = rows.groupBy(F.col("key").alias("of")).agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART)
    rows = rows.join(sizes, F.col("key") == F.col("of")).withColumn("parts", parts)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("bits"), "parts"))
    rows = rows.withColumn("with", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)))
    pair = F.xxhash64("key", F.least("part", "with"), F.greatest("part", "with"))
    return rows.select("bits", "node", F.when(F.col("parts") == 1, F.col("key")).otherwise(pair).alias("bucket"))


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 3
) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id`` for each row of ``docs``.

    Texts are linked when their SimHashes differ in at most three bits;
    ``component_id`` is the smallest id that links reach, the own one
    included. Null and blank texts share fingerprint zero and are linked like
    any other. Ids are bigint and should be unique: rows that repeat an id get
    a row each, and a null id never stands for a component unless all its
    members have none.
    """
    prints = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), simhash(F.col(text), shingle).alias("bits"))
    prints = staged(prints, "simhashes")
    folded = staged(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct_simhashes")
    known = folded.where("node is not null")
    grouped = _buckets(known).repartition("bucket").sortWithinPartitions("bucket")
    links = grouped.mapInArrow(_links_in_groups, "high bigint, low bigint")
    lowest = components(links)
    labelled = folded.join(lowest, folded["node"] == lowest["high"], "left").select(
        F.col("bits").alias("of"), F.coalesce("low", "node").alias("component_id")
    )
    return prints.join(labelled, prints["bits"] == labelled["of"]).select("doc_id", "bits", "component_id")

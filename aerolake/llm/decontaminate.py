"""Find passages that documents share with benchmark items, by winnowing.

From every window of word runs the smallest hash is kept as a fingerprint. Two
texts that share a span as long as a window keep the same fingerprint in it,
so every such span shows up where document and benchmark fingerprints meet.
Each meeting is then extended word by word to confirm and measure the span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.staging import staged
from aerolake.llm.text_arrays import ALPHANUMERIC, LOWER, hashes, pieces, run_hashes, words

#: Consecutive words that count as shared.
SPAN = 10
#: Words in one fingerprinted run; SPAN - RUN + 1 runs start in each window.
RUN = 5
#: Benchmark text sent to every executor at once; more is taken in turns.
BLOCK_BYTES = 1 << 24


def _winnowed(items: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs kept from one text's word hashes."""
    run = min(RUN, span)
    grams = run_hashes(items, run)
    width = span - run + 1
    if len(grams) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    lowest = np.lib.stride_tricks.sliding_window_view(grams, width)
    kept = np.unique(lowest.argmin(axis=1) + np.arange(len(lowest)))
    return kept, grams[kept]


class Benchmark:
    """Word hashes and fingerprints of some benchmark items."""

    def __init__(self, item_ids: np.ndarray, texts: pa.Array) -> None:
        found, offsets = [], [0]
        for data, bounds in pieces(texts):
            data = LOWER[data]
            starts, ends, own = words(data, bounds, ALPHANUMERIC)
            found.append(hashes(data, starts, ends))
            offsets.extend(offsets[-1] + own[1:])
        self.item_ids = item_ids
        self.words = np.concatenate([*found, np.zeros(0, np.uint64)])
        self.offsets = np.asarray(offsets, np.int64)
        # Items shorter than a span are one window of their own length.
        self.spans = np.minimum(np.diff(self.offsets), SPAN)
        self.prints = {}
        for span in sorted(set(self.spans.tolist()) - {0}):
            keys, places = [], []
            for item in np.flatnonzero(self.spans == span):
                begin = self.offsets[item]
                at, grams = _winnowed(self.words[begin : self.offsets[item + 1]], span)
                keys.append(grams)
                places.append(np.stack([at + begin, np.full(len(at), item)]))
            keys, places = np.concatenate(keys), np.concatenate(places, axis=1)
            order = np.argsort(keys, kind="stable")
            self.prints[span] = keys[order], places[:, order]

    def shared(self, text: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Shared spans of texts given as word hashes: starts, ends and items.

        Positions count words over all texts; ``offsets`` parts the texts.
        """
        parts = []
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        for span, (keys, places) in self.prints.items():
            run = min(RUN, span)
            grams = run_hashes(text, run)
            width = span - run + 1
            if len(grams) < width:
                continue
            lowest = grams[: len(grams) - width + 1].copy()
            for k in range(1, width):
                np.minimum(lowest, grams[k : k + len(lowest)], out=lowest)
            # A run is a fingerprint if it is the smallest of a window around it.
            kept = np.zeros(len(grams), bool)
            for k in range(width):
                kept[k : k + len(lowest)] |= grams[k : k + len(lowest)] == lowest
            at = np.flatnonzero(kept)
            first = np.searchsorted(keys, grams[at], side="left")
            many = np.searchsorted(keys, grams[at], side="right") - first
            at, first, many = at[many > 0], first[many > 0], many[many > 0]
            # One fingerprint may stand in many items, so meetings are taken in turns.
            totals, begin = np.cumsum(many), 0
            while begin < len(at):
                done = int(totals[begin - 1]) if begin else 0
                stop = max(begin + 1, int(np.searchsorted(totals, done + (1 << 20), side="right")))
                m = many[begin:stop]
                here = np.repeat(at[begin:stop], m)
                entry = np.repeat(first[begin:stop] - (np.cumsum(m) - m), m) + np.arange(m.sum())
                there, item = places[:, entry]
                parts.append(self._extended(text, offsets, owner, here, there, item, run, span))
                begin = stop
        if not parts:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        return tuple(np.concatenate(column) for column in zip(*parts))

    def _extended(self, text, offsets, owner, here, there, item, run, span):
        """Grow each meeting of runs within a window's reach; keep whole windows."""
        low, high = offsets[owner[here]], offsets[owner[here] + 1]
        item_low, item_high = self.offsets[item], self.offsets[item + 1]
        left, right = np.zeros(len(here), np.int64), np.zeros(len(here), np.int64)
        growing = np.ones(len(here), bool)
        for _ in range(span):  # the run itself must agree, then what follows it
            a, b = here + right, there + right
            growing &= (a < high) & (b < item_high)
            growing[growing] = text[a[growing]] == self.words[b[growing]]
            right += growing
        growing = right >= run
        for _ in range(span - run):
            a, b = here - left - 1, there - left - 1
            growing &= (a >= low) & (b >= item_low)
            growing[growing] = text[a[growing]] == self.words[b[growing]]
            left += growing
        whole = (right >= run) & (left + right >= span)
        return (here - left)[whole], (here + right)[whole], item[whole]


def _blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[Benchmark]:
    """The benchmark in parts whose text has about ``BLOCK_BYTES`` at most."""
    items = benchmark.select(F.col(item_id).cast("bigint").alias("item_id"), F.col(text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    count = 1 + int(size) // BLOCK_BYTES
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(count))
    for k in range(count):
        block = items.where("item_id is not null").where(part == k).toArrow().combine_chunks()
        texts = block.column("text").combine_chunks()
        yield Benchmark(block.column("item_id").to_numpy(), texts)


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of an array column and the row of each."""
    lengths = column.value_lengths().fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), np.repeat(np.arange(len(column)), lengths)


def _search(known, text: Column, found: Column) -> Column:
    """Add what one block of the benchmark shares with ``text`` to ``found``."""

    @F.arrow_udf("n_words bigint, starts array<bigint>, ends array<bigint>, items array<bigint>")
    def search(texts: pa.Array, starts: pa.Array, ends: pa.Array, items: pa.Array) -> pa.Array:
        index: Benchmark = known.value
        counts, spans, shared = [], [[], []], [[], []]
        row = 0
        for data, bounds in pieces(texts):
            data = LOWER[data]
            a, b, offsets = words(data, bounds, ALPHANUMERIC)
            begin, end, item = index.shared(hashes(data, a, b), offsets)
            owner = np.searchsorted(offsets, begin, side="right") - 1
            spans[0].append(np.stack([owner + row, begin - offsets[owner], end - offsets[owner]]))
            shared[0].append(np.stack([owner + row, index.item_ids[item]]))
            counts.append(np.diff(offsets))
            row += len(bounds) - 1
        before, rows = _flat(starts)
        spans[1].append(np.stack([rows, before, _flat(ends)[0]]).astype(np.int64))
        shared[1].append(np.stack([_flat(items)[1], _flat(items)[0]]).astype(np.int64))
        rows, begin, end = _joined(np.concatenate(spans[0] + spans[1], axis=1))
        cuts = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)).astype(np.int32))
        pairs = np.unique(np.concatenate(shared[0] + shared[1], axis=1), axis=1)
        item_cuts = pa.array(np.searchsorted(pairs[0], np.arange(len(texts) + 1)).astype(np.int32))
        return pa.StructArray.from_arrays(
            [
                pa.array(np.concatenate([*counts, np.zeros(0, np.int64)])),
                pa.ListArray.from_arrays(cuts, pa.array(begin)),
                pa.ListArray.from_arrays(cuts, pa.array(end)),
                pa.ListArray.from_arrays(item_cuts, pa.array(pairs[1])),
            ],
            names=["n_words", "starts", "ends", "items"],
        )

    return search(text, found["starts"], found["ends"], found["items"])


def _joined(spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping or touching spans of a row made one; columns row, start and end."""
    if not spans.shape[1]:
        return spans[0], spans[1], spans[2]
    rows, begin, end = spans[:, np.lexsort((spans[1], spans[0]))]
    # Rows are set apart so that one running maximum of ends serves all.
    shift = rows * (int(end.max()) + 2)
    reach = np.maximum.accumulate(end + shift)
    fresh = np.concatenate(([True], (begin + shift)[1:] > reach[:-1]))
    heads = np.flatnonzero(fresh)
    tails = np.append(heads[1:], len(rows)) - 1
    return rows[heads], begin[heads], reach[tails] - shift[tails]


def with_shared_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "shared",
) -> DataFrame:
    """``docs`` with a struct column ``into`` on what each text shares.

    Its fields: ``n_words``, the text's words (A-Z lower-cased, ASCII
    punctuation and controls parting them); ``starts`` and ``ends``, the word
    positions of the separate stretches covered by shared spans of ``SPAN``
    words; ``items``, the ids of the items that own those spans. An item with
    fewer words is one span; one without words, with a null text or a null id
    shares nothing. A null text has no words. A column already named ``into``
    is replaced. Items sharing an id count as one.
    """
    context = docs.sparkSession.sparkContext
    empty = F.array().cast("array<bigint>")
    names = [name for name in docs.columns if name != into]
    found = docs.select(
        *names, F.struct(empty.alias("starts"), empty.alias("ends"), empty.alias("items")).alias(into)
    )
    for k, block in enumerate(_blocks(benchmark, item_id, item_text)):
        if k:
            found = staged(found, "shared_passages")
        found = found.withColumn(into, _search(context.broadcast(block), found[text], found[into]))
    return found

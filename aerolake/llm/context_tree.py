"""Score texts with a byte-level context-tree weighting model.

A byte is eight binary decisions. For each decision and each context of up to
``DEPTH`` preceding bytes, the zeros and ones seen in training give a
Krichevsky-Trofimov estimate. Context-tree weighting mixes the estimates of all
depths: a context's own block probability is weighed against the product of
those of its longer contexts. Every context that occurs is a node.

The tree grows with the corpus, so it is never whole in one place. Texts are dealt
into blocks, and each block lists its distinct windows of a byte and its context.
Windows that share their ``TOP + 1`` nearest bytes of context meet in one part, which
weighs all longer contexts by itself. Only the few shorter ones are combined
across parts. Each block then gets the estimates of its own windows back. The
words of the simpler base model are counted the same way.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.staging import staged
from aerolake.llm.text_arrays import LOWER, hashes, mixed, pieces, single_spaced

#: Bytes of context before each byte, and of the contexts that are combined across parts.
DEPTH, TOP = 5, 2
#: Bytes of text in a block, about, and of text whose distinct windows a part holds.
BLOCK_BYTES, PART_BYTES = 1 << 25, 1 << 23
#: Beyond this many parts, lists of a block's windows become too short; parts grow instead.
MOST_PARTS = 1 << 14
#: Stands before and after every text; UTF-8 has no such byte.
_EDGE = 255
_BYTES, _WORDS = 0, 1
_COUNTED = "part int, kind tinyint, block int, keys binary, counts binary"
_KNOWN = "block int, kind tinyint, keys binary, found binary, distinct bigint, total bigint"
_SCORED = {
    "doc_id": pa.int64(), "is_training": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
    "logs": pa.float64(), "score": pa.float64(),
}


def _windows(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte and each end of text with its context as one number, and its text.

    The nearest byte of context comes first and the byte itself last.
    """
    lengths = np.diff(bounds)
    owner = np.repeat(np.arange(len(lengths)), lengths)
    padded = np.full(len(data) + (DEPTH + 1) * len(lengths), _EDGE, np.int64)
    padded[np.arange(len(data)) + owner * (DEPTH + 1) + DEPTH] = data
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    at = np.arange(len(owner)) + (owner + 1) * DEPTH
    code = np.zeros(len(padded) - DEPTH, np.int64)
    for k in [*range(DEPTH - 1, -1, -1), DEPTH]:
        code <<= 8
        code |= padded[k : k + len(code)]
    return code[at - DEPTH], owner


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each different key once, in order, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[heads], np.add.reduceat(counts, heads) if len(heads) else counts


class _Tally:
    """Counts of keys that arrive in runs, summed whenever as many are new as known."""

    def __init__(self) -> None:
        self.keys, self.counts, self.new, self.waiting = np.zeros(0, np.int64), np.zeros(0, np.int64), [], 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.new.append((keys, counts))
        self.waiting += len(keys)
        if self.waiting > len(self.keys):
            self.total()

    def total(self) -> tuple[np.ndarray, np.ndarray]:
        if self.new:
            keys, counts = zip((self.keys, self.counts), *self.new)
            self.keys, self.counts = _summed(np.concatenate(keys), np.concatenate(counts))
            self.new, self.waiting = [], 0
        return self.keys, self.counts


def _counter(parts: int) -> Callable[[pa.Table], pa.Table]:
    """How often each window and word of a block occurs in training, dealt into parts.

    Those of other texts are listed with a count of zero.
    """

    def count(block: pa.Table) -> pa.Table:
        tallies = {_BYTES: _Tally(), _WORDS: _Tally()}
        for chunk in block.to_batches():
            trained = chunk.column("is_training").to_numpy(zero_copy_only=False)
            for is_trained in (False, True):
                texts = chunk.column("text").take(pa.array(np.flatnonzero(trained == is_trained)))
                for data, bounds in pieces(texts, 1 << 21):
                    data, bounds, starts, ends, _ = single_spaced(LOWER[data], bounds)
                    for kind, keys in (
                        (_BYTES, _windows(data, bounds)[0]), (_WORDS, hashes(data, starts, ends).view(np.int64))
                    ):
                        keys, counts = np.unique(keys, return_counts=True)
                        tallies[kind].add(keys, counts * int(is_trained))
        rows = []
        for kind, tally in tallies.items():
            keys, counts = tally.total()
            near = keys >> 8 * (DEPTH - TOP) if kind == _BYTES else keys
            part = (mixed(near.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            for k in np.flatnonzero(np.diff(cuts)).tolist():
                own = order[cuts[k] : cuts[k + 1]]
                rows.append((k, kind, keys[own].tobytes(), counts[own].tobytes()))
        part, kind, keys, counts = zip(*rows) if rows else ((), (), (), ())
        return pa.table({
            "part": pa.array(part, pa.int32()), "kind": pa.array(kind, pa.int8()),
            "block": pa.array([block.column("block")[0].as_py()] * len(rows), pa.int32()),
            "keys": pa.array(keys, pa.binary()), "counts": pa.array(counts, pa.binary()),
        })

    return count


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """ln of the gamma function for x >= 1/2, by Stirling's series at x + 6."""
    y = x + 6
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - shift


def _block(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """ln of the Krichevsky-Trofimov probability of a block with these counts."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


@dataclass
class _Level:
    """The decisions after all contexts of one length, by their codes in order.

    A code holds the context, nearest byte first, and in its last byte the
    decisions made so far. ``weighed`` is ln of the mixture with all longer contexts.
    """

    codes: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    block: np.ndarray
    weighed: np.ndarray

    def shorter(self) -> tuple[np.ndarray, np.ndarray]:
        """The codes after contexts without their farthest byte, and each decision's place there."""
        return np.unique(self.codes >> 16 << 8 | self.codes & 255, return_inverse=True)

    def below(self, above: "_State") -> "_State":
        """Mix this level into what shorter contexts say of its decisions."""
        at = np.searchsorted(above.codes, self.codes >> 16 << 8 | self.codes & 255)
        so_far, left = above.so_far[at], above.left[at]
        own = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        one = np.where(self.zeros + self.ones > 0, so_far + left * own, above.one[at])
        share = np.exp(self.block - self.weighed - math.log(2))
        return _State(self.codes, so_far + left * share * own, left * (1 - share), one)


@dataclass
class _State:
    """Per decision: mixed probability of a one so far, weight left for longer contexts, estimate if none was seen."""

    codes: np.ndarray
    so_far: np.ndarray
    left: np.ndarray
    one: np.ndarray


def _weighed_level(codes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, split: np.ndarray) -> _Level:
    block = _block(zeros, ones)
    return _Level(codes, zeros, ones, block, np.logaddexp(block, split) - math.log(2))


def _shorter_level(level: _Level) -> _Level:
    codes, up = level.shorter()
    return _weighed_level(codes, *(np.bincount(up, x, len(codes)) for x in (level.zeros, level.ones, level.weighed)))


def _decisions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes and outcomes of the eight decisions of every window, the first of all windows first."""
    symbol = keys & 255
    codes = [keys - symbol + (1 << k) + (symbol >> 8 - k) for k in range(8)]
    return np.concatenate(codes), np.concatenate([symbol >> 7 - k & 1 for k in range(8)])


def _long_levels(keys: np.ndarray, counts: np.ndarray) -> tuple[list[_Level], np.ndarray, np.ndarray]:
    """Levels of a part from the longest contexts up, and each decision's place and outcome."""
    codes, bits = _decisions(keys)
    codes, place = np.unique(codes, return_inverse=True)
    times = np.tile(counts, 8).astype(float)
    zeros, ones = np.bincount(place, times * (1 - bits), len(codes)), np.bincount(place, times * bits, len(codes))
    block = _block(zeros, ones)
    levels = [_Level(codes, zeros, ones, block, block)]
    while len(levels) < DEPTH - TOP:
        levels.append(_shorter_level(levels[-1]))
    return levels, place, bits


def _tallied(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    tally = _Tally()
    for keys, counts in zip(part.column("keys"), part.column("counts")):
        tally.add(np.frombuffer(keys.as_buffer(), np.int64), np.frombuffer(counts.as_buffer(), np.int64))
    return tally.total()


def _summary(part: pa.Table) -> pa.Table:
    """What a part adds to the decisions after the longest contexts that it shares with others."""
    levels, _, _ = _long_levels(*_tallied(part))
    codes, up = levels[-1].shorter()
    sums = {name: np.bincount(up, getattr(levels[-1], name), len(codes)) for name in ("zeros", "ones", "weighed")}
    return pa.table({"code": codes, **sums})


def _top_state(summaries: DataFrame) -> _State:
    """The mixture down to contexts of ``TOP`` bytes.

    One row for each decision after such a context comes to the driver: at most
    2 ** (8 * TOP + 8), and a few hundred thousand for real text.
    """
    sums = summaries.groupBy("code").agg(*[F.sum(name).alias(name) for name in ("zeros", "ones", "weighed")]).toArrow()
    codes, zeros, ones, split = (sums.column(name).to_numpy() for name in ("code", "zeros", "ones", "weighed"))
    order = np.argsort(codes)
    levels = [_weighed_level(codes[order], zeros[order], ones[order], split[order])]
    while len(levels) <= TOP:
        levels.append(_shorter_level(levels[-1]))
    # Before any context: nothing is mixed yet, and either outcome is as likely.
    codes = levels[-1].codes
    state = _State(codes, np.zeros(len(codes)), np.ones(len(codes)), np.full(len(codes), 0.5))
    for level in reversed(levels):
        state = level.below(state)
    return state


def _finder(top: Broadcast) -> Callable[[pa.Table], pa.Table]:
    """Per block: log10 of each window's last byte given the others, or how often each word occurs in training."""

    def find(part: pa.Table) -> pa.Table:
        keys, counts = _tallied(part)
        kind = part.column("kind")[0].as_py()
        if kind == _BYTES:
            levels, place, bits = _long_levels(keys, counts)
            state = top.value
            for level in reversed(levels):
                state = level.below(state)
            one = state.one[place]
            found = np.log10(np.where(bits == 1, one, 1 - one)).reshape(8, -1).sum(axis=0)
        else:
            found = counts.astype(float)
        own = [np.frombuffer(keys_of.as_buffer(), np.int64) for keys_of in part.column("keys")]
        # The part's totals stand in its first row only.
        rest = [0] * (len(own) - 1)
        return pa.table({
            "block": part.column("block"), "kind": part.column("kind"), "keys": part.column("keys"),
            "found": pa.array([found[np.searchsorted(keys, x)].tobytes() for x in own], pa.binary()),
            "distinct": pa.array([int((counts > 0).sum()), *rest]), "total": pa.array([int(counts.sum()), *rest]),
        })

    return find


def _scored(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Per text of a block: tokens, those that occur in training, their logs, and the score."""
    lookups = []
    for kind in (_BYTES, _WORDS):
        rows = known.filter(pa.array(known.column("kind").to_numpy() == kind))
        keys, found = (
            np.concatenate([np.zeros(0, dtype), *(np.frombuffer(x.as_buffer(), dtype) for x in rows.column(name))])
            for name, dtype in (("keys", np.int64), ("found", np.float64))
        )
        order = np.argsort(keys)
        lookups.append((keys[order], found[order]))
    (windows, window_logs), (words, word_counts) = lookups
    logs_of_words = np.log10(word_counts + 1)
    parts = [pa.table({name: pa.array([], kind) for name, kind in _SCORED.items()})]
    for chunk in texts.to_batches():
        done = 0
        for data, bounds in pieces(chunk.column("text"), 1 << 20):
            count = len(bounds) - 1
            data, bounds, starts, ends, offsets = single_spaced(LOWER[data], bounds)
            codes, owner = _windows(data, bounds)
            codes, place = np.unique(codes, return_inverse=True)
            score = np.bincount(owner, window_logs[np.searchsorted(windows, codes)][place], count)
            at = np.searchsorted(words, hashes(data, starts, ends).view(np.int64))
            owner = np.repeat(np.arange(count), np.diff(offsets))
            parts.append(pa.table({
                "doc_id": chunk.column("doc_id").slice(done, count),
                "is_training": chunk.column("is_training").slice(done, count),
                "n_tokens": np.diff(offsets) + 1,
                "n_known": np.bincount(owner[word_counts[at] > 0], minlength=count),
                "logs": np.bincount(owner, logs_of_words[at], count),
                "score": score,
            }))
            done += count
    return pa.concat_tables(parts)


def score_texts(
    docs: DataFrame, is_training: Column, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Log probabilities of every text under two models learned from some of them.

    Returns for each row ``doc_id``, ``is_training``, ``n_tokens``, ``n_known``,
    ``train_tokens``, ``base_score`` and ``score``. ``score`` is the log10
    probability of the text's tokens under the context tree, spelled out with a
    blank after each word; ``base_score`` is that under add-one smoothed token
    counts. Tokens are the words between ASCII white space with A-Z
    lower-cased, and one end. ``n_known`` counts tokens that occur in training. A null
    text is empty, and a row for which ``is_training`` is null is not learned from.
    Repeated rows are counted and scored one by one.
    """
    texts = docs.select(
        F.col(doc_id).cast("bigint").alias("doc_id"),
        F.coalesce(is_training, F.lit(False)).alias("is_training"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    size, trained = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count_if("is_training")).first()
    blocks, parts = 1 + int(size) // BLOCK_BYTES, min(8 + int(size) // PART_BYTES, MOST_PARTS)
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")
    blocked = texts.select(block, "*").groupBy("block")
    counted = staged(blocked.applyInArrow(_counter(parts), _COUNTED), "block_counts")
    windows = counted.where(F.col("kind") == _BYTES).groupBy("part")
    top = _top_state(windows.applyInArrow(_summary, "code bigint, zeros double, ones double, weighed double"))
    finder = _finder(docs.sparkSession.sparkContext.broadcast(top))
    known = staged(counted.groupBy("part", "kind").applyInArrow(finder, _KNOWN), "block_estimates")
    distinct, total = known.where(F.col("kind") == _WORDS).agg(
        F.coalesce(F.sum("distinct"), F.lit(0)), F.coalesce(F.sum("total"), F.lit(0))
    ).first()
    # The end of a text is a token like any word.
    tokens, kinds = total + trained, distinct + (trained > 0)
    schema = "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint, logs double, score double"
    scored = blocked.cogroup(known.groupBy("block")).applyInArrow(_scored, schema)
    base = F.col("logs") + math.log10(trained + 1) - F.col("n_tokens") * math.log10(tokens + kinds + 1)
    return scored.select(
        "doc_id", "is_training", "n_tokens", (F.col("n_known") + int(trained > 0)).alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"), base.alias("base_score"), "score",
    )

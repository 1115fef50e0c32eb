"""Label the languages of a text word by word, mixed texts included.

The scripts of a word's characters leave only the languages written in them.
Each candidate scores the word by its letter sequences, and the Viterbi path
through the words, with a penalty for every switch, labels spans of one
language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text_arrays import LOWER, mixed, pieces, words

#: Cells that letter sequences are hashed into, for each language.
CELLS = 1 << 16
#: What a switch of language costs, in nats.
SWITCH = 15.0
#: A language is written in a script that this share of its words use.
SCRIPT_SHARE = 0.01

_LEAD = np.arange(256)
_LETTERS = (_LEAD >= 128) | ((_LEAD >= 97) & (_LEAD <= 122)) | ((_LEAD >= 65) & (_LEAD <= 90))
#: First bytes at which the next script's characters begin in UTF-8: Latin,
#: Greek, Cyrillic, Armenian and Hebrew, Arabic and Syriac, South and Southeast
#: Asian, general symbols and kana, Han, Hangul, others.
_SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD5, 0xD8, 0xE0, 0xE2, 0xE4, 0xEA, 0xEE)
_SCRIPTS = np.searchsorted(_SCRIPT_STARTS, _LEAD, side="right") - 1
_SCRIPTS[(_LEAD >= 128) & (_LEAD < 192)] = 0  # inner bytes of a character say nothing


def _features(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cells of all letter sequences, the first of each word, the words' scripts and offsets.

    A sequence is up to four bytes of a word ending at each of its bytes; a
    blank stands before the word and after it.
    """
    data = LOWER[data]
    starts, ends, offsets = words(data, bounds, _LETTERS)
    lengths = ends - starts
    if not len(starts):
        return np.zeros(0, np.int64), starts, starts, offsets
    begins = np.cumsum(lengths + 1) - (lengths + 1)
    spelled = np.full(int(lengths.sum()) + len(lengths) + 3, 32, np.uint64)
    kept = data[_LETTERS[data]]
    spelled[3 + np.arange(len(kept)) + np.repeat(np.arange(len(lengths)), lengths)] = kept
    code = np.zeros(len(spelled) - 3, np.uint64)
    for k in range(4):
        code = code << np.uint64(8) | spelled[k : k + len(code)]
    scripts = np.maximum.reduceat(_SCRIPTS[spelled[3:].astype(np.int64)], begins)
    return (mixed(code) % np.uint64(CELLS)).astype(np.int64), begins, scripts, offsets


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of cells and, below zero, of scripts, per language of a partition."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        named = batch.column("lang").dictionary_encode()
        names, langs = named.dictionary.to_pylist(), named.indices.to_numpy()
        row = 0
        for data, bounds in pieces(batch.column("text")):
            cells, begins, scripts, offsets = _features(data, bounds)
            owner = langs[row : row + len(bounds) - 1]
            row += len(owner)
            word_lang = np.repeat(owner, np.diff(offsets))
            cell_lang = np.repeat(word_lang, np.diff(np.append(begins, len(cells))))
            for k in np.unique(word_lang):
                total = totals.setdefault(names[k], np.zeros(CELLS + len(_SCRIPT_STARTS), np.int64))
                total[:CELLS] += np.bincount(cells[cell_lang == k], minlength=CELLS)
                total[CELLS:] += np.bincount(scripts[word_lang == k], minlength=len(_SCRIPT_STARTS))
    for name, total in totals.items():
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([name] * len(held)), pa.array(held), pa.array(total[held])], names=["lang", "cell", "n"]
        )


@dataclass
class LanguageModel:
    """Learned languages in order, a log probability per cell, and their scripts."""

    languages: list[str]
    logs: np.ndarray  # cells x languages
    written: np.ndarray  # scripts x languages


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the letter sequences of all texts with a language.

    The counts have a fixed number of cells per language.
    """
    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = rows.select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = counts.mapInArrow(_counted, "lang string, cell bigint, n bigint")
    table = counts.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names = table.column("lang").to_pylist()
    languages = sorted(set(names))
    place = {name: k for k, name in enumerate(languages)}
    total = np.zeros((CELLS + len(_SCRIPT_STARTS), len(languages)))
    total[table.column("cell").to_numpy(), [place[name] for name in names]] = table.column("n").to_numpy()
    cells, scripts = total[:CELLS], total[CELLS:]
    logs = np.log((cells + 0.5) / (cells.sum(axis=0) + 0.5 * CELLS))
    return LanguageModel(languages, logs.astype(np.float32), scripts > SCRIPT_SHARE * scripts.sum(axis=0))


def _paths(scores: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The best language of every word, all texts side by side, word after word."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    heads, lengths = offsets[:-1][order], lengths[order]
    back = np.zeros(scores.shape, np.int16)
    stay = np.arange(scores.shape[1])
    total = np.zeros((len(order), scores.shape[1]))
    steps = int(lengths.max(initial=0))
    active = np.searchsorted(-lengths, -np.arange(steps), side="left")  # texts longer than each step
    for step, count in enumerate(active.tolist()):
        best = total[:count]
        if step:
            top = best.argmax(axis=1)[:, None]
            reach = np.take_along_axis(best, top, 1) - SWITCH
            back[heads[:count] + step] = np.where(reach > best, top, stay)
            best = np.maximum(best, reach)
        best = best + scores[heads[:count] + step]
        total[:count] = best - best.max(axis=1)[:, None]
    labels = np.zeros(len(scores), np.int64)
    current = total.argmax(axis=1)
    for step in range(steps - 1, -1, -1):
        at = heads[: active[step]] + step
        labels[at] = current[: len(at)]
        current[: len(at)] = back[at, current[: len(at)]]
    return labels


def languages(text: Column, model: Broadcast) -> Column:
    """A struct on each text: its main language, that one's share, and the spans.

    ``lang`` has the most letters, ties to the first by name; ``share`` is its
    part of them. ``spans`` lists ``lang`` and the number of ``words`` of each
    stretch in order; words are runs of letters. A text that is null or
    has no letter is ``und`` with share 0 and no span, as is any text when no
    language has been learned.
    """

    @F.arrow_udf("lang string, share double, spans array<struct<lang: string, words: bigint>>")
    def of(texts: pa.Array) -> pa.Array:
        known = model.value
        names = pa.array([*known.languages, "und"])
        main, share, span_lang, span_words, spans = [], [], [], [], []
        for data, bounds in pieces(texts, 1 << 22):
            count = len(bounds) - 1
            cells, begins, scripts, offsets = _features(data, bounds)
            if not known.languages or not len(begins):
                main.append(np.full(count, len(known.languages)))
                share.append(np.zeros(count))
                spans.append(np.zeros(count, np.int64))
                continue
            scores = np.column_stack([np.add.reduceat(column[cells], begins) for column in known.logs.T])
            allowed = known.written[scripts]
            scores[~allowed & allowed.any(axis=1)[:, None]] = -1e30
            labels = _paths(scores, offsets)
            owner = np.repeat(np.arange(count), np.diff(offsets))
            letters = np.diff(np.append(begins, len(cells))) - 1
            size = len(known.languages)
            held = np.bincount(owner * size + labels, letters, count * size).reshape(count, size)
            filled = held.sum(axis=1)
            main.append(np.where(filled > 0, held.argmax(axis=1), size))
            share.append(held.max(axis=1) / np.maximum(filled, 1))
            fresh = np.flatnonzero(np.diff(owner * size + labels, prepend=-1))
            span_lang.append(labels[fresh])
            span_words.append(np.diff(np.append(fresh, len(labels))))
            spans.append(np.bincount(owner[fresh], minlength=count))
        none = np.zeros(0, np.int64)
        cuts = np.concatenate([none, np.zeros(1, np.int64), np.cumsum(np.concatenate([none, *spans]))]).astype(np.int32)
        parts = pa.StructArray.from_arrays(
            [names.take(pa.array(np.concatenate([none, *span_lang]))), pa.array(np.concatenate([none, *span_words]))],
            names=["lang", "words"],
        )
        return pa.StructArray.from_arrays(
            [
                names.take(pa.array(np.concatenate([none, *main]))),
                pa.array(np.concatenate([np.zeros(0), *share])),
                pa.ListArray.from_arrays(pa.array(cuts), parts),
            ],
            names=["lang", "share", "spans"],
        )

    found = of(text)
    has_letter = F.coalesce(F.regexp_like(text, F.lit(r"\p{L}")), F.lit(False))
    nothing = F.struct(
        F.lit("und").alias("lang"), F.lit(0.0).alias("share"),
        F.array().cast("array<struct<lang: string, words: bigint>>").alias("spans"),
    )
    return F.when(has_letter, found).otherwise(nothing)

"""Tell toxic from ordinary text by how well each compresses.

Two Zstandard dictionaries are trained, on ordinary and on toxic text. Every
window of a text is compressed with either; a window that gets shorter with
the toxic one holds strings that mark toxic text. The savings of a text become a
probability through a calibration on labelled texts that the dictionaries have
not seen.

Most of any text is ordinary, so the toxic dictionary learns only strings that
ordinary text makes dear: those whose many occurrences in toxic text would take
far fewer bits by their frequency there than by that in ordinary text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Words in one window, and the bytes at which a longer window is cut.
WINDOW, LONGEST = 16, 4096
#: Sizes of the trained ordinary and toxic dictionaries, in bytes.
ORDINARY_BYTES, TOXIC_BYTES = 110_000, 8_000
#: Bytes in a string that may mark toxic text, and what it must save over all
#: toxic windows, in natural units of information.
STRING, GAIN = 7, 20.0
#: One in this many texts calibrates; the others make the dictionaries.
HELD_BACK = 4


def _windows(text: str) -> list[bytes]:
    """The text in lower case, cut into runs of whole words with a space around each."""
    words = text.encode("utf-8", "replace").lower().split()
    runs = [b" %b " % b" ".join(words[k : k + WINDOW]) for k in range(0, len(words), WINDOW)]
    if any(len(run) > LONGEST for run in runs):
        runs = [run[k : k + LONGEST] for run in runs for k in range(0, len(run), LONGEST)]
    return runs


@dataclass
class ToxicityModel:
    """Contents of both dictionaries and the weights of (1, largest, second, mean saving)."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]

    def __getstate__(self) -> dict:
        return {name: getattr(self, name) for name in ("ordinary", "toxic", "weights")}

    @cached_property
    def _compressors(self) -> tuple[zstandard.ZstdCompressor, zstandard.ZstdCompressor]:
        # The same settings for both, with tables large enough for every string of a dictionary.
        settings = zstandard.ZstdCompressionParameters.from_level(
            5, window_log=17, hash_log=17, chain_log=16, search_log=4, min_match=5,
            strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0,
        )
        made = []
        # Ordinary text ends both, so that it costs the same with either.
        for content in (self.ordinary, self.toxic + self.ordinary):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(compression_params=settings)
            made.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))
        return made[0], made[1]

    def savings(self, text: str | None) -> tuple[float, float, float]:
        """Bytes that the toxic dictionary saves in the two windows where it saves most, and in the mean."""
        runs = _windows(text) if text and self.toxic else []
        if not runs:
            return 0.0, 0.0, 0.0
        plain, toxic = (compressor.compress for compressor in self._compressors)
        saved = sorted(max(len(plain(run)) - len(toxic(run)), 0) for run in runs)
        return saved[-1], saved[-2] if len(saved) > 1 else 0, sum(saved) / len(saved)

    def score(self, savings: np.ndarray) -> np.ndarray:
        """Probabilities from rows of savings."""
        return 1 / (1 + np.exp(-(self.weights[0] + savings @ np.array(self.weights[1:]))))


def _strings(windows: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every string of ``STRING`` bytes in the windows as a number, and its window."""
    data = np.frombuffer(b"".join(run + b"\n" for run in windows), np.uint8).astype(np.uint64)
    owner = np.repeat(np.arange(len(windows)), [len(run) + 1 for run in windows])
    code = np.zeros(max(len(data) - STRING + 1, 0), np.uint64)
    for k in range(STRING):
        code = code << np.uint64(8) | data[k : k + len(code)]
    return code, owner[: len(code)]


def _among(code: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which numbers are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(code), bool)
    return known[np.minimum(np.searchsorted(known, code), len(known) - 1)] == code


def _holding(windows: list[bytes], chosen: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The different strings, or those of them in ``chosen``, and how many windows hold each."""
    found = [np.zeros(0, np.uint64)]
    for k in range(0, len(windows), 4096):  # bounds the memory that all positions take
        code, owner = _strings(windows[k : k + 4096])
        if chosen is not None:
            held = _among(code, chosen)
            code, owner = code[held], owner[held]
        order = np.lexsort((owner, code))
        code, owner = code[order], owner[order]
        fresh = np.ones(len(code), bool)
        fresh[1:] = (code[1:] != code[:-1]) | (owner[1:] != owner[:-1])
        found.append(code[fresh])
    return np.unique(np.concatenate(found), return_counts=True)


def _telling_strings(toxic: list[bytes], ordinary: list[bytes]) -> np.ndarray:
    """Strings whose code in toxic windows is far shorter by their frequency there, sorted.

    That ordinary text quotes such a string now and then does not remove it.
    """
    strings, count = _holding(toxic)
    strings, count = strings[count > 2], count[count > 2]
    usual = np.zeros(len(strings))
    known, held = _holding(ordinary, strings)
    usual[np.searchsorted(strings, known)] = held
    expected = (usual + 0.5) * len(toxic) / max(len(ordinary), 1)
    gain = count * np.log(count / expected) - (count - expected)
    return strings[(count > expected) & (gain > GAIN)]


def _contents(toxic: list[str], ordinary: list[str]) -> tuple[bytes, bytes]:
    """Dictionaries trained on ordinary windows and on the telling strings of toxic ones.

    A window counts once, however many copies of its text there are. Ordinary
    windows that hold a telling string are left out.
    """
    if not toxic:
        return b"", b""
    marked, usual = (sorted({run for text in texts for run in _windows(text)}) for texts in (toxic, ordinary))
    telling = _telling_strings(marked, usual)
    kept, strings = [], []
    for k in range(0, len(usual), 4096):
        part = usual[k : k + 4096]
        code, owner = _strings(part)
        quoting = set(owner[_among(code, telling)].tolist())
        kept += [run for n, run in enumerate(part) if n not in quoting]
    for run in marked:
        held = np.flatnonzero(_among(_strings([run])[0], telling))
        for own in np.split(held, np.flatnonzero(np.diff(held) > STRING) + 1):
            if len(own):
                strings.append(run[own[0] : own[-1] + STRING])
    return _trained(kept, ORDINARY_BYTES), _trained(strings, TOXIC_BYTES)


def _trained(windows: list[bytes], size: int) -> bytes:
    """The text of a dictionary trained on the windows, or their plain end if there are few."""
    try:
        trained = zstandard.train_dictionary(size, windows).as_bytes()
        return trained[len(trained) // 50 :]  # the head holds entropy tables, not text
    except zstandard.ZstdError:
        return b"".join(windows)[-size:]


def _fitted(rows: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, held finite by a small penalty."""
    x = np.column_stack([np.ones(len(rows)), rows])
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - 0.01 * weights
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(weights)), slope)
        weights = weights + np.clip(step, -5, 5)
    return tuple(weights.tolist())


def train(
    docs: DataFrame,
    labels: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    toxic: str = "toxic",
    sample: int = 3000,
    sample_bytes: int = 1 << 25,
) -> ToxicityModel:
    """Learn from the texts of ``docs`` whose id ``labels`` marks 1 (toxic) or 0.

    At most ``sample`` toxic and twice as many ordinary texts are taken, chosen
    by a hash of the id, and of each kind at most ``sample_bytes``. A text above a
    hundredth of that is not chosen. An id with several texts gives one of them.
    Most of the texts make the dictionaries, the others calibrate. An id marked
    both ways counts as toxic; without any toxic text, none is found.
    """
    known = labels.where(F.col(toxic).isin(0, 1)).groupBy(F.col(doc_id).alias("_id")).agg(F.max(toxic).alias("_toxic"))
    size = F.octet_length(F.col(text))
    sizes = docs.where(size <= sample_bytes // 100).groupBy(F.col(doc_id).alias("_id")).agg(F.min(size).alias("_size"))
    known = known.join(sizes, "_id")
    order = [F.xxhash64("_id"), F.col("_id")]
    chosen = known.where("_toxic = 1").orderBy(*order).limit(sample)
    chosen = chosen.union(known.where("_toxic = 0").orderBy(*order).limit(2 * sample))
    # At most 3 * sample ids, marks and sizes: few enough for one task and to send everywhere.
    so_far = F.sum("_size").over(Window.partitionBy("_toxic").orderBy(*order))
    chosen = chosen.withColumn("_so_far", so_far).where(F.col("_so_far") <= sample_bytes)
    texts = docs.select(F.col(doc_id).alias("_doc"), F.col(text).alias("_text"))
    rows = texts.join(F.broadcast(chosen), F.col("_doc") == F.col("_id")).where(F.octet_length("_text") == F.col("_size"))
    rows = rows.groupBy("_doc", "_toxic").agg(F.min("_text").alias("_text"))
    rows = sorted(map(tuple, rows.collect()))
    texts_of = {mark: [body for _, own, body in rows if own == mark] for mark in (0, 1)}
    first = {mark: [body for k, body in enumerate(texts) if k % HELD_BACK] for mark, texts in texts_of.items()}
    second = {mark: texts[::HELD_BACK] for mark, texts in texts_of.items()}
    model = ToxicityModel(*_contents(first[1], first[0]), (-5.0, 0.0, 0.0, 0.0))
    if second[0] and second[1] and model.toxic:
        savings = np.array([model.savings(body) for mark in (0, 1) for body in second[mark]], float)
        marks = np.repeat([0.0, 1.0], [len(second[0]), len(second[1])])
        model.weights = _fitted(savings, marks)
    return model


def toxicity(text: Column, model: Broadcast) -> Column:
    """The probability that a text is toxic; null and empty texts save nothing."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        savings = [model.value.savings(text.as_py()) for text in texts]
        return pa.array(model.value.score(np.array(savings, float).reshape(-1, 3)))

    return of(text)

"""Accept or reject URLs by rules, and by their spelling where no rule fits.

URLs that a rule decides teach two character models, one of accepted and one
of rejected URLs. Each is a Markov model of variable order: an estimate after
a long context leans on that after the next shorter one as far as the context
is rarely seen. Any other URL goes to the class whose model finds it likelier
per character, by a margin calibrated on decided URLs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerolake.llm.text_arrays import LOWER, pieces

#: Longest context, in bytes.
ORDER = 5


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(url_host: Column, url_path: Column, rules: Sequence[str]) -> Column:
    """The longest rule that fits, else null.

    A rule is a host and the start of a path, such as ``example.com/en/``. It
    fits the host and all its subdomains.
    """
    fitting = []
    for rule in sorted(rules, key=len, reverse=True):
        name, slash, rest = rule.partition("/")
        fits = (url_host == name) | url_host.endswith("." + name)
        fitting.append(F.when(fits & url_path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fitting, F.lit(None).cast("string"))


def _contexts(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each end of text, it and the ``ORDER`` bytes before; and its text."""
    codes, owners, row = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], 0
    for data, bounds in pieces(column):
        lengths = np.diff(bounds)
        padded = np.zeros(len(data) + (ORDER + 1) * len(lengths), np.uint64)
        owner = np.repeat(np.arange(len(lengths)), lengths)
        padded[np.arange(len(data)) + owner * (ORDER + 1) + ORDER] = LOWER[data]
        owner = np.repeat(np.arange(len(lengths)), lengths + 1)
        code = np.zeros(len(padded) - ORDER, np.uint64)
        for k in range(ORDER + 1):
            code = code << np.uint64(8) | padded[k : k + len(code)]
        codes.append(code[np.arange(len(owner)) + owner * ORDER])
        owners.append(owner + row)
        row += len(lengths)
    return np.concatenate(codes), np.concatenate(owners)


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], 0)


class SpellingModel:
    """Byte probabilities after contexts of every length up to ``ORDER``."""

    def __init__(self, texts: pa.Array) -> None:
        codes, _ = _contexts(texts)
        self.levels = []
        for order in range(ORDER + 1):
            grams, counts = np.unique(codes & np.uint64((1 << 8 * (order + 1)) - 1), return_counts=True)
            contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
            totals = np.add.reduceat(counts, first)
            followers = np.diff(np.append(first, len(grams)))
            self.levels.append((grams, counts, contexts, totals, followers))

    def log_probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Of each byte after its context; each estimate leans on the next shorter one."""
        likely = np.full(len(codes), 1 / 256)
        for order, (grams, counts, contexts, totals, followers) in enumerate(self.levels):
            wanted = codes & np.uint64((1 << 8 * (order + 1)) - 1)
            seen = _looked_up(grams, counts, wanted)
            total = _looked_up(contexts, totals, wanted >> np.uint64(8))
            kinds = _looked_up(contexts, followers, wanted >> np.uint64(8))
            likely = np.where(total > 0, (seen + kinds * likely) / np.maximum(total + kinds, 1), likely)
        return np.log(likely)


@dataclass
class UrlModel:
    """Both models and the margin from which a URL is accepted."""

    accepted: SpellingModel
    rejected: SpellingModel
    margin: float = 0.0

    def differences(self, urls: pa.Array) -> np.ndarray:
        """Log probability as accepted minus as rejected, per character."""
        codes, owner = _contexts(urls)
        gain = self.accepted.log_probabilities(codes) - self.rejected.log_probabilities(codes)
        return np.bincount(owner, gain, len(urls)) / np.maximum(np.bincount(owner, minlength=len(urls)), 1)


def train(decided: DataFrame, sample: int = 20_000) -> UrlModel | None:
    """Learn from rows (``url``, ``accept``), or return None without both classes.

    At most ``sample`` different URLs of either class are taken, chosen by a
    hash. Every other one is kept back to set the margin, halfway between the
    classes' errors.
    """
    halves = []
    for accept in (True, False):
        urls = decided.where((F.col("accept") == accept) & F.col("url").isNotNull()).select("url").distinct()
        chosen = urls.orderBy(F.xxhash64("url"), "url").limit(sample).toArrow().column("url")
        texts = sorted(chosen.to_pylist())
        if len(texts) < 2:
            return None
        halves.append((pa.array(texts[::2]), pa.array(texts[1::2])))
    model = UrlModel(SpellingModel(halves[0][0]), SpellingModel(halves[1][0]))
    good, bad = (np.sort(model.differences(held)) for _, held in halves)
    margins = np.concatenate([good, bad])
    errors = np.searchsorted(good, margins) / len(good) + 1 - np.searchsorted(bad, margins) / len(bad)
    best = margins[errors == errors.min()]
    below = bad[bad < best.min()]
    model.margin = float((best.min() + below.max()) / 2) if len(below) else float(best.min())
    return model


def judge(
    pages: DataFrame, allow: Sequence[str], block: Sequence[str], page_id: str = "page_id", url: str = "url"
) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``margin`` of each page.

    The longest fitting rule decides; ``verdict`` is ``allow`` or ``block``.
    Without one, the character models do, and ``margin`` tells how far the URL
    is on the accepted side. A URL that is null or has no ``://`` has an empty
    host and path and fits no rule; null is judged as empty text. If the pages
    give no examples of both classes, URLs without a rule are allowed.
    """
    rows = pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"))
    rows = rows.select("page_id", "url", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"))
    rows = rows.withColumn("rule", matching_rule(F.col("host"), F.col("path"), [*allow, *block]))
    by_rule = F.when(F.col("rule").isNotNull(), F.col("rule").isin(*allow))
    known = rows.select("url", by_rule.alias("accept")).where("accept is not null")
    model = pages.sparkSession.sparkContext.broadcast(train(known))

    @F.arrow_udf("double")
    def margin(urls: pa.Array) -> pa.Array:
        if model.value is None:
            return pa.array(np.zeros(len(urls)))
        return pa.array(model.value.differences(urls) - model.value.margin)

    rows = rows.withColumn("margin", margin("url"))
    accept = F.coalesce(by_rule, F.col("margin") >= 0)
    verdict = F.when(accept, "allow").otherwise("block")
    return rows.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "margin")

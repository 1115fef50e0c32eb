"""Cut texts into token sequences of a fixed length with as little room left as possible.

Pieces are packed in groups by best-fit decreasing: longest first, each into the
fullest sequence that still holds it. Dual feasible functions give a number of
sequences that no packing of a group can beat. A group that needs more has a
gap, and its emptier sequences are exchanged: they meet those of other groups
and are packed anew, level by level. Groups without a gap exchange only their
emptiest sequence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.staging import staged
from aerolake.llm.text_arrays import encoded

#: Pieces packed together, and groups whose exchanged pieces meet on the next level.
GROUP, FAN = 1 << 16, 16
#: Bytes of text whose words are tokenized at once.
RUN_BYTES = 1 << 23
#: Words given to the tokenizer in one call, and letters of words whose ids a worker remembers.
CALL, REMEMBERED = 4096, 1 << 24
_IDS = np.dtype("<u4")


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that drops white space.

    Such a tokenizer never joins what white space parts, so each different word
    is encoded once and remembered.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their names in a text are text
        self._forget()

    def _forget(self) -> None:
        self.place: dict[str, int] = {}
        self.letters = 0
        self.known, self.lengths = np.zeros(0, _IDS), np.zeros(0, np.int64)

    def _learn(self, words: list[str]) -> None:
        found, lengths = [self.known], [self.lengths]
        for k in range(0, len(words), CALL):
            part = words[k : k + CALL]
            tokens = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            found.append(np.array(tokens.ids, _IDS))
            lengths.append(np.bincount(np.array(tokens.word_ids, np.int64), minlength=len(part)))
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words))))
        self.letters += sum(map(len, words))
        self.known, self.lengths = np.concatenate(found), np.concatenate(lengths)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts and the n + 1 offsets between texts; null is empty."""
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if self.letters > REMEMBERED:
            self._forget()
        self._learn([word for word in distinct if word not in self.place])
        place = np.fromiter(map(self.place.__getitem__, distinct), np.int64, len(distinct))
        place = place[coded.indices.to_numpy()]
        own = self.lengths[place]
        ends = np.concatenate(([0], np.cumsum(own)))
        first = (np.cumsum(self.lengths) - self.lengths)[place]
        at = np.repeat(first - ends[:-1], own) + np.arange(ends[-1])
        bounds = np.concatenate(([0], np.cumsum(words.value_lengths().to_numpy())))
        return self.known[at], ends[bounds]


@lru_cache(maxsize=1)
def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for all tasks of a worker."""
    return WordTokenizer(definition)


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row spans of at most ``RUN_BYTES`` of text, or of one longer text."""
    _, bounds = encoded(texts)
    start = 0
    while start < len(texts):
        stop = int(np.searchsorted(bounds, bounds[start] + RUN_BYTES, side="right")) - 1
        stop = max(start + 1, stop)
        yield start, stop
        start = stop


def _cutter(definition: Broadcast, capacity: int, end: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in batches:
            for low, high in _runs(batch.column(1)):
                ids, bounds = tokenizer.ids(batch.column(1).slice(low, high - low))
                rows, pieces, starts, parts = [], [], [], []
                for row in range(high - low):
                    text = np.append(ids[bounds[row] : bounds[row + 1]], _IDS.type(end)).astype(_IDS)
                    for piece, start in enumerate(range(0, len(text), capacity)):
                        rows.append(low + row)
                        pieces.append(piece)
                        starts.append(start)
                        parts.append(text[start : start + capacity].tobytes())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(pieces, pa.int32()), pa.array(starts, pa.int64()), pa.array(parts, pa.binary()),
                    ],
                    names=["doc_id", "piece", "start", "ids"],
                )

    return cut


def token_pieces(
    docs: DataFrame, definition: str, capacity: int = 2048, end: int = 0, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Every text as pieces of at most ``capacity`` token ids: ``doc_id``, ``piece``, ``start``, ``ids``.

    ``definition`` is the JSON of a tokenizer that drops white space. Each
    text's ids are followed by ``end``, so an empty or null text has one id.
    Only texts with more ids than ``capacity`` have several pieces, numbered from
    0, all but the last full. ``start`` counts the text's ids before the piece, and
    ``ids`` holds little-endian unsigned 32-bit numbers. Repeated rows give their
    pieces each.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).alias("text"))
    known = docs.sparkSession.sparkContext.broadcast(definition)
    return rows.mapInArrow(_cutter(known, capacity, end), "doc_id bigint, piece int, start bigint, ids binary")


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of the lengths can go below.

    A dual feasible function gives shares of a sequence that add up to 1 at
    most in whatever fits into one. Two families are tried: lengths within t
    of ``capacity`` count as whole and those below t as nothing; or lengths
    are rounded to multiples of 1 / k, up only where they are beyond one.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    pieces, room = np.cumsum(count), np.cumsum(count * size)
    t = np.arange(1, capacity // 2 + 1)
    whole = (pieces[-1] - pieces[capacity - t]) * capacity
    best = max(int(room[-1]), int((whole + room[capacity - t] - room[t - 1]).max(initial=0)))
    best = -(-best // capacity)
    for k in range(1, 21):
        # Shares times k; exact multiples of 1 / (k + 1) keep their own share.
        whole, part = np.divmod((k + 1) * size, capacity)
        share = np.where(part == 0, whole * k, whole * (k + 1))
        best = max(best, -(-int((share * count).sum()) // (k * (k + 1))))
    return best


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Each piece's sequence, numbered from 0, and its place there, by best-fit decreasing."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_ones: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some sequence has room for exactly r more
    used = 0
    order = np.argsort(-lengths, kind="stable")
    for k, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            own = open_ones[room].pop()
            if not open_ones[room]:
                rooms ^= 1 << room
        else:
            room, own, used = capacity, used, used + 1
        sequence[k], offset[k] = own, capacity - room
        left = room - length
        if left:
            open_ones[left].append(own)
            rooms |= 1 << left
    return sequence, offset


def _to_exchange(lengths: np.ndarray, sequence: np.ndarray, capacity: int) -> np.ndarray:
    """Marks the pieces that leave their group; see the module's text.

    Emptier sequences go first, and no more pieces than leave room for those of
    the other groups on the next level.
    """
    filled = np.bincount(sequence, lengths)
    order = np.argsort(filled, kind="stable")
    order = order[filled[order] < capacity]
    if len(filled) <= least_sequences(lengths, capacity):
        order = order[:1]
    held = np.cumsum(np.bincount(sequence)[order])
    leaving = np.zeros(len(filled), bool)
    leaving[order[held <= max(GROUP // FAN, 1)]] = True
    return leaving[sequence]


def _packer(capacity: int, level: int, is_last: bool) -> Callable[[pa.Table], pa.Table]:
    def pack(group: pa.Table) -> pa.Table:
        group = group.sort_by("row")
        lengths = group.column("length").to_numpy()
        sequence, offset = best_fit(lengths, capacity)
        before = group.column("sequence_id").to_numpy()
        if level and len(np.unique(before)) <= sequence.max() + 1:
            # Packing anew saved nothing: the sequences stay as they came.
            ids, offset, sequence = before, group.column("offset").to_numpy(), np.unique(before, return_inverse=True)[1]
        else:
            ids = (level << 58) + (group.column("part")[0].as_py() << 18) + sequence
        leaves = np.zeros(len(ids), bool) if is_last else _to_exchange(lengths, sequence, capacity)
        found = {"sequence_id": ids, "offset": offset, "leaves": leaves}
        return pa.table({name: found.get(name, group.column(name)) for name in group.column_names})

    return pack


def packed(pieces: DataFrame, length: str = "length", capacity: int = 2048) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in sequences of ``capacity`` tokens.

    ``length`` names an integer column from 1 to ``capacity``. A sequence's
    pieces follow each other without gaps from offset 0. Columns already named
    like the two new ones are replaced. Each row is packed by itself, also where rows repeat.
    """
    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    numbered = pieces.select(F.monotonically_increasing_id().alias("row"), F.struct(*names).alias("piece"))
    numbered = staged(numbered, "pieces_to_pack")
    groups = -(-numbered.count() // GROUP)
    rows = numbered.select(
        F.pmod(F.xxhash64("row"), F.lit(max(groups, 1))).alias("part"), "row",
        F.col("piece")[length].cast("bigint").alias("length"),
        F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"), F.lit(False).alias("leaves"),
    )
    done, level = [], 0
    while True:
        packer = _packer(capacity, level, groups <= 1)
        rows = staged(rows.groupBy("part").applyInArrow(packer, rows.schema), "packed_pieces")
        done.append(rows.where(~F.col("leaves")))
        if groups <= 1:
            break
        rows = rows.where("leaves").withColumn("part", F.floor(F.col("part") / FAN))
        groups, level = -(-groups // FAN), level + 1
    places = done[0]
    for part in done[1:]:
        places = places.union(part)
    places = places.select(F.col("row").alias("of"), "sequence_id", "offset")
    joined = numbered.join(places, F.col("row") == F.col("of"))
    return joined.select(*[F.col("piece")[name].alias(name) for name in names], "sequence_id", "offset")


def sequences(packed_pieces: DataFrame, ids: str = "ids") -> DataFrame:
    """``sequence_id`` and ``ids`` of each sequence, its pieces' ids put together in order."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(ids).alias("ids"))))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed_pieces.groupBy("sequence_id").agg(joined.alias("ids"))

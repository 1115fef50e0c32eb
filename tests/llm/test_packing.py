"""Sequence packing: exact round trips, bounds and comparison with known best packings."""

import os
import random
import zlib
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolake.llm import packing
from aerolake.llm.queries import packed_documents

tokenizers = pytest.importorskip("tokenizers")


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def _texts():
    draw = random.Random(6)
    words = ["The", "it's", "naïve", "été", "don't", "12345", "...", "日本語", "x y", "ß", "🙂", "a\x1fb", "<|endoftext|>"]
    text = lambda n: draw.choice([" ", "\n", "\t "]).join(draw.choice(words) for _ in range(n))
    return [None, "", " \n", text(9000), "y" * 5000] + [text(draw.choice([1, 40, 300])) for _ in range(120)]


def _ids(definition, text):
    plain = tokenizers.Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    return plain.encode(text or "", add_special_tokens=False).ids + [0]


def test_sequences_hold_every_id_once(spark, definition):
    rows = [(k * 3, text, "x") for k, text in enumerate(_texts())]
    rows += [rows[7]] * 3 + [(None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string")
    pieces = packing.token_pieces(docs, definition, capacity=256).withColumn("length", (F.octet_length("ids") / 4).cast("int"))
    found = packing.packed(pieces, capacity=256).collect()
    whole = {}
    for row in found:
        whole.setdefault((row.doc_id, row.piece), []).append(np.frombuffer(row.ids, "<u4"))
        assert 1 <= row.length <= 256 and row.start == 256 * row.piece
    for key, text, _ in rows:
        ids = _ids(definition, text)
        parts = [ids[a : a + 256] for a in range(0, len(ids), 256)]
        copies = 4 if key == rows[7][0] else 1
        for piece, part in enumerate(parts):
            held = whole.pop((key, piece), None)
            if held is not None:
                assert len(held) == copies and all(own.tolist() == part for own in held)
    assert not whole
    together = {row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in packing.sequences(packing.packed(pieces, capacity=256)).collect()}
    assert max(map(len, together.values())) <= 256
    assert sum(map(len, together.values())) == sum(row.length for row in found)
    assert packing.packed(pieces.limit(0), capacity=256).count() == 0


def _check_layout(rows, capacity):
    rows = sorted(rows, key=lambda r: (r.sequence_id, r.offset))
    for _, own in groupby(rows, key=lambda r: r.sequence_id):
        end = 0
        for row in own:
            assert row.offset == end
            end += row.length
        assert end <= capacity
    return len({r.sequence_id for r in rows})


@pytest.mark.parametrize("group, fan", [(1 << 16, 16), (64, 4)])
def test_few_sequences_are_used(spark, monkeypatch, group, fan):
    monkeypatch.setattr(packing, "GROUP", group)
    monkeypatch.setattr(packing, "FAN", fan)
    draw = random.Random(8)
    lengths = []
    for _ in range(300):  # cut full sequences into parts, so that the best packing is known
        cuts = sorted({0, 100, *(draw.randrange(1, 100) for _ in range(draw.randrange(5)))})
        lengths += [b - a for a, b in zip(cuts, cuts[1:])]
    table = spark.createDataFrame([(n, "kept") for n in lengths], "length int, offset string")
    found = packing.packed(table, capacity=100).collect()
    assert sorted(r.length for r in found) == sorted(lengths)
    assert 300 <= _check_layout(found, 100) <= (303 if group > 64 else 309)


def test_the_bound_never_exceeds_the_best_packing():
    draw = random.Random(1)

    def fewest(left, rooms):
        if not left:
            return len(rooms)
        best = len(rooms) + len(left)
        for room in {r for r in rooms if r >= left[0]}:
            others = list(rooms)
            others.remove(room)
            best = min(best, fewest(left[1:], others + [room - left[0]]))
        return min(best, fewest(left[1:], rooms + [12 - left[0]]))

    tight = 0
    for _ in range(200):
        lengths = sorted((draw.randint(1, 12) for _ in range(draw.randint(1, 7))), reverse=True)
        best, bound = fewest(lengths, []), packing.least_sequences(np.array(lengths), 12)
        assert bound <= best
        tight += bound == best
        sequence, offset = packing.best_fit(np.array(lengths), 12)
        assert best <= sequence.max() + 1 and np.bincount(sequence, lengths).max() <= 12
    assert tight > 150
    assert packing.least_sequences(np.array([7] * 9), 12) == 9


def test_the_registered_form(spark, scratch, definition):
    docs = [(k, text) for k, text in enumerate(_texts())]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    found = packed_documents(spark, scratch).collect()
    _check_layout(found, 2048)
    expected = set()
    for key, text in docs:
        ids = np.array(_ids(definition, text), "<u4")
        for piece, start in enumerate(range(0, len(ids), 2048)):
            part = ids[start : start + 2048]
            expected.add((key, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert {(r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found} == expected
    assert len(found) == len(expected)

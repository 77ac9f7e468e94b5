from __future__ import annotations

from texts import documents, odd_texts, random_texts
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from registrum.llm import bpe, packing
from registrum.llm.words import text_slices

LIBRARY = Tokenizer.from_file(bpe.default_vocabulary())
CODEC = bpe.Codec(bpe.read_vocabulary())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("aetTn'sr ,.-!\n\t 　é1")), min_size=1, max_size=5))
def test_ids_equal_the_library_and_decode_to_the_text(texts):
    import pyarrow as pa

    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    batch = pa.RecordBatch.from_arrays([pa.array(texts)], names=["text"])
    for _, found in text_slices([batch]):
        ids, offsets = CODEC.encode(found)
    got = [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])]
    assert got == [LIBRARY.encode(t, add_special_tokens=False).ids for t in texts]
    assert [CODEC.decode(x) for x in got] == [LIBRARY.decode(x, skip_special_tokens=False) for x in got]


def test_round_trip_of_a_table(spark):
    texts = odd_texts() + random_texts(50)
    rows = bpe.decode_ids(bpe.encode_texts(documents(spark, texts, ids="old"))).collect()
    assert {r.doc_id: r.ids for r in rows} == {i: LIBRARY.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(texts)}


def test_pieces_fill_sequences_without_gaps(spark):
    texts = odd_texts() + random_texts(300) + ["same text"] * 50
    pieces = packing.token_pieces(documents(spark, texts), size=64, end_id=2).cache()
    packed = packing.pack(pieces, ["doc_id", "piece"], size=64).collect()
    by_document, by_sequence = {}, {}
    for r in packed:
        by_document.setdefault(r.doc_id, []).append((r.piece, r.start, r.ids))
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        assert r.length == len(r.ids)
    for i, t in enumerate(texts):
        parts = sorted(by_document[i])
        assert sum((p[2] for p in parts), []) == [*LIBRARY.encode(t or "", add_special_tokens=False).ids, 2]
        assert [p[0] for p in parts] == list(range(len(parts))) and all(len(p[2]) == 64 for p in parts[1:])
        assert [p[1] for p in parts] == [sum(len(q[2]) for q in parts[:k]) for k in range(len(parts))]
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    tokens = sum(r.length for r in packed)
    assert len(by_sequence) <= 1.02 * tokens / 64 + 1


def test_empty_table(spark):
    pieces = packing.token_pieces(documents(spark, []))
    assert packing.pack(pieces, ["doc_id", "piece"]).count() == 0


def test_packing_carries_columns_of_any_name(spark):
    rows = [(k, k % 9 + 1, f"g{k}", -k, "old", "old") for k in range(40)]
    pieces = spark.createDataFrame(rows, "doc_id long, length long, _group string, _rank int, offset string, group string")
    packed = packing.pack(pieces, ["doc_id"], size=10).collect()
    assert sorted((r.doc_id, r.length, r._group, r._rank, r.group) for r in packed) == [(*r[:4], r[5]) for r in rows]
    ends = {(r.sequence_id, r.offset + r.length) for r in packed}
    assert all(r.offset == 0 or (r.sequence_id, r.offset) in ends for r in packed)

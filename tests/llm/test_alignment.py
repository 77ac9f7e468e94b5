from __future__ import annotations

import hashlib
from collections import Counter

import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from texts import documents, odd_texts, random_texts
from tokenizers import Tokenizer

from registrum.llm import alignment, bpe
from registrum.llm.words import whole_texts

BYTES = Tokenizer.from_file(bpe.default_vocabulary())
BYTES.encode_special_tokens = True
PIECES = sentencepiece.SentencePieceProcessor(model_file=alignment.default_pieces())
CODECS = alignment.codecs(bpe.read_vocabulary(), alignment.read_pieces())
ALPHABET = bpe.byte_alphabet()


def by_hand(text: str | None):
    """Tokens of both libraries as (id, first byte, end), and the groups between shared ends."""
    whole = b" " + (text or "").encode()
    a = [(i, bytes(ALPHABET[c] for c in BYTES.id_to_token(i))) for i in BYTES.encode(whole.decode(), add_special_tokens=False).ids]
    piece = lambda i: bytes([int(PIECES.id_to_piece(i)[3:5], 16)]) if PIECES.is_byte(i) else PIECES.id_to_piece(i).replace("▁", " ").encode()
    b = [(i, piece(i)) for i in PIECES.encode(text or "")]
    if not text or any(b"".join(t for _, t in side) != whole for side in (a, b)):
        return [], [], []
    spans = []
    for side in (a, b):
        end, out = 0, []
        for i, token in side:
            out.append((i, end, end + len(token)))
            end += len(token)
        spans.append(out)
    shared = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
    groups = [([i for i, s, _ in spans[0] if lo <= s < hi], [i for i, s, _ in spans[1] if lo <= s < hi]) for lo, hi in zip([0, *shared], shared)]
    return spans[0], spans[1], groups


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.text(), st.text("aetTn'sr ▁,.-!\n\t 　é1好")), min_size=1, max_size=4))
def test_groups_lie_between_shared_ends(texts):
    import pyarrow as pa

    texts = [t.encode("utf-8", "ignore").decode() for t in texts]
    lists = [[v[a:b].tolist() for a, b in zip(at, at[1:])] for v, at in alignment.align(whole_texts(pa.array([" " + t for t in texts])), *CODECS)]
    for text, a, b, a_sizes, b_sizes in zip(texts, *lists):
        left, right, groups = by_hand(text)
        assert (a, b) == ([i for i, _, _ in left], [i for i, _, _ in right])
        assert (a_sizes, b_sizes) == ([len(g) for g, _ in groups], [len(g) for _, g in groups])


def test_links_are_counted_over_all_texts(spark, monkeypatch):
    texts = [t for t in odd_texts() if len(t or "") < 1000] + random_texts(40) + ["x▁y", "a  b "] + ["the same words"] * 9
    expected, counts = [], Counter()
    for text in texts:
        a, b, groups = by_hand(text)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        counts.update(links)
        expected.append((a, b, groups, links))
    most = {}
    for (_, j), n in counts.items():
        most[j] = max(n, most.get(j, 0))
    for frequent in (1 << 17, 20):
        monkeypatch.setattr(alignment, "FREQUENT", frequent)
        df = documents(spark, texts, n_links="x", pair=1, a_ids="y").drop("lang")
        rows = {r.doc_id: r for r in alignment.link_strength(df).collect()}
        assert len(rows) == len(texts) and rows[0].pair == 1
        for k, (a, b, groups, links) in enumerate(expected):
            spelled = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
            got = rows[k]
            assert (got.n_a, got.n_b, got.n_groups, got.n_links) == (len(a), len(b), len(groups), len(links))
            assert got.groups_sha256 == (hashlib.sha256(spelled.encode()).hexdigest() if groups else "")
            assert got.count_sum == sum(counts[p] for p in links)
            assert got.n_best == sum(counts[p] == most[p[1]] for p in links)


def test_long_text_without_shared_cuts_and_no_texts(spark):
    texts = ["好" * 50_000, "a" * 100_001]
    rows = alignment.align_texts(documents(spark, texts)).orderBy("doc_id").collect()
    assert all(sum(r.a_sizes) == len(r.a_ids) > 0 and sum(r.b_sizes) == len(r.b_ids) > 0 for r in rows)
    assert alignment.link_strength(documents(spark, [])).count() == 0

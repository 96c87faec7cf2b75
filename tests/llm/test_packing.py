"""Token ids against the tokenizer itself, and packings against a plain best-fit packing."""

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from zonecast.llm import packing, tokens

PATH = tokens.default_tokenizer()


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from([" ", "  ", "\n", "\t", "Ab", "é", "1", "'s", " ", "\x1c", "<|endoftext|>", "#"]), max_size=12).map("".join) | st.text(), max_size=4))
def test_ids_equal_those_of_the_whole_text(texts):
    encoder = tokens.shared_tokenizer(PATH)
    for text, ids in zip(texts, encoder.ids(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def best_fit(counts, capacity):
    free = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [i for i, r in enumerate(free) if r >= length]
            if fits:
                free[min(fits, key=free.__getitem__)] -= length
            else:
                free.append(capacity - length)
    return len(free)


def check_layouts(counts, capacity):
    layouts = packing.plan_layouts(counts, capacity)
    places = Counter()
    for layout in layouts:
        assert layout.n > 0 and layout.free == capacity - sum(p[0] for p in layout.parts) >= 0
        for length, rank in layout.parts:
            places.update((length, rank + i) for i in range(layout.n))
    assert places == Counter((length, i) for length, n in counts.items() for i in range(n))
    return sum(x.n for x in layouts)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 30), max_size=30))
def test_every_document_has_one_place_in_few_sequences(counts):
    assert check_layouts(counts, 64) <= 1.05 * best_fit(counts, 64) + 1


def test_few_documents_take_no_more_sequences_than_best_fit():
    counts = {1: 1, 14: 6, 24: 12, 27: 4}
    assert check_layouts(counts, 64) == best_fit(counts, 64)


def test_many_documents_nearly_fill_their_sequences():
    rng = np.random.default_rng(3)
    counts = Counter(np.clip(rng.lognormal(5.8, 0.9, 20_000), 1, 1024).astype(int).tolist())
    assert check_layouts(counts, 1024) <= 1.001 * sum(k * v for k, v in counts.items()) / 1024 + 1


def test_pack_round_trip(spark, monkeypatch):
    monkeypatch.setattr(packing, "BUCKET_ROWS", 3)
    texts = [None, "", "word " * 3000, "a b c", "a b c", *[f"text {i} " * i for i in range(1, 60)]]
    documents = spark.createDataFrame([(i % 50, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, length string")
    packed = packing.pack_pieces(packing.tokenize_pieces(documents, keep_ids=True, size=256).cache(), size=256).cache()
    rows, by_sequence = packed.collect(), defaultdict(list)
    for r in rows:
        assert r.length == len(r["ids"]) and r.ids_crc32 == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 256
    encode = tokens.shared_tokenizer(PATH).tokenizer.encode
    expected = Counter((i % 50, *encode(t or "", add_special_tokens=False).ids, 2) for i, t in enumerate(texts))
    # Two documents share ids 0 to 13; the cut ones are long, and only one of each pair is.
    whole = Counter((r.doc_id, *r["ids"]) for r in rows if r.start == 0 and r.length < 256)
    assert sum(r.length for r in rows) == sum(len(x) - 1 for x in expected.elements())
    assert all(expected[k] >= n or any(e[: len(k)] == k for e in expected) for k, n in whole.items())
    assert {r.sequence_id for r in packing.packed_sequences(packed).collect()} == set(by_sequence)


def test_empty_table(spark):
    documents = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_pieces(packing.tokenize_pieces(documents)).count() == 0

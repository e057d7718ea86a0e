"""Packing, token files and section counts against encodings of whole texts."""

import zlib
from collections import defaultdict

import numpy as np
import pytest

from aerolake.llm import attribution, packing, wavelet
from aerolake.llm.encoding import TextEncoder
from tests.llm.conftest import ODD_TEXTS


def crc(ids):
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())


@pytest.fixture(scope="module")
def stored(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/documents.parquet")


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_gives_the_ids_and_spans_of_whole_texts(tokenizer_json, encode, stored, name):
    texts = ODD_TEXTS + [r.text for r in stored.select("text").collect()]
    ids, counts, first, last = TextEncoder(tokenizer_json(name), spans=True).encode_with_spans(texts)
    plain, plain_counts = TextEncoder(tokenizer_json(name)).encode(texts)
    assert (ids == plain).all() and (counts == plain_counts).all()
    at = 0
    for text, n in zip(texts, counts.tolist()):
        e = encode(tokenizer_json(name), text)
        assert ids[at:at + n].tolist() == e.ids
        assert list(zip(first[at:at + n].tolist(), last[at:at + n].tolist())) == e.offsets
        at += n


@pytest.mark.parametrize("spans", [False, True])
def test_encoder_gives_the_same_ids_while_it_forgets_pieces(tokenizer_json, stored, spans):
    texts = [r.text for r in stored.select("text").collect()] + ODD_TEXTS
    name = "byte_bpe_50k.json"
    encoder, small = (TextEncoder(tokenizer_json(name), spans, most) for most in (10**9, 2000))
    encode_all = TextEncoder.encode_with_spans if spans else TextEncoder.encode
    for at in range(0, len(texts), 20):
        for whole, got in zip(encode_all(encoder, texts[at:at + 20]), encode_all(small, texts[at:at + 20])):
            assert (whole == got).all()
    assert len(small.begin) < len(encoder.begin)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_cuts_no_run_of_white_space(tokenizer_json, encode, name):
    spaces = [" ", "  ", "\n", " \n", " \t ", "\x1c", *(f" {chr(c)}" for c in (0x85, 0xA0, 0x1680, 0x180E, 0x2003, 0x202F, 0x3000))]
    # Made-up texts: white space of every kind before, between and after words.
    texts = [f"{a}one{b}\u201ctwo{a}{b}\u10d0\u10d1{b}" for a in spaces for b in spaces] + spaces
    ids, counts = TextEncoder(tokenizer_json(name)).encode(texts)
    for text, got in zip(texts, np.split(ids, np.cumsum(counts))):
        assert got.tolist() == encode(tokenizer_json(name), text).ids, repr(text)


def test_encoder_needs_no_call_for_each_first_word(tokenizer_json):
    encoder = TextEncoder(tokenizer_json("byte_bpe_50k.json"))
    whole, calls = encoder.tokenizer, []

    class Counted:
        def encode(self, text, **options):
            calls.append(text)
            return whole.encode(text, **options)

    encoder.tokenizer = Counted()
    encoder.encode([f"{a}{b} begins a text" for a in "ABCDEFGHIJ" for b in "abcdefghij"])
    assert len(calls) < 5


def check_packing(pieces, ids_of):
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        documents[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
    assert documents.keys() == ids_of.keys()
    for doc_id, parts in documents.items():
        ids, at = ids_of[doc_id], 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at and p.length > 0 and p.doc_tokens == len(ids)
            assert p.ids_crc32 == crc(ids[at:at + p.length])
            at += p.length
        assert at == len(ids)
    for parts in sequences.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048 and at & (at - 1) == 0 and at == parts[0].sequence_tokens


def test_packing_places_every_token_once_without_padding(tokenizer_json, encode, odd_docs, stored):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    for docs in (odd_docs, stored):
        ids = {r.doc_id: [*encode(tokenizer, r.text).ids, 1] for r in docs.select("doc_id", "text").collect()}
        check_packing(packing.pack_documents(docs, tokenizer).collect(), ids)


def test_steps_of_a_tier_hold_equal_token_counts():
    packer = packing.Packer(step_tokens=4096)
    rng = np.random.default_rng(5)
    rows = [r for i in range(6000) for r in packer.add(i, np.zeros(int(rng.integers(1, 700)), np.uint32))]
    steps = defaultdict(int)
    for row in rows:
        steps[row[7], row[8]] += row[2]
    for tier in packing.TIERS[:3]:
        tokens = [n for (size, _), n in sorted(steps.items()) if size == tier]
        assert len(tokens) > 1 and set(tokens[:-1]) == {4096}


def test_token_files_return_all_documents_in_order(tokenizer_json, encode, odd_docs, stored, tmp_path, monkeypatch):
    tokenizer = tokenizer_json("word_bpe_49k.json")
    monkeypatch.setattr(wavelet, "FILE_TOKENS", 10_000)
    for docs in (odd_docs, stored):
        files = wavelet.write_tokens(docs, tokenizer, str(tmp_path))
        got = {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in wavelet.read_tokens(files, str(tmp_path)).collect()}
        start, expected = 0, {}
        for r in sorted(docs.select("doc_id", "text").collect()):
            ids = [*encode(tokenizer, r.text).ids, 1]
            expected[r.doc_id] = start, len(ids), crc(ids)
            start += len(ids)
        assert got == expected


@pytest.mark.parametrize("size,kinds", [(0, 1), (1, 1), (700, 2), (5000, 300), (3000, 70_000)])
def test_wavelet_matrix_answers_like_the_plain_sequence(size, kinds):
    tokens = np.random.default_rng(size).integers(0, kinds, size).astype(np.uint32)
    content = wavelet.write_shard([1], np.array([size]), tokens)
    ids, counts, matrix = wavelet.read_shard(content)
    assert ids == [1] and counts.tolist() == [size] and matrix.tokens().tolist() == tokens.tolist()
    for at in range(0, size, 97):
        token = int(tokens[at])
        places = np.flatnonzero(tokens == token)
        assert matrix.access(at) == token
        assert matrix.rank(token, at) == (places < at).sum() and matrix.rank(token) == len(places)
        assert [matrix.select(token, k) for k in range(min(3, len(places)))] == places[:3].tolist()
    assert matrix.rank(kinds + 1) == 0
    with pytest.raises(IndexError):
        matrix.select(kinds + 1, 0)


def test_section_counts_follow_the_first_character_of_each_token(tokenizer_json, encode, odd_docs):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    got = {(r.doc_id, r.section): r for r in attribution.section_tokens(odd_docs, tokenizer).collect()}
    expected = 0
    for doc_id, text in enumerate(ODD_TEXTS):
        spans, at = encode(tokenizer, text).offsets, 0
        for section, line in enumerate((text or "").splitlines(True) if "\x1f" not in (text or "") else [text]):
            r = got[doc_id, section]
            inside = [(a, b) for a, b in spans if at <= a < at + len(line)]
            assert (r.start, r.chars, r.n_tokens) == (at, len(line), len(inside))
            assert r.crossing == sum(b > at + len(line) for _, b in inside)
            at, expected = at + len(line), expected + 1
        expected += not text
    assert len(got) == expected


def test_repeated_and_missing_ids_are_documents_of_their_own(tokenizer_json, repeated_ids, no_docs, tmp_path):
    tokenizer = tokenizer_json("byte_bpe_50k.json")
    n = repeated_ids.count()
    assert packing.pack_documents(repeated_ids, tokenizer).where("start = 0").count() == n
    assert attribution.section_tokens(repeated_ids, tokenizer).count() == n
    files = wavelet.write_tokens(repeated_ids, tokenizer, str(tmp_path))
    assert wavelet.read_tokens(files, str(tmp_path)).count() == n
    assert packing.pack_documents(no_docs, tokenizer).count() == 0
    assert attribution.section_tokens(no_docs, tokenizer).count() == 0
    assert wavelet.read_tokens(wavelet.write_tokens(no_docs, tokenizer, str(tmp_path)), str(tmp_path)).count() == 0

"""Byte-pair encoding by halves against the tiktoken library, and round trips."""

import hashlib
import os

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from countyscope.llm import bytepair, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATH = os.path.join(os.environ["TOKENIZER_DIR"], bytepair.RANKS_FILE)

# The smallest pieces make nearly every cut a join; the usual ones join long texts and words only.
SMALL, USUAL = bytepair.BytePairEncoder(PATH, leaf_bytes=2, leaf_chars=3), bytepair.BytePairEncoder(PATH)
REFERENCE = tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=USUAL.ranks, special_tokens={})

words = st.sampled_from(["'re", "'ve", "'ll", "'", "ing", "the", " ", "  ", "\n\n", "\t", "é", "ß", "中文", "½", "٣", "\U0001f600", "a" * 9, "#$", "\x1c", "\x85"])
texts = st.lists(words | st.text(max_size=6), max_size=40).map("".join)


@settings(max_examples=300, deadline=None)
@given(texts)
def test_equals_tiktoken(text):
    assert SMALL.encode(text) == USUAL.encode(text) == REFERENCE.encode_ordinary(text)


@pytest.mark.parametrize("text", ["a" * 70_001, "abcab" * 20_000, " " * 66_000 + "x", "The cat's hat, isn't it? " * 8_000])
def test_long_texts(text):
    assert USUAL.encode(text) == REFERENCE.encode_ordinary(text)


def test_every_character_falls_in_the_class_that_tiktoken_gives_it():
    for start in range(0, 0x20000, 97):
        text = "".join(f"a{chr(c)}1{chr(c)} " for c in range(start, start + 3) if not 0xD800 <= c < 0xE000)
        assert USUAL.encode(text) == REFERENCE.encode_ordinary(text)


def test_joining_proves_what_lies_outside():
    """A made-up vocabulary in which one letter at the end changes every token before it."""
    encoder = bytepair.BytePairEncoder.__new__(bytepair.BytePairEncoder)
    encoder.ranks = {bytes([i]): i for i in range(256)} | {b"ba": 300, b"ab": 301, b"aba": 302}
    encoder.tokens = {rank: token for token, rank in encoder.ranks.items()}
    encoder.leaf_bytes = 1
    for text in (b"abababab", b"babababab", b"aabbaabb", b"bbbbaaaaab", b"a", b""):
        assert encoder.encode_bytes(text) == encoder.merge(text)


def test_documents_encode_and_decode(odd_documents, no_documents):
    encoded = bytepair.encode_documents(odd_documents)
    found = {(r.doc_id, tuple(r.ids)) for r in encoded.collect()}
    rows = odd_documents.collect()
    assert found == {(r.doc_id, tuple(REFERENCE.encode_ordinary(r.text or ""))) for r in rows}
    decoded = bytepair.decode_documents(encoded).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded)) for r in decoded) == sorted((r.doc_id or 0, (r.text or "").encode()) for r in rows)
    assert bytepair.decode_documents(bytepair.encode_documents(no_documents)).count() == 0


def test_words_are_forgotten_within_bounds(monkeypatch):
    monkeypatch.setattr(bytepair, "KEPT_WORDS", 3)
    table = bytepair.WordTable(USUAL)
    for text in ("one two three four", "", "one", "four " * 3):
        ids, offsets = table.encode([text, "and more"])
        assert ids[offsets[0]:offsets[1]].tolist() == REFERENCE.encode_ordinary(text)
        assert ids[offsets[1]:].tolist() == REFERENCE.encode_ordinary("and more")


def test_digests(spark, data_root):
    data_dir = f"{data_root}/odd"
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_dir}/documents.parquet").collect()}
    rows = queries.byte_pair_tokens(spark, data_dir).collect()
    assert {r.doc_id for r in rows} == set(texts)
    for r in rows:
        ids = REFERENCE.encode_ordinary(texts[r.doc_id])
        assert r[1:] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(),
                         hashlib.sha256(texts[r.doc_id].encode()).hexdigest())

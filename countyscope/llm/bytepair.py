"""Byte-level BPE encoding as a tree reduction, and decoding.

A text is encoded by halves: each half on its own, then the two results are joined. Joining
encodes a window around the cut anew, one token from each side at first, and widens it until
its outermost tokens come out as they were. This proves the rest:

    A run of tokens is the encoding of its bytes if it is covered by runs that are encodings and
    overlap in a token each. For merges always take the lowest rank, the leftmost of equal ones;
    so the first merge across a token boundary would also be the next one in the run that holds
    both tokens, and there it does not happen.

The same holds for the cuts between words, which a pattern finds from left to right: two
characters after its end settle a match, and equal starts give equal matches from there on.

Each distinct word is encoded once per worker, within bounds. NULL and empty texts have no
tokens. Repeated rows are encoded each time they occur. Columns other than ``doc_id`` and
``text`` are ignored.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.text import text_slices

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Bytes encoded directly rather than by halves, and characters split into words directly.
LEAF_BYTES, LEAF_CHARS = 32, 1 << 16

# Words that a worker keeps, and the longest one among them.
KEPT_WORDS, KEPT_WORD_BYTES = 400_000, 256

# Text encoded and tokens decoded at once; encoding holds a string for each word.
_ENCODED_BYTES, _DECODED_TOKENS = 2 << 20, 1 << 17


def split_pattern() -> re.Pattern:
    """Contractions, then runs of letters, of numbers and of other characters, each with a space
    before it, then white space, which leaves its last character to a word that follows.

    The three classes are those that tiktoken knows. Python's differ by Unicode version.
    """
    import tiktoken

    ranks = {bytes([i]): i for i in range(256)}
    every = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))

    def members(name: str) -> str:
        found = tiktoken.Encoding(name, pat_str=rf"{name}+", mergeable_ranks=ranks, special_tokens={}).encode_ordinary(every)
        codes = np.frombuffer(bytes(found).decode().encode("utf-32-le"), np.uint32)
        runs = np.split(codes, np.flatnonzero(np.diff(codes) != 1) + 1)
        return "".join(f"\\U{run[0]:08x}-\\U{run[-1]:08x}" for run in runs)

    letters, numbers, space = members(r"\p{L}"), members(r"\p{N}"), members(r"\s")
    return re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{numbers}]+| ?[^{space}{letters}{numbers}]+"
                      rf"|[{space}]+(?![^{space}])|[{space}]+")


class BytePairEncoder:
    """Encodes and decodes with the ranks of a vocabulary file (one base64 token and its rank a line)."""

    def __init__(self, path: str, leaf_bytes: int = LEAF_BYTES, leaf_chars: int = LEAF_CHARS):
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.leaf_bytes, self.leaf_chars = leaf_bytes, leaf_chars
        self.find_words = split_pattern().findall
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        in_order = [self.tokens.get(i, b"") for i in range(max(self.tokens) + 1)]
        self.token_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.token_ends = np.concatenate([[0], np.cumsum([len(t) for t in in_order])])

    def merge(self, text: bytes) -> list[int]:
        """Tokens of ``text`` by merging neighbours, the lowest rank first, the leftmost of equal ones."""
        ranks, n = self.ranks, len(text)
        ends = list(range(1, n + 1)) + [0]   # where the part that starts here ends; 0: none starts here
        before = list(range(-1, n))          # where the part before the one that starts here starts
        waiting = [(rank, i, i + 2) for i in range(n - 1) if (rank := ranks.get(text[i:i + 2])) is not None]
        heapify(waiting)
        while waiting:
            _, start, end = heappop(waiting)
            middle = ends[start]
            if not middle or ends[middle] != end:
                continue
            ends[start], ends[middle], before[end] = end, 0, start
            left = before[start]
            if left >= 0 and (rank := ranks.get(text[left:end])) is not None:
                heappush(waiting, (rank, left, end))
            if end < n and (rank := ranks.get(text[start:ends[end]])) is not None:
                heappush(waiting, (rank, start, ends[end]))
        found, at = [], 0
        while at < n:
            found.append(ranks[text[at:ends[at]]])
            at = ends[at]
        return found

    def join(self, left: list[int], right: list[int]) -> list[int]:
        """Tokens of two neighbours' bytes together, from the tokens of each."""
        i = j = 1
        while True:
            head, tail = left[-i:], right[:j]
            window = self.merge(b"".join(map(self.tokens.__getitem__, head + tail)))
            left_settled = len(head) == len(left) or window[0] == head[0]
            right_settled = len(tail) == len(right) or window[-1] == tail[-1]
            if left_settled and right_settled:
                return left[:len(left) - len(head)] + window + right[len(tail):]
            i, j = i * (1 if left_settled else 2), j * (1 if right_settled else 2)

    def encode_bytes(self, text: bytes) -> list[int]:
        """Tokens of ``text`` by halves. Cuts at powers of two keep long runs of a character aligned."""
        if len(text) <= self.leaf_bytes:
            return self.merge(text)
        cut = 1 << (len(text) - 1).bit_length() - 1
        return self.join(self.encode_bytes(text[:cut]), self.encode_bytes(text[cut:]))

    def encode_word(self, word: str) -> list[int]:
        """Tokens of one match of the pattern. One that is itself a token stays whole, even if no merges lead to it."""
        raw = word.encode("utf-8", "replace")
        whole = self.ranks.get(raw)
        return self.encode_bytes(raw) if whole is None else [whole]

    def words(self, text: str) -> list[str]:
        """Matches of the pattern in ``text``, by halves."""
        if len(text) <= self.leaf_chars:
            return self.find_words(text)
        return self.join_words(self.words(text[:len(text) // 2]), self.words(text[len(text) // 2:]))

    def join_words(self, left: list[str], right: list[str]) -> list[str]:
        """Words of two neighbours together, from the words of each."""
        open_end, kept = "", len(left)
        while kept and len(open_end) < 2:
            kept -= 1
            open_end = left[kept] + open_end
        taken = 1
        while taken < len(right):
            window = open_end + "".join(right[:taken])
            found = self.find_words(window)
            settled = {end: k for k, end in enumerate(accumulate(map(len, found)), 1) if end <= len(window) - 2}
            starts = accumulate(map(len, right[:taken]), initial=len(open_end))
            for k, start in enumerate(starts):
                if start in settled:
                    return left[:kept] + found[:settled[start]] + right[k:]
            taken *= 2
        return left[:kept] + self.find_words(open_end + "".join(right))

    def encode(self, text: str) -> list[int]:
        return [token for word in self.words(text) for token in self.encode_word(word)]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of ``ids``, block by block."""
        parts = []
        for start in range(0, len(ids), _DECODED_TOKENS):
            block = ids[start:start + _DECODED_TOKENS]
            parts.append(self.token_bytes[_runs(self.token_ends[block], self.token_ends[block + 1])].tobytes())
        return b"".join(parts)


def _runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All places from each start to its end, run after run."""
    lengths = ends - starts
    upto = np.cumsum(lengths)
    return np.arange(upto[-1] if len(upto) else 0) + np.repeat(starts - upto + lengths, lengths)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        return number


class WordTable:
    """The tokens of the words seen so far, so that many texts are encoded by looking words up."""

    def __init__(self, encoder: BytePairEncoder):
        self.encoder = encoder
        self._clear()

    def _clear(self) -> None:
        self.numbers, self.ids, self.ends = _Numbers(), np.empty(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all texts end to end, and where each text's begin, with the end of the last."""
        before = len(self.numbers)
        split = [self.encoder.words(text) for text in texts]
        at = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64, sum(map(len, split)))
        new = list(islice(reversed(self.numbers), len(self.numbers) - before))[::-1]
        found = [self.encoder.encode_word(word) for word in new]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32, int(lengths.sum()))])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(lengths)])
        ids = self.ids[_runs(self.ends[at], self.ends[at + 1])]
        upto = np.concatenate([[0], np.cumsum(self.ends[at + 1] - self.ends[at])])
        offsets = upto[np.concatenate([[0], np.cumsum(list(map(len, split)), dtype=np.int64)])]
        if len(self.numbers) > KEPT_WORDS or max(map(len, new), default=0) > KEPT_WORD_BYTES:
            self._clear()
        return ids, offsets


_TABLES: dict[str, WordTable] = {}


def _table(path: str) -> WordTable:
    if path not in _TABLES:
        _TABLES[path] = WordTable(BytePairEncoder(path))
    return _TABLES[path]


def _ranks_path(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)


def encode_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, ids``: the tokens of every whole text, as an array of int.

    ``tokenizer_dir`` holds the vocabulary file on every machine; it defaults to the
    environment variable TOKENIZER_DIR. Texts are encoded where they are read.
    """
    path = _ranks_path(tokenizer_dir)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, slice_bytes=_ENCODED_BYTES):
            ids, offsets = _table(path).encode([text.decode("utf-8", "replace") for text in texts])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids))], names=["doc_id", "ids"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that its ``ids`` stand for, in place of them (NULL: none)."""
    path, others = _ranks_path(tokenizer_dir), [c for c in encoded.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(batch.num_columns - 1)
            decoded = [_table(path).encoder.decode(x.values.to_numpy(zero_copy_only=False)) if x.is_valid else b"" for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(decoded, pa.binary())], names=[*others, "decoded"])

    schema = "".join(f"`{n}` {t}, " for n, t in encoded.dtypes if n != "ids")
    return encoded.select(*[F.col(f"`{c}`") for c in others], "ids").mapInArrow(run, f"{schema}decoded binary")

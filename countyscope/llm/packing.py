"""Pack tokenized documents into sequences of a fixed length, sum-of-squares online packing.

A document gives one full sequence for each whole length it holds; what is left is placed
into the partly filled sequence whose fill level keeps the sum of squared level counts
smallest. Each task keeps the counts in an array with one entry per level. When a task's
documents end, the sequences still open are joined end to end and cut anew, so one
sequence per task is padded at most.

Empty and NULL texts hold the end token alone. Repeated documents are packed each time.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from countyscope.llm.text import text_slices

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
TOKENIZER_FILE = "word_bpe_49k.json"
# Split into words, a text takes many times its size, so few are split at once.
SLICE_BYTES = 2 << 20
PIECE_SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
                "sequence_id long, offset long")


class _WordIndex(dict):
    """Numbers words in the order in which they are first looked up."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class WordEncoder:
    """Token ids of texts for a tokenizer that never joins across white space.

    Each distinct word is encoded once and looked up afterwards. ``max_words`` bounds the
    lookup; words beyond it are encoded again for each group of texts. ASCII letters are
    lowered first, as the tokenizer does itself, and a full stop or comma after a letter is
    a token of its own, so such words share the ids of their stem. Texts that may hold the
    marks of special tokens are encoded whole.
    """

    def __init__(self, path: str, max_words: int = 600_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.max_words = max_words
        self.index = _WordIndex()
        self.ids = np.empty(0, np.uint32)
        self.ends = np.zeros(1, np.int64)
        self.tails = {tail: self._encode([tail.decode()])[0] for tail in (b".", b",")}

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, list[int]]:
        """Ids of each word. Lower-case ASCII letters need no preparation, only the model itself."""
        tokenize = self.tokenizer.model.tokenize
        found = {w: [t.id for t in tokenize(w.decode())] for w in words if w.isalpha()}
        rest = [w for w in words if w not in found]
        found.update(zip(rest, self._encode([w.decode("utf-8", "replace") for w in rest])))
        return found

    def _ids_of(self, words: list[bytes]) -> list[list[int]]:
        """Ids of words that are not known yet; their stems are encoded once, if at all."""
        stems = [w[:-1] if w[-1:] in self.tails and w[-2:-1].isalpha() else w for w in words]
        held, new, had = [], [], len(self.ends) - 1
        for stem in dict.fromkeys(stems):
            if (number := self.index.get(stem, had)) < had:
                held.append((stem, number))
            else:
                new.append(stem)
        known = self._encode_words(new)
        numbers = np.array([number for _, number in held], np.int64)
        for (stem, _), a, b in zip(held, self.ends[numbers].tolist(), self.ends[numbers + 1].tolist()):
            known[stem] = self.ids[a:b].tolist()
        return [known[stem] if stem is word else known[stem] + self.tails[word[-1:]] for stem, word in zip(stems, words)]

    def encode(self, texts: list[bytes], end_token: int) -> list[np.ndarray]:
        """Ids of each text, followed by ``end_token``."""
        index, before = self.index, len(self.index)
        split = [[] if b"<|" in text else text.lower().split() for text in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        at = np.fromiter(map(index.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        ids, ends = self.ids, self.ends
        if len(index) > before:
            new = list(islice(reversed(index), len(index) - before))[::-1]
            lists = self._ids_of(new)
            lengths = np.fromiter(map(len, lists), np.int64, len(lists))
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(lists), np.uint32, int(lengths.sum()))])
            ends = np.concatenate([ends, ends[-1] + np.cumsum(lengths)])
            if len(index) <= self.max_words:
                self.ids, self.ends = ids, ends
            else:
                for word in new:
                    del index[word]
        first, lengths = ends[at], ends[at + 1] - ends[at]
        upto = np.concatenate([[0], np.cumsum(lengths)])
        flat = ids[np.arange(upto[-1]) + np.repeat(first - upto[:-1], lengths)]
        cuts = upto[np.cumsum(counts)].tolist()
        tail, start, out = np.array([end_token], np.uint32), 0, []
        for text, cut in zip(texts, cuts):
            own = np.array(self._encode([text.decode("utf-8", "replace")])[0], np.uint32) if b"<|" in text else flat[start:cut]
            out.append(np.concatenate([own, tail]))
            start = cut
        return out


class Packer:
    """Sum-of-squares placement of pieces into sequences of ``size`` tokens."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.open: dict[int, list] = defaultdict(list)

    def place(self, piece: tuple, length: int) -> list[tuple] | None:
        """Add a piece shorter than ``size``; returns the pieces of a sequence that it fills."""
        counts, size = self.counts, self.size
        levels = np.flatnonzero(counts[1:size - length + 1]) + 1
        # Change of the sum of squares, halved: a new sequence, then one at each level.
        best, level = counts[length] + 0.5, 0
        if len(levels):
            above = levels + length
            change = np.where(above < size, counts[above] + 1.0, 0.5) - counts[levels]
            at = len(change) - 1 - int(np.argmin(change[::-1]))
            if change[at] <= best:
                level = int(levels[at])
        pieces = self.open[level].pop() if level else []
        counts[level] -= bool(level)
        pieces.append(piece)
        if level + length == size:
            return pieces
        counts[level + length] += 1
        self.open[level + length].append(pieces)
        return None

    def rest(self) -> Iterator[tuple]:
        """Pieces of the sequences that are still open, the fullest first."""
        for level in sorted(self.open, reverse=True):
            for pieces in self.open[level]:
                yield from pieces


_ENCODERS: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def pack(documents: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS,
         end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of a document: where it starts there and where it lies in its sequence.

    ``tokenizer_dir`` holds the vocabulary file on every machine; it defaults to the
    environment variable TOKENIZER_DIR. Rows are packed where they are read, without a
    shuffle, and a task that runs again packs the same way.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, encoder = Packer(size), _encoder(path)
        next_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def emit(pieces: list[tuple]) -> None:
            nonlocal next_id
            offset = 0
            for doc_id, start, ids, total in pieces:
                rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()), total, next_id, offset))
                offset += len(ids)
            next_id += 1

        def table() -> pa.RecordBatch:
            columns = list(zip(*rows)) if rows else [()] * len(names)
            rows.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

        for batch, texts in text_slices(batches, slice_bytes=SLICE_BYTES):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoder.encode(texts, end_token)):
                total = len(ids)
                cut = total - total % size
                for start in range(0, cut, size):
                    emit([(doc_id, start, ids[start:start + size], total)])
                if cut < total and (filled := packer.place((doc_id, cut, ids[cut:].copy(), total), total - cut)):
                    emit(filled)
            yield table()
        held, room = [], size
        for doc_id, start, ids, total in packer.rest():
            while len(ids):
                part, ids = ids[:room], ids[room:]
                held.append((doc_id, start, part, total))
                start, room = start + len(part), room - len(part)
                if not room:
                    emit(held)
                    held, room = [], size
        if held:
            emit(held)
        yield table()

    return documents.select("doc_id", "text").mapInArrow(run, PIECE_SCHEMA)

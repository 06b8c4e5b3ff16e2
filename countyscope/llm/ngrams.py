"""Hashed character n-gram counts of texts, and their document frequencies over a corpus."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countyscope.llm.text import text_slices

# Documents and characters counted at once.
_DOCS, _CHARS = 512, 2 << 20

# Rows that a sample holds of each label at least, or all of them if there are fewer.
LABEL_ROWS = 200

Counter = Callable[[list[bytes]], np.ndarray]


def ngram_counts(codes: np.ndarray, lengths: np.ndarray, sizes: tuple[int, ...], width: int) -> np.ndarray:
    """Counts of hashed n-grams, one row of ``width`` places per document.

    ``codes`` are the characters of all documents end to end, as uint32, and ``lengths`` the
    number in each. No n-gram crosses from one document into the next.
    """
    docs = len(lengths)
    document = np.repeat(np.arange(docs, dtype=np.int64), lengths)
    counts = np.zeros(docs * width, np.int64)
    shift = np.uint32(32 - int(width).bit_length() + 1)
    for n in sizes:
        if len(codes) < n:
            continue
        mixed = np.full(len(codes) - n + 1, n, np.uint32)
        for k in range(n):
            mixed = (mixed ^ codes[k:len(codes) - n + 1 + k]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        mixed *= np.uint32(0x85EBCA6B)
        inside = document[:len(mixed)] == document[n - 1:]
        at = document[:len(mixed)] * width + (mixed >> shift)
        counts += np.bincount(at[inside], minlength=docs * width)
    return counts.reshape(docs, width)


def in_blocks(texts: list[bytes], count: Counter) -> Iterator[tuple[int, np.ndarray]]:
    """Counts of a bounded number of texts at a time, with the index of the first one."""
    start = 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and end - start < _DOCS and (end == start or size + len(texts[end]) <= _CHARS):
            size += len(texts[end])
            end += 1
        yield start, count(texts[start:end])
        start = end


def parts_of(text: bytes, size: int) -> Iterator[tuple[int, int]]:
    """Start and end of parts of about ``size`` bytes that cut no character, at white space where there is some."""
    start = 0
    while start < len(text):
        end = min(start + size, len(text))
        if end < len(text):
            space = max(text.rfind(blank, start + size // 2, end) for blank in (b" ", b"\n"))
            end = space if space > 0 else end
            while text[end] & 0xC0 == 0x80:
                end -= 1
        yield start, end
        start = end


def by_parts(texts: list[bytes], count: Counter, overlap: int = 2, size: int = _CHARS) -> np.ndarray:
    """``count(texts)`` for n-grams of up to ``overlap`` + 1 characters, with bounded memory for a long text.

    Each part of a long text takes the last characters of the part before along; what is counted
    twice that way is taken off again, so the counts equal those of the whole text.
    """
    if len(texts) != 1 or len(texts[0]) <= size:
        return count(texts)
    text, total = texts[0], 0
    for start, end in parts_of(text, size):
        back = start
        for _ in range(min(overlap, start)):
            back -= 1
            while back and text[back] & 0xC0 == 0x80:
                back -= 1
        total = total + count([text[back:end]]) - count([text[back:start]])
    return total


def document_frequencies(documents: DataFrame, count: Counter, width: int) -> tuple[np.ndarray, int]:
    """In how many rows of ``documents`` each feature occurs, and the number of rows.

    Each task adds up its own rows; the driver receives one number per feature.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(width + 1, np.int64)
        for _, texts in text_slices(batches):
            found[width] += len(texts)
            for _, counts in in_blocks(texts, count):
                found[:width] += (counts > 0).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width + 1)), pa.array(found)], names=["feature", "found"])

    rows = documents.select("text").mapInArrow(run, "feature long, found long").groupBy("feature").agg(F.sum("found").alias("found"))
    total = np.zeros(width + 1, np.int64)
    for feature, found in rows.collect():
        total[feature] = found
    return total[:width], int(total[width])


def sampled_counts(documents: DataFrame, label: Column, count: Counter, rows: int, seed: int = 7) -> tuple[np.ndarray, list]:
    """Feature counts and labels of about ``rows`` documents, drawn by a hash of their doc_id.

    Labels too rare to get about ``LABEL_ROWS`` of these rows are drawn more often, up to that
    number or, with very many labels, an equal share of three times ``rows``. So every label is in the
    sample however large the table is. The driver receives counts, never texts, so its memory does
    not depend on their length.
    """
    name = label.cast("string")
    found = dict(documents.groupBy(name.alias("label")).count().collect())
    share = rows / max(1, sum(found.values()))
    # Many labels share what rare ones get, so that they add about three times ``rows`` at most.
    least = max(1, min(LABEL_ROWS, 3 * rows // max(1, len(found))))
    # A label with few more rows than wanted is taken whole, so that chance leaves none out.
    odds = {value: 1.0 if n <= 2 * least else min(1.0, max(share, least / n)) for value, n in found.items()}
    bound = F.lit(int((1 << 30) * min(1.0, share)))
    rare = [F.lit(x) for value, p in odds.items() if value is not None and p > share for x in (value, int((1 << 30) * p))]
    if rare:
        bound = F.coalesce(F.try_element_at(F.create_map(*rare), name), bound)
    drawn = documents.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) < bound)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            done = 0
            for _, counts in in_blocks(texts, count):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(done, len(counts)), batch.column("label").slice(done, len(counts)),
                     pa.array([row.astype(np.float32).tobytes() for row in counts], pa.binary())],
                    names=["doc_id", "label", "counts"])
                done += len(counts)

    drawn = drawn.select(F.col("doc_id").cast("long"), label.cast("string").alias("label"), "text")
    table = drawn.mapInArrow(run, "doc_id long, label string, counts binary").toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    packed = table.column("counts").to_pylist()
    return np.stack([np.frombuffer(c, np.float32) for c in packed]) if packed else np.zeros((0, 1), np.float32), table.column("label").to_pylist()


def tf_idf(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Rows of unit length: logarithmic counts times inverse document frequencies."""
    weighted = np.log1p(counts, dtype=np.float32) * idf
    norm = np.sqrt(np.einsum("ij,ij->i", weighted, weighted))[:, None]
    return weighted / np.where(norm > 0, norm, 1)


def inverse_frequencies(found: np.ndarray, rows: int) -> np.ndarray:
    return np.log((1 + rows) / (1 + found)).astype(np.float32) + np.float32(1)

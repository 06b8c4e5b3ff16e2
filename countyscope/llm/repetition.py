"""Quality rules on words, symbols, lines and repeated passages inside a document.

Repeated passages come from a suffix array over the words of each document. Neighbours in
the array share their longest common prefix; the intervals of equal prefixes are the maximal
repeated passages. Their spans are united, and a document fails if they cover too much of it
or if one of them is too long.

NULL and empty texts have no words and fail the rule on length. Repeated rows are judged
each on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from countyscope.llm.text import text_slices

MIN_WORDS = 10
WINDOW_WORDS = 5
MAX_REPEAT_PERCENT = 20
MAX_COVERED = 0.2
MAX_LONGEST_WORDS = 50
SYMBOLS = b"#*$%&|<>"

SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "covered_chars long, longest_repeat_words long, base_failed boolean, kept boolean")


def longest_repeats(words: np.ndarray, document: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage from there that its document repeats.

    ``words`` are word codes and ``document`` the ascending document number of each. The
    suffixes of all documents are sorted together by prefix doubling; suffixes that are
    unique already keep their place. Different documents never match.
    """
    n = len(words)
    order = np.lexsort((words, document))
    new = np.ones(n, bool)
    new[1:] = (np.diff(words[order]) != 0) | (np.diff(document[order]) != 0)
    slots, rank, ranks, length = np.arange(n), np.empty(n + 1, np.int64), [], 1
    rank[n] = -1
    suffixes = order.copy()
    moving = order
    while True:
        first = slots[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        rank[moving] = first
        suffixes[slots] = moving
        ranks.append(rank.copy())
        alone = new & np.append(new[1:], True)
        slots, moving = slots[~alone], moving[~alone]
        if not len(slots):
            break
        groups, then = rank[moving], rank[np.minimum(moving + length, n)]
        within = np.lexsort((then, groups))
        moving, groups, then = moving[within], groups[within], then[within]
        new = np.ones(len(moving), bool)
        new[1:] = (np.diff(groups) != 0) | (np.diff(then) != 0)
        length *= 2
    # Common prefix of neighbours, from the ranks at each doubled length.
    common = np.zeros(n + 1, np.int64)
    pairs = np.flatnonzero(ranks[0][suffixes[1:]] == ranks[0][suffixes[:-1]]) + 1
    a, b = suffixes[pairs], suffixes[pairs - 1]
    for level in range(len(ranks) - 1, -1, -1):
        far = common[pairs]
        at, bt = np.minimum(a + far, n), np.minimum(b + far, n)
        same = (ranks[level][at] == ranks[level][bt]) & (at < n) & (bt < n)
        common[pairs[same]] += 1 << level
    repeats = np.empty(n, np.int64)
    repeats[suffixes] = np.maximum(common[:-1], common[1:])
    return repeats


def _united(starts: np.ndarray, lengths: np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` places the spans cover."""
    return np.cumsum(np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1))[:n] > 0


def _measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    docs = len(texts)
    split = [t.split() for t in texts]
    n_words = np.fromiter(map(len, split), np.int64, docs)
    words = [w for ws in split for w in ws]
    codes = np.fromiter(map(hash, words), np.int64, len(words))
    document = np.repeat(np.arange(docs), n_words)
    # Continuation bytes of UTF-8 are not characters of their own.
    raw = np.frombuffer(b" ".join(words), np.uint8)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    chars = np.add.reduceat((raw & 0xC0) != 0x80, np.cumsum(lengths + 1) - lengths - 1, dtype=np.int64) if words else lengths
    chars[:-1] -= 1  # the space that follows
    repeats = longest_repeats(codes, document) if words else lengths
    starts = np.flatnonzero(repeats >= WINDOW_WORDS)
    covered = _united(starts, repeats[starts], len(words))
    longest = np.zeros(docs, np.int64)
    np.maximum.at(longest, document[starts], repeats[starts])
    per_doc = lambda weights: np.bincount(document, weights, docs).astype(np.int64)
    duplicates = np.zeros(docs, np.int64)
    for i, text in enumerate(texts):
        if b"\n" in text:
            lines = [line for line in text.split(b"\n") if line and not line.isspace()]
            duplicates[i] = len(lines) - len(set(lines))
    symbols = np.fromiter((len(t) - len(t.translate(None, SYMBOLS)) for t in texts), np.int64, docs)
    return {"n_words": n_words, "word_chars": per_doc(chars), "n_symbols": symbols, "n_dup_lines": duplicates,
            "n_repeat_words": per_doc(covered), "covered_chars": per_doc(chars * covered), "longest_repeat_words": longest}


def quality_rules(documents: DataFrame, max_covered: float = MAX_COVERED, max_longest_words: int = MAX_LONGEST_WORDS) -> DataFrame:
    """Measures and verdict of each document.

    ``kept`` is false if the text is short or repeats itself by the word counts, if repeated
    passages cover more than ``max_covered`` of its characters in words, or if the longest
    one has more than ``max_longest_words`` words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            m = _measure(texts)
            failed = (m["n_words"] < MIN_WORDS) | (100 * m["n_repeat_words"] > MAX_REPEAT_PERCENT * m["n_words"])
            kept = ~failed & (m["covered_chars"] <= max_covered * m["word_chars"]) & (m["longest_repeat_words"] <= max_longest_words)
            columns = {"doc_id": rows.column("doc_id").cast(pa.int64())} | m | {"base_failed": failed, "kept": kept}
            yield pa.RecordBatch.from_pydict({k: v if isinstance(v, pa.Array) else pa.array(v) for k, v in columns.items()})

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)

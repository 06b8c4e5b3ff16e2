"""Quality classification by nearest-neighbour voting in a latent-semantic space.

Texts become TF-IDF weighted counts of hashed character n-grams, n-grams of character
classes, and marks for how much of the text repeats words. A singular value decomposition
of labelled examples gives a few latent dimensions. The labelled vectors are broadcast; each
document's cosine with every one of them is computed exactly, in blocks, and its nearest
neighbours vote with their similarity as weight.

The document frequencies cover all documents. The labelled examples are a bounded sample
(``labelled_rows``, and ``LABEL_ROWS`` of a rare label), which also bounds the broadcast. NULL texts count as empty. A text
without any neighbour gets the share of good examples. A document with several labels
votes with each. Without labels every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.ngrams import (by_parts, document_frequencies, in_blocks, inverse_frequencies, ngram_counts, parts_of,
                                    sampled_counts, tf_idf)
from countyscope.llm.text import text_slices

LABELLED_ROWS = 4000
DIMENSIONS = 48
NEIGHBOURS = 15
CHAR_WIDTH, CLASS_WIDTH, MARKS = 1024, 512, 12
WIDTH = CHAR_WIDTH + CLASS_WIDTH + MARKS
PART_BYTES = 2 << 20

# Character classes: letters by case, digits, blanks and line ends; other ASCII characters stand for themselves.
_CLASSES = np.arange(256, dtype=np.uint32)
_CLASSES[[*b"abcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = ord("a")
_CLASSES[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = ord("A")
_CLASSES[[*b"0123456789"]] = ord("0")


def _character_counts(texts: list[bytes]) -> np.ndarray:
    raw = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    return np.hstack([ngram_counts(raw.astype(np.uint32), lengths, (3,), CHAR_WIDTH),
                      ngram_counts(_CLASSES[raw], lengths, (1, 2, 3), CLASS_WIDTH)])


def _repetition_marks(text: bytes, size: int = PART_BYTES) -> np.ndarray:
    """The number of words at the place that their share of distinct ones has, and words that follow themselves."""
    distinct, count, twice, last = set(), 0, 0, None
    for start, end in parts_of(text, size):
        if start and not text[start:start + 1].isspace():
            # A part that starts within a word: take the text as a whole.
            return _repetition_marks(text, len(text))
        words = text[start:end].split()
        if words:
            twice += (words[0] == last) + sum(a == b for a, b in zip(words, words[1:]))
            distinct.update(words)
            count, last = count + len(words), words[-1]
    marks = np.zeros(MARKS, np.int64)
    if count:
        marks[min(10, 10 * len(distinct) // count)] = count
        marks[11] = twice
    return marks


def quality_counts(texts: list[bytes]) -> np.ndarray:
    """Counts of the three kinds of features, one row per text, each over the whole text."""
    return np.hstack([by_parts(texts, _character_counts), np.stack([_repetition_marks(text) for text in texts])])


def weigh(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """TF-IDF rows in which each kind of feature has the same length."""
    cuts = (0, CHAR_WIDTH, CHAR_WIDTH + CLASS_WIDTH, WIDTH)
    return np.hstack([tf_idf(counts[:, a:b], idf[a:b]) for a, b in zip(cuts, cuts[1:])])


@dataclass
class QualityModel:
    idf: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, counts: np.ndarray) -> np.ndarray:
        latent = weigh(counts, self.idf) @ self.axes
        norm = np.sqrt(np.einsum("ij,ij->i", latent, latent))[:, None]
        return latent / np.where(norm > 0, norm, 1)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of the similarity of each row's neighbours that lies with good examples."""
        cosine = self.project(counts) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        near = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.clip(np.take_along_axis(cosine, near, axis=1), 0, None).astype(np.float64)
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[near]).sum(axis=1) / np.where(total > 0, total, 1), self.labels.mean())


def train_quality_model(documents: DataFrame, learn: DataFrame, labelled_rows: int = LABELLED_ROWS,
                        dimensions: int = DIMENSIONS, neighbours: int = NEIGHBOURS) -> QualityModel | None:
    """Fit on the labelled rows ``learn`` (doc_id, quality); ``documents`` has the texts."""
    found, rows = document_frequencies(documents, quality_counts, WIDTH)
    labelled = documents.select("doc_id", "text").join(learn.where(F.col("quality").isNotNull()).select("doc_id", "quality"), "doc_id")
    counts, labels = sampled_counts(labelled, F.col("quality"), quality_counts, labelled_rows)
    if not labels:
        return None
    idf = inverse_frequencies(found, rows)
    x = weigh(counts, idf)
    _, axes = np.linalg.eigh(x.T @ x)
    model = QualityModel(idf, np.ascontiguousarray(axes[:, ::-1][:, :dimensions]), np.zeros(0), np.array(labels).astype(np.float64), neighbours)
    model.vectors = model.project(counts)
    return model


def score_quality(documents: DataFrame, model: QualityModel | None) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1: how likely the text is of good quality."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    names = documents.columns
    text = names.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, texts in text_slices(batches, names[text]):
            scores = np.full(len(texts), 0.5)
            for start, counts in in_blocks(texts, quality_counts) if model else ():
                scores[start:start + len(counts)] = model.score(counts)
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.clip(scores, 0, 1))], names=[*names, "score"])

    schema = ", ".join(f"`{n}` {t}" for n, t in documents.dtypes)
    return documents.mapInArrow(run, f"{schema}, score double")

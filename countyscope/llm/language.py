"""Language identification by sparse multinomial logistic regression.

Texts become TF-IDF weighted counts of hashed character n-grams. The regression is trained
example by example with follow-the-regularised-leader updates, whose elastic-net penalty
leaves most weights at exactly zero, and a temperature fitted on examples kept aside turns
its scores into calibrated probabilities.

The document frequencies cover every document to learn from; the regression is fitted on a
bounded sample of them (``train_rows``, and ``LABEL_ROWS`` of each rare language). A text that is NULL or has no letter is ``und`` with
score 0. If there is nothing to learn from, every text is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.llm.ngrams import by_parts, document_frequencies, in_blocks, inverse_frequencies, ngram_counts, sampled_counts, tf_idf
from countyscope.llm.passages import occurrences
from countyscope.llm.text import text_slices

NGRAM_SIZES = (1, 2, 3)
WIDTH = 4096
TRAIN_ROWS = 6000
UNDETERMINED = "und"


def character_counts(texts: list[bytes]) -> np.ndarray:
    """Hashed counts of lower-case character n-grams, each over the whole text."""
    return by_parts(texts, _lower_case_counts)


def _lower_case_counts(texts: list[bytes]) -> np.ndarray:
    # The one letter whose lower case depends on what follows gets a single form.
    chars = [t.decode("utf-8", "replace").lower().replace("ς", "σ") for t in texts]
    codes = np.frombuffer("".join(chars).encode("utf-32-le", "replace"), np.uint32)
    return ngram_counts(codes, np.fromiter(map(len, chars), np.int64, len(chars)), NGRAM_SIZES, WIDTH)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train_ftrl(x: np.ndarray, y: np.ndarray, classes: int, alpha: float = 0.5, beta: float = 1.0,
               l1: float = 0.02, l2: float = 0.02, epochs: int = 3, seed: int = 7) -> np.ndarray:
    """Weights (features x classes) by follow-the-regularised-leader with per-weight rates."""
    z = np.zeros((x.shape[1], classes), np.float32)
    squares = np.zeros_like(z)

    def weights(at) -> np.ndarray:
        zs = z[at]
        return np.where(np.abs(zs) > l1, -(zs - np.sign(zs) * l1) / ((beta + np.sqrt(squares[at])) / alpha + l2), 0)

    rng = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in rng.permutation(len(x)):
            at = np.flatnonzero(x[i])
            w = weights(at)
            error = _softmax(x[i, at] @ w)
            error[y[i]] -= 1
            gradient = x[i, at][:, None] * error
            grown = squares[at] + gradient ** 2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(squares[at])) / alpha * w
            squares[at] = grown
    return weights(slice(None)).astype(np.float32)


def fit_temperature(scores: np.ndarray, y: np.ndarray) -> float:
    """Divisor of the scores that gives the held-out examples the highest likelihood."""
    choices = np.exp(np.linspace(np.log(0.02), np.log(10), 120))
    losses = [-np.log(_softmax(scores / t)[np.arange(len(y)), y] + 1e-12).mean() for t in choices]
    return float(choices[int(np.argmin(losses))])


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the likeliest language of each row, and its probability."""
        p = _softmax(tf_idf(counts, self.idf) @ self.weights / self.temperature)
        best = p.argmax(axis=1)
        return best, p[np.arange(len(p)), best]


def train_language_model(learn: DataFrame, train_rows: int = TRAIN_ROWS) -> LanguageModel | None:
    """Fit on the rows of ``learn`` (doc_id, text, lang) that have a language."""
    learn = learn.where(F.col("lang").isNotNull())
    found, rows = document_frequencies(learn, character_counts, WIDTH)
    counts, labels = sampled_counts(learn, F.col("lang"), character_counts, train_rows)
    if not labels:
        return None
    idf = inverse_frequencies(found, rows)
    languages = sorted(set(labels))
    x, y = tf_idf(counts, idf), np.array([languages.index(v) for v in labels])
    # Every fifth row of each language, so that none is kept aside as a whole.
    aside = occurrences(y) % 5 == 4
    weights = train_ftrl(x[~aside], y[~aside], len(languages))
    temperature = fit_temperature(x[aside] @ weights, y[aside]) if aside.any() else 1.0
    return LanguageModel(languages, idf, weights, temperature)


def predict_language(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row of ``documents``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for rows, texts in text_slices(batches):
            names, scores = [UNDETERMINED] * len(texts), np.zeros(len(texts))
            for start, counts in in_blocks(texts, character_counts) if model else ():
                best, p = model.predict(counts)
                for i in range(len(counts)):
                    if any(map(str.isalpha, texts[start + i].decode("utf-8", "replace"))):
                        names[start + i], scores[start + i] = model.languages[best[i]], p[i]
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             names=["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")

"""Held-out accuracy of the trained models and recall of the vector search."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from countyscope.llm import language, neighbours, ngrams, quality, queries


def test_language_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    rows = queries.document_language(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert len(rows) > 100
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = queries.document_quality(spark, folder).join(truth, "doc_id").where("held_out").collect()
    assert np.mean([r.quality == r.predicted for r in rows]) > 0.93


def test_models_handle_odd_rows(spark, odd_documents, no_documents):
    model = language.train_language_model(odd_documents)
    rows = language.predict_language(odd_documents, model).collect()
    assert len(rows) == odd_documents.count()
    assert {r.lang_pred for r in rows if r.doc_id in (1, 2, 3)} == {"und"}
    assert language.train_language_model(no_documents) is None
    assert {r.lang_pred for r in language.predict_language(odd_documents, None).collect()} == {"und"}
    labels = spark.createDataFrame([(1, 1, 0), (5, 1, 0), (7, 0, 0), (8, 0, 1), (9, None, None)], "doc_id long, quality int, toxic int")
    trained = quality.train_quality_model(odd_documents, labels)
    scored = quality.score_quality(odd_documents.drop("score"), trained).collect()
    assert len(scored) == odd_documents.count() and all(0 <= r.score <= 1 for r in scored)
    assert quality.train_quality_model(no_documents, labels) is None
    assert {r.score for r in quality.score_quality(odd_documents.drop("score"), None).collect()} == {0.5}


def exact_neighbours(rows, queries_at, top=5):
    """``{query: [(vec_id, cosine)]}`` by all pairs."""
    usable = [(i, np.array(v, np.float64)) for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    units = np.stack([v / np.linalg.norm(v) for _, v in usable])
    ids = np.array([i for i, _ in usable])
    out = {}
    for i, v in zip(ids.tolist(), units):
        if queries_at(i):
            score = units @ v
            order = [k for k in np.lexsort((ids, -np.round(score, 12))) if ids[k] != i][:top]
            out[i] = [(int(ids[k]), float(score[k])) for k in order]
    return out


def test_vector_search_recall(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(os.path.join(folder, "embeddings.parquet")).collect()]
    expected = exact_neighbours(rows, lambda i: i % 50 == 0)
    got = {}
    for r in queries.nearest_vectors(spark, folder).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == expected.keys()
    hits = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 5 for q in got]
    assert np.mean(hits) > 0.95
    for q, found in got.items():
        assert [s for _, s in found] == sorted((s for _, s in found), reverse=True)


def test_vector_search_with_odd_vectors(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [1.0, 2.0, 2.0]) for i in range(40)] + [(100 + i, rng.normal(size=3).tolist()) for i in range(30)]
    odd = [(50, None), (150, [0.0, 0.0, 0.0]), (151, [1.0, None, 0.0]), (152, [float("nan"), 1.0, 0.0]), (153, [float("inf"), 1.0, 0.0]), (None, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows + odd + rows[:1], "vec_id long, embedding array<double>, label int".replace(", label int", ""))
    expected = exact_neighbours(rows, lambda i: i % 50 == 0)
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in found] == [(q, k, i) for q in sorted(expected) for k, (i, _) in enumerate(expected[q], 1)]
    assert [r.score for r in found] == pytest.approx([s for q in sorted(expected) for _, s in expected[q]], abs=1e-12)
    assert neighbours.nearest_neighbours(table.where("false"), F.col("vec_id") % 50 == 0).count() == 0


def test_vectors_meet_those_of_their_length(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=3 if i % 3 else 4).tolist()) for i in range(101)]
    expected = {}
    for length in (3, 4):
        expected |= exact_neighbours([r for r in rows if len(r[1]) == length], lambda i: i % 50 == 0)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(q, i) for q in sorted(expected) for i, _ in expected[q]]


def test_pruning_keeps_what_one_node_at_a_time_would():
    rng = np.random.default_rng(8)
    units = neighbours._units(rng.normal(size=(60, 5)))
    nodes, candidates = np.arange(20), rng.integers(-1, 60, (20, 30))
    for node, own, kept in zip(nodes, candidates, neighbours.robust_prune(units, nodes, candidates, 6, 1.2)):
        wanted = []
        for other in sorted({*own.tolist()} - {-1, node}, key=lambda k: 1 - units[k] @ units[node]):
            if len(wanted) < 6 and all(1.2 * (1 - units[other] @ units[k]) > 1 - units[other] @ units[node] for k in wanted):
                wanted.append(other)
        assert kept[kept >= 0].tolist() == wanted


def test_sample_holds_rare_labels(spark):
    documents = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), F.when(F.col("id") % 5_000 == 7, "rare").otherwise("common").alias("lang"))
    _, labels = ngrams.sampled_counts(documents, F.col("lang"), language.character_counts, 100)
    assert labels.count("rare") == 4 and 100 <= labels.count("common") <= 300


@pytest.mark.parametrize("count", [language.character_counts, quality.quality_counts])
def test_long_texts_count_like_short_ones(count, monkeypatch):
    """Features of a text of 5 MB, made up for the test, are the same whole and in parts."""
    words = ["straße", "the", "ΣΟΦΟΣ", "mot", "中文字", "a\nb", "x" * 50, "été"]
    text = (" ".join(words[i * i % 8] + str(i % 977) for i in range(520_000)) + " " + "é" * 300_000).encode()
    assert len(text) > 5e6
    parts = count([text])
    monkeypatch.setattr(ngrams.by_parts, "__defaults__", (2, len(text)))
    monkeypatch.setattr(quality._repetition_marks, "__defaults__", (len(text),))
    assert (parts == count([text])).all() and parts.any()


def test_texts_without_letters_have_no_language(spark, odd_documents):
    model = language.train_language_model(odd_documents)
    texts = ["½", "² ①", "123 _ %", "٣", None, "", "ª", "字"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.predict_language(documents, model).collect()}
    assert sorted(i for i in found if found[i] != "und") == [6, 7]


def test_many_labels_share_the_sample(spark):
    documents = spark.range(30_000).select(F.col("id").alias("doc_id"), F.lit("some text").alias("text"), (F.col("id") % 300).cast("string").alias("lang"))
    _, labels = ngrams.sampled_counts(documents, F.col("lang"), language.character_counts, 600)
    assert len(set(labels)) > 280 and len(labels) < 4 * 600

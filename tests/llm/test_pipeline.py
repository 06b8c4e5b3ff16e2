"""The corpus pipeline, stage by stage, on odd rows and on given tables."""

import os

import corpus_pipeline


def stages(spark, docs, folder):
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], folder))
    return kept


def test_stages_on_odd_and_empty_rows(spark, data_root, odd_documents, no_documents):
    folder = os.path.join(data_root, "sf0.001")
    for docs in (odd_documents, no_documents):
        results = stages(spark, docs, folder)
        assert all(r.columns == docs.columns for r in results[:-1])
        counts = [r.count() for r in results]
        assert counts[0] >= counts[1] >= counts[2] == counts[3]


def test_pipeline_packs_what_the_stages_keep(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    clean, single, redacted, mixed, _ = stages(spark, docs, folder)[1:]
    labels = {r.doc_id: r.quality for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    kept = {r.doc_id for r in clean.collect()}
    right = [(i in kept) == bool(q) for i, q in labels.items()]
    assert sum(right) > 0.9 * len(right)
    assert single.count() < len(kept)
    assert redacted.where("text like '%[REDACTED]%'").count() > 0
    packed = corpus_pipeline.run(spark, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in mixed.collect()}

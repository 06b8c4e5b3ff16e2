"""The corpus operators applied to tables in a folder, one function per published query."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm import bytepair, centroids, filter_audit, language, mixing, neighbours, packing, quality, repetition, secret_scan, simhash, substrings
from countyscope.session import materialize
from countyscope.sources.tables import read_table, table_path


def _remainder(divisor: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor


def _spans_text(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def learning_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels to learn from; a third of them is held out."""
    return read_table(spark, data_dir, "labels").where(_remainder(3) != 1)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by kind, all spans, and a digest of them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secret_scan.findings(documents, secret_scan.covering_ledger(documents))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(rule.kind).alias(f"n_{rule.kind}") for rule in secret_scan.RULES],
                        F.sha2(_spans_text(F.col("spans")).cast("binary"), 256).alias("base_sha256"),
                        _spans_text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents and their places in training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of each document."""
    return simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learnt from two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(documents, quality.train_quality_model(documents, learning_labels(spark, data_dir)))
    return scored.select("doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document, learnt from three quarters of the rows."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train_language_model(documents.where(_remainder(4) != 2))
    predicted = language.predict_language(documents, model)
    return predicted.select("doc_id", F.coalesce(_remainder(4) == 2, F.lit(False)).alias("held_out"), "lang_pred", "score")


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol, line and repetition measures of each document, and whether it is kept."""
    return repetition.quality_rules(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that a mix by source weights takes."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(embeddings, F.col("vec_id") % 50 == 0)


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes of each document that an earlier document already holds, and a digest of the rest."""
    return substrings.remove_repeated_substrings(read_table(spark, data_dir, "documents"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of each document's byte-pair tokens, and a digest of what they decode to."""
    encoded = bytepair.encode_documents(read_table(spark, data_dir, "documents"))
    text = F.array_join(F.col("ids").cast("array<string>"), ",")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                             F.sha2(text.cast("binary"), 256).alias("ids_sha256"), "ids")
    return bytepair.decode_documents(digests).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each of five filters removes, for each language and each order of the filters."""
    return filter_audit.audit_filters(spark, table_path(data_dir, "documents"), read_table(spark, data_dir, "labels"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of each vector and its squared distance to the centroid, with the totals of both."""
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    found, final = centroids.cluster_vectors(read_table(spark, data_dir, "embeddings"), order)
    found = materialize(found)
    inertia = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())
    facts = [(k, inertia[k], sum(inertia.values()), hashlib.sha256(",".join(map(str, row)).encode()).hexdigest())
             for k, row in enumerate(final.tolist()) if k in inertia]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")

"""From raw documents to training sequences, in stages that each work on what the last one kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm import mixing, packing, quality, secret_scan, simhash
from countyscope.llm.queries import learning_labels
from countyscope.session import shared_work_dir, work_folder
from countyscope.sources.tables import read_table


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. A third of the labels stays unseen, to monitor it."""
    model = quality.train_quality_model(docs, learning_labels(spark, sf_dir))
    scored = quality.score_quality(docs.select(F.struct(*docs.columns).alias("row"), "text"), model)
    return scored.where(F.col("score") >= 0.5).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    return simhash.keep_one_of_each_group(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced by a mark. Texts that an earlier run scanned
    are not scanned again if the session names a folder for the ledger (``secret_scan.LEDGER_SETTING``)."""
    return secret_scan.redact_documents(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that each source has its share of the words."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return packing.pack(docs)


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def _applied(spark: SparkSession, docs: DataFrame, sf_dir: str, stages: list) -> DataFrame:
    (_, stage), *rest = stages
    if not rest:
        path = f"{shared_work_dir(spark)}/corpus-{uuid.uuid4().hex}"
        stage(spark, docs, sf_dir).write.parquet(path)
        return spark.read.parquet(path)
    # Early tables hold texts with their secrets, so none outlives the run.
    with work_folder(spark, "corpus-stage") as path:
        stage(spark, docs, sf_dir).write.parquet(path)
        return _applied(spark, spark.read.parquet(path), sf_dir, rest)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``. Each stage's result is a table in the shared work folder; only the last one stays."""
    return _applied(spark, read_table(spark, sf_dir, "documents"), sf_dir, STAGES)

"""How document filters interact: what each removes, alone and after others, in every order of them.

Documents are read as a stream of files. A document's failures of the filters A to D follow from its
text; E, being a copy of a document with a smaller id, can change when that one arrives later. So
each arriving document is first counted as a copy. Texts are kept by digest with their smallest id
so far, and when a smaller one arrives, the counts of the new and the former first document are
corrected. Counts per part, set of failed filters and labels are all that the report needs.

A micro-batch reads what earlier ones stored and overwrites only its own rows, so one that runs
again after a failure counts nothing twice. Copies of a text are added up before they are dealt
out, so no task gathers them.

NULL texts are empty, and a NULL language is the part ``""``. Documents without an id come after all
others with the same text; of rows with equal text and id, one counts as the first. A document with
several labels has each of them. Without documents the report is empty.
"""

from __future__ import annotations

import hashlib
import math
import os
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.llm.text import text_slices
from countyscope.session import materialize, work_folder
from countyscope.sources.tables import stream_table

FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
MIN_WORDS = 200
SYMBOLS = list(b"#$%&*|")

# Micro-batches that the files present at the start are dealt into, at most.
BATCHES = 8

_LABELLED = ["part", "mask", "good", "toxic"]


def failed_by_text(text: bytes) -> int:
    """Bits of the filters A to D that a text fails: too few words, too many repeated ones, too many
    capital letters, a symbol of code or markup."""
    words, count = text.split(), np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = len(text) - int(count[0x80:0xC0].sum())
    failures = (len(words) < MIN_WORDS, 100 * len(set(words)) < 50 * len(words),
                100 * int(count[ord("A"):ord("Z") + 1].sum()) > 3 * characters, bool(count[SYMBOLS].any()))
    return sum(failed << bit for bit, failed in enumerate(failures))


def _judged(documents: DataFrame) -> DataFrame:
    """``doc_id, part, digest, mask`` of each document; texts go no further."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("part"), pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                 pa.array([failed_by_text(t) for t in texts], pa.int32())], names=["doc_id", "part", "digest", "mask"])

    named = documents.select(F.col("doc_id").cast("long"), F.coalesce("lang", F.lit("")).alias("part"), "text")
    return named.mapInArrow(run, "doc_id long, part string, digest binary, mask int")


class _BatchCounter:
    """The foreachBatch function: works one micro-batch of documents into the stored texts and counts."""

    def __init__(self, spark: SparkSession, labels: DataFrame, folder: str):
        self.spark, self.folder = spark, folder
        marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        self.marks = marks.agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))

    def _store(self, rows: DataFrame, table: str, number: int) -> None:
        rows.write.mode("overwrite").parquet(f"{self.folder}/{table}/batch={number}")

    def __call__(self, batch: DataFrame, number: int) -> None:
        self._store(_judged(batch), "judged", number)
        judged = self.spark.read.parquet(f"{self.folder}/judged/batch={number}").join(self.marks, "doc_id", "left")
        labelled = judged.select("digest", F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("first"), "part", "mask",
                                 F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
        self._store(labelled.groupBy("digest", *_LABELLED).agg(F.min("first").alias("first"), F.count("*").alias("n")), "texts", number)

        texts = self.spark.read.parquet(f"{self.folder}/texts").where(F.col("batch") <= number)
        new, document = F.col("batch") == number, F.struct("first", *_LABELLED)
        firsts = texts.groupBy("digest").agg(F.min(F.when(new, document)).alias("new"), F.min(F.when(~new, document)).alias("old"))
        firsts = firsts.where(F.col("new").isNotNull() & (F.col("old").isNull() | (F.col("new.first") < F.col("old.first"))))

        def counted(document: str, copies: int) -> F.Column:
            """One document more that fails as its text does, and one copy fewer, or the other way round."""
            changes = [F.struct(F.col(f"{document}.part"), mask.alias("mask"), F.col(f"{document}.good"), F.col(f"{document}.toxic"),
                                F.lit(n).cast("long").alias("n"))
                       for mask, n in ((F.col(f"{document}.mask"), -copies), (F.col(f"{document}.mask").bitwiseOR(F.lit(COPY)), copies))]
            return F.array(*changes)

        moved = F.when(F.col("old").isNull(), counted("new", -1)).otherwise(F.concat(counted("new", -1), counted("old", 1)))
        arrived = texts.where(new).select("part", F.col("mask").bitwiseOR(F.lit(COPY)).alias("mask"), "good", "toxic", "n")
        changes = arrived.unionByName(firsts.select(F.explode(moved).alias("c")).select("c.*"))
        self._store(changes.groupBy(*_LABELLED).agg(F.sum("n").alias("n")), "counts", number)


def add_documents(spark: SparkSession, documents_path: str, labels: DataFrame, folder: str, batches: int = BATCHES) -> None:
    """Count all documents files at ``documents_path`` that ``folder`` doesn't know yet. ``labels``
    has doc_id, quality and toxic (0 or 1)."""
    stream = stream_table(spark, documents_path, lambda files: math.ceil(files / batches))
    query = stream.writeStream.foreachBatch(_BatchCounter(spark, labels, folder)) \
        .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()


def _verdicts() -> list[tuple]:
    """For each order of the filters, each step and each set of failed filters: what becomes of such a document."""
    rows = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, bit in enumerate(order, 1):
            for mask in range(1 << len(FILTERS)):
                fails, gone = bool(mask >> bit & 1), bool(mask & before)
                rows.append(("".join(FILTERS[b] for b in order), step, mask, not (fails or gone), fails and not gone, fails and gone,
                             mask == 1 << bit, math.factorial(len(FILTERS)) // mask.bit_count() if fails else 0))
            before |= 1 << bit
    return rows


def report(spark: SparkSession, folder: str) -> DataFrame:
    """One row per part, order of the filters and step, from the counts in ``folder``.

    ``shapley`` adds up, over all orders, what the step's filter removes: a document that fails m
    filters is removed by each of them in one of m orders.
    """
    schema = "part string, mask int, good boolean, toxic boolean, n long, batch int"
    counts = spark.read.schema(schema).parquet(f"{folder}/counts").groupBy(*_LABELLED).agg(F.sum("n").alias("n"))
    verdicts = spark.createDataFrame(_verdicts(), "filter_order string, step int, mask int, kept boolean, removed boolean, "
                                                  "redundant boolean, alone boolean, share int")
    total = lambda when, name: F.sum(F.when(when, F.col("n")).otherwise(0)).alias(name)
    removed = F.col("removed")
    return counts.join(F.broadcast(verdicts), "mask").groupBy("part", "filter_order", "step").agg(
        total(F.col("kept"), "kept"), total(removed, "removed"), total(F.col("redundant"), "redundant"), total(F.col("alone"), "unique_fails"),
        total(removed & F.col("good"), "good_lost"), total(removed & F.col("toxic"), "toxic_lost"), F.sum(F.col("n") * F.col("share")).alias("shapley"))


def audit_filters(spark: SparkSession, documents_path: str, labels: DataFrame) -> DataFrame:
    """The report on all documents at ``documents_path``. Counts are kept only while it is made."""
    with work_folder(spark, "filter-audit") as folder:
        add_documents(spark, documents_path, labels, folder)
        return materialize(report(spark, folder))

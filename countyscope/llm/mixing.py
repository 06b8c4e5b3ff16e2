"""Mix sources to target weights by Pareto order sampling.

Each source gets a target in words, which its documents share out: a document's expected
copies are its share, the same for all documents of a source but for short ones, which get
``SHORT_SHARE`` of what longer ones do. The whole copies among them are certain. The rest is the
document's inclusion probability for one copy more, drawn by Pareto order sampling: documents are
ranked by their random odds divided by their inclusion odds, and the first ones that fill the
target are taken.

A source's documents are never ranked in one task: words are summed over buckets of the
ranking value, and only the bucket in which the target is reached is sorted.

NULL texts have no words. A NULL source is a source of its own and comes last. Rows that
repeat a document in full share its draw. The draw depends on the document and the seed
alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.llm.text import word_count
from countyscope.session import materialize

SOURCE_WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
# Documents of fewer words are short; they say less about how a text goes on.
LONG_WORDS = 100
SHORT_SHARE = 0.5
# Buckets for each doubling of the ranking value; one never holds more than a few ten-thousandths of a source's documents.
BUCKETS = 512
# Sources up to which the plan, one short row each, is broadcast.
BROADCAST_SOURCES = 100_000
SEED = 20240229


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """One row per source: ``source, source_size, short_size`` (words of its short documents) and ``target``.

    Sources in code-point order take ``weights`` in turn and share all words by them. No
    target exceeds ``max_copies`` times its source; the excess goes to the others by
    weight. With sources in order of size per weight, those below the common level are
    full, and the level is the highest that any source sees.
    """
    per_source = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.when(F.col("size") < LONG_WORDS, F.col("size")).otherwise(0)).alias("short_size"))
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = per_source.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
    full = F.col("source_size") * F.lit(float(max_copies))
    everything = Window.partitionBy()
    order = Window.orderBy(full / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (weighted.withColumn("level", level)
            .withColumn("target", F.least(full, F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "short_size", "target"))


def random_odds(key: Column, seed: int = SEED) -> Column:
    """Odds u / (1 - u) of a uniform draw that a hash of ``key`` makes."""
    uniform = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return uniform / (1 - uniform)


def with_shares(targets: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """``targets`` with ``long_copies`` and ``short_copies``, the expected copies of a document, and ``rest``,
    the words that are left to draw once the whole copies are taken."""
    long_size, most = F.col("source_size") - F.col("short_size"), F.lit(float(max_copies))
    level = F.try_divide(F.col("target"), long_size + F.col("short_size") * SHORT_SHARE)
    # Where longer documents would exceed the most copies, short ones make up for it.
    below = level <= most
    left = F.try_divide(F.col("target") - most * long_size, F.col("short_size"))
    shared = targets.withColumns({"long_copies": F.coalesce(F.least(level, most), F.lit(0.0)),
                                  "short_copies": F.coalesce(F.when(below, level * SHORT_SHARE).otherwise(F.least(left, most)), F.lit(0.0))})
    return shared.withColumn("rest", F.col("target") - F.floor("long_copies") * long_size - F.floor("short_copies") * F.col("short_size"))


def _copies() -> Column:
    return F.when(F.col("size") < LONG_WORDS, F.col("short_copies")).otherwise(F.col("long_copies"))


def _rank() -> Column:
    """A document's random odds over its inclusion odds; NULL if it has whole copies only."""
    chance = _copies() - F.floor(_copies())
    return F.when(chance > 0, F.col("draw") * (1 - chance) / chance)


def _bucket(rank: Column) -> Column:
    return F.floor(F.log2(rank) * BUCKETS).cast("int")


def _with_plan(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with the columns of its source's row in ``plan``, a stored table."""
    plan = plan.withColumnRenamed("source", "_source")
    if plan.count() <= BROADCAST_SOURCES:
        plan = F.broadcast(plan)
    return sized.join(plan, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def plan_mix(sized: DataFrame, **options) -> DataFrame:
    """How each source is sampled, from ``sized`` (source, size, draw).

    One row per source: its target, the expected copies of its documents, and the cut: a document
    gets one copy more if it ranks at or before ``cut_rank`` in ``cut_bucket``, or in an earlier one.
    """
    shares = materialize(with_shares(source_targets(sized, **options)))
    ranked = _with_plan(sized, shares).select("source", "size", "rest", _rank().alias("rank")).where(F.col("rank").isNotNull())
    ranked = ranked.withColumn("bucket", _bucket(F.col("rank")))
    buckets = ranked.groupBy("source", "bucket").agg(F.sum("size").alias("words"), F.first("rest").alias("rest"))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
    reached = (buckets.withColumn("upto", upto).where((F.col("upto") >= F.col("rest")) & (F.col("upto") - F.col("words") < F.col("rest")))
               .groupBy(F.col("source").alias("_s")).agg(F.min("bucket").alias("cut_bucket"),
                                                          F.min(F.col("rest") - F.col("upto") + F.col("words")).alias("room")))
    inside = ranked.join(reached, F.col("source").eqNullSafe(F.col("_s")) & (F.col("bucket") == F.col("cut_bucket")))
    filled = F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    # The document that crosses the target is taken if that comes closer to it.
    cuts = (inside.withColumn("filled", filled).groupBy(F.col("source").alias("_s")).agg(
        F.first("cut_bucket").alias("cut_bucket"),
        F.max(F.when(F.col("filled") - F.col("size") / 2 <= F.col("room"), F.col("rank"))).alias("cut_rank")))
    # Rounding may leave a hair more to draw than there is: then every document is taken.
    found = shares.join(cuts, F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
    return found.withColumns({
        "cut_rank": F.coalesce("cut_rank", F.lit(-1.0)),
        "cut_bucket": F.coalesce("cut_bucket", F.when(F.col("rest") > 0, F.lit((1 << 31) - 1)).otherwise(F.lit(-(1 << 31))))})


def document_sizes(documents: DataFrame) -> DataFrame:
    """``documents`` with ``size`` (words) and ``draw`` (random odds)."""
    key = F.struct("doc_id", F.xxhash64("text"))
    return documents.withColumns({"size": word_count(F.col("text")), "draw": random_odds(key)})


def apply_mix(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """``sized`` with ``source_size``, ``target`` and ``times``, the copies that the mix takes."""
    rank = _rank()
    once_more = (_bucket(rank) < F.col("cut_bucket")) | ((_bucket(rank) == F.col("cut_bucket")) & (rank <= F.col("cut_rank")))
    times = F.floor(_copies()).cast("int") + F.coalesce(once_more, F.lit(False)).cast("int")
    return _with_plan(sized, materialize(plan)).withColumn("times", times).select(*sized.columns, "source_size", "target", "times")


def mix(documents: DataFrame, **options) -> DataFrame:
    """One row per document: ``doc_id, source, size, source_size, target, times``."""
    sized = materialize(document_sizes(documents).select("doc_id", "source", "size", "draw"))
    return apply_mix(sized, plan_mix(sized, **options)).drop("draw")


def mix_documents(documents: DataFrame, **options) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as its copies say, or not at all."""
    columns = documents.columns
    kept = documents.select(F.struct(*columns).alias("row"), "doc_id", "source", "text")
    sized = document_sizes(kept)
    plan = plan_mix(materialize(sized.select("source", "size", "draw")), **options)
    taken = apply_mix(sized, plan).where(F.col("times") > 0)
    return taken.select("row", F.explode(F.sequence(F.lit(1), "times")).alias("copy")).select("row.*")

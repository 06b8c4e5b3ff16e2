"""Secret scanning over a ledger of content-addressed texts.

Every version of every document is addressed by the SHA-256 of its text. The ledger
holds, for each text and rule version already scanned, the spans found. A scan reads
only the (text, rule version) pairs that the ledger lacks, and findings are joined back
to every document that carries the text. All of it is DataFrame functions.

The session setting ``LEDGER_SETTING`` names a folder that keeps the ledger between runs; a
ledger holds digests and offsets, no texts. Without it each run scans all texts. What an
outdated version of a rule found stays in the ledger but is no finding any more.

NULL texts count as empty. Repeated texts are scanned once and reported for each
document. Offsets are code points from 0, the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countyscope.session import materialize
from countyscope.sources.sinks import append_rows
from countyscope.sources.tables import read_if_present


@dataclass(frozen=True)
class Rule:
    """One kind of secret. A match counts if its ``value_group`` has ``min_chars`` or more."""

    kind: str
    version: int
    pattern: str
    value_group: int
    min_chars: int

    @property
    def label(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", 1,
         r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", 1, r"AKIA[A-Z0-9]{14,}", 0, 18),
    Rule("hex", 1, r"[0-9a-f]{16,}", 0, 16),
)

LEDGER_SETTING = "spark.countyscope.secretLedger"
SPAN_TYPE = "array<struct<start:long,rank:int,kind:string,end:long>>"


def blob_id(text: Column) -> Column:
    """Content address of a text."""
    return F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256)


def _by_rule(rules: tuple[Rule, ...], kind: Column, value) -> Column:
    return reduce(lambda rest, rule: F.when(kind == rule.kind, value(rule)).otherwise(rest), reversed(rules), F.lit(None))


def scan_unseen(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows: one for each text with a rule version that ``ledger`` lacks.

    ``documents`` needs a ``text`` column. Append the result to the ledger.
    """
    labels = F.array(*[F.lit(rule.label) for rule in rules])
    blobs = documents.select(blob_id(F.col("text")).alias("blob_id"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.dropDuplicates(["blob_id"])
    if ledger is None:
        blobs = blobs.withColumn("scanned", labels)
    else:
        seen = ledger.groupBy("blob_id").agg(F.flatten(F.collect_set("scanned")).alias("seen"))
        blobs = (blobs.join(seen, "blob_id", "left")
                 .withColumn("scanned", F.array_except(labels, F.coalesce("seen", F.array().cast("array<string>"))))
                 .where(F.size("scanned") > 0).drop("seen"))

    hits = F.array(*[
        F.struct(F.lit(rule.kind).alias("kind"),
                 F.when(F.array_contains("scanned", rule.label),
                        F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))).alias("found"))
        for rule in rules])
    matched = (blobs.select("blob_id", "scanned", "text", F.filter(hits, lambda h: F.size(h["found"]) > 0).alias("hits"))
               .select("blob_id", "scanned", "text", F.explode_outer("hits").alias("hit")))
    # The text between matches, cut by the same pattern, gives the offset of each match.
    kind = F.col("hit.kind")
    gaps = _by_rule(rules, kind, lambda rule: F.split("text", rule.pattern, -1))
    pieces = (matched.select("blob_id", "scanned", kind.alias("kind"),
                             F.posexplode_outer(F.arrays_zip(gaps.alias("gap"), F.col("hit.found").alias("found"))).alias("pos", "piece"))
              .select("blob_id", "scanned", "kind", "pos", F.length("piece.gap").alias("gap_chars"), "piece.found")
              .where(F.col("found").isNotNull() | F.col("kind").isNull()))
    chars = F.length("found").cast("long")
    upto = Window.partitionBy("blob_id", "kind").orderBy("pos")
    valued = _by_rule(rules, F.col("kind"), lambda rule: F.length(
        F.regexp_extract("found", rule.pattern, rule.value_group)) >= rule.min_chars)
    label = _by_rule(rules, F.col("kind"), lambda rule: F.lit(rule.label))
    placed = pieces.withColumn("end", F.sum(F.col("gap_chars") + chars).over(upto))
    span = F.struct((F.col("end") - chars).alias("start"), "end", label.alias("rule"))
    return (placed.groupBy("blob_id")
            .agg(F.first("scanned").alias("scanned"),
                 F.array_sort(F.collect_list(F.when(valued, span))).alias("spans")))


def covering_ledger(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """A ledger that holds every text of ``documents``: the one that the session keeps, with what it
    lacked scanned and added, or one for this call only."""
    spark = documents.sparkSession
    path = spark.conf.get(LEDGER_SETTING, None)
    if not path:
        return materialize(scan_unseen(documents, rules=rules))
    append_rows(scan_unseen(documents, read_if_present(spark, path), rules), path)
    return spark.read.parquet(path)


def _current_spans(ledger: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``_blob_id, spans`` of each text in which the rules, in their present versions, found something."""
    def ranked(span: Column) -> Column:
        rank = reduce(lambda rest, i: F.when(span["rule"] == rules[i].label, i).otherwise(rest), range(len(rules)), F.lit(None))
        return F.struct(span["start"].alias("start"), rank.cast("int").alias("rank"), F.split_part(span["rule"], F.lit("@"), F.lit(1)).alias("kind"),
                        span["end"].alias("end"))

    valid = F.filter("spans", lambda span: span["rule"].isin([rule.label for rule in rules]))
    found = ledger.select("blob_id", F.transform(valid, ranked).alias("spans")).where(F.size("spans") > 0)
    return found.groupBy(F.col("blob_id").alias("_blob_id")).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("spans")))).alias("spans"))


def findings(documents: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with a ``spans`` column: the ledger's spans of the text, empty if none. It takes the
    place of a column of that name."""
    # The digest is a column before the join, so texts that nobody asks for are not shuffled.
    keyed = documents.drop("spans").withColumn("_text_id", blob_id(F.col("text")))
    return (keyed.join(_current_spans(ledger, rules), F.col("_text_id") == F.col("_blob_id"), "left").drop("_text_id", "_blob_id")
            .withColumn("spans", F.coalesce("spans", F.array().cast(SPAN_TYPE))))


def _masked(rule: Rule, mark: str):
    """Replaces a match of the rule's pattern by ``mark`` if its value is long enough."""
    return lambda found: F.when(F.length(F.regexp_extract(found, rule.pattern, rule.value_group)) >= rule.min_chars,
                                F.lit(mark)).otherwise(found)


def redact(text: Column, rules: tuple[Rule, ...] = RULES, mark: str = "[REDACTED]") -> Column:
    """The text with each secret replaced by ``mark``, rule after rule."""
    for rule in rules:
        masked = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), _masked(rule, mark))
        text = F.array_join(F.zip_with(F.split(text, rule.pattern, -1), masked,
                                       lambda gap, found: F.concat(gap, F.coalesce(found, F.lit("")))), "")
    return text


def redact_documents(documents: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``documents`` with the secrets in ``text`` replaced, and ``n_chars`` brought up to date if there.

    Only texts in which the ledger has secrets are rewritten.
    """
    marked = _current_spans(covering_ledger(documents, rules), rules).select("_blob_id")
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("_row"), blob_id(F.col("text")).alias("_text_id"))
    clean = rows.join(marked, F.col("_text_id") == F.col("_blob_id"), "left").select(
        "_row", F.when(F.col("_blob_id").isNotNull(), redact(F.col("_row.text"), rules)).alias("_clean"))
    row = F.col("_row").withField("text", F.coalesce("_clean", "_row.text"))
    if "n_chars" in documents.columns:
        row = row.withField("n_chars", F.coalesce(F.length("_clean").cast("long"), "_row.n_chars"))
    return clean.select(row.alias("_row")).select("_row.*")

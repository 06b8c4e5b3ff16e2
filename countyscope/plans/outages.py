"""Outage samples to events, event lists and county roll-ups.

A sample is one county's customers-out count for a 15-minute interval. Samples
with a missing key, time or count are set aside, counts below the threshold are
ignored, and the rest are merged into events (see ``operators.sessions``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions.columns import hours_between, normalize_key, parse_timestamp, to_number
from countyscope.operators.profile import table_profile
from countyscope.operators.ranking import top_k
from countyscope.operators.sessions import sessionize, tag_samples
from countyscope.plans.temperatures import name_lookup
from countyscope.sources.tables import require_columns

GROUP_KEYS = ["fips_code", "county", "state"]
TIME = "run_start_time"
VALUE = "sum"
SAMPLE_COLUMNS = [*GROUP_KEYS, VALUE, TIME]
THRESHOLD = 10
MAX_GAP_MINUTES = 135  # two hours after the end of a 15-minute sample
STEP_MINUTES = 15


def kept_samples(samples: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Samples that take part in events: all five columns present and count >= threshold.

    The filter is a conjunction of simple predicates, so it reaches the Parquet scan.
    """
    require_columns(samples, SAMPLE_COLUMNS, "outage samples")
    present = F.lit(True)
    for c in SAMPLE_COLUMNS:
        present = present & F.col(c).isNotNull()
    return samples.select(*SAMPLE_COLUMNS).filter(present & (F.col(VALUE) >= threshold))


def typed_samples(samples: DataFrame) -> DataFrame:
    """A sample table read from text (see ``sources.text``) in the sample schema: the
    time parsed to a zone-less timestamp, the count and key as integers. Columns that
    already have those types pass through; a time that is not a timestamp fails."""
    require_columns(samples, SAMPLE_COLUMNS, "outage samples")
    types = dict(samples.dtypes)

    def as_long(c):
        return F.col(c) if types[c] == "bigint" else F.col(c).cast("bigint")

    time = F.col(TIME) if types[TIME] == "timestamp_ntz" else parse_timestamp(F.col(TIME).cast("string"))
    others = [c for c in samples.columns if c not in SAMPLE_COLUMNS]
    return samples.select(as_long("fips_code").alias("fips_code"), "county", "state",
                          as_long(VALUE).alias(VALUE), time.alias(TIME), *others)


def outage_events(samples: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """One row per event: keys, event_no, start_time, end_time, duration_hrs, magnitude, sample_count."""
    return sessionize(kept_samples(samples, threshold), GROUP_KEYS, TIME, VALUE, MAX_GAP_MINUTES, STEP_MINUTES)


def sample_event_ids(samples: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Every kept sample row (copies included) with the number of its event."""
    return tag_samples(kept_samples(samples, threshold), GROUP_KEYS, TIME, VALUE, MAX_GAP_MINUTES)


def county_rollup(samples: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per (fips_code, county, state): aligned event lists in time order, the event count
    and the mean event magnitude. The collected list per county is one entry per
    event, not per sample."""
    events = outage_events(samples, threshold)
    rolled = events.groupBy(*GROUP_KEYS).agg(
        F.array_sort(F.collect_list(F.struct("start_time", "end_time", "duration_hrs", "magnitude"))).alias("_ev"),
        F.count(F.lit(1)).alias("counts_of_outage"),
        F.avg("magnitude").alias("average_sums"),
    )
    return rolled.select(
        *GROUP_KEYS,
        F.col("_ev.start_time").alias("start_times"),
        F.col("_ev.end_time").alias("end_times"),
        F.col("_ev.duration_hrs").alias("durations_hrs"),
        F.col("_ev.magnitude").alias("sums"),
        F.col("counts_of_outage").cast("bigint").alias("counts_of_outage"),
        F.col("average_sums").cast("double").alias("average_sums"),
    )


def county_totals(samples: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per group: events, total_hours, avg_duration_hrs, total_magnitude, first_start, last_end."""
    return (
        outage_events(samples, threshold).groupBy(*GROUP_KEYS)
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
             F.sum("duration_hrs").alias("total_hours"),
             F.sum("magnitude").cast("bigint").alias("total_magnitude"),
             F.min("start_time").alias("first_start"),
             F.max("end_time").alias("last_end"))
        .withColumn("avg_duration_hrs", F.col("total_hours") / F.col("events"))
        .select(*GROUP_KEYS, "events", "total_hours", "avg_duration_hrs", "total_magnitude",
                "first_start", "last_end")
    )


def monthly_county_hours(samples: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per group and calendar month of the event start: events, hours and magnitude.
    An event belongs wholly to the month it starts in. The grouping keeps the county
    partitioning of the events, so it adds no shuffle of its own."""
    return (
        outage_events(samples, threshold)
        .withColumn("month", F.trunc(F.to_date("start_time"), "month"))
        .groupBy(*GROUP_KEYS, "month")
        .agg(F.count(F.lit(1)).cast("bigint").alias("events"),
             F.sum("duration_hrs").alias("total_hours"),
             F.sum("magnitude").cast("bigint").alias("total_magnitude"))
    )


def state_totals(samples: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per state text: counties with an event, events, hours, magnitude and the longest event."""
    return (
        outage_events(samples, threshold).groupBy("state")
        .agg(F.count_distinct("fips_code").cast("bigint").alias("counties"),
             F.count(F.lit(1)).cast("bigint").alias("events"),
             F.sum("duration_hrs").alias("total_hours"),
             F.sum("magnitude").cast("bigint").alias("total_magnitude"),
             F.max("duration_hrs").alias("longest_event_hrs"))
    )


def county_ranking(samples: DataFrame, k: int = 20, threshold: int = THRESHOLD) -> DataFrame:
    """The k groups with the most outage hours, ties by keys ascending."""
    totals = (
        outage_events(samples, threshold).groupBy(*GROUP_KEYS)
        .agg(F.sum("duration_hrs").alias("total_hours"),
             F.count(F.lit(1)).cast("bigint").alias("events"),
             F.sum("magnitude").cast("bigint").alias("total_magnitude"))
    )
    order = [F.col("total_hours").desc(), F.col("fips_code").asc(), F.col("county").asc(), F.col("state").asc()]
    return top_k(totals, order, k).select("rank", *GROUP_KEYS, "total_hours", "events", "total_magnitude")


def longest_events(samples: DataFrame, k: int = 10, threshold: int = THRESHOLD) -> DataFrame:
    """The k longest events over all counties."""
    events = outage_events(samples, threshold)
    order = [F.col("duration_hrs").desc(), F.col("fips_code").asc(), F.col("start_time").asc(),
             F.col("county").asc(), F.col("state").asc()]
    return top_k(events, order, k).select("rank", *GROUP_KEYS, "start_time", "end_time", "duration_hrs",
                                          "magnitude")


def quarantine(samples: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Every sample row the event building ignores, with the first reason that applies."""
    require_columns(samples, SAMPLE_COLUMNS, "outage samples")
    reason = (
        F.when(F.col("fips_code").isNull() | F.col("county").isNull() | F.col("state").isNull(), "null_key")
        .when(F.col(TIME).isNull(), "null_time")
        .when(F.col(VALUE).isNull(), "null_sum")
        .when(F.col(VALUE) < threshold, "below_threshold")
    )
    return samples.select(*SAMPLE_COLUMNS, reason.alias("reason")).filter(F.col("reason").isNotNull())


def feed_duplicates(samples: DataFrame) -> DataFrame:
    """Rows delivered more than once (all five columns equal, NULL equal to NULL)."""
    return (
        samples.groupBy(*SAMPLE_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))
        .filter(F.col("copies") > 1)
    )


def samples_profile(samples: DataFrame) -> DataFrame:
    return table_profile(samples)


def customer_hours(samples: DataFrame, population: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Customer-hours without power per county code, in total and per resident.

    A kept sample stands for a quarter of an hour without power for its customers. A county
    with two population estimates fails the job.
    """
    hours = kept_samples(samples, threshold).groupBy("fips_code").agg(
        (F.sum(VALUE) * F.lit(STEP_MINUTES / 60)).alias("customer_hours"))
    key = F.col("_key").cast("string")
    once = F.when(F.col("_rows") > 1, F.raise_error(F.concat(F.lit("repeated population at key "), key)).cast("boolean")) \
        .otherwise(F.lit(True))
    estimates = (population.where(F.col("Attribute") == "POP_ESTIMATE_2023")
                 .groupBy(normalize_key("FIPStxt", "area key").alias("_key"))
                 .agg(F.count(F.lit(1)).alias("_rows"), F.first(to_number("Value")).alias("population")).where(once))
    # The filter names a column of the estimates, so even a count has to read and check them.
    joined = hours.join(estimates, F.col("fips_code") == F.col("_key"), "left").where(F.coalesce("_rows", F.lit(1)) == 1)
    return joined.select(
        "fips_code", "customer_hours", "population",
        F.when(F.col("population") != 0, F.col("customer_hours") / F.col("population")).alias("hours_per_resident"))


def state_peaks(samples: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per state text, the quarter hour with the most customers out at once, the earliest if
    several tie. Within it a county counts once, with its largest sample."""
    quarter = F.window(TIME, f"{STEP_MINUTES} minutes")["start"]
    counties = kept_samples(samples, threshold).groupBy("state", quarter.alias("_time"), "fips_code").agg(F.max(VALUE).alias("_out"))
    totals = counties.groupBy("state", "_time").agg(F.sum("_out").cast("bigint").alias("_total"), F.count(F.lit(1)).alias("counties"))
    peak = F.min(F.struct((-F.col("_total")).alias("order"), F.col("_time"), F.col("_total"), F.col("counties"))).alias("_peak")
    return totals.groupBy("state").agg(peak).select(
        "state", F.col("_peak._time").alias("peak_time"), F.col("_peak._total").alias("peak_customers"), "_peak.counties")


def _covered_time(events: DataFrame) -> DataFrame:
    """``fips_code, day, from, to``: when each county is out, by day, no time twice.

    Cutting events at midnight keeps every later window and join within one county-day.
    """
    next_day = F.date_add("day", 1).cast("timestamp_ntz")
    pieces = (
        events.select("fips_code", "start_time", "end_time",
                      F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
        .select("fips_code", "day", F.greatest("start_time", F.col("day").cast("timestamp_ntz")).alias("from"),
                F.least("end_time", next_day).alias("to"))
    )
    earlier = Window.partitionBy("fips_code", "day").orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.withColumn("from", F.greatest("from", F.max("to").over(earlier))).where(F.col("from") < F.col("to"))


def neighbor_pairs(adjacency: DataFrame) -> DataFrame:
    """``fips_a, fips_b``: each pair of codes of neighbouring counties once, the smaller first."""
    code = name_lookup(adjacency).select("county_name", normalize_key("county_geoid", "county code").alias("code"))
    lines = adjacency.select("county_name", "neighbor_name").distinct()
    return (
        lines.join(code.withColumnRenamed("code", "_a"), "county_name")
        .join(code.select(F.col("county_name").alias("neighbor_name"), F.col("code").alias("_b")), "neighbor_name")
        .where(F.col("_a") != F.col("_b"))
        .select(F.least("_a", "_b").alias("fips_a"), F.greatest("_a", "_b").alias("fips_b")).distinct()
    )


def neighbor_overlap(samples: DataFrame, adjacency: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Per pair of neighbouring counties that both had outages: hours out, each and both at once."""
    pairs = neighbor_pairs(adjacency)
    covered = _covered_time(outage_events(samples, threshold))
    hours = covered.groupBy("fips_code").agg(F.sum(hours_between("from", "to")).alias("hours"))
    a = covered.select(F.col("fips_code").alias("fips_a"), "day", F.col("from").alias("_from_a"), F.col("to").alias("_to_a"))
    b = covered.select(F.col("fips_code").alias("fips_b"), "day", F.col("from").alias("_from_b"), F.col("to").alias("_to_b"))
    start, end = F.greatest("_from_a", "_from_b"), F.least("_to_a", "_to_b")
    both = (pairs.join(a, "fips_a").join(b, ["fips_b", "day"]).where(start < end)
            .groupBy("fips_a", "fips_b").agg(F.sum(hours_between(start, end)).alias("_both")))
    return (
        pairs.join(hours.select(F.col("fips_code").alias("fips_a"), F.col("hours").alias("hours_a")), "fips_a")
        .join(hours.select(F.col("fips_code").alias("fips_b"), F.col("hours").alias("hours_b")), "fips_b")
        .join(both, ["fips_a", "fips_b"], "left")
        .withColumn("both_hours", F.coalesce("_both", F.lit(0.0)))
        .select("fips_a", "fips_b", "hours_a", "hours_b", "both_hours",
                (F.col("both_hours") / (F.col("hours_a") + F.col("hours_b") - F.col("both_hours"))).alias("share"))
    )

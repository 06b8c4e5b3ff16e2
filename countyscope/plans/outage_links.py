"""How outages of neighbouring counties hang together: what came before, and how far large ones reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.functions.columns import hours_between
from countyscope.operators.components import connected_components
from countyscope.plans.outages import GROUP_KEYS, neighbor_pairs, outage_events
from countyscope.session import stored


def _directed(pairs: DataFrame) -> DataFrame:
    """``fips_code, other``: each pair of neighbours in both directions."""
    return pairs.select(F.col("fips_a").alias("fips_code"), F.col("fips_b").alias("other")).unionByName(
        pairs.select(F.col("fips_b").alias("fips_code"), F.col("fips_a").alias("other")))


def outage_spread(samples: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Each event with the latest earlier start of an event in a neighbouring county.

    An as-of join without comparing events: the starts of all neighbours are merged into the
    county's own timeline, and each event looks back to the last one.
    """
    events = stored(outage_events(samples).select(*GROUP_KEYS, "start_time", "end_time"))
    starts = events.groupBy(F.col("fips_code").alias("other"), "start_time").agg(F.max("end_time").alias("_end"))
    nearby = _directed(neighbor_pairs(adjacency)).join(starts, "other")
    timeline = events.select(*GROUP_KEYS, "start_time").unionByName(nearby, allowMissingColumns=True)
    # Events come before starts of the same time, so those found lie strictly earlier. Of several
    # starts at once the one with the smallest code comes last.
    in_time = Window.partitionBy("fips_code").orderBy("start_time", F.col("other").desc_nulls_first())
    start = F.when(F.col("other").isNotNull(), F.struct("other", "start_time", "_end"))
    before = in_time.rowsBetween(Window.unboundedPreceding, -1)
    prior = timeline.withColumn("_prior", F.last(start, ignorenulls=True).over(before)).where(F.col("other").isNull())
    return prior.select(*GROUP_KEYS, "start_time", F.col("_prior.other").alias("prior_fips_code"),
                        F.col("_prior.start_time").alias("prior_start_time"),
                        hours_between("_prior.start_time", "start_time").alias("lag_hrs"),
                        (F.col("_prior._end") > F.col("start_time")).alias("still_out"))


def regional_outages(samples: DataFrame, adjacency: DataFrame) -> DataFrame:
    """Events of the same or neighbouring counties that overlap in time, joined into regional outages.

    Overlapping events of one county are joined first. What is left of a county never overlaps
    itself, so its links to a neighbour grow with the number of events, not with its square.
    """
    in_time = Window.partitionBy("fips_code").orderBy("start_time", "end_time")
    reached = F.max("end_time").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    opened = outage_events(samples).withColumn("_opens", F.when(reached > F.col("start_time"), 0).otherwise(1))
    joined = opened.withColumn("_no", F.sum("_opens").over(in_time.rowsBetween(Window.unboundedPreceding, 0)))
    spells = joined.groupBy("fips_code", "_no").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
        F.count(F.lit(1)).alias("events"), F.sum("magnitude").alias("magnitude"))
    spells = stored(spells.withColumn("node", F.monotonically_increasing_id()))

    # Spells meet day by day, which keeps a county's long history out of one comparison. Two that
    # share several days are linked on the first one, and a day's links are joined in one place.
    days = spells.select("fips_code", "start_time", "end_time", "node",
                         F.explode(F.sequence(F.to_date("start_time"), F.to_date("end_time"))).alias("day"))
    a, b = (days.select(F.col("fips_code").alias(f"fips_{s}"), "day", F.col("start_time").alias(f"_from_{s}"),
                        F.col("end_time").alias(f"_to_{s}"), F.col("node").alias(node)) for s, node in (("a", "u"), ("b", "v")))
    links = neighbor_pairs(adjacency).join(a, "fips_a").join(b, ["fips_b", "day"]) \
        .where((F.col("_from_a") < F.col("_to_b")) & (F.col("_from_b") < F.col("_to_a"))
               & (F.col("day") == F.to_date(F.greatest("_from_a", "_from_b")))).repartition("day").select("u", "v")
    region = F.coalesce("component", "node")
    return spells.join(connected_components(links), "node", "left").groupBy(region.alias("_region")).agg(
        F.min(F.struct("start_time", "fips_code")).alias("_first"), F.max("end_time").alias("end_time"),
        F.count_distinct("fips_code").alias("counties"), F.sum("events").alias("events"), F.sum("magnitude").alias("magnitude"),
    ).select(F.col("_first.fips_code").alias("start_fips"), "_first.start_time", "end_time",
             hours_between("_first.start_time", "end_time").alias("duration_hrs"), "counties", "events", "magnitude")

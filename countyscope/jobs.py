"""Published jobs: one function per query, each taking ``(spark, data_dir)``.

``data_dir`` is the folder holding the input tables (``<name>.parquet``). Each
function reads what it needs and returns a DataFrame. Correlation and model jobs
already write checkpoints and collect statistics per column while they are built.
``store`` writes any job's result as a table.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.operators.correlation import correlation_matrix
from countyscope.plans import (boundaries, county_table, deliveries, facilities, indicators, modelling, outage_links,
                               outage_periods, outage_series, outages, temperatures, text_cells)
from countyscope.session import materialize, shared_work_dir
from countyscope.sources.sinks import append_rows, read_stored_table, write_csv, write_matrix_csv, write_table
from countyscope.sources.tables import read_table, table_path
from countyscope.streaming.events import current_events, start_event_stream


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "outage_samples")


def store(job, spark: SparkSession, data_dir: str, path: str) -> None:
    """Run a job and store its result as the newest snapshot of the table at ``path``."""
    write_table(job(spark, data_dir), path)


# ---- outage events -------------------------------------------------------------------------

def county_outage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aligned event lists, event count and mean event magnitude per county group."""
    return outages.county_rollup(_samples(spark, data_dir))


def outage_event_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every outage event, one row each."""
    return outages.outage_events(_samples(spark, data_dir))


def outage_sample_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept sample row tagged with its event number."""
    return outages.sample_event_ids(_samples(spark, data_dir))


def monthly_county_outage_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage events, hours and magnitude per county group and calendar month."""
    return outages.monthly_county_hours(_samples(spark, data_dir))


def county_customer_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-hours without power per county, in total and per resident."""
    return outages.customer_hours(_samples(spark, data_dir), read_table(spark, data_dir, "population_long"))


def county_outage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count, hours and magnitude per county group."""
    return outages.county_totals(_samples(spark, data_dir))


def state_outage_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event totals per state."""
    return outages.state_totals(_samples(spark, data_dir))


def county_outage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 county groups with the most outage hours."""
    return outages.county_ranking(_samples(spark, data_dir))


def longest_outage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten longest outage events."""
    return outages.longest_events(_samples(spark, data_dir))


def outage_samples_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples ignored by event building, with the reason."""
    return outages.quarantine(_samples(spark, data_dir))


def outage_feed_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample rows delivered more than once."""
    return outages.feed_duplicates(_samples(spark, data_dir))


def outage_samples_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and per-column type and present values of the sample table."""
    return outages.samples_profile(_samples(spark, data_dir))


def state_outage_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, when most customers were without power at once."""
    return outages.state_peaks(_samples(spark, data_dir))


def neighbor_outage_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of neighbouring counties, the hours both were out at once."""
    return outages.neighbor_overlap(_samples(spark, data_dir), read_table(spark, data_dir, "county_adjacency"))


def outage_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event with the neighbouring county where an outage began last before it."""
    return outage_links.outage_spread(_samples(spark, data_dir), read_table(spark, data_dir, "county_adjacency"))


def regional_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlapping events of neighbouring counties joined into regional outages."""
    return outage_links.regional_outages(_samples(spark, data_dir), read_table(spark, data_dir, "county_adjacency"))


def county_outage_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of time in which a county's daily outage level stayed about the same."""
    return outage_series.level_changes(_samples(spark, data_dir))


def sorted_outage_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept samples ordered by county and time, as ``store_sorted_samples`` stores them."""
    return outage_series.ordered_samples(_samples(spark, data_dir))


def store_sorted_samples(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store the kept samples in order as the newest snapshot of the table at ``path``."""
    store(sorted_outage_samples, spark, data_dir, path)


def stored_outage_events(spark: SparkSession, path: str) -> DataFrame:
    """Every outage event, built from the table that ``store_sorted_samples`` made."""
    return outage_series.events_of_ordered(read_stored_table(spark, path))


def outage_totals_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage totals by state, county and month, with the sums of each level."""
    return outage_periods.totals_by_level(_samples(spark, data_dir))


def quarterly_counties_hit(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many counties of each state had outages in each quarter, from daily sketches."""
    quarter = F.trunc("day", "quarter").alias("quarter")
    return outage_periods.counties_hit(outage_periods.daily_counties(_samples(spark, data_dir)), F.col("state"), quarter)


def store_daily_counties(spark: SparkSession, data_dir: str, path: str) -> None:
    """Store the daily sketches behind ``quarterly_counties_hit``; ``outage_periods.counties_hit`` merges
    those of any period."""
    write_table(outage_periods.daily_counties(_samples(spark, data_dir)), path)


def outage_rollup_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county roll-up with list cells as bracketed text, as ``export_outage_rollup`` writes it."""
    return text_cells.rollup_text(county_outage_rollup(spark, data_dir))


def export_outage_rollup(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the county outage roll-up to ``path`` as delimited text."""
    write_csv(outage_rollup_text_export(spark, data_dir), path)


# ---- indicators ----------------------------------------------------------------------------

def _wide(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    long = read_table(spark, data_dir, f"{source}_long")
    return indicators.wide_indicators(long, indicators.SOURCES[source])


def education_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education indicators for 2023, one text column per attribute (safe names)."""
    return _wide(spark, data_dir, "education")


def poverty_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Poverty indicators for 2023, one text column per attribute."""
    return _wide(spark, data_dir, "poverty")


def unemployment_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unemployment indicators for 2023, one text column per attribute."""
    return _wide(spark, data_dir, "unemployment")


def population_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population indicators for 2023, one text column per attribute."""
    return _wide(spark, data_dir, "population")


def county_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four wide tables joined into one row per integer area key."""
    return _demographics({s: read_table(spark, data_dir, f"{s}_long") for s in indicators.SOURCE_ORDER})


def _demographics(longs: dict[str, DataFrame]) -> DataFrame:
    names = indicators.column_names(longs)
    return indicators.demographics([indicators.wide_indicators(longs[s], indicators.SOURCES[s], names=names[s])
                                    for s in indicators.SOURCE_ORDER])


def indicator_duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (area, attribute) cells in the long tables."""
    longs = {s: read_table(spark, data_dir, f"{s}_long") for s in indicators.SOURCE_ORDER}
    return indicators.duplicate_cells(longs)


# ---- text deliveries -----------------------------------------------------------------------

def _delivered_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliveries.delivered_records(read_table(spark, data_dir, "source_files"))


def delimited_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value of the delivered text files, by record and column."""
    return deliveries.delivered_cells(_delivered_records(spark, data_dir))


def store_delivered_tables(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Store the delivered text files as one typed table per source under ``folder``."""
    records = materialize(_delivered_records(spark, data_dir))
    for source in deliveries.TABLE_COLUMNS:
        write_table(deliveries.source_table(records, source), os.path.join(folder, source))


def indicator_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored indicator rows brought up to date with the delivered text files."""
    longs = {s: read_table(spark, data_dir, f"{s}_long") for s in indicators.SOURCE_ORDER}
    return deliveries.merged_indicators(longs, _delivered_records(spark, data_dir))


def store_indicator_delivery(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Store the merged indicators, and apart from them the delivered records that name no cell."""
    store(indicator_delivery_merge, spark, data_dir, os.path.join(folder, "indicators"))
    unusable = deliveries.unusable_indicator_records(_delivered_records(spark, data_dir))
    write_table(unusable, os.path.join(folder, "set_aside"))


# ---- boundary deliveries -------------------------------------------------------------------

def _boundary_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return boundaries.delivered_records(read_table(spark, data_dir, "boundary_files"))


def boundary_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored county boundaries brought up to date with the delivered shapefile sets."""
    return boundaries.merged_boundaries(read_table(spark, data_dir, "county_shapes"), _boundary_records(spark, data_dir))


def store_boundary_delivery(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Store the merged boundaries, and apart from them the delivered records without a county or shape."""
    store(boundary_delivery_merge, spark, data_dir, os.path.join(folder, "boundaries"))
    write_table(boundaries.unusable_records(_boundary_records(spark, data_dir)), os.path.join(folder, "set_aside"))


def county_border_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length of the border that each two delivered counties share, beside the adjacency list."""
    delivered = boundaries.delivered_boundaries(_boundary_records(spark, data_dir))
    return boundaries.border_lengths(delivered, read_table(spark, data_dir, "county_adjacency"))


# ---- temperatures --------------------------------------------------------------------------

def county_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One county code per adjacency-list label."""
    return temperatures.name_lookup(read_table(spark, data_dir, "county_adjacency"))


def county_temperatures_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature rows with their county code."""
    return temperatures.keyed_temperatures(read_table(spark, data_dir, "county_temperature"),
                                           read_table(spark, data_dir, "county_adjacency"))


def unmatched_temperature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature rows that get no county code, with the reason."""
    return temperatures.unmatched_temperatures(read_table(spark, data_dir, "county_temperature"),
                                               read_table(spark, data_dir, "county_adjacency"))


def county_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most similar known county for each temperature name that matches none."""
    return temperatures.name_suggestions(read_table(spark, data_dir, "county_temperature"),
                                         read_table(spark, data_dir, "county_adjacency"))


# ---- facilities ----------------------------------------------------------------------------

def _located(spark: SparkSession, data_dir: str) -> DataFrame:
    return facilities.located_facilities(read_table(spark, data_dir, "facility_sites"),
                                         read_table(spark, data_dir, "county_shapes"))


def facility_county_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each facility with usable coordinates and the county containing it."""
    return _located(spark, data_dir)


def county_facility_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, aligned lists of facility names, power use and carbon emission."""
    return facilities.county_facility_lists(_located(spark, data_dir))


def county_facility_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county, facility count and mean power use and carbon emission."""
    return facilities.county_facility_energy(_located(spark, data_dir))


def unlocated_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities without a county, with the reason."""
    return facilities.unlocated_facilities(read_table(spark, data_dir, "facility_sites"),
                                           read_table(spark, data_dir, "county_shapes"))


def facility_nearest_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest county for each facility whose coordinates lie in none."""
    return facilities.nearest_counties(read_table(spark, data_dir, "facility_sites"),
                                       read_table(spark, data_dir, "county_shapes"))


def county_boundary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated boundaries with ring count, point count and bounding box."""
    return facilities.boundary_index(read_table(spark, data_dir, "county_shapes"))


# ---- county table --------------------------------------------------------------------------

def _county_sources(spark: SparkSession, data_dir: str):
    rollup = county_outage_rollup(spark, data_dir)
    lists = county_facility_lists(spark, data_dir)
    demo = county_demographics(spark, data_dir)
    temps = county_temperatures_keyed(spark, data_dir)
    return rollup, lists, demo, temps


def _modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return county_table.modelling_table(*_county_sources(spark, data_dir))


def county_modelling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One numeric row per county joined from outages, facilities, demographics and temperatures."""
    return _modelling_table(spark, data_dir)


def modelling_table_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table as it is after the delivered indicator, facility, adjacency and boundary files."""
    records = materialize(_delivered_records(spark, data_dir))
    longs = {s: read_table(spark, data_dir, f"{s}_long") for s in indicators.SOURCE_ORDER}
    merged = materialize(deliveries.merged_cells(longs, records))
    sites = deliveries.with_delivered_facilities(read_table(spark, data_dir, "facility_sites"), records)
    adjacency = deliveries.with_delivered_adjacency(read_table(spark, data_dir, "county_adjacency"), records)
    located = facilities.located_facilities(sites, boundary_delivery_merge(spark, data_dir))
    return county_table.modelling_table(
        county_outage_rollup(spark, data_dir), facilities.county_facility_lists(located),
        _demographics(deliveries.updated_long_tables(merged)),
        temperatures.keyed_temperatures(read_table(spark, data_dir, "county_temperature"), adjacency))


def store_refreshed_modelling_table(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Store the refreshed modelling table, and apart from it the delivered records that could not be used."""
    store(modelling_table_refresh, spark, data_dir, os.path.join(folder, "modelling_table"))
    records = materialize(_delivered_records(spark, data_dir))
    for name, unusable in (("indicators", deliveries.unusable_indicator_records(records)), ("adjacency", deliveries.unusable_adjacency_records(records)),
                           ("boundaries", boundaries.unusable_records(_boundary_records(spark, data_dir)))):
        write_table(unusable, os.path.join(folder, "set_aside", name))


def county_modelling_table_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling table with a missing facility count read as zero."""
    return county_table.filled_modelling_table(_modelling_table(spark, data_dir))


def county_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overlap of county keys across the four sources."""
    return county_table.join_coverage(*_county_sources(spark, data_dir))


def indicator_unparsed_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present but non-numeric text values per demographic and temperature column."""
    return county_table.unparsed_values(county_demographics(spark, data_dir),
                                        county_temperatures_keyed(spark, data_dir))


def modelling_missing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the modelling table."""
    return county_table.missing_report(_modelling_table(spark, data_dir))


def modelling_complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and complete-row count of the modelling table."""
    return county_table.complete_rows(_modelling_table(spark, data_dir))


def modelling_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present values and row count per column of the modelling table."""
    return county_table.profile(_modelling_table(spark, data_dir))


def county_correlations_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of every numeric column of the modelling table."""
    return county_table.correlations(materialize(_modelling_table(spark, data_dir)))


def county_correlations_with_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix over counties with at least one data center."""
    return county_table.correlations(materialize(_modelling_table(spark, data_dir)), with_facilities_only=True)


def county_correlations_without_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix of the measures, county code left out."""
    return county_table.correlations(materialize(_modelling_table(spark, data_dir)), exclude=("fips_code",))


def correlation_shift_with_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort-minus-all correlation differences."""
    return county_table.correlation_shift(materialize(_modelling_table(spark, data_dir)))


def strongest_outage_correlates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten measures most correlated with total outage hours."""
    return county_table.strongest_correlates(county_correlations_all(spark, data_dir))


def outage_facility_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight outage and facility measures for every county with outages."""
    return county_table.outage_facility_measures(county_outage_rollup(spark, data_dir),
                                                 county_facility_lists(spark, data_dir), how="left")


def matched_county_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight measures for counties with both outages and data centers."""
    return county_table.outage_facility_measures(county_outage_rollup(spark, data_dir),
                                                 county_facility_lists(spark, data_dir), how="inner")


def outage_facility_correlations_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of the eight measures over counties with outages and data centers."""
    rows = materialize(matched_county_measures(spark, data_dir))
    return correlation_matrix(rows, county_table.EIGHT_MEASURES)


def outage_facility_correlations_outage_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of the eight measures over every county with outages."""
    rows = materialize(outage_facility_measures(spark, data_dir))
    return correlation_matrix(rows, county_table.EIGHT_MEASURES)


def correlation_matrix_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-county correlation matrix as a square grid with row labels (``position``
    gives the row order), as ``export_correlation_matrix`` writes it."""
    return county_table.correlation_grid(materialize(_modelling_table(spark, data_dir)))


def export_correlation_matrix(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the all-county correlation matrix to ``path`` as a delimited-text grid."""
    write_matrix_csv(correlation_matrix_text_export(spark, data_dir), path)


# ---- list cells stored as text -------------------------------------------------------------

def _number_list_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_cells.number_list_cells(county_outage_rollup(spark, data_dir), county_facility_lists(spark, data_dir))


def list_cells_lenient_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number lists restored leniently from the roll-ups' text cells."""
    return text_cells.parse_cells_lenient(_number_list_cells(spark, data_dir))


def list_cells_strict_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number lists restored strictly from the roll-ups' text cells."""
    return text_cells.parse_cells_strict(_number_list_cells(spark, data_dir))


def facility_count_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility counts read back from the facility-name list cells as text."""
    return text_cells.facility_name_cells(county_facility_lists(spark, data_dir))


# ---- model ---------------------------------------------------------------------------------

def _model(spark: SparkSession, data_dir: str) -> modelling.FittedModel:
    return modelling.fit_model(materialize(_modelling_table(spark, data_dir)))


def cleaned_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete county rows, features scaled to [0, 1], outage hours as the label."""
    cleaned, _ = modelling.cleaned_inputs(materialize(_modelling_table(spark, data_dir)))
    return cleaned


def standardized_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of every model feature, in long form."""
    rows, features = modelling.complete_feature_rows(materialize(_modelling_table(spark, data_dir)))
    return modelling.standardized_long(rows, features)


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible split of the model rows, one fifth for testing."""
    cleaned, _ = modelling.cleaned_inputs(materialize(_modelling_table(spark, data_dir)))
    return modelling.split_inputs(cleaned).select("fips_code", "is_test")


def lasso_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAE and RMSE of the Lasso model of outage hours."""
    return modelling.test_metrics(_model(spark, data_dir))


def lasso_coefficient_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by absolute Lasso coefficient."""
    return modelling.coefficient_ranking(_model(spark, data_dir))


def lasso_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso predictions for the held-out counties."""
    return _model(spark, data_dir).scored_test()


def shap_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per held-out row and feature, the linear model's attribution."""
    return modelling.shap_values(_model(spark, data_dir))


def shap_feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by mean absolute attribution."""
    return modelling.shap_summary(_model(spark, data_dir))


def permutation_importance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by the fall in held-out R squared when permuted."""
    return modelling.permutation_ranking(_model(spark, data_dir))


def partial_dependence_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average prediction over a grid of the first two features."""
    return modelling.dependence_curves(_model(spark, data_dir))


def recursive_feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five features kept by repeated Lasso refits."""
    return modelling.elimination(_model(spark, data_dir))


def forest_impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest impurity importances of the model features."""
    return modelling.forest_ranking(_model(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated errors of the Lasso, a random forest and the plain mean."""
    return modelling.model_comparison(materialize(_modelling_table(spark, data_dir)))


def model_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the Lasso and a random forest each rely on: importance and effect per feature."""
    model = _model(spark, data_dir)
    return modelling.model_explanations(model, modelling.both_models(model))[0]


def store_model_explanations(spark: SparkSession, data_dir: str, folder: str) -> None:
    """Store the explanations of both models with their average-prediction curves and the local
    explanations of their held-out predictions, as three tables under ``folder``."""
    model = _model(spark, data_dir)
    models = modelling.both_models(model)
    features, curves = modelling.model_explanations(model, models)
    for name, table in (("features", features), ("curves", curves), ("local", modelling.both_local_explanations(model, models))):
        write_table(table, os.path.join(folder, name))


def matched_county_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outage hours of each county with data centers and of the most similar one without."""
    return modelling.matched_comparison(materialize(_modelling_table(spark, data_dir)))


def lime_local_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Local surrogate explanations of the held-out predictions."""
    return modelling.local_explanations(_model(spark, data_dir))


# ---- streaming -----------------------------------------------------------------------------

def outage_events_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events built by the streaming job over the sample table, once it has drained.

    The stream gets a fresh output and checkpoint folder in the shared work folder,
    reads every sample file that has arrived, and stops; the result is read back from
    the event tables it wrote.
    """
    root = os.path.join(shared_work_dir(spark), f"outage-events-{uuid.uuid4().hex}")
    query = start_event_stream(spark, table_path(data_dir, "outage_samples"), os.path.join(root, "out"),
                               os.path.join(root, "checkpoint"))
    query.awaitTermination()
    return current_events(spark, os.path.join(root, "out")).drop("sample_count")


def ongoing_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outages still going on when the sample stream has drained. A stream that keeps running
    stores this list after each micro-batch."""
    root = os.path.join(shared_work_dir(spark), f"ongoing-outages-{uuid.uuid4().hex}")
    out = os.path.join(root, "out")
    start_event_stream(spark, table_path(data_dir, "outage_samples"), out, os.path.join(root, "checkpoint"),
                       report_ongoing=True).awaitTermination()
    return read_stored_table(spark, os.path.join(out, "ongoing"))


def model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row on a new model run: errors, chosen features and split sizes."""
    return modelling.run_report(_model(spark, data_dir))


def record_model_run(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the model and add its report to the history at ``path``."""
    append_rows(model_report(spark, data_dir), path)

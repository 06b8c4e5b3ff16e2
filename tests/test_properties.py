"""Properties that hold whatever the input: events conserve the kept total and are
separated by more than the gap, results ignore partitioning and row order, matrices
are symmetric, and attributions add up to predictions. Random sample tables are
checked against the reference SQL as well."""

import datetime as dt

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countyscope import jobs
from countyscope.plans import modelling, outage_sql, outages
from support import assert_same_rows, duckdb_result

SCHEMA = T.StructType([
    T.StructField("fips_code", T.LongType()), T.StructField("county", T.StringType()),
    T.StructField("state", T.StringType()), T.StructField("sum", T.LongType()),
    T.StructField("run_start_time", T.TimestampNTZType()),
])


def test_events_conserve_the_kept_total_and_keep_their_distance(spark, odd):
    samples = spark.read.parquet(f"{odd}/outage_samples.parquet")
    kept_total = outages.kept_samples(samples).agg(F.sum("sum")).first()[0]
    events = outages.outage_events(samples)
    assert events.agg(F.sum("magnitude")).first()[0] == kept_total
    pdf = events.toPandas().sort_values(["fips_code", "county", "state", "start_time"])
    for _, g in pdf.groupby(["fips_code", "county", "state"]):
        last = g["end_time"] - pd.Timedelta(minutes=15)
        gaps = g["start_time"].iloc[1:].to_numpy() - last.iloc[:-1].to_numpy()
        assert (gaps > pd.Timedelta(minutes=135).to_timedelta64()).all()


def test_rollup_ignores_partitioning_and_order(spark, odd):
    samples = spark.read.parquet(f"{odd}/outage_samples.parquet")
    shuffled = samples.repartition(7, F.rand(11)).orderBy(F.rand(5))
    assert_same_rows(outages.county_rollup(shuffled), outages.county_rollup(samples).toPandas())


def test_correlation_matrix_is_symmetric(spark, small_tables):
    m = {(r["col_a"], r["col_b"]): (r["n"], r["r"]) for r in jobs.county_correlations_all(spark, small_tables).collect()}
    for (a, b), v in m.items():
        assert m[(b, a)] == v


def test_attributions_add_up_to_predictions(spark, small_tables):
    model = modelling.fit_model(jobs.county_modelling_table(spark, small_tables))
    shap = modelling.shap_values(model).groupBy("fips_code").agg(
        (F.sum("shap_value") + F.first("base_value")).alias("total"))
    scored = model.scored_test().join(shap, "fips_code")
    assert scored.count() == model.test.count()
    worst = scored.agg(F.max(F.abs(F.col("total") - F.col("prediction")))).first()[0]
    assert worst < 1e-9 * max(1.0, abs(model.fit.intercept))


START = dt.datetime(2023, 3, 1)
samples_strategy = st.lists(
    st.tuples(st.sampled_from([(1001, "A", "S"), (1001, "A ", "S"), (1003, "B", "S")]),
              st.integers(min_value=0, max_value=200),   # 15-minute steps from START
              st.one_of(st.none(), st.integers(min_value=0, max_value=40))),
    min_size=1, max_size=40)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=samples_strategy)
def test_random_samples_match_reference_sql(spark, tmp_path_factory, rows):
    # Made-up samples: two groups that differ only by a trailing space, gaps around the limit.
    data = [(k[0], k[1], k[2], v, START + dt.timedelta(minutes=15 * s)) for k, s, v in rows]
    folder = tmp_path_factory.mktemp("samples")
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        str(folder / "outage_samples.parquet"))
    got = jobs.outage_event_list(spark, str(folder))
    assert_same_rows(got, duckdb_result(str(folder), outage_sql.OUTAGE_EVENT_LIST_SQL))

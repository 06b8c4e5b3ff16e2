"""From the county table to model-ready rows, a Lasso model of outage hours and its
explanations.

Cleaning drops outage measures that restate the label and poverty columns that
restate each other, keeps complete rows (a missing facility count means none),
and scales every feature to [0, 1] over the kept rows. The split, fit and all
explanations run on Spark; only per-feature statistics and model parameters
reach the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from multiprocessing.pool import ThreadPool

import numpy as np
import pandas as pd
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countyscope.operators.explain import (attribution_summary, fit_forest, forest_importance, lime_explanations,
                                           linear_attributions, partial_dependence, permutation_importance,
                                           recursive_elimination)
from countyscope.operators.linear import LinearFit, fit_lasso
from countyscope.operators.ranking import rank_all
from countyscope.operators.split import assign_folds, assign_split
from countyscope.session import materialize
from countyscope.sources.tables import require_columns

# Columns removed before modelling: outage measures derived from the same events as the
# label, the energy means, and poverty counts and bounds that duplicate the rates kept.
DROPPED_COLUMNS = [
    "average_sums", "sums_sum", "avg_durations_hrs", "counts_of_outage", "avg_carbon_emission", "avg_power_usage",
    "CI90LB04_2023", "CI90LB04P_2023", "CI90UB04P_2023", "CI90UB04_2023", "PCTPOV04_2023", "POV04_2023",
]
TARGET = "sum_duration_hrs"
ID = "fips_code"
FILLED = "number_of_data_centers"
ALPHA = 0.1
TEST_FRACTION = 0.2
SEED = 1
ROWS_AT_ONCE = 32  # rows of a block compared at once with another block, so that their distances stay in the cache


def complete_feature_rows(table: DataFrame):
    """Rows before scaling: columns dropped, complete cases kept, missing facility count 0.
    Returns (rows with fips_code, label and features as double, feature names)."""
    require_columns(table, DROPPED_COLUMNS, "county modelling table")
    kept = table.drop(*DROPPED_COLUMNS)
    require_columns(kept, [ID, TARGET, FILLED], "county modelling table")
    must_have = [c for c in kept.columns if c != FILLED]
    rows = kept.dropna(subset=must_have).withColumn(FILLED, F.coalesce(F.col(FILLED), F.lit(0)))
    features = [c for c in kept.columns if c not in (ID, TARGET)]
    out = rows.select(F.col(ID).cast("bigint").alias(ID), F.col(TARGET).cast("double").alias("label"),
                      *[F.col(f"`{c}`").cast("double").alias(c) for c in features])
    return out, features


def minmax_scaled(rows: DataFrame, features, unscaled=()) -> DataFrame:
    """Each feature to (x − min) / (max − min) over all rows; 0 where max = min. ``unscaled``
    names columns to keep as they are."""
    stats = rows.agg(*[F.min(F.col(f"`{f}`")).alias(f"lo{i}") for i, f in enumerate(features)],
                     *[F.max(F.col(f"`{f}`")).alias(f"hi{i}") for i, f in enumerate(features)]).first()
    cols = []
    for i, f in enumerate(features):
        lo, hi = stats[f"lo{i}"], stats[f"hi{i}"]
        if lo is None or hi is None or hi == lo:
            cols.append(F.lit(0.0).alias(f))
        else:
            cols.append(((F.col(f"`{f}`") - F.lit(lo)) / F.lit(hi - lo)).alias(f))
    return rows.select(ID, "label", *unscaled, *cols)


def standardized_long(rows: DataFrame, features) -> DataFrame:
    """Long z-scores: (fips_code, feature, z) with the population deviation; 0 where it is 0."""
    stats = rows.agg(*[F.avg(F.col(f"`{f}`")).alias(f"m{i}") for i, f in enumerate(features)],
                     *[F.stddev_pop(F.col(f"`{f}`")).alias(f"s{i}") for i, f in enumerate(features)]).first()
    items = []
    for i, f in enumerate(features):
        m, s = stats[f"m{i}"], stats[f"s{i}"]
        z = F.lit(0.0) if (s is None or s == 0) else (F.col(f"`{f}`") - F.lit(m)) / F.lit(s)
        items.append(F.struct(F.lit(f).alias("feature"), z.alias("z")))
    return rows.select(ID, F.explode(F.array(*items)).alias("_z")).select(ID, "_z.feature", "_z.z")


def cleaned_inputs(table: DataFrame):
    """(scaled model rows, feature names)."""
    rows, features = complete_feature_rows(table)
    return minmax_scaled(rows, features), features


@dataclass
class FittedModel:
    train: DataFrame
    test: DataFrame
    features: list
    fit: LinearFit

    def scored_test(self) -> DataFrame:
        return self.test.select(ID, "label", self.fit.prediction().alias("prediction"))


def split_inputs(cleaned: DataFrame) -> DataFrame:
    return assign_split(cleaned, TEST_FRACTION, SEED)


def fit_model(table: DataFrame) -> FittedModel:
    """Clean, split and fit. The split stores its rows, which feed the fit, the scoring and
    every explainer."""
    cleaned, features = cleaned_inputs(table)
    split = split_inputs(cleaned)
    train = split.filter(~F.col("is_test")).drop("is_test")
    test = split.filter(F.col("is_test")).drop("is_test")
    fit = fit_lasso(train, features, "label", ALPHA)
    return FittedModel(train, test, features, fit)


def test_metrics(model: FittedModel) -> DataFrame:
    """Train and test sizes with the held-out MAE and RMSE; the test size and the errors
    come from one aggregate over the scored test rows."""
    n_train = model.train.agg(F.count(F.lit(1)).alias("n_train")).first()["n_train"]
    err = F.col("label") - F.col("prediction")
    return model.scored_test().agg(
        F.lit(n_train).cast("bigint").alias("n_train"),
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def run_report(model: FittedModel) -> DataFrame:
    """One row on this run: when it ran, split sizes, held-out errors and the features that
    elimination leaves, in table order. ``sources.sinks.append_rows`` keeps a history."""
    chosen = [r["feature"] for r in elimination(model).where("kept").collect()]
    in_order = [f for f in model.features if f in chosen]
    return test_metrics(model).select(
        F.current_timestamp().alias("run_time"), (F.col("n_train") + F.col("n_test")).alias("n_rows"),
        "n_train", "n_test", "mae", "rmse", F.array(*[F.lit(f) for f in in_order]).cast("array<string>").alias("chosen_features"))


def coefficient_ranking(model: FittedModel) -> DataFrame:
    rows = [(f, float(w), abs(float(w))) for f, w in zip(model.fit.features, model.fit.weights)]
    df = model.train.sparkSession.createDataFrame(rows, "feature string, coefficient double, abs_coef double")
    return rank_all(df, [F.col("abs_coef").desc(), F.col("feature").asc()])


def shap_values(model: FittedModel) -> DataFrame:
    return linear_attributions(model.fit, model.train, model.test, ID)


def shap_summary(model: FittedModel) -> DataFrame:
    return attribution_summary(shap_values(model))


def permutation_ranking(model: FittedModel) -> DataFrame:
    return permutation_importance(model.fit, model.test, "label", repeats=10, seed=SEED)


def dependence_curves(model: FittedModel, count: int = 2) -> DataFrame:
    return partial_dependence(model.fit, model.train, model.features[:count])


def elimination(model: FittedModel, keep: int = 5) -> DataFrame:
    return recursive_elimination(model.train, model.features, "label", keep, ALPHA)


def forest_ranking(model: FittedModel) -> DataFrame:
    return forest_importance(model.train, model.features, "label", trees=100, seed=SEED)


def local_explanations(model: FittedModel) -> DataFrame:
    return lime_explanations(model.fit, model.train, model.test, ID, samples=5000, num_features=10, seed=SEED)


def both_models(model: FittedModel) -> dict:
    """The Lasso and the random forest of ``forest_ranking``, fitted on the same train rows."""
    return {"lasso": model.fit, "forest": fit_forest(model.train, model.features, "label", trees=100, seed=SEED)}


def model_explanations(model: FittedModel, models: dict) -> tuple[DataFrame, DataFrame]:
    """What each model relies on: per feature its permutation importance and its effect, the range
    of the model's average prediction as the feature is swept. Also gives the swept curves."""
    curves = materialize(partial_dependence(models, model.train, model.features))
    effects = curves.groupBy("model", "feature").agg(
        (F.max("average_prediction") - F.min("average_prediction")).alias("effect"))
    scores = permutation_importance(models, model.test, "label", repeats=10, seed=SEED)
    return scores.join(effects, ["model", "feature"]).select(
        "model", "feature", "importance_mean", "importance_std", "rank", "effect"), curves


def both_local_explanations(model: FittedModel, models: dict) -> DataFrame:
    """Local explanations of the held-out predictions of each model, ten features each."""
    return lime_explanations(models, model.train, model.test, ID, samples=5000, num_features=10, seed=SEED)


def model_comparison(table: DataFrame, folds: int = 5) -> DataFrame:
    """Cross-validated errors of the plain mean, the Lasso and a random forest, best first.

    Every row is predicted once, by models fitted on the other folds. Needs two rows or more.
    """
    cleaned, features = cleaned_inputs(table)
    rows = materialize(assign_folds(cleaned, folds, SEED))

    def scored(fold: int) -> DataFrame:
        train, test = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
        mean = train.agg(F.avg("label")).first()[0]
        if mean is None:
            raise ValueError("a comparison needs at least two complete rows")
        guesses = {"mean": F.lit(mean), "lasso": fit_lasso(train, features, "label", ALPHA).prediction(),
                   "forest": F.col("prediction")}
        return fit_forest(train, features, trees=100, seed=SEED).transform(test).select("label", F.explode(
            F.array(*[F.struct(F.lit(name).alias("model"), guess.alias("guess")) for name, guess in guesses.items()])).alias("_m"))

    present = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    if not present:
        raise ValueError("a comparison needs at least two complete rows")
    # Each fit is a row of short jobs, so those of all folds run side by side.
    with ThreadPool(len(present)) as pool:
        predicted = reduce(DataFrame.unionByName, pool.map(inheritable_thread_target(rows.sparkSession)(scored), present))
    error = F.col("label") - F.col("_m.guess")
    squared = F.avg(error * error)
    scores = predicted.groupBy("_m.model").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(error)).alias("mae"), F.sqrt(squared).alias("rmse"),
        F.when(F.min("label") < F.max("label"), 1 - squared / F.var_pop("label")).alias("r2"))
    return rank_all(scores, [F.col("rmse").asc(), F.col("model").asc()])


def _nearest_rows(having: pd.DataFrame, lacking: pd.DataFrame) -> pd.DataFrame:
    """For each row of one block its nearest row in a block of others, ties to the smallest code and label."""
    lacking = lacking.sort_values([ID, "label"])
    found = []
    if len(having) and len(lacking):
        x, y = np.stack(having["_x"]), np.stack(lacking["_x"]).T.copy()
        for start in range(0, len(x), ROWS_AT_ONCE):
            squares = np.zeros((len(x[start:start + ROWS_AT_ONCE]), y.shape[1]))
            for own, other in zip(x[start:start + ROWS_AT_ONCE].T, y):
                squares += (own[:, None] - other) ** 2
            distance = np.sqrt(squares)
            nearest = np.where(np.isnan(distance), np.inf, distance).argmin(axis=1)
            found.append((nearest, distance[np.arange(len(nearest)), nearest]))
    nearest, distance = (np.concatenate(c) for c in zip(*found)) if found else (np.empty(0, int), np.empty(0))
    match = lacking.iloc[nearest]
    return pd.DataFrame({"_row": having["_row"].to_numpy()[:len(nearest)], "distance": distance,
                         "match_fips_code": match[ID].to_numpy(), "match_outage_hours": match["label"].to_numpy()})


def matched_comparison(table: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Each row with data centers beside the most similar row without any.

    Both kinds of rows are dealt into blocks of about ``block_rows``, and every two blocks meet in
    a task. Pairs are compared there and never become rows: only the nearest one leaves the task.
    """
    rows, features = complete_feature_rows(table)
    compared = [f for f in features if f != FILLED]
    scaled = minmax_scaled(rows, compared, unscaled=[FILLED]).select(
        ID, "label", (F.col(FILLED) > 0).alias("_has"), F.array(*[F.col(f"`{f}`") for f in compared]).alias("_x"))
    # Row numbers tell repeated rows apart. They are stored, so every later read sees the same ones.
    scaled = materialize(scaled.withColumn("_row", F.monotonically_increasing_id()))
    sizes = dict(scaled.groupBy("_has").count().collect())
    blocks = {has: max(1, math.ceil(sizes.get(has, 0) / block_rows)) for has in (True, False)}

    def dealt(has: bool) -> DataFrame:
        own = F.pmod(F.xxhash64("_row"), F.lit(blocks[has])).cast("int")
        met = F.explode(F.sequence(F.lit(0), F.lit(blocks[not has] - 1)))
        placed = scaled.where(F.col("_has") == has).withColumn("_own", own).withColumn("_met", met)
        return placed.withColumnsRenamed({"_own": "_a", "_met": "_b"} if has else {"_own": "_b", "_met": "_a"}).groupBy("_a", "_b")

    nearest = dealt(True).cogroup(dealt(False)).applyInPandas(
        _nearest_rows, "_row long, distance double, match_fips_code long, match_outage_hours double")
    best = nearest.groupBy("_row").agg(F.min(F.struct("distance", "match_fips_code", "match_outage_hours")).alias("_m"))
    return scaled.where("_has").join(best, "_row", "left").select(
        ID, F.col("label").alias("outage_hours"), "_m.match_fips_code", "_m.match_outage_hours", "_m.distance",
        (F.col("label") - F.col("_m.match_outage_hours")).alias("difference"))

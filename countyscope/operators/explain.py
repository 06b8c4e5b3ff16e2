"""Model explanations as distributed jobs: attributions, permutation importance,
partial dependence, recursive elimination, forest importance and local surrogates.

Only model parameters and per-feature statistics (a few numbers per feature)
reach the driver; every per-row computation stays in Spark.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countyscope.operators.forest import ForestModel, fit_trees
from countyscope.operators.linear import LinearFit, assembled, fit_assembled
from countyscope.operators.percentiles import exact_percentiles
from countyscope.operators.ranking import rank_all
from countyscope.operators.split import overall_rank
from countyscope.session import materialize


def feature_means(df: DataFrame, features) -> list:
    row = df.agg(*[F.avg(F.col(f"`{f}`")).alias(f"m{i}") for i, f in enumerate(features)]).first()
    return [float(row[i]) if row[i] is not None else 0.0 for i in range(len(features))]


def linear_attributions(model: LinearFit, background: DataFrame, rows: DataFrame, id_col: str) -> DataFrame:
    """Per row and feature: shap_value = w_j (x_j − background mean of x_j), and
    base_value = b + w·(background means), so base plus the row's values is its prediction."""
    means = feature_means(background, model.features)
    base = model.intercept + sum(w * m for w, m in zip(model.weights, means))
    items = [F.struct(F.lit(f).alias("feature"),
                      (F.lit(w) * (F.col(f"`{f}`") - F.lit(m))).alias("shap_value"))
             for f, w, m in zip(model.features, model.weights, means)]
    return rows.select(id_col, F.explode(F.array(*items)).alias("_a")).select(
        id_col, "_a.feature", "_a.shap_value", F.lit(float(base)).alias("base_value"))


def attribution_summary(attributions: DataFrame) -> DataFrame:
    """Per feature: mean |shap_value|, ranked descending, ties by name."""
    summary = attributions.groupBy("feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    return rank_all(summary, [F.col("mean_abs_shap").desc(), F.col("feature").asc()])


def features_of(model) -> list:
    """The columns that a model reads: those of a ``LinearFit``, or of a pipeline's vector assembler."""
    if isinstance(model, LinearFit):
        return list(model.features)
    return list(next(s for s in model.stages if isinstance(s, VectorAssembler)).getInputCols())


def with_prediction(model, rows: DataFrame, name: str = "prediction") -> DataFrame:
    """``rows`` with the prediction of a ``LinearFit`` or of any fitted MLlib pipeline that ends in a regressor."""
    if isinstance(model, LinearFit):
        return rows.withColumn(name, model.prediction())
    made = model.stages[-1].getPredictionCol()
    return model.transform(rows).select(*[F.col(f"`{c}`") for c in rows.columns], F.col(made).alias(name))


def _by_name(models) -> dict:
    return models if isinstance(models, dict) else {"model": models}


def _feature_array(features) -> F.Column:
    return F.array(*[F.col(f"`{f}`").cast("double") for f in features])


def _rescored(rows: DataFrame, models: dict, features, name: str) -> DataFrame:
    """``rows`` with ``name``: each model's prediction for the values ``_x``, of which number ``_j`` is replaced by ``_v``.

    Feature values stay in one array until here. As separate columns next to a prediction made
    from them they would make the optimizer weigh every mix of old and new names.
    """
    values = [F.when(F.col("_j") == i, F.col("_v")).otherwise(F.col("_x")[i]).alias(f) for i, f in enumerate(features)]
    scored = rows.select(F.struct(*rows.columns).alias("_row"), *values)
    for number, model in enumerate(models.values()):
        scored = with_prediction(model, scored, f"_p{number}")
    return scored.select("_row.*", F.array(*[f"_p{number}" for number in range(len(models))]).alias(name))


def _scored_base(rows: DataFrame, models: dict, features, *others) -> DataFrame:
    """``_x`` and the predictions ``_p`` for the rows as they are, stored for the passes that follow."""
    plain = rows.select(*others, _feature_array(features).alias("_x"), F.lit(-1).alias("_j"), F.lit(0.0).alias("_v"))
    return materialize(_rescored(plain, models, features, "_p").drop("_j", "_v"))


def _spread(rows: DataFrame) -> DataFrame:
    """Deal small rows out before each of them is expanded many times."""
    return rows.repartition(max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                                rows.sparkSession.sparkContext.defaultParallelism))


def _per_model(models: dict, column: F.Column) -> F.Column:
    """Rows of (model, value) from an array with one value per model."""
    return F.explode(F.arrays_zip(F.array(*[F.lit(m) for m in models]).alias("model"), column.alias("value"))).alias("_m")


def permutation_importance(models, test: DataFrame, label: str = "label", repeats: int = 10, seed: int = 1,
                           features=None) -> DataFrame:
    """Mean and population std over repeats of the fall in test R² when one feature's
    values are permuted among the test rows, ranked.

    ``models`` is one model or a dict of them by name; several are scored on the same
    permutations, and the result then says which ``model`` a row is about. Each repeat draws
    one permutation of all test rows: every row is ranked by its identity and by a seeded
    hash, and the row at identity rank k receives the values of the row at hash rank k. The
    features are permuted one at a time with it, and every changed row is scored again. A
    feature that a model does not use has an importance of exactly zero. All are NULL if the
    test labels are constant.
    """
    named = _by_name(models)
    features = list(features or features_of(next(iter(named.values()))))
    base = _scored_base(test, named, features, F.col(label).cast("double").alias("_y"))
    base = base.withColumn("_id", F.xxhash64(F.lit(seed), "_y", "_x"))
    mean = base.agg(F.avg("_y")).first()[0] or 0.0
    total = base.agg(F.sum((F.col("_y") - F.lit(mean)) ** 2)).first()[0] or None
    drawn = base.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1)))) \
        .withColumn("_draw", F.xxhash64(F.lit(seed + 1), "repeat", "_id"))
    donors = overall_rank(drawn, "_draw", "_rank").select("repeat", "_rank", F.col("_x").alias("_d"))
    pairs = overall_rank(drawn, "_id", "_rank").join(donors, ["repeat", "_rank"])
    moved = _spread(pairs).select("repeat", "_y", "_p", "_x", F.posexplode("_d").alias("_j", "_v"))
    squares = F.zip_with("_q", "_p", lambda q, p: (F.col("_y") - q) ** 2 - (F.col("_y") - p) ** 2)
    falls = _rescored(moved, named, features, "_q").select("repeat", "_j", _per_model(named, squares)) \
        .groupBy("_m.model", "_j", "repeat").agg((F.sum("_m.value") / F.lit(total)).alias("fall"))
    scores = falls.groupBy("model", "_j").agg(F.avg("fall").alias("importance_mean"), F.stddev_pop("fall").alias("importance_std"))
    scores = scores.select("model", F.element_at(F.array(*[F.lit(f) for f in features]), F.col("_j") + 1).alias("feature"),
                           "importance_mean", "importance_std")
    order = Window.partitionBy("model").orderBy(F.col("importance_mean").desc(), "feature")
    ranked = scores.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked if models is named else ranked.drop("model")


def dependence_grid(train: DataFrame, features, grid_size: int, low: float, high: float) -> DataFrame:
    """``_j, _v``: the values to try for each feature, ``grid_size`` at most."""
    values = train.select(F.posexplode(_feature_array(features)).alias("_j", "_v")).where(F.col("_v").isNotNull()).distinct()
    found = dict(values.groupBy("_j").count().collect())
    many = [j for j in sorted(found) if found[j] >= grid_size]
    bounds = exact_percentiles(train, [features[j] for j in many], [low, high]) if many else []
    even = [(j, float(lo + i * (hi - lo) / (grid_size - 1))) for j, (lo, hi) in zip(many, bounds) for i in range(grid_size)]
    return values.where(~F.col("_j").isin(many)).unionByName(train.sparkSession.createDataFrame(even, "_j int, _v double"))


def _sweeper(model, features, spark):
    """Function of rows, features and values: how much the rows' predictions change in total if that feature of each
    has that value. None for a model that can only score every changed row."""
    if features_of(model) != features:
        return None
    if isinstance(model, LinearFit):
        weights = np.array(model.weights)
        return lambda x, j, v: np.where(weights[j] == 0, 0.0, weights[j] * (len(x) * v - x.sum(axis=0)[j]))
    return model.stages[-1].sweeper(spark) if isinstance(model.stages[-1], ForestModel) else None


def _swept(base: DataFrame, models: dict, sweepers: dict, grid: DataFrame) -> DataFrame:
    """``model, _j, _v, _change``: the mean change of each model's predictions for each grid value. Tasks add up
    the changes of their rows, so changed rows are never made."""
    places, values = (np.array(c, kind) for c, kind in zip(zip(*grid.collect()), (np.int64, float)))
    numbers = {name: list(models).index(name) for name in sweepers}

    def run(batches):
        for batch in batches:
            if not len(batch):
                continue
            x, p = (batch.column(c).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1) for c in ("_x", "_p"))
            for name, sweep in sweepers.items():
                scored = ~np.isnan(p[:, numbers[name]])
                yield pa.RecordBatch.from_pydict({
                    "model": [name] * len(places), "_j": pa.array(places, pa.int32()), "_v": values,
                    "change": sweep(x[scored], places, values), "rows": np.full(len(places), scored.sum())})

    sums = _spread(base).select("_x", "_p").mapInArrow(run, "model string, _j int, _v double, change double, rows long")
    return sums.groupBy("model", "_j", "_v").agg((F.sum("change") / F.nullif(F.sum("rows"), F.lit(0))).alias("_change"))


def partial_dependence(models, train: DataFrame, features, grid_size: int = 100,
                       low: float = 0.05, high: float = 0.95) -> DataFrame:
    """Average prediction over the training rows as each feature is set to each grid value.

    The grid is the feature's distinct training values when fewer than ``grid_size``,
    else ``grid_size`` evenly spaced values from its ``low`` to ``high`` percentile.
    ``models`` is one model or a dict of them by name. For a ``LinearFit`` or a forest of ``fit_forest``
    the changes of all grid values are added up row by row. For other models every row is scored again for
    each grid value. The grid, a bounded table, is known to every task.
    """
    named, features = _by_name(models), list(features)
    read = features_of(next(iter(named.values())))
    grid = dependence_grid(train, features, grid_size, low, high)
    place = F.element_at(F.array(*[F.lit(read.index(f)) for f in features]), F.col("_j") + 1)
    grid = materialize(grid.select(place.alias("_j"), "_v"))
    base = _scored_base(train, named, read)
    sweepers = {name: sweep for name, model in named.items() if (sweep := _sweeper(model, read, train.sparkSession))}
    curves = _swept(base, named, sweepers, grid) if sweepers else None
    if others := {name: model for name, model in named.items() if name not in sweepers}:
        before = F.array(*[F.col("_p")[number] for number, name in enumerate(named) if name in others])
        moved = _spread(base).select("_x", before.alias("_p"), F.explode(F.array(*[F.lit(read.index(f)) for f in features])).alias("_j")) \
            .join(F.broadcast(grid), "_j")
        changes = F.zip_with("_q", "_p", lambda q, p: q - p)
        rescored = _rescored(moved, others, read, "_q").select("_j", "_v", _per_model(others, changes)).groupBy("_m.model", "_j", "_v").agg(
            F.avg("_m.value").alias("_change"))
        curves = rescored if curves is None else curves.unionByName(rescored)
    means = base.select(_per_model(named, F.col("_p"))).groupBy("_m.model").agg(F.avg("_m.value").alias("_mean"))
    # One mean per model for all its grid values: where a feature changes nothing, the curve is exactly flat.
    level = F.element_at(F.create_map(*[F.lit(v) for row in means.collect() for v in row] or [F.lit(""), F.lit(0.0)]), F.col("model"))
    out = curves.select("model", F.element_at(F.array(*[F.lit(f) for f in read]), F.col("_j") + 1).alias("feature"),
                        F.col("_v").alias("grid_value"), (level + F.col("_change")).alias("average_prediction"))
    return out if models is named else out.drop("model")


def recursive_elimination(train: DataFrame, features, label: str = "label", keep: int = 5,
                          alpha: float = 0.1) -> DataFrame:
    """Refit the Lasso and drop the feature with the smallest |w| (ties: earliest in
    column order) until ``keep`` remain. The feature vectors are built and stored once; each
    fit reads the places that remain."""
    remaining = list(features)
    rows = materialize(assembled(train, features, label))
    dropped = {}
    round_no = 0
    while len(remaining) > keep:
        fit = fit_assembled(rows, features, remaining, label, alpha)
        magnitudes = [abs(w) for w in fit.weights]
        weakest = remaining[magnitudes.index(min(magnitudes))]
        round_no += 1
        dropped[weakest] = round_no
        remaining.remove(weakest)
    outcome = [(f, f not in dropped, dropped.get(f)) for f in features]
    return train.sparkSession.createDataFrame(outcome, "feature string, kept boolean, dropped_round int")


def fit_forest(train: DataFrame, features, label: str = "label", trees: int = 100, seed: int = 1,
               max_depth: int = 30, max_bins: int = 64) -> PipelineModel:
    """A random forest regressor: every feature considered at each split, trees grown until leaves are pure or ``max_depth`` deep."""
    assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
    return PipelineModel([assembler, fit_trees(assembler.transform(train), "_features", label, trees, seed, max_depth, max_bins)])


def forest_importance(train: DataFrame, features, label: str = "label", trees: int = 100, seed: int = 1,
                      max_depth: int = 30, max_bins: int = 64) -> DataFrame:
    """Impurity importances of a random forest regressor, normalised to sum to 1."""
    features = list(features)
    forest = fit_forest(train, features, label, trees, seed, max_depth, max_bins).stages[-1]
    importances = forest.featureImportances.toArray().tolist()
    rows = [(f, float(v)) for f, v in zip(features, importances)]
    scores = train.sparkSession.createDataFrame(rows, "feature string, importance double")
    return rank_all(scores, [F.col("importance").desc(), F.col("feature").asc()])


# ---- local surrogate explanations ------------------------------------------------------------

def _neighbour_maker(features, quartiles, bin_stats, samples, seed):
    """Function that draws the neighbours of each row: their values, and their bins as one byte per feature."""
    width = len(features)

    def make(batches):
        for key, own in (row for b in batches for row in zip(b.column("_key").to_pylist(), np.stack(
                [b.column(f).cast(pa.float64()).to_numpy(zero_copy_only=False) for f in features], axis=1))):
            rng = np.random.default_rng([seed, key & 0x7FFFFFFF])
            bins, values = np.empty((samples, len(features)), np.uint8), np.empty((samples, len(features)))
            for j, (freq, means, stds, lows, highs) in enumerate(bin_stats):
                b = rng.choice(len(freq), size=samples, p=freq)
                lo, hi, sd = lows[b], highs[b], stds[b]
                mu = np.clip(means[b], lo, hi)
                v = rng.normal(mu, sd)
                # A bin holds its mean and spans two deviations at least, so a draw lies inside
                # about every second time and redrawing ends soon.
                bad = (sd > 0) & ((v < lo) | (v > hi))
                while bad.any():
                    v[bad] = rng.normal(mu[bad], sd[bad])
                    bad &= (v < lo) | (v > hi)
                bins[:, j], values[:, j] = b, v
                bins[0, j] = np.searchsorted(quartiles[j], own[j], side="left")
            values[0] = own
            packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), samples, [None, pa.py_buffer(bins)]).cast(pa.binary())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(samples + 1) * width, pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(np.full(samples, key)), packed, lists], names=["_key", "_bins", "_x"])

    return make


def _surrogate_fitter(features, names, samples, num_features, width):
    """Function that fits the local surrogate of each model to every row's scored neighbours, which follow each other."""
    def fit(key, table):
        bins = np.frombuffer(b"".join(table.column("_bins").to_pylist()), np.uint8).reshape(len(table), -1)
        same = (bins == bins[0]).astype(float)
        kern = np.sqrt(np.exp(-((same - 1.0) ** 2).sum(axis=1) / width ** 2))
        found = []
        for name, preds in zip(names, table.column("_p").combine_chunks().flatten().to_numpy().reshape(len(table), -1).T):
            chosen = _select_by_weights(same, preds, kern, num_features)
            coef, b0, score = _weighted_ridge(same[:, chosen], preds, kern, 1.0)
            found.append(pd.DataFrame({
                "_key": key, "model": name, "feature": [features[j] for j in chosen], "bin": bins[0, chosen].astype(np.int32),
                "weight": coef, "intercept": b0, "local_prediction": b0 + same[0, chosen] @ coef,
                "model_prediction": preds[0], "score": score}))
        return pa.RecordBatch.from_pandas(pd.concat(found), preserve_index=False)

    def run(batches):
        held, count = [], 0
        for batch in batches:
            while len(batch):
                part = batch.slice(0, samples - count)
                held.append(part)
                count, batch = count + len(part), batch.slice(len(part))
                if count == samples:
                    yield fit(held[0].column("_key")[0].as_py(), pa.Table.from_batches(held))
                    held, count = [], 0

    return run


def _weighted_ridge(x, y, sw, alpha):
    """Coefficients, intercept and R² for the least sum of sw·residual² + alpha·|coef|²."""
    total = sw.sum()
    sw = sw / total
    xm, ym = sw @ x, sw @ y
    xc, yc = x - xm, y - ym
    a = (xc * sw[:, None]).T @ xc + alpha * np.eye(x.shape[1]) / total
    coef = np.linalg.solve(a, (xc * sw[:, None]).T @ yc) if x.shape[1] else np.zeros(0)
    b0 = ym - xm @ coef
    resid = y - (b0 + x @ coef)
    tot = sw @ (y - ym) ** 2
    score = 1.0 - (sw @ resid ** 2) / tot if tot > 0 else 0.0
    return coef, float(b0), float(score)


def _select_by_weights(x, y, sw, num_features):
    coef, _, _ = _weighted_ridge(x, y, sw, 0.01)
    order = np.argsort(-np.abs(coef), kind="stable")
    return sorted(order[:num_features].tolist())


def _bin_statistics(train: DataFrame, features, quartiles) -> list[tuple]:
    """Per feature: share, mean, deviation, least and greatest value of each bin, from one aggregate."""
    items = []
    for i, (f, edges) in enumerate(zip(features, quartiles)):
        x = F.col(f"`{f}`").cast("double")
        above = sum((F.when(x > F.lit(float(e)), 1).otherwise(0) for e in edges), F.lit(0))
        items.append(F.struct(F.lit(i).alias("i"), above.alias("b"), x.alias("x")))
    found = train.select(F.explode(F.array(*items)).alias("_v")).groupBy("_v.i", "_v.b").agg(
        F.count(F.lit(1)), F.avg("_v.x"), F.stddev_pop("_v.x"), F.min("_v.x"), F.max("_v.x")).collect()
    stats = [np.zeros((5, len(edges) + 1)) for edges in quartiles]
    for i, b, *values in found:
        stats[i][:, b] = values
    for s in stats:
        s[0] /= s[0].sum()
    return [tuple(s) for s in stats]


def lime_explanations(models, train: DataFrame, rows: DataFrame, id_col: str,
                      samples: int = 5000, num_features: int = 10, seed: int = 1) -> DataFrame:
    """Local weighted linear surrogates around each row of ``rows``.

    Features are binned at their training quartiles. For each explained row,
    ``samples`` neighbours are drawn (the first is the row itself): per feature a bin
    by its training frequency and a value from a normal truncated to the bin, with
    the bin's training mean and deviation. Each neighbour is encoded as "same bin as
    the row" per feature, weighted by sqrt(exp(−d²/w²)) with w = 0.75·sqrt(features),
    and scored by the model. The strongest ``num_features`` features by a weighted
    ridge fit are kept and refitted with ridge alpha 1.

    ``models`` is one model or a dict of them by name, which share the neighbours. Spark
    scores the neighbours of all rows. A row's own ones, a fixed number, stay together in the task that
    drew them, so they are never shuffled.
    """
    named = _by_name(models)
    features = features_of(next(iter(named.values())))
    quartiles = [np.unique(q or []) for q in exact_percentiles(train, features, [0.25, 0.5, 0.75])]
    make = _neighbour_maker(features, quartiles, _bin_statistics(train, features, quartiles), samples, seed)
    fit = _surrogate_fitter(features, list(named), samples, num_features, 0.75 * math.sqrt(len(features)))
    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns]))
    asked = keyed.select("_key", *[F.col(f"`{f}`") for f in features]).dropDuplicates(["_key"])
    drawn = _spread(asked).mapInArrow(make, "_key long, _bins binary, _x array<double>")
    scored = _rescored(drawn.withColumns({"_j": F.lit(-1), "_v": F.lit(0.0)}), named, features, "_p")
    schema = ("_key long, model string, feature string, bin int, weight double, intercept double, local_prediction double, "
              "model_prediction double, score double")
    explained = scored.select("_key", "_bins", "_p").mapInArrow(fit, schema)
    # Equal rows have equal explanations: each is computed once and given to every one of them.
    ids = keyed.select("_key", id_col)
    ranked = explained.withColumn("rank", F.row_number().over(
        Window.partitionBy("_key", "model").orderBy(F.abs("weight").desc(), F.col("feature"))).cast("int"))
    out = ranked.join(ids, on="_key").select("model", id_col, "rank", "feature", "bin", "weight", "intercept",
                                             "local_prediction", "model_prediction", "score")
    return out if models is named else out.drop("model")

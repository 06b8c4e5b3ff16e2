"""Random forest regression whose deep trees are grown where their rows are.

Features are cut into bins of about equal frequency. Every tree draws its own weights of the rows.
While a node holds more rows than one task should, tasks add up histograms of it and the best cut is
taken from their sum. The rows of every other node meet in one task, which grows all that is below.
So the work grows with the rows and the depth, not with the number of nodes times their histograms.

Draws depend on the seed and the values of a row only; equal rows are drawn together.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countyscope.operators.percentiles import ranked_values
from countyscope.session import materialize

TASK_ROWS = 1 << 18
BLOCK_VALUES = 1 << 16  # values of several features that are sorted at once
_MIX = 0x9E3779B97F4A7C15
# A draw with replacement takes a row as often as a Poisson variable of mean 1 says.
_DRAWN = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))
_ROUNDING = 1e-24  # squares this small beside those of the labels themselves come from rounding
_TIE = 1 - 1e-9  # gains this close are equal but for rounding: the first feature and the lowest cut win


class Tree:
    """Nodes in arrays. A row goes to ``left``, or to the node after it if its bin exceeds ``cut``; a leaf is its own ``left``."""

    def __init__(self, left, feature, cut, value):
        self.left, self.feature, self.cut, self.value = left, feature, cut, value

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf of each row of ``bins``."""
        packed = (self.left.astype(np.int64) << 24) | (self.feature.astype(np.int64) << 8) | self.cut
        flat, found = bins.ravel(), np.zeros(len(bins), np.int64)
        rows, at = np.arange(len(bins)), np.zeros(len(bins), np.int64)
        while len(rows):
            for _ in range(4):
                step = packed[at]
                at = (step >> 24) + (flat[rows * bins.shape[1] + ((step >> 8) & 0xFFFF)] > (step & 0xFF))
            found[rows] = at
            on = self.left[at] != at
            rows, at = rows[on], at[on]
        return found

    def add_changes(self, bins: np.ndarray, changes: np.ndarray) -> None:
        """Add to ``changes[j, b]`` how much the values of all rows of ``bins`` change if feature j of each lies in bin b.

        ``changes`` holds differences between neighbouring bins. Only the bins that lead a row off its own path
        are followed, all those that lead the same way at once.
        """
        rows, at = np.arange(len(bins)), np.zeros(len(bins), np.int64)
        low, high = np.zeros(bins.shape, np.int64), np.full(bins.shape, 255)  # bins of a feature that keep a row on its path
        own, off = np.zeros(len(bins)), []
        while len(rows):
            feature, cut = self.feature[at], self.cut[at].astype(np.int64)
            ended = self.left[at] == at
            own[rows[ended]] = self.value[at[ended]]
            rows, at, feature, cut = (c[~ended] for c in (rows, at, feature, cut))
            right = bins[rows, feature] > cut
            least, most = low[rows, feature], high[rows, feature]
            off.append((rows, feature, np.where(right, least, np.maximum(least, cut + 1)), np.where(right, np.minimum(most, cut), most),
                        self.left[at] + ~right))
            low[rows, feature] = np.where(right, np.maximum(least, cut + 1), least)
            high[rows, feature] = np.where(right, most, np.minimum(most, cut))
            at = self.left[at] + right
        rows, moved, least, most, at = (np.concatenate(c) for c in zip(*off)) if off else [np.empty(0, np.int64)] * 5
        while len(rows):
            ended = self.left[at] == at
            change = self.value[at[ended]] - own[rows[ended]]
            for end, sign in ((least[ended], 1), (most[ended] + 1, -1)):
                changes += sign * np.bincount(moved[ended] * 257 + end, change, changes.size).reshape(changes.shape)
            rows, moved, least, most, at = (c[~ended] for c in (rows, moved, least, most, at))
            feature, cut = self.feature[at], self.cut[at].astype(np.int64)
            free, bin_ = feature == moved, bins[rows, feature]
            lefts, rights = np.where(free, least, bin_) <= cut, np.where(free, most, bin_) > cut
            upto, since = np.where(free, np.minimum(most, cut), most), np.where(free, np.maximum(least, cut + 1), least)
            left, right = self.left[at], self.left[at] + 1
            rows, moved, least, most, at = (np.concatenate([a[lefts], b[rights]]) for a, b in (
                (rows, rows), (moved, moved), (least, since), (upto, most), (left, right)))

    def grafted(self, node: int, below: Tree) -> Tree:
        """This tree with ``below`` in place of a leaf."""
        moved = len(self.left) - 1
        left = below.left + moved
        joined = Tree(*[np.concatenate([a, b[1:]]) for a, b in ((self.left, left), (self.feature, below.feature), (self.cut, below.cut),
                                                               (self.value, below.value))])
        for own, other in ((joined.feature, below.feature), (joined.cut, below.cut), (joined.value, below.value)):
            own[node] = other[0]
        joined.left[node] = left[0] if below.left[0] else node
        return joined


def leaf(value: float) -> Tree:
    return Tree(np.zeros(1, np.int32), np.zeros(1, np.int16), np.full(1, 255, np.uint8), np.array([value]))


def binned(x: np.ndarray, cuts: list[np.ndarray]) -> np.ndarray:
    """For each value the number of its feature's cuts below it."""
    return np.stack([np.searchsorted(c, v, side="left") for c, v in zip(cuts, x.T)], axis=1).astype(np.uint8)


def grown(bins: np.ndarray, y: np.ndarray, weight: np.ndarray, max_depth: int) -> tuple[Tree, np.ndarray]:
    """A regression tree over all rows given, and how much each feature lowers its squared error.

    All nodes of a level are cut together: rows are sorted by node and bin, for several features at once if they are few.
    """
    columns, gains = np.ascontiguousarray(bins.T), np.zeros(bins.shape[1])
    lefts, features, cuts, values, size = [], [], [], [], 1
    node = np.zeros(len(y), np.int64)
    for depth in range(max_depth + 1):
        count = int(node.max()) + 1 if len(node) else 0
        if not count:
            break
        total = np.bincount(node, weight, count)
        mean = np.bincount(node, weight * y, count) / total
        centred = weight * (y - mean[node])
        squares = np.bincount(node, centred * (y - mean[node]), count)
        best = np.where(squares > _ROUNDING * mean ** 2 * total, 1e-12 * squares, np.inf)
        feature, cut = np.full(count, -1), np.full(count, 255)
        # Short numbers are sorted digit by digit, several times as fast as whole keys.
        digits = [(node >> shift).astype(np.uint16) for shift in range(0, count.bit_length(), 16)]
        before = np.cumsum(total) - total
        for start in range(0, len(columns) if depth < max_depth else 0, step := max(1, BLOCK_VALUES // len(node))):
            part = columns[start:start + step]
            order = np.argsort(part, axis=1, kind="stable")
            for digit in digits:
                order = np.take_along_axis(order, np.argsort(digit[order], axis=1, kind="stable"), axis=1)
            key = (node[order] << 8) | np.take_along_axis(part, order, axis=1)
            # The last row of each bin but a node's last one, by feature.
            j, ends = np.nonzero((key[:, 1:] != key[:, :-1]) & (key[:, 1:] >> 8 == key[:, :-1] >> 8))
            if not len(ends):
                continue
            owner, upto = key[j, ends] >> 8, key[j, ends] & 255
            lower = np.cumsum(weight[order], axis=1)[j, ends] - before[owner]
            # Sums around a node's mean are zero over the node, so those of earlier nodes cancel out.
            gain = np.cumsum(centred[order], axis=1)[j, ends] ** 2 * (1 / lower + 1 / (total[owner] - lower))
            place = j * count + owner
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
            most = np.maximum.reduceat(gain, first)
            at = np.flatnonzero(gain >= _TIE * np.repeat(most, np.diff(np.append(first, len(place)))))
            at = at[np.append(True, place[at][1:] != place[at][:-1])]
            for k, own in enumerate(np.split(at, np.searchsorted(j[at], np.arange(1, len(part)))), start):
                own = own[_TIE * gain[own] > best[owner[own]]]
                best[owner[own]], feature[owner[own]], cut[owner[own]] = gain[own], k, upto[own]
        split = feature >= 0
        np.add.at(gains, feature[split], best[split])
        own = size - count + np.arange(count)
        children = size + 2 * (np.cumsum(split) - 1)
        lefts.append(np.where(split, children, own))
        features.append(np.where(split, feature, 0))
        cuts.append(cut)
        values.append(mean)
        on = split[node]
        right = columns[feature[node[on]], np.flatnonzero(on)] > cut[node[on]]
        node = children[node[on]] - size + right
        size += 2 * int(split.sum())
        columns, y, weight = columns[:, on], y[on], weight[on]
    return Tree(np.concatenate(lefts).astype(np.int32), np.concatenate(features).astype(np.int16), np.concatenate(cuts).astype(np.uint8),
                np.concatenate(values)), gains


class ForestModel(Model):
    """The mean of many trees, as the last stage of a pipeline."""

    def __init__(self, trees: list[Tree], cuts: list[np.ndarray], importances: np.ndarray, features_col: str):
        super().__init__()
        self.trees, self.cuts, self.features_col = trees, cuts, features_col
        self.featureImportances = DenseVector(importances)
        self._shared = None

    def getPredictionCol(self) -> str:
        return "prediction"

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        if self._shared is None:
            self._shared = spark.sparkContext.broadcast((self.trees, self.cuts))
        return self._shared

    def sweeper(self, spark: SparkSession) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        """Function of rows, features and values: how much the rows' predictions change in total if that feature of each has that value."""
        shared = self._broadcast(spark)

        def swept(x: np.ndarray, features: np.ndarray, values: np.ndarray) -> np.ndarray:
            trees, cuts = shared.value
            bins, changes = binned(x, cuts), np.zeros((len(cuts), 257))
            for tree in trees:
                tree.add_changes(bins, changes)
            bin_ = np.array([np.searchsorted(cuts[j], v, side="left") for j, v in zip(features, values)], np.int64)
            return np.cumsum(changes, axis=1)[features, bin_] / len(trees)

        return swept

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = self._broadcast(dataset.sparkSession)

        @F.arrow_udf("double")
        def predicted(x: pa.Array) -> pa.Array:
            trees, cuts = shared.value
            bins = binned(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(cuts)), cuts)
            total = np.zeros(len(bins))
            for tree in trees:
                total += tree.value[tree.leaves(bins)]
            return pa.array(total / len(trees))

        return dataset.withColumn("prediction", predicted(vector_to_array(self.features_col)))


def feature_cuts(rows: DataFrame, features: int, max_bins: int) -> list[np.ndarray]:
    """Per feature the values that part its bins: all, midway, if it has few; else those at equal steps of its ranks."""
    ranked, totals = ranked_values(rows.select(*[F.col("_x")[j].alias(f"x{j}") for j in range(features)]), [f"x{j}" for j in range(features)])
    few = ranked.groupBy("column").agg(F.count(F.lit(1)).alias("values"))
    share = lambda upto: F.floor(upto * max_bins / F.element_at(F.create_map(*[F.lit(v) for item in totals.items() for v in item]), F.col("column")))
    wanted = (F.col("values") <= max_bins) | (share(F.col("upto")) > share(F.col("upto") - F.col("n")))
    found: list[list] = [[] for _ in range(features)]
    small = set()
    for column, value, values in ranked.join(F.broadcast(few), "column").where(wanted).select("column", "value", "values").collect():
        found[column].append(value)
        if values <= max_bins:
            small.add(column)
    ordered = [np.sort(np.array(v, float)) for v in found]
    return [v[:-1] + (v[1:] - v[:-1]) / 2 if j in small else v[:-1] for j, v in enumerate(ordered)]


def _draws(key: np.ndarray, tree: int) -> np.ndarray:
    """How often a tree takes each row."""
    mixed = (key ^ (key >> np.uint64(31))) + np.uint64((tree + 1) * _MIX % 2 ** 64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWN, (mixed ^ (mixed >> np.uint64(31))) / 2.0 ** 64, side="right")


def _drawn(batch: pa.RecordBatch, cuts: list[np.ndarray], trees: dict[int, Tree]) -> Iterator[tuple]:
    """For each tree its rows of a batch: their leaves so far, keys, weights, labels and bins."""
    x, y, key = (batch.column(c) for c in ("_x", "_y", "_key"))
    bins = binned(x.flatten().to_numpy(zero_copy_only=False).reshape(len(x), len(cuts)), cuts)
    y, key = y.to_numpy(), key.to_numpy()
    for number, tree in trees.items():
        weight = _draws(key.view(np.uint64), number)
        on = weight > 0
        yield number, tree.leaves(bins[on]), key[on], weight[on], y[on], bins[on]


def _wide_cuts(rows: DataFrame, cuts: list[np.ndarray], trees: dict[int, Tree], wide: set) -> list:
    """The best cut of each wide node ``(tree, node)``, with its gain (0: none helps), and the weights and means of all its rows and of both sides."""
    width = len(cuts) * 256

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}
        for batch in batches:
            for number, at, _, weight, y, bins in _drawn(batch, cuts, trees):
                for node in (n for t, n in wide if t == number):
                    on = at == node
                    places = (bins[on] + 256 * np.arange(len(cuts))).ravel()
                    w, v = (np.repeat(c[on], len(cuts)) for c in (weight, y))
                    found = np.stack([np.bincount(places, c, width) for c in (w, w * v)])
                    sums[number, node] = sums.get((number, node), 0) + found
        yield pa.RecordBatch.from_pydict({"tree": pa.array([t for t, _ in sums], pa.int32()), "node": pa.array([n for _, n in sums], pa.int32()),
                                          "sums": pa.array([s.tobytes() for s in sums.values()], pa.binary())})

    def choose(table: pa.Table) -> pa.Table:
        weight, total = sum(np.frombuffer(s, float).reshape(2, len(cuts), 256) for s in sorted(table.column("sums").to_pylist()))
        all_weight, mean = weight[0].sum(), total[0].sum() / weight[0].sum()
        lower, off = np.cumsum(weight, axis=1), np.cumsum(total - mean * weight, axis=1)
        valid = (lower > 0) & (lower < all_weight)
        gain = np.where(valid, off ** 2 * (1 / np.where(valid, lower, 1) + 1 / np.where(valid, all_weight - lower, 1)), 0)
        j, cut = np.unravel_index((gain >= _TIE * gain.max()).argmax(), gain.shape)
        best = float(gain[j, cut]) if gain[j, cut] > _ROUNDING * mean ** 2 * all_weight else 0.0
        sizes = [float(all_weight), float(lower[j, cut]), float(all_weight - lower[j, cut])]
        shift = float(off[j, cut])
        means = [float(mean), *[float(mean + d / n) if n else float(mean) for d, n in zip((shift, -shift), sizes[1:])]]
        return pa.table({"tree": table.column("tree")[:1], "node": table.column("node")[:1], "feature": pa.array([j], pa.int32()),
                         "cut": pa.array([cut], pa.int32()), "gain": [best], "sizes": [sizes], "means": [means]})

    return rows.mapInArrow(add_up, "tree int, node int, sums binary").groupBy("tree", "node").applyInArrow(
        choose, "tree int, node int, feature int, cut int, gain double, sizes array<double>, means array<double>").collect()


def fit_trees(assembled: DataFrame, features_col: str, label: str, trees: int, seed: int, max_depth: int, max_bins: int,
              task_rows: int = TASK_ROWS) -> ForestModel:
    """Fit on rows with a vector of features. Every feature is considered at each cut; a leaf may hold a single row."""
    rows = assembled.select(vector_to_array(features_col).alias("_x"), F.col(label).cast("double").alias("_y"))
    rows = materialize(rows.withColumn("_key", F.xxhash64(F.lit(seed), "_y", "_x")))
    count, mean, width = rows.agg(F.count("_y"), F.avg("_y"), F.max(F.size("_x"))).first()
    if not count:
        raise ValueError("a forest needs at least one row")
    cuts = feature_cuts(rows, width, max_bins)
    tops, gains, depth = {t: leaf(mean) for t in range(trees)}, np.zeros((trees, width)), {(t, 0): 0 for t in range(trees)}
    wide, done = set(depth) if count > task_rows else set(), set()
    while wide:
        found, wide = _wide_cuts(rows, cuts, tops, wide), set()
        for t, node, feature, cut, gain, sizes, means in sorted(found):
            tops[t].value[node] = means[0]
            if not gain:
                done.add((t, node))
                continue
            gains[t, feature] += gain
            child = len(tops[t].left)
            tops[t] = tops[t].grafted(node, Tree(np.array([1, 1, 2], np.int32), np.array([feature, 0, 0], np.int16),
                                                 np.array([cut, 255, 255], np.uint8), np.array(means)))
            for at, size in ((child, sizes[1]), (child + 1, sizes[2])):
                depth[t, at] = depth[t, node] + 1
                if size > task_rows:
                    (wide if depth[t, at] < max_depth else done).add((t, at))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, at, key, weight, y, bins in _drawn(batch, cuts, tops) if len(batch) else ():
                if done:
                    on = ~np.isin(at, [n for t, n in done if t == number])
                    at, key, weight, y, bins = (c[on] for c in (at, key, weight, y, bins))
                packed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(at), [None, pa.py_buffer(np.ascontiguousarray(bins))])
                yield pa.RecordBatch.from_pydict({"tree": pa.array(np.full(len(at), number), pa.int32()), "node": pa.array(at, pa.int32()),
                                                  "key": key, "weight": pa.array(weight, pa.int32()), "y": y, "bins": packed.cast(pa.binary())})

    def grow(table: pa.Table) -> pa.Table:
        table = table.sort_by("key").combine_chunks()
        number, node = table.column("tree")[0].as_py(), table.column("node")[0].as_py()
        bins = np.frombuffer(b"".join(table.column("bins").to_pylist()), np.uint8).reshape(len(table), width)
        tree, gain = grown(bins, table.column("y").to_numpy(), table.column("weight").to_numpy().astype(float), max_depth - depth[number, node])
        parts = {n: [getattr(tree, n).tobytes()] for n in ("left", "feature", "cut", "value")}
        return pa.table({"tree": table.column("tree")[:1], "node": table.column("node")[:1], **parts, "gains": [gain.tobytes()]})

    dealt = rows.mapInArrow(deal, "tree int, node int, key long, weight int, y double, bins binary")
    # A number of its own keeps small tables from being grown in one task.
    grown_trees = dealt.repartition(max(trees, len(depth) // 2), "tree", "node").groupBy("tree", "node").applyInArrow(
        grow, "tree int, node int, left binary, feature binary, cut binary, value binary, gains binary")
    for t, node, left, feature, cut, value, gain in sorted(grown_trees.collect()):
        below = Tree(*[np.frombuffer(b, kind) for b, kind in ((left, np.int32), (feature, np.int16), (cut, np.uint8), (value, float))])
        tops[t] = tops[t].grafted(node, below)
        gains[t] += np.frombuffer(gain)
    share = gains / np.where(gains.sum(axis=1) > 0, gains.sum(axis=1), 1)[:, None]
    return ForestModel(list(tops.values()), cuts, share.sum(axis=0) / (share.sum() or 1), features_col)

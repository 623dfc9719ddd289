"""Gradient-boosted regression trees with penalised splits, patience and three ways to grow.

MLlib's boosting gives its first tree full weight, can't follow a validation error with
patience and grows trees level by level only, so trees are grown here from histograms. Each
feature is cut into at most ``BINS`` bins. The rows are kept in blocks of bin numbers with
their current residuals. A step of a tree's growth is one pass over the blocks: tasks sum
residuals per node, feature and bin, and the driver, which gets one histogram whatever the
number of rows or tasks, picks the splits. Of two siblings only the smaller is summed; the other is
what its parent has more. The validation error after each round comes with the next tree's
first pass.

A value at or below a threshold goes left. Each split stores the side on which missing values
(null or NaN) explained more; without any in the node, they go right.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.operators.sizing import materialize

BINS = 64
#: Rows summed up at once when quantiles are sought, and the values of a feature that stand for theirs.
SUMMARY_ROWS = 50_000
POINTS = 2000
#: A pass starts a task for each partition of blocks, which takes longer than summing some 100,000 rows.
#: So there are at most this many partitions, or as many as hold ``PARTITION_ROWS`` each.
FEW_PARTITIONS = 12
PARTITION_ROWS = 1_000_000
#: Tasks that add up the histograms of all partitions, each for a share of the features.
SHARES = 4
#: Rounds after which the lineage of the residuals is cut.
CHECKPOINT_ROUNDS = 25
NODES = ("tree int, node int, left int, feature string, threshold double, missing_left boolean, value double, "
         "gain double, rows double, levels int")
#: How trees grow unless a preset says otherwise. ``growth`` is ``level`` (every node down to
#: ``max_depth``), ``leaf`` (the leaf that gains most, up to ``max_leaves``) or ``symmetric`` (one split
#: for a whole level). ``l1`` and ``l2`` draw leaves towards 0; splits gaining under ``min_gain`` are left out.
DEFAULTS = dict(growth="level", l1=0.0, l2=0.0, min_gain=0.0)


@dataclass
class Tree:
    """Nodes in the order of their making: the right child follows the ``left`` one.

    ``feature`` is -1 at leaves; ``bin`` is the last bin that goes left; ``rows`` counts the rows
    fitted. A tree with ``levels`` is symmetric: complete, with one split for all nodes of a level."""

    left: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    threshold: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    levels: int = 0

    @classmethod
    def of_size(cls, size: int) -> Tree:
        whole, real = np.zeros(size, int), np.zeros(size)
        return cls(whole, whole - 1, whole.copy(), real, np.zeros(size, bool), real.copy(), real.copy(), real.copy())

    def columns(self) -> dict[str, np.ndarray]:
        return {name: column for name, column in vars(self).items() if name != "levels"}

    def routes(self, cuts: np.ndarray) -> tuple:
        """What ``leaves`` needs. A plain tuple, as executors may have no copy of this library."""
        return self.levels, self.left, self.feature, cuts, self.missing_left

    def split(self, node: int, feature: int, last: int, edges: np.ndarray, missing_left: bool, gain: float,
              rows: np.ndarray, values: np.ndarray) -> None:
        """Gives a leaf two children with these ``rows`` and ``values``."""
        self.left[node], self.feature[node], self.bin[node] = len(self.left), feature, last
        self.threshold[node] = edges[last] if last < len(edges) else math.inf
        self.missing_left[node], self.gain[node] = missing_left, gain
        children = Tree.of_size(2)
        children.rows, children.value = rows, values
        for name, column in children.columns().items():
            setattr(self, name, np.concatenate([getattr(self, name), column]))

    def pruned(self, kept: list[int]) -> Tree:
        """The tree in which only the ``kept`` nodes are split."""
        order, left = [0], {}
        for node in order:
            if node in kept:
                left[node] = len(order)
                order += [self.left[node], self.left[node] + 1]
        out = Tree(**{name: column[order] for name, column in self.columns().items()})
        out.left = np.array([left.get(node, 0) for node in order])
        closed = out.left == 0
        out.feature[closed], out.gain[closed] = -1, 0
        return out


def leaves(values: np.ndarray, routes: tuple) -> np.ndarray:
    """The node of a tree where each row ends, by bins or by thresholds."""
    levels, left, feature, cuts, missing_left = routes

    def right(rows, node) -> np.ndarray:
        found = values[rows, feature[node]]
        missing = np.isnan(found) if found.dtype.kind == "f" else found == BINS
        return np.where(missing, ~missing_left[node], found > cuts[node])

    at = np.zeros(len(values), dtype=np.int64)
    if levels:
        for level in range(levels):
            at = 2 * at + right(slice(None), 2 ** level - 1)
        return at + 2 ** levels - 1
    rows = np.arange(len(values))
    while len(rows):
        rows = rows[feature[at[rows]] >= 0]
        node = at[rows]
        at[rows] = left[node] + right(rows, node)
    return at


@dataclass
class BoostedTrees:
    """A fitted ensemble: the sum of its trees' values, the first of which is a constant."""

    features: list[str]
    trees: list[Tree]

    def predict(self, df: DataFrame, name: str = "Predicted") -> DataFrame:
        """Adds the prediction of each row as column ``name``."""
        shared = df.sparkSession.sparkContext.broadcast([(t.routes(t.threshold), t.value) for t in self.trees])

        @F.pandas_udf("double")
        def score(columns: pd.DataFrame) -> pd.Series:
            values = columns.to_numpy(dtype=np.float64)
            total = np.zeros(len(values))
            for routes, value in shared.value:
                total += value[leaves(values, routes)]
            return pd.Series(total)

        return df.withColumn(name, score(F.struct(*[F.col(f"`{c}`").cast("double").alias(c) for c in self.features])))

    def prediction_changes(self) -> dict[str, float]:
        """How far predictions move, squared and summed over the rows fitted, if a feature's splits are taken out.

        Without a split, the rows of both sides get their common mean. In a symmetric tree the
        sides are the pairs of leaves that differ in that split alone."""
        change = np.zeros(len(self.features))

        def apart(rows: np.ndarray, value: np.ndarray) -> np.ndarray:
            return rows[0] * rows[1] / np.maximum(rows[0] + rows[1], 1) * (value[0] - value[1]) ** 2

        for tree in self.trees:
            if tree.levels:
                ends = np.stack([tree.rows, tree.value])[:, -2 ** tree.levels:]
                for level in range(tree.levels):
                    rows, value = ends.reshape(2, 2 ** level, 2, -1).swapaxes(1, 2)
                    change[tree.feature[2 ** level - 1]] += apart(rows, value).sum()
                continue
            mean = tree.value.copy()
            for node in np.flatnonzero(tree.feature >= 0)[::-1]:
                sides = slice(tree.left[node], tree.left[node] + 2)
                change[tree.feature[node]] += apart(tree.rows[sides], mean[sides])
                mean[node] = np.average(mean[sides], weights=tree.rows[sides])
        return dict(zip(self.features, change.tolist()))

    def nodes(self, spark: SparkSession) -> DataFrame:
        """One row per node; ``feature`` is null at leaves."""
        names = np.array([*self.features, None], dtype=object)
        parts = [pd.DataFrame(tree.columns()).assign(tree=t, node=range(len(tree.left)), levels=tree.levels)
                 for t, tree in enumerate(self.trees)]
        found = pd.concat(parts).assign(feature=lambda all: names[all["feature"]])
        columns = [column.split()[0] for column in NODES.split(", ")]
        return spark.createDataFrame(pa.Table.from_pandas(found[columns], preserve_index=False), NODES)

    def save(self, spark: SparkSession, path: str) -> None:
        """Writes the nodes as a Parquet table, replacing any earlier one."""
        self.nodes(spark).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        nodes = spark.read.schema(NODES).parquet(path).toPandas().sort_values(["tree", "node"])
        features = sorted(nodes["feature"].dropna().unique())
        number = {name: i for i, name in enumerate(features)}
        nodes["feature"], nodes["bin"] = [number.get(name, -1) for name in nodes["feature"]], 0
        trees = [Tree(**{name: own[name].to_numpy() for name in Tree.of_size(0).columns()}, levels=int(own["levels"].iloc[0]))
                 for _, own in nodes.groupby("tree", sort=True)]
        return cls(features, trees)


#: Some training rows: a number, their bins, what is left to explain, and whether each row is
#: for fitting and for validation. A plain tuple, as executors may have no copy of this library.
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def bin_edges(rows: DataFrame, features: list[str]) -> list[np.ndarray]:
    """Distinct approximate quantiles of each feature: the thresholds to choose from."""
    return [np.unique(found) for found in quantiles(rows, features, np.arange(1, BINS) / BINS)]


def quantiles(rows: DataFrame, features: list[str], shares: np.ndarray) -> list[np.ndarray]:
    """For each feature, the values up to which these ``shares`` of its values lie; nothing if it has none.

    Tasks sum up their rows as a few sorted values a feature, which are merged feature by feature.
    So no task gets the summaries of all features. Ranks are at most one in ``POINTS`` off."""
    def summary(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        points, weights = [], []
        for own in zip(*parts):
            values = np.concatenate(own)
            values = np.sort(values[~np.isnan(values)])
            kept = min(len(values), POINTS)
            points.append(values[((np.arange(kept) + 0.5) * len(values) / max(kept, 1)).astype(int)])
            weights.append(len(values) / max(kept, 1))
        return pa.RecordBatch.from_arrays([pa.array(range(len(points)), pa.int32()), pa.array(weights, pa.float64()),
                                           pa.array(points, pa.list_(pa.float64()))], ["feature", "weight", "points"])

    def summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            parts.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if sum(len(p[0]) for p in parts) >= SUMMARY_ROWS:
                yield summary(parts)
                parts = []
        if parts:
            yield summary(parts)

    def merged(found: pd.DataFrame) -> pd.DataFrame:
        points = np.concatenate(found["points"].to_list())
        order = np.argsort(points, kind="stable")
        upto = np.repeat(found["weight"].to_numpy(), found["points"].map(len))[order].cumsum()
        # A hair less, as sums of weights are rounded.
        edges = points[order][np.searchsorted(upto, shares * upto[-1] * (1 - 1e-12))] if len(points) else points
        return pd.DataFrame({"feature": found["feature"].iloc[:1], "edges": [edges]})

    numbers = rows.select(*[F.col(f"`{c}`").cast("double").alias(f"c{i}") for i, c in enumerate(features)])
    found = numbers.mapInArrow(summaries, "feature int, weight double, points array<double>").groupBy("feature").applyInPandas(
        merged, "feature int, edges array<double>").collect()
    edges = {r["feature"]: r["edges"] for r in found}
    return [np.array(edges.get(i, []), dtype=np.float64) for i in range(len(features))]


def binned(rows: DataFrame, features: list[str], edges: list[np.ndarray], label: str, fit: str, valid: str,
           start: float, partitions: int) -> RDD:
    """The rows as blocks, read from a stored table into at most so many partitions."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(batches):
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            bins = np.stack([np.where(np.isnan(x), BINS, np.searchsorted(e, x)).astype(np.uint8) for e, x in zip(edges, columns)])
            parts = [bins, columns[-3] - start, columns[-2].astype(bool), columns[-1].astype(bool)]
            # Rows are sampled by this number, so it must not depend on how blocks are put together later.
            number = pa.array([TaskContext.get().partitionId() << 20 | i], pa.int64())
            yield pa.RecordBatch.from_arrays([number, *[pa.array([p.tobytes()], pa.binary()) for p in parts]],
                                             ["number", "bins", "residual", "fit", "valid"])

    def unpack(stored) -> Iterator[Block]:
        for row in stored:
            residual = np.frombuffer(row["residual"])
            # Each feature's bins lie together, as they are summed feature by feature.
            yield (row["number"], np.frombuffer(row["bins"], np.uint8).reshape(-1, len(residual)).T, residual,
                   np.frombuffer(row["fit"], bool), np.frombuffer(row["valid"], bool))

    picked = rows.select(*[F.col(f"`{c}`").cast("double") for c in features], F.col(label).cast("double"), fit, valid)
    stored = materialize(picked.mapInArrow(pack, "number long, bins binary, residual binary, fit binary, valid binary"))
    return stored.coalesce(partitions).rdd.mapPartitions(unpack)


def without(tree: Tree):
    """Takes a tree's values off the residuals."""
    routes, value = tree.routes(tree.bin), tree.value

    def step(block: Block) -> Block:
        number, bins, residual, fit, valid = block
        return number, bins, residual - value[leaves(bins, routes)], fit, valid

    return step


def histogram(tree: Tree, nodes: list[int], used: np.ndarray, row_sample: float, seed: list[int]):
    """Row counts and residual sums by leaf of ``nodes``, used feature and bin (missing values
    last), and the squared error of the validation rows."""
    routes, place = tree.routes(tree.bin), np.full(len(tree.left), -1)
    place[nodes] = range(len(nodes))

    def measure(block: Block) -> tuple[np.ndarray, float]:
        number, bins, residual, fit, valid = block
        node = place[leaves(bins, routes)]
        open_rows = fit & (node >= 0)
        if row_sample < 1:
            open_rows &= np.random.default_rng([*seed, number]).random(len(node)) < row_sample
        rows = np.flatnonzero(open_rows)
        first, left_over = node[rows] * (BINS + 1), residual[rows]
        found = np.empty((2, len(used), len(nodes) * (BINS + 1)))
        for i, feature in enumerate(used):
            cell = first + bins[:, feature][rows]
            found[0, i] = np.bincount(cell, minlength=found.shape[2])
            found[1, i] = np.bincount(cell, left_over, found.shape[2])
        return found.reshape(2, len(used), len(nodes), BINS + 1).swapaxes(1, 2), float((residual[valid] ** 2).sum())

    return measure


def summed(blocks: RDD, measure) -> tuple[np.ndarray, float]:
    """The total over all blocks. It reaches the driver once, not once for each task."""
    def add(a, b):
        return a[0] + b[0], a[1] + b[1]

    if blocks.getNumPartitions() == 1:
        return blocks.map(measure).reduce(add)

    def shares(own: Iterator[Block]) -> Iterator[tuple[int, tuple[np.ndarray, float]]]:
        total = None
        for block in own:
            total = add(total, measure(block)) if total else measure(block)
        if total:
            yield from enumerate((part, total[1]) for part in np.array_split(total[0], SHARES, axis=2))

    parts = dict(blocks.mapPartitions(shares).reduceByKey(add, SHARES).collect())
    return np.concatenate([parts[i][0] for i in range(SHARES)], axis=2), parts[0][1]


@dataclass
class Splits:
    """What every split of some leaves would give: arrays by leaf, side of the missing values
    (right, then left if there are any), feature and last bin that goes left.

    ``rows`` and ``values`` are those of the left and the right child."""

    gain: np.ndarray
    rows: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, found: np.ndarray, preset: dict) -> Splits:
        """From histograms. A leaf's value is its residual sum, drawn to 0 by ``l1``, over its rows and ``l2``."""
        present, missing = found[..., :BINS].cumsum(axis=-1), found[..., BINS:]
        sides = [present, present + missing] if missing.any() else [present]
        left = np.stack(sides, axis=2)
        whole = (present[..., -1:] + missing)[:, :, None]

        def fitted(rows: np.ndarray, total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            drawn = np.sign(total) * np.maximum(np.abs(total) - preset["l1"], 0) if preset["l1"] else total
            value = drawn / np.maximum(rows + preset["l2"], 1)
            return value, value * drawn

        rows, totals = np.stack([left, whole - left], axis=1)
        values, explained = fitted(rows, totals)
        before = fitted(*whole)[1]
        # Differences this small are rounding.
        gain = explained.sum(axis=0) - before
        return cls(np.where(gain > 1e-10 * (before + 1e-2), gain, np.minimum(gain, 0)), rows, values)

    def allowed(self, min_rows: int, min_gain: float) -> np.ndarray:
        """Gains, and 0 for splits that leave too few rows on a side or gain too little."""
        return np.where((self.rows >= min_rows).all(axis=0) & (self.gain >= min_gain), self.gain, 0)


@dataclass
class Candidate:
    """The best split of a leaf."""

    gain: float
    feature: int
    last: int
    missing_left: bool
    rows: np.ndarray
    values: np.ndarray


def best_splits(found: np.ndarray, preset: dict, whole_level: bool) -> list[Candidate | None]:
    """The split of each leaf that gains most, or the one that does so for all of them together."""
    splits = Splits.of(found, preset)
    if whole_level:
        together = splits.gain.sum(axis=0, keepdims=True)
        gains = np.broadcast_to(np.where(together >= preset["min_gain"], together, 0), splits.gain.shape)
    else:
        gains = splits.allowed(preset["min_rows_per_leaf"], preset["min_gain"])
    out = []
    for leaf, own in enumerate(gains):
        side, feature, last = at = np.unravel_index(own.argmax(), own.shape)
        here = (slice(None), leaf, *at)
        out.append(Candidate(float(splits.gain[here[1:]]), int(feature), int(last), bool(side), splits.rows[here], splits.values[here])
                   if own[at] > 0 else None)
    return out


def grow(found: np.ndarray, count: Callable[[Tree, list[int]], np.ndarray], used: np.ndarray, edges: list[np.ndarray],
         preset: dict) -> Tree:
    """A tree from the histogram of all rows. ``count`` returns those of further leaves.

    Leaf by leaf, each pass also splits the leaves that are next in line if no child gains more.
    Once all leaves in line have measured children, the line is the true order, and splits
    outside it are taken back. So 63 leaves need about as many passes as the tree is deep."""
    growth, tree = preset["growth"], Tree.of_size(1)
    tree.rows[0] = found[0, 0, 0].sum() if len(used) else 0
    histograms, best, depth = {0: found}, {}, {0: 0}
    fresh = [0] if len(used) else []

    def split(node: int) -> list[int]:
        c = best[node]
        tree.split(node, int(used[c.feature]), c.last, edges[used[c.feature]], c.missing_left, c.gain, c.rows,
                   preset["learning_rate"] * c.values)
        pair = [int(tree.left[node]), int(tree.left[node]) + 1]
        depth.update(dict.fromkeys(pair, depth[node] + 1))
        return pair

    while fresh:
        picked = best_splits(np.concatenate([histograms[n] for n in fresh], axis=1), preset, growth == "symmetric")
        best.update((n, c) for n, c in zip(fresh, picked) if c)
        if growth == "leaf":
            line = in_order(tree, best, preset["max_leaves"] - 1)
            full = len(line) == preset["max_leaves"] - 1
            chosen = [n for n in (line[:-1] if full else line) if not tree.left[n]]
            if not chosen:
                if full and not tree.left[line[-1]]:
                    split(line[-1])
                return tree.pruned(line)
        else:
            chosen = [n for n in fresh if n in best]
        pairs = {node: split(node) for node in chosen}
        if growth == "symmetric" and pairs:
            tree.levels += 1
        if growth != "leaf" and (not pairs or depth[chosen[0]] + 1 == preset["max_depth"]):
            break
        smaller = [min(pair, key=lambda child: tree.rows[child]) for pair in pairs.values()]
        for (node, pair), child, own in zip(pairs.items(), smaller, np.split(count(tree, smaller), len(smaller), axis=1)):
            histograms[child] = own
            histograms[sum(pair) - child] = histograms.pop(node) - own
        fresh = [child for pair in pairs.values() for child in pair]
    return tree


def in_order(tree: Tree, best: dict[int, Candidate], room: int) -> list[int]:
    """The first ``room`` nodes to split when the leaf that gains most always comes next."""
    line, queue = [], [(-best[0].gain, 0)] if 0 in best else []
    while queue and len(line) < room:
        node = heapq.heappop(queue)[1]
        line.append(node)
        if tree.left[node]:
            for child in (int(tree.left[node]), int(tree.left[node]) + 1):
                if child in best:
                    heapq.heappush(queue, (-best[child].gain, child))
    return line


def boost(rows: DataFrame, features: list[str], label: str, fit: str, valid: str, preset: dict,
          seed: int) -> tuple[BoostedTrees, list[float]]:
    """Fits trees on the rows marked ``fit`` until the error on those marked ``valid``
    hasn't fallen for ``patience`` rounds, or the round limit is reached.

    Returns the ensemble up to its best round, and the validation RMSE after each round
    fitted. Labels must not be null, and there must be rows of both kinds."""
    preset = DEFAULTS | preset
    edges = bin_edges(rows.where(fit), features)
    sizes = rows.agg(F.avg(F.when(F.col(fit), F.col(label))).alias("mean"), F.count_if(valid).alias("valid"),
                     F.count(F.lit(1)).alias("rows")).first()
    constant = Tree.of_size(1)
    constant.value[0] = sizes["mean"]
    partitions = max(FEW_PARTITIONS, math.ceil(sizes["rows"] / PARTITION_ROWS))
    blocks = binned(rows, features, edges, label, fit, valid, sizes["mean"], partitions).persist(StorageLevel.MEMORY_AND_DISK)
    earlier, trees, rmse, best = None, [], [], 0
    usable = np.flatnonzero([len(e) > 0 for e in edges])
    while True:
        turn = [seed, len(trees)]
        share = max(1, round(preset["feature_sample"] * len(usable))) if len(usable) else 0
        used = np.sort(np.random.default_rng(turn).choice(usable, share, replace=False))

        def count(tree: Tree, nodes: list[int]) -> tuple[np.ndarray, float]:
            return summed(blocks, histogram(tree, nodes, used, preset["row_sample"], turn))

        found, error = count(Tree.of_size(1), [0])
        if earlier is not None:
            earlier.unpersist()
        if trees:
            rmse.append(math.sqrt(error / sizes["valid"]))
            best = min(range(len(rmse)), key=rmse.__getitem__) + 1
            if len(trees) >= min(best + preset["patience"], preset["max_rounds"]):
                blocks.unpersist()
                return BoostedTrees(features, [constant, *trees[:best]]), rmse
        trees.append(grow(found, lambda tree, nodes: count(tree, nodes)[0], used, edges, preset))
        earlier, blocks = blocks, blocks.map(without(trees[-1])).persist(StorageLevel.MEMORY_AND_DISK)
        if len(trees) % CHECKPOINT_ROUNDS == 0:
            blocks.checkpoint()

"""Random forests and single trees without a depth limit, for two classes, grown on DataFrames.

Feature values become codes of at most 256 bins. Nodes with more than ``cell_rows`` rows are split
level by level from histograms that every partition counts and a grouped job adds up. As soon as a
node is smaller, its rows are shuffled to one group, which finishes the whole subtree. So the number
of passes over the table follows the few large nodes instead of all nodes, and a group's size is
bounded. Finished subtrees stay in a DataFrame: their number grows with the rows.

Rows travel in blocks of bytes, one per Arrow batch or node, rather than as single records. A row's
bootstrap weight in a tree follows from the row's hash, so samples don't depend on partitions. On
large tables the bins of many-valued features may, slightly: their quantiles are approximate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.session import materialize

BINS = 256
CELL_ROWS = 30_000
# ``feature`` of a node that isn't split: a leaf, or a cell whose subtree is grown in its own group.
LEAF, CELL = -1, -2
# The right child follows the left one; ``share`` is the share of class 1 among a node's rows.
NODE = np.dtype([("feature", "i2"), ("cut", "u1"), ("left", "i4"), ("share", "f8")])
# Shares are added up as whole numbers, so that sums don't depend on their order.
UNIT = 2**40
LEAST_GAIN = 1e-14
POISSON = np.cumsum([math.exp(-1) / math.factorial(i) for i in range(16)])


def bootstrap_weights(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is drawn for a tree: Poisson with mean 1, from the row's 64-bit key."""
    h = keys.view(np.uint64) + np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return np.searchsorted(POISSON, ((h ^ (h >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53).astype(np.uint8)


def every_row_once(keys: np.ndarray, tree: int) -> np.ndarray:
    """The weights of a tree that is fitted on all rows as they are."""
    return np.ones(len(keys), np.uint8)


def features_to_try(rng: np.random.Generator, n_nodes: int, d: int, n_tried: int) -> np.ndarray:
    """Random features for each node, or all in their order: of equally good splits, the first is taken."""
    if n_tried == d:
        return np.tile(np.arange(d), (n_nodes, 1))
    return rng.random((n_nodes, d)).argsort(axis=1)[:, :n_tried]


def descend(nodes: np.ndarray, codes: np.ndarray, start: int) -> np.ndarray:
    """The unsplit node that each row reaches from the node ``start``."""
    at = np.full(len(codes), start)
    rows = np.arange(len(codes))
    while len(rows := rows[nodes["feature"][at[rows]] >= 0]):
        own = nodes[at[rows]]
        at[rows] = own["left"] + (codes[rows, own["feature"]] > own["cut"])
    return at


def gini_gain(n_left, bad_left, n, bad):
    """Fall in Gini impurity (halved) when a node of ``n`` rows, ``bad`` of class 1, is split."""
    n_right, bad_right = n - n_left, bad - bad_left
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = bad_left * (n_left - bad_left) / n_left + bad_right * (n_right - bad_right) / n_right
        return np.where((n_left > 0) & (n_right > 0), (bad * (n - bad) / n - parts) / n, 0.0)


def grow(codes: np.ndarray, label: np.ndarray, weight: np.ndarray, n_tried: int, rng: np.random.Generator) -> np.ndarray:
    """Grow a whole tree on rows with weights under 128, all nodes of a level at once. Each node tries
    ``n_tried`` features and stays a leaf when none of them lowers its impurity."""
    d = codes.shape[1]
    tail = weight.astype(np.int64) << 1 | label
    rows, at = np.arange(len(codes)), np.zeros(len(codes), np.int64)
    levels, first, n_nodes = [], 0, 1
    while n_nodes:
        n = np.bincount(at, weight[rows], n_nodes)
        bad = np.bincount(at, weight[rows] * label[rows], n_nodes)
        level = np.zeros(n_nodes, NODE)
        level["feature"], level["share"] = LEAF, bad / n
        tried = features_to_try(rng, n_nodes, d, n_tried)
        mixed = (bad > 0) & (bad < n)
        rows, at = rows[mixed[at]], at[mixed[at]]
        n_before, bad_before = np.cumsum(n * mixed) - n * mixed, np.cumsum(bad * mixed) - bad * mixed
        best = np.full(n_nodes, LEAST_GAIN)
        for j in range(n_tried):
            # One number per row, sorted by node and code, with weight and label in its last byte.
            line = np.sort(at << 16 | codes[rows, tried[at, j]].astype(np.int64) << 8 | tail[rows])
            drawn = line >> 1 & 127
            ends = np.flatnonzero((line[1:] >> 8 != line[:-1] >> 8) & (line[1:] >> 16 == line[:-1] >> 16))
            if not len(ends):
                continue
            node = line[ends] >> 16
            gain = gini_gain(
                np.cumsum(drawn)[ends] - n_before[node], np.cumsum(drawn * (line & 1))[ends] - bad_before[node], n[node], bad[node]
            )
            starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
            highest = np.repeat(np.maximum.reduceat(gain, starts), np.diff(np.r_[starts, len(node)]))
            hits = np.flatnonzero((gain == highest) & (gain > best[node]))
            own, place = np.unique(node[hits], return_index=True)
            best[own] = gain[hits[place]]
            level["feature"][own], level["cut"][own] = tried[own, j], line[ends[hits[place]]] >> 8 & 255
        split = level["feature"] >= 0
        first += n_nodes
        n_nodes = 2 * int(split.sum())
        level["left"][split] = first + np.arange(0, n_nodes, 2)
        levels.append(level)
        rows, at = rows[split[at]], at[split[at]]
        own = level[at]
        at = own["left"] + (codes[rows, own["feature"]] > own["cut"]).astype(np.int64) - first
    return np.concatenate(levels)


def cut_points(data: DataFrame, n_features: int) -> list[np.ndarray]:
    """Upper bounds of each feature's bins: midpoints between its values if these are few, else quantiles."""
    values = data.select(F.posexplode("x").alias("pos", "value")).distinct()
    few = [r["pos"] for r in values.groupBy("pos").count().where(F.col("count") <= BINS).collect()]
    cuts = [np.empty(0)] * n_features
    own: dict[int, list[float]] = {p: [] for p in few}
    for r in values.where(F.col("pos").isin(few)).collect():
        own[r["pos"]].append(r["value"])
    for p, found in own.items():
        found = np.unique(found)
        cuts[p] = (found[1:] + found[:-1]) / 2
    many = [p for p in range(n_features) if p not in own]
    if many:
        shares = [i / BINS for i in range(1, BINS)]
        found = data.agg(*[F.percentile_approx(F.col("x")[p], shares, 10_000) for p in many]).first()
        for p, bounds in zip(many, found):
            cuts[p] = np.unique(bounds)
    return cuts


def _blocks(data: DataFrame, cuts: list[np.ndarray]) -> DataFrame:
    """Codes, labels and keys of the rows of each Arrow batch, as bytes."""

    def run(batches):
        import pandas as pd

        for pdf in batches:
            if len(pdf):
                x = np.vstack(pdf["x"].to_numpy())
                codes = np.column_stack([np.searchsorted(c, x[:, j]) for j, c in enumerate(cuts)]).astype(np.uint8)
                label, key = pdf["y"].to_numpy(np.uint8), pdf["key"].to_numpy(np.int64)
                yield pd.DataFrame({"codes": [codes.tobytes()], "label": [label.tobytes()], "key": [key.tobytes()]})

    return data.mapInPandas(run, "codes binary, label binary, key binary")


def _read(batches, d: int):
    """Codes, labels and keys of all blocks of a partition."""
    parts = [(r.codes, r.label, r.key) for pdf in batches for r in pdf.itertuples()]
    codes, label, key = (b"".join(p) for p in zip(*parts)) if parts else (b"", b"", b"")
    return np.frombuffer(codes, np.uint8).reshape(-1, d), np.frombuffer(label, np.uint8), np.frombuffer(key, np.int64)


def _by_node(at: np.ndarray, rows: np.ndarray):
    """One record per node, with its rows' bytes."""
    import pandas as pd

    order = np.argsort(at, kind="stable")
    found, starts = np.unique(at[order], return_index=True)
    return pd.DataFrame({"node": found, "rows": [p.tobytes() for p in np.split(rows[order], starts[1:])] if len(found) else []})


def _split_large(blocks: DataFrame, nodes: np.ndarray, tried: dict[int, np.ndarray], n_trees: int, d: int, weights) -> list:
    """The best split of each node in ``tried`` among its features there."""
    large = np.array(sorted(tried))
    features = np.array([tried[m] for m in large])
    rank = np.full(len(nodes), -1)
    rank[large] = np.arange(len(large))
    shape = (features.shape[1], BINS, 2)

    def count(batches):
        import pandas as pd

        codes, label, key = _read(batches, d)
        for tree in range(n_trees):
            weight = weights(key, tree)
            rows = np.flatnonzero(weight)
            at = rank[descend(nodes, codes[rows], tree)]
            rows, at = rows[at >= 0], at[at >= 0]
            if len(rows):
                found, place = np.unique(at, return_inverse=True)
                cell = ((place[:, None] * shape[0] + np.arange(shape[0])) * BINS + codes[rows[:, None], features[at]]) * 2
                cell += label[rows, None]
                drawn = np.repeat(weight[rows], shape[0])
                sums = np.bincount(cell.ravel(), drawn, len(found) * math.prod(shape)).astype(np.int64)
                yield pd.DataFrame({"node": large[found], "counts": [s.tobytes() for s in sums.reshape(len(found), -1)]})

    def choose(pdf):
        import pandas as pd

        node = int(pdf["node"].iloc[0])
        left = sum(np.frombuffer(c, np.int64).reshape(shape) for c in pdf["counts"]).cumsum(axis=1)
        n_left, bad_left = left.sum(axis=2), left[:, :, 1]
        n, bad = int(n_left[0, -1]), int(bad_left[0, -1])
        gain = gini_gain(n_left, bad_left, n, bad)
        j, cut = np.unravel_index(gain.argmax(), gain.shape)
        feature = int(tried[node][j]) if gain[j, cut] > LEAST_GAIN else LEAF
        return pd.DataFrame([(node, feature, int(cut), int(n_left[j, cut]), n, bad / n)], columns=["node", "feature", "cut", "n_left", "n", "share"])

    counts = blocks.mapInPandas(count, "node int, counts binary")
    splits = counts.groupBy("node").applyInPandas(choose, "node int, feature int, cut int, n_left long, n long, share double")
    return sorted(splits.collect())


@dataclass
class Forest:
    """A fitted forest: the bins, the nodes above the cells (tree ``t`` starts at node ``t``) and a row
    (node, nodes) with the subtree of each cell."""

    cuts: list[np.ndarray]
    nodes: np.ndarray
    subtrees: DataFrame
    n_trees: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probability`` (a vector by class: the trees' mean share) and ``prediction``."""
        nodes, n_trees, d = self.nodes, self.n_trees, len(self.cuts)
        rows = materialize(df.withColumn("_row", F.monotonically_increasing_id()))
        data = rows.select(F.col("features").alias("x"), F.lit(0).alias("y"), F.col("_row").alias("key"))
        blocks = _blocks(data.repartition(_tasks(df)), self.cuts)

        def reach(batches):
            codes, _, key = _read(batches, d)
            lines = np.column_stack([codes, key.view(np.uint8).reshape(-1, 8)])
            for tree in range(n_trees):
                at = descend(nodes, codes, tree)
                open_ = nodes["feature"][at] == CELL
                yield _by_node(at[open_], lines[open_])

        def score(cells, trees):
            import pandas as pd

            if cells.empty or trees.empty:
                return pd.DataFrame({"_row": [], "votes": [], "trees": []}, dtype="int64")
            lines = np.frombuffer(b"".join(cells["rows"]), np.uint8).reshape(-1, d + 8)
            own = np.frombuffer(trees["nodes"].iloc[0], NODE)
            share = own["share"][descend(own, lines[:, :d], 0)]
            key = np.ascontiguousarray(lines[:, d:]).view(np.int64).ravel()
            return pd.DataFrame({"_row": key, "votes": np.rint(share * UNIT).astype(np.int64), "trees": 1})

        def score_leaves(batches):
            import pandas as pd

            codes, _, key = _read(batches, d)
            votes, trees = np.zeros(len(key), np.int64), np.zeros(len(key), np.int64)
            for tree in range(n_trees):
                own = nodes[descend(nodes, codes, tree)]
                votes += np.where(own["feature"] == LEAF, np.rint(own["share"] * UNIT), 0).astype(np.int64)
                trees += own["feature"] == LEAF
            yield pd.DataFrame({"_row": key, "votes": votes, "trees": trees})

        schema = "_row long, votes long, trees long"
        n = _groups(df, nodes)
        cells = blocks.mapInPandas(reach, "node int, rows binary").repartition(n, "node").groupBy("node")
        votes = cells.cogroup(self.subtrees.repartition(n, "node").groupBy("node")).applyInPandas(score, schema)
        if (nodes["feature"] == LEAF).any():
            votes = votes.unionByName(blocks.mapInPandas(score_leaves, schema))
        share = votes.groupBy("_row").agg((F.sum("votes") / F.sum("trees") / UNIT).alias("_share"))
        return rows.join(share, "_row").withColumns({
            "probability": array_to_vector(F.array(1 - F.col("_share"), F.col("_share"))),
            "prediction": (F.col("_share") > 0.5).cast("double"),
        }).drop("_row", "_share")


def _tasks(df: DataFrame) -> int:
    return 2 * df.sparkSession.sparkContext.defaultParallelism


def _groups(df: DataFrame, nodes: np.ndarray) -> int:
    """Partitions for the cells: their bytes are few for the work in them, so the number is set here."""
    return max(1, min(int((nodes["feature"] == CELL).sum()), 4 * _tasks(df)))


def fit_tree(train: DataFrame, seed: int = 5, cell_rows: int = CELL_ROWS) -> Forest:
    """Fit one tree on ``features`` and ``label`` (0 or 1): all rows as they are, and all features at every node."""
    return _fit(train, 1, seed, cell_rows, every_row_once, lambda d: d)


def fit(train: DataFrame, n_trees: int = 100, seed: int = 5, cell_rows: int = CELL_ROWS) -> Forest:
    """Fit a forest on ``features`` and ``label`` (0 or 1); every node tries the square root of the number
    of features, rounded up. ``row_id`` and the features seed a row's bootstrap weights."""
    return _fit(train, n_trees, seed, cell_rows, bootstrap_weights, lambda d: math.ceil(math.sqrt(d)))


def _fit(train: DataFrame, n_trees: int, seed: int, cell_rows: int, weights, tries) -> Forest:
    """``weights`` gives the rows' weights in a tree, ``tries`` the number of features tried out of all."""
    data = train.select(
        F.col("features").alias("x"), F.col("label").alias("y"), F.xxhash64(F.lit(seed), "row_id", "features").alias("key")
    ).repartition(_tasks(train)).persist()
    blocks = None
    try:
        n = data.count()
        if not n:
            raise ValueError("there are no rows to train on")
        d = len(data.first()["x"])
        n_tried = tries(d)
        cuts = cut_points(data, d)
        blocks = _blocks(data, cuts).persist()
        rng = np.random.default_rng(seed)
        nodes = np.zeros(n_trees, NODE)
        nodes["feature"] = CELL
        large = list(range(n_trees)) if n > cell_rows else []
        while large:
            tried = {m: np.arange(d) if n_tried == d else rng.permutation(d)[:n_tried] for m in large}
            large, children = [], []
            for r in _split_large(blocks, nodes, tried, n_trees, d, weights):
                left = len(nodes) + len(children)
                nodes[r["node"]] = r["feature"], r["cut"], left if r["feature"] >= 0 else 0, r["share"]
                if r["feature"] >= 0:
                    children += [(CELL, 0, 0, 0.0)] * 2
                    large += [left + i for i, size in enumerate((r["n_left"], r["n"] - r["n_left"])) if size > cell_rows]
            nodes = np.concatenate([nodes, np.array(children, NODE)])

        def gather(batches):
            codes, label, key = _read(batches, d)
            for tree in range(n_trees):
                weight = weights(key, tree)
                rows = np.flatnonzero(weight)
                at = descend(nodes, codes[rows], tree)
                rows, at = rows[nodes["feature"][at] == CELL], at[nodes["feature"][at] == CELL]
                yield _by_node(at, np.column_stack([codes[rows], label[rows], weight[rows]]))

        def finish(pdf):
            import pandas as pd

            node = int(pdf["node"].iloc[0])
            rows = np.frombuffer(b"".join(pdf["rows"]), np.uint8).reshape(-1, d + 2)
            tree = grow(rows[:, :d], rows[:, d], rows[:, d + 1], n_tried, np.random.default_rng([seed, node]))
            return pd.DataFrame({"node": [node], "nodes": [tree.tobytes()]})

        cells = blocks.mapInPandas(gather, "node int, rows binary").repartition(_groups(train, nodes), "node")
        subtrees = materialize(cells.groupBy("node").applyInPandas(finish, "node int, nodes binary"))
        return Forest(cuts, nodes, subtrees, n_trees)
    finally:
        data.unpersist()
        if blocks is not None:
            blocks.unpersist()

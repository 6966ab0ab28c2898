"""The random forest on small made-up rows."""

import random

import numpy as np
import pytest

from panelscore.operators import forest


def rows_of(spark, label, n=400, partitions=3):
    """Three random features (the same for every ``label`` function) and a label made from them."""
    rng = random.Random(3)
    features = [[rng.random() for _ in range(3)] for _ in range(n)]
    rows = [(i, int(label(x, rng)), x) for i, x in enumerate(features)]
    return spark.createDataFrame(rows, "row_id int, label int, features array<double>").repartition(partitions)


def planted(x, rng):
    return x[0] > 0.5 and x[1] > 0.3


def noise(x, rng):
    return rng.random() > 0.5


@pytest.mark.parametrize("fit", ["fit_forest", "fit_tree"])
def test_passes_do_not_follow_the_depth_of_the_trees(spark, fit):
    """Labels that are noise need trees many times as deep and large, but no more jobs."""
    from panelscore.plans import models

    jobs = {}
    for label in (planted, noise):
        train = rows_of(spark, label).cache()
        train.count()
        spark.sparkContext.setJobGroup(f"{fit}-{label.__name__}", "")
        getattr(models, fit)(train)
        jobs[label] = len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"{fit}-{label.__name__}"))
        spark.sparkContext.setJobGroup("rest", "")
    assert jobs[planted] == jobs[noise] > 0


@pytest.mark.parametrize("cell_rows", [20, 150, 1000])
def test_large_nodes_are_split_before_small_ones_are_finished(spark, cell_rows):
    """With and without shared splits the signal is found, every row gets all votes, and neither
    partitions nor a second run change a probability."""
    found = []
    for partitions in (1, 5):
        df = rows_of(spark, planted, partitions=partitions)
        model = forest.fit(df.where("row_id < 300"), n_trees=15, cell_rows=cell_rows)
        assert (len(model.nodes) > 15) == (cell_rows < 300)
        found.append({r.row_id: (r.prediction, r.label, r.probability[1]) for r in model.transform(df.where("row_id >= 300")).collect()})
    assert found[0] == found[1] and len(found[0]) == 100
    assert sum(p == y for p, y, _ in found[0].values()) >= 90
    assert all(p == (share > 0.5) for p, _, share in found[0].values())


@pytest.mark.parametrize("cell_rows", [20, 1000])
def test_a_single_tree_knows_every_row_it_was_fitted_on(spark, cell_rows):
    """It takes all rows and has no depth limit, so even labels that are noise come back."""
    df = rows_of(spark, noise, n=200)
    found = forest.fit_tree(df, cell_rows=cell_rows).transform(df).collect()
    assert len(found) == 200 and all(r.prediction == r.label == r.probability[1] for r in found)


def test_a_tree_grows_until_every_leaf_is_pure():
    rng = np.random.default_rng(1)
    codes = rng.integers(0, 256, (500, 4)).astype(np.uint8)
    label = rng.integers(0, 2, 500).astype(np.uint8)
    tree = forest.grow(codes, label, np.ones(500, np.uint8), 4, rng)
    assert (tree["share"][forest.descend(tree, codes, 0)] == label).all()


def test_the_first_split_has_the_largest_gain():
    """Against every split of every feature, with weights."""
    rng = np.random.default_rng(2)
    codes = rng.integers(0, 20, (200, 3)).astype(np.uint8)
    label = (codes[:, 1] + rng.integers(0, 12, 200) > 14).astype(np.uint8)
    weight = rng.integers(1, 5, 200).astype(np.uint8)

    def impurity(rows):
        n, bad = weight[rows].sum(), weight[rows & (label == 1)].sum()
        return float(bad) * float(n - bad) / n if n else 0.0

    sums = {(j, c): impurity(codes[:, j] <= c) + impurity(codes[:, j] > c) for j in range(3) for c in range(20)}
    root = forest.grow(codes, label, weight, 3, rng)[0]
    assert sums[root["feature"], root["cut"]] == pytest.approx(min(sums.values()))


def test_no_rows_to_train_on(spark):
    with pytest.raises(ValueError, match="no rows"):
        forest.fit(rows_of(spark, planted).where("row_id < 0"))

"""Clusters of daily profiles against merging one pair at a time."""

from __future__ import annotations

import numpy as np
import pytest

from gridlens.operators import cluster


def clusters_by_single_merges(points: np.ndarray, k: int) -> set[frozenset[int]]:
    """Merge the cheapest pair, one at a time, until ``k`` clusters are left."""
    members = [{i} for i in range(len(points))]
    sizes, means = np.ones(len(points)), points.copy()
    while len(members) > k:
        cost = ((means[:, None] - means[None]) ** 2).sum(-1) * (sizes[:, None] * sizes) / (sizes[:, None] + sizes)
        np.fill_diagonal(cost, np.inf)
        a, b = sorted(divmod(int(cost.argmin()), len(members)))
        means[a] = (sizes[a] * means[a] + sizes[b] * means[b]) / (sizes[a] + sizes[b])
        sizes[a] += sizes[b]
        members[a] |= members.pop(b)
        sizes, means = np.delete(sizes, b), np.delete(means, b, axis=0)
    return {frozenset(m) for m in members}


@pytest.mark.parametrize("on_driver", [4096, 150])
def test_ward_clusters_equal_single_merges(spark, monkeypatch, on_driver):
    monkeypatch.setattr(cluster, "DRIVER_CLUSTERS", on_driver)
    draw = np.random.default_rng(5)
    points = np.concatenate([draw.normal(centre, spread, (70, 5)) for centre, spread in ((0, 1), (3, 2), (6, 1), (20, 8))])
    points = np.concatenate([points, [[500.0] * 5, [530.0] * 5]])  # an early pair that parts again at the top
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "day int, profile array<double>")
    found = cluster.ward_labels(rows, ["day"], "profile", range(2, 7)).toPandas()
    assert len(found) == 5 * len(points)
    for k, labels in found.groupby("k"):
        assert sorted(labels.cluster.unique()) == list(range(k))
        assert {frozenset(group) for _, group in labels.groupby("cluster").day} == clusters_by_single_merges(points, k)


def test_ward_clusters_of_few_and_equal_profiles(spark):
    rows = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(4)], "day int, profile array<double>")
    found = cluster.ward_labels(rows, ["day"], "profile", [2, 3, 6]).toPandas()
    assert found.groupby("k").cluster.nunique().to_dict() == {2: 2, 3: 3}
    assert cluster.ward_labels(rows.limit(0), ["day"], "profile", [2]).count() == 0

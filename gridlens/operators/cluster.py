"""Clustering of daily load profiles.

* ``ward_labels``: minimum-variance (Ward) agglomerative clustering.  All
  pairs of clusters that are each other's nearest merge at once, round after
  round.  Ward's criterion never brings a merged cluster nearer to a third
  one than its parts were, so this builds the same tree as one merge at a
  time.
* ``lloyd_labels``: k-means to a local minimum of the within-cluster sum of
  squares; centres are exact means and every point ends nearest its own
  centre.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.storage import checkpointed

#: Clusters that the driver merges on its own; while there are more, tasks look for nearest pairs.
DRIVER_CLUSTERS = 4096


def nearest_clusters(ids: np.ndarray, sizes: np.ndarray, means: np.ndarray, other_ids: np.ndarray,
                     other_sizes: np.ndarray, other_means: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per cluster, the other cluster that is cheapest to merge with, and the cost.

    The cost is the rise in the within-cluster sum of squares,
    ``n m / (n + m) * |a - b|^2``.  On ties the lower id wins; ``other_ids``
    ascend.
    """
    nearest, costs = np.empty(len(ids), np.int64), np.empty(len(ids))
    for start in range(0, len(ids), 256):
        part = slice(start, start + 256)
        cost = np.zeros((len(ids[part]), len(other_ids)))
        for a, b in zip(means[part].T, other_means.T):
            cost += (a[:, None] - b[None, :]) ** 2
        cost *= sizes[part, None] * other_sizes[None, :] / (sizes[part, None] + other_sizes[None, :])
        cost[ids[part, None] == other_ids[None, :]] = np.inf
        best = cost.argmin(1)
        nearest[part], costs[part] = other_ids[best], cost[np.arange(len(best)), best]
    return nearest, costs


def merge_tree(ids: np.ndarray, sizes: np.ndarray, means: np.ndarray) -> list[tuple[int, int, float]]:
    """All merges ``(kept id, merged id, cost)`` down to one cluster; the lower id of a pair is kept."""
    ids, sizes, means = ids.copy(), sizes.astype(float), means.astype(float)
    merges: list[tuple[int, int, float]] = []
    while len(ids) > 1:
        nearest, cost = nearest_clusters(ids, sizes, means, ids, sizes, means)
        place = np.searchsorted(ids, nearest)
        low = np.flatnonzero((nearest[place] == ids) & (ids < nearest))
        high = place[low]
        merges += zip(ids[low].tolist(), ids[high].tolist(), cost[low].tolist())
        total = sizes[low] + sizes[high]
        means[low] = (sizes[low, None] * means[low] + sizes[high, None] * means[high]) / total[:, None]
        sizes[low] = total
        ids, sizes, means = (np.delete(part, high, axis=0) for part in (ids, sizes, means))
    return merges


def _merge_round(clusters: DataFrame, count: int, dims: int) -> tuple[DataFrame, DataFrame]:
    """Merges of one round, and the clusters after it, for tables beyond the driver's share.

    Blocks of clusters meet in tasks, each pair of blocks once per side, so
    no task holds more than two blocks.
    """
    blocks = -(-count // DRIVER_CLUSTERS)
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    own = F.pmod("unit", F.lit(blocks)).cast("int")

    def search(here: pd.DataFrame, there: pd.DataFrame) -> pd.DataFrame:
        there = there.sort_values("unit")
        sides = [(t["unit"].to_numpy(), t["n"].to_numpy(float), np.stack(t["mean"]) if len(t) else np.zeros((0, dims)))
                 for t in (here, there)]
        if len(there) < 1 or (len(there) == 1 and blocks == 1):
            return pd.DataFrame({"unit": [], "other": [], "cost": []})
        other, cost = nearest_clusters(*sides[0], *sides[1])
        return pd.DataFrame({"unit": sides[0][0], "other": other, "cost": cost})

    here = clusters.withColumn("a", own).withColumn("b", every).groupBy("a", "b")
    there = clusters.withColumn("b", own).withColumn("a", every).groupBy("a", "b")
    found = here.cogroup(there).applyInPandas(search, "unit long, other long, cost double")
    near = checkpointed(found.groupBy("unit").agg(F.min(F.struct("cost", "other")).alias("best")).select("unit", "best.*"))
    back = near.select(F.col("unit").alias("other"), F.col("other").alias("unit"))
    merges = checkpointed(near.join(back, ["unit", "other"]).where("unit < other").select(
        F.col("unit").alias("kept"), F.col("other").alias("merged"), "cost"))
    moved = clusters.join(merges.select(F.col("merged").alias("unit"), "kept"), "unit", "left")
    total = F.sum("n")
    means = F.array(*[F.sum(F.col("n") * F.col("mean")[i]) / total for i in range(dims)])
    after = moved.groupBy(F.coalesce("kept", "unit").alias("unit")).agg(total.alias("n"), means.alias("mean"))
    return merges, checkpointed(after)


def ward_labels(profiles: DataFrame, ids: Sequence[str], vector: str, ks: Sequence[int]) -> DataFrame:
    """Ward clusters of the ``vector`` (array of doubles) rows, for each ``k``: ``ids, k, cluster``.

    The merges link all profiles into one tree.  Cutting its ``k - 1``
    costliest links leaves ``k`` clusters, so clusterings nest.  A ``k``
    above the number of profiles gives no rows.  ``ids`` are unique.
    """
    ids = list(ids)
    number = (F.row_number().over(Window.orderBy(*ids)) - 1).cast("long")
    units = checkpointed(profiles.select(*ids, number.alias("unit"), F.col(vector).alias("mean")))
    clusters, count = units.select("unit", F.lit(1.0).alias("n"), "mean"), units.count()
    ks, rounds, left = [k for k in ks if k <= count], [], count
    dims = len(units.first()["mean"]) if count else 0
    while left > DRIVER_CLUSTERS:
        merges, clusters = _merge_round(clusters, left, dims)
        rounds.append(merges)
        left = clusters.count()
    rest = clusters.orderBy("unit").collect()  # DRIVER_CLUSTERS rows at most
    tree = merge_tree(np.array([r["unit"] for r in rest], np.int64), np.array([r["n"] for r in rest]),
                      np.array([r["mean"] for r in rest], float).reshape(len(rest), dims))
    costliest = [(cost, 1 + len(rounds), i, merged) for i, (_, merged, cost) in enumerate(tree)]
    for i, merges in enumerate(rounds):
        top = merges.orderBy(F.col("cost").desc(), "merged").limit(max(ks)).collect()
        costliest += [(r["cost"], i, -place, r["merged"]) for place, r in enumerate(top)]
    cut = [merged for *_, merged in sorted(costliest, reverse=True)]
    heads = {k: sorted([0, *cut[: k - 1]]) for k in ks}  # lowest unit of each cluster

    labels = {r["unit"]: [0] * len(ks) for r in rest[:1]}
    for kept, merged, _ in reversed(tree):
        labels[merged] = [heads[k].index(merged) if merged in heads[k] else old for k, old in zip(ks, labels[kept])]
    schema = "unit long, clusters array<int>"
    labelled = units.sparkSession.createDataFrame(list(labels.items()), schema)
    for merges in reversed(rounds):
        own = [F.coalesce(*[F.when(F.col("merged") == head, place) for place, head in enumerate(heads[k])],
                          F.col("clusters")[i]) for i, k in enumerate(ks)]
        joined = merges.join(labelled, merges["kept"] == labelled["unit"])
        labelled = checkpointed(labelled.union(joined.select("merged", F.array(*own))))
    pairs = F.arrays_zip(F.array(*map(F.lit, ks)).cast("array<int>").alias("k"), F.col("clusters").alias("cluster"))
    return units.join(labelled, "unit").select(*ids, F.inline(pairs).alias("k", "cluster"))


def _nearest(vec: Column, centers: np.ndarray) -> Column:
    """Number of the nearest of ``centers`` to an array column, and the distance.

    The centres are data of a function, not part of an expression, which
    Spark would compile anew for every set of centres.
    """
    @F.pandas_udf("cluster int, dist double")
    def search(vectors: pd.Series) -> pd.DataFrame:
        apart = np.zeros((len(vectors), len(centers)))
        for a, b in zip(np.stack(vectors).T if len(vectors) else (), centers.T):
            apart += (a[:, None] - b[None, :]) ** 2
        return pd.DataFrame({"cluster": apart.argmin(1).astype("int32"), "dist": np.sqrt(apart.min(1))})

    return search(vec)


def lloyd_labels(points: DataFrame, id_col: str, vector: str, k: int, seed: int = 21,
                 max_iter: int = 100) -> DataFrame:
    """k-means clusters of ``vector`` rows iterated to a fixed point.

    MLlib k-means gives the start; Lloyd steps (exact means computed by a
    grouped aggregation, reassignment to the nearest of the ``k``
    centres) run until no point moves.  An emptied cluster is reseeded with
    the point farthest from its centre.  Returns ``id_col, cluster, dist``.
    """
    n = points.count()
    k_eff = min(k, n)
    vec = points.withColumn("_v", array_to_vector(F.col(vector)))
    model = KMeans(k=k_eff, seed=seed, featuresCol="_v", maxIter=50, tol=0.0).fit(vec)
    centers = np.array(model.clusterCenters(), dtype=float)
    dims = centers.shape[1]
    pts = points.select(id_col, vector).persist()
    for _ in range(max_iter):
        labelled = pts.select(id_col, vector, _nearest(F.col(vector), centers).alias("_to")).select(id_col, vector, "_to.*")
        stats = labelled.groupBy("cluster").agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(F.col(vector)[d]).alias(f"m{d}") for d in range(dims)],
        ).collect()
        new = centers.copy()
        seen = set()
        for r in stats:
            new[r["cluster"]] = [r[f"m{d}"] for d in range(dims)]
            seen.add(r["cluster"])
        missing = [c for c in range(k_eff) if c not in seen]
        if missing:
            far = labelled.orderBy(F.col("dist").desc(), F.col(id_col)).limit(len(missing)).collect()
            for c, r in zip(missing, far):
                new[c] = np.array(r[vector], dtype=float)
        # Same centres give the same assignment, so a fixed point of the centres is one of the labels.
        if not missing and np.array_equal(new, centers):
            break
        centers = new
    return pts.select(id_col, _nearest(F.col(vector), centers).alias("_to")).select(id_col, "_to.*")

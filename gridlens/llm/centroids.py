"""Clustering of vectors around centroids, in whole numbers and Spark SQL expressions.

Components become whole multiples of ``1 / SCALE``, so sums and distances are
exact and do not depend on how Spark deals out the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Whole steps per unit of a component.
SCALE = 256

INFINITY = float("inf")


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """``id, vector`` of the rows with exactly ``dimensions`` finite components, as whole numbers."""
    vector = F.col(f"`{vector_col}`")
    broken = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == INFINITY)
    usable = vectors.where((F.size(vector) == dimensions) & ~F.exists(vector, broken))
    whole = F.transform(vector, lambda x: F.floor(SCALE * x.cast("double")))
    return usable.select(F.col(f"`{id_col}`").alias("id"), whole.alias("vector"))


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``struct<distance, cluster>`` of the nearest centroid by squared distance, the first one on ties."""
    rows = ", ".join(f"array({', '.join(f'{x}L' for x in centroid)})" for centroid in centroids)
    literal = F.expr(f"cast(array({rows}) as array<array<bigint>>)")

    def distance(centroid: Column) -> Column:
        differences = F.zip_with(vector, centroid, lambda x, c: x - c)
        return F.aggregate(differences, F.lit(0).cast("long"), lambda total, d: total + d * d)

    return F.array_min(F.transform(literal, lambda c, i: F.struct(distance(c).alias("distance"), i.alias("cluster"))))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> list[list[int]]:
    """Vectors whose seeded id has the smallest SHA-256 hash; equal ids go by vector."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    return [row.vector for row in rows]


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid moved to the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    near = vectors.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
    sums = [F.sum(F.col("vector")[i]) for i in range(len(centroids[0]))]
    moved = list(centroids)
    for cluster, count, *totals in near.groupBy("cluster").agg(F.count("*"), *sums).collect():  # one row a cluster
        moved[cluster] = [total // count for total in totals]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, seed: int = 2,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> tuple[DataFrame, list[list[int]]]:
    """``(id, cluster, distance)`` of every usable vector, and the final centroids.

    Each round reads the vectors once and sends one row of sums per cluster
    to the driver.  A vector that is null, has another number of components
    or a null or non-finite one is left out.  Repeated rows count each time,
    and fewer vectors than ``clusters`` give as many clusters.  An empty table
    gives no rows and no centroids.  Components beyond about 500,000 overflow
    the distances, which Spark reports as an error.
    """
    vectors = whole_vectors(vectors, id_col, vector_col, dimensions)
    centroids = first_centroids(vectors, clusters, seed)
    for _ in range(rounds if centroids else 0):
        centroids = moved_centroids(vectors, centroids)
    near = vectors.select("id", nearest(F.col("vector"), centroids).alias("near"))
    return near.select("id", near.near.cluster.alias("cluster"), near.near.distance.alias("distance")), centroids

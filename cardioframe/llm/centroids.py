"""Exact k-means clustering of whole-number vectors, with most distances left out.

Each vector remembers its nearest and its second-nearest centroid, an upper bound of the
distance to the first and a lower bound of the distance to all others. While the bounds
stay apart, the vector keeps its cluster without any distance. Otherwise a search starts
from the closer of the two and goes through that centroid's neighbours in order of
distance; the ball that can still hold a better one shrinks with every better one found.
Squared distances are whole numbers, so ties are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardioframe.llm.workspace import Workspace

STATE = "id long, vector array<long>, cluster int, second int, upper double, lower double, distance long"
#: Components from here on would overflow the squared distance of a vector.
LARGEST = 2**26
#: Bounds give way by this share, which is far above the rounding of any of their sums.
SLACK = 1e-9


class Centroids:
    """The centroids of one round: for each its neighbours by distance, and how far it moved since the last round."""

    def __init__(self, places: np.ndarray, before: np.ndarray | None = None):
        self.places = places
        between = np.sqrt(((places[:, None] - places[None]) ** 2).sum(axis=2).astype(np.float64))
        np.fill_diagonal(between, -1)  # each centroid comes first in its own row, also before others in the same place
        self.neighbours = np.argsort(between, axis=1, kind="stable")
        self.between = np.take_along_axis(between, self.neighbours, axis=1)
        self.moved = np.zeros(len(places)) if before is None else np.sqrt(((places - before) ** 2).sum(axis=1).astype(np.float64))

    def squares(self, vectors: np.ndarray, which: np.ndarray) -> np.ndarray:
        """Squared distance of each vector to the centroid named for it."""
        apart = vectors - self.places[which]
        return np.einsum("ij,ij->i", apart, apart)

    def search(self, vectors: np.ndarray, cluster: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, ...]:
        """Nearest and second-nearest centroid of each vector with their squared distances; ties go to smaller numbers."""
        one, two = self.squares(vectors, cluster), self.squares(vectors, second)
        swap = (two < one) | ((two == one) & (second < cluster))
        base = np.where(swap, second, cluster)
        near, near_square = base.copy(), np.where(swap, two, one)
        other, other_square = np.where(swap, cluster, second), np.where(swap, one, two)
        radius = np.sqrt(near_square)
        open_ = np.arange(len(vectors))
        for step in range(1, len(self.places)):
            # A centroid among the best two lies within both distances of the base; the rest of the row is farther still.
            reach = (radius[open_] + np.sqrt(other_square[open_])) * (1 + SLACK)
            open_ = open_[self.between[base[open_], step] <= reach]
            if not len(open_):
                break
            found = self.neighbours[base[open_], step]
            # The second one from the start has been compared already.
            fresh = (found != near[open_]) & (found != other[open_])
            at, found = open_[fresh], found[fresh]
            square = self.squares(vectors[at], found)
            best = (square < near_square[at]) | ((square == near_square[at]) & (found < near[at]))
            better = ~best & (square < other_square[at])
            up = at[best]
            other[up], other_square[up] = near[up], near_square[up]
            near[up], near_square[up] = found[best], square[best]
            other[at[better]], other_square[at[better]] = found[better], square[better]
        return near, other, near_square, other_square


def assigned(vectors: DataFrame, centroids: Centroids, exact: bool) -> DataFrame:
    """The state of each vector after a round; ``exact`` also works out the distance of vectors whose bounds decide."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        width, count = centroids.places.shape[1], len(centroids.places)
        for batch in batches:
            lists = batch.column("vector")
            rows = lists.flatten().to_numpy().reshape(-1, width)
            cluster, second, upper, lower = (batch.column(c).to_numpy(zero_copy_only=False).copy() for c in ("cluster", "second", "upper", "lower"))
            distance = np.zeros(len(rows), np.int64)
            if count == 1:
                distance = centroids.squares(rows, cluster)
            else:
                farthest = np.argsort(centroids.moved)[::-1][:2]
                others = np.where(cluster == farthest[0], centroids.moved[farthest[1]], centroids.moved[farthest[0]])
                upper, lower = (upper + centroids.moved[cluster]) * (1 + SLACK), (lower - others) * (1 - SLACK)
                lower = np.maximum(lower, centroids.between[cluster, 1] * (1 - SLACK) - upper)
                unsure = np.flatnonzero(~(upper < lower))
                near, other, one, two = centroids.search(rows[unsure], cluster[unsure], second[unsure])
                cluster[unsure], second[unsure], distance[unsure] = near, other, one
                upper[unsure], lower[unsure] = np.sqrt(one), np.sqrt(two)
                if exact:
                    sure = np.setdiff1d(np.arange(len(rows)), unsure)
                    distance[sure] = centroids.squares(rows[sure], cluster[sure])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), lists, *(pa.array(c) for c in (cluster.astype(np.int32), second.astype(np.int32), upper, lower, distance))],
                names=["id", "vector", "cluster", "second", "upper", "lower", "distance"],
            )

    return vectors.mapInArrow(assign, STATE)


def centres(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """Componentwise floor(sum / count) of each cluster; an empty one stays where it was. One row for each cluster reaches the driver."""
    sums = [F.sum(F.col("vector")[i]) for i in range(before.shape[1])]
    after = before.copy()
    for row in state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.array(*sums).alias("sums")).collect():
        after[row.cluster] = [s // row.n for s in row.sums]
    return after


def cluster_vectors(vectors: DataFrame, seeds: DataFrame, rounds: int = 5) -> DataFrame:
    """Clusters of rows (id, vector) of whole numbers: id, cluster, distance, cluster_inertia, inertia, centroid.

    ``seeds`` holds the first centroids as rows (position, vector), a number small enough for
    the driver. Each round assigns every vector to its nearest centroid (squared distance,
    ties to the smaller number) and moves the centroids; afterwards vectors are assigned once
    more. All vectors have one width. Rows that repeat stay repeated; no vectors or no seeds
    give no rows. Components of 2^26 or more in size are an error, as their squares overflow.
    """
    spark = vectors.sparkSession
    places = np.array([row.vector for row in seeds.orderBy("position").collect()], np.int64)
    result = "id long, cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not len(places):
        return spark.createDataFrame([], result)
    size = F.aggregate("vector", F.lit(0).cast("long"), lambda most, x: F.greatest(most, F.abs(x)))
    checked = F.when(size < LARGEST, F.col("vector")).otherwise(F.raise_error(F.lit("a vector has a component of 2^26 or more")))
    # No bound is known yet, so the first round searches for every vector.
    state = vectors.select(
        "id", checked.alias("vector"), F.lit(0).alias("cluster"), F.lit(min(1, len(places) - 1)).alias("second"),
        F.lit(float("inf")).alias("upper"), F.lit(0.0).alias("lower"),
    )
    space, before = Workspace(spark, "clusters"), None
    for n in range(rounds + 1):
        state = space.stored(assigned(state, Centroids(places, before), exact=n == rounds), f"round-{n}")
        if n:
            space.drop(f"round-{n - 1}")
        if n < rounds:
            before, places = places, centres(state, places)
    inertia = {r.cluster: r.inertia for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertia.values())
    clusters = spark.createDataFrame([(c, i, total, places[c].tolist()) for c, i in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    # One row for each cluster, which the driver holds already.
    return state.join(F.broadcast(clusters), "cluster").select("id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def hashed_seeds(vectors: DataFrame, k: int, salt: str) -> DataFrame:
    """The k rows whose id has the smallest SHA-256 after ``salt``, as seeds in that order; equal ids are ordered by their vectors."""
    hashed = vectors.select(F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256).alias("hash"), "vector")
    first = [(i, row.vector) for i, row in enumerate(hashed.orderBy("hash", "vector").limit(k).collect())]
    return vectors.sparkSession.createDataFrame(first, "position int, vector array<long>")

"""Clustering of vectors around centroids, with a projection that rules most of them out.

A few vectors serve as pivots. The distances of a vector to the pivots fix a point, its apex
above the simplex that the pivots form: all but the last coordinate lie in the simplex, and
the last is the height above it. For two apexes x and y with heights g and h,

    |x - y|  <=  true distance  <=  |x - y| with g + h in place of g - h.

Apexes are computed once per vector and kept. In each round a vector is compared exactly, in
whole numbers, only with the centroids whose lower bound is within the least upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import quoted
from ledgerlens.sources.workspace import new_workspace

# Whole-number components up to this size keep squared distances of long vectors within 64 bits.
MOST_COMPONENT = 1 << 27
# Bounds are computed with rounding: they are widened by this share of the distances involved.
ROUNDING = 1e-6


@dataclass(frozen=True)
class Clustering:
    """``centroids`` are lists of whole numbers; ``vectors`` has one row per clustered vector.

    Its columns are the id, ``cluster`` (place in ``centroids``) and ``distance`` (squared).
    """

    centroids: list[list[int]]
    vectors: DataFrame


class Simplex:
    """The simplex of some pivots, and the apexes of other points above it."""

    def __init__(self, points: np.ndarray, most: int):
        """Takes up to ``most`` of ``points``, the highest above those before it each time."""
        self.pivots = points[:1]
        self.corners = np.zeros((0, 0))
        while len(self.pivots) < min(most, len(points)):
            heights = self.apexes(points)[:, -1]
            far = int(heights.argmax())
            if heights[far] <= ROUNDING * (1 + np.abs(points).max()):
                break               # the rest lies in the simplex's plane
            self.pivots = np.vstack([self.pivots, points[far]])
            edges = (self.pivots[1:] - self.pivots[0]).astype(float)
            self.corners = np.linalg.cholesky(edges @ edges.T)

    def apexes(self, points: np.ndarray) -> np.ndarray:
        """One row per point, from nothing but its distances to the pivots."""
        squares = np.stack([_squares(points, p) for p in self.pivots], axis=1).astype(float)
        edges = (self.corners ** 2).sum(axis=1)
        along = (squares[:, :1] + edges - squares[:, 1:]) / 2
        inside = (np.linalg.solve(self.corners, along.T).T if len(self.corners)
                  else np.zeros((len(points), 0)))
        height = np.sqrt(np.maximum(squares[:, 0] - (inside ** 2).sum(axis=1), 0))
        return np.column_stack([inside, height])


def _squares(points: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Squared distances in whole numbers."""
    apart = points - other
    return np.einsum("ij,ij->i", apart, apart)


def nearest(points: np.ndarray, apexes: np.ndarray, centroids: np.ndarray,
            centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place and squared distance of each point's nearest centroid; the first among equals."""
    inside, height = apexes[:, :-1], apexes[:, -1:]
    others, heights = centroid_apexes[:, :-1], centroid_apexes[:, -1]
    flat = ((inside ** 2).sum(axis=1)[:, None] + (others ** 2).sum(axis=1) - 2 * inside @ others.T)
    slack = ROUNDING * ((apexes ** 2).sum(axis=1)[:, None] + (centroid_apexes ** 2).sum(axis=1) + 1)
    lower = flat + (height - heights) ** 2 - slack
    upper = flat + (height + heights) ** 2 + slack
    possible = lower <= upper.min(axis=1)[:, None]
    found = np.zeros(len(points), np.int32)
    least = np.full(len(points), np.iinfo(np.int64).max)
    for place, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, place])
        squares = _squares(points[rows], centroid)
        better = squares < least[rows]
        found[rows[better]], least[rows[better]] = place, squares[better]
    return found, least


def whole_vectors(vectors: DataFrame, vector_col: str, size: int, scale: int) -> DataFrame:
    """The usable vectors, with ``_point``: each component times ``scale``, rounded down."""
    vector = F.col(quoted(vector_col))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))

    def usable(x: Column) -> Column:
        return (x.isNotNull() & ~F.isnan(x.cast("double"))
                & (F.abs(x.cast("double") * scale) < F.lit(float(MOST_COMPONENT))))

    return (vectors.filter((F.size(vector) == size) & F.forall(vector, usable))
            .withColumn("_point", scaled.cast("array<bigint>")))


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, size: int = 64, scale: int = 64,
                    seed: int = 1, pivots: int = 16, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> Clustering:
    """Assign vectors to ``k`` centroids, in whole numbers, so that every run agrees.

    Only vectors with exactly ``size`` components count, none of them null, non-finite or
    beyond 2^27 after scaling; others are left out. The first centroids are the ``k`` vectors
    with the smallest SHA-256 of ``<seed>:<id>``. In each round every vector joins its nearest
    centroid (the first among equals), then centroids become their vectors' means, rounded
    down; one without vectors stays. Rows with one id are vectors of their own, and rows
    without an id start no centroid. Without usable vectors there are no centroids either.

    Tasks return one sum per centroid and component, so no more than that shuffles.
    """
    spark = vectors.sparkSession
    usable = (whole_vectors(vectors, vector_col, size, scale)
              .select(F.col(quoted(id_col)).alias("_id"), "_point"))
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("_id").cast("string")), 256)
    first = usable.filter(F.col("_id").isNotNull()).orderBy(drawn, "_point").limit(k).collect()
    kind = usable.schema["_id"].dataType.simpleString()
    schema = f"_id {kind}, cluster int, distance bigint"
    if not first:
        return Clustering([], _named(spark.createDataFrame([], schema), id_col))
    centroids = np.array([row["_point"] for row in first], np.int64)
    simplex = Simplex(centroids, pivots)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = _matrix(batch["_point"], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch["_id"], pa.array([p.tobytes() for p in points.astype("<i4")], pa.binary()),
                     pa.array([a.tobytes() for a in simplex.apexes(points)], pa.binary())],
                    names=["_id", "_point", "_apex"])

    # Written once: later rounds read points and apexes instead of computing them again.
    workspace = new_workspace(spark)
    folder = workspace.table_dir("apexes")
    usable.mapInArrow(project, f"_id {kind}, _point binary, _apex binary").write.parquet(folder)
    projected = spark.read.parquet(folder)

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, ...]:
        points = np.frombuffer(b"".join(batch["_point"].to_pylist()), "<i4").astype(np.int64)
        points = points.reshape(batch.num_rows, -1)
        apexes = np.frombuffer(b"".join(batch["_apex"].to_pylist())).reshape(batch.num_rows, -1)
        return points, *nearest(points, apexes, centroids, simplex.apexes(centroids))

    for _ in range(rounds):
        sums = projected.mapInArrow(_summed(assigned, centroids), "cluster int, place int, total bigint")
        totals = sums.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()
        moved = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for row in totals:
            moved[row["cluster"], row["place"]] = row["total"]
        filled = moved[:, -1] > 0
        centroids = centroids.copy()
        centroids[filled] = moved[filled, :-1] // moved[filled, -1:]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(batch, centroids)
                yield pa.RecordBatch.from_arrays([batch["_id"], pa.array(cluster), pa.array(distance)],
                                                 names=["_id", "cluster", "distance"])

    folder = workspace.table_dir("clusters")
    projected.mapInArrow(assign, schema).write.parquet(folder)
    return Clustering(centroids.tolist(), _named(spark.read.parquet(folder), id_col))


def _named(clusters: DataFrame, id_col: str) -> DataFrame:
    return clusters.select(F.col("_id").alias(id_col), "cluster", "distance")


def _summed(assigned, centroids: np.ndarray):
    """Per task and centroid, the sum of each component and, behind them, the number of vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if batch.num_rows:
                points, cluster, _ = assigned(batch, centroids)
                for c in range(len(centroids)):
                    members = points[cluster == c]
                    totals[c, :-1] += members.sum(axis=0)
                    totals[c, -1] += len(members)
        cluster, place = np.nonzero(totals)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.astype(np.int32)), pa.array(place.astype(np.int32)),
             pa.array(totals[cluster, place])], names=["cluster", "place", "total"])

    return run


def with_inertia(clusters: DataFrame) -> DataFrame:
    """``clusters`` with the sums of ``distance`` over each vector's cluster and over all."""
    # One row per centroid, whatever the number of vectors.
    sums = clusters.groupBy("cluster").agg(F.sum("distance")).collect()
    rows = [(cluster, total, sum(t for _, t in sums)) for cluster, total in sums]
    totals = clusters.sparkSession.createDataFrame(
        rows, "cluster int, cluster_inertia bigint, inertia bigint")
    return clusters.join(F.broadcast(totals), "cluster", "inner")

"""k-means in whole numbers, with Orchard's search for the nearest centroid.

Each centroid keeps the others in a list, nearest first. A vector starts at one
centroid and walks down its list. When it meets a closer one, it goes on with
that one's list. It stops at the first neighbour that lies more than twice as
far from the current centroid as the vector itself: by the triangle inequality
nothing from there on can be closer. All vectors of a batch walk side by side.

Only the sums per centroid leave the tasks, so a round moves a fixed number of
values however many vectors there are, and a hot cluster costs nothing extra.
Sums of whole numbers don't depend on the order, so every run gives the same
clusters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.llm.shared import stored
from labflow.sources.tables import table_path

CLUSTERS = 40
ROUNDS = 5
WIDTH = 64
# Components are multiplied by this and rounded down.
SCALE = 256
# Chooses the vectors that the first centroids are taken from.
SEED = 2
# Components beyond this are out of range, because squared distances of whole numbers must fit into 64 bits.
MAX_COMPONENT = 2.0**19


class Centroids:
    """Centroids as rows of ``points``, with each one's neighbours by distance."""

    def __init__(self, points: np.ndarray):
        self.points = points
        gaps = ((points[:, None, :] - points[None, :, :]) ** 2).sum(2)
        self.lists = np.argsort(gaps, axis=1, kind="stable")
        # A quarter of the squared distance, rounded up, is the square of half the distance.
        self.half_way = np.take_along_axis(-(-gaps // 4), self.lists, 1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per vector its nearest centroid, of equally near ones the first, and the squared distance."""
        distance_to = lambda rows, centroid: ((vectors[rows] - self.points[centroid]) ** 2).sum(1)
        walking = np.arange(len(vectors))
        best = np.zeros(len(vectors), np.int64)
        distance = distance_to(walking, best)
        visited = np.zeros((len(vectors), len(self.points)), bool)
        visited[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        while walking.size:
            here, at = best[walking], place[walking]
            # A centroid exactly twice as far away may still be as near to the vector.
            going = self.half_way[here, at] <= distance[walking]
            walking, met = walking[going], self.lists[here, at][going]
            place[walking] += 1
            new = ~visited[walking, met]
            rows, met = walking[new], met[new]
            visited[rows, met] = True
            found = distance_to(rows, met)
            closer = (found < distance[rows]) | ((found == distance[rows]) & (met < best[rows]))
            rows = rows[closer]
            best[rows], distance[rows], place[rows] = met[closer], found[closer], 0
            walking = walking[place[walking] < len(self.points)]
        return best, distance


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(-1, width)


def whole_vectors(embeddings: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(vec_id, vector)`` of the usable rows, components as whole numbers."""
    usable = (F.size("embedding") == width) & F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= MAX_COMPONENT, F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return embeddings.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), whole.alias("vector"))


def _moved(vectors: DataFrame, centroids: Centroids) -> Centroids:
    """Every centroid at the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    count, width = centroids.points.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, sizes = np.zeros((count, width), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            points = _matrix(batch.column("vector"), width)
            cluster, _ = centroids.nearest(points)
            order = np.argsort(cluster, kind="stable")
            present, start = np.unique(cluster[order], return_index=True)
            totals[present] += np.add.reduceat(points[order], start, axis=0)
            sizes += np.bincount(cluster, minlength=count)
        filled = np.flatnonzero(sizes)
        columns = [np.repeat(filled, width), np.tile(np.arange(width), len(filled)), totals[filled].ravel(), np.repeat(sizes[filled], width)]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "component", "total", "vectors"])

    parts = vectors.select("vector").mapInArrow(sums, "cluster long, component long, total long, vectors long")
    # One row per component of a centroid.
    rows = parts.groupBy("cluster", "component").agg(F.sum("total"), F.sum("vectors")).collect()
    points = centroids.points.copy()
    for cluster, component, total, size in rows:
        points[cluster, component] = total // size
    return Centroids(points)


def centroid_clusters(
    embeddings: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, width: int = WIDTH, seed: int = SEED
) -> DataFrame:
    """The cluster of every usable row of ``embeddings (vec_id, embedding)``.

    Returns ``(vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256)``; distances are squared, and both inertias are their sums,
    null should they exceed 64 bits. Rows are left out if the vector is null,
    has another width, or holds a null, a value that is no finite number or one
    beyond ``MAX_COMPONENT``. With fewer rows than ``clusters`` each one starts
    a centroid; repeated rows count each time. Other columns are ignored.
    """
    vectors = stored(whole_vectors(embeddings, width), "whole-vectors")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = vectors.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    schema = "vec_id long, cluster int, distance long"
    if not first:
        return vectors.sparkSession.createDataFrame([], f"{schema}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = Centroids(np.array([row.vector for row in first], np.int64))
    for _ in range(rounds):
        centroids = _moved(vectors, centroids)

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cluster, distance = centroids.nearest(_matrix(batch.column("vector"), width))
            columns = [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    nearest = stored(vectors.mapInArrow(assigned, schema), "nearest-centroids")
    digests = [(i, hashlib.sha256(",".join(map(str, p)).encode()).hexdigest()) for i, p in enumerate(centroids.points.tolist())]
    named = vectors.sparkSession.createDataFrame(digests, "cluster int, centroid_sha256 string")
    # One row per cluster, and one for all.
    inertias = nearest.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    inertia = nearest.agg(F.try_sum("distance")).first()[0]
    of_cluster = F.broadcast(named.join(inertias, "cluster"))
    return nearest.join(of_cluster, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(inertia).cast("long").alias("inertia"), "centroid_sha256"
    )


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which embeddings lie together, and how tightly?"""
    return centroid_clusters(spark.read.parquet(table_path(sf_dir, "embeddings")))

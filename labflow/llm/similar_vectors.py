"""Near-duplicate vectors by a forest of random projection trees.

Every tree splits the vectors again and again: by their projection on a random
direction, at the median, until a node is small. Vectors near the median go to
both sides: at least those within the distance of a link, so near neighbours
seldom part. All vectors of a leaf that have the same label are compared in
double precision; two vectors that miss each other in one tree meet in another.

The splits are fitted on a bounded sample. They are small and go to all tasks,
and one pass over the vectors then finds the leaves of each. A leaf that no
split can thin out, such as a dense cluster, is compared in tiles of bounded
size. Equal vectors are one row with a count until the end. A pair found in
several leaves counts once, in the first leaf that both share, so no list of
pairs is ever written.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, FloatType

from labflow.llm.near_duplicates import spanning_links
from labflow.llm.shared import connected_components, stored, tiles
from labflow.sources.tables import table_path

MIN_COSINE = 0.98
TREES = 4
LEAF_VECTORS = 3_000
# Vectors compared with as many others at a time.
TILE_VECTORS = 2_000
# Distinct vectors that the splits are fitted on at most, about.
SAMPLE_VECTORS = 50_000
# A node with fewer sampled vectors passes all of them on to both sides: later directions are new to them.
MIN_SAMPLED = 16
# Leaves of a tree at most, about; beyond them leaves grow with the data, so that the splits stay small.
MAX_LEAVES = 250_000
# Half the width of the overlap at a split, in standard deviations of the projection; never below the distance of a link.
OVERLAP = 0.15
# Two sides with more than this share each hold as many pairs as the node itself, so it stays a leaf.
MAX_SIDE = 0.7


def _direction(tree: int, level: int, width: int) -> np.ndarray:
    return np.random.default_rng([7, tree, level]).standard_normal(width)


def packed_vector(number: type):
    """Vectors as bytes of ``number``; null where one is null, zero or holds a value that is no finite number."""
    @F.arrow_udf(BinaryType())
    def pack(vectors: pa.Array) -> pa.Array:
        out = []
        for vector in vectors:
            values = vector.as_py()
            usable = values and None not in values and np.isfinite(values).all() and np.any(values)
            out.append(np.array(values, number).tobytes() if usable else None)
        return pa.array(out, pa.binary())
    return pack


def unit_vectors(packed: list[bytes], number: type) -> np.ndarray:
    """Packed vectors of one width as rows of length one, in double precision."""
    x = np.frombuffer(b"".join(packed), number).reshape(len(packed), -1).astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


class Tree:
    """Splits of one tree as arrays over its nodes; node 0 is the root, and leaves have no sides."""

    def __init__(self, number: int, sample: np.ndarray, vectors: float, reach: float):
        """Fits the splits on ``sample``, unit vectors that stand for ``vectors`` of them."""
        self.number = number
        self.nodes: list[tuple[float, float, int, int]] = []
        self._projected: list[np.ndarray] = []
        self._grow(sample, np.arange(len(sample)), vectors, max(LEAF_VECTORS, vectors / MAX_LEAVES), reach, 0)
        middle, margin, left, right = zip(*self.nodes)
        self.middle, self.margin, self.left, self.right = np.array(middle), np.array(margin), np.array(left), np.array(right)
        del self.nodes, self._projected

    def _grow(self, sample: np.ndarray, own: np.ndarray, size: float, leaf: float, reach: float, level: int) -> int:
        node = len(self.nodes)
        self.nodes.append((0.0, 0.0, -1, -1))
        if size > leaf:
            if level == len(self._projected):
                self._projected.append(sample @ _direction(self.number, level, sample.shape[1]))
            at = self._projected[level][own]
            middle, margin = float(np.median(at)), max(OVERLAP * float(at.std()), reach)
            sides = at <= middle + margin, at >= middle - margin
            if max(side.mean() for side in sides) <= MAX_SIDE:
                parts = [own[side] if len(own) >= MIN_SAMPLED else own for side in sides]
                below = [self._grow(sample, part, size * side.mean(), leaf, reach, level + 1) for part, side in zip(parts, sides)]
                self.nodes[node] = (middle, margin, *below)
        return node

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the leaves they fall into, a row once per leaf."""
        rows, nodes, found = np.arange(len(vectors)), np.zeros(len(vectors), np.int64), []
        for level in count():
            inner = self.left[nodes] >= 0
            found.append((rows[~inner], nodes[~inner]))
            rows, nodes = rows[inner], nodes[inner]
            if not rows.size:
                return tuple(np.concatenate(part) for part in zip(*found))
            at = (vectors @ _direction(self.number, level, vectors.shape[1]))[rows] - self.middle[nodes]
            left, right = at <= self.margin[nodes], at >= -self.margin[nodes]
            rows, nodes = np.concatenate([rows[left], rows[right]]), np.concatenate([self.left[nodes[left]], self.right[nodes[right]]])


def fitted_forests(vectors: DataFrame, number: type, min_cosine: float) -> dict[int, list[Tree]]:
    """Trees for each width of the packed vectors in ``vectors (id, vector)``, fitted on a sample of them."""
    total = vectors.count()
    share = min(1.0, SAMPLE_VECTORS / max(total, 1))
    drawn = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1_000_000)) < share * 1_000_000
    by_width: dict[int, list[bytes]] = {}
    for row in vectors.where(drawn).select("vector").collect():
        by_width.setdefault(len(row.vector), []).append(bytes(row.vector))
    # Distance of unit vectors that are just linked, and the standard deviation of the gap between their projections.
    reach = float(np.sqrt(max(0.0, 2 * (1 - min_cosine))))
    return {
        width: [Tree(tree, unit_vectors(sample, number), len(sample) / share, reach) for tree in range(TREES)]
        for width, sample in by_width.items()
    }


def forest_leaves(vectors: DataFrame, number: type, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(id, leaves)`` for packed ``vectors (id, label, vector)``: all leaves, over all trees, that hold each vector.

    Leaves are told apart by label. Vectors of a width that the sample lacks are all in one leaf.
    """
    forests = vectors.sparkSession.sparkContext.broadcast(fitted_forests(vectors, number, min_cosine))

    @F.arrow_udf("array<long>")
    def leaves(packed: pa.Array) -> pa.Array:
        packed = packed.to_pylist()
        widths = np.array([len(v) for v in packed])
        rows, names = [], []
        for width in np.unique(widths):
            at = np.flatnonzero(widths == width)
            trees = forests.value.get(int(width))
            if not trees:
                rows.append(at)
                names.append(np.full(len(at), -1))
                continue
            x = unit_vectors([packed[i] for i in at], number)
            for tree in trees:
                found, nodes = tree.leaves(x)
                rows.append(at[found])
                names.append(nodes * TREES + tree.number)
        rows, names = np.concatenate(rows), np.concatenate(names)
        ends = np.cumsum([0, *np.bincount(rows, minlength=len(packed))])
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(names[np.argsort(rows, kind="stable")], pa.int64()))

    own = F.transform("leaves", lambda leaf: F.xxhash64("label", "width", leaf))
    return vectors.select("id", "label", F.length("vector").alias("width"), leaves("vector").alias("leaves")).select("id", own.alias("leaves"))


def _links_in_tile(min_cosine: float, number: type):
    def links(tile: pa.Table) -> pa.Table:
        """Per asking vector its number of links first found in this leaf, and pairs that join what is linked."""
        query = tile.column("query").to_numpy(zero_copy_only=False)
        ids, copies = tile.column("id").to_numpy(), tile.column("copies").to_numpy()
        rows, columns = np.flatnonzero(query), np.flatnonzero(~query)
        counts, pairs = np.zeros(len(rows), np.int64), np.empty((0, 2), np.int64)
        if rows.size and columns.size:
            x = unit_vectors(tile.column("vector").to_pylist(), number)
            linked = (x[rows] @ x[columns].T >= min_cosine) & (ids[rows][:, None] != ids[columns][None, :])
            a, b = np.nonzero(linked)
            if a.size:
                # Leaves before this one that each vector is in, as marks; a common one has counted the pair.
                earlier = tile.column("earlier").to_pylist()
                place = {l: i for i, l in enumerate(sorted({l for own in earlier for l in own}))}
                marks = np.zeros((len(ids), len(place)), np.float32)
                for i, own in enumerate(earlier):
                    marks[i, [place[l] for l in own]] = 1
                new = linked & ((marks[rows] @ marks[columns].T) == 0)
                counts = new @ copies[columns]
                pairs = spanning_links(linked, ids[rows], ids[columns])
        return pa.table({
            "a": pa.array(np.concatenate([ids[rows], pairs[:, 0]]), pa.int64()),
            "b": pa.array(np.concatenate([ids[rows], pairs[:, 1]]), pa.int64()),
            "links": pa.array(np.concatenate([counts, np.zeros(len(pairs), np.int64)]), pa.int64()),
        })
    return links


def similar_vectors(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings (vec_id, embedding, label)``.

    Vectors of one label are linked at a cosine of at least ``min_cosine``.
    ``n_links`` counts the other rows linked directly, copies included;
    ``component_id`` is the smallest id reachable and ``kept`` marks it. Rows
    with a null label or id, or a vector that is null, empty, zero or not
    finite, link with nothing. Other columns are ignored.
    """
    number = np.float32 if embeddings.schema["embedding"].dataType.elementType == FloatType() else np.float64
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    packed = F.when(usable, packed_vector(number)("embedding"))
    rows = stored(embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), "label", packed.alias("vector")).withColumn("digest", F.sha2("vector", 256)), "vectors")
    valid = rows.where("vector is not null")
    copies = stored(valid.groupBy("label", "digest").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")), "classes")
    firsts = valid.join(copies.select("id", "copies"), valid.vec_id == F.col("id")).dropDuplicates(["id"]).select("id", "label", "vector", "copies")

    leaves = stored(forest_leaves(firsts, number, min_cosine), "leaves")
    members = leaves.select("id", "leaves", F.explode("leaves").alias("leaf")).select(
        "id", "leaf", F.filter("leaves", lambda l: l < F.col("leaf")).alias("earlier"), F.lit(1).alias("weight"), F.lit(True).alias("asks")
    )
    grid = tiles(members, "leaf", "id", "weight", TILE_VECTORS).join(firsts.select("id", "vector", "copies"), "id")
    found = stored(
        grid.select("leaf", "tile_row", "tile_column", "query", "id", "earlier", "vector", "copies")
        .groupBy("leaf", "tile_row", "tile_column").applyInArrow(_links_in_tile(min_cosine, number), "a long, b long, links long"),
        "found",
    )
    counts = found.groupBy("a").agg(F.sum("links").alias("links"))
    groups = connected_components(found.where("a <> b").select("a", "b"))
    classes = copies.join(counts, copies.id == counts.a, "left").join(groups, copies.id == groups.node, "left").select(
        "label", "digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("component")
    )
    return rows.join(classes, ["label", "digest"], "left").select(
        "vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which embeddings are near copies of each other within their label?"""
    return similar_vectors(spark.read.parquet(table_path(sf_dir, "embeddings")))

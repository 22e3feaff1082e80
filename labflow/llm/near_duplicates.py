"""Near-duplicate documents by HyperMinHash sketches and exact comparison of shingle sets.

A document is the set of its distinct five-word shingles. Its sketch keeps,
for ``ROWS`` independent hash orders of ``BANDS`` buckets each, the smallest
hash per bucket as a count of leading zeros and ten bits of mantissa. Band i
joins bucket i of every order, so two documents meet in a band with
probability J^6: at a similarity of 0.85 all 24 bands fail for about one pair
in 100,000, at 0.80 for one in 1,500.

1. Documents with equal sets form one class; only its smallest id goes on.
2. In each band bucket, the member that shares most buckets with others leads.
   Members are compared with their leader only, so a bucket of n near copies
   costs n comparisons.
3. Buckets that hold more than one group after that are finished exactly:
   members outside the leader's group are compared with all members, in tiles
   of bounded size that return only the links that join groups.

Every link is confirmed on the full sets. No bucket is capped or skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.llm.shared import connected_components, stored, tiles
from labflow.sources.tables import table_path

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 85
ROWS = 6
BANDS = 24
MANTISSA_BITS = 10
VALUE_BITS = 40
# Shingles in one block of a tile: 8 bytes each, so a tile stays below a few MB.
BLOCK_SHINGLES = 100_000

_rng = np.random.default_rng(20240229)
ORDER_SEEDS = _rng.integers(1, 2**63, ROWS, dtype=np.uint64)
# Where a bucket takes its value from: itself, or if it is empty the first filled one of the others in this order.
BORROW_FROM = np.stack([np.append(own, _rng.permutation(np.delete(np.arange(BANDS), own))) for own in range(BANDS)])


def mixed(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit integers, one to one."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def shingle_set(text: bytes | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of an UTF-8 text.

    ASCII letters are lower-cased and words end at ASCII white space. A text
    with fewer words is one shingle; one without words has none.
    """
    found = text.lower().split() if text else []
    if not found:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(found, dtype=object), categorize=False)
    length = min(words, len(hashes))
    count = len(hashes) - length + 1
    out = np.full(count, length, np.uint64)
    for i in range(length):
        out = mixed(out + hashes[i : i + count])
    return np.unique(out)


def registers(shingles: np.ndarray) -> np.ndarray:
    """The sketch: one 16-bit register per bucket and hash order, bucket by bucket."""
    orders = mixed(shingles[None, :] ^ ORDER_SEEDS[:, None])
    bucket = ((orders >> np.uint64(40)) * np.uint64(BANDS)) >> np.uint64(24)
    orders = np.sort((bucket << np.uint64(VALUE_BITS)) | (orders & np.uint64(2**VALUE_BITS - 1)), axis=1)
    starts = np.arange(BANDS, dtype=np.uint64) << np.uint64(VALUE_BITS)
    least = np.empty((ROWS, BANDS), np.uint64)
    for row in range(ROWS):
        at = np.searchsorted(orders[row], starts)
        least[row] = orders[row][np.minimum(at, shingles.size - 1)] - starts
        filled = (at < shingles.size) & (least[row] < np.uint64(2**VALUE_BITS))
        if not filled.all():
            least[row] = least[row][BORROW_FROM[np.arange(BANDS), filled[BORROW_FROM].argmax(1)]]
    fraction, exponent = np.frexp(least.astype(np.float64))
    zeros = VALUE_BITS - exponent
    mantissa = np.maximum(0, (2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int64)
    return ((zeros << MANTISSA_BITS) | mantissa).astype(np.uint16).T


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from rows of registers, less the share that agrees by chance."""
    level = 0.5 ** np.arange(VALUE_BITS + 1)
    def reaches(size):
        per_bucket = np.maximum(1.0, size / BANDS)[:, None]
        below = 1 - (1 - level) ** per_bucket
        return below[:, :-1] - below[:, 1:]
    chance = (reaches(size_a) * reaches(size_b)).sum(1) / 2**MANTISSA_BITS
    return ((a == b).mean(1) - chance) / (1 - chance)


def similar_enough(common: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size_a + size_b - common)


def spanning_links(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Pairs (id, smallest id it reaches) that join what a matrix of links between two lists of ids joins."""
    top = np.iinfo(np.int64).max
    to_rows, to_columns = rows.copy(), columns.copy()
    while True:
        new_rows = np.minimum(to_rows, np.where(linked, to_columns[None, :], top).min(1, initial=top))
        new_columns = np.minimum(to_columns, np.where(linked, new_rows[:, None], top).min(0, initial=top))
        if (new_rows == to_rows).all() and (new_columns == to_columns).all():
            break
        to_rows, to_columns = new_rows, new_columns
    pairs = np.concatenate([np.stack([rows, to_rows], 1), np.stack([columns, to_columns], 1)])
    return np.unique(pairs[pairs[:, 0] != pairs[:, 1]], axis=0)


def common_counts(a: list[np.ndarray], b: list[np.ndarray], width: int = 16_384) -> np.ndarray:
    """Sizes of the intersections of every set of ``a`` with every set of ``b``."""
    shared = np.intersect1d(np.concatenate(a), np.concatenate(b))
    counts = np.zeros((len(a), len(b)))
    for start in range(0, shared.size, width):
        part = shared[start : start + width]
        def marks(sets):
            out = np.zeros((len(sets), part.size), np.float32)
            for i, s in enumerate(sets):
                lo, hi = np.searchsorted(s, [part[0], part[-1]])
                own = s[lo : hi + 1]
                at = np.minimum(np.searchsorted(part, own), part.size - 1)
                out[i, at[part[at] == own]] = 1
            return out
        counts += marks(a) @ marks(b).T
    return counts


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            shingles = shingle_set(text)
            sizes.append(shingles.size)
            digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest() if shingles.size else None)
            sketches.append(registers(shingles).tobytes() if shingles.size else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(sketches, pa.binary())],
            ["doc_id", "n_shingles", "digest", "registers"],
        )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t).tobytes() for t in batch.column(1).cast(pa.binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def _register_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, ROWS * BANDS)


def _likely(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, size_a, size_b = (batch.column(n) for n in ("registers_a", "registers_b", "size_a", "size_b"))
            size_a, size_b = size_a.to_numpy().astype(float), size_b.to_numpy().astype(float)
            got = estimated_similarity(_register_rows(a), _register_rows(b), size_a, size_b)
            least = percent / 100
            # Short texts fill few buckets, so their registers say less.
            independent = ROWS * np.minimum(BANDS, np.minimum(size_a, size_b))
            sure = got < least - 5 * np.sqrt(least * (1 - least) / independent)
            yield batch.select(["a", "b"]).filter(pa.array(~sure))
    return keep


def _confirmed(percent: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                common = np.intersect1d(a, b, assume_unique=True).size
                linked.append(bool(similar_enough(common, a.size, b.size, percent)))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return keep


def _joining_links(percent: int):
    def links(tile: pa.Table) -> pa.Table:
        query = tile.column("query").to_numpy(zero_copy_only=False)
        groups = tile.column("component").to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in tile.column("shingles").to_pylist()]
        rows, columns = np.flatnonzero(query), np.flatnonzero(~query)
        pairs = np.empty((0, 2), np.int64)
        if rows.size and columns.size:
            a, b = [sets[i] for i in rows], [sets[i] for i in columns]
            sizes = np.array([s.size for s in sets])
            linked = similar_enough(common_counts(a, b), sizes[rows][:, None], sizes[columns][None, :], percent)
            pairs = spanning_links(linked, groups[rows], groups[columns])
        return pa.table({"a": pa.array(pairs[:, 0], pa.int64()), "b": pa.array(pairs[:, 1], pa.int64())})
    return links


def near_duplicates(documents: DataFrame, percent: int = MIN_SIMILARITY_PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept)`` for every row of ``documents (doc_id, text)``.

    Documents are linked when their shingle sets overlap by at least
    ``percent`` percent of their union; ``component_id`` is the smallest id
    reachable through links and ``kept`` marks that document. Null, empty and
    blank texts have no shingles and stay on their own. Repeated rows of one
    id get the same answer. A row without an id links with nothing, has no
    component and is kept. Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(
        texts.mapInArrow(_sketches, "doc_id long, n_shingles long, digest binary, registers binary"), "sketches"
    )
    named = sketches.where("digest is not null and doc_id is not null")
    classes = stored(named.groupBy("digest").agg(F.min("doc_id").alias("id")), "classes")
    firsts = named.join(classes.select("id"), named.doc_id == F.col("id"), "left_semi").select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "registers"
    )
    width = 2 * ROWS
    band = lambda i: F.xxhash64(i, F.expr("registers").substr(i * width + 1, F.lit(width)))
    bands = firsts.select("id", "size", F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), band)).alias("bucket"))
    counts = bands.groupBy("bucket").agg(F.count("id").alias("members")).where("members > 1")
    shared = stored(bands.join(counts, "bucket"), "buckets")

    central = shared.groupBy("id").agg(F.sum("members").alias("met"))
    leaders = stored(
        shared.join(central, "id").groupBy("bucket").agg(F.max(F.struct("met", -F.col("id"))).alias("m"))
        .select("bucket", (-F.col("m.col2")).alias("leader")),
        "leaders",
    )
    pairs = shared.join(leaders, "bucket").where("id <> leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    side = lambda s: firsts.select(F.col("id").alias(s), F.col("size").alias(f"size_{s}"), F.col("registers").alias(f"registers_{s}"))
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_likely(percent), "a long, b long"), "likely")

    def shingles_of(ids: DataFrame) -> DataFrame:
        wanted = texts.join(ids, texts.doc_id == ids.id, "left_semi").dropDuplicates(["doc_id"])
        return stored(wanted.mapInArrow(_sets, "id long, shingles binary"), "shingles")

    sets = shingles_of(stored(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared"))
    with_sets = likely.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("set_a")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("shingles").alias("set_b")), "b"
    )
    links = stored(with_sets.mapInArrow(_confirmed(percent), "a long, b long"), "confirmed")
    groups = connected_components(links)

    group = F.coalesce("component", "id").alias("component")
    placed = shared.where("members > 2").join(groups.withColumnRenamed("node", "id"), "id", "left").select("bucket", "id", "size", group)
    led = leaders.join(groups, leaders.leader == groups.node, "left").select("bucket", F.coalesce("component", "leader").alias("led"))
    asked = stored(placed.join(led, "bucket").withColumn("asks", F.col("component") != F.col("led")).drop("led"), "placed")
    # Bands often hold the same members; one bucket of each such set is enough.
    open_buckets = (
        asked.groupBy("bucket").agg(
            F.max("asks").alias("open"), F.count("id").alias("n"), F.min("id").alias("least"),
            F.bit_xor(F.xxhash64("id")).alias("x"), F.bit_xor(F.xxhash64("id", F.lit(1))).alias("y"),
        )
        .where("open").groupBy("n", "least", "x", "y").agg(F.min("bucket").alias("bucket")).select("bucket")
    )
    unresolved = stored(asked.join(open_buckets, "bucket", "left_semi"), "unresolved")
    rest = shingles_of(stored(unresolved.select("id").distinct(), "unresolved-ids"))
    grid = tiles(unresolved, "bucket", "id", "size", BLOCK_SHINGLES).join(rest, "id")
    joined = stored(
        grid.select("bucket", "tile_row", "tile_column", "query", "component", "shingles")
        .groupBy("bucket", "tile_row", "tile_column").applyInArrow(_joining_links(percent), "a long, b long"),
        "joined",
    )
    groups = connected_components(links.unionByName(joined))

    members = sketches.join(classes, "digest", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "id", "doc_id"))
    return members.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which of each group to keep?"""
    return near_duplicates(spark.read.parquet(table_path(sf_dir, "documents")))

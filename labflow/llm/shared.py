"""Helpers shared by the text operators: stored intermediates, groups of linked ids, blocks of a group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.session import job_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the job's shared folder and read back.

    Later steps read the files instead of repeating the plan, survive lost
    executors, and let Spark choose joins by the measured size of the files.
    """
    spark = df.sparkSession
    path = job_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every id in ``links (a, b)``; the component is its smallest id.

    Each step merges every node into its smallest neighbour, follows that
    choice once more, and rewrites the links between the merged nodes. Links
    inside a merged node vanish, so the table shrinks until none is left.
    Minimums are folded before the shuffle, so a node with very many links
    costs one row per task.
    """
    pairs = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = links.where("a <> b").select(F.explode(pairs).alias("p")).select("p.a", "p.b").distinct()
    links = stored(both, "links")
    labels = links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    while not links.isEmpty():
        smallest = links.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to"))
        smallest = stored(smallest, "smallest")
        onward = smallest.select(F.col("a").alias("to"), F.col("to").alias("end"))
        merged = stored(smallest.join(onward, "to").select("a", "end"), "merged")
        labels = (
            labels.join(merged, labels.component == merged.a, "left")
            .select("node", F.coalesce("end", "component").alias("component"))
        )
        labels = stored(labels, "labels")
        other = merged.select(F.col("a").alias("b"), F.col("end").alias("end_b"))
        moved = links.join(merged, "a").join(other, "b").where("end <> end_b")
        links = stored(moved.select(F.col("end").alias("a"), F.col("end_b").alias("b")).distinct(), "links")
    return labels


def tiles(members: DataFrame, key: str, row_id: str, weight: str, capacity: int) -> DataFrame:
    """Rows copied to the tiles in which a group's rows meet, a bounded number at a time.

    ``members`` has one row per group ``key`` and ``row_id``, the row's
    ``weight`` and a boolean ``asks``. Groups are cut into blocks of about
    ``capacity`` weight; every block of rows meets every block of asking rows
    in a tile ``(key, tile_row, tile_column)`` of its own. ``query`` marks the
    asking side. An ordinary group is a single tile.
    """
    blocks = lambda total: F.greatest(F.lit(1), F.ceil(total / capacity)).cast("int")
    sizes = members.groupBy(key).agg(
        blocks(F.sum(weight)).alias("_rows"),
        blocks(F.coalesce(F.sum(F.when(F.col("asks"), F.col(weight))), F.lit(0))).alias("_columns"),
    )
    placed = members.join(sizes, key)
    block = lambda n: F.pmod(F.xxhash64(row_id), F.col(n)).cast("int")
    targets = placed.select(
        *members.columns,
        F.lit(False).alias("query"),
        block("_rows").alias("tile_row"),
        F.explode(F.sequence(F.lit(0), F.col("_columns") - 1)).alias("tile_column"),
    )
    queries = placed.where("asks").select(
        *members.columns,
        F.lit(True).alias("query"),
        F.explode(F.sequence(F.lit(0), F.col("_rows") - 1)).alias("tile_row"),
        block("_columns").alias("tile_column"),
    )
    return targets.unionByName(queries)

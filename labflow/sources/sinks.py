"""Writing tables so that reruns and replays are safe.

Batch-versioned tables carry a ``lote`` column and are partitioned by it.
A batch writes only its own partition with dynamic partition overwrite, so
replaying a batch after a failure replaces exactly what the failed attempt
may have written, and a reader can ignore the batches at or after a given
one. Folders are only written under paths the caller names.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_COLUMN = "lote"
# Takes less space than Spark's default, for tables that are written once and read often.
CODEC = "zstd"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table at ``path``, or, with ``partition_by``, replace only the partitions ``df`` has.

    Without partitions an existing table is an error rather than replaced, so
    a job never deletes data it did not write; with partitions, only the
    partitions present in ``df`` are rewritten and the others stay as they are.
    """
    if partition_by:
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("compression", CODEC)
            .partitionBy(*partition_by)
            .parquet(path)
        )
    else:
        df.write.mode("errorifexists").option("compression", CODEC).parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add ``df``'s rows as new files; existing files are not touched."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as batch ``batch_id`` of a batch-versioned table, replacing that batch only."""
    (
        df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH_COLUMN)
        .parquet(path)
    )


def with_batch_column(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType(), True)])


def read_batches(
    spark: SparkSession, path: str, schema: T.StructType, before: int | None = None
) -> DataFrame:
    """Rows of a batch-versioned table, optionally only of batches before ``before``.

    A table that has not been written yet reads as empty.
    """
    full = with_batch_column(schema)
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException:
        df = spark.createDataFrame([], full)
    if before is not None:
        df = df.where(F.col(BATCH_COLUMN) < F.lit(int(before)))
    return df

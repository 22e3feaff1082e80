"""Streams of result corrections: change log, accumulated links, current values, hourly counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from labflow.operators.corrections import accumulated_links, current_results
from labflow.schemas import TABLES
from labflow.sources.sinks import BATCH_COLUMN, read_batches, write_batch
from labflow.sources.tables import conform_columns, read_table
from labflow.streaming.common import start

CHANGES_SCHEMA = TABLES["cambio_resultado"].schema
HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("hora", T.TimestampType()),
        T.StructField("n_correcciones", T.LongType()),
        T.StructField("n_resultados", T.LongType()),
    ]
)


def first_deliveries(stream: DataFrame) -> DataFrame:
    """Arriving corrections, each ``seq`` passed on once however often it is redelivered.

    The sequence numbers seen so far live in the streaming state store, so a
    micro-batch looks up only its own; no watermark, so a correction of any
    age still counts.
    """
    return conform_columns(stream, TABLES["cambio_resultado"]).dropDuplicates(["seq"])


class CorrectionsWriter:
    """Keeps every correction that arrives and merges them when results or links are read.

    A micro-batch writes only its own rows, whatever is stored already. Unknown
    results and superseded corrections are told apart in the merge, so arrival
    order and replays don't matter.
    """

    def __init__(self, out: str, tables_path: str):
        self.tables_path = tables_path
        self.log_path = f"{out}/cambio_resultado"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, self.log_path, batch_id)

    def _merged(self, spark: SparkSession, merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
        return merge(read_table(spark, self.tables_path, "resultado"), read_batches(spark, self.log_path, CHANGES_SCHEMA))

    def links(self, spark: SparkSession) -> DataFrame:
        """The links of the stored values and of every correction so far."""
        return self._merged(spark, accumulated_links)

    def current_results(self, spark: SparkSession) -> DataFrame:
        """Stored results with their latest streamed correction applied."""
        return self._merged(spark, current_results)


def stream_corrections(
    stream: DataFrame, out: str, tables_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    writer = CorrectionsWriter(out, tables_path)
    return start(first_deliveries(stream), writer, checkpoint, available_now)


class HourlyWriter:
    """Logs distinct corrections by arrival day and republishes the hours a batch touches.

    The log is partitioned by arrival day and batch. A micro-batch collects
    the days it touches (bounded by the calendar) and reads only those
    partitions to recount its hours, so its cost follows the days it covers,
    not the length of the history.
    """

    def __init__(self, out: str):
        self.log_path = f"{out}/cambio_resultado_por_dia"
        self.hourly_path = f"{out}/por_hora"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("seq", "id_resultado", "recibido_en").withColumn("hora", _hour()).withColumn(
            "dia", F.to_date("hora")
        ).persist()
        try:
            days = [r[0] for r in new.select("dia").distinct().collect()]
            # One file per arrival day of the batch, however the batch is split.
            (
                new.repartition("dia")
                .withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("dia", BATCH_COLUMN)
                .parquet(self.log_path)
            )
            if not days:
                return
            logged = spark.read.parquet(self.log_path).where(F.col("dia").isin(days))
            touched = new.select("hora").distinct()
            counts = hourly_counts(logged.join(touched, "hora", "left_semi"))
            write_batch(counts, self.hourly_path, batch_id)
        finally:
            new.unpersist()

    def counts(self, spark: SparkSession) -> DataFrame:
        published = read_batches(spark, self.hourly_path, HOURLY_SCHEMA)
        latest = published.groupBy("hora").agg(
            F.max(F.struct(BATCH_COLUMN, "n_correcciones", "n_resultados")).alias("_c")
        )
        return latest.select("hora", "_c.n_correcciones", "_c.n_resultados")


def _hour() -> F.Column:
    """Arrival time truncated to the hour in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(F.col("recibido_en"))
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600)))


def hourly_counts(changes: DataFrame) -> DataFrame:
    """Distinct corrections and corrected results per arrival hour."""
    if "hora" not in changes.columns:
        changes = changes.withColumn("hora", _hour())
    per_result = changes.groupBy("hora", "id_resultado").agg(F.count_distinct("seq").alias("_n"))
    return per_result.groupBy("hora").agg(
        F.sum("_n").cast("long").alias("n_correcciones"), F.count(F.lit(1)).alias("n_resultados")
    )


def stream_corrections_per_hour(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start(first_deliveries(stream), HourlyWriter(out), checkpoint, available_now)

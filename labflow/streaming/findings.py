"""A live list of open findings, kept from two streams: results and their corrections.

Two streaming jobs follow each other. The first keeps the current values of
every result, whichever of its rows comes first, and writes down for each
change where the result now counts and where it no longer does. The second
keeps the results of every patient and biomarker in its state store and writes
the latest one wherever a change arrives. Neither reads what was stored before.

Every row carries the batch that it comes from, and the highest batch wins, so
order of arrival, replays and restarts don't matter.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from labflow.functions.status import is_out_of_range, result_status
from labflow.operators.corrections import VALUE_COLUMNS
from labflow.operators.results import RESULT_COLUMNS
from labflow.schemas import TABLES
from labflow.session import DEFAULT_CONF
from labflow.sources.sinks import BATCH_COLUMN, read_batches, with_batch_column, write_batch
from labflow.sources.tables import conform_columns, read_table
from labflow.streaming.common import start

# The results of one patient and biomarker are kept in this many parts, so that a new result
# touches only a small part of a hot pair and several tasks share it.
PARTS = 256
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"

PLACE = T.StructType().add("id_paciente", "long").add("id_biomarcador", "long")
FINDING = T.StructType().add("fecha_estudio", "date").add("id_resultado", "long").add("valor_resultado", "float").add("estado", "string")
PLACED_SCHEMA = T.StructType([*PLACE, *FINDING])
LATEST_SCHEMA = T.StructType([*PLACE, T.StructField("parte", T.IntegerType()), *FINDING])


def current_values(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Per result id its current values, whether the result itself has arrived, and all patients and biomarkers it was stored under."""
    arrived = conform_columns(results, TABLES["resultado"]).select(F.lit(None).cast("long").alias("seq"), *RESULT_COLUMNS)
    rows = arrived.unionByName(conform_columns(changes, TABLES["cambio_resultado"]).select("seq", *RESULT_COLUMNS))
    return rows.groupBy("id_resultado").agg(
        F.bool_or(F.col("seq").isNull()).alias("arrived"),
        # A null ``seq`` is the lowest.
        F.max(F.struct("seq", *VALUE_COLUMNS)).alias("now"),
        F.collect_set(F.struct(*PLACE.names)).alias("places"),
    )


def latest_results(placed: DataFrame) -> DataFrame:
    """Per part of a patient and biomarker the latest result that counts there, or nulls; ties of a day go to the larger id."""
    part = F.pmod(F.xxhash64("id_resultado"), F.lit(PARTS)).cast("int")
    kept = placed.withColumn("parte", part).groupBy(*PLACE.names, "parte").agg(
        F.sort_array(F.collect_list(F.struct("id_resultado", BATCH_COLUMN, "fecha_estudio", "valor_resultado", "estado"))).alias("_kept")
    )
    # Of each result only the row of its highest batch holds; it is the last one before the next result.
    counting = F.expr("filter(_kept, (x, i) -> x.fecha_estudio is not null and not (get(_kept, i + 1).id_resultado <=> x.id_resultado))")
    findings = F.transform(counting, lambda x: F.struct(*(x[name].alias(name) for name in FINDING.names)))
    return kept.select(*PLACE.names, "parte", F.array_max(findings).alias("_latest")).select(*PLACE.names, "parte", "_latest.*")


class OpenFindings:
    """The list under ``out``; patients and studies are read from ``tables_path`` when results arrive."""

    def __init__(self, out: str, tables_path: str):
        self.tables_path = tables_path
        self.placed_path, self.latest_path = f"{out}/ubicados", f"{out}/ultimos"
        self.checkpoints = f"{out}/_ubicados", f"{out}/_ultimos"

    @staticmethod
    def _start(kept: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool) -> StreamingQuery:
        # Every result stays in the state, so it belongs on disk; a query keeps the setting that it started with.
        conf = kept.sparkSession.conf
        before = conf.get(STATE_STORE, None)
        conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
        try:
            return start(kept, handler, checkpoint, available_now, output_mode="update")
        finally:
            conf.set(STATE_STORE, before) if before else conf.unset(STATE_STORE)

    def _place(self, batch: DataFrame, batch_id: int) -> None:
        """Write changed results to every place they were ever in, without a date where they don't count any more."""
        spark = batch.sparkSession
        patients = read_table(spark, self.tables_path, "paciente").select("id_paciente", F.lit(True).alias("_known")).distinct()
        studies = read_table(spark, self.tables_path, "estudio").select("id_estudio", "fecha_estudio").dropDuplicates(["id_estudio"])
        changed = batch.where("arrived").select("id_resultado", "places", "now.*")
        changed = changed.join(studies, "id_estudio", "left").join(patients, "id_paciente", "left")
        changed = changed.withColumn("estado", result_status()).withColumn("_place", F.explode("places"))
        here = F.col("_place") == F.struct(*PLACE.names)
        counts = here & F.col("_known") & F.col("valor_resultado").isNotNull() & ~F.isnan("valor_resultado")
        rows = changed.select("_place.*", F.when(counts, F.col("fecha_estudio")).alias("fecha_estudio"), *FINDING.names[1:])
        write_batch(rows, self.placed_path, batch_id)

    def follow_results(self, results: DataFrame, changes: DataFrame, available_now: bool = True) -> StreamingQuery:
        """Start the first job, from the streams of results and corrections."""
        return self._start(current_values(results, changes), self._place, self.checkpoints[0], available_now)

    def follow_places(self, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
        """Start the second job, from what the first one writes; that must have written a batch before."""
        placed = spark.readStream.schema(with_batch_column(PLACED_SCHEMA)).option("ignoreMissingFiles", "true").parquet(self.placed_path)
        return self._start(latest_results(placed), lambda batch, n: write_batch(batch, self.latest_path, n), self.checkpoints[1], available_now)

    def read(self, spark: SparkSession) -> DataFrame:
        """The open findings: the latest result of every patient and biomarker, if it is low or high."""
        written = read_batches(spark, self.latest_path, LATEST_SCHEMA)
        parts = written.groupBy(*PLACE.names, "parte").agg(F.max(F.struct(BATCH_COLUMN, F.struct(*FINDING.names).alias("found"))).alias("_last"))
        latest = parts.where("_last.found.fecha_estudio is not null").groupBy(*PLACE.names).agg(F.max("_last.found").alias("_found"))
        return latest.where(is_out_of_range(F.col("_found.estado"))).select(
            *PLACE.names, "_found.id_resultado", "_found.fecha_estudio", "_found.valor_resultado", "_found.estado"
        )

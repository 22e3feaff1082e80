"""Stream of uploaded CSV lines: typed rows of the four layouts and the quarantine.

Every line is classified on its own content, so a micro-batch needs nothing
from earlier batches; each batch writes its own partition of each output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labflow.sources import csv_lines
from labflow.sources.sinks import BATCH_COLUMN, write_batch
from labflow.streaming.common import start

OUTPUTS = ("paciente", "estudio", "resultado", "recomendacion")


class CsvLinesWriter:
    def __init__(self, out: str):
        self.out = out

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        classified = csv_lines.classify_lines(batch).persist()
        try:
            for name in OUTPUTS:
                write_batch(csv_lines.LOADERS[name](classified), self.path(name), batch_id)
            write_batch(csv_lines.quarantine(classified), self.path("cuarentena"), batch_id)
        finally:
            classified.unpersist()

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.path(name)).drop(BATCH_COLUMN)


def stream_csv_ingest(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    return start(stream, CsvLinesWriter(out), checkpoint, available_now)

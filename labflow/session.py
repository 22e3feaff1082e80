"""Spark session settings and the shared working folder of a job."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for. Adaptive execution coalesces small shuffle
# partitions, splits skewed join partitions (hot patients) and turns joins
# whose measured side is small into broadcasts at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming de-duplication keeps every id seen; RocksDB keeps that state
    # on local disk with checkpointed changelogs instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Checkpoint files are removed once the DataFrames that wrote them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Target size of one task's input, for scans and shuffles alike.
TASK_BYTES = 256 * 1024 * 1024
# Upper bound of shuffle partitions; adaptive execution coalesces from there.
MAX_SHUFFLE_PARTITIONS = 100_000


def scaled_conf(input_bytes: int, cores: int) -> dict[str, str]:
    """Settings sized for a run over ``input_bytes`` of Parquet on ``cores`` cores.

    Scans split files into tasks of about ``TASK_BYTES``. The shuffle starts
    with enough partitions for tasks of that size (at least two waves of the
    cores) and adaptive execution coalesces small ones and splits skewed ones,
    so a partition fits in executor memory at any scale. For 100 TB on 8,000
    cores this gives 100,000 shuffle partitions before coalescing.
    """
    partitions = max(2 * cores, min(MAX_SHUFFLE_PARTITIONS, -(-input_bytes // TASK_BYTES)))
    return {
        "spark.sql.files.maxPartitionBytes": str(TASK_BYTES),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TASK_BYTES),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * TASK_BYTES),
    }


def build_session(master: str | None = None, app_name: str = "labflow", **conf: str) -> SparkSession:
    """A session with the defaults above; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` as the cluster sets it. Only
    where a local run has none is a fresh local folder created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to storage that all executors share")
        root = tempfile.mkdtemp(prefix="labflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back.

    Cuts the lineage, so later actions neither recompute the plan nor see
    different rows if an input changes meanwhile; survives executor loss.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

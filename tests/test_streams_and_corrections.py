"""Correction modes on the seed results, and streams against their batch equivalents."""

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

import seed
from labflow.operators import corrections
from labflow.schemas import TABLES


def _change(spark, rows):
    """Corrections as (seq, id_resultado, value, max) over the seed results."""
    by_id = {r[0]: r for r in seed.RESULTS}
    full = []
    for seq, rid, value, hi in rows:
        base = by_id.get(rid, (rid, 1, 1, 1, 0.0, 60.0, 150.0))
        full.append((seq, rid, base[1], base[2], base[3], value, base[5], hi if hi is not None else base[6], None))
    schema = TABLES["cambio_resultado"].schema
    df = spark.createDataFrame(full, schema)
    return df.withColumn("recibido_en", F.to_timestamp(F.lit("2026-01-01 00:00:00")) + F.expr("make_interval(0,0,0,0,0,0,seq)"))


CORRECTION_CASES = [
    ([(1, 2, 15.0, None)], {2: {1}}, {2: {1}}),
    ([(1, 2, 100.0, None)], {2: {1}}, {2: set()}),
    ([(1, 2, 400.0, None)], {2: {1, 2}}, {2: {2}}),
    ([(1, 4, 8.0, None), (2, 4, 5.0, None)], {4: {2}}, {4: set()}),
    ([(1, 4, 4.0, 3.5)], {4: {2}}, {4: {2}}),
    ([(1, 99, 500.0, None)], {}, {}),
]


def test_latest_correction_wins_whatever_the_arrival_order(spark):
    results = seed.seed_tables(spark)["resultado"]
    ch = _change(spark, [(5, 2, 20.0, None), (3, 2, 310.0, None)])
    ch = ch.withColumn("recibido_en", F.when(F.col("seq") == 5, F.to_timestamp(F.lit("2026-01-01"))).otherwise(
        F.to_timestamp(F.lit("2026-02-01"))))
    cur = {r["id_resultado"]: (r["valor_resultado"], r["ultimo_seq"]) for r in corrections.current_results(results, ch).collect()}
    assert cur[2] == (20.0, 5)
    hist = corrections.correction_history(results, ch).collect()[0]
    assert (hist["n_correcciones"], hist["n_tardias"], hist["estado_actual"]) == (2, 1, "Bajo")


def _staged_files(df, folder, parts):
    staging = folder + "_staging"
    df.repartition(parts).write.mode("overwrite").parquet(staging)
    return sorted(glob.glob(os.path.join(staging, "part-*.parquet")))


def _release(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, os.path.basename(f)))

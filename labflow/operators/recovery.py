"""How long findings last: episodes out of range, and a Kaplan-Meier estimate of those not yet recovered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labflow.functions.status import NORMAL, is_out_of_range
from labflow.operators.analytics import measured_sequence
from labflow.operators.sequences import crowded, sequence_steps


def episodes(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Per patient and biomarker, every run of results out of range: ``estado_inicial``, ``dias`` and ``recuperado``.

    A run ends with the next normal result. One without is open and lasts until
    the last result seen.
    """
    steps = sequence_steps(
        measured_sequence(results, studies), group=["id_paciente", "id_biomarcador"], order=["fecha_estudio", "id_resultado"],
        chunk=["fecha_estudio"], weights={"_normals": F.col("estado") == NORMAL}, cut=crowded(results, "id_paciente"),
    )
    out = is_out_of_range()
    # A normal result ends the run that follows the normal results before it.
    run = F.when(out, F.col("_normals")).otherwise(F.col("_normals") - 1)
    runs = steps.groupBy("id_paciente", "id_biomarcador", run.alias("_run")).agg(
        F.min(F.when(out, F.struct("fecha_estudio", "id_resultado", "estado"))).alias("_first"),
        F.max(F.when(out, F.col("fecha_estudio"))).alias("_last"),
        F.min(F.when(~out, F.col("fecha_estudio"))).alias("_normal"),
    )
    return runs.where("_first IS NOT NULL").select(
        "id_paciente", "id_biomarcador", F.col("_first.estado").alias("estado_inicial"),
        F.datediff(F.coalesce("_normal", "_last"), "_first.fecha_estudio").alias("dias"), F.col("_normal").isNotNull().alias("recuperado"),
    )


def recovery_curve(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Per biomarker and first status, the estimated share of findings that last longer than ``dias``."""
    group = ["id_biomarcador", "estado_inicial"]
    # From here on a group has one row per duration, so the calendar bounds it.
    ended = episodes(results, studies).groupBy(*group, "dias").agg(F.count("*").alias("_n"), F.count_if("recuperado").alias("n_recuperados"))
    longer = Window.partitionBy(*group).orderBy(F.desc("dias"))
    shorter = Window.partitionBy(*group).orderBy("dias")
    at_risk = ended.withColumn("n_en_riesgo", F.sum("_n").over(longer)).where("n_recuperados > 0")
    # The product as a sum of logarithms; it is zero from where all at risk recover.
    left = F.when(F.col("n_recuperados") < F.col("n_en_riesgo"), F.log1p(-F.col("n_recuperados") / F.col("n_en_riesgo")))
    none_left = F.max(left.isNull()).over(shorter)
    return at_risk.select(
        *group, "dias", "n_en_riesgo", "n_recuperados",
        F.when(none_left, F.lit(0.0)).otherwise(F.exp(F.sum(left).over(shorter))).alias("sin_recuperar"),
    )

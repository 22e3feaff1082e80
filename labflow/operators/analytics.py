"""Trends and per-patient histories over the classified results.

Counts are folded with partial aggregates before any shuffle, so a hot
biomarker or patient costs one partial row per task. Results are
de-duplicated on their id before counting, which makes plain counts exact
and avoids the row expansion of several distinct counts. Per-patient
sequences use :mod:`labflow.operators.sequences`, which never gathers a
whole patient in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from labflow.functions.dates import age_years
from labflow.functions.status import HIGH, LOW, MISSING, is_out_of_range, result_status
from labflow.functions.text import normalize_sex, normalized_text
from labflow.operators.results import RESULT_COLUMNS, distinct_results, join_studies
from labflow.operators.sequences import crowded, sequence_steps


def classified_results(results: DataFrame) -> DataFrame:
    """Distinct results with ``estado``."""
    return distinct_results(results.select(*RESULT_COLUMNS)).withColumn("estado", result_status())


def dated_results(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Distinct results with status whose study exists and has a date, with ``fecha_estudio``.

    Results that come with ``estado`` keep it.
    """
    s = studies.select("id_estudio", "fecha_estudio").where(F.col("fecha_estudio").isNotNull())
    if "estado" in results.columns:
        return join_studies(results.select(*RESULT_COLUMNS, "estado"), s)
    joined = join_studies(results.select(*RESULT_COLUMNS), s)
    return joined.withColumn("estado", result_status())


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def out_of_range_rate_by_biomarker(results: DataFrame, biomarkers: DataFrame) -> DataFrame:
    """Per biomarker with results: counts by status and the share out of range."""
    b = biomarkers.select("id_biomarcador", "nombre_biomarcador")
    counts = classified_results(results).groupBy("id_biomarcador").agg(
        F.count(F.lit(1)).alias("n_resultados"),
        _count_if(F.col("estado") == LOW).alias("n_bajo"),
        _count_if(F.col("estado") == HIGH).alias("n_alto"),
        _count_if(F.col("estado") == MISSING).alias("n_null"),
    )
    return counts.join(b, "id_biomarcador").select(
        "id_biomarcador",
        "nombre_biomarcador",
        "n_resultados",
        "n_bajo",
        "n_alto",
        "n_null",
        ((F.col("n_bajo") + F.col("n_alto")) / F.col("n_resultados")).cast("double").alias("tasa_fuera"),
    )


def monthly_status_counts(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Results per calendar month of the study date and status."""
    return (
        dated_results(results, studies)
        .groupBy(F.trunc("fecha_estudio", "month").alias("mes"), "estado")
        .agg(F.count(F.lit(1)).alias("n_resultados"))
    )


def status_by_study_type(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Out-of-range counts per study type, with spelling variants merged.

    Results are folded per study first; only one row per study meets the
    study table, where the type is normalised.
    """
    per_study = classified_results(results).groupBy("id_estudio").agg(
        F.count(F.lit(1)).alias("_n"), _count_if(is_out_of_range()).alias("_fuera")
    )
    typed = studies.select("id_estudio", normalized_text("tipo_estudio").alias("tipo_normalizado"))
    return (
        per_study.join(typed, "id_estudio")
        .groupBy("tipo_normalizado")
        .agg(
            F.count(F.lit(1)).alias("n_estudios"),
            F.sum("_n").cast("long").alias("n_resultados"),
            F.sum("_fuera").cast("long").alias("n_fuera"),
        )
    )


def age_band(age) -> F.Column:
    """'0-9', '10-19', ... '80-89', '90+'; null for a null or negative age."""
    lo = (F.floor(age / 10) * 10).cast("int")
    return (
        F.when(age.isNull() | (age < 0), F.lit(None).cast("string"))
        .when(age >= 90, F.lit("90+"))
        .otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
    )


def condition_prevalence_by_age_sex(
    patients: DataFrame, results: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """Share of patients with a linked condition, by ten-year age band and sex."""
    flagged = (
        results.select("id_paciente", result_status().alias("estado"))
        .where(is_out_of_range())
        .select("id_paciente")
        .distinct()
        .withColumn("_con", F.lit(1))
    )
    p = patients.select(
        "id_paciente",
        age_band(age_years("fecha_nacimiento", as_of)).alias("banda_edad"),
        normalize_sex("sexo").alias("sexo"),
    )
    return (
        p.join(flagged, "id_paciente", "left")
        .groupBy("banda_edad", "sexo")
        .agg(F.count(F.lit(1)).alias("n_pacientes"), F.count("_con").alias("n_con_condicion"))
        .withColumn("proporcion", (F.col("n_con_condicion") / F.col("n_pacientes")).cast("double"))
    )


def latest_result_per_biomarker(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Each patient's latest result per biomarker by study date; ties to the larger id."""
    latest = dated_results(results, studies).groupBy("id_paciente", "id_biomarcador").agg(
        F.max(F.struct("fecha_estudio", "id_resultado", "valor_resultado", "estado")).alias("_l")
    )
    return latest.select(
        "id_paciente",
        "id_biomarcador",
        F.col("_l.id_resultado").alias("id_resultado"),
        F.col("_l.fecha_estudio").alias("fecha_estudio"),
        F.col("_l.valor_resultado").alias("valor_resultado"),
        F.col("_l.estado").alias("estado"),
    )


def measured_sequence(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Dated results with a usable value, for per-patient, per-biomarker sequences."""
    v = F.col("valor_resultado")
    return dated_results(results, studies).where(v.isNotNull() & ~F.isnan(v))


_SEQ_GROUP = ["id_paciente", "id_biomarcador"]
_SEQ_ORDER = ["fecha_estudio", "id_resultado"]


def result_deltas(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Change of each result from the same patient's previous result for the biomarker."""
    seq = sequence_steps(
        measured_sequence(results, studies),
        group=_SEQ_GROUP,
        order=_SEQ_ORDER,
        chunk=["fecha_estudio"],
        carry=["id_resultado", "fecha_estudio", "valor_resultado"],
        cut=crowded(results, "id_paciente"),
    )
    return seq.where(F.col("prev_id_resultado").isNotNull()).select(
        "id_resultado",
        "id_paciente",
        "id_biomarcador",
        F.col("prev_id_resultado").alias("id_resultado_anterior"),
        F.datediff("fecha_estudio", "prev_fecha_estudio").cast("int").alias("dias"),
        (F.col("valor_resultado").cast("double") - F.col("prev_valor_resultado").cast("double")).alias("delta"),
    )


def persistent_out_of_range(results: DataFrame, studies: DataFrame, min_run: int = 3) -> DataFrame:
    """Patients with ``min_run`` or more consecutive out-of-range results for a biomarker.

    Positions and the running count of out-of-range results give each run
    a constant ``pos - count`` label; runs are then plain aggregates.
    """
    seq = sequence_steps(
        measured_sequence(results, studies),
        group=_SEQ_GROUP,
        order=_SEQ_ORDER,
        chunk=["fecha_estudio"],
        weights={"_n_fuera": is_out_of_range().cast("long")},
        cut=crowded(results, "id_paciente"),
    )
    runs = (
        seq.where(is_out_of_range())
        .withColumn("_run", F.col("pos") - F.col("_n_fuera"))
        .groupBy(*_SEQ_GROUP, "_run")
        .agg(F.count(F.lit(1)).alias("racha"), F.min(F.struct("pos", "fecha_estudio")).alias("_start"))
    )
    best = runs.groupBy(*_SEQ_GROUP).agg(
        F.max(F.struct("racha", (-F.col("_start.pos")).alias("_earliest"), F.col("_start.fecha_estudio").alias("desde"))).alias("_b")
    )
    return best.select(
        *_SEQ_GROUP,
        F.col("_b.racha").cast("int").alias("racha"),
        F.col("_b.desde").alias("desde"),
    ).where(F.col("racha") >= min_run)


def first_out_of_range(results: DataFrame, studies: DataFrame) -> DataFrame:
    """First out-of-range study date per patient and biomarker, and how many there were."""
    return (
        dated_results(results, studies)
        .where(is_out_of_range())
        .groupBy(*_SEQ_GROUP)
        .agg(F.min("fecha_estudio").alias("primera_fecha"), F.count(F.lit(1)).alias("n_fuera"))
    )


def time_between_studies(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Per patient with two or more study dates: count, mean and longest gap in days.

    A patient's distinct study dates are bounded by the calendar, so the
    per-patient window over them stays small whatever the number of results.
    """
    s = studies.select("id_estudio", "fecha_estudio").where(F.col("fecha_estudio").isNotNull())
    dates = (
        results.select("id_paciente", "id_estudio")
        .join(s, "id_estudio")
        .select("id_paciente", "fecha_estudio")
        .distinct()
    )
    w = Window.partitionBy("id_paciente").orderBy("fecha_estudio")
    gaps = dates.withColumn("_gap", F.datediff("fecha_estudio", F.lag("fecha_estudio").over(w)))
    agg = gaps.groupBy("id_paciente").agg(
        F.count(F.lit(1)).alias("n_fechas"),
        F.min("fecha_estudio").alias("_first"),
        F.max("fecha_estudio").alias("_last"),
        F.max("_gap").cast("int").alias("brecha_max"),
    )
    return agg.where(F.col("n_fechas") >= 2).select(
        "id_paciente",
        "n_fechas",
        (F.datediff("_last", "_first") / (F.col("n_fechas") - 1)).cast("double").alias("brecha_media"),
        "brecha_max",
    )


def top_biomarkers_out_of_range(results: DataFrame, biomarkers: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` catalogue biomarkers with the most out-of-range results, ranked."""
    counts = (
        classified_results(results)
        .where(is_out_of_range())
        .groupBy("id_biomarcador")
        .agg(F.count(F.lit(1)).alias("n_fuera"))
    )
    named = counts.join(
        biomarkers.select("id_biomarcador", "nombre_biomarcador"), "id_biomarcador"
    )
    # The ranking runs over one row per biomarker, so a single ordered
    # partition is cheap; the limit is the report's purpose.
    top = named.orderBy(F.col("n_fuera").desc(), F.col("id_biomarcador").asc()).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.col("n_fuera").desc(), F.col("id_biomarcador").asc())).alias("puesto"),
        "id_biomarcador",
        "nombre_biomarcador",
        "n_fuera",
    )


def study_panel(results: DataFrame) -> DataFrame:
    """One row per study and patient, mapping each biomarker to its value.

    When a biomarker repeats in a panel the largest result id wins. A panel
    holds at most one entry per biomarker, so the collected map is bounded
    by the biomarker catalogue. Copies are dropped from results sorted by panel
    and biomarker, so a task holds them once for both steps.
    """
    measured = ["id_estudio", "id_paciente", "id_biomarcador"]
    r = distinct_results(results.select(*RESULT_COLUMNS).repartition("id_resultado"), *measured)
    per_biomarker = r.groupBy(*measured).agg(
        F.max(F.struct("id_resultado", "valor_resultado")).alias("_v"), F.count(F.lit(1)).alias("_n")
    )
    return per_biomarker.groupBy("id_estudio", "id_paciente").agg(
        F.map_from_entries(
            F.collect_list(F.struct("id_biomarcador", F.col("_v.valor_resultado").alias("valor_resultado")))
        ).alias("valores"),
        F.sum("_n").cast("long").alias("n_resultados"),
    )

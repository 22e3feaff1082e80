"""Derived tables: the results fact table, units, categories and per-patient recommendations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from labflow.functions.status import default_condition, result_status
from labflow.operators.keys import assign_keys_above
from labflow.operators.results import RESULT_COLUMNS, join_studies

FACT_COLUMNS = [
    "id_hecho",
    "id_paciente",
    "id_estudio",
    "id_biomarcador",
    "valor_resultado",
    "diferencia_min",
    "diferencia_max",
    "fecha_estudio",
]


def result_facts(results: DataFrame, studies: DataFrame) -> DataFrame:
    """One fact per distinct result whose study exists, with distances to both bounds.

    Distances are single-precision differences, null when the bound or the
    value is null; NaN propagates. ``id_hecho`` is the result id.
    """
    s = studies.select("id_estudio", "fecha_estudio")
    v = F.col("valor_resultado").cast("float")
    return join_studies(results.select(*RESULT_COLUMNS), s).select(
        F.col("id_resultado").alias("id_hecho"),
        "id_paciente",
        "id_estudio",
        "id_biomarcador",
        "valor_resultado",
        (v - F.col("rango_min").cast("float")).cast("float").alias("diferencia_min"),
        (v - F.col("rango_max").cast("float")).cast("float").alias("diferencia_max"),
        "fecha_estudio",
    )


def recommendation_category_names(links: DataFrame) -> DataFrame:
    """The categories that recommendations are linked to; their names are not delivered, so they are null."""
    return links.select("id_categoria_reco").distinct().withColumn("nombre_categoria", F.lit(None).cast("string"))


def unit_dimension(biomarkers: DataFrame) -> DataFrame:
    """The distinct stored units, numbered 1, 2, ... in code-point order of the text."""
    units = biomarkers.select(F.col("unidad_medida").alias("nombre_unidad")).where(
        F.col("nombre_unidad").isNotNull()
    ).distinct()
    # Spark compares strings by their UTF-8 bytes, which orders them by code
    # point. The units come from the biomarker catalogue, a few dozen values,
    # so numbering them in one ordered partition is fine.
    return units.select(
        F.row_number().over(Window.orderBy("nombre_unidad")).cast("long").alias("id_unidad"),
        "nombre_unidad",
    )


def biomarker_categories(biomarkers: DataFrame, links: DataFrame, categories: DataFrame) -> DataFrame:
    """Each biomarker with each distinct linked category; uncategorised ones keep a null row."""
    l = links.select("id_biomarcador", "id_categoria").distinct()
    c = categories.select("id_categoria", "nombre_categoria").dropDuplicates(["id_categoria"])
    return (
        biomarkers.select("id_biomarcador", "nombre_biomarcador")
        .join(l, "id_biomarcador", "left")
        .join(c, "id_categoria", "left")
        .select("id_biomarcador", "nombre_biomarcador", "id_categoria", "nombre_categoria")
    )


def recommendation_categories(recommendations: DataFrame, links: DataFrame) -> DataFrame:
    """Each recommendation with each distinct linked category id; a null row when none."""
    l = links.select("id_recomendacion", "id_categoria_reco").distinct()
    return (
        recommendations.select("id_recomendacion", "producto_recomendado")
        .join(l, "id_recomendacion", "left")
        .select("id_recomendacion", "producto_recomendado", "id_categoria_reco")
    )


def patient_conditions(results: DataFrame, patients: DataFrame, links: DataFrame | None = None) -> DataFrame:
    """Distinct ``(id_paciente, id_condicion)`` reached through the patient's results.

    Pairs are folded per patient before the join to the patients, which
    only checks that the patient exists. ``results`` that have their
    ``id_condicion`` need no ``links``.
    """
    if "id_condicion" in results.columns:
        pairs = results.select("id_paciente", "id_condicion").where(F.col("id_condicion").isNotNull())
    elif links is None:
        pairs = results.select(
            "id_paciente", default_condition(result_status()).alias("id_condicion")
        ).where(F.col("id_condicion").isNotNull())
    else:
        pairs = results.select("id_resultado", "id_paciente").join(
            links.select("id_resultado", "id_condicion"), "id_resultado"
        ).select("id_paciente", "id_condicion")
    pairs = pairs.distinct()
    known = patients.select("id_paciente")
    return pairs.join(known, "id_paciente", "left_semi")


def patient_recommendations(
    results: DataFrame,
    patients: DataFrame,
    recommendations: DataFrame,
    links: DataFrame | None = None,
) -> DataFrame:
    """One row per patient and recommendation serving one of the patient's conditions."""
    recs = recommendations.select("id_recomendacion", "id_condicion")
    return patient_conditions(results, patients, links).join(recs, "id_condicion").select(
        "id_paciente", "id_recomendacion", "id_condicion"
    )


def recommendation_reach(
    results: DataFrame,
    patients: DataFrame,
    recommendations: DataFrame,
    links: DataFrame | None = None,
) -> DataFrame:
    """Distinct patients each recommendation reaches; 0 for none.

    Patients are counted per condition first, since each condition has few
    recommendations; the counts are then spread to the recommendations.
    """
    per_condition = patient_conditions(results, patients, links).groupBy("id_condicion").agg(
        F.count(F.lit(1)).alias("n_pacientes")
    )
    recs = recommendations.select("id_recomendacion", "id_condicion")
    # One row per condition: bounded by the condition catalogue.
    return recs.join(F.broadcast(per_condition), "id_condicion", "left").select(
        "id_recomendacion",
        "id_condicion",
        F.coalesce("n_pacientes", F.lit(0).cast("long")).alias("n_pacientes"),
    )


def study_audit_rows(touched_studies: DataFrame, action: str, at: dt.datetime, offset: int = 0) -> DataFrame:
    """Audit rows for the touched studies, numbered above ``offset`` in ``id_estudio`` order.

    ``at`` is a wall-clock time without zone, stored as given whatever the
    session's time zone.
    """
    studies = touched_studies.select("id_estudio").distinct()
    keyed = assign_keys_above(studies, "id_estudio", "id_transaccion_estudio", offset)
    stamp = F.lit(at.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")
    return keyed.select(
        "id_transaccion_estudio",
        "id_estudio",
        stamp.alias("fecha_transaccion"),
        F.lit(action).alias("accion"),
    )

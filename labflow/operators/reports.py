"""Reports for patients and management: finished studies, open findings, dashboard figures, rates by range."""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.functions.status import default_condition, is_out_of_range, result_status
from labflow.functions.text import full_name, normalize_sex
from labflow.operators.analytics import classified_results, dated_results
from labflow.operators.results import RESULT_COLUMNS, join_studies
from labflow.operators.sequences import crowded, id_block, sequence_steps
from labflow.session import materialize


def study_reports(results: DataFrame, patients: DataFrame, studies: DataFrame, biomarkers: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One document per study and patient: results with status and the patient's previous value, and recommendation ids.

    Results are shuffled by study to drop copies, by patient to find previous
    values, and by study again to be gathered. Names, types and advice meet them
    only there.
    """
    value, day = F.col("valor_resultado"), F.col("fecha_estudio")
    dated = join_studies(results.select(*RESULT_COLUMNS), studies.select("id_estudio", "fecha_estudio"))
    # Results without a date or value are no one's predecessor and have none: a sequence apart, in any order.
    dated = dated.withColumn("_measured", day.isNotNull() & value.isNotNull() & ~F.isnan(value)).withColumns(
        {"_day": F.coalesce(F.datediff(day, F.lit("1970-01-01")), F.lit(-(1 << 31))), "_block": F.when(day.isNull(), id_block()).otherwise(0)}
    )
    before = F.when(F.col("_measured"), F.col("prev_valor_resultado"))
    rows = sequence_steps(
        dated, group=["id_paciente", "id_biomarcador", "_measured"], order=["_day", "id_resultado"],
        chunk=["_day", "_block"], carry=["valor_resultado"], cut=crowded(results, "id_paciente"),
    ).select(*RESULT_COLUMNS, before.alias("valor_anterior"))
    # One row per condition of the catalogue.
    advice = F.broadcast(recommendations.groupBy("id_condicion").agg(F.collect_set("id_recomendacion").alias("_ids")))
    rows = rows.repartition("id_estudio", "id_paciente").join(biomarkers, "id_biomarcador").withColumn("estado", result_status())
    rows = rows.withColumn("id_condicion", default_condition()).join(advice, "id_condicion", "left")
    line = F.struct("id_resultado", "nombre_biomarcador", "unidad_medida", "valor_resultado", "rango_min", "rango_max", "estado", "valor_anterior")
    # A report holds one study's measurements of one patient, and at most two kinds of finding.
    reports = rows.groupBy("id_estudio", "id_paciente").agg(
        F.sort_array(F.collect_list(line)).alias("resultados"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("_ids")))).alias("recomendaciones"),
    )
    people = patients.select("id_paciente", full_name().alias("paciente"))
    heads = results.select("id_estudio", "id_paciente").distinct().join(people, "id_paciente").join(studies, "id_estudio")
    return reports.join(heads, ["id_estudio", "id_paciente"]).select(
        "id_estudio", "id_paciente", "paciente", "tipo_estudio", "fecha_estudio", "resultados", "recomendaciones",
    )


def open_findings(results: DataFrame, patients: DataFrame, studies: DataFrame) -> DataFrame:
    """Per patient and biomarker the latest dated result, if it is out of range."""
    value = F.col("valor_resultado")
    usable = dated_results(results, studies).where(value.isNotNull() & ~F.isnan(value))
    latest = usable.groupBy("id_paciente", "id_biomarcador").agg(F.max(F.struct("fecha_estudio", "id_resultado", "valor_resultado", "estado")).alias("_l"))
    found = latest.select("id_paciente", "id_biomarcador", "_l.*").where(is_out_of_range())
    return found.join(patients.select("id_paciente"), "id_paciente", "left_semi")


def pending_recommendations(findings: DataFrame, recommendations: DataFrame) -> DataFrame:
    """The recommendations that each patient's open findings call for, with the biomarkers behind them."""
    called_for = findings.withColumn("id_condicion", default_condition()).join(recommendations.select("id_recomendacion", "id_condicion"), "id_condicion")
    return called_for.groupBy("id_paciente", "id_recomendacion", "id_condicion").agg(
        F.sort_array(F.collect_set("id_biomarcador")).alias("biomarcadores"), F.max("fecha_estudio").alias("ultima_fecha")
    )


DIMENSIONS = ("anio", "sexo", "id_categoria")
FIGURES = ("n_pacientes", "n_resultados", "n_fuera")


def dashboard_cube(results: DataFrame, patients: DataFrame, studies: DataFrame, biomarkers: DataFrame, categories: DataFrame) -> DataFrame:
    """Patients, results and results out of range for every subset of year, sex and biomarker category.

    Results are read once and folded to one row per patient, year and biomarker;
    all subtotals come from those. Subtotals without categories never meet the
    category links, so a result of several categories counts once there. A
    patient has one sex, so figures over all sexes are sums of those by sex.
    """
    known = biomarkers.select("id_biomarcador").distinct()
    folded = dated_results(results, studies).join(known, "id_biomarcador", "left_semi").groupBy(
        "id_paciente", F.year("fecha_estudio").alias("anio"), "id_biomarcador"
    ).agg(F.count("*").alias("_n"), F.count_if(is_out_of_range()).alias("_out"))
    folded = materialize(folded.join(patients.select("id_paciente", normalize_sex("sexo").alias("sexo")), "id_paciente"))
    linked = folded.join(categories.select("id_biomarcador", "id_categoria").distinct(), "id_biomarcador", "left")
    kinds = {"anio": "int", "sexo": "string", "id_categoria": "long"}
    by_sex = {}
    for others in ((), ("anio",), ("id_categoria",), ("anio", "id_categoria")):
        rows = linked if "id_categoria" in others else folded
        # One row per patient first: then patients are counted without keeping sets of them.
        own = rows.groupBy("id_paciente", "sexo", *others).agg(F.sum("_n").alias("_n"), F.sum("_out").alias("_out"))
        by_sex[others] = own.groupBy("sexo", *others).agg(F.count("*").alias("n_pacientes"), F.sum("_n").alias("n_resultados"), F.sum("_out").alias("n_fuera"))
    parts = []
    for size in range(len(DIMENSIONS) + 1):
        for subset in combinations(DIMENSIONS, size):
            figures = by_sex[tuple(d for d in subset if d != "sexo")].groupBy(*subset).agg(*(F.sum(c).alias(c) for c in FIGURES))
            name = F.lit("+".join(subset) or "total").alias("desglose")
            dimensions = [(F.col(d) if d in subset else F.lit(None)).cast(kinds[d]).alias(d) for d in DIMENSIONS]
            parts.append(figures.where("n_pacientes > 0").select(name, *dimensions, *FIGURES))
    return reduce(DataFrame.unionByName, parts)


def out_of_range_by_lab_range(results: DataFrame, biomarkers: DataFrame) -> DataFrame:
    """Out-of-range rates per biomarker and reference range, beside the biomarker's rate over all ranges."""
    low, high = F.count_if(F.col("estado") == "Bajo"), F.count_if(F.col("estado") == "Alto")
    per_range = classified_results(results).groupBy("id_biomarcador", "rango_min", "rango_max").agg(
        F.count("*").alias("n_resultados"), low.alias("n_bajo"), high.alias("n_alto")
    )
    per_range = materialize(per_range)
    rate = lambda f: f(F.col("n_bajo") + F.col("n_alto")) / f(F.col("n_resultados"))
    overall = per_range.groupBy("id_biomarcador").agg(rate(F.sum).alias("tasa_biomarcador"))
    return per_range.join(biomarkers.select("id_biomarcador", "nombre_biomarcador"), "id_biomarcador").join(overall, "id_biomarcador").select(
        "id_biomarcador", "nombre_biomarcador", "rango_min", "rango_max", "n_resultados", "n_bajo", "n_alto",
        rate(lambda c: c).alias("tasa_fuera"), "tasa_biomarcador",
    )

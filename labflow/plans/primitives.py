"""Reports of the building blocks the views are made of: projections, joins, counts, loads.

Each shows one primitive on the stored tables: a projection with aliases,
the inner star join from a result to its patient, study and biomarker, the
left joins through the link table, the per-patient distinct counts, and a
per-file summary of the CSV loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.operators import corrections
from labflow.operators.results import RESULT_COLUMNS, distinct_results
from labflow.plans.corrections import CORRECT_RESULTS_ACCUMULATE_SQL
from labflow.plans.ingest import CLASSIFIED_LINES_SQL
from labflow.sources import csv_lines
from labflow.sources.tables import LabTables


def project_alias(spark: SparkSession, path: str) -> DataFrame:
    """Patients projected under the names a report shows, every stored row kept."""
    return LabTables(spark, path).paciente.select(
        "id_paciente", F.col("nombre").alias("nombre_paciente"), F.col("apellido").alias("apellido_paciente")
    )


def enrich_results(results: DataFrame, patients: DataFrame, studies: DataFrame, biomarkers: DataFrame) -> DataFrame:
    """Inner star join of stored results to their patient, study and biomarker.

    Stored rows are kept as they are, repeated deliveries included, as a
    plain join does.
    """
    return (
        results.select(*RESULT_COLUMNS)
        .join(biomarkers.select("id_biomarcador", "nombre_biomarcador", "unidad_medida"), "id_biomarcador")
        .join(studies.select("id_estudio", "tipo_estudio", "fecha_estudio"), "id_estudio")
        .join(patients.select("id_paciente", "nombre", "apellido"), "id_paciente")
        .select(
            *RESULT_COLUMNS,
            "nombre",
            "apellido",
            "tipo_estudio",
            "fecha_estudio",
            "nombre_biomarcador",
            "unidad_medida",
        )
    )


def join_inner(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return enrich_results(t.resultado, t.paciente, t.estudio, t.biomarcador)


def with_conditions(results: DataFrame, links: DataFrame, conditions: DataFrame) -> DataFrame:
    """Results left-joined through the link table to the conditions.

    A result without links keeps one row with nulls; one with n links gives
    n rows.
    """
    names = conditions.select("id_condicion", "nombre_condicion")
    return (
        results.join(links.select("id_resultado", "id_condicion"), "id_resultado", "left")
        .join(names, "id_condicion", "left")
        .select(*RESULT_COLUMNS, "id_condicion", "nombre_condicion")
    )


def join_left_bridge(spark: SparkSession, path: str) -> DataFrame:
    """Distinct results with every accumulated condition link after the corrections feed."""
    t = LabTables(spark, path)
    links = corrections.accumulated_links(t.resultado, t.cambio_resultado)
    return with_conditions(distinct_results(t.resultado.select(*RESULT_COLUMNS)), links, t.condicion)


def group_count_distinct(spark: SparkSession, path: str) -> DataFrame:
    """Distinct studies, results and linked conditions per patient of the results."""
    t = LabTables(spark, path)
    links = corrections.accumulated_links(t.resultado, t.cambio_resultado)
    r = t.resultado.select("id_resultado", "id_paciente", "id_estudio").join(links, "id_resultado", "left")
    return r.groupBy("id_paciente").agg(
        F.count_distinct("id_estudio").alias("total_estudios"),
        F.count_distinct("id_resultado").alias("total_resultados"),
        F.count_distinct("id_condicion").alias("total_condiciones"),
    )


def csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Per uploaded file: its layout and how many lines were loaded, skipped and quarantined."""
    c = csv_lines.classify_lines(LabTables(spark, path).archivo_csv)
    return c.groupBy("nombre_archivo", F.col("_layout").alias("formato")).agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count(F.when(~F.col("_skip") & F.col("motivo").isNull(), 1)).alias("cargadas"),
        F.count(F.when(F.col("_skip"), 1)).alias("omitidas"),
        F.count(F.when(F.col("motivo").isNotNull(), 1)).alias("en_cuarentena"),
    )


PROJECT_ALIAS_SQL = """
SELECT id_paciente, nombre AS nombre_paciente, apellido AS apellido_paciente FROM paciente
"""

JOIN_INNER_SQL = """
SELECT r.id_resultado, r.id_paciente, r.id_estudio, r.id_biomarcador, r.valor_resultado, r.rango_min, r.rango_max,
       p.nombre, p.apellido, e.tipo_estudio, e.fecha_estudio, b.nombre_biomarcador, b.unidad_medida
FROM resultado r
JOIN paciente p ON p.id_paciente = r.id_paciente
JOIN estudio e ON e.id_estudio = r.id_estudio
JOIN biomarcador b ON b.id_biomarcador = r.id_biomarcador
"""

JOIN_LEFT_BRIDGE_SQL = f"""
SELECT r.*, l.id_condicion, c.nombre_condicion
FROM (SELECT DISTINCT * FROM resultado) r
LEFT JOIN ({CORRECT_RESULTS_ACCUMULATE_SQL}) l ON l.id_resultado = r.id_resultado
LEFT JOIN condicion c ON c.id_condicion = l.id_condicion
"""

GROUP_COUNT_DISTINCT_SQL = f"""
SELECT r.id_paciente, COUNT(DISTINCT r.id_estudio) AS total_estudios,
       COUNT(DISTINCT r.id_resultado) AS total_resultados, COUNT(DISTINCT l.id_condicion) AS total_condiciones
FROM resultado r LEFT JOIN ({CORRECT_RESULTS_ACCUMULATE_SQL}) l ON l.id_resultado = r.id_resultado
GROUP BY r.id_paciente
"""

CSV_INGEST_SQL = f"""{CLASSIFIED_LINES_SQL}
SELECT k.nombre_archivo, k.layout AS formato, COUNT(*) AS lineas,
       COUNT(*) FILTER (WHERE NOT k.skip AND m.motivo IS NULL) AS cargadas,
       COUNT(*) FILTER (WHERE k.skip) AS omitidas,
       COUNT(*) FILTER (WHERE m.motivo IS NOT NULL) AS en_cuarentena
FROM k LEFT JOIN m ON m.nombre_archivo = k.nombre_archivo AND m.nro_linea = k.nro_linea
GROUP BY k.nombre_archivo, k.layout
"""

"""Result-level reports: typed scan, status, clean results, links and lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from labflow.functions.dates import age_years as age_expr
from labflow.functions.text import full_name as full_name_expr
from labflow.operators import conditions, results
from labflow.plans.sql_text import DEFAULT_LINKS, RESULTS_WITH_STATUS, age_sql
from labflow.sources.tables import LabTables

AS_OF = dt.date(2026, 2, 28)


def table_scan(spark: SparkSession, path: str) -> DataFrame:
    """The results table with its declared column types, every stored row."""
    return LabTables(spark, path).resultado


def result_status(spark: SparkSession, path: str) -> DataFrame:
    return results.result_status_table(LabTables(spark, path).resultado)


def conform_results(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    clean, _ = results.conform_results(t.resultado, t.paciente, t.estudio, t.biomarcador)
    return clean


def rejected_results(spark: SparkSession, path: str) -> DataFrame:
    """The distinct results the clean table sets aside, with the first rule they fail."""
    t = LabTables(spark, path)
    _, rejected = results.conform_results(t.resultado, t.paciente, t.estudio, t.biomarcador)
    return rejected


def derive_conditions(spark: SparkSession, path: str) -> DataFrame:
    return conditions.derive_conditions(LabTables(spark, path).resultado)


def status_by_id(spark: SparkSession, path: str) -> DataFrame:
    """Status of every result id named in the corrections feed, from the stored rows."""
    t = LabTables(spark, path)
    return results.status_by_id(t.cambio_resultado, t.resultado)


def full_name(spark: SparkSession, path: str) -> DataFrame:
    return LabTables(spark, path).paciente.select("id_paciente", full_name_expr().alias("paciente"))


def filter_status(spark: SparkSession, path: str, statuses: tuple[str, ...] = ("Bajo", "Alto")) -> DataFrame:
    return results.filter_status(LabTables(spark, path).resultado, statuses)


def age_years(spark: SparkSession, path: str) -> DataFrame:
    return LabTables(spark, path).paciente.select(
        "id_paciente", "fecha_nacimiento", age_expr("fecha_nacimiento", AS_OF).alias("edad")
    )


TABLE_SCAN_SQL = """
SELECT CAST(id_resultado AS BIGINT) AS id_resultado, CAST(id_paciente AS BIGINT) AS id_paciente,
       CAST(id_estudio AS BIGINT) AS id_estudio, CAST(id_biomarcador AS BIGINT) AS id_biomarcador,
       CAST(valor_resultado AS FLOAT) AS valor_resultado, CAST(rango_min AS FLOAT) AS rango_min,
       CAST(rango_max AS FLOAT) AS rango_max
FROM resultado
"""

RESULT_STATUS_SQL = f"SELECT id_resultado, estado FROM ({RESULTS_WITH_STATUS})"

CONFORM_RESULTS_SQL = """
SELECT DISTINCT r.* FROM resultado r
WHERE r.valor_resultado IS NOT NULL AND NOT isnan(r.valor_resultado)
  AND r.id_paciente IN (SELECT id_paciente FROM paciente)
  AND r.id_estudio IN (SELECT id_estudio FROM estudio)
  AND r.id_biomarcador IN (SELECT id_biomarcador FROM biomarcador)
"""

REJECTED_RESULTS_SQL = """
SELECT r.*,
       CASE WHEN r.valor_resultado IS NULL OR isnan(r.valor_resultado) THEN 'null_value'
            WHEN r.id_paciente NOT IN (SELECT id_paciente FROM paciente) THEN 'unknown_patient'
            WHEN r.id_estudio NOT IN (SELECT id_estudio FROM estudio) THEN 'unknown_study'
            ELSE 'unknown_biomarker' END AS motivo
FROM (SELECT DISTINCT * FROM resultado) r
WHERE r.valor_resultado IS NULL OR isnan(r.valor_resultado)
   OR r.id_paciente NOT IN (SELECT id_paciente FROM paciente)
   OR r.id_estudio NOT IN (SELECT id_estudio FROM estudio)
   OR r.id_biomarcador NOT IN (SELECT id_biomarcador FROM biomarcador)
"""

DERIVE_CONDITIONS_SQL = DEFAULT_LINKS

STATUS_BY_ID_SQL = f"""
SELECT ids.id_resultado, COALESCE(s.estado, 'NULL') AS estado
FROM (SELECT DISTINCT id_resultado FROM cambio_resultado) ids
LEFT JOIN ({RESULTS_WITH_STATUS}) s ON s.id_resultado = ids.id_resultado
"""

FULL_NAME_SQL = "SELECT id_paciente, nombre || ' ' || apellido AS paciente FROM paciente"

FILTER_STATUS_SQL = f"""
SELECT id_resultado, id_paciente, id_estudio, id_biomarcador, valor_resultado, rango_min, rango_max, estado
FROM ({RESULTS_WITH_STATUS}) WHERE estado IN ('Bajo', 'Alto')
"""

AGE_YEARS_SQL = f"""
SELECT id_paciente, fecha_nacimiento, {age_sql('fecha_nacimiento', AS_OF.isoformat())} AS edad
FROM paciente
"""

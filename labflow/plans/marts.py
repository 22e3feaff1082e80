"""Reports over the derived tables: facts, units, categories, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labflow.operators import marts as ops
from labflow.operators.corrections import current_results
from labflow.plans.corrections import CURRENT_RESULTS_SQL
from labflow.plans.sql_text import DEFAULT_LINKS
from labflow.sources.tables import LabTables


def result_facts(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.result_facts(t.resultado, t.estudio)


def refresh_result_facts(spark: SparkSession, path: str) -> DataFrame:
    """The fact table as it stands once the corrections feed is applied."""
    t = LabTables(spark, path)
    return ops.result_facts(current_results(t.resultado, t.cambio_resultado), t.estudio)


def unit_dimension(spark: SparkSession, path: str) -> DataFrame:
    return ops.unit_dimension(LabTables(spark, path).biomarcador)


def biomarker_categories(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.biomarker_categories(t.biomarcador, t.biomarcador_categoria, t.categoria_biomarcador)


def recommendation_categories(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.recommendation_categories(t.recomendacion, t.recomendacion_categoria)


def patient_recommendations(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.patient_recommendations(t.resultado, t.paciente, t.recomendacion)


def recommendation_reach(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.recommendation_reach(t.resultado, t.paciente, t.recomendacion)


def _facts_sql(results: str) -> str:
    return f"""
SELECT r.id_resultado AS id_hecho, r.id_paciente, r.id_estudio, r.id_biomarcador, r.valor_resultado,
       CAST(r.valor_resultado - r.rango_min AS FLOAT) AS diferencia_min,
       CAST(r.valor_resultado - r.rango_max AS FLOAT) AS diferencia_max,
       e.fecha_estudio
FROM ({results}) r JOIN estudio e ON e.id_estudio = r.id_estudio
"""


RESULT_FACTS_SQL = _facts_sql("SELECT DISTINCT * FROM resultado")

REFRESH_RESULT_FACTS_SQL = _facts_sql(CURRENT_RESULTS_SQL)

UNIT_DIMENSION_SQL = """
SELECT row_number() OVER (ORDER BY nombre_unidad COLLATE "binary") AS id_unidad, nombre_unidad
FROM (SELECT DISTINCT unidad_medida AS nombre_unidad FROM biomarcador WHERE unidad_medida IS NOT NULL)
"""

BIOMARKER_CATEGORIES_SQL = """
SELECT b.id_biomarcador, b.nombre_biomarcador, l.id_categoria, c.nombre_categoria
FROM biomarcador b
LEFT JOIN (SELECT DISTINCT id_biomarcador, id_categoria FROM biomarcador_categoria) l
  ON l.id_biomarcador = b.id_biomarcador
LEFT JOIN categoria_biomarcador c ON c.id_categoria = l.id_categoria
"""

RECOMMENDATION_CATEGORIES_SQL = """
SELECT r.id_recomendacion, r.producto_recomendado, l.id_categoria_reco
FROM recomendacion r
LEFT JOIN (SELECT DISTINCT id_recomendacion, id_categoria_reco FROM recomendacion_categoria) l
  ON l.id_recomendacion = r.id_recomendacion
"""

_PATIENT_CONDITIONS = f"""
SELECT DISTINCT r.id_paciente, l.id_condicion
FROM resultado r JOIN ({DEFAULT_LINKS}) l ON l.id_resultado = r.id_resultado
WHERE r.id_paciente IN (SELECT id_paciente FROM paciente)
"""

PATIENT_RECOMMENDATIONS_SQL = f"""
SELECT pc.id_paciente, rec.id_recomendacion, rec.id_condicion
FROM ({_PATIENT_CONDITIONS}) pc JOIN recomendacion rec ON rec.id_condicion = pc.id_condicion
"""

RECOMMENDATION_REACH_SQL = f"""
SELECT rec.id_recomendacion, rec.id_condicion, COUNT(DISTINCT pr.id_paciente) AS n_pacientes
FROM recomendacion rec
LEFT JOIN ({PATIENT_RECOMMENDATIONS_SQL}) pr ON pr.id_recomendacion = rec.id_recomendacion
GROUP BY rec.id_recomendacion, rec.id_condicion
"""

"""Reports of the five reporting views over a folder of stored tables.

Every function takes ``(spark, path)``: ``path`` is the folder holding the
tables as ``<name>.parquet``. Ages are taken on ``AS_OF``, so a report is
reproducible; the ``*_SQL`` constants state the same reports in SQL over
the stored tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from labflow.operators import views as ops
from labflow.plans.sql_text import RESULTS_WITH_STATUS, STATUS_CASE, age_sql
from labflow.sources.tables import LabTables

AS_OF = dt.date(2026, 2, 28)
# The patient whose history ``history_for_patient`` reports: the
# quality-control patient, who has the most results.
HISTORY_PATIENT_ID = 1


def patient_history(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.patient_history(t.resultado, t.paciente, t.estudio, t.biomarcador, t.condicion, as_of=AS_OF)


def history_for_patient(spark: SparkSession, path: str, patient_id: int = HISTORY_PATIENT_ID) -> DataFrame:
    t = LabTables(spark, path)
    return ops.patient_history(
        t.resultado, t.paciente, t.estudio, t.biomarcador, t.condicion, as_of=AS_OF, patient_id=patient_id
    )


def condition_recommendations(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.condition_recommendations(t.condicion, t.recomendacion)


def out_of_range(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.out_of_range(t.resultado, t.paciente, t.estudio, t.biomarcador)


def patient_summary(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.patient_summary(t.paciente, t.resultado)


def biomarker_conditions(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.biomarker_conditions(t.resultado, t.biomarcador, t.paciente, t.condicion)


PATIENT_HISTORY_SQL = f"""
SELECT p.id_paciente, p.nombre, p.apellido, p.fecha_nacimiento,
       {age_sql('p.fecha_nacimiento', AS_OF.isoformat())} AS edad,
       e.id_estudio, e.tipo_estudio, e.fecha_estudio,
       r.id_resultado, b.nombre_biomarcador, r.valor_resultado, r.rango_min, r.rango_max,
       r.estado AS estado_resultado, c.nombre_condicion
FROM ({RESULTS_WITH_STATUS}) r
JOIN paciente p ON p.id_paciente = r.id_paciente
JOIN estudio e ON e.id_estudio = r.id_estudio
JOIN biomarcador b ON b.id_biomarcador = r.id_biomarcador
LEFT JOIN condicion c
  ON c.id_condicion = CASE r.estado WHEN 'Bajo' THEN 1 WHEN 'Alto' THEN 2 END
"""

HISTORY_FOR_PATIENT_SQL = f"""
SELECT * FROM ({PATIENT_HISTORY_SQL}) WHERE id_paciente = {HISTORY_PATIENT_ID}
"""

CONDITION_RECOMMENDATIONS_SQL = """
SELECT c.nombre_condicion, r.producto_recomendado, r.descripcion_recomendacion
FROM condicion c JOIN recomendacion r ON c.id_condicion = r.id_condicion
"""

OUT_OF_RANGE_SQL = f"""
SELECT p.nombre, p.apellido, e.fecha_estudio, b.nombre_biomarcador, b.unidad_medida,
       r.valor_resultado, r.rango_min, r.rango_max, r.estado AS "Estado"
FROM ({RESULTS_WITH_STATUS}) r
JOIN paciente p ON p.id_paciente = r.id_paciente
JOIN estudio e ON e.id_estudio = r.id_estudio
JOIN biomarcador b ON b.id_biomarcador = r.id_biomarcador
WHERE r.estado IN ('Bajo', 'Alto')
"""

PATIENT_SUMMARY_SQL = f"""
WITH r AS (
  SELECT id_paciente, id_estudio, id_resultado,
         CASE {STATUS_CASE} WHEN 'Bajo' THEN 1 WHEN 'Alto' THEN 2 END AS id_condicion
  FROM resultado
), agg AS (
  SELECT id_paciente,
         COUNT(DISTINCT id_estudio) AS total_estudios,
         COUNT(DISTINCT id_resultado) AS total_resultados,
         COUNT(DISTINCT id_condicion) AS total_condiciones
  FROM r GROUP BY id_paciente
)
SELECT p.id_paciente, p.nombre || ' ' || p.apellido AS paciente,
       COALESCE(a.total_estudios, 0) AS total_estudios,
       COALESCE(a.total_resultados, 0) AS total_resultados,
       COALESCE(a.total_condiciones, 0) AS total_condiciones
FROM paciente p LEFT JOIN agg a ON a.id_paciente = p.id_paciente
"""

BIOMARKER_CONDITIONS_SQL = f"""
SELECT b.nombre_biomarcador, r.valor_resultado, r.rango_min, r.rango_max, c.nombre_condicion,
       p.nombre AS nombre_paciente, p.apellido AS apellido_paciente
FROM ({RESULTS_WITH_STATUS}) r
JOIN biomarcador b ON b.id_biomarcador = r.id_biomarcador
JOIN paciente p ON p.id_paciente = r.id_paciente
LEFT JOIN condicion c
  ON c.id_condicion = CASE r.estado WHEN 'Bajo' THEN 1 WHEN 'Alto' THEN 2 END
"""

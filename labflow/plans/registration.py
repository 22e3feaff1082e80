"""Registration reports: new studies and results from requests, rejections, keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labflow.operators import registration as ops
from labflow.operators.keys import assign_keys, max_key
from labflow.plans.sql_text import STATUS_CASE
from labflow.sources.tables import LabTables


def registration(spark: SparkSession, path: str) -> ops.Registration:
    """Register every request of ``solicitud_estudio`` against the stored tables."""
    t = LabTables(spark, path)
    return ops.register_studies(
        t.solicitud_estudio,
        t.paciente,
        t.biomarcador,
        max_study_id=max_key(t.estudio, "id_estudio"),
        max_result_id=max_key(t.resultado, "id_resultado"),
    )


def register_studies(spark: SparkSession, path: str) -> DataFrame:
    return registration(spark, path).measurements


def request_rejections(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    validated = ops.validate_requests(t.solicitud_estudio, t.paciente, t.biomarcador)
    return validated.where("motivo IS NOT NULL").select("request_id", "motivo")


def assign_keys_to_requests(spark: SparkSession, path: str) -> DataFrame:
    """A new study id for every distinct request id, above the stored maximum."""
    t = LabTables(spark, path)
    ids = t.solicitud_estudio.select("request_id").distinct()
    return assign_keys(ids, t.estudio, "id_estudio", "request_id").select("request_id", "id_estudio")


_REQUESTS = "(SELECT DISTINCT ON (request_id) * FROM solicitud_estudio)"

# The distinct requests as ``v``, each with the first rule it breaks.
VALIDATED_REQUESTS = f"""
WITH req AS {_REQUESTS},
m AS (SELECT request_id, generate_subscripts(mediciones, 1) AS pos, unnest(mediciones) AS med FROM req),
v AS (
  SELECT r.*,
    CASE WHEN r.id_paciente NOT IN (SELECT id_paciente FROM paciente) THEN 'unknown_patient'
         WHEN r.tipo_estudio IS NULL OR length(r.tipo_estudio) > 50 THEN 'bad_study_type'
         WHEN r.mediciones IS NULL OR len(r.mediciones) = 0 THEN 'no_measurements'
         WHEN EXISTS (SELECT 1 FROM m WHERE m.request_id = r.request_id
                      AND (m.med.valor_resultado IS NULL OR isnan(m.med.valor_resultado))) THEN 'bad_value'
         WHEN EXISTS (SELECT 1 FROM m WHERE m.request_id = r.request_id
                      AND (m.med.id_biomarcador IS NULL
                           OR m.med.id_biomarcador NOT IN (SELECT id_biomarcador FROM biomarcador)))
              THEN 'unknown_biomarker'
    END AS motivo
  FROM req r
)"""

REQUEST_REJECTIONS_SQL = f"""{VALIDATED_REQUESTS}
SELECT request_id, motivo FROM v WHERE motivo IS NOT NULL
"""

_MEASUREMENT_STATUS = STATUS_CASE

REGISTER_STUDIES_SQL = f"""{VALIDATED_REQUESTS},
acc AS (
  SELECT *, COALESCE((SELECT max(id_estudio) FROM estudio), 0)
            + row_number() OVER (ORDER BY request_id) AS id_estudio
  FROM v WHERE motivo IS NULL
),
x AS (
  SELECT request_id, id_estudio, id_paciente, generate_subscripts(mediciones, 1) AS pos,
         unnest(mediciones) AS med
  FROM acc
),
y AS (
  SELECT request_id, CAST(pos AS INTEGER) AS posicion, id_estudio,
         COALESCE((SELECT max(id_resultado) FROM resultado), 0)
           + row_number() OVER (ORDER BY request_id, pos) AS id_resultado,
         id_paciente, med.id_biomarcador AS id_biomarcador, med.valor_resultado AS valor_resultado,
         med.rango_min AS rango_min, med.rango_max AS rango_max
  FROM x
)
SELECT *, {_MEASUREMENT_STATUS} AS estado,
       CAST(CASE {_MEASUREMENT_STATUS} WHEN 'Bajo' THEN 1 WHEN 'Alto' THEN 2 END AS BIGINT) AS id_condicion
FROM y
"""

ASSIGN_KEYS_SQL = """
SELECT request_id,
       COALESCE((SELECT max(id_estudio) FROM estudio), 0) + row_number() OVER (ORDER BY request_id) AS id_estudio
FROM (SELECT DISTINCT request_id FROM solicitud_estudio)
"""

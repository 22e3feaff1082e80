"""Reports for research and quality: anonymous extract, reference intervals, findings that occur together."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession

from labflow.operators import research
from labflow.operators.results import conform_results
from labflow.plans.analytics import NORMAL_SEX, SEQUENCE
from labflow.plans.results import CONFORM_RESULTS_SQL
from labflow.plans.sql_text import RESULTS_WITH_STATUS, STATUS_CASE
from labflow.session import job_dir
from labflow.sources.sinks import write_table
from labflow.sources.tables import LabTables


def research_extract(spark: SparkSession, path: str, secret: str | None = None) -> DataFrame:
    """The clean results without anything that identifies a patient, as written.

    Pseudonyms of several extracts can be linked if the environment variable
    RESEARCH_KEY holds the same secret; without it each extract has its own.
    """
    t = LabTables(spark, path)
    clean, _ = conform_results(t.resultado, t.paciente, t.estudio, t.biomarcador)
    out = job_dir(spark, "research_extract")
    secret = secret or os.environ.get("RESEARCH_KEY") or secrets.token_hex(32)
    write_table(research.research_extract(clean, t.paciente, t.estudio, secret), out)
    return spark.read.parquet(out)


def reference_intervals(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return research.reference_intervals(t.resultado, t.estudio, t.paciente)


def finding_combinations(spark: SparkSession, path: str) -> DataFrame:
    return research.finding_combinations(LabTables(spark, path).resultado)


# All but the pseudonyms, which depend on the secret.
RESEARCH_EXTRACT_SQL = f"""
WITH c AS ({CONFORM_RESULTS_SQL}),
p AS (
  SELECT id_paciente, {NORMAL_SEX} AS sexo, CAST(year(fecha_nacimiento) AS INTEGER) AS anio, CAST(year(fecha_nacimiento) // 10 * 10 AS INTEGER) AS decada
  FROM paciente WHERE id_paciente IN (SELECT id_paciente FROM c)
),
a AS (SELECT *, count(*) OVER (PARTITION BY sexo, anio) >= {research.SMALLEST_GROUP} AS por_anio FROM p),
d AS (SELECT *, count(*) FILTER (NOT por_anio) OVER (PARTITION BY sexo, decada) >= {research.SMALLEST_GROUP} AS por_decada FROM a),
s AS (SELECT *, count(*) FILTER (NOT por_anio AND NOT por_decada) OVER (PARTITION BY sexo) >= {research.SMALLEST_GROUP} AS por_sexo FROM d)
SELECT sexo, CASE WHEN por_anio THEN anio WHEN por_decada THEN decada END AS nacido_desde,
       CASE WHEN por_anio THEN anio WHEN por_decada THEN decada + 9 END AS nacido_hasta,
       CAST(fecha_estudio - min(fecha_estudio) OVER (PARTITION BY id_paciente) AS INTEGER) AS dias,
       id_biomarcador, valor_resultado, rango_min, rango_max, {STATUS_CASE} AS estado
FROM c JOIN s USING (id_paciente) JOIN estudio USING (id_estudio)
WHERE por_anio OR por_decada OR por_sexo
"""

REFERENCE_INTERVALS_SQL = f"""
WITH RECURSIVE f AS (
  SELECT id_biomarcador, {NORMAL_SEX} AS sexo, valor_resultado AS v, estado IN ('Bajo', 'Alto') AS fuera FROM (
    SELECT *, row_number() OVER (PARTITION BY id_paciente, id_biomarcador ORDER BY fecha_estudio, id_resultado) AS n FROM {SEQUENCE}
  ) JOIN paciente USING (id_paciente) WHERE n = 1
),
t AS (
  SELECT id_biomarcador, sexo, list(struct_pack(v := v, fuera := fuera) ORDER BY v) AS l FROM f GROUP BY 1, 2
  UNION ALL
  SELECT id_biomarcador, sexo, k FROM (
    SELECT id_biomarcador, sexo, l, list_filter(l, lambda x: CAST(x.v AS DOUBLE) BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)) AS k
    FROM (SELECT *, CAST(l[(len(l) + 3) // 4].v AS DOUBLE) AS q1, CAST(l[(3 * len(l) + 3) // 4].v AS DOUBLE) AS q3 FROM t)
  ) WHERE len(k) < len(l)
),
u AS (SELECT id_biomarcador, sexo, max(len(l)) AS n_pacientes, arg_min(l, len(l)) AS l FROM t GROUP BY 1, 2)
SELECT id_biomarcador, sexo, n_pacientes, len(l) AS n_usados, l[(len(l) + 39) // 40].v AS limite_inf, l[(39 * len(l) + 39) // 40].v AS limite_sup,
       len(list_filter(l, lambda x: x.fuera)) AS n_fuera
FROM u
"""

# Combinations grow by one finding at a time; those in too few panels are not extended.
FINDING_COMBINATIONS_SQL = f"""
WITH RECURSIVE r AS (SELECT *, (id_estudio, id_paciente) AS panel FROM ({RESULTS_WITH_STATUS})),
t AS (SELECT count(DISTINCT panel) AS total FROM r),
h AS (SELECT DISTINCT panel, (id_biomarcador, estado) AS h FROM r WHERE estado IN ('Bajo', 'Alto')),
s AS (SELECT h, count(*) AS n FROM h GROUP BY 1),
c AS (
  SELECT panel, [h] AS hs FROM h WHERE h IN (SELECT h FROM s, t WHERE n * {research.PANELS_PER_COMBINATION} >= total)
  UNION ALL
  SELECT panel, hs FROM (
    SELECT panel, hs, count(*) OVER (PARTITION BY hs) AS n FROM (
      SELECT c.panel, list_append(c.hs, h.h) AS hs FROM c JOIN h ON h.panel = c.panel AND h.h > c.hs[-1]
    )
  ) WHERE n * {research.PANELS_PER_COMBINATION} >= (SELECT total FROM t)
),
g AS (SELECT hs, count(*) AS n FROM c WHERE len(hs) > 1 GROUP BY 1),
e AS (SELECT hs, any_value(g.n) AS n, product(s.n / total) AS azar FROM (SELECT hs, n, unnest(hs) AS h FROM g) g JOIN s USING (h), t GROUP BY 1)
SELECT array_to_string(list_transform(hs, lambda x: x[1] || ':' || x[2]), '+') AS combinacion, CAST(len(hs) AS INTEGER) AS n_hallazgos,
       n AS n_paneles, n / total / azar AS elevacion
FROM e, t
"""

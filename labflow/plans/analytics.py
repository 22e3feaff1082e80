"""Trend, history, quality and statistics reports over a folder of stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from labflow.operators import analytics as ops
from labflow.operators import graph, models, quality, statistics
from labflow.plans.sql_text import DEFAULT_LINKS, RESULTS_WITH_STATUS, age_sql
from labflow.sources.tables import LabTables

AS_OF = dt.date(2026, 2, 28)


def out_of_range_rate_by_biomarker(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.out_of_range_rate_by_biomarker(t.resultado, t.biomarcador)


def monthly_status_counts(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.monthly_status_counts(t.resultado, t.estudio)


def status_by_study_type(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.status_by_study_type(t.resultado, t.estudio)


def condition_prevalence_by_age_sex(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.condition_prevalence_by_age_sex(t.paciente, t.resultado, AS_OF)


def latest_result_per_biomarker(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.latest_result_per_biomarker(t.resultado, t.estudio)


def result_deltas(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.result_deltas(t.resultado, t.estudio)


def persistent_out_of_range(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.persistent_out_of_range(t.resultado, t.estudio)


def first_out_of_range(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.first_out_of_range(t.resultado, t.estudio)


def time_between_studies(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.time_between_studies(t.resultado, t.estudio)


def top_biomarkers_out_of_range(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return ops.top_biomarkers_out_of_range(t.resultado, t.biomarcador)


def study_panel(spark: SparkSession, path: str) -> DataFrame:
    return ops.study_panel(LabTables(spark, path).resultado)


def studies_without_results(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return quality.studies_without_results(t.estudio, t.resultado)


def patients_without_results(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return quality.patients_without_results(t.paciente, t.resultado)


def shared_studies(spark: SparkSession, path: str) -> DataFrame:
    return quality.shared_studies(LabTables(spark, path).resultado)


def inverted_ranges(spark: SparkSession, path: str) -> DataFrame:
    return quality.inverted_ranges(LabTables(spark, path).resultado)


def unit_variants(spark: SparkSession, path: str) -> DataFrame:
    return quality.unit_variants(LabTables(spark, path).biomarcador)


def study_type_variants(spark: SparkSession, path: str) -> DataFrame:
    return quality.study_type_variants(LabTables(spark, path).estudio)


def range_variants(spark: SparkSession, path: str) -> DataFrame:
    return quality.range_variants(LabTables(spark, path).resultado)


def suspect_unit_errors(spark: SparkSession, path: str) -> DataFrame:
    return quality.suspect_unit_errors(LabTables(spark, path).resultado)


def duplicate_patient_candidates(spark: SparkSession, path: str) -> DataFrame:
    return quality.duplicate_patient_candidates(LabTables(spark, path).paciente)


def biomarker_value_quantiles(spark: SparkSession, path: str) -> DataFrame:
    return statistics.biomarker_value_quantiles(LabTables(spark, path).resultado)


def distinct_patients_approx(spark: SparkSession, path: str) -> DataFrame:
    return statistics.distinct_patients_approx(LabTables(spark, path).resultado)


def outlier_values(spark: SparkSession, path: str) -> DataFrame:
    return statistics.outlier_values(LabTables(spark, path).resultado)


def biomarker_correlation(spark: SparkSession, path: str) -> DataFrame:
    return statistics.biomarker_correlation(LabTables(spark, path).resultado)


def trend_slope(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return statistics.trend_slope(t.resultado, t.estudio)


def patient_groups_by_shared_studies(spark: SparkSession, path: str) -> DataFrame:
    return graph.connected_patients(LabTables(spark, path).resultado)


_R = f"({RESULTS_WITH_STATUS})"
_DATED = f"""(SELECT r.*, e.fecha_estudio FROM {_R} r JOIN estudio e ON e.id_estudio = r.id_estudio
   WHERE e.fecha_estudio IS NOT NULL)"""
SEQUENCE = f"""(SELECT * FROM {_DATED} WHERE valor_resultado IS NOT NULL AND NOT isnan(valor_resultado))"""


def normal_text(col: str) -> str:
    return (
        f"regexp_replace(regexp_replace(lower(strip_accents({col})), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')"
    )


OUT_OF_RANGE_RATE_BY_BIOMARKER_SQL = f"""
SELECT r.id_biomarcador, b.nombre_biomarcador, COUNT(*) AS n_resultados,
       COUNT(*) FILTER (WHERE estado = 'Bajo') AS n_bajo,
       COUNT(*) FILTER (WHERE estado = 'Alto') AS n_alto,
       COUNT(*) FILTER (WHERE estado = 'NULL') AS n_null,
       (COUNT(*) FILTER (WHERE estado IN ('Bajo', 'Alto')))::DOUBLE / COUNT(*) AS tasa_fuera
FROM {_R} r JOIN biomarcador b ON b.id_biomarcador = r.id_biomarcador
GROUP BY r.id_biomarcador, b.nombre_biomarcador
"""

MONTHLY_STATUS_COUNTS_SQL = f"""
SELECT CAST(date_trunc('month', fecha_estudio) AS DATE) AS mes, estado, COUNT(*) AS n_resultados
FROM {_DATED} GROUP BY 1, 2
"""

STATUS_BY_STUDY_TYPE_SQL = f"""
SELECT {normal_text('e.tipo_estudio')} AS tipo_normalizado, COUNT(DISTINCT r.id_estudio) AS n_estudios,
       COUNT(*) AS n_resultados, COUNT(*) FILTER (WHERE r.estado IN ('Bajo', 'Alto')) AS n_fuera
FROM {_R} r JOIN estudio e ON e.id_estudio = r.id_estudio
GROUP BY 1
"""

NORMAL_SEX = """CASE WHEN lower(trim(sexo)) IN ('f', 'femenino') THEN 'F'
    WHEN lower(trim(sexo)) IN ('m', 'masculino') THEN 'M' ELSE 'otro' END"""

CONDITION_PREVALENCE_BY_AGE_SEX_SQL = f"""
WITH p AS (
  SELECT id_paciente, {age_sql('fecha_nacimiento', AS_OF.isoformat())} AS edad,
         {NORMAL_SEX} AS sexo
  FROM paciente
), c AS (SELECT DISTINCT r.id_paciente FROM resultado r JOIN ({DEFAULT_LINKS}) l ON l.id_resultado = r.id_resultado)
SELECT CASE WHEN edad IS NULL OR edad < 0 THEN NULL WHEN edad >= 90 THEN '90+'
            ELSE CAST((edad // 10) * 10 AS VARCHAR) || '-' || CAST((edad // 10) * 10 + 9 AS VARCHAR) END AS banda_edad,
       sexo, COUNT(*) AS n_pacientes, COUNT(c.id_paciente) AS n_con_condicion,
       COUNT(c.id_paciente)::DOUBLE / COUNT(*) AS proporcion
FROM p LEFT JOIN c ON c.id_paciente = p.id_paciente
GROUP BY 1, 2
"""

LATEST_RESULT_PER_BIOMARKER_SQL = f"""
SELECT id_paciente, id_biomarcador, id_resultado, fecha_estudio, valor_resultado, estado FROM (
  SELECT *, row_number() OVER (PARTITION BY id_paciente, id_biomarcador
                               ORDER BY fecha_estudio DESC, id_resultado DESC) AS rn
  FROM {_DATED}
) WHERE rn = 1
"""

RESULT_DELTAS_SQL = f"""
SELECT id_resultado, id_paciente, id_biomarcador, prev_id AS id_resultado_anterior,
       CAST(fecha_estudio - prev_fecha AS INTEGER) AS dias,
       CAST(valor_resultado AS DOUBLE) - CAST(prev_valor AS DOUBLE) AS delta
FROM (
  SELECT *, lag(id_resultado) OVER w AS prev_id, lag(fecha_estudio) OVER w AS prev_fecha,
         lag(valor_resultado) OVER w AS prev_valor
  FROM {SEQUENCE}
  WINDOW w AS (PARTITION BY id_paciente, id_biomarcador ORDER BY fecha_estudio, id_resultado)
) WHERE prev_id IS NOT NULL
"""

PERSISTENT_OUT_OF_RANGE_SQL = f"""
WITH s AS (
  SELECT *, row_number() OVER (PARTITION BY id_paciente, id_biomarcador ORDER BY fecha_estudio, id_resultado) AS pos,
         estado IN ('Bajo', 'Alto') AS fuera
  FROM {SEQUENCE}
), f AS (
  SELECT *, pos - row_number() OVER (PARTITION BY id_paciente, id_biomarcador ORDER BY fecha_estudio, id_resultado) AS run
  FROM s WHERE fuera
), runs AS (
  SELECT id_paciente, id_biomarcador, run, COUNT(*) AS racha, MIN(pos) AS start_pos, arg_min(fecha_estudio, pos) AS desde
  FROM f GROUP BY 1, 2, 3
)
SELECT id_paciente, id_biomarcador, CAST(racha AS INTEGER) AS racha, desde FROM (
  SELECT *, row_number() OVER (PARTITION BY id_paciente, id_biomarcador ORDER BY racha DESC, start_pos) AS rn FROM runs
) WHERE rn = 1 AND racha >= 3
"""

FIRST_OUT_OF_RANGE_SQL = f"""
SELECT id_paciente, id_biomarcador, MIN(fecha_estudio) AS primera_fecha, COUNT(*) AS n_fuera
FROM {_DATED} WHERE estado IN ('Bajo', 'Alto') GROUP BY 1, 2
"""

TIME_BETWEEN_STUDIES_SQL = """
WITH d AS (
  SELECT DISTINCT r.id_paciente, e.fecha_estudio
  FROM resultado r JOIN estudio e ON e.id_estudio = r.id_estudio WHERE e.fecha_estudio IS NOT NULL
), g AS (
  SELECT *, fecha_estudio - lag(fecha_estudio) OVER (PARTITION BY id_paciente ORDER BY fecha_estudio) AS gap FROM d
)
SELECT id_paciente, COUNT(*) AS n_fechas,
       (MAX(fecha_estudio) - MIN(fecha_estudio))::DOUBLE / (COUNT(*) - 1) AS brecha_media,
       CAST(MAX(gap) AS INTEGER) AS brecha_max
FROM g GROUP BY id_paciente HAVING COUNT(*) >= 2
"""

TOP_BIOMARKERS_OUT_OF_RANGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_fuera DESC, id_biomarcador) AS INTEGER) AS puesto,
       id_biomarcador, nombre_biomarcador, n_fuera
FROM (
  SELECT r.id_biomarcador, b.nombre_biomarcador, COUNT(*) AS n_fuera
  FROM {_R} r JOIN biomarcador b ON b.id_biomarcador = r.id_biomarcador
  WHERE r.estado IN ('Bajo', 'Alto') GROUP BY 1, 2
  ORDER BY n_fuera DESC, id_biomarcador LIMIT 10
)
"""

# The value of the largest result id of each biomarker in a panel, null and NaN included.
_PANEL_VALUES = """
SELECT id_estudio, id_paciente, id_biomarcador, v, n FROM (
  SELECT id_estudio, id_paciente, id_biomarcador, valor_resultado AS v,
         COUNT(*) OVER (PARTITION BY id_estudio, id_paciente, id_biomarcador) AS n,
         row_number() OVER (PARTITION BY id_estudio, id_paciente, id_biomarcador ORDER BY id_resultado DESC) AS rn
  FROM (SELECT DISTINCT * FROM resultado)
) WHERE rn = 1
"""

STUDY_PANEL_SQL = f"""
WITH b AS ({_PANEL_VALUES})
SELECT id_estudio, id_paciente, map_from_entries(list(struct_pack(k := id_biomarcador, v := v))) AS valores,
       SUM(n)::BIGINT AS n_resultados
FROM b GROUP BY 1, 2
"""

STUDIES_WITHOUT_RESULTS_SQL = """
SELECT id_estudio, tipo_estudio, fecha_estudio FROM estudio
WHERE id_estudio NOT IN (SELECT id_estudio FROM resultado)
"""

PATIENTS_WITHOUT_RESULTS_SQL = """
SELECT id_paciente, nombre, apellido FROM paciente
WHERE id_paciente NOT IN (SELECT id_paciente FROM resultado)
"""

SHARED_STUDIES_SQL = """
SELECT id_estudio, COUNT(DISTINCT id_paciente) AS n_pacientes, COUNT(DISTINCT id_resultado) AS n_resultados
FROM resultado GROUP BY id_estudio HAVING COUNT(DISTINCT id_paciente) >= 2
"""

INVERTED_RANGES_SQL = f"""
SELECT id_resultado, id_biomarcador, valor_resultado, rango_min, rango_max, estado
FROM {_R} WHERE rango_min IS NOT NULL AND rango_max IS NOT NULL AND rango_min > rango_max
"""

UNIT_VARIANTS_SQL = """
SELECT lower(regexp_replace(unidad_medida, '^\\s+|\\s+$', '', 'g')) AS forma_normal,
       list_sort(list(DISTINCT unidad_medida)) AS variantes, COUNT(DISTINCT id_biomarcador) AS n_biomarcadores
FROM biomarcador WHERE unidad_medida IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT unidad_medida) >= 2
"""

STUDY_TYPE_VARIANTS_SQL = f"""
SELECT {normal_text('tipo_estudio')} AS tipo_normalizado,
       list_sort(list(DISTINCT tipo_estudio)) AS variantes, COUNT(*) AS n_estudios
FROM estudio WHERE tipo_estudio IS NOT NULL
GROUP BY 1 HAVING COUNT(DISTINCT tipo_estudio) >= 2
"""

RANGE_VARIANTS_SQL = """
SELECT id_biomarcador, rango_min, rango_max, COUNT(*) AS n_resultados
FROM (SELECT DISTINCT * FROM resultado) GROUP BY 1, 2, 3
"""

SUSPECT_UNIT_ERRORS_SQL = """
SELECT id_resultado, id_biomarcador, valor_resultado, rango_max,
       CASE WHEN CAST(valor_resultado AS DOUBLE) < 0 THEN 'negative' ELSE 'x100' END AS motivo
FROM (SELECT DISTINCT * FROM resultado)
WHERE valor_resultado IS NOT NULL AND NOT isnan(valor_resultado)
  AND (CAST(valor_resultado AS DOUBLE) < 0
       OR (rango_max IS NOT NULL AND NOT isnan(rango_max) AND rango_max > 0
           AND CAST(valor_resultado AS DOUBLE) > 100 * CAST(rango_max AS DOUBLE)))
"""

DUPLICATE_PATIENT_CANDIDATES_SQL = f"""
WITH p AS (
  SELECT id_paciente, {normal_text('nombre')} AS n, {normal_text('apellido')} AS a, fecha_nacimiento
  FROM paciente WHERE fecha_nacimiento IS NOT NULL
)
SELECT DISTINCT x.id_paciente AS id_a, y.id_paciente AS id_b
FROM p x JOIN p y ON x.n = y.n AND x.a = y.a AND x.fecha_nacimiento = y.fecha_nacimiento
WHERE x.id_paciente < y.id_paciente
"""

OUTLIER_VALUES_SQL = """
WITH v AS (
  SELECT id_resultado, id_biomarcador, valor_resultado FROM (SELECT DISTINCT * FROM resultado)
  WHERE valor_resultado IS NOT NULL AND NOT isnan(valor_resultado)
), m AS (SELECT id_biomarcador, median(CAST(valor_resultado AS DOUBLE)) AS mediana FROM v GROUP BY 1),
d AS (SELECT v.*, m.mediana, abs(CAST(v.valor_resultado AS DOUBLE) - m.mediana) AS dev FROM v JOIN m USING (id_biomarcador)),
mad AS (SELECT id_biomarcador, median(dev) AS mad FROM d GROUP BY 1)
SELECT d.id_resultado, d.id_biomarcador, d.valor_resultado, d.mediana, mad.mad
FROM d JOIN mad USING (id_biomarcador) WHERE mad.mad > 0 AND d.dev > 10 * mad.mad
"""

BIOMARKER_CORRELATION_SQL = f"""
WITH p AS ({_PANEL_VALUES}), q AS (SELECT * FROM p WHERE v IS NOT NULL AND NOT isnan(v))
SELECT a.id_biomarcador AS id_biomarcador_a, b.id_biomarcador AS id_biomarcador_b, COUNT(*) AS n,
       corr(CAST(a.v AS DOUBLE), CAST(b.v AS DOUBLE)) AS r
FROM q a JOIN q b ON a.id_estudio = b.id_estudio AND a.id_paciente = b.id_paciente
 AND a.id_biomarcador < b.id_biomarcador
GROUP BY 1, 2
HAVING COUNT(*) >= 30 AND var_pop(CAST(a.v AS DOUBLE)) > 0 AND var_pop(CAST(b.v AS DOUBLE)) > 0
"""

TREND_SLOPE_SQL = f"""
SELECT id_paciente, id_biomarcador, COUNT(*) AS n,
       regr_slope(CAST(valor_resultado AS DOUBLE), CAST(fecha_estudio - DATE '1970-01-01' AS DOUBLE)) * 365.25 AS pendiente
FROM {SEQUENCE}
GROUP BY 1, 2
HAVING COUNT(*) >= 3 AND MIN(fecha_estudio) < MAX(fecha_estudio)
"""


def patient_profile_clusters(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return models.patient_profile_clusters(t.resultado, t.estudio, t.biomarcador)


def predict_out_of_range(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return models.predict_out_of_range(t.resultado, t.estudio, t.paciente, AS_OF)


def recommendation_ranking(spark: SparkSession, path: str) -> DataFrame:
    t = LabTables(spark, path)
    return models.recommendation_ranking(t.resultado, t.recomendacion, t.paciente)

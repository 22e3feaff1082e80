"""Reports over uploaded CSV lines: the four typed loads, quarantine and dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.sources import csv_lines
from labflow.sources.tables import LabTables


def _classified(spark: SparkSession, path: str) -> DataFrame:
    return csv_lines.classify_lines(LabTables(spark, path).archivo_csv)


def csv_ingest_patients(spark: SparkSession, path: str) -> DataFrame:
    return csv_lines.patients(_classified(spark, path))


def csv_ingest_studies(spark: SparkSession, path: str) -> DataFrame:
    return csv_lines.studies(_classified(spark, path))


def csv_ingest_results(spark: SparkSession, path: str) -> DataFrame:
    return csv_lines.results(_classified(spark, path))


def csv_ingest_recommendations(spark: SparkSession, path: str) -> DataFrame:
    return csv_lines.recommendations(_classified(spark, path))


def csv_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return csv_lines.quarantine(_classified(spark, path))


def parse_mixed_dates(spark: SparkSession, path: str) -> DataFrame:
    return csv_lines.date_fields(_classified(spark, path))


def insert_if_absent(spark: SparkSession, path: str) -> DataFrame:
    """Stored patients plus uploaded patients whose id is not taken yet.

    Among uploaded rows with the same new id, the one from the smallest
    ``(nombre_archivo, nro_linea)`` wins. The choice is a min-by aggregate,
    folded partially on the map side, so an id repeated across very many
    files never gathers its rows in one place.
    """
    t = LabTables(spark, path)
    candidates = csv_lines.patients(csv_lines.classify_lines(t.archivo_csv))
    return append_absent_patients(t.paciente, candidates)


def append_absent_patients(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    cols = ["id_paciente", "nombre", "apellido", "fecha_nacimiento", "sexo"]
    first = (
        candidates.where(F.col("id_paciente").isNotNull())
        .groupBy("id_paciente")
        .agg(F.min(F.struct("nombre_archivo", "nro_linea", *cols[1:])).alias("_c"))
        .select("id_paciente", *[F.col(f"_c.{c}").alias(c) for c in cols[1:]])
    )
    new = first.join(existing.select("id_paciente"), "id_paciente", "left_anti")
    return existing.select(*cols).unionByName(new.select(*cols))


_BOM = "chr(65279)"

CLASSIFIED_LINES_SQL = f"""
WITH l AS (
  SELECT nombre_archivo, nro_linea, linea,
         regexp_replace(regexp_replace(linea, '^' || {_BOM}, ''), '\\r$', '') AS c,
         CASE WHEN nombre_archivo LIKE '%paciente.csv' THEN 'paciente'
              WHEN nombre_archivo LIKE '%estudio.csv' THEN 'estudio'
              WHEN nombre_archivo LIKE '%resultado.csv' THEN 'resultado'
              WHEN nombre_archivo LIKE '%recomendacion.csv' THEN 'recomendacion' END AS layout
  FROM archivo_csv
), f AS (
  SELECT *, string_split(c, ',') AS fs FROM l WHERE layout IS NOT NULL
), k AS (
  SELECT *,
    (trim(c) = ''
     OR c = CASE layout
              WHEN 'paciente' THEN 'id_paciente,nombre,apellido,fecha_nacimiento,sexo'
              WHEN 'estudio' THEN 'id_estudio,tipo_estudio,fecha_estudio'
              WHEN 'resultado' THEN 'id_resultado,id_paciente,id_estudio,id_biomarcador,valor_resultado,rango_min,rango_max'
              ELSE 'id_recomendacion,id_condicion,producto_recomendado,descripcion_recomendacion' END
     OR (layout = 'resultado' AND fs[1] = 'Resultado' AND len(list_filter(fs[2:], lambda x: x <> '')) = 0)) AS skip,
    CASE layout WHEN 'paciente' THEN 5 WHEN 'estudio' THEN 3 WHEN 'resultado' THEN 7 ELSE 4 END AS nf
  FROM f
), m AS (
  SELECT *,
    CASE WHEN len(fs) <> nf THEN 'field_count'
         WHEN NOT regexp_full_match(fs[1], '\\s*-?[0-9]+\\s*') THEN 'bad_number'
         WHEN layout = 'recomendacion' AND NOT regexp_full_match(fs[2], '\\s*-?[0-9]+\\s*') THEN 'bad_number'
         WHEN layout = 'resultado' AND NOT (
              regexp_full_match(fs[2], '\\s*-?[0-9]+\\s*') AND regexp_full_match(fs[3], '\\s*-?[0-9]+\\s*')
              AND regexp_full_match(fs[4], '\\s*-?[0-9]+\\s*')
              AND regexp_full_match(fs[5], '\\s*-?[0-9]+(\\.[0-9]+)?\\s*')
              AND (fs[6] = '' OR regexp_full_match(fs[6], '\\s*-?[0-9]+(\\.[0-9]+)?\\s*'))
              AND (fs[7] = '' OR regexp_full_match(fs[7], '\\s*-?[0-9]+(\\.[0-9]+)?\\s*'))) THEN 'bad_number'
    END AS motivo
  FROM k WHERE NOT skip
)
"""


def _date_sql(t: str) -> str:
    dmy = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$'"
    iso = "'^([0-9]{4})-([0-9]{2})-([0-9]{2})$'"

    def mk(y: str, m: str, d: str) -> str:
        return f"TRY_CAST(lpad({y}, 4, '0') || '-' || lpad({m}, 2, '0') || '-' || lpad({d}, 2, '0') AS DATE)"

    def g(p: str, i: int) -> str:
        return f"regexp_extract({t}, {p}, {i})"

    d_dmy = f"CASE WHEN regexp_matches({t}, {dmy}) THEN {mk(g(dmy, 3), g(dmy, 2), g(dmy, 1))} END"
    d_mdy = f"CASE WHEN regexp_matches({t}, {dmy}) THEN {mk(g(dmy, 3), g(dmy, 1), g(dmy, 2))} END"
    d_iso = f"CASE WHEN regexp_matches({t}, {iso}) THEN {mk(g(iso, 1), g(iso, 2), g(iso, 3))} END"
    return f"""COALESCE({d_dmy}, {d_mdy}, {d_iso}) AS fecha,
      CASE WHEN {d_dmy} IS NOT NULL THEN 'dmy' WHEN {d_mdy} IS NOT NULL THEN 'mdy'
           WHEN {d_iso} IS NOT NULL THEN 'iso' ELSE 'invalid' END AS forma,
      COALESCE({d_dmy} IS NOT NULL AND {d_mdy} IS NOT NULL AND {d_dmy} <> {d_mdy}, false) AS ambigua"""


def _nz(i: int) -> str:
    return f"NULLIF(fs[{i}], '')"


CSV_INGEST_PATIENTS_SQL = f"""{CLASSIFIED_LINES_SQL}
SELECT nombre_archivo, nro_linea, CAST(trim(fs[1]) AS BIGINT) AS id_paciente,
       {_nz(2)} AS nombre, {_nz(3)} AS apellido, fecha AS fecha_nacimiento, ambigua AS fecha_ambigua,
       {_nz(5)} AS sexo
FROM (SELECT *, {_date_sql(_nz(4))} FROM m WHERE layout = 'paciente' AND motivo IS NULL)
"""

CSV_INGEST_STUDIES_SQL = f"""{CLASSIFIED_LINES_SQL}
SELECT nombre_archivo, nro_linea, CAST(trim(fs[1]) AS BIGINT) AS id_estudio,
       {_nz(2)} AS tipo_estudio, fecha AS fecha_estudio, ambigua AS fecha_ambigua
FROM (SELECT *, {_date_sql(_nz(3))} FROM m WHERE layout = 'estudio' AND motivo IS NULL)
"""

CSV_INGEST_RESULTS_SQL = f"""{CLASSIFIED_LINES_SQL}
SELECT nombre_archivo, nro_linea,
       CAST(trim(fs[1]) AS BIGINT) AS id_resultado, CAST(trim(fs[2]) AS BIGINT) AS id_paciente,
       CAST(trim(fs[3]) AS BIGINT) AS id_estudio, CAST(trim(fs[4]) AS BIGINT) AS id_biomarcador,
       CAST(trim(fs[5]) AS FLOAT) AS valor_resultado,
       CAST(trim({_nz(6)}) AS FLOAT) AS rango_min, CAST(trim({_nz(7)}) AS FLOAT) AS rango_max
FROM m WHERE layout = 'resultado' AND motivo IS NULL
"""

CSV_INGEST_RECOMMENDATIONS_SQL = f"""{CLASSIFIED_LINES_SQL}
SELECT nombre_archivo, nro_linea, CAST(trim(fs[1]) AS BIGINT) AS id_recomendacion,
       CAST(trim(fs[2]) AS BIGINT) AS id_condicion, {_nz(3)} AS producto_recomendado,
       {_nz(4)} AS descripcion_recomendacion
FROM m WHERE layout = 'recomendacion' AND motivo IS NULL
"""

CSV_QUARANTINE_SQL = f"""{CLASSIFIED_LINES_SQL}
SELECT nombre_archivo, nro_linea, linea, motivo FROM m WHERE motivo IS NOT NULL
"""

PARSE_MIXED_DATES_SQL = f"""{CLASSIFIED_LINES_SQL}
SELECT nombre_archivo, nro_linea, texto, fecha, forma, ambigua FROM (
  SELECT nombre_archivo, nro_linea, {_nz(4)} AS texto, {_date_sql(_nz(4))}
  FROM m WHERE layout = 'paciente' AND motivo IS NULL
  UNION ALL
  SELECT nombre_archivo, nro_linea, {_nz(3)} AS texto, {_date_sql(_nz(3))}
  FROM m WHERE layout = 'estudio' AND motivo IS NULL
)
"""

INSERT_IF_ABSENT_SQL = f"""{CLASSIFIED_LINES_SQL}
, cand AS (
  SELECT nombre_archivo, nro_linea, CAST(trim(fs[1]) AS BIGINT) AS id_paciente,
         {_nz(2)} AS nombre, {_nz(3)} AS apellido, fecha AS fecha_nacimiento, {_nz(5)} AS sexo
  FROM (SELECT *, {_date_sql(_nz(4))} FROM m WHERE layout = 'paciente' AND motivo IS NULL)
), firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_paciente ORDER BY nombre_archivo, nro_linea) AS rn FROM cand
  ) WHERE rn = 1
)
SELECT id_paciente, nombre, apellido, fecha_nacimiento, sexo FROM paciente
UNION ALL
SELECT id_paciente, nombre, apellido, fecha_nacimiento, sexo FROM firsts
WHERE id_paciente NOT IN (SELECT id_paciente FROM paciente)
"""

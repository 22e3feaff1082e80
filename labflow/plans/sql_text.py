"""SQL fragments shared by the reference SQL of the reports.

The reference SQL states, in plain SQL over the stored tables, what each
report returns; the test suite runs it in DuckDB and compares. These
fragments are the two rules every report relies on.
"""

# Status of a result row, first match wins (value and bounds are FLOAT).
STATUS_CASE = """CASE
    WHEN valor_resultado IS NULL OR isnan(valor_resultado) THEN 'NULL'
    WHEN rango_min IS NOT NULL AND valor_resultado < rango_min THEN 'Bajo'
    WHEN rango_max IS NOT NULL AND valor_resultado > rango_max THEN 'Alto'
    ELSE 'Normal' END"""

# Distinct results, each with its status.
RESULTS_WITH_STATUS = f"""SELECT *, {STATUS_CASE} AS estado
    FROM (SELECT DISTINCT * FROM resultado)"""

# Default links: condition 1 for a low result, 2 for a high one.
DEFAULT_LINKS = f"""SELECT DISTINCT id_resultado,
        CAST(CASE estado WHEN 'Bajo' THEN 1 ELSE 2 END AS BIGINT) AS id_condicion
    FROM ({RESULTS_WITH_STATUS})
    WHERE estado IN ('Bajo', 'Alto')"""


def age_sql(birth: str, as_of: str) -> str:
    """Completed years from ``birth`` to the date literal ``as_of``."""
    num = f"(year({{d}}) * 10000 + month({{d}}) * 100 + day({{d}}))"
    diff = f"({num.format(d=f'DATE {as_of!r}')} - {num.format(d=birth)})"
    return f"CAST(trunc({diff} / 10000.0) AS INTEGER)"

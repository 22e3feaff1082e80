"""Integrity reports over every stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from labflow.operators import integrity
from labflow.schemas import CHECKED_TABLES, FOREIGN_KEYS, TABLES
from labflow.sources.tables import LabTables


def _db(spark: SparkSession, path: str) -> LabTables:
    return LabTables(spark, path)


def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return integrity.all_not_null(_db(spark, path))


def check_lengths(spark: SparkSession, path: str) -> DataFrame:
    return integrity.all_lengths(_db(spark, path))


def check_primary_key(spark: SparkSession, path: str) -> DataFrame:
    return integrity.all_primary_keys(_db(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return integrity.all_foreign_keys(_db(spark, path))


def integrity_violations(spark: SparkSession, path: str) -> DataFrame:
    return integrity.all_violations(_db(spark, path))


def integrity_report(spark: SparkSession, path: str) -> DataFrame:
    return integrity.integrity_summary(integrity.all_violations(_db(spark, path)))


def _key_sql(table: str) -> str:
    key = TABLES[table].key
    if len(key) == 1:
        return f"CAST({key[0]} AS VARCHAR)"
    return " || ',' || ".join(f"CAST({k} AS VARCHAR)" for k in key)


def _not_null_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column_name, {_key_sql(t)} AS row_key "
        f"FROM {t} WHERE {c} IS NULL"
        for t in CHECKED_TABLES
        for c in TABLES[t].required
    ]
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _lengths_sql() -> str:
    parts = [
        f"SELECT '{t}' AS table_name, 'max_length' AS rule, '{c}' AS column_name, {_key_sql(t)} AS row_key "
        f"FROM {t} WHERE length({c}) > {n}"
        for t in CHECKED_TABLES
        for c, n in TABLES[t].max_lengths.items()
    ]
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


def _primary_key_sql() -> str:
    parts = []
    for t in CHECKED_TABLES:
        key = TABLES[t].key
        not_null = " AND ".join(f"{k} IS NOT NULL" for k in key)
        parts.append(
            f"SELECT '{t}' AS table_name, 'primary_key' AS rule, '{','.join(key)}' AS column_name, "
            f"{_key_sql(t)} AS row_key, COUNT(*) AS filas FROM {t} WHERE {not_null} "
            f"GROUP BY {', '.join(key)} HAVING COUNT(*) > 1"
        )
    return "\nUNION ALL\n".join(parts)


def _foreign_keys_sql() -> str:
    parts = [
        f"SELECT '{child}' AS table_name, 'foreign_key' AS rule, '{col}' AS column_name, "
        f"{_key_sql(child)} AS row_key FROM {child} "
        f"WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {pcol} FROM {parent} WHERE {pcol} IS NOT NULL)"
        for child, col, parent, pcol in FOREIGN_KEYS
    ]
    return "SELECT DISTINCT * FROM (\n" + "\nUNION ALL\n".join(parts) + "\n)"


CHECK_NOT_NULL_SQL = _not_null_sql()
CHECK_LENGTHS_SQL = _lengths_sql()
CHECK_PRIMARY_KEY_SQL = _primary_key_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()

INTEGRITY_VIOLATIONS_SQL = f"""
{CHECK_NOT_NULL_SQL}
UNION ALL {CHECK_LENGTHS_SQL}
UNION ALL SELECT table_name, rule, column_name, row_key FROM ({CHECK_PRIMARY_KEY_SQL})
UNION ALL {CHECK_FOREIGN_KEYS_SQL}
"""

INTEGRITY_REPORT_SQL = f"""
SELECT table_name, rule, column_name,
       COUNT(DISTINCT row_key) + MAX(CASE WHEN row_key IS NULL THEN 1 ELSE 0 END) AS violaciones
FROM (
  {CHECK_NOT_NULL_SQL}
  UNION ALL {CHECK_LENGTHS_SQL}
  UNION ALL SELECT table_name, rule, column_name, row_key FROM ({CHECK_PRIMARY_KEY_SQL})
  UNION ALL {CHECK_FOREIGN_KEYS_SQL}
)
GROUP BY table_name, rule, column_name
"""

"""Typed reads of the laboratory tables.

A table lives at ``<base>/<name>.parquet`` (a file or a folder of part
files). Reads select the declared columns and cast them to the declared
types, so later stages can rely on the schema whatever wrote the files;
column pruning and filter pushdown still reach the Parquet scan because the
casts are plain projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.schemas import TABLES, TableSpec


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select ``spec``'s columns in declared order, cast to declared types.

    A column the input lacks becomes a typed null, which is how an omitted
    nullable column of an insert behaves.
    """
    have = set(df.columns)
    cols = []
    for name, dtype in spec.columns:
        if name in have:
            c = df[name] if df.schema[name].dataType == dtype else df[name].cast(dtype)
        else:
            c = F.lit(None).cast(dtype)
        cols.append(c.alias(name))
    return df.select(*cols)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared columns and types."""
    spec = TABLES[name]
    return conform_columns(spark.read.parquet(table_path(base, name)), spec)


class LabTables:
    """Lazy, typed access to the tables under one base folder.

    ``tables.resultado`` reads ``<base>/resultado.parquet`` on first use.
    A ``overrides`` mapping replaces tables with DataFrames already in hand,
    for example the conformed results of an earlier stage.
    """

    def __init__(self, spark: SparkSession, base: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base = base
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __contains__(self, name: str) -> bool:
        """Whether ``name`` was given or read already."""
        return name in self._cache

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    def with_tables(self, **frames: DataFrame) -> "LabTables":
        merged = dict(self._cache)
        merged.update(frames)
        return LabTables(self.spark, self.base, merged)

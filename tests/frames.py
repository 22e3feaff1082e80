"""Multiset comparison of query results, tolerant to float rounding."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLE_NAMES = [
    "paciente", "estudio", "biomarcador", "resultado", "condicion", "recomendacion",
    "cambio_resultado", "solicitud_estudio", "archivo_csv", "categoria_biomarcador",
    "biomarcador_categoria", "recomendacion_categoria",
]


class Rows:
    """Column names and Python-valued rows of a query result."""

    def __init__(self, columns: list[str], rows: list[tuple]):
        self.columns = list(columns)
        self.rows = rows

    def __len__(self) -> int:
        return len(self.rows)


def duckdb_rows(path: str, sql: str) -> Rows:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return Rows(cols, cur.fetchall())


def spark_rows(df) -> Rows:
    return Rows(df.columns, [tuple(r) for r in df.collect()])


def _canon(v, digits: int):
    if v is None:
        return ("null",)
    if isinstance(v, float) and math.isnan(v):
        return ("nan",)
    if isinstance(v, (np.floating, float)):
        f = float(v)
        if math.isnan(f):
            return ("nan",)
        if f == 0:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    if hasattr(v, "asDict"):
        return tuple(_canon(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((str(_canon(k, digits)), _canon(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2 and isinstance(v, list):
            return tuple(sorted((str(_canon(k, digits)), _canon(x, digits)) for k, x in v))
        return tuple(_canon(x, digits) for x in v)
    if v is pd.NaT:
        return ("null",)
    try:
        if pd.isna(v):
            return ("null",)
    except (TypeError, ValueError):
        pass
    return v


def rows_of(rows: Rows, digits: int = 6) -> Counter:
    out = Counter()
    for rec in rows.rows:
        out[tuple(_canon(v, digits) for v in rec)] += 1
    return out


class _Approx:
    """A float that equals another within a relative and an absolute tolerance."""

    def __init__(self, value: float):
        self.value = value

    def matches(self, other: "_Approx") -> bool:
        return math.isclose(self.value, other.value, rel_tol=1e-5, abs_tol=1e-9)


def _split(rec: tuple) -> tuple[tuple, tuple]:
    """Exact part of a canonical row (floats masked) and its floats in order."""
    exact, floats = [], []
    for v in rec:
        if isinstance(v, float):
            exact.append("~")
            floats.append(v)
        else:
            exact.append(v)
    return tuple(exact), tuple(floats)


def assert_same_rows(actual: Rows, expected: Rows, digits: int = 12) -> None:
    """Same multiset of rows; floats may differ by rounding noise."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    a = rows_of(actual, digits)
    e = rows_of(expected, digits)
    missing = e - a
    extra = a - e
    if missing or extra:
        # Pair the leftovers that differ only in their floats, within tolerance.
        pool: dict[tuple, list] = {}
        for rec, n in extra.items():
            exact, floats = _split(rec)
            pool.setdefault(exact, []).extend([floats] * n)
        unmatched = Counter()
        for rec, n in missing.items():
            exact, floats = _split(rec)
            for _ in range(n):
                candidates = pool.get(exact, [])
                hit = next(
                    (i for i, c in enumerate(candidates)
                     if all(_Approx(x).matches(_Approx(y)) for x, y in zip(c, floats))),
                    None,
                )
                if hit is None:
                    unmatched[rec] += 1
                else:
                    candidates.pop(hit)
        left = [c for cs in pool.values() for c in cs]
        assert not unmatched and not left, (
            f"{sum(unmatched.values())} rows missing, e.g. {list(unmatched)[:3]}; "
            f"{len(left)} extra, e.g. {left[:3]}"
        )

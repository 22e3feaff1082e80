"""Edge cases of the column functions and the CSV line loader."""

import datetime as dt
import unicodedata

import pytest
from pyspark.sql import functions as F

from labflow.functions.dates import age_years, parse_mixed_date
from labflow.functions.status import result_status
from labflow.functions.text import full_name, normalize_sex, normalized_text

NAN = float("nan")

STATUS_CASES = [
    (10.0, 10.0, 20.0, "Normal"),  # on the lower bound
    (20.0, 10.0, 20.0, "Normal"),  # on the upper bound
    (5.0, None, 20.0, "Normal"),  # no lower bound
    (25.0, None, 20.0, "Alto"),  # the upper bound still applies
    (5.0, 10.0, None, "Bajo"),  # the lower bound still applies
    (5.0, None, None, "Normal"),  # no bounds
    (15.0, 20.0, 10.0, "Bajo"),  # inverted range: low is tested first
    (100.000001, 70.0, 100.0, "Normal"),  # equal in single precision
    (None, 1.0, 2.0, "NULL"),
    (NAN, 1.0, 2.0, "NULL"),
    (-3.0, 0.0, 5.0, "Bajo"),
]


def test_status_rules(spark):
    df = spark.createDataFrame(
        [(i, v, lo, hi) for i, (v, lo, hi, _) in enumerate(STATUS_CASES)],
        "i int, valor_resultado float, rango_min float, rango_max float",
    )
    got = dict(df.select("i", result_status().alias("s")).collect())
    assert [got[i] for i in range(len(STATUS_CASES))] == [c[3] for c in STATUS_CASES]


AGE_CASES = [
    (dt.date(2000, 1, 1), dt.date(2026, 1, 1), 26),
    (dt.date(2000, 1, 2), dt.date(2026, 1, 1), 25),
    (dt.date(2000, 2, 29), dt.date(2001, 2, 28), 0),
    (dt.date(2000, 2, 29), dt.date(2001, 3, 1), 1),
    (dt.date(2027, 6, 1), dt.date(2026, 1, 1), -1),
    (None, dt.date(2026, 1, 1), None),
]


@pytest.mark.parametrize("birth,as_of,age", AGE_CASES)
def test_age_years(spark, birth, as_of, age):
    df = spark.createDataFrame([(birth,)], "b date")
    assert df.select(age_years("b", as_of)).first()[0] == age


DATE_CASES = [
    ("13/2/2020", dt.date(2020, 2, 13), "dmy", False),
    ("2/13/2020", dt.date(2020, 2, 13), "mdy", False),
    ("3/4/2020", dt.date(2020, 4, 3), "dmy", True),
    ("5/5/2020", dt.date(2020, 5, 5), "dmy", False),
    ("05/05/2020", dt.date(2020, 5, 5), "dmy", False),
    ("2020-02-29", dt.date(2020, 2, 29), "iso", False),
    ("2021-02-29", None, "invalid", False),
    ("29/2/2021", None, "invalid", False),
    ("1-11-02", None, "invalid", False),
    ("12/3/2020 ", None, "invalid", False),
    (None, None, "invalid", False),
]


@pytest.mark.parametrize("text,fecha,forma,ambigua", DATE_CASES)
def test_parse_mixed_date(spark, text, fecha, forma, ambigua):
    df = spark.createDataFrame([(text,)], "t string")
    r = df.select(parse_mixed_date("t").alias("d")).first()["d"]
    assert (r["fecha"], r["forma"], r["ambigua"]) == (fecha, forma, ambigua)


def test_full_name_keeps_text_and_nulls(spark):
    # Names made up for the test.
    df = spark.createDataFrame(
        [(" Ana", "Gomez "), ("", "Perez"), (None, "Lopez"), ("Luis", None)], "nombre string, apellido string"
    )
    assert [r[0] for r in df.select(full_name()).collect()] == [" Ana Gomez ", " Perez", None, None]


def test_normalized_text_merges_case_blanks_and_accents(spark):
    decomposed = unicodedata.normalize("NFD", "Análisis General")
    df = spark.createDataFrame(
        [("Análisis General",), (" ANALISIS   general ",), (decomposed,), ("Analisys General",), (None,)], "t string"
    )
    got = [r[0] for r in df.select(normalized_text("t")).collect()]
    assert got == ["analisis general"] * 3 + ["analisys general", None]


def test_normalize_sex(spark):
    df = spark.createDataFrame([("F",), (" f ",), ("Femenino",), ("m",), ("Masculino",), ("X",), ("",), (None,)], "s string")
    assert [r[0] for r in df.select(normalize_sex("s")).collect()] == ["F", "F", "F", "M", "M", "otro", "otro", "otro"]


def _lines(spark, name, texts):
    rows = [(i + 1, name, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "id_linea long, nombre_archivo string, nro_linea int, linea string")


def test_status_on_nan_bounds_never_raises(spark):
    df = spark.createDataFrame([(1.0, NAN, NAN)], "valor_resultado float, rango_min float, rango_max float")
    assert df.select(result_status()).first()[0] in ("Bajo", "Alto", "Normal")
    assert df.select(F.isnan("rango_min")).first()[0]

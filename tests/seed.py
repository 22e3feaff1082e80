"""A small laboratory database built in the tests.

The people, dates and values are made up for the tests. One patient has a
high and a low result, one a low and a normal result, one none at all; one
condition has no recommendation.
"""

from __future__ import annotations

import datetime as dt

from labflow.schemas import TABLES

D = dt.date

PATIENTS = [
    (1, "Noor", "Vass", D(1962, 3, 9), "F"),
    (2, "Teo", "Brandt", D(1979, 8, 30), "M"),
    (3, "Iria", "Koval", D(2004, 12, 24), None),
]
BIOMARKERS = [(1, "Ferritina", "ng/mL"), (2, "Potasio", "mmol/L"), (3, "Acido urico", "mg/dL")]
CONDITIONS = [(1, "Carencia"), (2, "Exceso"), (3, "En estudio")]
RECOMMENDATIONS = [
    (1, 2, "Agua", "Dos litros repartidos en el dia"),
    (2, 1, "Legumbres", "Tres raciones por semana"),
    (3, 1, "Frutos secos", None),
]
# Two registration requests: (request_id, patient, type, date, measurements).
REQUESTS = [
    (1, 2, "Chequeo de empresa", D(2024, 3, 4), [(3, 9.5, 2.5, 7.0), (1, 12.0, 30.0, 300.0)]),
    (2, 1, "Revision renal", D(2024, 6, 18), [(2, 3.0, 3.5, 5.0), (3, 4.0, 2.5, 7.0)]),
]
# The studies and results the two requests produce on an empty database.
STUDIES = [(1, "Chequeo de empresa", D(2024, 3, 4)), (2, "Revision renal", D(2024, 6, 18))]
RESULTS = [
    (1, 2, 1, 3, 9.5, 2.5, 7.0),
    (2, 2, 1, 1, 12.0, 30.0, 300.0),
    (3, 1, 2, 2, 3.0, 3.5, 5.0),
    (4, 1, 2, 3, 4.0, 2.5, 7.0),
]
# What the results link to: low ones to condition 1, high ones to condition 2.
LINKS = [(1, 2), (2, 1), (3, 1)]
AS_OF = D(2025, 1, 31)


def frame(spark, table, rows):
    return spark.createDataFrame(rows, TABLES[table].schema)


def seed_tables(spark):
    return {
        "paciente": frame(spark, "paciente", PATIENTS),
        "biomarcador": frame(spark, "biomarcador", BIOMARKERS),
        "condicion": frame(spark, "condicion", CONDITIONS),
        "recomendacion": frame(spark, "recomendacion", RECOMMENDATIONS),
        "estudio": frame(spark, "estudio", STUDIES),
        "resultado": frame(spark, "resultado", RESULTS),
    }


def requests_frame(spark):
    return spark.createDataFrame(REQUESTS, TABLES["solicitud_estudio"].schema)

"""The seed scenario end to end, against outputs derived by hand."""

import datetime as dt

import seed
from labflow.operators import marts


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect()) if cols else sorted(tuple(r) for r in df.collect())


def test_unit_dimension_in_code_point_order(spark):
    t = seed.seed_tables(spark)
    assert rows(marts.unit_dimension(t["biomarcador"])) == [(1, "mg/dL"), (2, "mmol/L"), (3, "ng/mL")]


def test_patient_recommendations(spark):
    t = seed.seed_tables(spark)
    v = marts.patient_recommendations(t["resultado"], t["paciente"], t["recomendacion"])
    assert rows(v, "id_paciente", "id_recomendacion") == [(1, 2), (1, 3), (2, 1), (2, 2), (2, 3)]


def test_facts_distances(spark):
    t = seed.seed_tables(spark)
    v = marts.result_facts(t["resultado"], t["estudio"])
    got = rows(v, "id_hecho", "diferencia_min", "diferencia_max")
    assert got == [(1, 7.0, 2.5), (2, -18.0, -288.0), (3, -0.5, -2.0), (4, 1.5, -3.0)]
    assert rows(v, "fecha_estudio")[0] == (dt.date(2024, 3, 4),)

"""Research reports on small tables, and what the anonymous extract gives away."""

import datetime as dt

from folders import sf_dir
from frames import Rows, assert_same_rows, duckdb_rows, spark_rows
from labflow.operators import episodes
from labflow.operators.research import finding_combinations, released_groups
from labflow.plans import research
from labflow.schemas import TABLES

RESULTS, STUDIES = TABLES["resultado"].schema, TABLES["estudio"].schema


def test_extract_has_the_clean_results_of_groups_that_are_large_enough(spark):
    path = sf_dir("sf0.001")
    rows = research.research_extract(spark, path, secret="made up for this test")
    assert_same_rows(spark_rows(rows.drop("seudonimo")), duckdb_rows(path, research.RESEARCH_EXTRACT_SQL))
    again = research.research_extract(spark, path, secret="made up for this test")
    other = research.research_extract(spark, path)
    names = [{r.seudonimo for r in df.select("seudonimo").distinct().collect()} for df in (rows, again, other)]
    assert names[0] == names[1] and not names[0] & names[2] and len(names[0]) == len(names[2])


def test_small_groups_are_coarsened_step_by_step(spark):
    sizes = {
        ("F", 1980): 10, ("F", 1981): 9, ("F", 1982): 1, ("F", 1990): 4, ("F", None): 6,
        ("M", 1980): 9, ("M", None): 10, ("otro", 1970): 12,
    }
    people = spark.createDataFrame([key for key, n in sizes.items() for _ in range(n)], "sexo string, anio int")
    got = {(r.sexo, r.anio): (r.nacido_desde, r.nacido_hasta) for r in released_groups(people).collect()}
    assert got == {
        ("F", 1980): (1980, 1980), ("F", 1981): (1980, 1989), ("F", 1982): (1980, 1989), ("F", 1990): (None, None), ("F", None): (None, None),
        ("M", None): (None, None), ("otro", 1970): (1970, 1970),
    }


def _result(n, study, biomarker, status):
    return (n, 1, study, biomarker, {"Bajo": 0.0, "Normal": 1.5, "Alto": 3.0}[status], 1.0, 2.0)


def test_episodes_begin_and_end_with_their_findings(spark):
    day = lambda n: dt.date(2024, 1, n)
    studies = spark.createDataFrame([(n, "x", day(n)) for n in range(1, 10)], STUDIES)
    results = [
        _result(1, 1, 1, "Alto"), _result(2, 2, 2, "Bajo"), _result(3, 3, 1, "Alto"), _result(4, 4, 2, "Normal"), _result(5, 5, 2, "Bajo"),
        # Of two results on one day the last one counts.
        _result(6, 6, 1, "Normal"), _result(7, 6, 1, "Alto"), _result(8, 7, 1, "Alto"), _result(9, 7, 1, "Normal"),
        # One finding comes as the other goes.
        _result(10, 8, 1, "Alto"), _result(11, 8, 2, "Alto"),
    ]
    rules = spark.createDataFrame([(7, 1, "Alto"), (7, 2, "Bajo"), (8, 2, "Alto")], "id_condicion long, id_biomarcador long, estado string")
    advice = spark.createDataFrame([(5, 7, "", ""), (4, 7, "", "")], TABLES["recomendacion"].schema)
    found = episodes.condition_episodes(spark.createDataFrame(results, RESULTS), studies, advice, rules)
    assert_same_rows(spark_rows(found), Rows(found.columns, [
        (1, 7, day(2), day(4), [4, 5]), (1, 7, day(5), day(7), [4, 5]), (1, 8, day(8), None, []),
    ]))


def test_combinations_of_three_findings_and_of_an_empty_table(spark):
    panels = [("Alto", "Bajo", "Alto"), ("Alto", "Bajo", "Alto"), ("Alto", "Normal", "Normal"), ("Normal", "Normal", "Normal")]
    results = [_result(10 * s + b, s, b, status) for s, panel in enumerate(panels) for b, status in zip((2, 3, 11), panel)]
    frame = spark.createDataFrame(results, RESULTS)
    got = {r.combinacion: (r.n_hallazgos, r.n_paneles, round(r.elevacion, 9)) for r in finding_combinations(frame, panels_each=2).collect()}
    assert got == {
        "2:Alto+3:Bajo": (2, 2, round(4 / 3, 9)), "2:Alto+11:Alto": (2, 2, round(4 / 3, 9)), "3:Bajo+11:Alto": (2, 2, 2.0),
        "2:Alto+3:Bajo+11:Alto": (3, 2, round(8 / 3, 9)),
    }
    assert finding_combinations(frame.limit(0)).count() == 0

"""Parallel operators against brute-force versions on rows the tests build."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from folders import sf_dir
from labflow.functions.status import result_status
from labflow.functions.text import normalize_sex
from labflow.operators import graph, statistics
from labflow.operators.analytics import study_panel
from labflow.operators.corrections import current_results
from labflow.operators.keys import assign_keys_above, running_totals
from labflow.operators.reports import dashboard_cube
from labflow.operators.results import conform_results, distinct_results, join_studies, without_copies
from labflow.operators.sequences import crowded, id_block, sequence_steps
from labflow.sources.tables import LabTables


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    ids=st.lists(st.integers(min_value=-50, max_value=10_000), min_size=0, max_size=60, unique=True),
    parts=st.integers(min_value=1, max_value=7),
    offset=st.integers(min_value=0, max_value=1000),
)
def test_keys_follow_the_order_whatever_the_partitioning(spark, ids, parts, offset):
    df = spark.createDataFrame([(i,) for i in ids], "k long").repartition(parts)
    got = dict((r["k"], r["id"]) for r in assign_keys_above(df, "k", "id", offset, num_buckets=3).collect())
    assert got == {k: offset + rank for rank, k in enumerate(sorted(ids), start=1)}


def test_running_totals_with_weights(spark):
    rows = [(i, i % 4) for i in range(1, 40)]
    random.Random(3).shuffle(rows)
    df = spark.createDataFrame(rows, "k long, w int").repartition(5)
    got = dict((r["k"], r["before"]) for r in running_totals(df, "k", {"before": F.col("w")}, num_buckets=4).collect())
    acc, want = 0, {}
    for k, w in sorted(rows):
        want[k] = acc
        acc += w
    assert got == want


def _brute_sequences(rows):
    """Position, predecessor and running out-of-range count per (patient, biomarker)."""
    out = {}
    groups = {}
    for r in rows:
        groups.setdefault((r[1], r[2]), []).append(r)
    for g in groups.values():
        g.sort(key=lambda r: (r[3], r[0]))
        count = 0
        for pos, r in enumerate(g, start=1):
            count += r[4]
            earlier = [x[5] for x in g[: pos - 1]]
            out[r[0]] = (pos, g[pos - 2][0] if pos > 1 else None, count, min(earlier) if earlier else None)
    return out


@pytest.mark.parametrize("cut", [None, [], [1], [1, 3]])
def test_sequence_steps_match_a_sort_with_a_hot_group(spark, cut):
    rng = random.Random(7)
    rows = []
    for rid in range(1, 400):
        hot = rid % 3 != 0  # two thirds of the rows belong to one patient and biomarker
        patient, bio = (1, 1) if hot else (rng.randint(2, 6), rng.randint(1, 3))
        rows.append((rid * 7, patient, bio, rng.randint(0, 12), rng.randint(0, 1), rng.randint(0, 1000)))
    df = spark.createDataFrame(rows, "id_resultado long, p long, b long, d int, f int, m int").repartition(4)
    # Blocks of four ids cut the hot group into many chunks.
    chunked = df.withColumn("_block", id_block("id_resultado", 4))
    seq = sequence_steps(
        chunked,
        ["p", "b"],
        ["d", "id_resultado"],
        ["d", "_block"],
        carry=["id_resultado"],
        weights={"n_f": F.col("f")},
        mins_before={"m_before": F.col("m")},
        cut=None if cut is None else spark.createDataFrame([(p,) for p in cut], "p long"),
    )
    got = {r["id_resultado"]: (r["pos"], r["prev_id_resultado"], r["n_f"], r["m_before"]) for r in seq.collect()}
    assert got == _brute_sequences(rows)


def test_only_patients_with_many_results_are_crowded(spark):
    rows = spark.createDataFrame([(1,)] * 5 + [(2,)] * 3 + [(3,)], "p long")
    assert [r.p for r in crowded(rows, "p", most=3).collect()] == [1]


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_study = {}
    for p, s in edges:
        find(p)
        by_study.setdefault(s, []).append(p)
    for members in by_study.values():
        for other in members[1:]:
            a, b = find(members[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for p in parent:
        comps.setdefault(find(p), []).append(p)
    return {p: (min(m), len(m)) for m in comps.values() for p in m}


def test_patient_groups_match_union_find(spark):
    results = LabTables(spark, sf_dir("sf0.001")).resultado
    edges = [(r[0], r[1]) for r in results.select("id_paciente", "id_estudio").distinct().collect()]
    got = {r[0]: (r[1], r[2]) for r in graph.connected_patients(results).collect()}
    assert got == _union_find(edges)


def test_patient_groups_on_a_chain(spark):
    # Patients 5-4-3-2-1 linked in a chain through shared studies, plus a loner.
    rows = [(i, 5, p, 10 + s, 1, 1.0, None, None) for i, (p, s) in enumerate(
        [(5, 1), (4, 1), (4, 2), (3, 2), (3, 3), (2, 3), (2, 4), (1, 4), (9, 7)], start=1)]
    df = spark.createDataFrame(
        [(r[0], r[2], r[3], r[4], r[5], r[6], r[7]) for r in rows],
        "id_resultado long, id_paciente long, id_estudio long, id_biomarcador long, "
        "valor_resultado float, rango_min float, rango_max float",
    )
    got = sorted(tuple(r) for r in graph.connected_patients(df).collect())
    assert got == [(1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 1, 5), (5, 1, 5), (9, 9, 1)]


def test_quantiles_within_rank_tolerance(spark):
    results = LabTables(spark, sf_dir("sf0.01")).resultado
    got = {r["id_biomarcador"]: r for r in statistics.biomarker_value_quantiles(results).collect()}
    values = {}
    for r in statistics.measured_values(results).select("id_biomarcador", "valor_resultado").collect():
        values.setdefault(r[0], []).append(r[1])
    for bio, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[bio]["n_valores"] == n
        for q, col in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
            exact_rank = max(1, -(-int(q * n * 1_000_000) // 1_000_000))
            value = got[bio][col]
            lo = sum(1 for v in vs if v < value) + 1
            hi = sum(1 for v in vs if v <= value)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1, (bio, q)


def test_distinct_patients_exact_when_small_and_close_when_large(spark):
    results = LabTables(spark, sf_dir("sf0.1")).resultado
    got = dict(statistics.distinct_patients_approx(results).collect())
    exact = dict(results.groupBy("id_biomarcador").agg(F.count_distinct("id_paciente")).collect())
    assert got.keys() == exact.keys()
    for bio, n in exact.items():
        if n < 100:
            assert got[bio] == n
        else:
            assert abs(got[bio] - n) <= 0.05 * n


RESULT_ROW = "id_resultado long, id_paciente long, id_estudio long, id_biomarcador long, valor_resultado float, rango_min float, rango_max float"


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_copies_are_found_without_a_table_of_all_results(spark):
    rows = [(1, 1, 1, 1, 5.0, 1.0, 9.0)] * 3 + [(None, 1, 1, 1, 6.0, 1.0, 9.0)] * 2 + [(2, 1, 2, 1, 7.0, 1.0, 9.0)]
    df = spark.createDataFrame(rows, RESULT_ROW).repartition(3)
    distinct = distinct_results(df)
    assert sorted(r.valor_resultado for r in distinct.collect()) == [5.0, 6.0, 7.0]
    dated = join_studies(df, spark.createDataFrame([(1, "a"), (2, "b")], "id_estudio long, tipo string"))
    assert sorted((r.valor_resultado, r.tipo) for r in dated.collect()) == [(5.0, "a"), (6.0, "a"), (7.0, "b")]
    assert "Aggregate" not in _plan(distinct) + _plan(dated)


def test_panels_sort_results_once_before_they_are_shuffled_by_panel(spark):
    steps = _plan(study_panel(LabTables(spark, sf_dir("sf0.001")).resultado)).split("Exchange")
    assert [step.count("Sort [") for step in steps] == [0, 1, 1, 0]


def test_panels_with_copies_repeated_biomarkers_and_missing_values(spark):
    nan = float("nan")
    rows = [
        (1, 7, 5, 1, 1.5), (1, 7, 5, 1, 1.5),  # A copy.
        (2, 7, 5, 2, 2.0), (4, 7, 5, 2, None), (3, 7, 5, 2, 3.0),  # A repeated biomarker: the largest id wins, even without a value.
        (5, 8, 5, 1, nan), (6, 7, 6, 1, 6.0),  # One patient in two studies, two patients in one.
        (7, None, 5, 1, 7.0), (8, None, 5, 1, 8.0), (9, 7, None, 3, 9.0),
    ]
    schema = "id_resultado long, id_paciente long, id_estudio long, id_biomarcador long, valor_resultado float, rango_min float, rango_max float"
    found = study_panel(spark.createDataFrame([(*r, None, None) for r in rows], schema)).collect()
    assert {(r.id_estudio, r.id_paciente): (str(r.valores), r.n_resultados) for r in found} == {
        (5, 7): ("{1: 1.5, 2: None}", 4), (5, 8): ("{1: nan}", 1), (6, 7): ("{1: 6.0}", 1),
        (5, None): ("{1: 8.0}", 2), (None, 7): ("{3: 9.0}", 1),
    }
    assert len(found) == 5
    assert study_panel(spark.createDataFrame([], schema)).isEmpty()


def test_values_are_not_shuffled_where_only_the_status_is_needed(spark):
    t = LabTables(spark, sf_dir("sf0.001"))
    current = current_results(t.resultado, t.cambio_resultado, status=True).select("id_resultado", "id_estudio", "estado")
    assert "rango_min" not in _plan(current).split("Exchange")[0]
    plain = current_results(t.resultado, t.cambio_resultado).select("id_resultado", "id_estudio", result_status().alias("estado"))
    assert sorted(current.collect()) == sorted(plain.collect())


def test_dashboard_totals_with_missing_values_and_repeated_rows(spark):
    results = [
        (1, 1, 1, 1, 5.0), (1, 1, 1, 1, 5.0),  # A copy, too high.
        (2, 1, 2, 1, None), (3, 2, 1, 2, 0.5),  # Two categories; none.
        (4, 3, 3, 1, 5.0), (5, 9, 1, 1, 5.0), (6, 1, 1, 9, 5.0),  # No date, unknown patient, unknown biomarker.
    ]
    columns = "id_resultado long, id_paciente long, id_estudio long, id_biomarcador long, valor_resultado float, rango_min float, rango_max float"
    cube = dashboard_cube(
        spark.createDataFrame([(*r, 1.0, 2.0) for r in results], columns),
        spark.createDataFrame([(1, "F"), (2, None), (3, "F")], "id_paciente long, sexo string"),
        spark.sql("SELECT * FROM VALUES (1L, DATE'2024-01-01'), (2L, DATE'2025-01-01'), (3L, NULL) AS t(id_estudio, fecha_estudio)"),
        spark.createDataFrame([(1,), (2,)], "id_biomarcador long"),
        spark.createDataFrame([(1, 10), (1, 10), (1, 11)], "id_biomarcador long, id_categoria long"),
    )
    found = {tuple(r)[:4]: tuple(r)[4:] for r in cube.collect()}
    female, unknown = normalized_sexes(spark, "F", None)
    assert len(found) == cube.count() == 1 + 2 + 2 + 3 + 3 + 5 + 3 + 5
    assert found["total", None, None, None] == (2, 3, 2)
    assert found["anio", 2024, None, None] == (2, 2, 2)
    assert found["sexo", None, female, None] == (1, 2, 1) and found["sexo", None, unknown, None] == (1, 1, 1)
    assert found["id_categoria", None, None, 10] == (1, 2, 1) and found["id_categoria", None, None, None] == (1, 1, 1)
    assert found["anio+sexo+id_categoria", 2025, female, 11] == (1, 1, 0)


def normalized_sexes(spark, *sexes):
    return [r[0] for r in spark.createDataFrame([(s,) for s in sexes], "sexo string").select(normalize_sex("sexo")).collect()]


def test_outliers_are_found_without_gathering_a_biomarker(spark):
    rows = [(i, 1, 1, 1, float(i % 5), 1.0, 9.0) for i in range(50)] + [(99, 1, 1, 1, 500.0, 1.0, 9.0)]
    found = statistics.outlier_values(spark.createDataFrame(rows, RESULT_ROW))
    assert [(r.id_resultado, r.mediana, r.mad) for r in found.collect()] == [(99, 2.0, 1.0)]
    assert "SortMergeJoin" not in _plan(found)


def test_results_are_not_shuffled_to_check_their_references(spark):
    rows = [(1, 1, 1, 1, 5.0, 1.0, 9.0), (2, 7, 1, 1, 5.0, 1.0, 9.0), (3, None, 1, 1, 5.0, 1.0, 9.0), (4, 1, 8, 1, 5.0, 1.0, 9.0), (5, 1, None, 1, 5.0, 1.0, 9.0)]
    ids = lambda name: spark.createDataFrame([(1,), (2,)], f"{name} long")
    clean, rejected = conform_results(spark.createDataFrame(rows, RESULT_ROW), ids("id_paciente"), ids("id_estudio"), ids("id_biomarcador"))
    assert [r.id_resultado for r in clean.collect()] == [1]
    reasons = {r.id_resultado: r.motivo for r in rejected.collect()}
    assert reasons == {2: "unknown_patient", 3: "unknown_patient", 4: "unknown_study", 5: "unknown_study"}
    assert "hashpartitioning(id_paciente" not in _plan(clean) and "hashpartitioning(id_estudio" not in _plan(clean)


def test_references_are_looked_up_in_the_tables_that_results_come_from(spark):
    stored = spark.createDataFrame([(1, 1, 1, 1, 5.0, 1.0, 9.0), (2, 1, 1, 1, 5.0, 1.0, 9.0)], RESULT_ROW)
    change = spark.createDataFrame([(2, 7, 1, 1, 5.0, 1.0, 9.0)], RESULT_ROW)
    corrected = stored.where("id_resultado = 1").unionByName(change)
    ids = lambda name: spark.createDataFrame([(1,)], f"{name} long")
    clean, rejected = conform_results(corrected, ids("id_paciente"), ids("id_estudio"), ids("id_biomarcador"), named_in=[stored, change])
    assert [r.id_resultado for r in clean.collect()] == [1]
    assert [(r.id_resultado, r.motivo) for r in rejected.collect()] == [(2, "unknown_patient")]


def _placed_results(spark, n=2000):
    """Results in four partitions, with ``at``, the partition in which each is stored."""
    values = "id AS id_resultado, id % 100 AS id_paciente, id AS id_estudio, 1L AS id_biomarcador, 5f AS valor_resultado, 1f AS rango_min, 9f AS rango_max"
    return spark.range(0, n, 1, 4).selectExpr(*values.split(", ")).withColumn("at", F.spark_partition_id())


def _share_moved(df):
    return df.select((F.col("at") != F.spark_partition_id()).cast("double").alias("moved")).agg(F.avg("moved")).first()[0]


@pytest.fixture()
def joins_by_shuffle(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_only_copies_are_gathered_from_a_wide_table(spark):
    rows = [(i, 1, 1, 1, 5.0, 1.0, 9.0) for i in [*range(50), 7, 7, 8]] + [(None, 1, 1, 1, 5.0, 1.0, 9.0)] * 2
    results = spark.createDataFrame(rows, RESULT_ROW)
    single = without_copies(results, "id_resultado")
    assert sorted(r.id_resultado for r in single.where("id_resultado IS NOT NULL").collect()) == list(range(50))
    assert single.where("id_resultado IS NULL").count() == 1

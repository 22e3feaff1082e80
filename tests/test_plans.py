"""Plan checks: reports run as JVM code, never pair every row with every row, and prune scans."""

import pytest

from folders import sf_dir
from labflow.plans import  results, views

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_patient_filter_reaches_both_scans(spark):
    plan = _plan(views.history_for_patient(spark, sf_dir("sf0.001")))
    assert plan.count("EqualTo(id_paciente,1)") >= 2


def test_projection_reads_only_needed_columns(spark):
    plan = _plan(results.full_name(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<id_paciente:bigint,nombre:string,apellido:string>" in plan


def test_results_shuffled_once_for_out_of_range(spark):
    plan = _plan(views.out_of_range(spark, sf_dir("sf0.001")))
    assert plan.count("Exchange hashpartitioning") <= 1

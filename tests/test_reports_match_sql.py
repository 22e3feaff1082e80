"""Every report equals its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from folders import sf_dir
from frames import assert_same_rows, duckdb_rows, spark_rows
from labflow.plans import analytics, marts, registration, results, views


def _check(spark, module, name, folder):
    path = sf_dir(folder)
    actual = spark_rows(getattr(module, name)(spark, path))
    expected = duckdb_rows(path, getattr(module, name.upper() + "_SQL"))
    assert_same_rows(actual, expected)


def test_assign_keys(spark):
    path = sf_dir("sf0.001")
    actual = spark_rows(registration.assign_keys_to_requests(spark, path))
    assert_same_rows(actual, duckdb_rows(path, registration.ASSIGN_KEYS_SQL))


# Reports whose joins to patients and studies change strategy with table size.
SHUFFLE_CASES = [
    (results, "conform_results"),
    (views, "patient_history"),
    (views, "out_of_range"),
    (views, "biomarker_conditions"),
    (marts, "result_facts"),
    (analytics, "latest_result_per_biomarker"),
    (analytics, "result_deltas"),
    (analytics, "time_between_studies"),
]


@pytest.mark.parametrize("module,name", SHUFFLE_CASES, ids=[n for _, n in SHUFFLE_CASES])
def test_large_dimension_joins(spark, module, name):
    """With patients and studies too large to broadcast, the shuffle joins give the same rows."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        _check(spark, module, name, "sf0.001")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

"""The command-line runner finds reports by name and writes them as Parquet."""

import os

import pytest

from folders import sf_dir
from labflow import __main__ as cli


def test_unknown_report_is_an_error():
    with pytest.raises(SystemExit):
        cli.main(["no_such_report", "/tmp", "/tmp/out"])


def test_runs_a_report(spark, scratch):
    out = os.path.join(scratch, "oor")
    assert cli.main(["out_of_range", sf_dir("sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_scaled_settings():
    from labflow.session import scaled_conf

    small = scaled_conf(10 * 1024**2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = scaled_conf(100 * 1024**4, cores=8000)
    assert big["spark.sql.shuffle.partitions"] == "100000"

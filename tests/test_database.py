"""The stored database: repeated loads add nothing, corrections are appended, unfinished jobs stay unseen."""

import datetime as dt
from labflow.operators import corrections
from labflow.operators.keys import narrowed
from pyspark.sql import functions as F
from pyspark.sql import types as T

AT = dt.datetime(2026, 3, 1)


def test_few_keys_narrow_a_large_table_before_it_is_joined(spark):
    rows = spark.range(100_000).select(F.when(F.col("id") > 0, F.col("id")).alias("key"), F.lit("x").alias("other"))
    keys = spark.range(0, 200_000, 1000).withColumnRenamed("id", "key")
    left = narrowed(rows, keys, "key")
    assert left.columns == rows.columns
    assert left.join(keys, "key").count() == 99
    assert left.count() < 200

"""Consecutive surrogate keys, assigned in parallel.

Parquet tables have no identity columns, ``monotonically_increasing_id``
depends on the partitioning and a global ``row_number`` runs in one task.
Instead rows are cut into buckets by an order-preserving function of their
(unique) order key: the bucket bounds are approximate quantiles of the
leading key column, computed once and used as literals, so every use of
the buckets agrees. Each bucket is numbered with ``row_number`` on its own,
and the numbers are shifted by the running total of the sizes of the
buckets before it. Only one row per bucket (its size) is combined
centrally, so the work stays parallel and the ids do not depend on how the
input was split or ordered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

# Relative rank error of the bucket bounds; it only affects bucket sizes.
_QUANTILE_ERROR = 0.001
# Most buckets used; each bucket is numbered by one window task.
MAX_KEY_BUCKETS = 16_384

# Rows of the bitmap that ``narrowed`` sends to every task, of 64 keys each.
BITMAP_WORDS = 1 << 20


def max_key(df: DataFrame, key: str) -> int:
    """The largest value of ``key`` in ``df``, or 0 when it has none."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def _with_bucket(df: DataFrame, lead: str, bounds: list[float]) -> DataFrame:
    """``df`` with ``_bucket``, the index of the bound interval holding ``lead``.

    A non-decreasing function of ``lead``, found by binary search over the
    sorted bounds inside the JVM.
    """
    if not bounds:
        return df.withColumn("_bucket", F.lit(0))
    splits = [float("-inf")] + bounds + [float("inf")]
    staged = df.withColumn("_lead", F.col(lead).cast("double"))
    bucketed = Bucketizer(splits=splits, inputCol="_lead", outputCol="_bucket").transform(staged)
    return bucketed.withColumn("_bucket", F.col("_bucket").cast("int")).drop("_lead")


def running_totals(
    df: DataFrame,
    order: str | Sequence[str],
    weights: dict[str, Column],
    num_buckets: int | None = None,
) -> DataFrame:
    """``df`` with, for each ``name: weight``, the sum of ``weight`` over all rows before it.

    Rows are ordered by ``order``, which must be unique over ``df`` and
    whose first column must be numeric. The sums are exclusive (0 for the
    first row) and do not depend on how the input is partitioned.
    """
    cols = [order] if isinstance(order, str) else list(order)
    spark = df.sparkSession
    n = min(num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions")), MAX_KEY_BUCKETS)
    probs = [i / n for i in range(1, n)]
    error = min(_QUANTILE_ERROR, 1.0 / (4 * n))
    bounds = sorted({float(b) for b in df.approxQuantile(cols[0], probs, error) if b is not None})
    bucketed = _with_bucket(
        df.select("*", *[w.cast("long").alias(f"_w_{k}") for k, w in weights.items()]), cols[0], bounds
    )
    before_in_bucket = Window.partitionBy("_bucket").orderBy(*cols).rowsBetween(Window.unboundedPreceding, -1)
    ranked = bucketed.select(
        "*", *[F.coalesce(F.sum(f"_w_{k}").over(before_in_bucket), F.lit(0)).alias(f"_in_{k}") for k in weights]
    )
    sizes = bucketed.groupBy("_bucket").agg(*[F.sum(f"_w_{k}").alias(f"_n_{k}") for k in weights])
    # One row per bucket: a bounded table, so a global running sum is cheap.
    earlier_buckets = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_bucket", *[F.coalesce(F.sum(f"_n_{k}").over(earlier_buckets), F.lit(0)).alias(f"_start_{k}") for k in weights]
    )
    keyed = ranked.join(F.broadcast(starts), "_bucket")
    out = keyed.select("*", *[(F.col(f"_start_{k}") + F.col(f"_in_{k}")).cast("long").alias(k) for k in weights])
    helpers = ["_bucket"] + [f"_{p}_{k}" for k in weights for p in ("w", "in", "start")]
    return out.drop(*helpers)


def assign_keys_above(
    df: DataFrame,
    order: str | Sequence[str],
    key_name: str,
    offset: int = 0,
    num_buckets: int | None = None,
) -> DataFrame:
    """``df`` with ``key_name`` = ``offset`` + rank of the row by ``order`` (from 1).

    ``order`` must be unique over ``df`` and its first column numeric. The
    result is the same however the input is partitioned or ordered.
    """
    totals = running_totals(df, order, {key_name: F.lit(1)}, num_buckets)
    return totals.withColumn(key_name, (F.col(key_name) + F.lit(offset + 1)).cast("long"))


def assign_keys(
    rows: DataFrame,
    existing: DataFrame | None,
    key_name: str,
    order: str | Sequence[str],
    existing_key: str | None = None,
) -> DataFrame:
    """New rows keyed consecutively above the largest key of ``existing`` (1 up when empty)."""
    offset = 0 if existing is None else max_key(existing, existing_key or key_name)
    return assign_keys_above(rows, order, key_name, offset)


def narrowed(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """``rows`` whose ``column`` is in ``keys``, and a few others: for a join of a large table with few keys.

    The keys are marked in a bitmap that every task gets, so that the join after
    this hardly shuffles more of the table than it finds. The bitmap has a fixed
    size; the more keys there are, the more other rows stay.
    """
    return parted(rows, keys, column)[0]


def parted(rows: DataFrame, keys: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: as ``narrowed`` finds them, and the others, none of which has its ``column`` in ``keys``.

    All rows with the same value are in the same part, null being a value too.
    """
    place = F.pmod(F.xxhash64(column), F.lit(64 * BITMAP_WORDS))
    word, bit = F.floor(place / 64).alias("_word"), F.expr("shiftleft(1L, cast(_place % 64 as int))")
    marked = keys.select(place.alias("_place"), word).groupBy("_word").agg(F.bit_or(bit).alias("_bits"))
    placed = rows.select("*", place.alias("_place"), word)
    found = F.col("_bits").bitwiseAND(bit) != 0
    return (
        placed.join(F.broadcast(marked), "_word").where(found).select(*rows.columns),
        placed.join(F.broadcast(marked), "_word", "left").where(~F.coalesce(found, F.lit(False))).select(*rows.columns),
    )

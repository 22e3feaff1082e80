"""Ordered sequences within groups, without gathering a group in one task.

Per-patient, per-biomarker histories need "the previous result" and "the
position in the sequence". A window partitioned by the group alone would
send a hot group (the quality-control patient, a chronic patient) to a
single task. Instead each group is cut into chunks by an order-preserving
key, such as the study date; a chunk is as large as what the group has on
one date:

1. within each chunk, a window gives the local position, running sums and
   the predecessor;
2. one summary row per chunk (its size, sums and last row) is folded with a
   partial aggregate;
3. a window over the summaries of a group, which are few, gives each chunk
   the totals before it and the last row of the chunk before it;
4. joining back on the chunk key completes positions, sums and
   predecessors.

The rows are shuffled once on the chunk key; the summaries are small.

Most groups are small enough to stay whole. Where a caller names the crowded
ones, only those are cut and summarised; without any, one window does it all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from labflow.session import materialize

# Largest number of result ids that share one chunk of a group on one date.
CHUNK_IDS = 1 << 16
# A patient with more results than this is crowded.
WHOLE_ROWS = 100_000


def id_block(col: str = "id_resultado", size: int = CHUNK_IDS) -> Column:
    """An order-preserving block number of an id."""
    return F.floor(F.col(col) / F.lit(size)).cast("long")


def crowded(rows: DataFrame, key: str, most: int = WHOLE_ROWS) -> DataFrame:
    """The values of ``key`` that more than ``most`` of the ``rows`` have, looked up at once."""
    return materialize(rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > most).select(key))


def sequence_steps(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    chunk: Sequence[str],
    carry: Sequence[str] = (),
    weights: dict[str, Column] | None = None,
    mins_before: dict[str, Column] | None = None,
    cut: DataFrame | None = None,
) -> DataFrame:
    """``df`` with ``pos`` (1-based position in its group), ``prev_<c>`` for ``carry``
    columns (null for the first row), per weight its inclusive running sum, and
    per ``mins_before`` entry the minimum of that column over the rows before
    (null for the first row).

    ``order`` must be unique within a group, and ``chunk`` columns must be a
    non-decreasing function of ``order`` within a group (for example the
    date and a block of the id when ordering by date then id).

    ``cut`` lists, in one column of ``group``, the groups to cut into chunks;
    without it all are. Rows without a group or chunk are left out.
    """
    group, order, chunk, carry = list(group), list(order), list(chunk), list(carry)
    weights = weights or {}
    mins_before = mins_before or {}
    part = group + chunk
    rows, whole = df, cut is not None and cut.isEmpty()
    if cut is not None:
        rows = df.where(" AND ".join(f"{c} IS NOT NULL" for c in part))
        part = group
    if cut is not None and not whole:
        # Crowded groups are few, as each has many rows.
        rows = rows.join(F.broadcast(cut.withColumn("_cut", F.lit(True))), cut.columns, "left")
        rows = rows.withColumns({f"_c_{c}": F.when(F.col("_cut"), F.col(c)) for c in chunk})
        chunk = [f"_c_{c}" for c in chunk]
        part = group + chunk
    base = rows.select(
        "*",
        *[w.cast("long").alias(f"_w_{k}") for k, w in weights.items()],
        *[m.alias(f"_m_{k}") for k, m in mins_before.items()],
    )
    local_w = Window.partitionBy(*part).orderBy(*order)
    upto = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = base.select(
        "*",
        F.row_number().over(local_w).alias("_lpos"),
        *[F.sum(f"_w_{k}").over(upto).alias(f"_lcum_{k}") for k in weights],
        *[F.lag(c).over(local_w).alias(f"_lprev_{c}") for c in carry],
        *[F.min(f"_m_{k}").over(local_w.rowsBetween(Window.unboundedPreceding, -1)).alias(f"_lmin_{k}") for k in mins_before],
    )
    if whole:
        return local.select(
            *df.columns,
            F.col("_lpos").cast("long").alias("pos"),
            *[F.col(f"_lcum_{k}").alias(k) for k in weights],
            *[F.col(f"_lmin_{k}").alias(k) for k in mins_before],
            *[F.col(f"_lprev_{c}").alias(f"prev_{c}") for c in carry],
        )
    # Summarising the windowed rows keeps their partitioning on the chunk key,
    # so the summary needs no shuffle of its own.
    summary = (local if cut is None else local.where(F.col(chunk[0]).isNotNull())).groupBy(*part).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(f"_w_{k}").alias(f"_n_{k}") for k in weights],
        *[F.min(f"_m_{k}").alias(f"_cmin_{k}") for k in mins_before],
        F.max(F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)], *carry)).alias("_last"),
    )
    chunks_w = Window.partitionBy(*group).orderBy(*chunk)
    before = chunks_w.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *part,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        *[F.coalesce(F.sum(f"_n_{k}").over(before), F.lit(0)).alias(f"_before_{k}") for k in weights],
        *[F.min(f"_cmin_{k}").over(before).alias(f"_bmin_{k}") for k in mins_before],
        F.lag("_last").over(chunks_w).alias("_prev_last"),
    )
    joined = local.join(summary, part, "inner" if cut is None else "left")
    first_in_chunk = F.col("_lpos") == 1
    out = joined.select(
        *df.columns,
        (F.coalesce("_before", F.lit(0)) + F.col("_lpos")).cast("long").alias("pos"),
        *[(F.coalesce(f"_before_{k}", F.lit(0)) + F.col(f"_lcum_{k}")).cast("long").alias(k) for k in weights],
        *[F.least(F.col(f"_bmin_{k}"), F.col(f"_lmin_{k}")).alias(k) for k in mins_before],
        *[
            F.when(first_in_chunk, F.col("_prev_last").getField(c)).otherwise(F.col(f"_lprev_{c}")).alias(f"prev_{c}")
            for c in carry
        ],
    )
    return out

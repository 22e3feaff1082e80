"""Applying the corrections feed to the stored results.

A correction is a full result row with a sequence number ``seq``; the
highest ``seq`` of a result is its current value, whatever the arrival
order. Corrections of unknown results change nothing. Repeated deliveries
are identical, so they fold away in every aggregate.

All the work is keyed on ``id_resultado``: the latest correction is a
max-by aggregate (partial on the map side, so a result corrected very often
still sends one row per task), and the join to the stored results reuses
the same hash partitioning, so results and corrections are shuffled once
each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from labflow.functions.status import HIGH, HIGH_CONDITION, LOW, LOW_CONDITION, default_condition, result_status
from labflow.operators.results import RESULT_COLUMNS, distinct_results, with_status
from labflow.operators.sequences import id_block, sequence_steps

VALUE_COLUMNS = [c for c in RESULT_COLUMNS if c != "id_resultado"]


def _epoch_literal(at: dt.datetime) -> Column:
    """A timestamp literal for an aware or UTC-naive datetime, independent of the session zone."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(at.timestamp()))


def received_by(changes: DataFrame, at: dt.datetime | None) -> DataFrame:
    """Corrections received at or before ``at`` (all when ``at`` is None)."""
    if at is None:
        return changes
    return changes.where(F.col("recibido_en") <= _epoch_literal(at))


def latest_corrections(changes: DataFrame) -> DataFrame:
    """Per result id, the values of its highest-seq correction and that ``seq``."""
    latest = changes.groupBy("id_resultado").agg(
        F.max(F.struct("seq", *VALUE_COLUMNS)).alias("_c")
    )
    return latest.select(
        "id_resultado",
        *[F.col(f"_c.{c}").alias(c) for c in VALUE_COLUMNS],
        F.col("_c.seq").alias("ultimo_seq"),
    )


def current_results(
    results: DataFrame, changes: DataFrame, at: dt.datetime | None = None, status: bool = False
) -> DataFrame:
    """The stored results with each known result's latest correction applied.

    One row per distinct stored result, with ``ultimo_seq`` the seq applied,
    or null when the result has no correction (received by ``at``). With
    ``status`` there is also ``estado``, told before the results are shuffled:
    a report that needs no values beside it then shuffles none.
    """
    latest = latest_corrections(received_by(changes, at))
    if status:
        return _with_latest(with_status(results.select(*RESULT_COLUMNS)), with_status(latest), [*VALUE_COLUMNS, "estado"])
    return current_results_from_latest(results, latest)


def current_results_from_latest(results: DataFrame, latest: DataFrame) -> DataFrame:
    """The stored results with the given latest correction per result applied."""
    return _with_latest(results.select(*RESULT_COLUMNS), latest, VALUE_COLUMNS)


def _with_latest(results: DataFrame, latest: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct results whose ``columns`` come from their row in ``latest``, if they have one."""
    stored = distinct_results(results)
    latest = latest.select(
        "id_resultado", *[F.col(c).alias(f"_n_{c}") for c in columns], "ultimo_seq"
    )
    joined = stored.join(latest, "id_resultado", "left")
    corrected = F.col("ultimo_seq").isNotNull()
    return joined.select(
        "id_resultado",
        *[F.when(corrected, F.col(f"_n_{c}")).otherwise(F.col(c)).alias(c) for c in columns],
        "ultimo_seq",
    )


def accumulated_links(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Links of the stored values plus links of every correction of a known result.

    Each stored row and each correction contributes the link its own values
    give. Rows are grouped by result id once: the group knows whether the id
    is stored and holds the set of its conditions, which has at most two
    members under the default rule, so no group grows with the data.
    """
    stored = results.select(
        "id_resultado", default_condition(result_status()).alias("id_condicion"), F.lit(1).alias("_stored")
    )
    corrected = changes.select(
        "id_resultado", default_condition(result_status()).alias("id_condicion"), F.lit(0).alias("_stored")
    )
    grouped = stored.unionByName(corrected).groupBy("id_resultado").agg(
        F.max("_stored").alias("_known"), F.collect_set("id_condicion").alias("_conds")
    )
    return grouped.where(F.col("_known") == 1).select(
        "id_resultado", F.explode("_conds").alias("id_condicion")
    )


def reconciled_links(current: DataFrame) -> DataFrame:
    """Links that match each result's current value."""
    return current.select(
        "id_resultado", default_condition(result_status()).alias("id_condicion")
    ).where(F.col("id_condicion").isNotNull())


def stale_links(links: DataFrame, current: DataFrame) -> DataFrame:
    """Links whose condition disagrees with the result's current status."""
    status = current.select("id_resultado", result_status().alias("estado_actual"))
    joined = links.join(status, "id_resultado")
    agrees = ((F.col("id_condicion") == LOW_CONDITION) & (F.col("estado_actual") == LOW)) | (
        (F.col("id_condicion") == HIGH_CONDITION) & (F.col("estado_actual") == HIGH)
    )
    return joined.where(~agrees).select("id_resultado", "id_condicion", "estado_actual")


def correction_history(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Per corrected known result: counts, seq range, late arrivals and status change.

    A correction is late when it arrived after some correction of the same
    result with a higher seq: after the earliest arrival among the higher
    seqs. That minimum is a running minimum over the corrections in
    descending seq order, computed in bounded chunks of seq numbers, so a
    result corrected very often is never gathered in one task.
    """
    stored = distinct_results(results.select(*RESULT_COLUMNS)).select(
        "id_resultado", result_status().alias("estado_original")
    )
    corr = changes.select("seq", "id_resultado", "recibido_en", result_status().alias("_estado")).dropDuplicates(
        ["seq"]
    )
    corr = corr.join(stored.select("id_resultado"), "id_resultado", "left_semi")
    corr = corr.withColumn("_down", -F.col("seq")).withColumn("_block", id_block("_down"))
    corr = sequence_steps(
        corr,
        group=["id_resultado"],
        order=["_down"],
        chunk=["_block"],
        mins_before={"_first_higher": F.col("recibido_en")},
    ).withColumn("_late", F.coalesce(F.col("recibido_en") > F.col("_first_higher"), F.lit(False)))
    agg = corr.groupBy("id_resultado").agg(
        F.count_distinct("seq").alias("n_correcciones"),
        F.min("seq").alias("primer_seq"),
        F.max("seq").alias("ultimo_seq"),
        F.sum(F.col("_late").cast("long")).alias("n_tardias"),
        F.max(F.struct("seq", "_estado")).getField("_estado").alias("estado_actual"),
    )
    return agg.join(stored, "id_resultado").select(
        "id_resultado",
        "n_correcciones",
        "primer_seq",
        "ultimo_seq",
        "n_tardias",
        "estado_original",
        "estado_actual",
    )


def late_correction_impact(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Results whose status differs between the reports of two days, by the day of the last report with the old one.

    A report is made every day at midnight UTC from the corrections received by
    then. Corrections are first reduced to the highest ``seq`` per result and
    report, so what a window orders is bounded by the calendar.
    """
    # Number of the first daily report that a correction is in, counted in days since 1970.
    report = F.ceil(F.unix_micros("recibido_en") / F.lit(86_400_000_000)).cast("int")
    last = F.max(F.struct("seq", result_status().alias("estado")))
    daily = changes.groupBy("id_resultado", report.alias("_report")).agg(last.alias("_last"))
    in_turn = Window.partitionBy("id_resultado").orderBy("_report")
    shown = daily.withColumn("_now", F.max("_last").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    shown = shown.withColumn("_before", F.lag("_now.estado").over(in_turn))
    stored = distinct_results(results.select(*RESULT_COLUMNS)).select("id_resultado", result_status().alias("_stored"))
    before = F.coalesce("_before", "_stored")
    return shown.join(stored, "id_resultado").where(F.col("_now.estado") != before).select(
        F.date_from_unix_date(F.col("_report") - 1).alias("dia_informe"), "id_resultado",
        before.alias("estado_informado"), F.col("_now.estado").alias("estado_corregido"), "_now.seq",
    )


def touched_studies(results: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct ``id_estudio`` of corrections whose result is stored."""
    known = results.select("id_resultado")
    return changes.join(known, "id_resultado", "left_semi").select("id_estudio").distinct()

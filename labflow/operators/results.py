"""Result-level operators: de-duplication, status, conforming, lookups."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labflow.functions.status import MISSING, OUT_OF_RANGE, result_status
from labflow.operators.keys import parted
from labflow.schemas import TABLES
from labflow.session import job_dir
from labflow.sources.tables import conform_columns

RESULT_COLUMNS = TABLES["resultado"].column_names


def one_of_each(rows: DataFrame, *key: str) -> DataFrame:
    """One row for every value of ``key``, null included.

    Almost every row is the only one of its key, so a hash table would hold all
    rows of a task, before and after the shuffle. Here rows are only sorted,
    which takes a fraction of that memory and can go on from disk.
    """
    copies = Window.partitionBy(*key).orderBy(*key)
    return rows.withColumn("_copy", F.lag(F.lit(True)).over(copies)).where(F.col("_copy").isNull()).drop("_copy")


def without_copies(rows: DataFrame, key: str) -> DataFrame:
    """One row for every value of ``key``, for a wide table with few copies.

    Only the keys of all rows are shuffled. Rows that have no copy stay where
    they are, in the order in which they were stored.
    """
    repeated = rows.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1)
    some, single = parted(rows, repeated, key)
    return single.unionByName(one_of_each(some, key))


def distinct_results(results: DataFrame, *within: str) -> DataFrame:
    """One row per ``id_resultado``.

    Repeated deliveries of a result are identical in every column, so any
    copy will do. The shuffle is on the result id, which has no hot values.
    Results already partitioned by their id, or by some of the columns
    ``within``, stay where they are and come out sorted by ``within`` and id.
    """
    return one_of_each(results, *within, "id_resultado")


def join_studies(results: DataFrame, studies: DataFrame) -> DataFrame:
    """Distinct results joined to ``studies`` on ``id_estudio``.

    Copies of a result share their study id, so the results are shuffled once
    on ``id_estudio`` and de-duplicated inside that partitioning; a shuffled
    join with the studies needs no further exchange or sort of them. Studies
    hold a handful of results each, so no partition is hot. The same trick is
    not used for patients: a hot patient's partition would be de-duplicated in
    one task, and the step between shuffle and join would keep adaptive
    execution from splitting it.
    """
    return one_of_each(results.repartition("id_estudio"), "id_estudio", "id_resultado").join(studies, "id_estudio")


def with_status(results: DataFrame, name: str = "estado") -> DataFrame:
    return results.withColumn(name, result_status())


def result_status_table(results: DataFrame) -> DataFrame:
    """``(id_resultado, estado)`` for every distinct result."""
    return distinct_results(results.select(*RESULT_COLUMNS)).select(
        "id_resultado", result_status().alias("estado")
    )


def filter_status(results: DataFrame, statuses: Iterable[str] = OUT_OF_RANGE) -> DataFrame:
    """Distinct results whose computed status is in ``statuses``, with ``estado``.

    The status test is a column-to-column comparison, which Parquet cannot
    evaluate, so it runs right after the scan; the de-duplication shuffle
    then carries only the selected rows.
    """
    statuses = list(statuses)
    selected = results.select(*RESULT_COLUMNS).where(result_status().isin(*statuses))
    return distinct_results(selected).withColumn("estado", result_status())


def status_by_id(ids: DataFrame, results: DataFrame) -> DataFrame:
    """Status of each looked-up ``id_resultado``; an unknown id gives 'NULL'.

    A lookup per id becomes one left join of the distinct ids to the
    distinct results.
    """
    lookup = ids.select("id_resultado").distinct()
    statuses = result_status_table(results)
    return lookup.join(statuses, "id_resultado", "left").select(
        "id_resultado", F.coalesce(F.col("estado"), F.lit(MISSING)).alias("estado")
    )


# Rules a result must pass to enter the clean results table, in the order
# they are reported.
REJECTION_RULES = ("null_value", "unknown_patient", "unknown_study", "unknown_biomarker")


def unknown_keys(named: Iterable[DataFrame], parents: DataFrame, key: str) -> DataFrame:
    """The values of ``key`` in ``named`` that ``parents`` lacks.

    They are written, so that Spark knows how few they are when it joins them.
    """
    keys = reduce(DataFrame.unionByName, [df.select(key).distinct() for df in named]).distinct()
    path = job_dir(parents.sparkSession, f"unknown-{key}")
    keys.join(parents.select(key), key, "left_anti").write.parquet(path)
    return parents.sparkSession.read.schema(keys.schema).parquet(path)


def checked_results(
    results: DataFrame,
    patients: DataFrame,
    studies: DataFrame,
    biomarkers: DataFrame,
    named_in: Sequence[DataFrame] = (),
    unique: bool = False,
) -> DataFrame:
    """Distinct results with ``motivo``, the first rule they fail (null if none).

    The ids of unknown patients and studies are looked up first. As long as
    they are few, every task gets them, and the results themselves are shuffled
    only to be de-duplicated. ``named_in`` are tables that name at least the
    patients and studies of ``results``, where those take a join to compute.
    ``unique`` says that ``results`` has no copies, so that nothing is shuffled.
    """
    r = conform_columns(results, TABLES["resultado"])
    r = r if unique else distinct_results(r)
    named = named_in or [results]
    p = unknown_keys(named, patients, "id_paciente").withColumn("_p", F.lit(True))
    s = unknown_keys(named, studies, "id_estudio").withColumn("_s", F.lit(True))
    b = biomarkers.select("id_biomarcador").distinct().withColumn("_b", F.lit(True))
    flagged = (
        r.join(b, "id_biomarcador", "left")
        .join(s, "id_estudio", "left")
        .join(p, "id_paciente", "left")
    )
    v = F.col("valor_resultado")
    motivo = (
        F.when(v.isNull() | F.isnan(v), F.lit("null_value"))
        .when(F.col("id_paciente").isNull() | F.col("_p").isNotNull(), F.lit("unknown_patient"))
        .when(F.col("id_estudio").isNull() | F.col("_s").isNotNull(), F.lit("unknown_study"))
        .when(F.col("_b").isNull(), F.lit("unknown_biomarker"))
    )
    return flagged.select(*RESULT_COLUMNS, motivo.alias("motivo"))


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)`` of checked results."""
    return checked.where(F.col("motivo").isNull()).select(*RESULT_COLUMNS), checked.where(F.col("motivo").isNotNull())


def conform_results(
    results: DataFrame,
    patients: DataFrame,
    studies: DataFrame,
    biomarkers: DataFrame,
    named_in: Sequence[DataFrame] = (),
) -> tuple[DataFrame, DataFrame]:
    """Split results into a clean table and the rejected rows.

    Returns ``(clean, rejected)``. ``clean`` has one row per distinct result
    whose value is present and not NaN and whose patient, study and biomarker
    exist, with the stored columns. ``rejected`` has the other distinct
    results with ``motivo``, the first rule they fail. Inverted ranges,
    values on a bound and unusual magnitudes are kept.
    """
    return split_checked(checked_results(results, patients, studies, biomarkers, named_in))

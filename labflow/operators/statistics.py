"""Distribution statistics of measured values.

Quantiles and distinct counts use mergeable sketches, so each task folds
its rows before anything is shuffled. Exact medians use Spark's
``percentile``, whose buffer is a count per distinct value, so its size is
bounded by the distinct values of a biomarker, not by its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.operators.analytics import measured_sequence
from labflow.operators.results import RESULT_COLUMNS, distinct_results

# Sketch accuracy of the approximate percentiles: rank error below n / 10000.
PERCENTILE_ACCURACY = 10_000
# Logarithm of the entries a distinct-count sketch keeps; counts up to that many are exact.
DISTINCT_LOG_ENTRIES = 14


def measured_values(results: DataFrame) -> DataFrame:
    """Distinct results with a value that is neither null nor NaN."""
    v = F.col("valor_resultado")
    return distinct_results(results.select(*RESULT_COLUMNS)).where(v.isNotNull() & ~F.isnan(v))


def biomarker_value_quantiles(results: DataFrame, probs=(0.05, 0.5, 0.95)) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of the values of each biomarker."""
    q = F.percentile_approx("valor_resultado", list(probs), PERCENTILE_ACCURACY)
    agg = measured_values(results).groupBy("id_biomarcador").agg(
        F.count(F.lit(1)).alias("n_valores"), q.alias("_q")
    )
    names = ["p05", "p50", "p95"] if len(probs) == 3 else [f"p{int(p * 100):02d}" for p in probs]
    return agg.select(
        "id_biomarcador",
        "n_valores",
        *[F.col("_q").getItem(i).cast("float").alias(n) for i, n in enumerate(names)],
    )


def distinct_patients_approx(results: DataFrame) -> DataFrame:
    """Number of distinct patients measured for each biomarker, exact up to some 16,000.

    One theta sketch per biomarker, merged across tasks; above that number its
    standard error is below 1%.
    """
    sketch = F.expr(f"theta_sketch_estimate(theta_sketch_agg(id_paciente, {DISTINCT_LOG_ENTRIES}))")
    return results.groupBy("id_biomarcador").agg(sketch.alias("n_pacientes"))


def outlier_values(results: DataFrame, k: float = 10.0) -> DataFrame:
    """Results more than ``k`` median absolute deviations from their biomarker's median.

    The medians are one row per biomarker, so every task gets them: shuffled by
    biomarker, all results of a common one would meet in one task.
    """
    values = measured_values(results).select("id_resultado", "id_biomarcador", "valor_resultado")
    medians = values.groupBy("id_biomarcador").agg(
        F.percentile(F.col("valor_resultado").cast("double"), 0.5).alias("mediana")
    )
    dev = values.join(F.broadcast(medians), "id_biomarcador").withColumn(
        "_dev", F.abs(F.col("valor_resultado").cast("double") - F.col("mediana"))
    )
    mads = dev.groupBy("id_biomarcador").agg(F.percentile("_dev", 0.5).alias("mad"))
    return (
        dev.join(F.broadcast(mads), "id_biomarcador")
        .where((F.col("mad") > 0) & (F.col("_dev") > F.lit(k) * F.col("mad")))
        .select("id_resultado", "id_biomarcador", "valor_resultado", "mediana", "mad")
    )


def panel_values(results: DataFrame) -> DataFrame:
    """One usable value per (study, patient, biomarker); the largest result id wins."""
    r = distinct_results(results.select(*RESULT_COLUMNS))
    latest = r.groupBy("id_estudio", "id_paciente", "id_biomarcador").agg(
        F.max(F.struct("id_resultado", "valor_resultado")).getField("valor_resultado").alias("valor")
    )
    return latest.where(F.col("valor").isNotNull() & ~F.isnan("valor"))


def biomarker_correlation(results: DataFrame, min_n: int = 30) -> DataFrame:
    """Pearson correlation of each pair of biomarkers measured in the same panels.

    Pairs are formed inside a panel (one study and patient), which holds at
    most one value per biomarker, so a panel yields a bounded number of
    pairs; the statistics are then partial aggregates per pair.
    """
    v = panel_values(results)
    a = v.select("id_estudio", "id_paciente", F.col("id_biomarcador").alias("id_biomarcador_a"), F.col("valor").alias("_x"))
    b = v.select("id_estudio", "id_paciente", F.col("id_biomarcador").alias("id_biomarcador_b"), F.col("valor").alias("_y"))
    pairs = a.join(b, ["id_estudio", "id_paciente"]).where(F.col("id_biomarcador_a") < F.col("id_biomarcador_b"))
    x, y = F.col("_x").cast("double"), F.col("_y").cast("double")
    stats = pairs.groupBy("id_biomarcador_a", "id_biomarcador_b").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop(x, y).alias("_cxy"),
        F.var_pop(x).alias("_vx"),
        F.var_pop(y).alias("_vy"),
    )
    varying = (F.col("_vx") > 0) & (F.col("_vy") > 0)
    r = F.when(varying, F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy")))
    return stats.where((F.col("n") >= min_n) & varying).select(
        "id_biomarcador_a", "id_biomarcador_b", "n", r.alias("r")
    )


def trend_slope(results: DataFrame, studies: DataFrame, min_n: int = 3) -> DataFrame:
    """Least-squares slope of each patient's values over time per biomarker, in units per year."""
    seq = measured_sequence(results, studies).select(
        "id_paciente",
        "id_biomarcador",
        F.datediff("fecha_estudio", F.lit("1970-01-01").cast("date")).cast("double").alias("_x"),
        F.col("valor_resultado").cast("double").alias("_y"),
    )
    fit = seq.groupBy("id_paciente", "id_biomarcador").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("_y", "_x").alias("_slope"),
        F.min("_x").alias("_x0"),
        F.max("_x").alias("_x1"),
    )
    return fit.where((F.col("n") >= min_n) & (F.col("_x1") > F.col("_x0"))).select(
        "id_paciente", "id_biomarcador", "n", (F.col("_slope") * F.lit(365.25)).alias("pendiente")
    )

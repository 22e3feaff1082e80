"""When patients had conditions that only several biomarkers together show."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labflow.operators.analytics import measured_sequence


def condition_episodes(results: DataFrame, studies: DataFrame, recommendations: DataFrame, rules: DataFrame) -> DataFrame:
    """Per patient and condition, every unbroken time in which all its findings hold, and what is recommended.

    ``rules (id_condicion, id_biomarcador, estado)`` lists the findings that a
    condition needs at once. A finding holds from its study date until the
    patient's next result for the biomarker; the last result of a day decides.
    Episodes that no later result ends have no ``hasta``.
    """
    rules = rules.select("id_condicion", "id_biomarcador", F.col("estado").alias("_needed")).distinct()
    # From here on there is one row per day at most, so the calendar bounds what a window orders.
    daily = measured_sequence(results, studies).groupBy("id_paciente", "id_biomarcador", "fecha_estudio").agg(
        F.max(F.struct("id_resultado", "estado")).alias("_last")
    )
    of_finding = Window.partitionBy("id_paciente", "id_condicion", "id_biomarcador", "_needed").orderBy("fecha_estudio")
    holds = (F.col("_last.estado") == F.col("_needed")).cast("int")
    changes = daily.join(rules, "id_biomarcador").withColumn("_holds", holds)
    changes = changes.withColumn("_change", F.col("_holds") - F.coalesce(F.lag("_holds").over(of_finding), F.lit(0)))

    in_turn = Window.partitionBy("id_paciente", "id_condicion").orderBy("fecha_estudio")
    needed = rules.groupBy("id_condicion").agg(F.count("*").alias("_findings"))
    days = changes.groupBy("id_paciente", "id_condicion", "fecha_estudio").agg(F.sum("_change").alias("_change")).where("_change <> 0")
    days = days.withColumn("_holding", F.sum("_change").over(in_turn)).join(needed, "id_condicion")
    days = days.withColumn("_all", F.col("_holding") == F.col("_findings"))
    turns = days.withColumn("_before", F.coalesce(F.lag("_all").over(in_turn), F.lit(False))).where("_all <> _before")
    episodes = turns.withColumn("hasta", F.lead("fecha_estudio").over(in_turn)).where("_all")
    advice = recommendations.groupBy("id_condicion").agg(F.sort_array(F.collect_set("id_recomendacion")).alias("recomendaciones"))
    return episodes.join(advice, "id_condicion", "left").select(
        "id_paciente", "id_condicion", F.col("fecha_estudio").alias("desde"), "hasta",
        F.coalesce("recomendaciones", F.array().cast("array<long>")).alias("recomendaciones"),
    )

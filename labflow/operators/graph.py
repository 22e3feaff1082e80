"""Groups of patients connected through shared studies.

Patients and studies form a bipartite graph through the results. Each
patient starts labelled with its own id; every round, a study takes the
smallest label among its patients and a patient the smallest label among
its studies, and then each patient also takes the label of the patient its
label names (pointer jumping), until no label changes. The fixed point
labels every patient with the smallest id of its connected component.
Pointer jumping shortens long chains of patients geometrically, so the
number of rounds stays small even when the graph's diameter is large.

Every round is three joins and two grouped minimums, folded partially on
the map side, so a patient with very many studies costs one partial row
per task; the join on the label is skewed toward large groups, which
adaptive execution splits. Labels are written to the checkpoint folder every round,
which cuts the lineage and makes the loop survive the loss of executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from labflow.session import materialize


def connected_patients(results: DataFrame) -> DataFrame:
    """``(id_paciente, grupo, tamano)`` for every patient present in the results."""
    edges = materialize(results.select("id_paciente", "id_estudio").distinct())
    labels = edges.select("id_paciente").distinct().withColumn("grupo", F.col("id_paciente"))
    labels = materialize(labels)
    while True:
        study_labels = (
            edges.join(labels, "id_paciente").groupBy("id_estudio").agg(F.min("grupo").alias("_s"))
        )
        proposed = (
            edges.join(study_labels, "id_estudio").groupBy("id_paciente").agg(F.min("_s").alias("_p"))
        )
        stepped = labels.join(proposed, "id_paciente", "left").select(
            "id_paciente",
            F.col("grupo").alias("_old"),
            F.least(F.col("grupo"), F.coalesce(F.col("_p"), F.col("grupo"))).alias("grupo"),
        )
        # Every label is a patient id, so each patient can read its label's label.
        pointed = stepped.select(F.col("id_paciente").alias("grupo"), F.col("grupo").alias("_jump"))
        updated = stepped.join(pointed, "grupo", "left").select(
            "id_paciente",
            F.least(F.col("grupo"), F.coalesce(F.col("_jump"), F.col("grupo"))).alias("grupo"),
            (F.least(F.col("grupo"), F.coalesce(F.col("_jump"), F.col("grupo"))) < F.col("_old")).alias("_changed"),
        )
        updated = materialize(updated)
        labels = updated.select("id_paciente", "grupo")
        if updated.where("_changed").isEmpty():
            break
    # Stored, so that no aggregate keeps adaptive execution from splitting a very large group.
    sizes = materialize(labels.groupBy("grupo").agg(F.count(F.lit(1)).alias("tamano")))
    return labels.join(sizes, "grupo").select("id_paciente", "grupo", "tamano")

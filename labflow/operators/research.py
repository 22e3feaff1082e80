"""Results for research: a copy that identifies nobody, reference intervals, and findings that occur together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from labflow.functions.status import HIGH, LOW, is_out_of_range, result_status
from labflow.functions.text import normalize_sex
from labflow.operators.analytics import classified_results, measured_sequence
from labflow.session import materialize

# Patients who share what the extract tells about them; smaller groups are coarsened or withheld.
SMALLEST_GROUP = 10
# A combination is listed if one panel in this many holds it.
PANELS_PER_COMBINATION = 200


def released_groups(people: DataFrame, smallest: int = SMALLEST_GROUP) -> DataFrame:
    """For every ``sexo`` and year of birth ``anio`` of ``people``, the years to state instead; groups to withhold are missing.

    Small groups are joined with the other small ones of their decade, and what
    is still small with all such patients of the sex. A missing year is a year
    and a decade of its own.
    """
    # One row per sex and year, however many patients there are.
    n, decade = F.col("n"), F.col("decada")
    by = lambda *columns: Window.partitionBy(*columns)
    groups = (
        people.groupBy("sexo", "anio").agg(F.count("*").alias("n")).withColumn("decada", (F.floor(F.col("anio") / 10) * 10).cast("int"))
        .withColumn("left", F.when(n < smallest, n)).withColumn("in_decade", F.sum("left").over(by("sexo", "decada")))
        .withColumn("left", F.when(F.col("in_decade") < smallest, F.col("left"))).withColumn("in_sex", F.sum("left").over(by("sexo")))
    )
    whole_year, in_decade = n >= smallest, F.col("left").isNull()
    return groups.where(whole_year | in_decade | (F.col("in_sex") >= smallest)).select(
        "sexo", "anio",
        F.when(whole_year, F.col("anio")).when(in_decade, decade).alias("nacido_desde"),
        F.when(whole_year, F.col("anio")).when(in_decade, decade + 9).alias("nacido_hasta"),
    )


def research_extract(clean: DataFrame, patients: DataFrame, studies: DataFrame, secret: str) -> DataFrame:
    """Clean results with pseudonyms in place of patients, days since the patient's first study, and coarse years of birth.

    A pseudonym follows from the patient's id and ``secret``, so extracts made
    with one secret can be linked, and nobody without it can find a patient.
    """
    dated = clean.join(studies.select("id_estudio", "fecha_estudio"), "id_estudio")
    first = dated.groupBy("id_paciente").agg(F.min("fecha_estudio").alias("_first"))
    people = first.join(patients.select("id_paciente", normalize_sex("sexo").alias("sexo"), F.year("fecha_nacimiento").alias("anio")), "id_paciente")
    people = materialize(people)
    groups = released_groups(people).withColumnsRenamed({"sexo": "_sexo", "anio": "_anio"})
    released = people.join(groups, (F.col("sexo") == F.col("_sexo")) & F.col("anio").eqNullSafe(F.col("_anio"))).select(
        "id_paciente", F.sha2(F.concat_ws(":", F.lit(secret), "id_paciente"), 256).alias("seudonimo"), "sexo", "nacido_desde", "nacido_hasta", "_first"
    )
    return dated.join(released, "id_paciente").select(
        "seudonimo", "sexo", "nacido_desde", "nacido_hasta", F.datediff("fecha_estudio", "_first").alias("dias"),
        "id_biomarcador", "valor_resultado", "rango_min", "rango_max", result_status().alias("estado"),
    )


def reference_intervals(results: DataFrame, studies: DataFrame, patients: DataFrame) -> DataFrame:
    """Per biomarker and sex, the middle 95% of all patients' first values, without those far from the quartiles.

    Values more than one and a half interquartile ranges outside the quartiles
    are removed until none is left. Equal values are one row with a count, so
    the rounds work on a small table.
    """
    group = ["id_biomarcador", "sexo"]
    first = measured_sequence(results, studies).groupBy("id_paciente", "id_biomarcador").agg(
        F.min(F.struct("fecha_estudio", "id_resultado", "valor_resultado", "estado")).alias("_f")
    )
    people = patients.select("id_paciente", normalize_sex("sexo").alias("sexo"))
    values = first.join(people, "id_paciente").groupBy(*group, F.col("_f.valor_resultado").alias("valor")).agg(
        F.count("*").alias("n"), F.count_if(is_out_of_range(F.col("_f.estado"))).alias("out")
    )
    left = materialize(values.withColumn("upto", F.sum("n").over(Window.partitionBy(*group).orderBy("valor"))))
    patients_at_first = left.groupBy(*group).agg(F.sum("n").alias("n_pacientes"))
    while True:
        figures = materialize(_quantiles(left, group))
        low, high = F.col("q1").cast("double"), F.col("q3").cast("double")
        near = F.col("valor").cast("double").between(low - 1.5 * (high - low), high + 1.5 * (high - low))
        kept = materialize(left.join(figures.select(*group, "q1", "q3"), group).where(near).select(left.columns))
        if kept.count() == left.count():
            break
        left = kept
    return figures.join(patients_at_first, group).select(*group, "n_pacientes", "n_usados", "limite_inf", "limite_sup", "n_fuera")


def _quantiles(values: DataFrame, group: list[str]) -> DataFrame:
    """Quartiles and limits of counted ``values``, of which only the ends may have been removed."""
    totals = values.groupBy(*group).agg(
        F.sum("n").alias("n_usados"), F.sum("out").alias("n_fuera"), F.min(F.col("upto") - F.col("n")).alias("removed")
    )
    place = F.col("upto") - F.col("removed")
    # The first value whose place reaches part / whole of all, in whole numbers.
    at = lambda part, whole: F.min(F.when(place * whole >= F.col("n_usados") * part, F.col("valor")))
    return values.join(totals, group).groupBy(*group, "n_usados", "n_fuera").agg(
        at(1, 4).alias("q1"), at(3, 4).alias("q3"), at(1, 40).alias("limite_inf"), at(39, 40).alias("limite_sup")
    )


def finding_combinations(results: DataFrame, panels_each: int = PANELS_PER_COMBINATION) -> DataFrame:
    """Low and high findings that at least one panel in ``panels_each`` holds together, found by FP-growth.

    A panel is what one study measured for one patient. ``elevacion`` compares
    the number of panels with what chance would give if findings were
    independent.
    """
    # Findings as numbers that sort by biomarker, high before low.
    finding = F.when(is_out_of_range(), F.col("id_biomarcador") * 2 + (F.col("estado") == LOW).cast("int"))
    # A panel has two findings per biomarker at most.
    panels = materialize(classified_results(results).groupBy("id_estudio", "id_paciente").agg(F.collect_set(finding).alias("items")))
    total = panels.count()
    least = -(-total // panels_each)
    # Half a panel less than the least number, so that rounding can't move the limit.
    support = (least - 0.5) / max(total, 1)
    found = materialize(FPGrowth(itemsCol="items", minSupport=max(support, 0.0)).fit(panels).freqItemsets)
    # The catalogue of biomarkers bounds the single findings.
    alone = {row["items"][0]: row.freq / total for row in found.where("size(items) = 1").collect()}
    share_of = F.create_map(*[F.lit(x) for pair in (alone or {0: 0.0}).items() for x in pair])
    chance = F.aggregate("items", F.lit(1.0), lambda product, item: product * share_of[item])
    name = lambda item: F.concat(F.shiftright(item, 1).cast("string"), F.when(item.bitwiseAND(1) == 1, f":{LOW}").otherwise(f":{HIGH}"))
    return found.where("size(items) > 1").select(
        F.array_join(F.transform(F.array_sort("items"), name), "+").alias("combinacion"), F.size("items").alias("n_hallazgos"),
        F.col("freq").alias("n_paneles"), (F.col("freq") / total / chance).alias("elevacion"),
    )

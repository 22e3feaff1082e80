"""The text corpus, from raw documents to token ids, in stages that are each written before the next begins.

All stages take texts of any length and empty tables. A null text is an empty
one. Columns beyond those of the documents, whatever their names, pass through
all stages but the last.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.llm import byte_bpe, decontamination, near_duplicates, pseudonyms, toxicity
from labflow.llm.shared import stored
from labflow.sources.tables import table_path


# Documents that share this percentage of their shingles are near copies.
NEAR_COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; each repeated row is judged the same."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(model.score(F.col("text")) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies.

    Of repeated rows with one id and text a single one stays. Rows without an id
    are compared by their exact texts only.
    """
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("id")), "repeated-ids")
    same_id = docs.doc_id.eqNullSafe(repeated.id)
    once = docs.join(repeated, same_id, "left_semi").dropDuplicates(["doc_id", "text"])
    docs = docs.join(repeated, same_id, "left_anti").unionByName(once)
    return _without(docs, near_duplicates.near_duplicates(docs, percent=NEAR_COPY_PERCENT).where("not kept"), "near-copies")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark. Rows without an id can't be told apart, so they all stay."""
    found = decontamination.contamination(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))
    return _without(docs, found.where("contaminated"), "contaminated")


def _without(docs: DataFrame, dropped: DataFrame, name: str) -> DataFrame:
    return docs.join(stored(dropped.select("doc_id").distinct(), name), "doc_id", "left_anti").select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data replaced by linked pseudonyms; ``n_chars`` follows the new text.

    The environment variable PSEUDONYM_KEY holds the secret that links the pseudonyms of several runs.
    """
    new = "_" * (1 + max(map(len, docs.columns)))
    done = docs.withColumn(new, pseudonyms.with_pseudonyms(F.col("text"), pseudonyms.secret_key()))
    changed = {"text": F.col(f"{new}.text"), "n_chars": F.length(f"{new}.text").cast("long")}
    return done.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns))


def to_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left, beside its language and source."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    return docs.select("doc_id", "lang", "source", byte_bpe.encode(F.col("text"), ranks).alias("tokens"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("personal_data", replace_personal_data),
    ("tokens", to_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn, from the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

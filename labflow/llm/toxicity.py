"""Toxic documents, learned from confirmed examples and unlabelled text.

Only confirmed toxic texts count as labels; all other text is unlabelled and
holds some toxic documents itself. The non-negative risk estimator corrects
for them with the class prior: the loss of unlabelled text taken as clean,
less the prior's share of toxic examples taken as clean, is an estimate of the
loss on clean text and is kept from falling below zero.

The features are words and beginnings of words, since insults take endings.
Those are used whose presence alone makes a text likelier toxic than not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from labflow.llm.shared import stored
from labflow.sources.tables import table_path

# Texts of each kind, toxic and unlabelled, that a model is fitted on at most.
SAMPLE_TEXTS = 5_000
MAX_WORDS = 400
# Standard errors by which a word must be more frequent in toxic texts.
MIN_EXCESS = 6.0
BEGINNINGS = (4, 5, 6)
DEFAULT_PRIOR = 0.1
FOLDS = 5

_WORD = re.compile(r"[^\W\d_]+")


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, from which no label is learned."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def signs(text: str | None) -> set[str]:
    """Distinct words in lower case, and their first letters, marked by a dash."""
    words = set(_WORD.findall((text or "").lower()))
    return words.union(f"{w[:n]}-" for w in words for n in BEGINNINGS if len(w) > n)


@F.arrow_udf(ArrayType(StringType()))
def distinct_signs(texts: pa.Array) -> pa.Array:
    return pa.array([list(signs(t.as_py())) for t in texts], pa.list_(pa.string()))


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, ridge: float = 1e-5) -> np.ndarray:
    """Weights of a linear classifier, bias last, by Adam steps on the non-negative risk with logistic loss."""
    p, u = (np.hstack([x, np.ones((len(x), 1), np.float32)]) for x in (toxic, unlabelled))
    w = np.zeros(p.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -30, 30)))
    for step in range(1, steps + 1):
        zp, zu = p @ w, u @ w
        clean_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        clean_gradient = u.T @ sigmoid(zu) / len(u) - prior * (p.T @ sigmoid(zp)) / len(p)
        if clean_risk >= 0:
            gradient = clean_gradient - prior * (p.T @ sigmoid(-zp)) / len(p)
        else:
            gradient = -clean_gradient
        gradient += ridge * w
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return w


def telling_signs(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> list[int]:
    """Columns picked one by one for the toxic texts that they help to explain.

    A text counts less the more picked signs it holds. Each sign must explain
    two texts and a hundredth of them all, and more of them than its share of
    unlabelled texts costs. Words that merely stand beside insults in copies
    of one text explain too little.
    """
    toxic_weight, rest_weight = np.ones(len(toxic)), np.ones(len(unlabelled))
    picked: list[int] = []
    while len(picked) < toxic.shape[1]:
        new = (1 / toxic_weight) @ toxic
        gain = prior * new / len(toxic) - (1 / rest_weight) @ unlabelled / len(unlabelled) / 2
        gain[new < max(2, len(toxic) / 100)] = -1
        gain[picked] = -1
        best = int(gain.argmax())
        if gain[best] <= 0:
            break
        picked.append(best)
        toxic_weight += toxic[:, best]
        rest_weight += unlabelled[:, best]
    return picked


@dataclass
class ToxicityModel:
    weights: dict[str, float]
    bias: float

    def score(self, text: Column) -> Column:
        """Between 0 and 1; higher means likelier toxic. Null and empty texts get the score of no words."""
        weights, bias = self.weights, self.bias

        @F.arrow_udf("double")
        def scores(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            known = frozenset(weights)
            for column in columns:
                sums = [bias + sum(map(weights.__getitem__, sorted(known & signs(t.as_py())))) for t in column]
                yield pa.array(1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30))))

        return scores(text.cast("string"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_TEXTS) -> ToxicityModel:
    """A model from ``documents (doc_id, text)`` and ``labels (doc_id, toxic)``, held-out documents left aside.

    Fitted on at most ``sample`` toxic and ``sample`` unlabelled distinct
    texts. The class prior is the share of toxic labels where clean labels
    exist too. Without toxic examples every score is near 0.
    """
    known = labels.where("toxic is not null and doc_id is not null").select("doc_id", "toxic").where(~held_out(F.col("doc_id"))).distinct()
    share, least = known.agg(F.avg("toxic"), F.min("toxic")).first()
    prior = float(np.clip(share, 0.01, 0.5)) if share is not None and least == 0 else DEFAULT_PRIOR
    texts = documents.where("text is not null and doc_id is not null").select("doc_id", "text").where(~held_out(F.col("doc_id")))
    toxic_ids = known.where("toxic = 1").select("doc_id")
    spread = lambda df: df.dropDuplicates(["key"]).orderBy("key").limit(sample)
    keyed = texts.select("doc_id", F.xxhash64("text").alias("key"))
    chosen = stored(
        spread(keyed.join(toxic_ids, "doc_id", "left_semi")).withColumn("toxic", F.lit(1)).unionByName(
            spread(keyed.join(toxic_ids, "doc_id", "left_anti")).withColumn("toxic", F.lit(0))
        ).drop("key"),
        "toxicity-sample",
    )
    words = stored(texts.join(chosen, "doc_id").select("doc_id", "toxic", distinct_signs("text").alias("words")), "toxicity-words")
    n1, n0 = words.agg(F.count(F.when(F.col("toxic") == 1, 1)), F.count(F.when(F.col("toxic") == 0, 1))).first()
    if not n1 or not n0:
        return ToxicityModel({}, -10.0)
    counts = words.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("in_toxic"), F.count("*").alias("n"))
    rate = F.col("n") / (n1 + n0)
    in_toxic, in_rest = F.col("in_toxic") / n1, (F.col("n") - F.col("in_toxic")) / n0
    excess = (in_toxic - in_rest) / F.sqrt(rate * (1 - rate) * (1 / n1 + 1 / n0) + 1e-12)
    picked = counts.withColumn("excess", excess).where((F.col("excess") >= MIN_EXCESS) & (prior * in_toxic >= in_rest / 2)).orderBy(F.desc("excess"), "word").limit(MAX_WORDS)
    # Of equally telling signs the longest comes first.
    vocabulary = sorted((r.word for r in picked.collect()), key=lambda w: (-len(w), w))
    if not vocabulary:
        return ToxicityModel({}, -10.0)
    own = F.array_intersect("words", F.array(*map(F.lit, vocabulary)))
    rows = words.orderBy("doc_id").select("toxic", own.alias("words")).collect()
    place = {w: i for i, w in enumerate(vocabulary)}
    x = np.zeros((len(rows), len(vocabulary)), np.float32)
    for i, row in enumerate(rows):
        x[i, [place[w] for w in row.words]] = 1
    toxic = np.array([r.toxic == 1 for r in rows])
    used = telling_signs(x[toxic], x[~toxic], prior)
    if not used:
        return ToxicityModel({}, -10.0)
    weights = fit_non_negative(x[toxic][:, used], x[~toxic][:, used], prior)
    return ToxicityModel(dict(zip([vocabulary[i] for i in used], weights[:-1].tolist())), float(weights[-1]))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely is each document toxic?"""
    documents = spark.read.parquet(table_path(sf_dir, "documents"))
    model = fit_toxicity(documents, spark.read.parquet(table_path(sf_dir, "labels")))
    scored = documents.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), model.score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))

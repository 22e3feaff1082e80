"""Document quality from the text and from the site it comes from.

A numpy classifier gives each text a probability of being good. Sites differ:
the posterior of a host is the mean of its documents' probabilities shrunk to
the global mean, and that of a path is shrunk to its host. How strongly is
learned from the data: the more the groups' means vary beyond chance, the less
they are shrunk. A document's score adds the evidence of its path, as log
odds, to that of its text. A group of few documents hardly counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from labflow.llm.shared import stored
from labflow.sources.tables import table_path

# Labelled texts that the classifier is fitted on at most.
SAMPLE_TEXTS = 10_000
KEEP_FROM = 0.5
# Share of the site's log odds that counts beside the text's own.
SITE_WEIGHT = 0.5


def text_features(text: str) -> list[float]:
    """Signs of junk: symbols, capitals, repeated words and lines, odd word lengths."""
    words = text.split()
    lines = [x for x in text.split("\n") if x.strip()]
    n, w = max(1, len(text)), max(1, len(words))
    counts = Counter(words)
    ends = sum(not x[-1].isalnum() for x in words)
    alone = sum(not any(map(str.isalnum, x)) for x in words if len(x) < 4)
    repeats = sum(a == b for a, b in zip(words, words[1:]))
    return [
        1.0,
        sum(map(text.count, "#$%&*|<>{}!")) / n * 10,
        sum(map(str.isupper, text)) / n,
        ends / w, alone / w, repeats / w,
        1 - len(counts) / w ** 0.9,
        counts.most_common(1)[0][1] / w if words else 0.0,
        1 - len(set(lines)) / max(1, len(lines)),
        np.log1p(w) / 10, np.log1p(w) ** 2 / 100,
        min(n / w, 40) / 10,
    ]


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x / len(x) + ridge * np.eye(len(w))
        step = np.linalg.solve(hessian, x.T @ (p - y) / len(x) + ridge * w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@F.arrow_udf(ArrayType(DoubleType()))
def features(texts: pa.Array) -> pa.Array:
    return pa.array([text_features(t.as_py() or "") for t in texts], pa.list_(pa.float64()))


def _text_probability(weights: np.ndarray):
    @F.arrow_udf("double")
    def probability(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            x = np.array([text_features(t.as_py() or "") for t in column]).reshape(-1, len(weights))
            yield pa.array(1 / (1 + np.exp(-np.clip(x @ weights, -6, 6))))
    return probability


def _log_odds(p: Column) -> Column:
    return F.log(p / (1 - p))


def _shrunk(groups: DataFrame, prior: str) -> DataFrame:
    """Adds ``posterior`` to groups with ``n``, ``total`` and ``squares``: their mean, shrunk to the column ``prior``.

    The prior weighs as much as as many documents as the variance within
    groups has of the variance between them.
    """
    mean = F.col("total") / F.col("n")
    within = F.sum(F.col("squares") - F.col("total") * mean) / F.greatest(F.sum(F.col("n") - 1), F.lit(1))
    chance = F.sum(F.lit(1.0)) * within / F.sum("n")
    between = F.sum(F.col("n") * (mean - F.col(prior)) ** 2) / F.sum("n") - chance
    strength = groups.agg((within / F.greatest(between, F.lit(1e-6))).alias("s")).first().s
    strength = float(min(max(strength or 0.0, 1.0), 1e6))
    return groups.withColumn("posterior", (F.col("total") + strength * F.col(prior)) / (F.col("n") + strength))


def site_quality(documents: DataFrame, labels: DataFrame, host: Column, path: Column, sample: int = SAMPLE_TEXTS) -> DataFrame:
    """``(doc_id, host, path, text_score, site_score, score, kept)`` for every row of ``documents``.

    ``labels (doc_id, quality)`` marks good texts with 1; at most ``sample``
    distinct ones are used. Null texts count as empty, null hosts and paths as
    the empty name. Without labels of both kinds every text scores the share of
    good labels, or 0.5.
    """
    texts = documents.select(
        "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        F.coalesce(host.cast("string"), F.lit("")).alias("host"), F.coalesce(path.cast("string"), F.lit("")).alias("path"),
    )
    known = labels.where("quality is not null").select("doc_id", "quality").distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
    rows = texts.join(known, "doc_id").select("quality", features("text").alias("x")).collect()
    y = np.array([float(r.quality) for r in rows])
    if len(set(y)) == 2:
        weights = fit_logistic(np.array([r.x for r in rows]), y)
    else:
        weights = np.zeros(len(text_features("")))
        weights[0] = 0.0 if not len(y) else (5.0 if y[0] else -5.0)
    scored = stored(texts.select("doc_id", "host", "path", _text_probability(weights)("text").alias("text_score")), "text-scores")

    paths = scored.groupBy("host", "path").agg(
        F.count("*").alias("n"), F.sum("text_score").alias("total"), F.sum(F.col("text_score") ** 2).alias("squares")
    )
    paths = stored(paths, "paths")
    n, total = paths.agg(F.sum("n"), F.sum("total")).first()
    overall = F.lit(float(total / n) if n else 0.5)
    hosts = paths.groupBy("host").agg(*(F.sum(c).alias(c) for c in ("n", "total", "squares"))).withColumn("overall", overall)
    hosts = _shrunk(hosts, "overall").select("host", F.col("posterior").alias("host_score"))
    sites = _shrunk(stored(paths.join(hosts, "host"), "hosts"), "host_score")
    sites = stored(sites.select("host", "path", F.col("posterior").alias("site_score")), "sites")
    site_evidence = SITE_WEIGHT * (_log_odds(F.col("site_score")) - _log_odds(overall))
    score = 1 / (1 + F.exp(-(_log_odds(F.col("text_score")) + site_evidence)))
    return (
        scored.join(sites, ["host", "path"])
        .select("doc_id", "host", "path", "text_score", "site_score", score.alias("score"))
        .withColumn("kept", F.col("score") >= KEEP_FROM)
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are good enough to keep? The source is the site, its languages are the site's sections."""
    read = lambda name: spark.read.parquet(table_path(sf_dir, name))
    return site_quality(read("documents"), read("labels"), F.col("source"), F.col("lang"))

"""Benchmark passages in training documents, found by winnowed fingerprints.

A window is ten consecutive words of a benchmark item; an item of fewer words
is one window. Both sides hash every run of five words and keep, for each
window of ten, the smallest of its six hashes. A window that a document shares
with an item yields the same smallest hash in both, so every shared window is
found, while fewer than a third of a document's hashes are kept.

1. Documents that share a kept hash with the benchmark are candidates. Items
   with fewer than ten words are looked up by their whole length instead.
2. Only candidates are read again: their windows are compared with those of
   the benchmark word by word, and the words inside occurrences are counted.

The benchmark's hashes are written first, so Spark broadcasts them only when
their files are small. Everything is SQL functions over arrays.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.llm.shared import stored
from labflow.sources.tables import table_path

WINDOW_WORDS = 10
RUN_WORDS = 5

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII characters that are neither letters nor digits.
_BETWEEN_WORDS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def words_of(text: Column) -> Column:
    """Words in order: runs of ASCII letters and digits and all other characters, A-Z in lower case."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), _UPPER, _LOWER)
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _each_run(df: DataFrame, column: str, length: int, combine) -> DataFrame:
    """Replaces an array by ``combine`` of every ``length`` consecutive values; shorter arrays give none."""
    starts = F.slice(column, 1, F.greatest(F.size(column) - length + 1, F.lit(0)))
    following = lambda i: [F.col(column)[i + k] for k in range(1, length)]
    return df.withColumn(column, F.transform(starts, lambda first, i: combine(first, *following(i))))


def with_fingerprints(texts: DataFrame, window: int = WINDOW_WORDS, run: int = RUN_WORDS) -> DataFrame:
    """Adds ``prints``, the winnowed hashes of ``words``; texts shorter than a window have none."""
    hashed = texts.withColumn("prints", F.transform("words", lambda w: F.xxhash64(w)))
    hashed = _each_run(hashed, "prints", run, F.xxhash64)
    hashed = _each_run(hashed, "prints", window - run + 1, F.least)
    return hashed.withColumn("prints", F.array_distinct("prints"))


def _short_print(window: Column, length: Column) -> Column:
    return F.xxhash64(window, length)


def _windows(texts: DataFrame, length: int) -> Column:
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return F.when(F.size("words") >= length, F.transform(starts, lambda i: F.struct(
        i.alias("start"), F.array_join(F.slice("words", i, length), " ").alias("window"))))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``documents (doc_id, text)``: how many words lie in passages of ``benchmark (item_id, text)``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of
    an item's window), ``n_items`` and ``item_ids`` (the items with occurring
    windows, sorted as strings) and ``contaminated``. A null text has no words.
    Items without words or id match nothing; repeated items count once. Rows
    without an id are returned as clean; rows that share an id are taken
    together as one document's texts. Other columns are ignored.
    """
    items = stored(
        benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item"), words_of(F.col("text")).alias("words"))
        .where(F.size("words") > 0),
        "items",
    )
    length = F.least(F.size("words"), F.lit(window))
    # At most ``window`` different lengths, whatever the size of the benchmark.
    lengths = [r.length for r in items.select(length.alias("length")).distinct().collect()]
    passages = stored(
        reduce(DataFrame.unionByName, (
            items.where(length == n).select("item", F.lit(n).alias("length"), F.explode(_windows(items, n)).alias("w"))
            .select("item", "length", "w.window").distinct()
            for n in lengths or [window]
        )),
        "passages",
    )
    keys = with_fingerprints(items.where(F.size("words") >= window), window).select(F.explode_outer("prints").alias("print"))
    short = passages.where(F.col("length") < window).select(_short_print(F.col("window"), F.col("length")).alias("print"))
    keys = stored(keys.unionByName(short).distinct(), "prints")

    texts = documents.select(F.col("doc_id"), F.col("text")).where("doc_id is not null")
    read = with_fingerprints(texts.select("doc_id", words_of(F.col("text")).alias("words")), window)
    prints = F.when(F.size("words") >= window, F.col("prints")).otherwise(F.array().cast("array<bigint>"))
    for n in sorted(n for n in lengths if n < window):
        length = F.lit(n)
        whole = F.transform(_windows(read, n), lambda w: _short_print(w["window"], length))
        prints = F.concat(prints, F.coalesce(whole, F.array().cast("array<bigint>")))
    # explode() would add a filter on the array that computes all of its hashes once more.
    suspects = stored(
        read.select("doc_id", F.explode_outer(prints).alias("print")).join(keys, "print", "left_semi").select("doc_id").distinct(),
        "suspects",
    )

    again = stored(
        texts.join(suspects, "doc_id", "left_semi").select("doc_id", words_of(F.col("text")).alias("words")), "suspect-words"
    )
    found = reduce(DataFrame.unionByName, (
        again.select("doc_id", F.lit(n).alias("length"), F.explode(_windows(again, n)).alias("w")).select("doc_id", "length", "w.*")
        for n in lengths or [window]
    )).join(passages, ["window", "length"])
    hits = found.groupBy("doc_id").agg(
        F.collect_set(F.struct("start", "length")).alias("spans"), F.collect_set("item").alias("items")
    )
    inside = lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)
    hits = hits.select(
        F.col("doc_id").alias("hit_id"),
        F.size(F.array_distinct(F.flatten(F.transform("spans", inside)))).alias("n_hit"),
        F.array_sort("items").alias("item_ids"),
    )
    counted = documents.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    return counted.join(stored(hits, "hits"), F.col("doc_id") == F.col("hit_id"), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"), ids.alias("item_ids"),
        (n_hit > 0).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them?"""
    read = lambda name: spark.read.parquet(table_path(sf_dir, name))
    found = contamination(read("documents"), read("benchmark"))
    return found.withColumn("items_sha256", F.sha2(F.array_join("item_ids", ","), 256)).drop("item_ids")

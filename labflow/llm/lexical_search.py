"""The documents that fit a text best, ranked by the words they share, with the Best Position Algorithm.

Documents are indexed once for the words that are asked for. The index is
searched in shards of bounded size, each with one impact list per word: its
documents, those first in which the word weighs most. A search reads the lists
from the top. Whenever a document turns up in one list, its score is completed
from all of them, and its place in each is marked as seen. What an unseen
document can still reach follows from the first unseen place of every list,
which is often far below the last place read. The search stops when that is
strictly less than the last score in the ranking, so that ties are complete.

The best documents of all shards are ranked together at the end. Queries go to
the tasks in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labflow.llm.shared import stored
from labflow.sources.tables import table_path

BEST = 10
# Words of queries that go to the tasks at a time, and index entries searched together.
BLOCK_WORDS = 200_000
SHARD_ENTRIES = 1_000_000
# Places read from every list in the first step; each further step reads twice as many.
FIRST_PLACES = 32

# Bytes of a word: letters and digits of ASCII, capitals made small, and all others beyond ASCII.
_WORD_BYTES = {*(ascii_letters + digits).encode(), *range(0x80, 0x100)}
_AS_WORDS = bytes(b if b in _WORD_BYTES else 0x20 for b in range(0x100)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text in order; none for a null."""
    return (text or b"").translate(_AS_WORDS).split()


def _query_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [Counter(words_of(text.as_py())) for text in batch.column("text")]
        words = pa.array([[(word.decode(), n) for word, n in own.items()] for own in counts], pa.map_(pa.string(), pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("item_id"), words], ["item_id", "words"])


def word_index(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, words, counts)`` per document: all its words counted, and those of ``vocabulary`` by number."""
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                words = words_of(text.as_py())
                counts = Counter(map(number, words))
                counts.pop(None, None)
                sizes.append(len(words))
                found.append(counts)
            ends = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
            lists = [pa.array([x for counts in found for x in part(counts)], kind) for part, kind in ((Counter.keys, pa.int32()), (Counter.values, pa.int64()))]
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), *(pa.ListArray.from_arrays(ends, x) for x in lists)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "words", "counts"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"))
    return texts.mapInArrow(rows, "doc_id long, n long, words array<int>, counts array<long>")


class Shard:
    """Impact lists over some documents.

    ``sizes`` says how many entries each document has; ``words`` and
    ``impacts`` hold the entries one document after the other.
    """

    def __init__(self, doc_ids: np.ndarray, sizes: np.ndarray, words: np.ndarray, impacts: np.ndarray, vocabulary: int):
        self.doc_ids, self.words, self.impacts = doc_ids, words, impacts
        self.first, self.sizes = np.cumsum(sizes) - sizes, sizes
        self.document = np.repeat(np.arange(len(sizes)), sizes)
        # Entries in the order of the lists, and the place of every entry in that order.
        self.order = np.lexsort((-impacts, words))
        self.place = np.empty_like(self.order)
        self.place[self.order] = np.arange(len(words))
        self.start = np.searchsorted(words[self.order], np.arange(vocabulary + 1))

    def _entries(self, documents: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All entries of some documents, and where each document's own begin."""
        sizes = self.sizes[documents]
        begin = np.cumsum(sizes) - sizes
        return np.repeat(self.first[documents] - begin, sizes) + np.arange(sizes.sum()), begin

    def best(self, words: np.ndarray, factors: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``limit`` documents with the highest sums of factor times impact."""
        weight = np.zeros(len(self.start), np.int64)
        weight[words] = factors
        unseen, ends = self.start[words], self.start[words + 1]
        seen, scored = np.zeros(len(self.words), bool), np.zeros(len(self.doc_ids), bool)
        ids = scores = np.empty(0, np.int64)
        places = FIRST_PLACES
        while (unseen < ends).any():
            read = np.concatenate([self.order[a : min(a + places, end)] for a, end in zip(unseen, ends)])
            documents = np.unique(self.document[read])
            documents = documents[~scored[documents]]
            scored[documents] = True
            entries, begin = self._entries(documents)
            seen[self.place[entries]] = True
            found = np.add.reduceat(weight[self.words[entries]] * self.impacts[entries], begin)
            ids, scores = np.concatenate([ids, self.doc_ids[documents]]), np.concatenate([scores, found])
            top = np.lexsort((ids, -scores))[:limit]
            ids, scores = ids[top], scores[top]
            for i, end in enumerate(ends):
                rest = seen[unseen[i] : end]
                unseen[i] += len(rest) if rest.all() else int(rest.argmin())
            open_lists = unseen < ends
            reachable = (factors[open_lists] * self.impacts[self.order[unseen[open_lists]]]).sum()
            if len(scores) == limit and reachable < scores[-1]:
                break
            places *= 2
        return ids, scores


def _ranked_in_shards(index: DataFrame, queries: dict[int, Counter[int]], weights: dict[int, int], documents: int, words: int, limit: int) -> DataFrame:
    """The best documents of every shard for ``queries``, the words of each item with their repeats."""
    asked = []
    for item, own in queries.items():
        known = sorted(w for w in own if weights.get(w))
        if known:
            asked.append((item, np.array(known), np.array([weights[w] * own[w] for w in known], np.int64)))
    shared = index.sparkSession.sparkContext.broadcast((asked, max(weights, default=0) + 1))

    def searched(parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        queries, vocabulary = shared.value
        shard = Shard(*(np.concatenate(column) for column in zip(*parts)), vocabulary)
        items, ids, scores = [], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        for item, own, factors in queries:
            best, score = shard.best(own, factors, limit)
            items += [item] * len(best)
            ids.append(best)
            scores.append(score)
        columns = [pa.array(items, pa.int64()), pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))]
        return pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries = [], 0
        for batch in batches:
            sizes = np.diff(batch.column("words").offsets.to_numpy())
            count = np.concatenate([np.empty(0, np.int64), batch.column("counts").flatten().to_numpy()])
            # Longer documents need more occurrences for the same impact. The product may exceed 64 bits, so it is Python's.
            length = np.array([25 + 75 * n * documents // words for n in batch.column("n").to_pylist()], np.int64)
            impact = 1_000_000_000 * count // (1000 * count + 8 * np.repeat(length, sizes))
            parts.append((batch.column("doc_id").to_numpy(), sizes, batch.column("words").flatten().to_numpy(), impact))
            entries += len(count)
            if entries >= SHARD_ENTRIES:
                yield searched(parts)
                parts, entries = [], 0
        if entries:
            yield searched(parts)

    named = index.where("doc_id is not null and size(words) > 0")
    return named.mapInArrow(search, "item_id long, doc_id long, score long")


def ranked_documents(documents: DataFrame, items: DataFrame, limit: int = BEST) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: per item the ``limit`` documents that share most of its words.

    Rare words weigh more, and so do words that fill much of a document. Equal
    scores rank by ``doc_id``. Items without words, or whose words stand in no
    document, have no rows; neither have rows of ``items (item_id, text)``
    without an id. Repeated rows of an item count once, different texts of one
    item are one query. Each row of ``documents (doc_id,
    text)`` is a document of its own; one without an id counts in the weights,
    but can't be ranked. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = items.where("item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").cast("binary").alias("text")).distinct()
    queries = stored(texts.mapInArrow(_query_words, "item_id long, words map<string, long>"), "queries")
    blocks = math.ceil((queries.agg(F.sum(F.size("words"))).first()[0] or 0) / BLOCK_WORDS)
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for block in range(blocks):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        vocabulary = {word.encode(): i for i, word in enumerate(sorted({word for row in own for word in row.words}))}
        index = stored(word_index(documents, vocabulary), "word-index")
        filled, total = index.where("n > 0").agg(F.count("*"), F.sum("n")).first()
        if not filled:
            break
        # One row per word of the block.
        holding = index.select(F.explode("words").alias("word")).groupBy("word").count().collect()
        weights = {word: math.floor(1000 * math.log((2 * filled + 2) / (2 * n + 1))) for word, n in holding}
        numbered: dict[int, Counter[int]] = {}
        for row in own:
            numbered.setdefault(row.item_id, Counter()).update({vocabulary[word.encode()]: n for word, n in row.words.items()})
        found.append(stored(_ranked_in_shards(index, numbered, weights, filled, total, limit), "ranked-in-shards"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).where("score > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
    return ranked.select("item_id", "rank", "doc_id", "score")


def best_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents are closest to each benchmark item in their words?"""
    return ranked_documents(spark.read.parquet(table_path(sf_dir, "documents")), spark.read.parquet(table_path(sf_dir, "benchmark")))

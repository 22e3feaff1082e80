"""Byte-level BPE: texts to token ids and back, with a rank file as tiktoken reads it.

Each match of the split pattern is encoded on its own. Its bytes become a
Latin-1 string, so that pyahocorasick's trie of all tokens can find the longest
one at any position. The encoder takes the longest token that may follow the last
one, tries shorter ones if none fits, and steps back where nothing continues;
a position found to be a dead end is never tried again, so the work is linear
in the text. Two tokens may be neighbours exactly if merging their joined
bytes gives the two of them again, which is looked up once per pair.
"""

from __future__ import annotations

import base64
import math
import os
from array import array
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from labflow.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# How the vocabulary's texts are split before merging; part of its definition.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Encoded words that a Python worker keeps for sure, and checked pairs of tokens that it keeps at most.
MEMO_WORDS = 250_000
MEMO_PAIRS = 600_000


def read_ranks(path: str) -> dict[str, int]:
    """Tokens as Latin-1 strings with their ranks, which are their ids."""
    with open(path, "rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token).decode("latin-1"): int(rank) for token, rank in pairs}


class Encoder(dict):
    """A memo from words to their ids, packed as 32-bit integers.

    ``edges`` follows how a token is merged from bytes. Its first or last part
    grows merge by merge; each form is listed with the rank of the merge that
    ends it.
    """

    def __init__(self, ranks: dict[str, int]):
        super().__init__()
        self.ranks = ranks
        self.token = {rank: token for token, rank in ranks.items()}
        self.start = max(ranks.values()) + 1
        self.earlier: dict[str, bytes] = {}
        # Per token, whether it may follow the tokens that it was checked with.
        self.follows: dict[int, dict[int, bool]] = {}
        self.checked = 0
        self.edges: dict[int, tuple[list[tuple[str, float]], list[tuple[str, float]]] | None] = {}
        self.longest = max(map(len, ranks))
        self.choices: dict[str, list[tuple[int, int, dict[int, bool]]]] = {}
        self.trie = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in ranks:
            self.trie.add_word(token)

    def edges_of(self, token: int) -> tuple[list[tuple[str, float]], list[tuple[str, float]]] | None:
        """First and last parts of a token while it is merged; None if merging its bytes doesn't give it."""
        if token not in self.edges:
            parts = list(self.token[token])
            first, last = [(parts[0], math.inf)], [(parts[-1], math.inf)]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, math.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == math.inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                if parts[0] != first[-1][0]:
                    first[-1:] = [(first[-1][0], rank), (parts[0], math.inf)]
                if parts[-1] != last[-1][0]:
                    last[-1:] = [(last[-1][0], rank), (parts[-1], math.inf)]
            self.edges[token] = (first, last) if len(parts) == 1 else None
        return self.edges[token]

    def fits(self, last: int, token: int) -> bool:
        """Whether ``token`` may follow ``last``, or begin a word if ``last`` is ``start``.

        It may not if some form of the last part of ``last`` merges with some
        form of the first part of ``token`` before either grows. Of two equal
        merges the left one comes first.
        """
        own = self.edges_of(token)
        fits = own is not None and (last == self.start or not self.merges(self.edges_of(last)[1], own[0]))
        self.follows[token][last] = fits
        self.checked += 1
        return fits

    def merges(self, last: list[tuple[str, float]], first: list[tuple[str, float]]) -> bool:
        rank_of = self.ranks.get
        for x, until_x in last:
            for y, until_y in first:
                rank = rank_of(x + y)
                if rank is not None and rank < until_x and rank <= until_y:
                    return True
        return False

    def __missing__(self, word: str) -> bytes:
        packed = self.earlier.get(word)
        if packed is None:
            latin = word if word.isascii() else word.encode().decode("latin-1")
            ids = [self.ranks[latin]] if latin in self.ranks else self.encoded(latin)
            packed = array("i", ids).tobytes()
        self[word] = packed
        return packed

    def tokens_in(self, prefix: str) -> list[tuple[int, int, dict[int, bool]]]:
        """Tokens that ``prefix``, a path of the trie, begins with, longest first, with their lengths and checked pairs."""
        starts = (prefix[:end] for end in range(len(prefix), 0, -1))
        tokens = [(self.ranks[p], len(p)) for p in starts if p in self.ranks]
        self.choices[prefix] = found = [(token, length, self.follows.setdefault(token, {})) for token, length in tokens]
        return found

    def encoded(self, word: str) -> list[int]:
        choices, longest, reach = self.choices, self.longest, self.trie.longest_prefix
        dead_ends: set[int] = set()
        out: list[int] = []
        at, last, size = 0, self.start, len(word)
        while at < size:
            rest = word[at : at + longest]
            prefix = rest[: reach(rest)]
            for token, length, follows in choices.get(prefix) or self.tokens_in(prefix):
                fits = follows.get(last)
                if fits is None:
                    fits = self.fits(last, token)
                if fits and at + length not in dead_ends:
                    out.append(token)
                    at += length
                    last = token
                    break
            else:
                if not out:
                    raise ValueError("the vocabulary lacks a single byte of this text")
                dead_ends.add(at)
                at -= len(self.token[out.pop()])
                last = out[-1] if out else self.start
        return out

    def trim(self) -> None:
        """Forgets words that weren't used since the memo was last full, and all checked pairs when there are too many."""
        if len(self) > MEMO_WORDS:
            self.earlier = dict(self)
            self.clear()
        if self.checked > MEMO_PAIRS:
            self.follows, self.choices, self.checked = {}, {}, 0


def encode(text: Column, ranks: dict[str, int], pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text, in order; special tokens are ordinary text. A null text is an empty one."""
    # A worker keeps the broadcast value, and with it the encoder's memo, from task to task.
    kept = SparkSession.getActiveSession().sparkContext.broadcast({"ranks": ranks})

    @F.arrow_udf("array<int>")
    def ids(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "encoder" not in kept.value:
            kept.value["encoder"] = Encoder(kept.value["ranks"])
        encoder, split = kept.value["encoder"], regex.compile(pattern).findall
        for column in columns:
            rows = []
            for value in column:
                rows.append(b"".join(map(encoder.__getitem__, split(value.as_py() or ""))))
                encoder.trim()
            ends = np.cumsum([0, *map(len, rows)]) // 4
            flat = pa.array(np.frombuffer(b"".join(rows), np.int32))
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)

    return ids(text)


def decode(tokens: Column, ranks: dict[str, int]) -> Column:
    """The bytes that a list of token ids stands for. A null list gives null."""
    known = {rank: token.encode("latin-1") for token, rank in ranks.items()}
    table = pa.array([known.get(i) for i in range(max(known) + 1)], pa.binary())

    @F.arrow_udf("binary")
    def texts(column: pa.Array) -> pa.Array:
        ends = column.offsets.to_numpy()
        # The tokens lie one behind the other, so every text is a stretch of their bytes.
        _, places, joined = table.take(column.values[ends[0] : ends[-1]]).buffers()
        if joined is None:
            places, joined = bytes(4), pa.py_buffer(b"")
        bounds = np.frombuffer(places, np.int32)[ends - ends[0]]
        whole = pa.BinaryArray.from_buffers(pa.binary(), len(column), [None, pa.py_buffer(bounds), joined])
        return pc.if_else(column.is_valid(), whole, None)

    return texts(tokens)


def encoded_documents(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How many tokens has every document, and do they decode to the same text?"""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return token_digests(spark.read.parquet(table_path(sf_dir, "documents")), ranks)


def token_digests(documents: DataFrame, ranks: dict[str, int]) -> DataFrame:
    """Per row of ``documents (doc_id, text)``: number and digest of its ids, and digest of the decoded bytes.

    Every row gives one, also with a null id or text; other columns are ignored.
    """
    tokens = documents.select("doc_id", encode(F.col("text").cast("string"), ranks).alias("tokens"))
    both = tokens.select("doc_id", "tokens", decode(F.col("tokens"), ranks).alias("decoded"))
    return both.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

"""Page addresses, centroid clusters and ranked search against plain versions of the same results."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from labflow.llm import centroid_clusters, lexical_search, url_filter


def test_addresses_are_judged_by_rules_then_by_terms(spark):
    # Made-up addresses.
    cases = {
        "http://a.net/x": ("a.net", "/x", "net/", "block"),
        "HTTPS://WWW.Example.NET/en/1?q=/de/": ("www.example.net", "/en/1", "example.net/en/", "allow"),
        "https://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "https://myexample.com/de/1": ("myexample.com", "/de/1", None, "allow"),
        "https://m.example.com/de/casino": ("m.example.com", "/de/casino", "example.com/de/", "block"),
        "https://casino.example.org/fr/": ("casino.example.org", "/fr/", "org/fr/", "allow"),
        "https://a.net?x": ("a.net", "", None, "allow"),
        "https://casino.example.com": ("casino.example.com", "", None, "block"),
        "https://casinos.example.com/1": ("casinos.example.com", "/1", None, "allow"),
        "https://free.example.com/free/": ("free.example.com", "/free/", None, "allow"),
        "https://free.example.com/PILLS": ("free.example.com", "/PILLS", None, "block"),
        "https://example.com/a?porn#porn": ("example.com", "/a", None, "allow"),
        "https://École.example/\n://x": ("École.example", "/\n://x", None, "allow"),
        "porn.example.com/": ("", "", None, "allow"),
        "://": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "http://b.example.com/" + "free/" * 20_000: ("b.example.com", "/" + "free/" * 20_000, None, "allow"),
    }
    rows = [(i, url, "other") for i, url in enumerate(cases)] + [(0, "http://a.net/x", "other")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string")
    got = url_filter.judged_urls(pages).collect()
    assert len(got) == len(rows)
    expected = list(cases.values())
    assert all((r.host, r.path, r.rule, r.verdict) == expected[r.page_id] for r in got)
    assert url_filter.judged_urls(pages.limit(0)).count() == 0


def plain_clusters(vectors, clusters, rounds, seed):
    """Nearest centroid by comparing with all of them; whole numbers of any size."""
    points = {i: [math.floor(256 * x) for x in v] for i, v in vectors.items()}
    first = sorted(points, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())[:clusters]
    centroids = [points[i] for i in first]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda: {i: min((gap(p, c), n) for n, c in enumerate(centroids)) for i, p in points.items()}
    for _ in range(rounds):
        members = {}
        for i, (_, n) in nearest().items():
            members.setdefault(n, []).append(points[i])
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    sums = Counter()
    for distance, n in nearest().values():
        sums[n] += distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, distance, sums[n], sum(sums.values()), digest[n]) for i, (distance, n) in nearest().items()}


@pytest.mark.parametrize("spread", [0.0, 0.01, 1.0])
def test_clusters_equal_a_search_of_all_centroids(spark, spread):
    rng = np.random.default_rng(3)
    # Groups on a coarse grid give equal distances; without spread many vectors are equal.
    centres = rng.integers(-2, 3, (12, 6)) / 4
    vectors = {i: (centres[i % 12] + spread * rng.standard_normal(6)).astype(np.float32).tolist() for i in range(400)}
    # Made-up unusable vectors.
    odd = [None, [], [1.0], [None] * 6, [float("nan")] + [0.0] * 5, [float("inf")] + [0.0] * 5, [1e30] + [0.0] * 5]
    rows = [(i, v, i % 3) for i, v in vectors.items()] + [(1000 + i, v, 0) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, cluster int").repartition(30)
    got = centroid_clusters.centroid_clusters(table, clusters=15, rounds=3, width=6, seed=4).collect()
    assert {r.vec_id: tuple(r)[1:] for r in got} == plain_clusters(vectors, 15, 3, 4)


def test_clusters_of_few_and_repeated_rows(spark):
    rows = [(1, [0.0, 0.0]), (1, [0.0, 0.0]), (2, [1.0, 0.0]), (None, [1.0, 0.25])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = centroid_clusters.centroid_clusters(table, clusters=3, width=2).collect()
    assert sorted((str(r.vec_id), r.distance, r.inertia) for r in got) == [("1", 0, 4096 // 2), ("1", 0, 2048), ("2", 1024, 2048), ("None", 1024, 2048)]
    assert centroid_clusters.centroid_clusters(table.limit(0), width=2).count() == 0


def plain_ranking(texts, items, limit):
    """Scores of all documents for every item."""
    words = lambda text: [
        w.translate({c: c + 32 for c in range(65, 91)}) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]
    counts = {i: Counter(words(t)) for i, t in texts.items()}
    filled = sum(1 for c in counts.values() if c)
    total = sum(sum(c.values()) for c in counts.values())
    holding = Counter(w for c in counts.values() for w in c)
    out = {}
    for item, text in items.items():
        ranking = []
        for i, own in counts.items():
            score = 0
            for w in words(text):
                if own[w]:
                    m = 25 + 75 * sum(own.values()) * filled // total
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[w] + 1)))
                    score += weight * (1_000_000_000 * own[w] // (1000 * own[w] + 8 * m))
            if score > 0:
                ranking.append((-score, i))
        out.update({(item, rank + 1): (i, -score) for rank, (score, i) in enumerate(sorted(ranking)[:limit])})
    return out


@pytest.mark.parametrize("entries, places, block", [(1_000_000, 32, 200_000), (300, 1, 40)])
def test_ranking_equals_scores_of_all_documents(spark, monkeypatch, entries, places, block):
    monkeypatch.setattr(lexical_search, "SHARD_ENTRIES", entries)
    monkeypatch.setattr(lexical_search, "FIRST_PLACES", places)
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block)
    rng = random.Random(2)
    words = [f"w{i}" for i in range(80)] + ["Über", "naïve", "ÉTÉ", "x\u00a0y"]
    frequent = [1 / (i + 1) for i in range(len(words))]
    text = lambda n: " ".join(rng.choices(words, frequent, k=n))
    texts = {i: text(rng.randint(1, 60)) for i in range(300)}
    texts |= {300 + i: texts[7] for i in range(25)}  # Copies have equal scores.
    texts |= {400: None, 401: "", 402: " -;\n\t", 403: "w5 " * 30_000, 404: "W5_w6|w7\x7fw8", 405: "ÜBER w81"}
    items = {i: text(rng.randint(1, 12)) for i in range(12)} | {20: texts[7], 21: "unknownword", 22: None, 23: "", 24: "w3 w3 w3 W4", -5: "w0"}
    docs = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, score int").repartition(7)
    asked = spark.createDataFrame([(i, t) for i, t in items.items()] + [(24, items[24])], "item_id long, text string")
    got = lexical_search.ranked_documents(docs, asked).collect()
    expected = plain_ranking(texts, items, lexical_search.BEST)
    assert len(got) == len(expected) and {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == expected


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a"), (1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "b"), (None, "a")], "item_id long, text string")
    assert [tuple(r)[:3] for r in lexical_search.ranked_documents(docs, items).orderBy("rank").collect()] == [(1, 1, 1), (1, 2, 1)]
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0

"""Similar vectors against all pairs, and archives that read back what was written."""

import hashlib
from itertools import combinations

import brute_force
import numpy as np
import pytest

from labflow.llm import similar_vectors, web_archive


@pytest.mark.parametrize("leaf", [similar_vectors.LEAF_VECTORS, 60])
def test_similar_vectors_equal_all_pairs(spark, monkeypatch, leaf):
    monkeypatch.setattr(similar_vectors, "LEAF_VECTORS", leaf)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((120, 16))
    near = lambda: (centres[rng.integers(120)] + 0.08 * rng.standard_normal(16)).tolist()
    rows = [(i, near(), f"l{i % 2}", "x") for i in range(500)]
    rows += [(500 + k, rows[0][1], "l0", "x") for k in range(3)]
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15]
    rows += [(600 + k, v, "l0", "x") for k, v in enumerate(odd)] + [(700, rows[0][1], None, "x"), (701, rows[0][1], None, "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string, unit string")
    got = {r.vec_id: r for r in similar_vectors.similar_vectors(frame).collect()}

    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, label, _ in rows if i < 600}
    label = {i: l for i, _, l, _ in rows}
    links = [(a, b) for a, b in combinations(unit, 2) if label[a] == label[b] and unit[a] @ unit[b] >= similar_vectors.MIN_COSINE]
    count = {i: 0 for i in got}
    for a, b in links:
        count[a] += 1
        count[b] += 1
    found = sum(r.n_links for r in got.values()) / 2
    assert len(links) > 300 and len(got) == len(rows)
    assert {i: r.n_links for i, r in got.items()} == count
    assert {i: r.component_id for i, r in got.items()} == brute_force.components(got, links)
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_a_forest_that_splits_keeps_nearly_all_links(monkeypatch):
    monkeypatch.setattr(similar_vectors, "LEAF_VECTORS", 1_000)
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((8_000, 64))
    x = np.repeat(centres, 2, axis=0) + 0.14 * rng.standard_normal((16_000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x[::2] * x[1::2]).sum(1) >= similar_vectors.MIN_COSINE
    together, largest = np.zeros(8_000, bool), 0
    for tree in range(similar_vectors.TREES):
        rows, leaves = similar_vectors.Tree(tree, x[:4_000], len(x), 0.2).leaves(x)
        own = [set() for _ in x]
        for row, leaf in zip(rows, leaves):
            own[row].add(leaf)
        together |= [bool(a & b) for a, b in zip(own[::2], own[1::2])]
        largest = max(largest, np.bincount(leaves).max())
    assert linked.sum() > 2_000 and largest < 2_500
    assert together[linked].mean() >= 0.9995


def test_links_inside_a_large_dense_group_are_all_counted(spark):
    rng = np.random.default_rng(5)
    centre = rng.standard_normal(64)
    x = centre / np.linalg.norm(centre) + 0.0175 * rng.standard_normal((5000, 64))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id long, embedding array<double>, label int")
    found = similar_vectors.similar_vectors(frame).agg({"n_links": "sum"}).first()[0]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = int((unit @ unit.T >= similar_vectors.MIN_COSINE).sum()) - len(x)
    assert links > 1_000_000 and 0.999 * links <= found <= links


def test_similar_vectors_of_an_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert similar_vectors.similar_vectors(frame).count() == 0


def test_archives_read_back_every_page(spark, scratch, monkeypatch):
    big = "<p>é" + "x" * 2000
    html = {1: big, 2: big, 3: big, 4: "short", 5: "short", 6: None, 7: "", 8: "WARC/1.1\r\n\r\n" * 300, 9: "y" * 3_000_000}
    pages = spark.createDataFrame([(i, f"http://host/{i} \n", t, "x") for i, t in html.items()], "page_id long, url string, html string, payload string")
    index = web_archive.write_archive(pages.repartition(2), f"{scratch}/archive")
    got = {r.page_id: r for r in web_archive.read_archive(index).collect()}
    assert got.keys() == html.keys()
    for i, text in html.items():
        full = (text or "").encode()
        row = got[i]
        assert (row.payload_bytes, row.payload_digest) == (len(full), hashlib.sha1(full).hexdigest())
        assert (row.record_type, row.refers_to) == (("revisit", 3) if i in (1, 2) else ("response", None))
        assert row.payload is None if i in (1, 2) else bytes(row.payload) == full
        assert row.url == f"http://host/{i}"
    one = web_archive.read_archive(index.where("page_id = 8")).collect()
    assert [r.page_id for r in one] == [8]


def test_archive_of_odd_pages(spark, scratch):
    pages = spark.createDataFrame([(None, None, None), (1, None, "a"), (1, None, "a")], "page_id long, url string, html string")
    got = web_archive.read_archive(web_archive.write_archive(pages, f"{scratch}/odd"))
    assert sorted((r.page_id or 0, r.payload_bytes) for r in got.collect()) == [(0, 0), (1, 1), (1, 1)]
    assert web_archive.write_archive(pages.limit(0), f"{scratch}/empty").count() == 0

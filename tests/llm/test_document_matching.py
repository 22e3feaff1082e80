"""Near copies and benchmark passages against brute force over all pairs."""

import random

import brute_force
import pytest

from labflow.llm import decontamination, near_duplicates


def made_up_texts():
    """Families of texts that differ by a few words, chains among them, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = []
    for _ in range(25):
        text = rng.choices(words, k=rng.randint(8, 150))
        for _ in range(6):
            texts.append(" ".join(text))
            text = list(text)
            for _ in range(rng.randint(0, 2)):
                text[rng.randrange(len(text))] = rng.choice(words)
    texts += [None, None, "", " \t\n", "one", "ONE", "one two", "one  two\n", "Été été", "été été", "a " * 5000, "a " * 4000]
    texts += [texts[0].upper()] * 5
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block", [near_duplicates.BLOCK_SHINGLES, 150])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in texts.items()], "doc_id long, text string, id string, size int")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect()}
    expected = brute_force.near_duplicates(texts, near_duplicates.MIN_SIMILARITY_PERCENT)
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == expected
    assert all(r.kept == (i == r.component_id) for i, r in got.items())


def test_near_duplicates_of_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a b c"), (2, "a b c"), (2, "a b c"), (3, "A b c")], "doc_id long, text string")
    got = sorted((tuple(r) for r in near_duplicates.near_duplicates(docs).collect()), key=str)
    assert got == [(2, 1, 2, True), (2, 1, 2, True), (3, 1, 2, False), (None, 1, None, True)]
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_contamination_equals_brute_force(spark):
    rng = random.Random(9)
    words = [f"v{i}" for i in range(60)] + ["über", "naïve"]
    sentence = lambda n: " ".join(rng.choices(words, k=n))
    items = [(f"i{k}", sentence(rng.choice([2, 3, 9, 10, 11, 30, 60]))) for k in range(40)]
    items += [("i1", items[1][1]), ("blank", " .,"), ("none", None), ("i10", items[2][1]), (None, "v1")]
    texts = {}
    for k in range(80):
        parts = [sentence(rng.randint(0, 60))]
        if k % 2:
            passage = rng.choice(items[:40])[1].split()
            start = rng.randrange(len(passage))
            parts += [" ".join(passage[start : start + rng.randint(5, 40)]).upper().replace(" ", ", "), sentence(rng.randint(0, 20))]
        texts[k] = " ".join(parts)
    texts |= {100: None, 101: "", 102: items[3][1] * 2, 103: "... über"}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, words string")
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()
    expected = brute_force.contamination(texts, [i for i in items if i[0]], decontamination.WINDOW_WORDS)
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in got} == expected
    assert all(r.contaminated == (r.n_hit > 0) and r.n_items == len(r.item_ids) for r in got)
    assert any(r.contaminated for r in got) and not all(r.contaminated for r in got)


def test_contamination_with_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("i", "a b")], "item_id string, text string")
    assert decontamination.contamination(docs.limit(0), items).count() == 0
    clean = decontamination.contamination(docs, items.limit(0)).collect()
    assert [(r.n_words, r.contaminated) for r in clean] == [(2, False)] * 2
    found = {r.doc_id: r.contaminated for r in decontamination.contamination(docs, items).collect()}
    assert found == {1: True, None: False}

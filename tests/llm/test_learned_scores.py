"""Scores learned from labels: held-out accuracy on made-up and on given documents, and odd tables."""

import os
import random

import pytest

from labflow.llm import secret_scan, site_quality, toxicity
from labflow.sources.tables import table_path
from pyspark.sql import functions as F


def test_toxicity_of_documents_held_out(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(table_path(folder, n)) for n in ("documents", "labels"))
    model = toxicity.fit_toxicity(documents, labels)
    judged = labels.where("toxic is not null").where(toxicity.held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    texts = documents.join(judged, "doc_id").repartition(8)
    rows = texts.select("toxic", (model.score(F.col("text")) >= 0.5).cast("int").alias("predicted")).collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert toxic and sum(toxic) >= 0.8 * len(toxic)
    assert clean and sum(clean) <= 0.05 * len(clean)


def test_toxicity_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "text"), (2, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (None, 1), (5, None)], "doc_id long, toxic int")
    for d, l in ((docs, labels.limit(0)), (docs, labels), (docs.limit(0), labels)):
        model = toxicity.fit_toxicity(d, l)
        assert all(0 <= r.s < 0.5 for r in docs.select(model.score(F.col("text")).alias("s")).collect())


def made_up_sites():
    """Good sentences and junk; one site is mostly good, one mostly junk."""
    rng = random.Random(2)
    words = "the river bends slowly past old mills where people meet to trade grain and tell stories of the sea".split()
    rows = []
    for i in range(600):
        host = ("good.example", "junk.example", "mixed.example")[i % 3]
        good = rng.random() < {"good.example": 0.95, "junk.example": 0.05, "mixed.example": 0.5}[host]
        text = " ".join(rng.choices(words, k=60)) + "." if good else " ".join(rng.choices(["$$$", "BUY", "!!!", "click|here"], k=60))
        rows.append((i, text, host, f"/{i % 7}", int(good)))
    return rows


def test_site_quality_learns_text_and_site(spark):
    rows = made_up_sites()
    docs = spark.createDataFrame([r[:4] for r in rows] + [(900, None, None, None), (901, "the", "junk.example", "/new"), (902, "the", "good.example", "/new")], "doc_id long, text string, site string, part string")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows if r[0] % 2], "doc_id long, quality int")
    got = {r.doc_id: r for r in site_quality.site_quality(docs, labels, F.col("site"), F.col("part")).collect()}
    held_out = [r for r in rows if r[0] % 2 == 0]
    assert sum(got[r[0]].kept == bool(r[4]) for r in held_out) >= 0.95 * len(held_out)
    assert got[901].text_score == got[902].text_score and got[901].score < got[902].score
    assert len(got) == docs.count() and got[900].host == ""


def test_capitals_count_wherever_they_stand_in_a_long_text():
    calm, loud = "river bends " * 400, "BUY NOW " * 600
    assert site_quality.text_features(calm + loud)[2] == site_quality.text_features(loud + calm)[2] == pytest.approx(3600 / 9600)


def test_site_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "a", "h", "p")], "doc_id long, text string, host string, path string")
    none = spark.createDataFrame([], "doc_id long, quality int")
    row = site_quality.site_quality(docs, none, F.col("host"), F.col("path")).first()
    assert row.text_score == pytest.approx(0.5) and row.score == pytest.approx(0.5)
    assert site_quality.site_quality(docs.limit(0), none, F.col("host"), F.col("path")).count() == 0


def test_secret_scan_drops_false_alarms(spark):
    rng = random.Random(8)
    draw = lambda k: "".join(rng.choices("abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ23456789", k=k))
    word = lambda: rng.choice(["river", "grain", "people", "stories"])
    docs, truth = [], {}
    for i in range(300):
        # Made-up keys, and harmless names that are as long.
        secret = i % 2 == 0
        value = draw(31) + "7" if secret else f"{word()}_{word()}_{word()}_{i}_{word()}"
        docs.append((i, "src/app.py", f"river grain people stories {'token' if secret else 'the'} {value} end"))
        truth[value] = secret
    documents = spark.createDataFrame(docs + [(998, None, None), (999, None, "")], "doc_id long, path string, text string")
    labelled = secret_scan.candidates(documents.where("doc_id % 3 > 0")).select("path", "before", "value", "after")
    known = spark.createDataFrame(list(truth.items()), "value string, secret boolean")
    got = secret_scan.judged_findings(documents, labelled.join(known, "value")).where("doc_id % 3 = 0").collect()
    assert len(got) == 100
    assert sum(r.secret == truth[r.value] for r in got) >= 95


def test_findings_of_known_formats_are_the_first_labels(spark):
    # Made-up credentials, a published test card number and a reserved address.
    key = "9233a8ecf7c5b09fe5949719b6b82bc439e9329b"
    token = "ghp_16C7e42F292c6912E7710c838347Ae178B4a"
    known = {key: True, key.upper(): True, token: True, "4111111111111111": False, "jo.doe7@mail.example.com": False}
    unknown = ["zzz_16C7e42F292c6912E7710c838347Ae178B4a", "4111111111111112"]
    text = " ".join(f'token = "{v}"' for v in [*known, *unknown])
    # Repeated rows, columns named like the scan's own, and a very long text.
    rows = [(1, "src", text, "a", True)] * 2 + [(2, "src", "word " * 200_000 + text, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, path string, text string, value string, secret boolean")
    found = secret_scan.candidates(docs)
    got = {r.value: r.secret for r in secret_scan.known_findings(found).collect()}
    made_up = {"password=token_token_1234": False, "token": False, key[:10]: True, key[:10].upper(): True, token[:10]: True}
    assert got == known | made_up
    judged = secret_scan.judged_findings(docs).collect()
    assert len(judged) == 3 * (len(known) + len(unknown))
    assert {r.value for r in judged if r.secret} >= {v for v, secret in known.items() if secret}


def test_short_credentials_are_candidates_where_they_are_announced(spark):
    # Made-up credentials.
    text = """password = "s3cr3t!pw" then pwd=hunter and <secret>swordfish</secret> or the password is opensesame in a token : x7 end"""
    documents = spark.createDataFrame([(1, None, text)], "doc_id long, path string, text string")
    got = {r.value for r in secret_scan.candidates(documents).collect()}
    assert got >= {"s3cr3t!pw", "pwd=hunter", "secret>swordfish</secret", "opensesame", "x7"}
    assert not got & {"", "=", "password", "then", "and", "in", "end"}


def test_secret_scan_without_labels_keeps_all(spark):
    documents = spark.createDataFrame([(1, None, 'key = "0123456789abcdefXYZ";')], "doc_id long, path string, text string")
    none = spark.createDataFrame([], "path string, before string, value string, after string, secret boolean")
    row = secret_scan.judged_findings(documents, none).first()
    assert (row.value, row.before, row.position, row.score, row.secret) == ("0123456789abcdefXYZ", "key =", 2, None, True)
    assert secret_scan.judged_findings(documents.limit(0), none).count() == 0

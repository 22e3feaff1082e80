"""The stages from documents to token ids."""

import os

import corpus_pipeline
from labflow.sources.tables import table_path


def test_every_stage_works_on_what_the_one_before_kept(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(table_path(folder, "documents"))
    columns, left = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
        assert 0 < docs.count() <= left
        left = docs.count()
        assert name == "tokens" or docs.columns == columns
    assert docs.where("tokens is null").count() == 0
    assert left < spark.read.parquet(table_path(folder, "documents")).count()


def test_near_copies_from_four_fifths_on_are_dropped(spark):
    words = [f"w{i}" for i in range(400)]
    # 356 of 436 shingles are shared, a similarity of 0.817.
    changed = [w if i % 50 else f"other{i}" for i, w in enumerate(words, 5)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(changed)), (3, "another text")], "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_stages_take_an_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(table_path(folder, "documents")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_stages_keep_other_columns_and_one_of_repeated_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    # Columns named like those that stages might add; repeated rows, and copies without an id.
    rows = [(1, "one text", 8, "a", 1), (1, "one text", 8, "a", 1), (None, "other", 5, "b", 2), (None, "other", 5, "b", 2), (3, None, None, "c", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, _score string, _new int")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name)
    assert sorted(map(tuple, docs.collect()), key=lambda r: r[4]) == [rows[0], rows[2], rows[4]]

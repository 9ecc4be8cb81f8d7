"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def kept(spark, rows):
    docs = spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)
    out = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert out.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in out.collect()), key=str)


def test_unique_texts_without_an_id_are_kept(spark):
    assert kept(spark, [(None, "only here"), (None, "a copy"), (7, "a copy"), (9, "a copy")]) == [(7, "a copy"), (None, "only here")]


def test_rows_that_repeat_an_id_are_kept_once(spark):
    rows = [(1, "sent twice"), (1, "sent twice"), (2, None), (2, "sent again with a text"), (None, "no id"), (None, "no id"), (3, "once")]
    assert kept(spark, rows) == [(1, "sent twice"), (2, "sent again with a text"), (3, "once"), (None, "no id")]


def made_tables(spark, folder, docs, labels=(), benchmark=()):
    """Write made-up tables and return the folder."""
    tables = {"documents": (docs, COLUMNS + ", kept_id int, row string"), "labels": (labels, "doc_id long, quality int, toxic int"), "benchmark": (benchmark, "item_id long, text string")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(list(rows), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


ITEM = "which of these seven answers names the highest mountain of the northern island"


def test_leaks_without_an_id_are_found(spark, tmp_path):
    rows = [(i, t, "en", "web", None, 5, "r") for i, t in [(None, f"first {ITEM} last"), (1, f"see {ITEM}"), (None, "clean"), (2, None), (3, "clean")]]
    folder = made_tables(spark, tmp_path, rows, benchmark=[(1, ITEM), (2, None)])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.keep_unseen(spark, docs, folder)
    assert out.columns == docs.columns
    assert sorted(((r.doc_id, r.text, r.kept_id, r.row) for r in out.collect()), key=str) == [(2, None, 5, "r"), (3, "clean", 5, "r"), (None, "clean", 5, "r")]


def test_run_over_odd_rows(spark, tmp_path):
    texts = [(1, "one good text about nothing much"), (1, "one good text about nothing much"), (None, "no id"), (2, None), (3, ""), (4, f"see {ITEM}"), (5, "no id"), (6, "word " * 30000)]
    folder = made_tables(spark, tmp_path, [(i, t, None, None, None, 5, None) for i, t in texts], benchmark=[(1, ITEM)])
    out = corpus_pipeline.run(spark, folder)
    assert sorted(r.doc_id for r in out.collect()) == [1, 2, 3, 5, 6]
    assert "kept_id" in out.columns


def test_run_over_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, made_tables(spark, tmp_path, [])).count() == 0

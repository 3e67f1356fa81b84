"""Stages of the corpus pipeline on small made-up documents."""

import corpus_pipeline
from pyspark.sql import functions as F

from linework.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string"


def test_documents_without_known_languages_stay(spark):
    rows = [(1, "the cat", None), (2, "日本", None), (3, "12 !?", None), (4, "", None), (5, None, None), (None, "É", None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == {1, 2, None}


def test_one_row_of_each_group_of_near_copies_stays(spark):
    one, other, third = (" ".join(f"{c}{i}" for i in range(40)) for c in "xyz")
    rows = [(3, one), (5, one), (5, other), (7, third), (7, third), (8, third + " more"), (9, one + " a"), (9, one + " b")]
    rows += [(2, "five words of one text"), (2, "Five words of one text"), (None, one), (None, one)]
    docs = spark.createDataFrame([(*r, None) for r in rows], SCHEMA)
    kept = [(r.doc_id, r.text.lower()) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    expected = [(3, one), (5, other), (7, third), (2, "five words of one text"), (None, one), (None, one)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_texts_of_many_languages_go(spark):
    known = {"en": "the cat and the dog ", "de": "der Hund und die Katze ", "fr": "le chien avec une chatte ", "es": "el perro con los gatos "}
    rows = [(n * 20 + i, text * 5, lang) for n, (lang, text) in enumerate(known.items()) for i in range(15)]
    rows += [(900, "".join(text * 3 for text in known.values()), None), (901, known["en"] * 3 + known["de"], None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, SCHEMA), "")
    assert {r.doc_id for r in kept.collect()} == {r[0] for r in rows} - {900}


def test_passages_of_earlier_documents_go_and_other_columns_stay(spark):
    shared, own = (" ".join(f"{c}{i}" for i in range(60)) for c in "xy")
    rows = [(1, shared, 1), (2, f"{own} {shared}", 2), (3, shared, 3), (4, None, 4), (5, "", 5), (2, own, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, mark int").selectExpr("*", "mark as _key", "mark as _kept", "length(text) as n_chars")
    left = corpus_pipeline.remove_repeated_passages(spark, docs, "")
    assert left.columns == docs.columns
    got = {r.mark: r for r in left.collect()}
    assert all(r._key == r._kept == mark for mark, r in got.items())
    assert [got[i].text for i in range(1, 6)] == [shared, own, "", None, ""]
    assert [got[i].n_chars for i in range(1, 6)] == [len(shared), len(own), 0, None, 0]
    assert set(got) == {1, 2, 3, 4, 5, 6}
    assert corpus_pipeline.keep_one_of_near_copies(spark, docs, "").where("_key = mark and _kept = mark").count() == 5  # one of the two shared texts


def test_whole_pipeline(spark):
    texts = [" ".join(f"word{c}{i}" for i in range(70)) for c in "abcd"]
    rows = [(i, text, "en") for i, text in enumerate([*texts, texts[0], texts[1] + " more", "", None, "?"])]
    folder = fresh_dir(spark, "made-up")
    spark.createDataFrame(rows, SCHEMA).withColumn("_key", F.lit("x")).write.parquet(f"{folder}/documents.parquet")
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {p.doc_id for p in pieces} == {0, 1, 2, 3}
    for doc in range(4):
        lengths = [p.length for p in sorted(pieces, key=lambda p: p.piece) if p.doc_id == doc]
        assert all(x == 1024 for x in lengths[1:]) and 0 < lengths[0] <= 1024

"""Held-out accuracy of the language labeller and the block labeller."""

import itertools
import time

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from linework.llm import block_labels, languages, queries
from linework.llm.block_labels import extract_text
from linework.llm.html_blocks import text_blocks
from linework.llm.languages import label_languages, learn_languages
from linework.llm.words import find_words, text_slices


@pytest.fixture
def table(spark):
    """Build a DataFrame from rows that a test makes up."""

    def make(rows, schema="doc_id long, text string"):
        return spark.createDataFrame(rows, schema)

    return make


def test_languages_of_held_out_documents(spark):
    folder = data_dir("sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_texts_without_letters_have_no_language(table):
    schema = "doc_id long, text string, lang string"
    rows = [(i, "the cat and the dog " * 5, "en") for i in range(9)] + [(20 + i, "der Hund und die Katze " * 5, "de") for i in range(9)]
    model = learn_languages(table(rows, schema))
    odd = [(1, None, "en"), (2, "", "en"), (3, "12 !?", None), (4, "und der Hund", None), (5, "the dog", "de")]
    got = {r.doc_id: r for r in label_languages(table(odd, schema).withColumn("score", F.lit("x")), model).collect()}
    assert [got[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "de", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    assert learn_languages(table([], schema)) is None


def test_word_languages_equal_the_sum_over_all_labellings(monkeypatch):
    rng = np.random.default_rng(3)
    sizes = [5, 1, 0, 7, 2, 4]
    texts = pa.array([" ".join(f"w{rng.integers(99)}" for _ in range(n)) for n in sizes])
    _, _, data = next(text_slices(texts))
    words = find_words(data)
    model = languages.LanguageModel(["a", "b", "c"], np.zeros((4, 1, 3)), rng.standard_normal((3, 3)))
    scores = 2 * rng.standard_normal((sum(sizes), 3))
    monkeypatch.setattr(languages, "_emissions", lambda *_: scores)
    expected, at = np.zeros_like(scores), 0
    for n in sizes:
        for labels in itertools.product(range(3), repeat=n):
            weight = np.exp(sum(scores[at + i, x] for i, x in enumerate(labels)) + sum(model.transitions[p] for p in zip(labels, labels[1:])))
            expected[at + np.arange(n), list(labels)] += weight
        at += n
    expected /= expected.sum(axis=1, keepdims=True)
    for stretch in (1, 2, 3, 64):  # a text's words count together however they are cut
        monkeypatch.setattr(languages, "STRETCH", stretch)
        assert np.allclose(languages.word_languages(model, data, words), expected)


def test_words_of_a_text_that_switches_language():
    english, german = "the cat and the dog see that house ", "der Hund und die Katze sehen das Haus "
    model = languages.fit_languages([english * 20, german * 20], ["en", "de"])
    _, _, data = next(text_slices(pa.array([english * 9 + german * 9 + english])))
    found = languages.word_languages(model, data, find_words(data)).argmax(axis=1)
    assert [model.languages[i] for i in found] == ["en"] * 72 + ["de"] * 72 + ["en"] * 8


# A made-up page with the furniture around an article that real pages have.
PAGE = """<html><head><title>Site</title><script>var a = "<p>no</p>";</script></head><body><header><nav><ul><li><a href=/>Home</a>
<li><a href=/b>Blog</a></ul></nav></header><div class="cookie-notice">We use cookies.</div><article><h1>A  title</h1>
<p>Caf&eacute; &amp; more<br>text here.<p>Second <b>bold</b> paragraph.</article><div class="comments"><p>Great post!</p></div>
<form><label>Name</label><input></form><footer><p>&copy; Site</p></footer>"""


def test_article_of_a_page_and_of_odd_pages(spark, table):
    folder = data_dir("sf0.01")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    odd = table([(10**6, "u", PAGE), (10**6 + 1, None, None), (10**6 + 2, "", "")], "page_id long, url string, html string")
    got = {r.page_id: r.text for r in extract_text(pages.unionByName(odd)).collect()}
    assert got[10**6] == "A title\nCafé & more text here.\nSecond bold paragraph."
    assert got[10**6 + 1] == got[10**6 + 2] == ""
    assert all("©" not in text for text in got.values())
    assert extract_text(odd.limit(0)).count() == 0


def test_one_page_with_text_among_many_without(spark):
    rows = [(i, "u", None if i % 2 else "<div></div>") for i in range(1000)] + [(1000, "u", "<article><p>" + "The only words here. " * 20 + "</p></article>")]
    got = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert len(got) == 1001 and {i for i, text in got.items() if text} <= {1000}


def test_broken_markup_takes_no_longer_than_its_length():
    began = time.monotonic()
    assert text_blocks("<p>x</p>" + "<b" * 500_000)[0][1] == "x"
    assert [text for _, text, _ in text_blocks("<a>y" * 50_000 + "</i>" * 50_000)] == ["y" * 50_000]
    assert [text for _, text, _ in text_blocks("<p>seen</p><!-- <p>not</p> ever")] == ["seen"]
    assert time.monotonic() - began < 20


def test_deep_pages_take_no_longer_than_their_length():
    began = time.monotonic()
    for page in ("<div>x" * 100_000, "<a>" * 50_000 + "<div>x</div>" * 50_000, "".join(f"<div class={chr(97 + i % 26) * (1 + i // 26)}>x" for i in range(3000))):
        blocks = text_blocks(page)
        assert {text for _, text, _ in blocks} == {"x"} and len(blocks) >= 3000
        assert block_labels.block_features(blocks).shape[0] == len(blocks)
    assert time.monotonic() - began < 60


def test_paths_name_the_open_elements():
    def names(path):
        return set() if not path else {*path[0], *names(path[1])}

    page = "<div class=a><p>1<ul><li>2<li class=b>3</ul><b>4</b></div><h2>5</h2>"
    assert [(text, names(path)) for path, text, _ in text_blocks(page)] == [
        ("1", {"div", ".a", "p"}), ("2", {"div", ".a", "ul", "li"}), ("3", {"div", ".a", "ul", "li", ".b"}), ("4", {"div", ".a"}), ("5", {"h2"}),
    ]

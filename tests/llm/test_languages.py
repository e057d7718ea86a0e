"""Language identification: accuracy on texts kept from learning, mixtures, odd texts."""

import pytest

from aerolake.llm import languages


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")


def test_held_out_texts_are_identified(stored):
    rows = stored.select("doc_id", "lang").join(languages.document_languages(stored), "doc_id").where("held_out").collect()
    assert len(rows) > 200 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_a_text_in_two_languages_is_a_mixture_and_a_pure_one_is_not(spark, stored):
    model = languages.learn_languages(stored)
    text = {r.lang: r.text for r in stored.where("length(text) between 1500 and 3000").orderBy("doc_id").collect()}
    docs = spark.createDataFrame([(1, text["en"] + " " + text["de"]), (2, text["fr"]), (3, text["es"].upper())],
                                 "doc_id long, text string")
    got = {r.row.doc_id: r for r in languages.identify(docs, model).collect()}
    assert set(got[1].mixture) == {"en", "de"} and min(got[1].mixture.values()) > 0.2
    assert set(got[2].mixture) == {"fr"} and got[2].score > 0.8
    assert got[3].lang_pred == "es"


def test_texts_without_letters_are_undetermined(spark, stored, odd_docs, no_docs):
    texts = [None, "", " \n", "123 .,!", "☃ → €", "a", "é", "the"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.row.doc_id: r for r in languages.identify(docs, languages.learn_languages(stored)).collect()}
    assert [i for i, r in sorted(got.items()) if r.lang_pred == "und"] == [0, 1, 2, 3, 4]
    assert all(r.score == 0 for r in got.values() if r.lang_pred == "und")
    kept = languages.keep_identified(odd_docs)
    assert kept.schema == odd_docs.schema and odd_docs.subtract(kept).count() == 3
    assert languages.document_languages(no_docs.selectExpr("*", "'en' lang")).count() == 0


def test_without_labels_nothing_is_identified_and_nothing_goes(odd_docs):
    docs = odd_docs.selectExpr("doc_id", "text", "cast(null as string) lang")
    assert {r.lang_pred for r in languages.document_languages(docs).collect()} == {"und"}
    assert languages.keep_identified(docs).count() == docs.count()

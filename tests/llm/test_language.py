"""Tests for language identification, evaluated on held-out documents."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordlens.llm.documents import read_corpus
from recordlens.llm.filters.language import (
    fit_language_model,
    predict_language,
    ngram_presence_vector,
)
from recordlens.llm.jobs import identify_languages
from tests.llm.corpora import (
    Doc,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows


def test_presence_vector_dot_product_counts_shared_ngrams():
    def ngrams(text):
        return {text[i : i + n] for n in (1, 2, 3, 4) for i in range(len(text) - n + 1)}

    a, b = "the thin thread", "ein dünner faden"
    assert (ngram_presence_vector(a) & ngram_presence_vector(b.upper())).sum() == len(
        ngrams(a) & ngrams(b)
    )
    assert ngram_presence_vector(a).sum() == len(ngrams(a))


def test_long_text_is_not_truncated():
    assert (
        ngram_presence_vector("a" * (2**20 - 1) + "bcde")
        == ngram_presence_vector("aaaabcde")
    ).all()


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample, tmp_path
):
    docs_df = read_corpus(spark, sample)
    predicted_df = identify_languages(spark, sample)
    pdf = predicted_df.join(docs_df, "doc_id").toPandas()
    assert list(pdf.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in pdf.doc_id
    ]
    assert (pdf.lang == pdf.lang_pred)[pdf.held_out].mean() > 0.98
    assert pdf.score.between(0, 1).all()

    wrong_label = F.when(F.col("doc_id").isin(pdf.doc_id[pdf.held_out].tolist()), "xx")
    relabelled_df = docs_df.withColumn(
        "lang", F.coalesce(wrong_label, "lang")
    ).repartition(5)
    relabelled_df.write.parquet(f"{tmp_path}/documents.parquet")
    rerun_df = identify_languages(spark, str(tmp_path))
    assert_same_rows(rerun_df.drop("score"), predicted_df.drop("score"))


def test_small_training_sample_includes_rare_language(spark):
    english_docs = [Doc(n, f"the thin thread {n}") for n in range(500)]
    train_df = documents(spark, [*english_docs, Doc(500, "это тонкая нить", "ru")])
    model = fit_language_model(train_df, max_examples=10, landmarks=4)
    test_df = documents(spark, [Doc(1, "Тонкая"), Doc(2, "Thread")])
    assert_same_rows(
        predict_language(test_df, model).select("lang_pred"), [["ru"], ["en"]]
    )


def test_learns_language_dominated_by_duplicates_and_numbers(spark):
    english_docs = [Doc(n, f"the thin thread {n}") for n in range(500)]
    noisy_docs = [
        Doc(n, str(n) if n % 2 else "это тонкая нить", "ru") for n in range(20_000)
    ]
    model = fit_language_model(
        documents(spark, english_docs + noisy_docs), max_examples=10, landmarks=4
    )
    assert model.languages == ["en", "ru"]


def test_matches_dense_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    examples = {
        "the thin thread": "en",
        "a fine hat": "en",
        "ein feiner hut": "de",
        "le fil": "fr",
    }
    test_texts = ["the hat", "ein faden", "le feutre"]
    languages = ["de", "en", "fr"]

    def kernel(rows, columns):
        a, b = (
            np.array([ngram_presence_vector(text) for text in texts], float)
            for texts in (rows, columns)
        )
        return a @ b.T / np.sqrt(np.outer(a.sum(axis=1), b.sum(axis=1)))

    one_hot = np.array(list(examples.values()))[:, None] == languages
    dual_coefs = np.linalg.solve(kernel(examples, examples) + 0.1 * np.eye(4), one_hot)
    expected_scores = kernel(test_texts, examples) @ dual_coefs
    train_df = documents(spark, [Doc(0, *example) for example in examples.items()])
    model = fit_language_model(train_df, ridge=0.1)
    test_docs = map(Doc, range(3), test_texts)
    pdf = (
        predict_language(documents(spark, test_docs), model)
        .orderBy("doc_id")
        .toPandas()
    )
    assert list(pdf.lang_pred) == [
        languages[best] for best in expected_scores.argmax(axis=1)
    ]
    assert list(pdf.score) == pytest.approx(expected_scores.max(axis=1), abs=2e-4)


def test_predictions_on_edge_cases(spark):
    docs_df = documents(spark, make_edge_case_documents())
    predicted_df = predict_language(docs_df, fit_language_model(docs_df))
    rows = predicted_df.collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("en", "de") and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert_extra_columns_preserved(predicted_df, "score")


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert predict_language(documents(spark, []), model).collect() == []
    predicted_df = predict_language(documents(spark, [Doc(1, "word")]), model)
    assert_same_rows(predicted_df.select("lang_pred", "score"), [("und", 0.0)])

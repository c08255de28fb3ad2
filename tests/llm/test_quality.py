"""Test quality rules against reference counts and likelihood-ratio scores on held-out labels."""

import math
import random
import re
from collections import Counter

import pytest

from recordlens.llm.documents import read_corpus
from recordlens.llm.filters.quality import (
    COUNT_COLUMNS,
    assess_quality,
    fit_quality_model,
    filter_quality_documents,
)
from recordlens.llm.jobs import judge_quality
from recordlens.llm.presets import read_trusted_ids
from tests.llm.corpora import (
    Doc,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    split_words,
)
from tests.support import assert_same_rows, frame, read_input_rows


def counted(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(8)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def ids(spark, *doc_ids):
    return frame(spark, "doc_id long", [[doc_id] for doc_id in doc_ids])


def test_counts_match_reference_on_edge_cases(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "#é ", "\n", "a\r\n"]
    random_docs = [
        Doc(100 + n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    docs = make_edge_case_documents() + random_docs
    docs_df = documents(spark, docs)
    assessed_df = assess_quality(
        docs_df, fit_quality_model(docs_df, ids(spark, 10, 10, 13, None, 777))
    )
    assert_same_rows(
        assessed_df.select("doc_id", *COUNT_COLUMNS, "base_failed"),
        [counted(*doc[:2]) for doc in docs],
    )
    assert assessed_df.where(
        "kept IS NULL OR score IS NULL OR kept AND base_failed"
    ).isEmpty()
    assert_extra_columns_preserved(assessed_df, "n_words", "score", "kept")


def test_sample_counts_match_reference_without_python_udfs(spark, sample, capsys):
    assessed_df = judge_quality(spark, sample)
    expected = [
        counted(row["doc_id"], row["text"])
        for row in read_input_rows(sample, "documents")
    ]
    assert_same_rows(assessed_df.drop("kept", "score"), expected)
    assessed_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_score_is_mean_log_likelihood_ratio(spark):
    docs_df = documents(spark, [Doc(1, "a a"), Doc(2, "a b")])
    model = fit_quality_model(docs_df, ids(spark, 1), smoothing=1)
    # The trusted document holds half of all n-grams: 2 of 3 occurrences of "a" and 1 of 1 of "a a".
    a = math.log(3 / 2.5)
    a_a = math.log(2 / 1.5)
    unseen = math.log(1 / 1.5)
    scores = dict(assess_quality(docs_df, model).select("doc_id", "score").collect())
    assert scores == pytest.approx(
        {1: (2 * a + a_a) / 3, 2: (a + 2 * unseen) / 3}, abs=1e-4
    )


def test_model_generalizes_to_held_out_labels(spark, sample):
    docs_df = read_corpus(spark, sample)
    model = fit_quality_model(
        docs_df, read_trusted_ids(spark, sample).where("doc_id % 2 = 0")
    )
    labels_df = read_corpus(spark, sample, "labels").where("doc_id % 2 = 1")
    held_out = (
        assess_quality(docs_df, model)
        .where("NOT base_failed")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert held_out[held_out.quality == 1].kept.mean() > 0.99
    assert held_out[held_out.quality == 0].kept.mean() < 0.15


@pytest.mark.parametrize("docs", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_filters_by_rules_only_without_trusted_documents(spark, docs):
    docs_df = documents(spark, docs)
    filtered_df = filter_quality_documents(
        docs_df, fit_quality_model(docs_df, ids(spark))
    )
    assert filtered_df.columns == docs_df.columns
    assert_same_rows(
        filtered_df,
        documents(spark, [doc for doc in docs if not counted(*doc[:2])[-1]]),
    )


def test_scores_match_reference_likelihood_ratios(spark):
    texts = ["a fine hat, a fine coat", "a coat", "buy!! now!! a hat", ""]

    def extract_ngrams(text):
        words = text.split()
        return [*words, *zip(words, words[1:]), *re.findall("[,!]+", text)]

    trusted_counts, all_counts = (
        Counter(g for text in subset for g in extract_ngrams(text))
        for subset in (texts[:2], texts)
    )
    trusted_fraction = trusted_counts.total() / all_counts.total()
    log_ratios = {
        g: math.log((trusted_counts[g] + 2) / (n * trusted_fraction + 2))
        for g, n in all_counts.items()
    }
    expected = [
        sum(map(log_ratios.get, extract_ngrams(text)))
        / max(len(extract_ngrams(text)), 1)
        for text in texts
    ]
    docs_df = documents(spark, list(map(Doc, range(4), texts)))
    scored_df = assess_quality(
        docs_df, fit_quality_model(docs_df, docs_df.where("doc_id < 2"))
    )
    assert list(scored_df.orderBy("doc_id").toPandas().score) == pytest.approx(
        expected, abs=1e-4
    )

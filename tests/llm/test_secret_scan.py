"""Test secret detection and redaction. All keys and passwords in this file are fake."""

import argparse
import hashlib
import math
import logging
import os
import random
import re
import string
import unittest

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordlens.llm.documents import read_corpus
from recordlens.llm.jobs import scan_secrets
from recordlens.llm.privacy.markov import (
    ALPHABET,
    ALPHABET,
    fit_randomness_model,
    generate_training_samples,
)
from recordlens.llm.privacy.secret_scan import (
    RULE_KINDS,
    find_secrets,
    redact_secrets,
    secret_spans,
)
from tests.llm.corpora import (
    Doc,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, frame, read_input_rows


@pytest.fixture(scope="module")
def model(spark, sample):
    return fit_randomness_model(generate_training_samples(read_corpus(spark, sample)))


def reference_spans(text):
    keyword_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    rules = [
        (
            "assign",
            keyword_pattern + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            6,
        ),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *'=: "😀\n',
    "token",
    "API_KEY",
    "PassWd",
    "to\N{KELVIN SIGN}en",
    "abc",
    "0123456789ab",
    "AKIA",
    "ABCD1234",
]


@settings(max_examples=1500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_rule_spans_match_reference_regexes(model, text):
    assert [
        span[:3] for span in secret_spans(text, model) if span[3]
    ] == reference_spans(text)


def flagged_fraction(model, tokens):
    return np.mean([bool(secret_spans(token, model)) for token in tokens])


@pytest.mark.parametrize(
    "alphabet",
    [
        ALPHABET,
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        string.ascii_uppercase + string.digits,
        "0123456789abcdef",
        "0123456789ABCDEF",
    ],
)
def test_flags_unseen_random_strings(model, alphabet):
    rng = random.Random(1)
    assert (
        flagged_fraction(
            model, ["".join(rng.choices(alphabet, k=22)) for _ in range(500)]
        )
        > 0.95
    )


def test_does_not_flag_unseen_identifiers(model):
    namespaces = (
        os,
        np,
        argparse,
        argparse.ArgumentParser,
        logging,
        unittest.TestCase,
        st,
    )
    identifiers = {
        name for namespace in namespaces for name in dir(namespace) if len(name) >= 16
    }
    assert len(identifiers) > 100 and flagged_fraction(model, identifiers) < 0.02


def test_model_learns_from_training_labels(spark):
    samples = [
        ("abab" * 5, True),
        ("cdcd" * 5, False),
        (None, True),
        ("é", False),
        ("ab", None),
    ]
    custom_model = fit_randomness_model(
        frame(spark, "value string, is_secret boolean", samples)
    )
    secret_score, non_secret_score = custom_model.bits_per_character(
        ["ababab", "cdcdcd"]
    )
    assert secret_score > 1 and non_secret_score < -1


def test_redaction_handles_edge_cases(spark, model):
    secret_text = "😀 password: hunter22 and q8Zr2LmX0vTb7KpW4sYd, not 4111111111111111"
    docs = [
        *(doc for doc in make_edge_case_documents() if doc.doc_id != 14),
        Doc(99, secret_text),
        Doc(99, secret_text),
    ]
    redacted_df = redact_secrets(documents(spark, docs), model)
    redacted_text = "😀 <ASSIGN> and <RANDOM>, not 4111111111111111"
    expected = [
        (doc.doc_id, redacted_text if doc.text == secret_text else doc.text)
        for doc in docs
    ]
    assert_same_rows(redacted_df.select("doc_id", "text"), expected)
    assert_extra_columns_preserved(redacted_df, "spans")


def test_redacts_tokens_of_any_length(spark):
    samples = [("xxxxxxxx", True), ("abababab", False)] * 50
    custom_model = fit_randomness_model(
        frame(spark, "value string, is_secret boolean", samples)
    )
    docs_df = documents(spark, [Doc(1, "xxx abab " + "x" * 300_000)])
    assert (
        redact_secrets(docs_df, custom_model, min_length=3).first().text
        == "<RANDOM> abab <RANDOM>"
    )


def test_scores_match_reference_likelihood_ratios(spark):
    samples = [
        ("a1Zb", True),
        ("Za1", True),
        ("abab", False),
        ("ba", False),
        ("ba", False),
    ]

    def extract_trigrams(value):
        return [f"^^{value}"[i : i + 3] for i in range(len(value))]

    def mean_log_likelihood(value, is_secret):
        training_trigrams = [
            gram
            for text, label in samples
            if label == is_secret
            for gram in extract_trigrams(text)
        ]
        total = 0.0
        for trigram in extract_trigrams(value):
            probabilities = [1 / len(ALPHABET)]
            for context_start in (2, 1, 0):
                next_chars = [
                    gram[2]
                    for gram in training_trigrams
                    if gram[context_start:2] == trigram[context_start:2]
                ]
                smoothed_count = (
                    next_chars.count(trigram[2]) + len(ALPHABET) * probabilities[-1]
                )
                probabilities.append(smoothed_count / (len(next_chars) + len(ALPHABET)))
            total += math.log2(
                sum(map(math.prod, zip(probabilities, (0.005, 0.045, 0.45, 0.5))))
            )
        return total / len(value)

    custom_model = fit_randomness_model(
        frame(spark, "value string, is_secret boolean", samples)
    )
    values = ["a1Zba", "bab", "q"]
    expected = [
        mean_log_likelihood(value, True) - mean_log_likelihood(value, False)
        for value in values
    ]
    assert list(custom_model.bits_per_character(values)) == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("docs", [[], make_edge_case_documents()], ids=["empty", "odd"])
def test_training_and_scanning_handle_empty_and_edge_case_input(spark, docs):
    docs_df = documents(spark, docs)
    results = find_secrets(
        docs_df, fit_randomness_model(generate_training_samples(docs_df))
    ).collect()
    assert len(results) == len(docs) and all(row.spans is not None for row in results)


def test_sample_report_matches_reference(spark, sample):
    def build_expected_row(row):
        spans = reference_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in RULE_KINDS]
        return (
            row["doc_id"],
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
            0,
        )

    assert_same_rows(
        scan_secrets(spark, sample),
        map(build_expected_row, read_input_rows(sample, "documents")),
    )

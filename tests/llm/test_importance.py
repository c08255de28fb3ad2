"""Tests for importance resampling, using brute-force n-gram counts as a reference."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recordlens.llm.filters.importance import (
    HashedNgrams,
    sample_by_importance,
    filter_sampled,
)
from recordlens.llm.jobs import resample_to_target
from tests.llm.corpora import (
    Doc,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    random_text,
    ascii_lower,
)
from tests.support import assert_same_rows, read_input_rows

RESULT_COLUMNS = ["doc_id", "n_features", "weight", "score", "rank"]


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))


def reference_buckets(text, features):
    words = reference_words(text)
    lengths = range(features.shortest, features.longest + 1)
    ngrams = [words[i : i + n] for n in lengths for i in range(len(words) - n + 1)]
    return [zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams]


def brute_force_sample(docs, target_texts, features, percent, min_words, seed):
    doc_buckets = [reference_buckets(doc.text, features) for doc in docs]
    raw = Counter(bucket for buckets in doc_buckets for bucket in buckets)
    target = Counter(
        bucket for text in target_texts for bucket in reference_buckets(text, features)
    )
    raw_total, target_total = (
        counts.total() + features.buckets for counts in (raw, target)
    )
    ratios = {
        b: (target[b] + 1) * raw_total / ((n + 1) * target_total)
        for b, n in raw.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows, eligible = [], []
    for doc, buckets in zip(docs, doc_buckets):
        hash_key = f"{seed}" if doc.doc_id is None else f"{seed}:{doc.doc_id}"
        uniform = (
            int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        weight = sum(map(log_ratios.get, buckets))
        noise = -1000 * math.log(-math.log(uniform))
        rows.append(
            [doc.doc_id, len(buckets), weight, weight + math.floor(noise), None]
        )
        eligible += rows[-1:] * (len(reference_words(doc.text)) >= min_words)
    eligible.sort(key=lambda row: (-row[3], -math.inf if row[0] is None else row[0]))
    for rank, row in enumerate(eligible[: percent * len(eligible) // 100], 1):
        row[-1] = rank
    return rows


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.text("aB1 \n_@[`{\x00\x7fÉ😀\xa0", max_size=30),
    st.integers(1, 3),
    st.integers(0, 2),
)
def test_overlapping_scan_yields_each_ngram_once(text, min_n, extra_n):
    features = HashedNgrams(min_n, min_n + extra_n, buckets=100_003)
    n_words, packed = features.scan(text.encode())
    assert n_words == len(reference_words(text))
    assert np.frombuffer(packed, features.bucket_type).tolist() == reference_buckets(
        text, features
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("target", [[], [None, "", "La la, ONE été", "la la"]])
def test_weights_and_ranks_match_brute_force_on_edge_cases(spark, target):
    rng = random.Random(1)
    features = HashedNgrams(1, 3, buckets=97)
    docs = make_edge_case_documents() + [
        Doc(100 + n, random_text(rng, n)) for n in range(40)
    ]
    target_df = documents(spark, [Doc(None, text) for text in target])
    ranked_df = sample_by_importance(
        documents(spark, docs), target_df, features, percent=85, min_words=2
    )
    assert_same_rows(
        ranked_df.select(RESULT_COLUMNS),
        brute_force_sample(docs, target, features, 85, 2, 0),
    )


def test_breaks_score_ties_by_smallest_id(spark):
    docs = [Doc(n, "same words") for n in range(3000)]
    docs_df = documents(spark, docs)
    features = HashedNgrams()
    expected = brute_force_sample(docs, [doc.text for doc in docs], features, 50, 1, 7)
    assert len({row[3] for row in expected if row[4]}) < 1500
    ranked_df = sample_by_importance(
        docs_df, docs_df, features, percent=50, min_words=1, seed=7
    )
    assert_same_rows(ranked_df.select(RESULT_COLUMNS), expected)


def test_samples_documents_similar_to_target(spark):
    rng = random.Random(2)
    topics = [random_text(rng, 30).split() for _ in range(10)]
    docs = [Doc(n, " ".join(rng.choices(topics[n % 10], k=40))) for n in range(300)]
    target = [Doc(n, " ".join(rng.choices(topics[3], k=2000))) for n in range(10)]
    docs_df = documents(spark, docs)
    sampled_df = filter_sampled(
        docs_df, sample_by_importance(docs_df, documents(spark, target))
    )
    assert_same_rows(sampled_df.select(*Doc._fields), docs[3::10])
    assert_extra_columns_preserved(sampled_df)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        filter_sampled(empty_df, sample_by_importance(empty_df, empty_df)).collect()
        == []
    )


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError, match="shortest"):
        HashedNgrams(shortest=3, longest=2)
    with pytest.raises(ValueError, match="percent"):
        sample_by_importance(documents(spark, []), documents(spark, []), percent=101)


def test_resample_to_target_matches_brute_force_on_sample(spark, sample):
    docs = [
        Doc(row["doc_id"], row["text"]) for row in read_input_rows(sample, "documents")
    ]
    target = [row["text"] for row in read_input_rows(sample, "benchmark")]
    expected = brute_force_sample(
        docs, target, HashedNgrams(1, 1, 10_000), 10, 20, 2024
    )
    result_df = resample_to_target(spark, sample)
    assert result_df.dtypes == [(name, "bigint") for name in RESULT_COLUMNS]
    assert_same_rows(result_df, expected)

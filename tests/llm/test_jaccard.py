"""Tests for the Jaccard similarity join, using an all-pairs comparison as a reference."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordlens.llm.dedup.jaccard import drop_near_duplicates, link_similar_documents
from recordlens.llm.dedup.prefix_tree import find_similar_pairs
from tests.llm.corpora import (
    Doc,
    brute_force_components,
    documents,
    apply_random_edits,
    make_edge_case_documents,
    random_text,
    ascii_lower,
    split_words,
)
from tests.support import assert_same_rows

TOKENS = st.sampled_from([0, 1, 2, 3, 63, 64, 65, 127, 128, 300])


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(TOKENS, min_size=1), st.integers(0, 1)),
        min_size=1,
        max_size=12,
    ),
    st.sampled_from([Fraction(1, 3), Fraction(3, 5), Fraction(17, 20), Fraction(1)]),
)
def test_prefix_tree_pairs_match_brute_force(records, threshold):
    sets = [tokens for tokens, _ in records]
    sizes = np.array([len(tokens) + n_unshared for tokens, n_unshared in records])
    sorted_sets = [np.array(sorted(tokens)) for tokens in sets]
    indices = np.arange(len(sets))
    joined = find_similar_pairs(sorted_sets, sizes, indices, indices, threshold)
    pairs = [
        (a, b, token)
        for a, matches, min_tokens in joined
        for b, token in zip(matches, min_tokens)
    ]
    assert sorted(pairs) == [
        (a, b, min(common))
        for a in indices
        for b in indices
        if len(common := sets[a] & sets[b])
        >= threshold * int(sizes[a] + sizes[b] - len(common))
    ]


def brute_force_clusters(docs, width, threshold_pct):
    def shingles(text):
        words = split_words(ascii_lower(text or ""))
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        return {tuple(words[start : start + width]) for start in starts}

    def is_similar(a, b):
        return (overlap := len(a & b)) and 100 * overlap >= threshold_pct * (
            len(a) + len(b) - overlap
        )

    sets = [shingles(doc.text) for doc in docs]
    components = brute_force_components([doc.doc_id for doc in docs], sets, is_similar)
    return [
        (doc.doc_id, len(shingle_set), *info)
        for doc, shingle_set, info in zip(docs, sets, components)
    ]


def make_near_duplicate_texts():
    """Build a large near-duplicate cluster, exact copies, an edit chain, shared passages and borderline pairs."""
    rng = random.Random(1)
    original = random_text(rng, 150)
    passage = random_text(rng, 60)
    chain = [random_text(rng, 100)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    words = random_text(rng, 104).split()
    return [
        *[apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(90)],
        *[original] * 20,
        *chain,
        *[f"{passage} {random_text(rng, n)}" for n in range(30)],
        *[" ".join(words[:n]) for n in (83, 84, 87, 88, 103, 104)],
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("width", "percent", "sets_per_block"), [(4, 85, 256), (5, 80, 16)]
)
def test_links_and_components_match_brute_force_on_edge_cases(
    spark, width, percent, sets_per_block
):
    texts = make_near_duplicate_texts()
    random.Random(2).shuffle(texts)
    docs = make_edge_case_documents() + [
        Doc(100 + n, text) for n, text in enumerate(texts)
    ]
    linked_df = link_similar_documents(
        documents(spark, docs), width, percent / 100, sets_per_block
    )
    assert_same_rows(
        linked_df.drop("version"), brute_force_clusters(docs, width, percent)
    )


def test_components_without_link_counts(spark):
    docs = [Doc(n, text) for n, text in enumerate(make_near_duplicate_texts())]
    linked_df = link_similar_documents(
        documents(spark, docs), sets_per_block=16, count_links=False
    )
    expected = [
        (doc_id, component_id)
        for doc_id, *_, component_id in brute_force_clusters(docs, 5, 80)
    ]
    assert_same_rows(linked_df.select("doc_id", "component_id"), expected)


def test_large_near_duplicate_cluster_avoids_pairwise_comparison(spark):
    text = F.concat_ws(" ", F.lit(random_text(random.Random(1), 40)), "id").alias(
        "text"
    )
    docs_df = spark.range(30_000).select(F.col("id").alias("doc_id"), text)
    counts_df = (
        link_similar_documents(docs_df, sets_per_block=4)
        .groupBy("n_links", "component_id")
        .count()
    )
    assert_same_rows(counts_df, [(29_999, 0, 30_000)])


def test_keeps_one_unmodified_row_per_cluster(spark):
    text = random_text(random.Random(1), 80)
    originals = [
        Doc(1, text),
        Doc(2, None),
        Doc(3, ""),
        Doc(4, ""),
        Doc(None, "alone", None, None),
    ]
    duplicates = [
        Doc(1, text),
        Doc(5, text.upper()),
        Doc(6, f"{text} more"),
        Doc(None, text),
    ]
    deduped_df = drop_near_duplicates(documents(spark, originals + duplicates))
    assert_same_rows(deduped_df, documents(spark, originals))


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        link_similar_documents(documents(spark, []), threshold=0)

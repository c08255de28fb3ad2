"""Test trie paths against string prefixes and spelling groups against a brute-force edit search."""

import random
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from recordlens.llm.jobs import find_spelling_variants
from recordlens.llm.spelling.trie import build_trie_paths
from recordlens.llm.spelling.variants import count_words, group_spellings, explode_words
from recordlens.session import session_settings
from recordlens.sources.scratch import checkpoint
from tests.llm.corpora import (
    COLLIDING_COLUMN_NAMES,
    documents,
    make_edge_case_documents,
    ascii_lower,
)
from tests.support import assert_same_rows, frame, read_input_rows


def extract_words(text):
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text or ""))


def brute_force_groups(counts, dominance=2):
    alphabet = ["", *set("".join(counts))]

    def find_neighbors(word):
        edits = product(range(len(word) + 1), alphabet, (0, 1))
        candidates = {
            word[:pos] + inserted + word[pos + n_deleted :]
            for pos, inserted, n_deleted in edits
        } - {word}
        return sorted(
            filter(counts.__contains__, candidates),
            key=lambda neighbor: (-counts[neighbor], neighbor),
        )

    neighbors = {word: find_neighbors(word) for word in counts}
    top_neighbors = {word: ranked[0] for word, ranked in neighbors.items() if ranked}
    parents = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def count_frequent_words(words):
    return {word: n for word, n in Counter(words).items() if len(word) >= 5 and n >= 3}


@pytest.mark.parametrize("ranges", [1, 7, 40])
def test_prefixes_map_one_to_one_to_trie_nodes(spark, ranges):
    rng = random.Random(ranges)
    keys = {
        "long" + "".join(rng.choices("ab￿😀", k=rng.randint(0, 6))) for _ in range(200)
    }
    keys_df = frame(spark, "key string", [[key] for key in keys | {"l", "z"}])
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(ranges)}):
        rows = build_trie_paths(keys_df, checkpoint).collect()
    prefix_nodes = {
        (key[: depth + 1], node)
        for key, _, path in rows
        for depth, node in enumerate(path)
    }
    prefixes, node_ids = zip(
        *sorted(prefix_nodes | {(key, node) for key, node, _ in rows})
    )
    assert len(set(prefixes)) == len(prefixes) and list(node_ids) == sorted(
        set(node_ids)
    )
    for key, _, path in rows:
        subtree_rows = [row for row in rows if row.key.startswith(key[: len(path) + 1])]
        assert len(path) == len(key) or len(subtree_rows) == 1


def test_groups_match_hand_computed_example(spark):
    counts = [
        ("letter", 40),
        ("better", 40),
        ("leter", 12),
        ("leter", 8),
        ("lter", 10),
        ("lte", 6),
        ("lt", 1),
        ("etlter", 1),
        ("", 1),
        ("l", 2),
        (None, 5),
        ("lettr", None),
        ("latter", 0),
    ]
    extra_columns = [
        F.lit(1).alias(name)
        for name in {*COLLIDING_COLUMN_NAMES, "id", "form"} - {"word"}
    ]
    assert_same_rows(
        group_spellings(
            frame(spark, "word string, n long", counts).select("*", *extra_columns)
        ),
        [
            ("letter", None, "letter", 40, 2, None),
            ("better", None, "better", 40, 1, None),
            ("leter", "letter", "letter", 20, 2, 40),
            ("lter", "leter", "letter", 10, 2, 20),
            ("lte", None, "lte", 6, 2, None),
            ("lt", "lte", "lte", 1, 2, 6),
            ("l", None, "l", 2, 2, None),
            ("", "l", "l", 1, 1, 2),
            ("etlter", None, "etlter", 1, 0, None),
        ],
    )


@pytest.mark.usefixtures("as_if_large")
def test_handles_dense_vocabulary_with_repeated_letters_ties_and_long_chains(spark):
    rng = random.Random(1)
    words = [
        "".join(letters) for n in range(7) for letters in product("aé😀", repeat=n)
    ]
    counts = {word: 2 ** rng.randint(0, 5) for word in rng.sample(words, 700)}
    counts |= {"z" * (n + 2): 3**n for n in range(30)}
    grouped_df = group_spellings(
        frame(spark, "word string, n long", counts.items()), dominance=1.5
    )
    assert_same_rows(grouped_df, brute_force_groups(counts, 1.5))


def test_handles_very_long_words(spark):
    word = "".join(random.Random(2).choices("abcé", k=200_000))
    counts = [
        (word, 9),
        (word[:70_000] + word[70_001:], 2),
        (word[:-1] + "x", 5),
        (word[2:], 1),
    ]
    grouped_df = group_spellings(frame(spark, "word string, n long", counts))
    expected = [(9, 2, None), (2, 1, 9), (5, 1, None), (1, 0, None)]
    assert_same_rows(grouped_df.select("n", "n_near", "form_n"), expected)


def test_word_counts_match_reference_on_edge_cases(spark):
    expected = Counter(
        word for doc in make_edge_case_documents() for word in extract_words(doc.text)
    )
    words_df = explode_words(documents(spark, make_edge_case_documents()))
    assert "ÉtÉ" in expected and dict(count_words(words_df, 1, 1).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        group_spellings(count_words(explode_words(documents(spark, [])))).collect()
        == []
    )


def test_job_matches_brute_force_on_sample(spark, small_sample):
    docs = read_input_rows(small_sample, "documents")
    counts = count_frequent_words(
        word for doc in docs for word in extract_words(doc["text"])
    )
    assert_same_rows(
        find_spelling_variants(spark, small_sample), brute_force_groups(counts)
    )

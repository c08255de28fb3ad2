"""Tests for line-level deduplication, using an in-memory index of all lines as a reference."""

import random
from collections import defaultdict

import pytest

from recordlens.llm.dedup.lines import build_keep_bitmaps, remove_duplicate_lines
from tests.llm.corpora import (
    Doc,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    random_text,
    ascii_lower,
)
from tests.support import assert_same_rows


def brute_force_dedupe_lines(docs):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc in docs:
        for line in (doc.text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc.doc_id)

    def should_keep(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return len(normalize(line)) < 20 or len(ids) < 3 or doc_id == max(ids - {None})

    for doc in docs:
        lines = (doc.text or "").split("\n")
        kept_lines = [line for line in lines if should_keep(doc.doc_id, line)]
        yield doc.doc_id, doc.text and "\n".join(kept_lines), len(lines), len(
            lines
        ) - len(kept_lines)


@pytest.mark.usefixtures("as_if_large")
def test_matches_brute_force_on_edge_cases_and_skewed_lines(spark, capsys):
    rng = random.Random(1)
    hot_line = "All rights are reserved."
    pool = [random_text(rng, 6) for _ in range(2500)]
    pool += ["😀" * 19, "😀" * 20, "É" * 20, "é" * 20] * 3
    pool += [f"\xa0{hot_line}", "", f" {hot_line.upper()}\r"] * 3
    skewed_docs = [
        Doc(
            100 + n,
            "\n".join(rng.choice([hot_line, *rng.sample(pool, 2)]) for _ in range(n)),
        )
        for n in range(140)
    ]
    docs = make_edge_case_documents() + skewed_docs
    deduped_df = remove_duplicate_lines(documents(spark, docs))
    assert_same_rows(
        deduped_df.select("doc_id", "text", "n_lines", "n_dropped"),
        brute_force_dedupe_lines(docs),
    )
    assert_extra_columns_preserved(deduped_df, "n_lines")
    deduped_df.explain()
    assert "Python" not in capsys.readouterr().out


def test_bitmap_stores_only_masks_with_dropped_lines(spark):
    line = "a line that three documents have"
    docs = [Doc(1, "\n" * 130 + line), Doc(2, "\n" * 63 + line), Doc(3, line)]
    bitmaps = (
        build_keep_bitmaps(documents(spark, docs)).select("doc_id", "keep").collect()
    )
    assert dict(bitmaps) == {1: {2: ~0b100}, 2: {0: 2**63 - 1}}


def test_empty_input(spark):
    assert remove_duplicate_lines(documents(spark, [])).collect() == []

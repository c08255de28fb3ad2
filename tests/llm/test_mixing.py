"""Tests for source mixing: per-source targets, balanced sampling and the mixed output."""

import random
from collections import Counter
from itertools import cycle, product

import numpy as np
import pytest

from recordlens.llm.batches.cube import run_flight_phase, run_landing_phase
from recordlens.llm.batches.mixing import apply_mix, plan_mix
from recordlens.llm.jobs import mix_sources
from recordlens.llm.presets import STANDARD_MIX
from tests.llm.corpora import (
    Doc,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    split_words,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("sizes", [[3, 40, 7, 7, 7, 120, 1, 15], [5] * 8])
def test_flight_phase_preserves_totals_and_inclusion_probabilities(sizes):
    rng, sizes = np.random.default_rng(1), np.array(sizes, float)
    probs = np.array([0.1, 0.5, 0.9, 0.3, 0, 0.6, 1, 0.45])
    trials = np.array([run_flight_phase(probs, sizes, rng) for _ in range(3000)])
    assert np.allclose(trials @ sizes, probs @ sizes)
    assert np.allclose(trials.sum(axis=1), probs.sum())
    assert (trials % 1 > 0).sum(axis=1).max() <= 2
    assert np.allclose(trials.mean(axis=0), probs, atol=0.035)


def test_landing_phase_minimizes_size_error():
    assert list(
        run_landing_phase(np.array([1, 0.6, 0.6]), np.array([9.0, 10, 11]))
    ) == [1, 0, 1]


def test_excess_from_capped_sources_is_redistributed_by_weight(spark):
    sizes = {"B": 10, "a": 500, "é": 190, None: 300}
    docs = [
        Doc(n, "w " * size, source=source)
        for n, (source, size) in enumerate(sizes.items())
    ]
    # Weights 3, 1, 2 and 3 split a 1,500-word budget. B, then é and null, are capped at twice their size.
    targets = [("B", 20.0), ("a", 500.0), ("é", 380.0), (None, 600.0)]
    plan_df = plan_mix(documents(spark, docs), **STANDARD_MIX)
    assert_same_rows(plan_df.select("source", "target"), targets)


@pytest.mark.parametrize("seed", range(10))
def test_landing_phase_selects_optimal_vertex(seed):
    rng = np.random.default_rng(seed)
    probs = rng.random(7)
    sizes = rng.integers(1, 500, 7).astype(float)
    vertices = [
        vertex for vertex in product((0, 1), repeat=7) if abs(sum(vertex - probs)) < 1
    ]
    selection = run_landing_phase(probs, sizes)
    errors = np.abs((vertices - probs) @ sizes)
    assert tuple(selection) in vertices
    assert abs((selection - probs) @ sizes) == pytest.approx(errors.min())


def test_targets_match_iterative_redistribution(spark):
    sizes = {
        f"s{n:02d}": size
        for n, size in enumerate(random.Random(3).sample(range(1, 900), 14))
    }
    weights, targets = dict(zip(sizes, cycle((3, 1, 2)))), dict.fromkeys(sizes, 0.0)
    excess = 1.5 * sum(sizes.values())
    while excess > 0:
        uncapped = {
            name: w for name, w in weights.items() if targets[name] < 2 * sizes[name]
        }
        per_weight = excess / sum(uncapped.values())
        allocations = {
            name: targets[name] + per_weight * w for name, w in uncapped.items()
        }
        targets |= {
            name: min(amount, 2.0 * sizes[name]) for name, amount in allocations.items()
        }
        excess = sum(amount - targets[name] for name, amount in allocations.items())
    docs = [Doc(size, "w " * size, source=source) for source, size in sizes.items()]
    plan_df = plan_mix(documents(spark, docs), **STANDARD_MIX)
    assert_same_rows(plan_df.select("source", "target"), targets.items())


def test_accepts_weights_keyed_by_source_name(spark):
    docs = [
        Doc(n, "w " * 10, source=source) for n, source in enumerate(["a", "b", None])
    ]
    plan_df = plan_mix(
        documents(spark, docs), {"a": 1, None: 0.5}, total_share=9, max_repeats=3
    )
    assert_same_rows(
        plan_df.select("source", "copies"), [("a", 3), ("b", 0), (None, 3)]
    )


def assert_balanced(pdf):
    assert pdf.copies.between(0, 2).all() and (pdf.copies[pdf["size"] == 0] == 0).all()
    for (source_size, target), group in pdf[pdf["size"] > 0].groupby(
        ["source_size", "target"]
    ):
        assert group["size"].sum() == source_size
        assert (
            abs((group["size"] * group.copies).sum() - target)
            <= group["size"].max() / 2 + 1e-6
        )
        assert abs(group.copies.sum() - len(group) * target / source_size) < 1


@pytest.mark.usefixtures("as_if_large")
def test_mixes_edge_cases_across_multiple_flight_phases(spark):
    rng = random.Random(1)
    skewed_docs = [
        Doc(100 + n, "w " * rng.randint(1, 400), source="zines") for n in range(400)
    ]
    docs = (
        make_edge_case_documents()
        + skewed_docs
        + [Doc(99, "one row, many times", source="zines")] * 200
    )
    docs_df = documents(spark, docs)
    plan_df = plan_mix(docs_df, **STANDARD_MIX, block_rows=20)
    plan_pdf = plan_df.toPandas()
    assert sorted(plan_pdf["size"]) == sorted(
        len(split_words(doc.text)) for doc in docs
    )
    assert_balanced(plan_pdf)

    rng.shuffle(docs)
    assert_same_rows(
        plan_mix(documents(spark, docs), **STANDARD_MIX, block_rows=20), plan_df
    )

    mixed_df = apply_mix(docs_df, plan_df)
    expected = Counter()
    for row in plan_df.collect():
        expected[row.doc_id, row.source, row["size"]] += row.copies
    actual = Counter(
        (row.doc_id, row.source, len(split_words(row.text)))
        for row in mixed_df.collect()
    )
    assert actual == expected and mixed_df.columns == docs_df.columns
    assert_extra_columns_preserved(mixed_df)


def test_mix_sources_meets_targets_on_sample(spark, sample):
    pdf = mix_sources(spark, sample).toPandas()
    assert_balanced(pdf)
    assert pdf.taken.sum() == pytest.approx(1.5 * pdf["size"].sum(), rel=0.01)


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert apply_mix(empty_df, plan_mix(empty_df, **STANDARD_MIX)).collect() == []

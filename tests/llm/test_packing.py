"""Tests for tokenization and sequence packing, using exact round-trip checks."""

import struct
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from recordlens.llm.batches.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    pack_chunks,
    build_packing_manifest,
)
from recordlens.llm.batches.recipes import (
    enumerate_exact_strategies,
    nonnegative_least_squares,
    plan_packing_strategies,
    select_sequences_to_repack,
)
from recordlens.llm.batches.tokens import TokenEncoder, resolve_tokenizer_path
from recordlens.llm.jobs import pack_documents
from tests.llm.corpora import Doc, documents, make_edge_case_documents
from tests.support import assert_same_rows, read_input_rows


def as_bytes(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encode():
    return TokenEncoder(resolve_tokenizer_path())


TEXT_FRAGMENTS = [
    *"a1.,éà×😀 \n\t\r\x0b\x1c\x1f\x7f\x85\xa0\0",
    "\N{MONGOLIAN VOWEL SEPARATOR}",
    "\N{EM SPACE}",
    "\N{IDEOGRAPHIC SPACE}",
    "  ",
    "\n\n",
    "!",
    "'s",
    "'",
    "word",
    "<|endoftext|>",
]
TEXTS = st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


@settings(max_examples=2000, deadline=None, database=None)
@given(st.lists(TEXTS, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(encode, ids_of, texts):
    encoded = encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == list(map(ids_of, texts))


def test_encodes_all_fragment_triples_across_multiple_batches(
    encode, ids_of, monkeypatch
):
    monkeypatch.setattr("recordlens.llm.batches.tokens._BYTES_AT_ONCE", 10_000)
    texts = [
        "".join(triple) + suffix
        for triple in product(TEXT_FRAGMENTS, repeat=3)
        for suffix in ("", "b")
    ]
    assert [ids.tolist() for ids in encode(pa.array(texts))] == list(map(ids_of, texts))


def test_encoder_supports_word_bpe_tokenizer():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    text = "Some  Words,\nand more"
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert [ids.tolist() for ids in TokenEncoder(path)(pa.array([text, None]))] == [
        expected,
        [],
    ]


@pytest.mark.parametrize("seed", range(5))
def test_nnls_converges_to_optimum(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 1000, 40)).astype(
        float
    )
    strategies = enumerate_exact_strategies(histogram > 0)
    matrix = np.array(
        [np.bincount(strategy, minlength=41) for strategy in strategies]
    ).T[1:]
    repeats = nonnegative_least_squares(strategies, histogram)
    neg_gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (repeats >= 0).all() and neg_gradient.max() <= 0.5
    assert np.allclose(neg_gradient[repeats > 0], 0, atol=1e-6)


def test_nnls_finds_perfect_packing_missed_by_best_fit():
    # Best-fit would pair 4 with 4, leaving a gap too small for any other chunk.
    histogram = np.bincount([4, 3, 3], minlength=11) * 1000
    assert plan_packing_strategies(histogram) == {(4, 3, 3): 1000}


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300, 10**12]), min_size=1, max_size=24))
def test_plan_has_exactly_one_slot_per_chunk(counts):
    slot_counts = Counter()
    for strategy, repeats in plan_packing_strategies(np.array([0, *counts])).items():
        assert repeats > 0 and sum(strategy) <= len(counts)
        for length in strategy:
            slot_counts[length] += repeats
    assert slot_counts == Counter(dict(enumerate(counts, 1)))


@settings(max_examples=200, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 300, 10**9]), min_size=1, max_size=24),
    st.sampled_from([0, 0.01, 0.2]),
)
def test_repacking_underfilled_sequences_meets_padding_bound(counts, max_padding):
    window = len(counts)
    plan = plan_packing_strategies(np.array([0, *counts]))
    to_repack = select_sequences_to_repack(plan, window, max_padding)
    repacked_tokens = sum(
        sum(strategy) * repeats for strategy, repeats in to_repack.items()
    )
    capacity = window * ((plan - to_repack).total() - (-repacked_tokens // window))
    padding = capacity - sum(length * count for length, count in enumerate(counts, 1))
    assert to_repack <= plan
    assert padding < window or padding <= max_padding * capacity + 0.01


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300, 10**9]), min_size=16, max_size=16))
def test_at_most_one_sequence_fits_smaller_power_of_two(counts):
    plan = plan_packing_strategies(np.array([0, *counts]))
    assert sum(repeats for strategy, repeats in plan.items() if sum(strategy) <= 8) <= 1


def brute_force_min_sequences(lengths, window, loads=()):
    """Return the minimum sequence count by trying every assignment of chunks to sequences."""
    if not lengths:
        return len(loads)
    candidates = {
        (*loads[:i], n + lengths[0], *loads[i + 1 :]) for i, n in enumerate((*loads, 0))
    }
    return min(
        brute_force_min_sequences(lengths[1:], window, c)
        for c in candidates
        if max(c) <= window
    )


def test_plans_are_near_optimal_for_small_inputs():
    cases = np.random.default_rng(1).integers(1, 13, (300, 8))
    plans = [
        plan_packing_strategies(np.bincount(lengths, minlength=13)) for lengths in cases
    ]
    surplus = [
        plan.total() - brute_force_min_sequences(case.tolist(), 12)
        for plan, case in zip(plans, cases)
    ]
    assert set(surplus) <= {0, 1} and np.mean(surplus) < 0.05


def test_padding_can_be_disabled_for_power_of_two_lengths(spark):
    packed_df = spark.range(3, 6).selectExpr(
        "id AS sequence_id",
        "0 AS offset",
        "id AS length",
        "binary(repeat('abcd', id)) AS ids",
    )
    sequences_df = assemble_sequences(packed_df, window=8, pad_powers_of_two=False)
    assert_same_rows(
        sequences_df.select("sequence_id", F.size("input_ids")),
        [(3, 8), (4, 4), (5, 8)],
    )


def assert_gapless(chunks_pdf, window):
    ordered = chunks_pdf.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ordered.offset == ends - ordered.length).all() and ends.max() <= window
    assert set(ordered.sequence_id) == set(range(ordered.sequence_id.max() + 1))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [64, 2500])
def test_edge_case_documents_round_trip(spark, ids_of, window):
    chunks_df = tokenize_and_chunk(
        documents(spark, make_edge_case_documents()), resolve_tokenizer_path(), window
    )
    conflicting_columns = {
        name: F.lit(-1) for name in ("level", "number", "row", "offset")
    }
    packed_df = pack_chunks(chunks_df.withColumns(conflicting_columns), window)
    assert_gapless(packed_df.toPandas(), window)

    sequences = {
        row[0]: row.input_ids for row in assemble_sequences(packed_df, window).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {window}
    actual = [
        (
            chunk.doc_id,
            chunk.start,
            chunk.doc_tokens,
            ids[chunk.offset : chunk.offset + chunk.length],
        )
        for chunk in packed_df.collect()
        for ids in [sequences[chunk.sequence_id]]
    ]
    expected = [
        (doc.doc_id, start, len(ids), ids[start : start + window])
        for doc in make_edge_case_documents()
        for ids in [[*ids_of(doc.text), 0]]
        for start in range(0, len(ids), window)
    ]
    assert_same_rows(actual, expected)


def make_hard_to_pack_documents(window):
    """Build edge-case documents plus many that end just past mid-window, some of them duplicated."""
    lengths = {n: window * (n % 2) + window // 2 + n % 7 for n in range(100, 250)}
    docs = [
        Doc(n, f"{n}{' a the of' * (length // 3 + 1)}") for n, length in lengths.items()
    ]
    return [
        *make_edge_case_documents(),
        *docs,
        *docs[:20],
        *[Doc(None, doc.text) for doc in docs[:20]],
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("window", [64, 2500])
def test_hard_to_pack_chunks_are_split_and_round_trip(spark, ids_of, window):
    docs = make_hard_to_pack_documents(window)
    chunks_df = tokenize_and_chunk(
        documents(spark, docs), resolve_tokenizer_path(), window
    )
    packed_df = pack_chunks(chunks_df, window, max_padding=0)
    packed_pdf = packed_df.toPandas()
    assert_gapless(packed_pdf, window)
    assert packed_pdf.is_cut.any()
    assert packed_pdf.length.sum() / (window * packed_pdf.sequence_id.nunique()) > 0.995

    sequences = {
        row[0]: row.input_ids for row in assemble_sequences(packed_df, window).collect()
    }
    actual = Counter(
        (chunk.doc_id, chunk.start + i, sequences[chunk.sequence_id][chunk.offset + i])
        for chunk in packed_df.drop("ids").collect()
        for i in range(chunk.length)
    )
    expected = [
        (doc.doc_id, *entry)
        for doc in docs
        for entry in enumerate([*ids_of(doc.text), 0])
    ]
    assert actual == Counter(expected)


@pytest.mark.usefixtures("as_if_large")
def test_manifest_has_correct_checksums_for_split_chunks(spark, ids_of):
    docs = make_hard_to_pack_documents(1024)
    manifest = build_packing_manifest(
        documents(spark, docs), resolve_tokenizer_path()
    ).toArrow()
    manifest_pdf = manifest.to_pandas()
    assert_gapless(manifest_pdf, 1024)
    assert (
        manifest_pdf.length.sum() / (1024 * manifest_pdf.sequence_id.nunique()) >= 0.99
    )
    assert 0 < (manifest_pdf.start % 1024 > 0).sum() < len(docs)

    encoded = [(doc.doc_id, [*ids_of(doc.text), 0]) for doc in docs]
    position_counts = Counter()
    for chunk in manifest.to_pylist():
        start, end = chunk["start"], chunk["start"] + chunk["length"]
        candidates = [ids for doc_id, ids in encoded if doc_id == chunk["doc_id"]]
        assert chunk["ids_crc32"] in {
            zlib.crc32(as_bytes(ids[start:end])) for ids in candidates
        }
        position_counts.update(
            (chunk["doc_id"], chunk["doc_tokens"], i) for i in range(start, end)
        )
    assert position_counts == Counter(
        (n, len(ids), i) for n, ids in encoded for i in range(len(ids))
    )


def test_pack_documents_has_low_padding_and_correct_checksums_on_sample(
    spark, sample, ids_of
):
    chunks_pdf = pack_documents(spark, sample).toPandas()
    assert_gapless(chunks_pdf, 1024)
    assert chunks_pdf.length.sum() / (1024 * chunks_pdf.sequence_id.nunique()) > 0.99
    ids_by_doc = {
        row["doc_id"]: [*ids_of(row["text"]), 0]
        for row in read_input_rows(sample, "documents")
    }
    assert dict(chunks_pdf.groupby("doc_id").length.sum()) == {
        n: len(ids) for n, ids in ids_by_doc.items()
    }
    for chunk in chunks_pdf.itertuples():
        chunk_ids = ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(as_bytes(chunk_ids))


def test_packing_is_independent_of_partitioning(spark):
    chunks_df = spark.range(500).selectExpr(
        "id % 400 AS doc_id", "id % 400 * 7 % 16 + 1 AS length"
    )
    assert_same_rows(
        pack_chunks(chunks_df, 16), pack_chunks(chunks_df.repartition(5), 16)
    )


def test_empty_input(spark):
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, []), resolve_tokenizer_path())
    )
    assert assemble_sequences(packed_df).collect() == []
    assert (
        build_packing_manifest(documents(spark, []), resolve_tokenizer_path()).collect()
        == []
    )

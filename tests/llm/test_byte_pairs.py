"""Tests for byte pair encoding, using ``tiktoken`` as a reference and round-trip checks."""

import base64
import hashlib
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recordlens.llm.batches.tokens import resolve_tokenizer_path
from recordlens.llm.byte_pairs.codec import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from recordlens.llm.byte_pairs.perfect_hash import PerfectHash
from recordlens.llm.jobs import encode_documents
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
)
from tests.support import assert_same_rows, frame, read_input_rows

SINGLE_BYTES = {bytes([value]): value for value in range(256)}
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　'sStd1٣½.,é😀中\x00\x7f",
    "  ",
    "'ll",
    "<|endoftext|>",
]


def library(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def load_codec_and_reference(name):
    lines = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return BytePairCodec.from_file(resolve_tokenizer_path(name)), library(ranks)


@pytest.fixture(scope="module")
def usual():
    return load_codec_and_reference("byte_bpe_50k.tiktoken")


def check(codec, reference_encode, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(reference_encode, texts))
    assert codec.decode(ids).to_pylist() == list(map(str.encode, texts))


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000, 200_000])
def test_perfect_hash_is_minimal_and_collision_free(size):
    random_keys = np.random.default_rng(size).integers(0, 2**64, size, np.uint64)
    for keys in (random_keys, np.arange(size, dtype=np.uint64) << 32):
        perfect_hash = PerfectHash(keys)
        assert sorted(perfect_hash(keys)) == list(range(size))
        assert set(perfect_hash(keys + 1)) <= set(range(size))


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="twice"):
        PerfectHash(np.array([1, 2, 1], np.uint64))


@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        max_size=6,
    )
)
def test_whitespace_and_contraction_splitting_matches_tiktoken(usual, texts):
    check(*usual, texts)


def test_splitting_matches_tiktoken_for_all_code_points(usual):
    # Punctuation and symbols consume the contraction's apostrophe; letters and numbers do not.
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    check(
        *usual,
        ["".join(f"{chr(cp)}'s" for cp in code_points[n::500]) for n in range(500)],
    )


@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"\p{L}+|\p{N}{1,3}|[^\p{L}\p{N}]+"]
)
def test_recent_unicode_alphanumerics_split_as_symbols_with_any_pattern(pattern):
    texts = [
        char.join(["a", "b 1", "2 .", ", ", ""])
        for char in "\ua7ce\U00011de0\U000323b0é٣"
    ]
    pairs = {
        raw[i : i + 2] for raw in map(str.encode, texts) for i in range(len(raw) - 1)
    }
    ranks = SINGLE_BYTES | {pair: rank for rank, pair in enumerate(sorted(pairs), 256)}
    check(BytePairCodec(ranks, pattern), library(ranks, pattern), texts)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_merges_match_tiktoken_across_pre_token_lengths(name):
    rng = random.Random(1)
    alphabets = ["a", "ab", "etaoinshr", "éßжя中の", "=-", "0123456789"]
    texts = [
        "".join(rng.choices(alphabet, k=n))
        for alphabet in alphabets
        for n in range(300)
    ]
    check(*load_codec_and_reference(name), texts)


@settings(deadline=None, database=None)
@given(
    tokens=st.lists(st.text("ab ", min_size=2, max_size=5), unique=True, max_size=25),
    texts=st.lists(st.text("ab ", max_size=200)),
)
def test_custom_vocabulary_and_pattern_match_tiktoken(tokens, texts):
    ranks = SINGLE_BYTES | {
        token.encode(): 300 + 2 * n for n, token in enumerate(tokens)
    }
    check(
        BytePairCodec(ranks, "[ab ]+"),
        library(ranks, "[ab ]+"),
        [*texts, *tokens, "ab a" * 40],
    )


def test_matches_whole_token_unreachable_by_merges():
    codec = BytePairCodec(SINGLE_BYTES | {b"abc": 256})
    assert codec.encode(pa.array(["abc", "abcd"])).to_pylist() == [[256], list(b"abcd")]


def test_rejects_invalid_vocabulary_or_pattern():
    with pytest.raises(ValueError, match="single bytes"):
        BytePairCodec({b"a": 0})
    with pytest.raises(ValueError, match="different ranks"):
        BytePairCodec(SINGLE_BYTES | {b"ab": 7})
    with pytest.raises(ValueError, match="group"):
        BytePairCodec(SINGLE_BYTES, "(a)|.")


def test_edge_case_documents_round_trip(spark, usual):
    codec, reference_encode = usual
    docs_df = documents(spark, make_edge_case_documents()).withColumn(
        "Token_Ids", F.lit("old")
    )
    decoded_df = decode_ids(encode_texts(docs_df, codec), codec)
    rows = decoded_df.collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        assert row.token_ids == reference_encode(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert_extra_columns_preserved(decoded_df)
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).collect() == []


def test_decode_handles_empty_null_and_invalid_ids(spark):
    codec = BytePairCodec(SINGLE_BYTES | {b"ab": 257})
    cases = [([], b""), ([257, 0xC3], b"ab\xc3"), (None, None)]
    cases += [([97, unknown_id], None) for unknown_id in (None, -1, 256, 258)]
    ids_df = frame(spark, "token_ids array<long>", [[ids] for ids, _ in cases])
    assert decode_ids(ids_df.coalesce(1), codec).collect() == cases


def test_encode_documents_matches_tiktoken_on_sample(spark, sample, usual, capsys):
    def expected_row(doc):
        ids = usual[1](doc["text"] or "")
        contents = " ".join(map(str, ids)), doc["text"] or ""
        return (
            doc["doc_id"],
            len(ids),
            *[hashlib.sha256(c.encode()).hexdigest() for c in contents],
        )

    encoded_df = encode_documents(spark, sample)
    assert_same_rows(
        encoded_df, map(expected_row, read_input_rows(sample, "documents"))
    )
    encoded_df.explain()
    assert capsys.readouterr().out.partition("Initial Plan")[0].count("encode(") == 1

"""Select documents that resemble a target corpus by importance resampling on hashed n-grams.

Both the corpus and the target are modelled as bags of n-gram buckets. A document's weight is its
log-likelihood ratio under the two models. Adding Gumbel noise and taking the top scores samples
without replacement in proportion to the likelihood ratio (Xie, Santurkar, Ma and Liang, Data
Selection for Language Models via Importance Resampling, 2023).

Each text is scanned once. Its buckets are materialised and reused for both the counts and the
weights. Only the per-bucket counts are collected to the driver, and no text is shuffled.
"""

import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.llm.columns import make_arrow_udf
from recordlens.llm.documents import DOC_KEY, key_columns, unwrap_rows, wrap_rows
from recordlens.operators.joins import join_by_key, mark_possible_matches
from recordlens.operators.ordering import add_row_number
from recordlens.sources.scratch import checkpoint, temporary_tables

# Non-alphanumeric ASCII characters are word separators.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALISE_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)
# Weights are integer thousandths of a nat, so their sums do not depend on summation order.
_UNITS_PER_NAT = 1000


@dataclass(frozen=True)
class HashedNgrams:
    """Feature extractor that hashes word n-grams into buckets with CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with ASCII letters
    lowercased. The words of an n-gram are joined by a single space.

    Attributes:
        shortest: The minimum n-gram length in words.
        longest: The maximum n-gram length in words.
        buckets: The number of hash buckets, which determines the model size.
    """

    shortest: int = 1
    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (1 <= self.shortest <= self.longest and 1 <= self.buckets <= 2**24):
            raise ValueError(
                "shortest must lie in [1, longest], and buckets in [1, 2**24]"
            )

    @cached_property
    def bucket_type(self) -> np.dtype:
        """The smallest dtype that can hold any bucket index."""
        return np.min_scalar_type(self.buckets - 1)

    def scan(self, text: bytes | None) -> tuple[int, bytes]:
        """Return the word count of a UTF-8 text and the packed bucket indices of its n-grams."""
        words = (text or b"").translate(_NORMALISE_TABLE).split()
        normalised = b" ".join(words)
        matches = (
            match
            for pattern in self._patterns
            for match in pattern.finditer(normalised, overlapped=True)
        )
        hashes = np.array([zlib.crc32(match[0]) for match in matches], np.uint32)
        return len(words), (hashes % self.buckets).astype(self.bucket_type).tobytes()

    @cached_property
    def _patterns(self) -> "list[regex.Pattern]":
        """One whole-word regex per n-gram length. Overlapping matches yield all n-grams."""
        patterns = (
            b" ".join([b"[^ ]++"] * n) for n in range(self.shortest, self.longest + 1)
        )
        return [
            regex.compile(b"(?<![^ ])" + pattern + b"(?![^ ])") for pattern in patterns
        ]


def sample_by_importance(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    *,
    percent: int = 10,
    min_words: int = 20,
    seed: int = 0,
) -> DataFrame:
    """Weight each full ``text`` against a target corpus and sample a percentage of the documents.

    Samples ``percent`` percent, rounded down, of the documents with at least ``min_words`` words.
    The highest scores are selected, with ties broken by the smaller id.

    A null or empty text has no features and a weight of 0. Duplicate rows are counted individually
    and ranked consecutively. Null ids sort first and all get the same noise. An empty target gives
    a uniform distribution over buckets, and empty input gives empty output. Extra columns in either
    table are ignored.

    Returns:
        One row per input row with ``DOC_KEY``, ``n_words``, ``n_features``, ``weight`` and
        ``score`` (weight plus noise), both in thousandths of a nat, and a 1-based ``rank`` that is
        null for rows that were not sampled.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"percent must lie between 0 and 100, not {percent}")
    is_eligible = F.col("n_words") >= min_words
    with temporary_tables(docs.sparkSession) as store:
        featurised = store(_extract_features(docs, features, *key_columns()))
        target_counts, corpus_counts = (
            _count_buckets(df, features)
            for df in (_extract_features(target, features), featurised)
        )
        log_ratios = np.floor(
            _UNITS_PER_NAT
            * np.log(
                target_counts
                * corpus_counts.sum()
                / (corpus_counts * target_counts.sum())
            )
        )
        compute_weight = partial(
            _compute_log_weight,
            gains=log_ratios.astype(np.int64),
            bucket_type=features.bucket_type,
        )
        sums = make_arrow_udf(compute_weight, "n_features long, weight long")("buckets")
        weighted = store(
            featurised.withColumn("sums", sums).select(*DOC_KEY, "n_words", "sums.*")
        )

        sample_size = percent * weighted.filter(is_eligible).count() // 100
        scored = weighted.withColumn("score", F.col("weight") + _gumbel_noise(seed))
        ranked = add_row_number(
            scored, [is_eligible.desc(), F.desc("score"), *DOC_KEY], "rank"
        )
    return ranked.withColumn(
        "rank", F.when(F.col("rank") <= sample_size, F.col("rank"))
    )


def filter_sampled(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Return the rows selected by ``sample_by_importance``, with all columns and duplicates."""
    sampled_keys = checkpoint(ranked.filter(F.isnotnull("rank")).select(DOC_KEY))
    marked = mark_possible_matches(
        wrap_rows(docs, *key_columns()), sampled_keys, DOC_KEY, "is_likely"
    )
    sampled = join_by_key(
        marked.filter("is_likely"), sampled_keys, DOC_KEY, "left_semi", nulls_match=True
    )
    return unwrap_rows(sampled)


def _extract_features(
    docs: DataFrame, features: HashedNgrams, *extra_columns: Column
) -> DataFrame:
    scan_udf = make_arrow_udf(features.scan, "n_words long, buckets binary")
    extracted = docs.select(
        *extra_columns, scan_udf(F.col("text").cast("binary")).alias("found")
    )
    return extracted.select("*", "found.*").drop("found")


def _count_buckets(featurised: DataFrame, features: HashedNgrams) -> np.ndarray:
    """Count features per bucket with add-one smoothing, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.buckets, np.int64)
        for batch in batches:
            buckets = np.frombuffer(
                b"".join(batch["buckets"].to_pylist()), features.bucket_type
            )
            counts += np.bincount(buckets, minlength=features.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = featurised.select("buckets").mapInArrow(
        count_partition, "bucket long, n long"
    )
    buckets, totals = partial_counts.groupBy("bucket").sum("n").toArrow().columns
    return np.bincount(buckets.to_numpy(), totals.to_numpy(), features.buckets) + 1.0


def _compute_log_weight(
    packed: bytes, gains: np.ndarray, bucket_type: np.dtype
) -> tuple[int, int]:
    buckets = np.frombuffer(packed, bucket_type)
    return len(buckets), int(gains[buckets].sum())


def _gumbel_noise(seed: int) -> Column:
    """Derive Gumbel noise from the seed and id only, so reruns and task retries are consistent."""
    digest = F.sha2(
        F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256
    )
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    return F.floor(-_UNITS_PER_NAT * F.log(-F.log(uniform)))

"""Corpus jobs. Each job applies one operator to a full table in the input directory.

The directory contains ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality, toxic), ``embeddings.parquet`` (vec_id, embedding, label) and
``benchmark.parquet`` (text). Each job reads only the tables it needs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.batches.mixing import plan_mix
from recordlens.llm.batches.packing import build_packing_manifest
from recordlens.llm.batches.tokens import resolve_tokenizer_path
from recordlens.llm.byte_pairs.codec import BytePairCodec, decode_ids, encode_texts
from recordlens.llm.columns import null_to_empty
from recordlens.llm.dedup.jaccard import link_similar_documents
from recordlens.llm.dedup.lines import remove_duplicate_lines
from recordlens.llm.dedup.passages import remove_repeated_passages
from recordlens.llm.dedup.vectors import link_similar_vectors
from recordlens.llm.documents import read_corpus
from recordlens.llm.filters.importance import HashedNgrams, sample_by_importance
from recordlens.llm.filters.language import fit_language_model, predict_language
from recordlens.llm.filters.quality import (
    COUNT_COLUMNS,
    assess_quality,
    fit_quality_model,
)
from recordlens.llm.presets import STANDARD_MIX, read_trusted_ids
from recordlens.llm.privacy import personal_data, secret_scan
from recordlens.llm.privacy.markov import (
    fit_randomness_model,
    generate_training_samples,
)
from recordlens.llm.spans import span_audit_columns
from recordlens.llm.spelling.variants import count_words, group_spellings, explode_words


def scan_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers, even if obfuscated.

    Returns:
        One row per document with ``doc_id``; the unobfuscated match counts ``n_email``, ``n_ip``,
        ``n_card`` and ``n_phone``; the digest of those matches, ``base_sha256``; all ``spans``; and
        ``n_added``, the number of obfuscated matches.
    """
    scanned = personal_data.find_personal_data(read_corpus(spark, input_dir))
    return scanned.select(
        "doc_id", *span_audit_columns("spans", personal_data.PII_KINDS)
    )


def scan_secrets(spark: SparkSession, input_dir: str) -> DataFrame:
    """Detect password assignments, access keys, long hex strings and other random-looking tokens.

    Returns:
        One row per document with ``doc_id``; the rule match counts ``n_assign``, ``n_access`` and
        ``n_hex``; the digest of those matches, ``base_sha256``; all ``spans``; and ``n_added``, the
        number of spans detected only by the model.
    """
    docs = read_corpus(spark, input_dir)
    scanned = secret_scan.find_secrets(
        docs, fit_randomness_model(generate_training_samples(docs))
    )
    return scanned.select(
        "doc_id", *span_audit_columns("spans", secret_scan.RULE_KINDS)
    )


def judge_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Assess each document with heuristic rules and a model fitted to documents labelled good.

    Returns:
        One row per document with ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
        ``n_dup_lines``, ``n_repeat_words``, ``base_failed``, ``kept`` and ``score``.
    """
    docs = read_corpus(spark, input_dir)
    assessed = assess_quality(
        docs, fit_quality_model(docs, read_trusted_ids(spark, input_dir))
    )
    return assessed.select("doc_id", *COUNT_COLUMNS, "base_failed", "kept", "score")


def identify_languages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Train a language classifier on two thirds of the documents and run it on all of them.

    A document is held out if the CRC-32 of its id modulo 3 is 1. Documents with a null id are
    neither held out nor used for training.

    Returns:
        One row per document with ``doc_id``, ``held_out``, ``lang_pred`` and ``score``.
    """
    docs = read_corpus(spark, input_dir)
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    predictions = predict_language(docs, fit_language_model(docs.filter(~is_held_out)))
    held_out = F.coalesce(is_held_out, F.lit(False)).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def dedup_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters shared by 3+ documents, keeping them in the last one.

    Returns:
        One row per document with ``doc_id``, ``n_lines``, ``n_dropped`` and ``kept_sha256``, the
        digest of the remaining text.
    """
    deduped = remove_duplicate_lines(
        read_corpus(spark, input_dir).select("doc_id", "text")
    )
    return deduped.select("doc_id", "n_lines", "n_dropped", _kept_text_digest())


def dedup_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Remove passages of 50+ words that are exact or near duplicates from an earlier document.

    Returns:
        One row per document with ``doc_id``; ``has_repeats`` and ``n_repeated_words`` for passages
        shared with any other document; ``n_removed_words``; the ``removed`` word intervals as
        comma-separated ``start:end`` pairs; and ``kept_sha256``, the digest of the remaining text.
    """

    def sum_lengths(intervals: str) -> Column:
        return F.aggregate(
            intervals, F.lit(0).cast("long"), lambda acc, x: acc + x.end - x.start
        )

    deduped = remove_repeated_passages(
        read_corpus(spark, input_dir).select("doc_id", "text")
    )
    removed = F.transform("removed", lambda x: F.concat_ws(":", x.start, x.end))
    return deduped.select(
        "doc_id",
        (F.size("repeated") > 0).alias("has_repeats"),
        sum_lengths("repeated").alias("n_repeated_words"),
        sum_lengths("removed").alias("n_removed_words"),
        F.array_join(removed, ",").alias("removed"),
        _kept_text_digest(),
    )


def dedup_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingle sets have a Jaccard similarity of at least 0.85.

    Returns:
        One row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in
        its connected component) and ``n_links``.
    """
    groups = link_similar_documents(
        read_corpus(spark, input_dir), shingle_words=4, threshold=0.85
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def dedup_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster vectors that share a label and have a cosine similarity of at least 0.93.

    Returns:
        One row per vector with ``vec_id``, ``n_links``, ``component_id`` (the minimum id in its
        connected component) and ``kept``.
    """
    return link_similar_vectors(
        read_corpus(spark, input_dir, "embeddings"), threshold=0.93
    )


def mix_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan a source mix that targets 1.5 times the corpus word count.

    Sources get the weights 3, 1, 2 in round-robin order. Each document is used at most twice.

    Returns:
        One row per document with ``doc_id``, its ``size`` in words, its source's ``source_size``
        and ``target``, the number of words ``taken``, and the number of ``copies``.
    """
    plan = plan_mix(read_corpus(spark, input_dir), **STANDARD_MIX)
    words_taken = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select("doc_id", "size", "source_size", "target", words_taken, "copies")


def pack_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 token ids.

    Documents are split into full windows, and split once more only if padding would otherwise
    exceed 1%. The tokenizer is loaded from ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.

    Returns:
        One row per chunk with ``doc_id``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``,
        ``sequence_id`` and ``offset``.
    """
    return build_packing_manifest(
        read_corpus(spark, input_dir), resolve_tokenizer_path()
    )


def find_spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each word to a spelling that is one edit away and at least twice as frequent.

    A word is a run of at least five Latin letters that occurs at least three times.

    Returns:
        One row per ``word`` with that spelling as ``form`` (null if there is none); the ``root``
        reached by following forms transitively; the word's count ``n``; ``n_near``, the number of
        words one edit away; and ``form_n``.
    """
    return group_spellings(count_words(explode_words(read_corpus(spark, input_dir))))


def resample_to_target(spark: SparkSession, input_dir: str) -> DataFrame:
    """Importance-sample 10% of the documents with 20+ words, using ``benchmark`` as the target.

    Returns:
        One row per document with ``doc_id``, ``n_features``, its importance ``weight`` and noisy
        ``score`` in thousandths of a nat, and its ``rank`` in the sample (null if not sampled).
    """
    docs, target = (
        read_corpus(spark, input_dir, name) for name in ("documents", "benchmark")
    )
    unigrams = HashedNgrams(shortest=1, longest=1, buckets=10_000)
    ranked = sample_by_importance(
        docs, target, unigrams, percent=10, min_words=20, seed=2024
    )
    return ranked.select("doc_id", "n_features", "weight", "score", "rank")


def encode_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """BPE-encode each document, then decode it to show that the round trip is lossless.

    The vocabulary is loaded from ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``.

    Returns:
        One row per document with ``doc_id``; ``n_tokens``; ``ids_sha256``, the digest of the
        space-separated decimal token ids; and ``decoded_sha256``, the digest of the decoded bytes.
    """
    codec = BytePairCodec.from_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))
    return decode_ids(encode_texts(read_corpus(spark, input_dir), codec), codec).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _kept_text_digest() -> Column:
    return F.sha2(null_to_empty("text"), 256).alias("kept_sha256")

"""Document quality scoring with heuristic rules and a likelihood ratio over hashed n-grams.

A text's unigrams, bigrams and punctuation sequences are hashed into buckets. One multinomial over
the buckets is estimated from trusted documents and one from the whole corpus, as in Xie et al.,
Data Selection for Language Models via Importance Resampling (2023). A document's score is the mean
log ratio of the two over its n-grams. No Python UDFs are used, and no text is shuffled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.llm.columns import WORD_PATTERN, let, null_to_empty, words
from recordlens.llm.documents import lot, unwrap_rows, wrap_rows
from recordlens.operators.cleaning import compute_once

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = "[#*$%&|<>]"
# Punctuation sequences are also standalone tokens, so "buy!!" and "now!!" share a feature.
_PUNCTUATION = r"\p{Punct}+"
_REPEAT_WINDOW = 8
# Log ratios are stored as fixed-point integers so that their sums are exact.
_UNITS_PER_NAT = 10_000


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log ratios of the probability in trusted text to that in the whole corpus."""

    log_ratios: Sequence[int]

    def score(self, ngrams: Column) -> Column:
        """Return the mean log-likelihood ratio of hashed n-grams in nats, or 0 if there are none."""
        lookup = F.split(F.lit(",".join(map(str, self.log_ratios))), ",").cast(
            "array<long>"
        )

        def add_log_ratio(acc: Column, ngram: Column) -> Column:
            return acc + lookup[_hash_bucket(ngram, len(self.log_ratios))]

        total = F.aggregate(ngrams, F.lit(0).cast("long"), add_log_ratio)
        return total / F.greatest(F.size(ngrams), F.lit(1)) / _UNITS_PER_NAT


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    buckets: int = 2**15,
    max_trusted: int = 250_000,
    smoothing: float = 2.0,
) -> QualityModel:
    """Estimate both multinomials in one pass over all documents.

    Args:
        trusted: The ``doc_id`` values of known high-quality documents. Null, duplicate and unknown
            ids are tolerated. Without any trusted text, every score is 0.
        max_trusted: The maximum number of trusted ids. Larger sets are sampled down to this size.
        smoothing: The per-bucket pseudo-count for trusted text, scaled proportionally for the
            corpus.
    """
    trusted_ids = (
        trusted.select("doc_id").dropna().distinct().orderBy(lot("doc_id"), "doc_id")
    )
    labels = F.broadcast(
        trusted_ids.limit(max_trusted).withColumn("is_trusted", F.lit(True))
    )
    labelled = docs.select("doc_id", "text").join(labels, "doc_id", "left")
    by_bucket = _explode_ngrams(labelled, "is_trusted").groupBy(
        _hash_bucket(F.col("gram"), buckets)
    )
    counts = by_bucket.agg(
        F.count("is_trusted").alias("good"), F.count("*").alias("raw")
    ).collect()

    trusted_fraction = sum(row.good for row in counts) / max(
        sum(row.raw for row in counts), 1
    )
    log_ratios = [0] * buckets
    for bucket, trusted_count, corpus_count in counts:
        ratio = (trusted_count + smoothing) / (
            corpus_count * trusted_fraction + smoothing
        )
        log_ratios[bucket] = round(math.log(ratio) * _UNITS_PER_NAT)
    return QualityModel(log_ratios)


def assess_quality(
    docs: DataFrame,
    model: QualityModel,
    min_score: float = -0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality metrics, a ``score`` and pass/fail flags to every document.

    - ``n_words`` and ``word_chars`` count its words and their code points.
    - ``n_symbols`` counts the characters ``#*$%&|<>``.
    - ``n_dup_lines`` counts the lines that contain a word and duplicate an earlier line.
    - ``n_repeat_words`` counts the words covered by 8-grams that occur more than once.
    - ``base_failed`` is true if it has too few words or too many repeated words.
    - ``kept`` is true if ``base_failed`` is false and the score is at least ``min_score``.

    High-quality text scores around 0 or slightly above. Text unlike the trusted documents scores
    far lower.

    A null text is treated as empty and fails. Each row is scored independently on its full text, so
    duplicate rows get the same result and empty input gives empty output. Existing columns with the
    names above are replaced.
    """

    def compute_word_stats(tokens: Column, bigrams: Column, ngrams: Column) -> Column:
        return F.struct(
            F.size(tokens).cast("long").alias("n_words"),
            F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
            let(_double_ngram_hashes(bigrams, 2), _count_repeated_words)
            .cast("long")
            .alias("n_repeat_words"),
            let(ngrams, model.score).alias("score"),
        )

    text = null_to_empty("row.text")
    metrics = compute_once(
        wrap_rows(docs),
        of_words=_with_ngram_hashes(text, compute_word_stats),
        n_symbols=F.regexp_count(text, F.lit(_SYMBOL)).cast("long"),
        n_dup_lines=_count_duplicate_lines(text),
    ).select("*", "of_words.*")
    fails_rules = (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")
    )
    is_kept = ~fails_rules & (F.col("score") >= min_score)
    return unwrap_rows(
        metrics, *COUNT_COLUMNS, "score", base_failed=fails_rules, kept=is_kept
    )


def filter_quality_documents(
    docs: DataFrame, model: QualityModel, **thresholds: float
) -> DataFrame:
    """Return the rows that pass ``assess_quality`` at the given thresholds, in the input schema."""
    assessed = assess_quality(wrap_rows(docs, "text"), model, **thresholds)
    return unwrap_rows(assessed.filter("kept"))


def _hash_bucket(ngram: Column, buckets: int) -> Column:
    return F.pmod(ngram, F.lit(buckets)).cast("int")


def _double_ngram_hashes(hashes: Column, length: int) -> Column:
    """Combine the hashes of ``length``-word n-grams into hashes of n-grams twice as long."""
    second_halves = F.slice(hashes, length + 1, F.size(hashes))
    return F.transform(second_halves, lambda second, i: F.xxhash64(hashes[i], second))


def _extract_punctuation(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(_PUNCTUATION), 0)


def _explode_ngrams(docs: DataFrame, id_column: str) -> DataFrame:
    """Return one row per n-gram hash. Exploding allows codegen, which array functions do not."""
    tokens = docs.select(
        id_column,
        words("text").alias("words"),
        _extract_punctuation("text").alias("marks"),
    )
    exploded = tokens.select(
        "*", F.posexplode(F.concat("words", "marks")).alias("place", "token")
    )
    next_word = F.get("words", F.col("place") + 1)
    bigram = F.when(
        next_word.isNotNull(), F.xxhash64(F.xxhash64("token"), F.xxhash64(next_word))
    )
    ngrams = exploded.select(
        id_column, F.xxhash64("token").alias("single"), bigram.alias("pair")
    )
    return ngrams.unpivot(id_column, None, "order", "gram").dropna(subset="gram")


def _with_ngram_hashes(
    text: Column, func: Callable[[Column, Column, Column], Column]
) -> Column:
    """Call ``func`` with a text's words, its bigram hashes and all of its n-gram hashes."""

    def hash_tokens(tokens: Column) -> Column:
        return F.transform(tokens, lambda token: F.xxhash64(token))

    def with_words(word_tokens: Column) -> Column:
        def with_unigrams(unigrams: Column) -> Column:
            punctuation = hash_tokens(_extract_punctuation(text))
            return let(
                _double_ngram_hashes(unigrams, 1),
                lambda bigrams: func(
                    word_tokens, bigrams, F.concat(unigrams, bigrams, punctuation)
                ),
            )

        return let(hash_tokens(word_tokens), with_unigrams)

    return let(words(text), with_words)


def _count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return F.size(items) - F.size(F.array_distinct(items))


def _count_duplicate_lines(text: Column) -> Column:
    return let(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        _count_duplicates,
    ).cast("long")


def _count_repeated_words(fours: Column) -> Column:
    """Count the words covered by repeated 8-grams, given a text's 4-gram hashes."""

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def has_duplicate(window: Column, i: Column) -> Column:
            previous = F.get(sorted_windows, i - 1)
            following = F.get(sorted_windows, i + 1)
            return (window.hash == previous.hash) | (window.hash == following.hash)

        return F.sort_array(F.filter(sorted_windows, has_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_from_8grams(hashes: Column) -> Column:
        windows = F.transform(
            hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
        )
        covered_count = let(
            let(F.sort_array(windows), find_repeated_starts), count_covered_words
        )
        # Most texts have no repeated 8-grams, so skip the sort for them.
        return F.when(_count_duplicates(hashes) > 0, covered_count).otherwise(0)

    return let(_double_ngram_hashes(fours, 4), count_from_8grams)

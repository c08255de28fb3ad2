"""Character-level Markov models that distinguish random strings from ordinary identifiers."""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.llm.documents import lot

ALPHABET = string.ascii_letters + string.digits + "+/_-"

# Each character is predicted from the previous two, so values are padded with two start symbols.
_START = "^"
_BYTE_TO_CODE = bytes(
    max((_START + ALPHABET).find(chr(byte)), 0) for byte in range(256)
)
_NUM_SYMBOLS = len(ALPHABET) + 1
# Weights of the trigram, bigram, unigram and uniform estimates, in that order.
_INTERPOLATION_WEIGHTS = (0.5, 0.45, 0.045, 0.005)

# Words that commonly appear in source code identifiers.
_IDENTIFIER_WORDS = """
    abstract access account action adapter address application array async attribute auth backup
    base block buffer build byte cache call change check child class client close column command
    config connection content context control copy count create current data debug decode default
    delete description dictionary directory display document download element empty engine error
    event exception execute export factory field file filter first format frame function get global
    graph group handler header height helper image import index input instance interface item job
    json key label layout length level library line list load local lock manager map maximum memory
    message method model module name network next node number object option output package parse
    path policy process project property public query queue range read record remove request
    resource response result schema search server service session set size socket source start
    state stream string support system table task test text thread time type update user util value
    version view width window with worker wrapper write zone
""".split()


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios (random vs. ordinary, in bits) of a character given the two before."""

    log_ratios: np.ndarray

    def bits_per_character(self, values: Sequence[str]) -> np.ndarray:
        """Return the mean log-likelihood ratio per character of each value.

        Values must be non-empty and contain only characters from ``ALPHABET``.
        """
        lengths = np.fromiter(map(len, values), np.int64)
        codes = _encode_chars("".join(2 * _START + value for value in values))
        ratios = self.log_ratios[codes[:-2], codes[1:-1], codes[2:]][codes[2:] > 0]
        return (
            np.add.reduceat(ratios, np.cumsum(lengths) - lengths, dtype=np.float64)
            / lengths
        )


def fit_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both Markov models on the ``value`` and ``is_secret`` columns, skipping rows with nulls.

    Only the transition counts are collected to the driver, and their number is bounded by the
    alphabet size. A class with no samples falls back to a uniform distribution.
    """
    cleaned = F.regexp_replace("value", f"[^{ALPHABET}]", "")
    padded = samples.select(
        "is_secret", F.concat(F.lit(2 * _START), cleaned).alias("value")
    ).dropna()
    trigrams = F.explode(F.regexp_extract_all("value", F.lit("(?=(...))"))).alias(
        "triple"
    )
    observed = (
        padded.select("is_secret", trigrams)
        .groupBy("is_secret", "triple")
        .count()
        .toArrow()
    )

    counts = np.zeros((2, _NUM_SYMBOLS, _NUM_SYMBOLS, _NUM_SYMBOLS))
    classes = observed["is_secret"].to_numpy().astype(int)
    codes = _encode_chars("".join(observed["triple"].to_pylist())).reshape(-1, 3)
    counts[classes, *codes.T] = observed["count"].to_numpy()
    ordinary_probs, random_probs = map(_transition_probabilities, counts)
    return RandomnessModel(np.log2(random_probs / ordinary_probs).astype(np.float32))


def generate_training_samples(
    docs: DataFrame, num_docs: int = 500, max_words: int = 3_000
) -> DataFrame:
    """Generate synthetic training samples from an unlabelled corpus.

    Samples up to ``max_words`` distinct words from about ``num_docs`` documents. The negative
    examples are each word and identifiers built from it in common naming styles. The positive
    examples (secrets) are the word's hash in common key encodings.
    """
    sampled_docs = docs.filter(lot("text") < num_docs / max(docs.count(), 1))
    words = F.regexp_extract_all("text", F.lit(r"\b[A-Za-z][a-z]{2,39}\b"), 0)
    vocabulary = sampled_docs.select(F.explode(words).alias("word")).distinct()
    sampled_words = vocabulary.orderBy(lot("word"), "word").limit(max_words)
    samples = [
        F.struct(value.alias("value"), F.lit(is_secret).alias("is_secret"))
        for is_secret, values in [
            (False, _synthesise_identifiers(F.col("word"))),
            (True, _keys(F.col("word"))),
        ]
        for value in values
    ]
    return sampled_words.select(F.inline(F.array(*samples)))


def _synthesise_identifiers(word: Column) -> list[Column]:
    common_words = F.split(F.lit(" ".join(_IDENTIFIER_WORDS)), " ")
    a, b, c = [
        common_words[(lot(word, F.lit(n)) * len(_IDENTIFIER_WORDS)).cast("int")]
        for n in range(3)
    ]
    number = F.pow(10, 6 * lot(word, F.lit(3))).cast("int").cast("string")
    return [
        word,
        F.concat(F.lower(word), a),
        F.upper(F.concat(word, b)),
        F.concat(a, F.initcap(b), F.initcap(word)),
        F.concat(F.initcap(c), F.initcap(a), F.initcap(b), F.substring(number, 1, 2)),
        F.concat_ws("_", b, c, a, number),
        F.upper(F.concat_ws("_", a, c, b)),
        F.concat(c, F.lit("/"), b, F.lit("-"), a),
        F.concat_ws(
            "-", a, F.date_add(F.lit("2000-01-01"), F.pmod(F.hash(word), F.lit(10_000)))
        ),
    ]


def _keys(word: Column) -> list[Column]:
    digest = F.sha2(word, 512)
    base64 = F.base64(F.unhex(F.substring(digest, 1, 96)))
    base36 = F.concat(
        *[F.conv(F.substring(digest, pos, 15), 16, 36) for pos in (97, 112)]
    )
    return [
        F.substring(digest, 97, 32),
        F.upper(F.substring(digest, 1, 32)),
        F.substring(base64, 1, 32),
        F.translate(F.substring(base64, 33, 32), "+/", "-_"),
        base36,
        F.lower(F.reverse(base36)),
    ]


def _encode_chars(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("ascii").translate(_BYTE_TO_CODE), np.uint8)


def _transition_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return interpolated trigram probabilities, smoothing rare contexts towards shorter ones."""
    estimates = [np.full(_NUM_SYMBOLS, 1 / len(ALPHABET))]
    for ngram_counts in counts.sum(axis=(0, 1)), counts.sum(axis=0), counts:
        smoothed = ngram_counts + len(ALPHABET) * estimates[0]
        estimates.insert(
            0, smoothed / (ngram_counts.sum(axis=-1, keepdims=True) + len(ALPHABET))
        )
    return sum(
        weight * estimate for weight, estimate in zip(_INTERPOLATION_WEIGHTS, estimates)
    )

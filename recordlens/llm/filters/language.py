"""Language identification by kernel ridge regression on a string kernel.

The blended-spectrum presence kernel counts the character n-grams of length one to four that two
texts share, and is normalised to 1 for identical texts. N-grams are hashed into presence vectors,
so kernel values are matrix products. The regression uses the Nyström approximation, which needs
only the kernel values against a few hundred landmark texts, and is solved one-vs-rest per language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordlens.llm.columns import make_arrow_udf
from recordlens.llm.documents import lot, unwrap_rows, wrap_rows
from recordlens.operators.joins import join_by_key
from recordlens.sources.scratch import Store, temporary_tables

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKET_BITS = 15
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CHAR_BATCH_SIZE = 2**20
_TEXT_BATCH_SIZE = 64
_NUM_FIT_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and, for each, the coefficient-weighted sum of landmark presence vectors.

    The kernel is linear in those vectors, so a single product with ``weights`` is equivalent to
    evaluating the kernel against every landmark and multiplying by the coefficients.
    """

    languages: Sequence[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the highest-scoring language and its score for each text."""
        raw_scores = np.concatenate(
            [batch @ self.weights for batch in _iter_feature_batches(texts)]
        )
        labels = np.array(self.languages, object)[raw_scores.argmax(axis=1)]
        labels[texts.is_null().to_numpy(zero_copy_only=False)] = UNDETERMINED
        scores = raw_scores.max(axis=1).astype(np.float64).clip(0, 1).round(4)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 8_000,
    landmarks: int = 400,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with no language or no letters.

    Args:
        max_examples: The maximum training sample size. Distinct texts are sampled round-robin
            across languages, so rare languages are learned as well as common ones.
        landmarks: The number of leading examples used as landmarks. Allow several per language.
        ridge: The regularisation penalty on the norm of each regression function.

    With no training examples, the model predicts ``und`` for every text.
    """
    with temporary_tables(docs.sparkSession) as store:
        examples = store(_sample_training_examples(docs, max_examples, store))
        languages = sorted(
            row.lang for row in examples.select("lang").distinct().collect()
        )
        if not languages:
            return LanguageModel(
                [UNDETERMINED], np.zeros((2**_BUCKET_BITS, 1), np.float32)
            )
        landmark_bits = _stack_landmark_bits(
            examples.orderBy("turn", "lang").limit(landmarks)
        )
        moments = _compute_kernel_moments(examples, landmark_bits, languages)

    basis = _l2_normalise_rows(np.unpackbits(landmark_bits, axis=1))
    gram, targets = np.hsplit(moments, [len(basis)])
    coefficients = np.linalg.lstsq(
        gram + ridge * (basis @ basis.T), targets, rcond=1e-12
    )[0]
    return LanguageModel(languages, basis.T @ coefficients.astype(np.float32))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a ``score`` in [0, 1], based only on each row's full text.

    A text that is null or has no letters gets ``und`` and 0. Ties go to the language that sorts
    first. No shuffle is needed, duplicate rows get the same prediction, and empty input gives empty
    output. Existing columns with these two names are replaced.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    valid_text = F.when(F.col("text").rlike(r"\p{L}"), F.col("text"))
    predicted = wrap_rows(docs, predict(valid_text).alias("answer")).select(
        "row", "answer.*"
    )
    return unwrap_rows(predicted, "lang_pred", "score")


def ngram_presence_vector(text: str) -> np.ndarray:
    """Return a boolean vector marking the hash buckets that contain an n-gram of the text."""
    presence = np.zeros(2**_BUCKET_BITS, bool)
    for start in range(0, len(text), _CHAR_BATCH_SIZE):
        chunk = text[start : start + _CHAR_BATCH_SIZE + _MAX_NGRAM_LENGTH - 1]
        code_points = np.frombuffer(chunk.lower().encode("utf-32-le"), np.uint32)
        hashes = np.zeros(len(code_points) + 1, np.uint32)
        for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
            hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
            presence[(hashes >> (32 - _BUCKET_BITS)).astype(np.intp)] = True
    return presence


def _l2_normalise_rows(presence: np.ndarray) -> np.ndarray:
    """Scale presence vectors to unit length, so their dot products are normalised kernel values."""
    nonzero_counts = np.array(
        [max(np.count_nonzero(row), 1) for row in presence], np.float32
    )
    return presence * (1 / np.sqrt(nonzero_counts))[:, None]


def _iter_feature_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    for start in range(0, len(texts), _TEXT_BATCH_SIZE):
        batch = texts.slice(start, _TEXT_BATCH_SIZE)
        yield _l2_normalise_rows(
            np.stack([ngram_presence_vector(text.as_py() or "") for text in batch])
        )


def _sample_training_examples(
    docs: DataFrame, max_examples: int, store: Store
) -> DataFrame:
    """Return a sample stratified by language, with each text's per-language rank in ``turn``."""
    valid_docs = docs.filter(F.isnotnull("lang") & F.col("text").rlike(r"\p{L}"))
    labelled = valid_docs.select(F.col("lang").cast("string"), "text")
    # Duplicates are sampled together or not at all, so base the rate on the distinct text count.
    lang_counts = store(
        labelled.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    )
    # Oversample each language so that large ones can make up the shortfall from small ones.
    quota = 3 * max_examples / max(lang_counts.count(), 1) + 10
    sampled = join_by_key(labelled, lang_counts, "lang").filter(
        lot("text") * F.col("texts") < quota
    )
    lang_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(lot("text"), "text")
    )
    ranked = sampled.select("lang", "text").distinct().withColumn("turn", lang_rank)
    return ranked.orderBy("turn", "lang").limit(max_examples)


def _stack_landmark_bits(landmarks: DataFrame) -> np.ndarray:
    bits = make_arrow_udf(
        lambda text: np.packbits(ngram_presence_vector(text)).tobytes(), "binary"
    )("text")
    distinct_bits = sorted({bytes(row[0]) for row in landmarks.select(bits).collect()})
    return np.stack([np.frombuffer(row, np.uint8) for row in distinct_bits])


def _compute_kernel_moments(
    examples: DataFrame, landmark_bits: np.ndarray, languages: list[str]
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for the kernel matrix ``K`` and the one-hot language labels ``Y``."""
    shape = len(landmark_bits), len(landmark_bits) + len(languages)

    def compute_moments(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("lang", "ascending")])
        basis = _l2_normalise_rows(np.unpackbits(landmark_bits, axis=1))
        batches = _iter_feature_batches(shard["text"].combine_chunks())
        kernel = np.concatenate(
            [batch @ basis.T for batch in batches], dtype=np.float64
        )
        one_hot = shard["lang"].to_numpy()[:, None] == np.array(languages, object)
        return pa.table(
            {"moments": [(kernel.T @ np.hstack([kernel, one_hot])).tobytes()]}
        )

    sharded = examples.withColumn("part", F.col("turn") % _NUM_FIT_TASKS)
    shards = sharded.repartition(_NUM_FIT_TASKS, "part").groupBy("part")
    partial_sums = sorted(
        row.moments
        for row in shards.applyInArrow(compute_moments, "moments binary").collect()
    )
    return sum(np.frombuffer(moments).reshape(shape) for moments in partial_sums)

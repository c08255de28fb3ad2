"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input directory. Every stage
except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.llm.batches.mixing import apply_mix, plan_mix
from recordlens.llm.batches.packing import build_packing_manifest
from recordlens.llm.batches.tokens import resolve_tokenizer_path
from recordlens.llm.dedup.jaccard import drop_near_duplicates
from recordlens.llm.dedup.lines import remove_duplicate_lines
from recordlens.llm.documents import read_corpus
from recordlens.llm.filters.quality import fit_quality_model, filter_quality_documents
from recordlens.llm.presets import STANDARD_MIX, read_trusted_ids
from recordlens.sources.scratch import make_rolling_checkpointer


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the heuristic rules or the quality model fitted on trusted ones.

    Null and empty texts are dropped, and long texts are scored without truncation. Rows are scored
    independently, so there are no ties and duplicate rows get the same result. Other nulls and
    extra columns pass through. Empty input gives empty output.
    """
    return filter_quality_documents(
        docs, fit_quality_model(docs, read_trusted_ids(spark, sf_dir))
    )


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines that occur in at least three documents, and recompute ``n_chars``.

    No rows are dropped. Null and empty texts are unchanged, and long texts are not truncated. The
    document with the largest id keeps the line. Rows with the same id, including null, count as one
    document, so duplicate rows and ties do not cause line removal. Other nulls and extra columns
    pass through. Empty input gives empty output.
    """
    cleaned = remove_duplicate_lines(docs, with_counts=False)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on five-word shingles), keeping the lowest id.

    Null and empty texts never match, and long texts are compared without truncation. Duplicate rows
    collapse to one. Distinct texts tied on the lowest id are all kept, and null ids sort last.
    Other nulls and extra columns pass through. Empty input gives empty output.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times so that every source meets its target size.

    Null and empty texts are never sampled, and long texts are never split. A null source is its own
    group. Duplicate rows count separately, and ties are broken by a seeded hash. Other nulls and
    extra columns pass through. Empty input gives empty output.
    """
    return apply_mix(docs, plan_mix(docs, **STANDARD_MIX))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every document copy a position in a 1,024-token sequence.

    A null or empty text yields only the EOS token, and long texts are split at window boundaries.
    Duplicate rows and null ids get their own positions, and equal-length chunks are ordered by
    hash. Extra columns are ignored. Empty input gives empty output.
    """
    return build_packing_manifest(docs, resolve_tokenizer_path())


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", strip_shared_lines),
    ("near_duplicates", keep_one_per_group),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to the shared directory.

    Each checkpoint is deleted once the next is written, so at most two copies of the corpus exist.
    """
    docs = read_corpus(spark, sf_dir)
    checkpoint = make_rolling_checkpointer(spark)
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs

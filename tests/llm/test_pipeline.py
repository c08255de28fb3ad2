"""Test the corpus pipeline stage by stage and end to end."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from recordlens.sources.scratch import checkpoint
from tests.llm.corpora import (
    Doc,
    assert_extra_columns_preserved,
    documents,
    make_edge_case_documents,
    random_text,
)
from tests.support import frame


def write_corpus(spark, corpus_dir, docs, trusted_ids):
    docs_df = documents(spark, docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [(doc_id, 1, None) for doc_id in trusted_ids]
    frame(spark, "doc_id long, quality int, toxic int", labels).write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs_df


def test_each_stage_transforms_corpus_with_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    footer = "Subscribe to our made-up newsletter"
    original_text = random_text(rng, 100)
    clean_docs = [
        Doc(n, f"{random_text(rng, 60)}\n{footer}", source=f"s{n % 3}")
        for n in range(100, 160)
    ]
    low_quality_doc = Doc(200, random_text(rng, 300).replace(" ", " | "))
    near_duplicates = [Doc(201, original_text), Doc(202, f"{original_text} extra")]
    rows = [*make_edge_case_documents(), *clean_docs, low_quality_doc, *near_duplicates]
    docs_df = write_corpus(spark, tmp_path, rows, [None, 13, 13, *range(100, 130)])

    results, input_columns = {}, docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        docs_df = checkpoint(stage(spark, docs_df, str(tmp_path)))
        results[name] = docs_df.toPandas()
        if name != "packing":
            assert docs_df.columns == input_columns
            assert_extra_columns_preserved(docs_df)
    filtered, stripped, deduplicated, mixed, packed = results.values()

    assert {doc.doc_id for doc in clean_docs + near_duplicates} <= set(filtered.doc_id)
    assert not {1, 2, 3, 14, 15, low_quality_doc.doc_id} & set(filtered.doc_id)
    assert (
        len(stripped) == len(filtered)
        and (stripped.n_chars == stripped.text.str.len()).all()
    )
    assert list(stripped.doc_id[stripped.text.str.contains(footer)]) == [159]
    assert {201, 202} & set(deduplicated.doc_id) == {201}
    assert not deduplicated.duplicated(["doc_id", "text"]).any()
    assert (
        set(mixed.text) <= set(deduplicated.text)
        and mixed.text.value_counts().max() == 2
    )
    assert (packed.start == 0).sum() == len(mixed)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_packs_small_sample_to_target_sequence_length(spark, small_sample):
    packed = corpus_pipeline.run(spark, small_sample).toPandas()
    assert packed.doc_id.nunique() > 100
    assert packed.groupby("sequence_id").length.sum().mean() == pytest.approx(
        1024, rel=0.03
    )

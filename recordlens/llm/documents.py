"""Helpers for reading a corpus, keying its rows, and preserving their columns through joins.

A documents table has ``doc_id`` and ``text`` columns. Either may be null and rows may be
duplicated, so results are joined back on the id plus ``version``, a hash of the text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.operators.joins import join_lookup, join_by_key, mark_possible_matches
from recordlens.operators.sizes import fits_broadcast, ensure_parallelism
from recordlens.sources.scratch import checkpoint
from recordlens.sources.tables import table_path

DOC_KEY = ["doc_id", "version"]

_COPY_BATCH_SIZE = 10_000


def read_corpus(
    spark: SparkSession, input_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return ensure_parallelism(spark.read.parquet(table_path(input_dir, name)))


def key_columns() -> list[Column]:
    """Return the expressions that compute ``DOC_KEY`` from a documents table."""
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ]


def prefilter_texts(doc_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Return ``DOC_KEY`` and ``text`` for the documents in the materialised table ``doc_keys``.

    A Bloom filter is applied to the documents to avoid shuffling unneeded texts, so the result may
    include a few false positives. Duplicate rows are removed.
    """
    marked = mark_possible_matches(
        docs.select(*key_columns(), "text"), doc_keys, DOC_KEY, "is_likely"
    )
    return marked.filter("is_likely").select(*DOC_KEY, "text").distinct()


def join_texts(doc_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each document's ``text`` to a materialised table by joining on ``DOC_KEY``."""
    return join_by_key(
        doc_keys, prefilter_texts(doc_keys, docs), DOC_KEY, nulls_match=True
    )


def left_join_results(
    rows: DataFrame, results: DataFrame, keys: Sequence[str] = (*DOC_KEY,)
) -> DataFrame:
    """Left join ``rows`` to a materialised table of results for a subset of them.

    If the results are too large to broadcast, only the rows that may match are shuffled. The rest
    come from a second scan, which is much cheaper.
    """
    if fits_broadcast(results):
        return join_lookup(rows, results, keys, nulls_match=True)
    marked = mark_possible_matches(rows, results, keys, "is_likely")
    candidates, unmatched = (
        marked.filter(condition).drop("is_likely")
        for condition in ("is_likely", "!is_likely")
    )
    joined = join_lookup(candidates, results, keys, nulls_match=True)
    return joined.unionByName(unmatched, allowMissingColumns=True)


def replicate_rows(rows: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Unwrap ``rows``, replicating or dropping them so that each key appears ``copies`` times.

    Args:
        copy_counts: The target count (``copies``) and current count (``present``) for each key.
            Copies are split evenly across the existing rows. Only when they do not divide evenly
            is the key deduplicated, with the remaining row supplying every copy.
    """
    keys = copy_counts.drop("present", "copies").columns
    changes = checkpoint(copy_counts.filter("copies <> present"))
    is_uneven = "copies % present > 0"
    joined = left_join_results(rows, changes, keys).fillna({"present": 1, "copies": 1})
    row_copies = joined.filter(f"NOT {is_uneven}").selectExpr(
        "row", "copies DIV present AS copies"
    )
    if not changes.filter(is_uneven).isEmpty():
        row_copies = row_copies.union(
            deduplicate_by_key(joined.filter(is_uneven), *keys).select(
                row_copies.columns
            )
        )
    # Explode in two stages to keep the arrays small even when a row has many copies.
    batch_offset = F.explode(
        F.sequence(F.lit(0), F.col("copies") - 1, F.lit(_COPY_BATCH_SIZE))
    )
    batch_size = F.least(F.col("copies") - F.col("done"), F.lit(_COPY_BATCH_SIZE))
    batches = row_copies.filter("copies > 0").withColumn("done", batch_offset)
    return unwrap_rows(
        batches.withColumn("copy", F.explode(F.sequence(F.lit(1), batch_size)))
    )


def wrap_rows(rows: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return rows.select(F.struct("*").alias("row"), *extra_columns)


def unwrap_rows(rows: DataFrame, *names: str, **expressions: Column) -> DataFrame:
    """Unpack the ``row`` struct and add the given columns, replacing any with the same name."""
    added = {name: F.col(name) for name in names} | expressions
    field_names = rows.schema["row"].dataType.names
    row_columns = [
        added.pop(name.lower(), F.col("row")[name]).alias(name) for name in field_names
    ]
    return rows.select(
        *row_columns, *[value.alias(name) for name, value in added.items()]
    )


def deduplicate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Keep one wrapped row per key, chosen deterministically."""
    window = Window.partitionBy(*keys).orderBy(F.xxhash64(F.col("row").cast("string")))
    return (
        rows.withColumn("_place", F.row_number().over(window))
        .filter("_place = 1")
        .drop("_place")
    )


def lot(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("lot"), *columns), 11) / 2.0**53

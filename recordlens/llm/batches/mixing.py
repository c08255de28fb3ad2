"""Mix sources to target weights by balanced sampling of whole documents.

A source's sampling rate is its target divided by its size. Each document is replicated by the
integer part of that rate, and the cube method decides whether it gets one more copy. Sampling is
balanced on both word and document counts, so a source misses its target by at most half a document
and has no length bias. The flight phase runs independently on blocks of each source. Undecided rows
are merged into new blocks and processed again, until a single block remains for the landing phase.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.llm.batches.cube import (
    MAX_LANDING_UNITS,
    run_flight_phase,
    run_landing_phase,
)
from recordlens.llm.columns import words
from recordlens.llm.documents import (
    DOC_KEY,
    replicate_rows,
    key_columns,
    lot,
    wrap_rows,
)
from recordlens.operators.joins import join_lookup
from recordlens.operators.ordering import add_row_number
from recordlens.sources.scratch import Store, checkpoint, temporary_tables

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    total_share: float = 1.0,
    max_repeats: float = 2.0,
    seed: int = 0,
    block_rows: int = 4096,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source``. Extra columns are ignored.
        weights: A mapping from source name to weight, where unlisted sources get 0, or a list of
            weights assigned round-robin to the sources in code point order, nulls last.
        total_share: Ratio of the mix's word count to the input's word count.
        max_repeats: Cap on each source's target, as a multiple of its size. The excess is
            redistributed to the other sources by weight. If all are capped, the mix is smaller
            than requested.
        seed: Random seed. The result depends on the seed and the rows, but not on row order or
            partitioning.
        block_rows: Number of documents per flight-phase block, which is processed in one task.

    Duplicate rows count as separate documents. A null source is its own group. Texts that are null
    or have no words have size 0 and are never sampled. Empty input gives an empty plan.

    Returns:
        One row per input row, with ``doc_id``, ``version``, ``source``, ``size`` in words, the
        source's ``source_size`` and ``target``, and ``copies``.
    """
    if total_share < 0 or max_repeats < 0 or block_rows < 4:
        raise ValueError(
            "total_share and max_repeats must not be negative, nor block_rows below 4"
        )
    size = F.size(words("text")).cast("long").alias("size")

    with temporary_tables(docs.sparkSession) as store:
        # The materialized id only breaks ties between identical rows, so their order is irrelevant.
        tiebreak = F.monotonically_increasing_id().alias("tiebreak")
        doc_sizes = store(docs.select(*key_columns(), _source_column(), size, tiebreak))
        sort_keys = ["source", lot(F.lit(seed), *DOC_KEY), *DOC_KEY, "tiebreak"]
        units = add_row_number(doc_sizes, sort_keys, "number").drop("tiebreak")
        sources = _compute_source_targets(
            _assign_source_weights(units, weights, store), total_share, max_repeats
        )

        rate = F.when(
            F.col("size") > 0, F.col("target") / F.col("source_size")
        ).otherwise(0.0)
        expected_copies = join_lookup(
            units, sources, "source", nulls_match=True
        ).select(
            *units.columns,
            "source_size",
            "target",
            "source_rows",
            (F.col("number") - F.col("first_number")).alias("place"),
            F.least(rate, F.lit(float(max_repeats))).alias("copies"),
        )
        max_source_rows = sources.select(F.max("source_rows")).first()[0] or 0
        rounded = _round_copies_balanced(
            expected_copies, max_source_rows, block_rows, seed, store
        )
        copies = F.col("copies").cast("long")
        return checkpoint(
            rounded.select(*DOC_KEY, "source", "size", "source_size", "target", copies)
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document by its planned number of copies, preserving the schema.

    Rows with the same id, text and source share their total copies. If that is not possible, one
    representative row is replicated for the whole group.
    """
    aggregates = F.count("*").alias("present"), F.sum("copies").alias("copies")
    keyed_rows = wrap_rows(docs, *key_columns(), _source_column())
    return replicate_rows(keyed_rows, plan.groupBy(*DOC_KEY, "source").agg(*aggregates))


def _source_column() -> Column:
    return F.col("source").cast("string").alias("source")


def _assign_source_weights(
    units: DataFrame, weights: Weights, store: Store
) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < math.inf for value in values):
        raise ValueError(
            "There must be weights, and they must be finite and not negative"
        )
    sources = store(
        units.groupBy("source").agg(
            F.sum("size").alias("source_size"),
            F.count("*").alias("source_rows"),
            F.min("number").alias("first_number"),
        )
    )
    if isinstance(weights, Mapping):
        cases = [
            F.when(_source_column().eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    ranked = add_row_number(sources, [F.asc_nulls_last("source")], "rank")
    weight_index = ((F.col("rank") - 1) % len(values)).cast("int")
    return ranked.withColumn(
        "weight", F.lit([float(value) for value in values])[weight_index]
    )


def _compute_source_targets(
    sources: DataFrame, total_share: float, max_repeats: float
) -> DataFrame:
    """Compute targets by water-filling: raise words per unit weight until no new source is capped."""
    cap = F.col("source_size") * float(max_repeats)
    weight = F.col("weight")
    level, prev_num_capped = 0.0, -1
    while True:
        is_capped = (weight > 0) & (cap <= level * weight)
        total_size, num_capped, capped_size, uncapped_weight = sources.select(
            F.zeroifnull(F.sum("source_size")),
            F.count_if(is_capped),
            F.zeroifnull(F.sum(F.when(is_capped, F.col("source_size")))),
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = (total_share * total_size - max_repeats * capped_size) / float(
            uncapped_weight
        )
        prev_num_capped = num_capped


def _round_copies_balanced(
    units: DataFrame, max_source_rows: int, block_rows: int, seed: int, store: Store
) -> DataFrame:
    """Round expected ``copies`` to integers, regrouping undecided rows by a wider span each pass."""
    is_decided = F.col("copies") == F.floor("copies")
    decided_dfs, span = [], block_rows
    while span < max_source_rows:
        pass_result = store(_run_cube_pass(units, span, seed))
        decided_dfs.append(pass_result.filter(is_decided))
        units = pass_result.filter(~is_decided)
        span = span * (block_rows // 2)
    return reduce(DataFrame.union, decided_dfs, _run_cube_pass(units, span, seed))


def _run_cube_pass(units: DataFrame, span: int, seed: int) -> DataFrame:
    """Run the flight phase on each block of ``span`` row positions within a source.

    Sources that fit in a single block also go through the landing phase.
    """

    def sample_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("number")
        expected = block["copies"].to_numpy()
        sizes = block["size"].to_numpy().astype(np.float64)
        rng = np.random.default_rng([seed % 2**64, span, block["number"][0].as_py()])
        if block["source_rows"][0].as_py() <= span:
            probs = run_landing_phase(
                run_flight_phase(expected % 1, sizes, rng, MAX_LANDING_UNITS), sizes
            )
        else:
            probs = run_flight_phase(expected % 1, sizes, rng)
        copies = pa.array(np.floor(expected) + probs)
        return block.set_column(
            block.column_names.index("copies"), block.field("copies"), copies
        )

    blocks = units.groupBy("source", F.expr(f"place DIV {span}"))
    return blocks.applyInArrow(sample_block, units.schema)

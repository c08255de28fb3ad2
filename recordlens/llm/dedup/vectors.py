"""Near-duplicate embedding detection with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity ``t`` lie within ``epsilon = sqrt(2 - 2t)`` of each other, and
projection never increases that distance. Vectors are sorted by their cell in an epsilon-wide grid
over the leading principal axes. Intervals of the sorted sequence are then joined recursively, and a
pair of intervals is pruned if their bounding boxes are more than epsilon apart. Spark joins handle
the upper levels of the recursion, down to blocks. Each task then receives a *tile* of candidate
block pairs, with one copy of each block involved, and finishes the recursion locally.

The result is exact. Pruning efficiency depends on the data: isotropic vectors allow little pruning,
in which case all blocks with the same label are compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.llm.columns import fingerprint
from recordlens.llm.dedup.classes import (
    LINK_SUMMARY_SCHEMA,
    assign_components,
    summarise_links,
)
from recordlens.operators.joins import join_by_key
from recordlens.operators.ordering import add_row_number
from recordlens.operators.sizes import get_shuffle_partitions
from recordlens.sources.scratch import checkpoint, temporary_tables

_FAN_OUT = 64
_LEAF_ROWS = 128
# PCA uses at most this many leading dimensions, which bounds the matrix collected to the driver.
_MAX_PREFIX_DIMS = 512
# Maximum number of vector elements on one side of a tile, unless a single block exceeds it.
_MAX_RUN_ELEMENTS = 2**22
_MIN_RUN_LENGTH = 4
# Prevents rounding errors in the projection from pruning a pair right at the threshold.
_TOLERANCE = 1e-6


def link_similar_vectors(
    vectors: DataFrame, threshold: float = 0.93, axes: int = 8, block_rows: int = 1024
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is >= ``threshold``.

    Similarities are computed in double precision. A row gets no links if its label is null, or if
    its vector is null, empty or zero or has a null or non-finite element. Vectors of different
    lengths are not compared.

    Every row counts as a separate vector, including duplicate rows and duplicate ``vec_id`` values.
    A null id is never the minimum of a component that has a non-null id. Extra columns are ignored,
    and empty input gives empty output. ``axes`` and ``block_rows`` only affect performance.

    Returns:
        One row per input row with ``vec_id``, ``n_links`` (the number of other rows linked to it),
        ``component_id`` (the minimum id in its connected component) and ``kept`` (whether
        ``vec_id`` equals ``component_id``).
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must lie in [-1, 1]")
    epsilon = math.sqrt(2 - 2 * threshold) + _TOLERANCE

    def find_links(tile: pa.Table) -> pa.Table:
        return pa.concat_tables(_join_tile(tile, threshold, epsilon))

    with temporary_tables(vectors.sparkSession) as store:
        rows = _add_fingerprints(vectors)
        nodes = store(_deduplicate_vectors(rows))
        blocks = store(
            _build_grid_blocks(
                nodes, _compute_principal_axes(nodes, axes), epsilon, block_rows
            )
        )
        tiles = _assign_tiles(
            blocks, store(_find_candidate_block_pairs(blocks, axes, epsilon))
        )
        links = store(
            tiles.groupBy("group", "tile").applyInArrow(find_links, LINK_SUMMARY_SCHEMA)
        )
        labelled = assign_components(
            rows.select("vec_id", "fingerprint"), "vec_id", nodes, links, store
        )
        is_kept = F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")
        return checkpoint(labelled.select("vec_id", "n_links", "component_id", is_kept))


def _add_fingerprints(vectors: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` and the blocking key ``group``, which is null for invalid rows."""
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_valid = (
        F.isnotnull("label") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return vectors.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, F.to_json(F.struct("label", F.size("embedding")))).alias(
            "group"
        ),
        fingerprint(F.to_json(F.struct("label", "embedding"))).alias("fingerprint"),
        "embedding",
    )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    grouped = rows.filter(F.isnotnull("group")).groupBy("fingerprint", "group")
    return grouped.agg(
        F.first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("least_id"),
    ).withColumn("node", F.monotonically_increasing_id())


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale as doubles by a power of two, so squares cannot overflow and cosines are unchanged."""
    vectors = np.asarray(vectors, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=-1, keepdims=True))[1])


def _normalise_and_resize(vectors: pa.ListArray, width: int) -> np.ndarray:
    """L2-normalise, then truncate or zero-pad to ``width``. Resizing never increases distances."""
    lengths = vectors.value_lengths().to_numpy()
    resized = np.zeros((len(vectors), width))
    for length in np.unique(lengths):
        mask = lengths == length
        scaled = _rescale_vectors(
            vectors.filter(mask).flatten().to_numpy().reshape(-1, length)
        )
        resized[mask, :length] = (
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        )[:, :width]
    return resized


def _compute_principal_axes(nodes: DataFrame, axes: int) -> np.ndarray:
    """Return the leading principal axes of the unit vectors as columns, zero-padded to ``axes``."""
    width = (
        nodes.select(F.mode(F.size("embedding"), deterministic=True)).first()[0] or 1
    )
    width = min(width, _MAX_PREFIX_DIMS)

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            resized = _normalise_and_resize(batch["embedding"], width)
            augmented = np.column_stack([resized, np.ones(len(resized))])
            total += augmented.T @ augmented
        yield pa.record_batch({"entry": np.arange(total.size), "sum": total.ravel()})

    partial_sums = nodes.select("embedding").mapInArrow(
        accumulate_moments, "entry long, sum double"
    )
    entries = partial_sums.groupBy("entry").agg(F.sum("sum").alias("sum")).toArrow()
    sums = np.zeros((width + 1, width + 1))
    sums.flat[entries["entry"].to_numpy()] = entries["sum"].to_numpy()
    scatter = sums[:-1, :-1] - np.outer(sums[-1, :-1], sums[-1, :-1]) / max(
        sums[-1, -1], 1
    )
    top_axes = np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :axes]
    return np.pad(top_axes, [(0, 0), (0, axes - top_axes.shape[1])])


def _box(low: str, high: str, axes: int) -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points or boxes."""
    return [
        F.array(*[F.min(F.col(low)[axis]) for axis in range(axes)]).alias("low"),
        F.array(*[F.max(F.col(high)[axis]) for axis in range(axes)]).alias("high"),
    ]


def _build_grid_blocks(
    nodes: DataFrame, basis: np.ndarray, epsilon: float, block_rows: int
) -> DataFrame:
    """Sort nodes in grid order and split them into blocks with ``members`` and a bounding box."""
    width, axes = basis.shape

    @F.arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(_normalise_and_resize(vectors, width) @ basis), pa.list_(pa.float64())
        )

    projected = nodes.select(
        "group", "node", "copies", "embedding", project("embedding").alias("at")
    )
    with_cells = projected.withColumn(
        "cell", F.transform("at", lambda x: F.floor(x / epsilon))
    )
    numbered = add_row_number(with_cells, ["group", "cell", "at", "node"], "number")
    block = F.expr(f"(number - 1) DIV {block_rows}").alias("block")
    members = F.sort_array(
        F.collect_list(F.struct("number", "node", "copies", "at", "embedding"))
    )
    aggregates = members.alias("members"), F.sum(F.size("embedding")).alias(
        "components"
    )
    return numbered.groupBy("group", block).agg(*aggregates, *_box("at", "at", axes))


def _find_candidate_block_pairs(
    blocks: DataFrame, axes: int, epsilon: float
) -> DataFrame:
    """Find the block pairs ``(a, b)`` that may contain a link, pruning top-down by bounding box."""
    last_block = blocks.select(F.max("block")).first()[0] or 0
    spans = [1]
    while spans[0] * _FAN_OUT <= last_block:
        spans.insert(0, spans[0] * _FAN_OUT)

    def squared_gap(low: str, high: str) -> Column:
        gaps = F.zip_with(low, high, lambda a, b: F.greatest(a - b, F.lit(0.0)))
        return F.aggregate(gaps, F.lit(0.0), lambda acc, gap: acc + gap * gap)

    root = F.lit(0).cast("long")
    pairs = blocks.select("group", root.alias("a"), root.alias("b")).distinct()
    for span in spans:
        run = F.expr(f"block DIV {span}").alias("run")
        boxes = blocks.groupBy("group", run).agg(*_box("low", "high", axes))
        for side in "ab":
            parent = F.expr(f"run DIV {_FAN_OUT}").alias(side)
            child = F.struct("run", "low", "high").alias(f"in_{side}")
            pairs = join_by_key(
                pairs, boxes.select("group", parent, child), ["group", side]
            )
        squared_distance = squared_gap("in_a.low", "in_b.high") + squared_gap(
            "in_b.low", "in_a.high"
        )
        candidates = pairs.filter(
            F.expr("in_a.run <= in_b.run") & (squared_distance <= epsilon**2)
        )
        # These rows are few and small but expensive to process, so prevent partition coalescing.
        pairs = candidates.selectExpr(
            "group", "in_a.run AS a", "in_b.run AS b"
        ).repartition(get_shuffle_partitions(blocks), "group", "a", "b")
    return pairs


def _assign_tiles(blocks: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per block and ``tile`` that uses it, with ``partners`` at or after that block.

    A tile spans two runs of consecutive blocks. Runs are as long as memory allows while leaving a
    tile for each partition, so a block is shuffled once per run of partners, not once per pair.
    """
    max_block_elements = blocks.select(F.max("components")).first()[0] or 1
    balanced_length = max(
        math.isqrt(pairs.count() // get_shuffle_partitions(pairs)), _MIN_RUN_LENGTH
    )
    run_length = min(balanced_length, max(_MAX_RUN_ELEMENTS // max_block_elements, 1))
    endpoints = pairs.selectExpr(
        "group",
        f"struct(a DIV {run_length} AS a, b DIV {run_length} AS b) AS tile",
        "inline(array(struct(a AS block, b AS partner), struct(b AS block, NULL AS partner)))",
    )
    tile_blocks = endpoints.groupBy("group", "tile", "block").agg(
        F.collect_list("partner").alias("partners")
    )
    # Blocks are far larger in memory than on disk, so force a sort-merge join to avoid a broadcast.
    members = blocks.select("group", "block", "members").hint("merge")
    tiles = join_by_key(tile_blocks, members, ["group", "block"])
    return tiles.repartition(get_shuffle_partitions(pairs), "group", "tile")


def _join_tile(tile: pa.Table, threshold: float, epsilon: float) -> Iterator[pa.Table]:
    """Join each block in a tile with its ``partners``, which may include the block itself."""
    blocks = dict(zip(tile["block"].to_pylist(), tile["members"]))
    for block_id, partners in zip(blocks, tile["partners"].to_pylist()):
        for partner in partners:
            members = pa.concat_arrays(
                [blocks[block].values for block in sorted({block_id, partner})]
            )
            projections, vectors = (
                members.field(name).flatten().to_numpy().reshape(len(members), -1)
                for name in ("at", "embedding")
            )
            left = range(len(blocks[block_id]))
            right = range(len(left), len(members)) or left
            links = _join_intervals(
                projections, _rescale_vectors(vectors), left, right, threshold, epsilon
            )
            nodes = members.field("node").to_numpy()
            copies = members.field("copies").to_numpy()
            yield summarise_links(nodes, copies, list(links))


def _join_intervals(
    projections: np.ndarray,
    vectors: np.ndarray,
    a: range,
    b: range,
    threshold: float,
    epsilon: float,
) -> Iterator[np.ndarray]:
    """Yield links from rows in interval ``a`` to later rows in ``b``, as 2 x N index arrays."""
    slice_a = slice(a.start, a.stop)
    slice_b = slice(b.start, b.stop)
    gap_above = projections[slice_a].min(axis=0) - projections[slice_b].max(axis=0)
    gap_below = projections[slice_b].min(axis=0) - projections[slice_a].max(axis=0)
    if (
        a.start >= b.stop
        or np.linalg.norm(np.maximum(gap_above, gap_below).clip(0)) > epsilon
    ):
        return
    if max(len(a), len(b)) > _LEAF_ROWS:
        longer = max(a, b, key=len)
        for half in longer[: len(longer) // 2], longer[len(longer) // 2 :]:
            intervals = (half, b) if len(a) >= len(b) else (a, half)
            yield from _join_intervals(
                projections, vectors, *intervals, threshold, epsilon
            )
        return
    squared_norms = np.outer(
        np.square(vectors[slice_a]).sum(axis=1), np.square(vectors[slice_b]).sum(axis=1)
    )
    rows, columns = np.nonzero(
        vectors[slice_a] @ vectors[slice_b].T / np.sqrt(squared_norms) >= threshold
    )
    pairs = np.stack([rows + a.start, columns + b.start])
    yield pairs[:, pairs[0] < pairs[1]]

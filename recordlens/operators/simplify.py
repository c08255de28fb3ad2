"""Simplify a polygon layer while preserving shared borders.

The layer is split into ``borders``, whose endpoints are always kept. Interior points are weighted
by effective area, the area lost by removing them (Visvalingam and Whyatt, Line generalisation by
repeated elimination of points, 1993), and a single cutoff is applied to the whole layer.

Points are ranked by descending weight, with ties broken by ``x`` and ``y``.
"""

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from recordlens.functions.arrays import consecutive_pairs
from recordlens.functions.geometry import (
    envelope,
    is_on_edge,
    point,
    ray_crosses_edge,
    ring_area,
)
from recordlens.operators.borders import (
    BORDER_POINT_COLUMNS,
    explode_to_rings,
    layer_borders,
)
from recordlens.operators.cleaning import compute_once
from recordlens.operators.ordering import get_row_at_rank
from recordlens.operators.overlay import join_points_to_boxes
from recordlens.operators.rings import RING_KEY, VERTEX_COLUMNS, explode_rings
from recordlens.operators.task_helpers import compute_visvalingam_weights
from recordlens.sources.scratch import checkpoint

_MIN_RING_VERTICES = 3
_BINS_PER_DOUBLING = 32
_POINTS_PER_TASK = 20_000


def simplify(layer: DataFrame, name: str, keep_share: float) -> DataFrame:
    """Return the border endpoints and the top ``keep_share`` of the other vertices by weight.

    No ring is dropped. A ring that would have fewer than three vertices keeps its top three, and so
    do the rings that share those vertices. Closing points are omitted.
    """
    candidates = _select_candidate_points(
        *_compute_weights_and_cutoff(layer, name, keep_share, smoothing=0.0)
    )
    selected = candidates.where(F.col("makes_cut") | F.col("makes_triangle"))
    return _expand_to_ring_vertices(selected, VERTEX_COLUMNS)


def simplify_and_repair(
    layer: DataFrame, name: str, keep_share: float, smoothing: float = 0.7
) -> DataFrame:
    """Simplify a layer for display, like ``simplify``, and repair its topology.

    ``smoothing`` (0 to 1) reduces the weight of sharp corners. A ring whose area is below the
    cutoff weight may be dropped, unless it is the largest in its shape. Points are then added back,
    flagged as ``restored``, until no borders cross and no island or hole has changed sides.
    """
    borders, cutoff = _compute_weights_and_cutoff(layer, name, keep_share, smoothing)
    is_protected = F.col("area") >= F.least(F.col("largest"), -cutoff["lightness"])
    selected = (
        _select_candidate_points(borders, cutoff)
        .join(_compute_ring_areas(layer, name), RING_KEY)
        .where(F.col("makes_cut") | (F.col("makes_triangle") & is_protected))
    )

    columns = [*VERTEX_COLUMNS, "border", "offset"]
    kept = checkpoint(
        _expand_to_ring_vertices(selected, columns).withColumn("restored", F.lit(False))
    )
    while True:
        valid_vertices = _drop_collapsed_rings(kept)
        points_to_restore = checkpoint(_find_points_to_restore(borders, valid_vertices))
        if points_to_restore.isEmpty():
            return valid_vertices.select(*VERTEX_COLUMNS, "restored")
        restored = _expand_to_ring_vertices(points_to_restore, columns).withColumn(
            "restored", F.lit(True)
        )
        kept = checkpoint(kept.unionByName(restored))


def _compute_weights_and_cutoff(
    layer: DataFrame, name: str, keep_share: float, smoothing: float
) -> tuple[DataFrame, Column]:
    """Return the borders with point ``weights`` (infinite at endpoints), and the rank cutoff."""
    if not 0 <= keep_share <= 1:
        raise ValueError(f"keep_share must lie between 0 and 1, not {keep_share}")

    @F.pandas_udf("array<double>")
    def weights_udf(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series(
            compute_visvalingam_weights(x.tolist(), y.tolist(), smoothing)
            for x, y in zip(xs, ys)
        )

    observation = Observation()
    removable_count = F.sum(F.size("xs") - 2).alias("removable")
    weighted = layer_borders(layer, name).withColumn("weights", weights_udf("xs", "ys"))
    borders = checkpoint(weighted.observe(observation, removable_count))
    keep_count = math.ceil(
        Decimal(str(keep_share)) * (observation.get["removable"] or 0)
    )
    return borders, _compute_rank_cutoff(borders, keep_count)


def _rank(weight: Column, x: Column, y: Column) -> Column:
    return F.struct((-weight).alias("lightness"), x.alias("x"), y.alias("y"))


def _points(borders: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode borders into points, with ``keep_cols``, ``offset``, ``x``, ``y`` and ``weight``."""
    points = F.posexplode(F.arrays_zip("xs", "ys", "weights")).alias("offset", "point")
    exploded = borders.select(*keep_cols, points).select(
        *keep_cols, "offset", "point.*"
    )
    return exploded.toDF(*keep_cols, "offset", "x", "y", "weight")


def _compute_rank_cutoff(borders: DataFrame, keep_count: int) -> Column:
    """Return the sort key of the last of the top ``keep_count`` removable points.

    For a large ``keep_count``, a histogram of the weights locates the bin containing that point, so
    only that bin is sorted. Bins are logarithmic: under 70,000 cover the whole range of doubles.
    """
    if not keep_count:
        return _rank(*[F.lit(math.inf)] * 3)
    removable = (
        _points(borders).where(F.col("weight") < math.inf).select("weight", "x", "y")
    )
    if keep_count > _POINTS_PER_TASK:
        weight_bin = F.coalesce(
            F.rint(F.log2("weight") * _BINS_PER_DOUBLING), F.lit(-math.inf)
        )
        for bin_id, count in sorted(
            removable.groupBy(weight_bin).count().collect(), reverse=True
        ):
            if keep_count <= count:
                removable = removable.where(weight_bin == bin_id)
                break
            keep_count -= count
    return _rank(
        *map(
            F.lit, get_row_at_rank(removable, [F.desc("weight"), "x", "y"], keep_count)
        )
    )


def _select_candidate_points(borders: DataFrame, cutoff: Column) -> DataFrame:
    """Return the points that may be kept, once per ring, with flags for the criteria they meet.

    ``makes_cut`` marks points within the layer-wide cutoff, and ``makes_triangle`` the top three in
    a ring. Every ring has a border endpoint, so only the top two interior points of each border can
    qualify for the latter.
    """
    sort_key = _rank(F.col("weight"), F.col("x"), F.col("y"))
    endpoints_and_top_two = F.slice(F.sort_array("weights", asc=False), 1, 4)
    with_threshold = borders.withColumn("limit", F.array_min(endpoints_and_top_two))
    points = _points(with_threshold, "border", "uses", "limit").withColumn(
        "makes_cut", sort_key <= cutoff
    )
    candidates = points.where(F.col("makes_cut") | (F.col("weight") >= F.col("limit")))
    rank_in_ring = F.row_number().over(
        Window.partitionBy(RING_KEY).orderBy(F.desc("weight"), "x", "y")
    )
    return explode_to_rings(candidates).withColumn(
        "makes_triangle", rank_in_ring <= _MIN_RING_VERTICES
    )


def _expand_to_ring_vertices(points: DataFrame, columns: list[str]) -> DataFrame:
    """Expand border points to deduplicated ring vertices, partitioned by shape for assembly."""
    return (
        explode_to_rings(points.select(BORDER_POINT_COLUMNS))
        .select(columns)
        .repartition("shape")
        .distinct()
    )


def _compute_ring_areas(layer: DataFrame, name: str) -> DataFrame:
    """Return each ring's ``area`` and the ``largest`` ring area in its shape."""
    areas = explode_rings(layer, name).select(
        *RING_KEY, ring_area(F.col("points")).alias("area")
    )
    return areas.withColumn("largest", F.max("area").over(Window.partitionBy("shape")))


def _drop_collapsed_rings(kept: DataFrame) -> DataFrame:
    """Drop rings with fewer than three vertices, and polygons whose exterior ring has fewer."""
    exterior_size = F.count_if(F.col("ring") == 1).over(
        Window.partitionBy("shape", "polygon")
    )
    ring_size = F.count("*").over(Window.partitionBy(RING_KEY))
    with_counts = kept.withColumn("in_outline", exterior_size).withColumn(
        "in_ring", ring_size
    )
    return with_counts.where(
        F.least("in_outline", "in_ring") >= _MIN_RING_VERTICES
    ).select(kept.columns)


def _find_replaced_segments(borders: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return each border segment that was replaced by a single edge, with its bounding box.

    ``path`` and ``weights`` cover the original points, including both endpoints. ``start`` is the
    offset of the first point.
    """
    kept_offsets = vertices.groupBy("border").agg(
        F.collect_set("offset").alias("offsets")
    )
    offsets = F.sort_array(
        F.array_union("offsets", F.array(F.lit(0), F.size("xs") - 1))
    )
    edges = borders.join(kept_offsets, "border").select(
        "*", F.inline(consecutive_pairs(offsets))
    )

    def slice_segment(array_col: str) -> Column:
        return F.slice(array_col, F.col("a") + 1, F.col("b") - F.col("a") + 1)

    segments = edges.where(F.col("b") - F.col("a") > 1).select(
        "border",
        "uses",
        F.col("a").alias("start"),
        F.arrays_zip(
            slice_segment("xs").alias("x"), slice_segment("ys").alias("y")
        ).alias("path"),
        slice_segment("weights").alias("weights"),
    )
    return compute_once(segments, **envelope(F.col("path")))


def _find_points_to_restore(borders: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return the highest-weight dropped point of each simplified edge that violates the topology.

    An edge is a violation if another remaining vertex lies on it, or between it and the path it
    replaced. Without violations, the layer has its original topology (Saalfeld, Topologically
    consistent line simplification with the Douglas-Peucker algorithm, 1999).
    """
    vertex = point("x", "y")
    first = F.element_at("path", 1)
    last = F.element_at("path", -1)
    crossed_edges = F.filter(
        consecutive_pairs(F.array_append("path", first)),
        lambda edge: ray_crosses_edge(vertex, edge["a"], edge["b"]),
    )
    is_enclosed = (F.size(crossed_edges) % 2 == 1) | is_on_edge(vertex, first, last)

    candidates = join_points_to_boxes(
        vertices.select("x", "y").distinct(), _find_replaced_segments(borders, vertices)
    )
    dropped_weights = F.slice("weights", 2, F.size("weights") - 2)
    max_weight_index = F.array_position(
        dropped_weights, F.array_max(dropped_weights)
    ).cast("int")
    return candidates.where(~vertex.isin(first, last) & is_enclosed).select(
        "border",
        "uses",
        (F.col("start") + max_weight_index).alias("offset"),
        *[F.get("path", max_weight_index)[axis].alias(axis) for axis in "xy"],
    )

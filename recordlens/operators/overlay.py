"""Spatial joins of ``x``, ``y`` points, implemented as equi-joins for when both sides are large."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.arrays import consecutive_pairs
from recordlens.functions.geometry import envelope, is_on_edge, point, ray_crosses_edge
from recordlens.operators.cleaning import compute_once
from recordlens.operators.joins import join_lookup
from recordlens.operators.quadtree import CELL_KEY, CELL_GROWTH, Quadtrees, cell_index
from recordlens.operators.rings import RING_KEY, explode_rings
from recordlens.sources.scratch import checkpoint

_MIN_EXTENT = 1e-9
_HOT_CELL_THRESHOLD = 1000


def join_points_to_boxes(
    points: DataFrame, boxes: DataFrame, crowd: int | None = None
) -> DataFrame:
    """Join each point to every box (``min_x`` to ``max_y``) that contains it, boundary included.

    Uses a multi-level grid index, in which each box is indexed in the few cells it overlaps at the
    level matching its size. This keeps large boxes from exploding into many cells, and small boxes
    from concentrating in one.

    Args:
        crowd: Hot cell threshold. If set, ``points`` must be materialized. A cell with more points
            than this, and more than its share of a task, is split by a quadtree.
    """
    width, height = (F.col(f"max_{axis}") - F.col(f"min_{axis}") for axis in "xy")
    extent = F.greatest(width, height, F.lit(_MIN_EXTENT))
    boxes_with_level = boxes.withColumn(
        "_grid", F.rint(F.log(CELL_GROWTH, extent)).cast("long")
    )
    box_cells = boxes_with_level.withColumn(
        "_column", F.explode(F.sequence(cell_index("min_x"), cell_index("max_x")))
    ).withColumn(
        "_row", F.explode(F.sequence(cell_index("min_y"), cell_index("max_y")))
    )

    # Safe to collect: the floating-point range allows only a few hundred grid levels.
    grid_levels = sorted(boxes_with_level.agg(F.collect_set("_grid")).first()[0])
    point_cells = points.withColumn(
        "_grid", F.explode(F.lit(grid_levels).cast("array<long>"))
    ).withColumns({"_column": cell_index("x"), "_row": cell_index("y")})
    join_keys = CELL_KEY
    if crowd and (quadtrees := Quadtrees.grow(points, grid_levels, crowd)):
        point_cells = quadtrees.place_points(point_cells)
        box_cells = quadtrees.place_boxes(box_cells)
        join_keys = [*CELL_KEY, "_part"]
    within_x, within_y = (
        F.col(a).between(F.col(f"min_{a}"), F.col(f"max_{a}")) for a in "xy"
    )
    return (
        point_cells.join(box_cells.hint("merge"), join_keys)
        .filter(within_x & within_y)
        .drop(*join_keys)
    )


def locate_points(
    points: DataFrame, key: str, layer: DataFrame, name_col: str
) -> DataFrame:
    """Add the ``name_col`` of the shape containing each point, or null. ``key`` must be unique.

    A point in a hole is outside. A point exactly on a ring is assigned the smallest name among the
    shapes it touches.

    Rings are split into horizontal bands, and each point is ray cast only against the edges in its
    band. This keeps rings with many edges and points fast, and distributes them across tasks.
    """

    def band_index(y: Column) -> Column:
        return F.floor((y - F.col("min_y")) / F.col("band_height"))

    rings = compute_once(
        explode_rings(layer, name_col),
        **envelope(F.col("points")),
        band_height=_band_height("points"),
    )
    points = checkpoint(points)
    candidates = join_points_to_boxes(
        points.select(key, "x", "y"), rings.drop("points"), _HOT_CELL_THRESHOLD
    ).select(
        key,
        point("x", "y").alias("spot"),
        *RING_KEY,
        band_index(F.col("y")).alias("band"),
    )
    edge_bands = F.sequence(band_index(F.col("a.y")), band_index(F.col("b.y")))
    edges = rings.select("*", F.inline(consecutive_pairs("points"))).select(
        *RING_KEY, "a", "b", F.explode(edge_bands).alias("band")
    )

    point_and_edge = F.col("spot"), F.col("a"), F.col("b")
    intersections = (
        candidates.join(edges.hint("merge"), [*RING_KEY, "band"])
        .withColumns(
            {
                "crosses": ray_crosses_edge(*point_and_edge),
                "touches": is_on_edge(*point_and_edge),
            }
        )
        .filter(F.col("crosses") | F.col("touches"))
    )
    return join_lookup(
        points,
        _find_containing_shapes(intersections, key).withColumnRenamed(
            "shape", name_col
        ),
        key,
    )


def _band_height(ring_col: str) -> Column:
    """Return four times the mean height of a ring's edges, so that few edges span several bands."""
    edge_heights = F.transform(
        consecutive_pairs(F.col(ring_col)["y"]),
        lambda pair: F.abs(pair["b"] - pair["a"]),
    )
    total_height = F.aggregate(
        edge_heights, F.lit(0.0), lambda acc, height: acc + height
    )
    return F.greatest(4 * total_height / F.size(ring_col), F.lit(_MIN_EXTENT))


def _find_containing_shapes(intersections: DataFrame, key: str) -> DataFrame:
    """Resolve each point's ``shape`` from the edges it touches or its ray crosses (even-odd rule)."""
    by_ring = (
        intersections.repartition(key)
        .groupBy(key, *RING_KEY)
        .agg(
            (F.count_if("crosses") % 2 == 1).alias("inside"),
            F.max("touches").alias("touches"),
        )
    )
    in_exterior_ring_only = F.max(F.when(F.col("inside"), F.col("ring"))) == 1
    by_polygon = by_ring.groupBy(key, "shape", "polygon").agg(
        in_exterior_ring_only.alias("inside"), F.max("touches").alias("touches")
    )
    touching_shape, containing_shape = (
        F.min(F.when(F.col(flag), F.col("shape"))) for flag in ("touches", "inside")
    )
    return by_polygon.groupBy(key).agg(
        F.coalesce(touching_shape, containing_shape).alias("shape")
    )

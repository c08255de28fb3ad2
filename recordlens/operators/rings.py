"""Explode a polygon layer into ring and vertex rows, and reassemble it.

A layer is a DataFrame with a unique name column and a ``geometry``. Its components are keyed by
``shape`` (the name) and the 1-based indexes ``polygon``, ``ring`` and ``position``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.arrays import combinations, consecutive_pairs
from recordlens.functions.geometry import point

RING_KEY = ["shape", "polygon", "ring"]
VERTEX_COLUMNS = [*RING_KEY, "position", "x", "y"]


def explode_with_position(
    df: DataFrame,
    keep_cols: Sequence[str],
    array_col: Column | str,
    position_col: str,
    item_col: str,
) -> DataFrame:
    """Explode an array into one row per element, with ``keep_cols`` and a 1-based position."""
    exploded = df.select(
        *keep_cols, F.posexplode(array_col).alias(position_col, item_col)
    )
    return exploded.withColumn(position_col, F.col(position_col) + 1)


def explode_rings(layer: DataFrame, name_col: str) -> DataFrame:
    """Return one row per ring, with its ``points``."""
    shapes = layer.select(F.col(name_col).alias("shape"), "geometry")
    polygons = explode_with_position(shapes, ["shape"], "geometry", "polygon", "rings")
    return explode_with_position(
        polygons, ["shape", "polygon"], "rings", "ring", "points"
    )


def explode_vertices(layer: DataFrame, name_col: str) -> DataFrame:
    """Return one row per vertex, including each ring's closing point."""
    points = explode_with_position(
        explode_rings(layer, name_col), RING_KEY, "points", "position", "point"
    )
    return points.select(*RING_KEY, "position", "point.*")


def _collect_ordered(position_col: str, item: Column) -> Column:
    """Aggregate items into an array ordered by position. They all come from one layer row."""
    return F.sort_array(F.collect_list(F.struct(position_col, item.alias("item"))))[
        "item"
    ]


def assemble_layer(vertices: DataFrame, name_col: str) -> DataFrame:
    """Build a layer with closed rings from vertices that have no closing points."""
    points = _collect_ordered("position", point("x", "y"))
    rings = (
        vertices.repartition("shape")
        .groupBy(RING_KEY)
        .agg(F.concat(points, F.slice(points, 1, 1)).alias("points"))
    )
    polygons = rings.groupBy("shape", "polygon").agg(
        _collect_ordered("ring", F.col("points")).alias("rings")
    )
    shapes = polygons.groupBy("shape").agg(
        _collect_ordered("polygon", F.col("rings")).alias("geometry")
    )
    return shapes.withColumnRenamed("shape", name_col)


def find_shared_borders(layer: DataFrame, name_col: str) -> DataFrame:
    """Find shape pairs ``a`` < ``b`` that share edges, with total ``segments`` and ``length``.

    If shapes don't overlap, an edge has at most one shape on each side, so grouping by edge finds
    all neighbours without comparing shapes pairwise.
    """
    edges = explode_rings(layer, name_col).select(
        "shape", F.inline(consecutive_pairs("points"))
    )
    start = F.least("a", "b")
    end = F.greatest("a", "b")
    segments = edges.select("shape", start["x"], start["y"], end["x"], end["y"]).toDF(
        "shape", "x1", "y1", "x2", "y2"
    )
    shapes_by_segment = segments.groupBy("x1", "y1", "x2", "y2").agg(
        F.sort_array(F.collect_set("shape")).alias("shapes")
    )
    length = F.hypot(F.col("x2") - F.col("x1"), F.col("y2") - F.col("y1"))
    borders = shapes_by_segment.groupBy("shapes").agg(
        F.count("*").alias("segments"), F.sum(length).alias("length")
    )
    pairs = borders.select("*", F.inline(combinations("shapes")))
    return pairs.groupBy("a", "b").agg(
        *[F.sum(c).alias(c) for c in ("segments", "length")]
    )

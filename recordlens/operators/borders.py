"""Decompose the rings of a polygon layer into shared borders (topological arcs).

A vertex is an *anchor* if it is a junction, meaning it has more than two neighbours in the layer,
or if it is the minimum vertex of a ring without junctions. A *border* runs from one anchor to the
next. A border shared by two rings is stored as one row, so any transformation runs once and applies
to both.

Each border has a ``border`` key, coordinates in ``xs`` and ``ys``, and ``uses``, which locate it
in each ring. Points within a border are identified by a zero-based ``offset``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.arrays import consecutive_pairs
from recordlens.operators.joins import mark_possible_matches
from recordlens.operators.rings import RING_KEY, explode_rings
from recordlens.sources.scratch import checkpoint

BORDER_POINT_COLUMNS = ["border", "uses", "offset", "x", "y"]


def layer_borders(layer: DataFrame, name: str) -> DataFrame:
    """Return one row per distinct border in a layer."""
    rings = explode_rings(layer, name).select(
        *RING_KEY,
        F.col("points.x").alias("xs"),
        F.col("points.y").alias("ys"),
        (F.size("points") - 1).alias("size"),
        (F.array_position("points", F.array_min("points")) - 1)
        .cast("int")
        .alias("least"),
    )
    with_junctions = rings.join(_find_junctions(rings), RING_KEY, "left")
    anchors = F.coalesce("junctions", F.array("least"))
    endpoints = F.inline(
        consecutive_pairs(F.concat(anchors, F.slice(anchors, 1, 1)))
    ).alias("start", "end")
    arcs = with_junctions.select("*", endpoints).withColumns(
        {"xs": _slice_ring("xs"), "ys": _slice_ring("ys")}
    )
    # Polygons don't overlap, so a border has at most two uses: one on either side.
    return (
        _canonicalise_direction(arcs)
        .groupBy("border")
        .agg(
            *[F.first(c).alias(c) for c in ("xs", "ys")],
            F.collect_list("use").alias("uses"),
        )
    )


def explode_to_rings(points: DataFrame) -> DataFrame:
    """Explode each border point into one row per ring, with the ring key and its ``position``.

    An anchor ends one border of a ring and starts the next, so it is emitted only as a start point.
    """
    point_uses = points.withColumn("use", F.explode("uses")).filter(
        F.col("offset") != F.col("use.end")
    )
    index = F.pmod(
        F.col("use.origin") + F.col("use.step") * F.col("offset"), F.col("use.size")
    )
    ring_cols = [f"use.{field}" for field in RING_KEY]
    return point_uses.select(*points.columns, *ring_cols, (index + 1).alias("position"))


def _find_junctions(rings: DataFrame) -> DataFrame:
    """Return each ring's zero-based indices of vertices with over two neighbours in the layer."""

    def hash_point(index: Column) -> Column:
        return F.xxhash64(F.get("xs", index), F.get("ys", index))

    index = F.col("place")
    neighbour_hash = hash_point(F.pmod(index - 1, "size")).bitwiseXOR(
        hash_point(index + 1)
    )
    points = rings.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.col("size") - 1))
    ).select(
        *RING_KEY,
        "place",
        F.get("xs", index).alias("x"),
        F.get("ys", index).alias("y"),
        neighbour_hash.alias("neighbours"),
    )
    # A vertex has two neighbours per ring, so it is a junction exactly when those pairs differ.
    point_key = ["x", "y"]
    is_junction = (F.min("neighbours") < F.max("neighbours")).alias("disagree")
    junctions = checkpoint(
        points.groupBy(point_key).agg(is_junction).filter("disagree").select(point_key)
    )
    # Junctions are rare, so prefilter and shuffle only the candidates with their ring and index.
    candidates = mark_possible_matches(
        points, junctions, point_key, "is_likely"
    ).filter("is_likely")
    return (
        candidates.join(junctions, point_key)
        .groupBy(RING_KEY)
        .agg(F.sort_array(F.collect_list("place")).alias("junctions"))
    )


def _slice_ring(coord_col: str) -> Column:
    """Slice a closed ring's coordinates from ``start`` to ``end``, wrapping around if needed."""
    start, end = F.col("start"), F.col("end")
    wrapped = F.concat(
        F.slice(coord_col, start + 1, F.col("size") - start),
        F.slice(coord_col, 1, end + 1),
    )
    return F.when(
        start < end, F.slice(coord_col, start + 1, end - start + 1)
    ).otherwise(wrapped)


def _canonicalise_direction(arcs: DataFrame) -> DataFrame:
    """Orient each arc to start with the smaller of its two end edges, which becomes its key."""

    def build_edge(outer: int, inner: int) -> Column:
        coords = [
            F.element_at(c, index) for index in (outer, inner) for c in ("xs", "ys")
        ]
        return F.struct(
            *[c.alias(name) for c, name in zip(coords, ("x1", "y1", "x2", "y2"))]
        )

    def build_ring_ref(origin: str, step: int, end: Column) -> Column:
        fields = {"origin": F.col(origin), "step": F.lit(step), "end": end}
        return F.struct(
            *RING_KEY, "size", *[value.alias(name) for name, value in fields.items()]
        )

    is_forward = build_edge(1, 2) < build_edge(-1, -2)
    forward = build_ring_ref("start", 1, F.size("xs") - 1)
    backward = build_ring_ref("end", -1, F.lit(0))
    return arcs.select(
        F.least(build_edge(1, 2), build_edge(-1, -2)).alias("border"),
        *[
            F.when(is_forward, F.col(c)).otherwise(F.reverse(c)).alias(c)
            for c in ("xs", "ys")
        ],
        F.when(is_forward, forward).otherwise(backward).alias("use"),
    )

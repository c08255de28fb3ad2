"""Exact DBSCAN clustering of geographic points, without all-pairs comparison in dense areas.

Space is divided into cubes small enough that any two points in a cube are within the radius. A
*dense* cube, which meets the minimum point count by itself, therefore holds only core points of one
cluster and needs no internal distance checks. Only the few points in each sparse cube are compared
with their surroundings. Two dense cubes are connected if any pair of their points is within the
radius. Their bounding boxes or one representative point each usually decide this; otherwise both
are subdivided until it is decided (based on Gan and Tao, DBSCAN Revisited, 2015). The 3D grid needs
no special handling for the poles or the antimeridian.
"""

import math
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import EARTH_RADIUS_KM, great_circle_km
from recordlens.operators.components import connected_components
from recordlens.operators.joins import join_lookup, join_by_key
from recordlens.sources.scratch import Store, checkpoint, temporary_tables

# Margin for rounding errors. Borderline cases are decided by great-circle distance alone.
_DISTANCE_SAFETY_FACTOR = 1.000001
# Boxes with at most this many positions are compared point by point instead of being subdivided.
_SMALL_CUBE_MAX_POSITIONS = 32
_MAX_SUBDIVISIONS = 30


def assign_density_clusters(
    points: DataFrame, key: str, radius_km: float, min_points: int
) -> DataFrame:
    """Add ``role`` and ``cluster`` to materialised points with a unique ``key``, ``lon``, ``lat``.

    A point is ``core`` if at least ``min_points`` points, including itself, lie within the radius.
    Connected core points form a cluster, identified by its smallest core key. A non-core point
    within the radius of a core point is an ``edge`` (border point) of the cluster with the smallest
    ID among those in range. All other points are ``alone`` (noise).
    """
    if not 0.001 <= radius_km <= 1000:
        raise ValueError(f"radius_km must lie between 0.001 and 1000, not {radius_km}")
    with temporary_tables(points.sparkSession) as store:
        grid = _SpatialGrid(points, key, radius_km, store)
        is_dense, other_is_dense = (
            F.col(f"{side}.weight") >= min_points for side in "ab"
        )
        dense_cubes = grid.neighbours.filter(is_dense).filter("a.box = b.box")

        sparse_neighbours = store(
            _find_neighbors(grid, grid.neighbours.filter(~is_dense), other_is_dense)
        )
        neighbour_counts = sparse_neighbours.groupBy("spot", "cube").agg(
            F.sum("weight").alias("weight")
        )
        cores = store(
            join_by_key(grid.spots, dense_cubes.select("a.cube"), "cube", "left_semi")
            .select("spot", "cube")
            .unionByName(
                neighbour_counts.filter(F.col("weight") >= min_points).drop("weight")
            )
        )
        core_neighbours = store(
            join_by_key(sparse_neighbours, cores.toDF("other", "other_cube"), "other")
        )

        edges = join_by_key(core_neighbours, cores.select("spot"), "spot").select(
            "cube", "other_cube"
        )
        dense_pairs = grid.neighbours.filter(is_dense & other_is_dense).filter(
            "a.box < b.box"
        )
        cluster_ids = store(
            _assign_cluster_ids(
                cores, edges.union(_filter_adjacent_cubes(grid, dense_pairs, store))
            )
        )

        core_labels = join_by_key(cores, cluster_ids, "cube").selectExpr(
            "spot", "'core' role", "cluster"
        )
        border_candidates = join_by_key(
            core_neighbours, cluster_ids.toDF("other_cube", "cluster"), "other_cube"
        )
        assignments = (
            core_labels.union(border_candidates.selectExpr("spot", "'edge'", "cluster"))
            .groupBy("spot")
            .agg(F.min("role").alias("role"), F.min("cluster").alias("cluster"))
        )
        position_labels = grid.spots.join(assignments, "spot").select(
            "lon", "lat", "role", "cluster"
        )
        labelled = join_lookup(points, position_labels, ["lon", "lat"]).fillna(
            {"role": "alone"}
        )
        return checkpoint(labelled.select(*points.columns, "role", "cluster"))


class _SpatialGrid:
    """A spatial index that groups points into cubic grid cells.

    Attributes:
        spots: One row per distinct position, with its ``cube``, its point count as ``weight``, and
            the smallest key of those points as its ID, ``spot``.
        neighbours: The ``boxes`` ``a`` and ``b`` of every pair of cubes that may contain points
            within the radius of each other.
    """

    def __init__(
        self, points: DataFrame, key: str, radius_km: float, store: Store
    ) -> None:
        self._radius_km = radius_km
        self._chord = 2 * math.sin(radius_km / EARTH_RADIUS_KM / 2)
        lon, lat = F.radians("lon"), F.radians("lat")
        cartesian = {
            "x": F.cos(lat) * F.cos(lon),
            "y": F.cos(lat) * F.sin(lon),
            "z": F.sin(lat),
        }
        self.spots = store(
            points.groupBy("lon", "lat")
            .agg(F.min(key).alias("spot"), F.count("*").alias("weight"))
            .withColumns(cartesian)
            .withColumn("cube", self._box(0))
        )
        # Points within the radius are at most two cubes apart, so their 2x2x2 blocks are adjacent.
        cubes = store(self.boxes(0))
        block_indices = [self._place(F.col(f"box.low_{axis}"), -1) for axis in "xyz"]
        offsets = F.lit([list(offset) for offset in product((-1, 0, 1), repeat=3)])
        probe_side = cubes.withColumn("step", F.explode(offsets)).select(
            "box",
            *[index + F.col("step")[axis] for axis, index in enumerate(block_indices)],
        )
        lookup_side = cubes.select("box", *block_indices).toDF("b", *"xyz")
        candidate_pairs = probe_side.toDF("a", *"xyz").join(lookup_side, list("xyz"))
        self.neighbours = store(
            candidate_pairs.filter(self.may_touch()).select("a", "b")
        )

    def members(self, level: int, side: str) -> DataFrame:
        """Return each position as a ``<side>_spot`` struct, with its box ID as ``<side>_box``."""
        position = F.struct("spot", "lon", "lat", "weight").alias(f"{side}_spot")
        return self.spots.select(self._box(level).alias(f"{side}_box"), position)

    def boxes(self, level: int) -> DataFrame:
        """Return each non-empty ``box`` at a subdivision level, with bounds and one position."""
        box_ids = {"box": self._box(level), "parent": self._box(level - 1)}
        summary = (
            self.spots.withColumns(box_ids)
            .groupBy("cube", *box_ids)
            .agg(
                F.count("*").alias("spots"),
                F.sum("weight").alias("weight"),
                F.min("spot").alias("spot"),
                *[F.min_by(axis, "spot").alias(axis) for axis in ("lon", "lat")],
                *[F.min(axis).alias(f"low_{axis}") for axis in "xyz"],
                *[F.max(axis).alias(f"high_{axis}") for axis in "xyz"],
            )
        )
        return summary.select(F.struct("*").alias("box"))

    def near_spots(self, pairs: DataFrame, level: int) -> DataFrame:
        """Expand box pairs into one row per ``a_spot`` and ``b_spot`` pair within the radius."""
        for side in "ab":
            keyed = pairs.withColumn(f"{side}_box", F.col(f"{side}.box"))
            pairs = join_by_key(keyed, self.members(level, side), f"{side}_box")
        return pairs.filter(self.are_near("a_spot", "b_spot"))

    def are_near(self, a: str, b: str) -> Column:
        """Check whether the positions in two struct columns are within the radius of each other."""
        coords = [F.col(side)[axis] for side in (a, b) for axis in ("lon", "lat")]
        return great_circle_km(*coords) <= self._radius_km

    def may_touch(self) -> Column:
        """Check whether the bounding boxes ``a`` and ``b`` are within the radius of each other."""
        gap_sql = "greatest(a.low_{0} - b.high_{0}, b.low_{0} - a.high_{0}, 0)"
        gaps = [F.expr(gap_sql.format(axis)) for axis in "xyz"]
        return (
            sum(gap * gap for gap in gaps)
            <= (self._chord * _DISTANCE_SAFETY_FACTOR) ** 2
        )

    def _place(self, coordinate: Column, level: int) -> Column:
        return F.floor(
            coordinate
            / (self._chord / math.sqrt(3) / _DISTANCE_SAFETY_FACTOR)
            * 2.0**level
        )

    def _box(self, level: int) -> Column:
        return F.concat_ws(" ", *[self._place(F.col(axis), level) for axis in "xyz"])


def _find_neighbors(
    grid: _SpatialGrid, pairs: DataFrame, other_is_dense: Column
) -> DataFrame:
    """Pair each ``spot`` in the ``a`` cubes with every ``other`` position within the radius.

    Neighbours in the same dense cube are aggregated under that cube's representative position.
    """
    neighbour_id = (
        F.when(other_is_dense, F.col("b.spot"))
        .otherwise(F.col("b_spot.spot"))
        .alias("other")
    )
    neighbours = grid.near_spots(pairs, 0).select(
        "a_spot.spot", "a.cube", neighbour_id, "b_spot.weight"
    )
    return neighbours.groupBy("spot", "cube", "other").agg(
        F.sum("weight").alias("weight")
    )


def _filter_adjacent_cubes(
    grid: _SpatialGrid, pairs: DataFrame, store: Store
) -> DataFrame:
    """Keep the cube pairs that have at least one pair of points within the radius."""
    pair_key = ["cube", "other_cube"]
    pairs = pairs.withColumns({"cube": F.col("a.cube"), "other_cube": F.col("b.cube")})
    connected = pairs.select(pair_key).limit(0)
    for level in range(_MAX_SUBDIVISIONS + 1):
        matched = pairs.filter(grid.are_near("a", "b")).select(pair_key).distinct()
        unresolved = store(pairs.join(matched, pair_key, "left_anti"))
        connected = connected.union(matched)
        is_small = (F.least("a.spots", "b.spots") <= _SMALL_CUBE_MAX_POSITIONS) | F.lit(
            level == _MAX_SUBDIVISIONS
        )
        connected = connected.union(
            grid.near_spots(unresolved.filter(is_small), level).select(pair_key)
        )
        if (pairs := unresolved.filter(~is_small)).isEmpty():
            break
        children = store(grid.boxes(level + 1)).withColumn(
            "parent", F.col("box.parent")
        )
        for side in "ab":
            parents = pairs.withColumn("parent", F.col(f"{side}.box")).drop(side)
            pairs = parents.join(
                children.withColumnRenamed("box", side), "parent"
            ).drop("parent")
        pairs = store(pairs.filter(grid.may_touch()))
    return store(connected.distinct())


def _assign_cluster_ids(cores: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``cube`` with core points to its ``cluster``, its component's smallest core key."""
    min_cores = cores.groupBy("cube").agg(F.min("spot").alias("spot"))
    components = (
        connected_components(edges.distinct()).drop("size").toDF("cube", "component")
    )
    joined = join_lookup(min_cores, components, "cube")
    with_component = joined.withColumn("component", F.coalesce("component", "cube"))
    cluster_ids = with_component.groupBy("component").agg(
        F.min("spot").alias("cluster")
    )
    return join_lookup(with_component, cluster_ids, "component").select(
        "cube", "cluster"
    )

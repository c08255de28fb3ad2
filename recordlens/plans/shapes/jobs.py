"""Jobs that load, export, simplify and spatially join polygon layers.

A vertex of a layer is identified by its ``town`` and three 1-based indices: the ``polygon`` in the
town, the ``ring`` in the polygon (exterior ring, then holes) and the ``position`` in the ring.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.functions.geometry import all_points, envelope
from recordlens.functions.projection import STATE_PLANE, LambertConic
from recordlens.operators.rings import (
    assemble_layer,
    explode_vertices,
    find_shared_borders,
)
from recordlens.operators.simplify import simplify, simplify_and_repair
from recordlens.operators.sizes import ensure_parallelism
from recordlens.plans.geocoding.index import read_positions
from recordlens.plans.shapes.addresses import (
    find_town_mismatches,
    assign_containing_towns,
)
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.csv_files import layer_to_wkt, layer_from_wkt
from recordlens.sources.geojson import parse_features
from recordlens.sources.outputs import Outputs
from recordlens.sources.scratch import checkpoint
from recordlens.sources.tables import validate_table_schemas, read_table


def load_boundaries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    crs: str = STATE_PLANE.crs,
) -> DataFrame:
    """Load a line-delimited GeoJSON layer of named polygons and quarantine invalid features.

    Valid features are written to ``boundaries``, with the same geometry type as the town layer.
    Invalid ones are written to ``rejected_boundaries``, with their raw text and rejection reason.

    Returns:
        One row per ``line_id`` with its ``status``: ``ok``, ``bad_json``, ``no_name``,
        ``bad_geometry`` or ``bad_ring``. Valid features also have their ``town``, counts of
        ``polygons``, ``rings`` and ``points``, and bounding box (``min_x`` to ``max_y``).
    """
    lines = ensure_parallelism(read_table(spark, input_dir, "boundary_lines"))
    features = checkpoint(parse_features(lines))
    is_ok = F.col("status") == "ok"
    accepted = features.filter(is_ok).select(
        "line_id", "town", "geometry", F.lit(crs).alias("crs")
    )
    rejected = features.filter(~is_ok).selectExpr(
        "line_id", "line_text", "status AS reason"
    )
    Outputs(spark, output_dir).replace_tables(
        boundaries=accepted, rejected_boundaries=rejected
    )

    metrics = {
        "polygons": F.array_size("geometry"),
        "rings": F.array_size(F.flatten("geometry")),
        "points": F.array_size(all_points("geometry")),
        **envelope(all_points("geometry")),
    }
    return features.withColumns(metrics).select("line_id", "status", "town", *metrics)


def town_wkt_round_trip(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    crs: str = STATE_PLANE.crs,
) -> DataFrame:
    """Export the town layer to the CSV output ``towns`` and read it back losslessly.

    Geometries are written as full-precision well-known text (WKT), which any GIS tool can read.

    Returns:
        Every vertex read back, including closing vertices, with its ``x``, ``y`` and ``crs``.
    """
    validate_table_schemas(spark, input_dir, "towns")
    wkt_layer = layer_to_wkt(_read_towns(spark, input_dir)).withColumn(
        "crs", F.lit(crs)
    )
    loaded = layer_from_wkt(
        Outputs(spark, output_dir).replace_csv("towns", wkt_layer), "town"
    )
    vertices = explode_vertices(
        loaded.withColumn("label", F.struct("town", "crs")), "label"
    )
    return vertices.select(
        "shape.town", "polygon", "ring", "position", "x", "y", "shape.crs"
    )


def simplify_towns(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Simplify the town layer to a fraction of its removable vertices, preserving shared borders.

    Border junctions are always retained, along with the vertices that affect the area most. Every
    ring keeps at least a triangle. The layer is written to ``simplified_towns``.

    Returns:
        The retained vertices, with their original indices and their ``x`` and ``y``.
    """
    vertices = checkpoint(
        simplify(read_table(spark, input_dir, "towns"), "town", study.keep_share)
    )
    Outputs(spark, output_dir).replace_table(
        "simplified_towns", assemble_layer(vertices, "town")
    )
    return vertices.withColumnRenamed("shape", "town")


def simplify_with_repair(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Simplify the town layer for publication, smoothing borders and repairing intersections.

    Unlike ``simplify_towns``, this favours gentle bends over spikes and may drop tiny polygons and
    holes, though never a whole town. The layer is written to ``publication_towns``.

    Returns:
        The retained vertices, with their original indices. Vertices added back to prevent border
        intersections are flagged as ``restored``.
    """
    vertices = simplify_and_repair(
        read_table(spark, input_dir, "towns"), "town", study.keep_share
    )
    Outputs(spark, output_dir).replace_table(
        "publication_towns", assemble_layer(vertices, "town")
    )
    return vertices.withColumnRenamed("shape", "town")


def town_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find adjacent towns and the length of each shared border.

    Returns:
        One row per pair with ``town_a`` < ``town_b``, the number of shared ``segments`` and their
        total length, ``border_m``. Towns that touch only at a point are not neighbours.
    """
    borders = find_shared_borders(_read_towns(spark, input_dir), "town")
    return borders.withColumnsRenamed(
        {"a": "town_a", "b": "town_b", "length": "border_m"}
    )


def points_in_towns(
    spark: SparkSession, input_dir: str, projection: LambertConic = STATE_PLANE
) -> DataFrame:
    """Assign each gazetteer point to its containing town with a point-in-polygon join.

    Matching uses only the coordinates, not the address text. A point in a hole is outside the
    polygon, and a point exactly on a border is assigned to the first town by name.

    Returns:
        One row per ``address_key`` with ``x`` and ``y`` in the layer's CRS, and ``town`` or null.
    """
    towns = read_table(spark, input_dir, "towns")
    located = assign_containing_towns(
        read_positions(spark, input_dir), towns, projection
    )
    return located.select("address_key", "x", "y", "town")


def misplaced_addresses(
    spark: SparkSession,
    input_dir: str,
    study: Study = DEFAULT_STUDY,
    projection: LambertConic = STATE_PLANE,
) -> DataFrame:
    """List gazetteer addresses whose coordinates fall outside the town named in the address.

    These are most likely geocoding errors and should be geocoded again.

    Returns:
        ``address_key``, ``lon``, ``lat``, the ``named_town``, and the ``found_town`` or null.
    """
    towns = read_table(spark, input_dir, "towns")
    return find_town_mismatches(
        read_positions(spark, input_dir), towns, projection, study
    )


def _read_towns(spark: SparkSession, input_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, input_dir, "towns"))

"""Planar geometry on nested array columns.

A geometry is an array of polygons, a polygon is an array of rings (the exterior, then any holes),
and a ring is a closed array of points whose last point equals its first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from recordlens.functions.arrays import consecutive_pairs
from recordlens.functions.text import replace_substrings

POINT = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
GEOMETRY = ArrayType(ArrayType(ArrayType(POINT)))


def point(x: Column | str, y: Column | str) -> Column:
    """Build a point struct from two coordinates."""
    return F.named_struct(F.lit("x"), x, F.lit("y"), y)


def all_points(geometry: Column | str) -> Column:
    """Flatten a geometry into an array of points, including each ring's closing point."""
    return F.flatten(F.flatten(geometry))


def envelope(points: Column) -> dict[str, Column]:
    """Return the points' bounding box as columns ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    return {
        "min_x": F.array_min(points["x"]),
        "min_y": F.array_min(points["y"]),
        "max_x": F.array_max(points["x"]),
        "max_y": F.array_max(points["y"]),
    }


def turn(a: Column, b: Column, c: Column) -> Column:
    """Return twice a triangle's signed area, positive if ``c`` is left of the line ``a -> b``."""
    return (b["x"] - a["x"]) * (c["y"] - a["y"]) - (b["y"] - a["y"]) * (c["x"] - a["x"])


def ring_area(ring: Column) -> Column:
    """Compute the area enclosed by a ring, using fan triangulation."""
    fan = F.transform(
        consecutive_pairs(ring), lambda edge: turn(ring[0], edge["a"], edge["b"])
    )
    return F.abs(F.aggregate(fan, F.lit(0.0), lambda acc, area: acc + area)) / 2


def ray_crosses_edge(pt: Column, a: Column, b: Column) -> Column:
    """Test whether a ray cast east from a point crosses an edge, for the even-odd rule."""
    a_above = a["y"] > pt["y"]
    b_above = b["y"] > pt["y"]
    return (a_above != b_above) & ((turn(a, b, pt) > 0) == b_above)


def is_on_edge(pt: Column, a: Column, b: Column) -> Column:
    """Test whether a point lies exactly on the edge from ``a`` to ``b``."""
    within_x, within_y = (
        pt[axis].between(F.least(a[axis], b[axis]), F.greatest(a[axis], b[axis]))
        for axis in "xy"
    )
    return within_x & within_y & (turn(a, b, pt) == 0)


def point_to_wkt(pt: Column) -> Column:
    """Serialize a point as well-known text (WKT)."""
    x, y = (pt[axis].cast("string") for axis in "xy")
    return F.concat(F.lit("POINT ("), x, F.lit(" "), y, F.lit(")"))


# WKT and JSON nest the same way, and Spark converts JSON much faster than it evaluates higher-order
# functions on nested arrays. The next two functions therefore go through JSON by string replacement.


def geometry_to_wkt(geometry: Column | str) -> Column:
    """Serialize a geometry as a WKT MULTIPOLYGON at full coordinate precision."""
    json_to_wkt = {
        "[]": "EMPTY",
        '{"x":': "",
        ',"y":': " ",
        "}": "",
        "[": "(",
        "]": ")",
        ",": ", ",
    }
    return F.concat(
        F.lit("MULTIPOLYGON "), replace_substrings(F.to_json(geometry), json_to_wkt)
    )


def geometry_from_wkt(wkt: Column | str) -> Column:
    """Parse a WKT MULTIPOLYGON into a geometry, or return null if it cannot be parsed."""
    bracketed = replace_substrings(
        wkt, {"MULTIPOLYGON": "", "EMPTY": "[]", "(": "[", ")": "]"}
    )
    json_text = F.regexp_replace(
        bracketed, r"([-+.\w]++) ++([-+.\w]++)", '{"x":$1,"y":$2}'
    )
    return F.from_json(json_text, GEOMETRY)


def wkt_point_count(wkt: Column | str) -> Column:
    """Count the points in a non-empty WKT geometry from the commas that separate them."""
    return F.regexp_count(wkt, F.lit(",")) + 1

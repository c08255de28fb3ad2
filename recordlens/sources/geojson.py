"""Parse named polygons from newline-delimited GeoJSON, which is splittable for parallel reads."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.geometry import GEOMETRY
from recordlens.functions.json_values import (
    parse_json_object,
    get_raw_json,
    get_json_string,
)
from recordlens.operators.cleaning import compute_once

_NUMBER_PATTERN = r"-?[0-9][0-9.eE+-]*+"


def _parse_geometry(feature_col: str) -> Column:
    """Parse a Polygon or MultiPolygon. Return null unless it has non-empty arrays of x/y pairs."""
    geometry_type = get_json_string(feature_col, "$.geometry.type")
    coordinates = get_raw_json(feature_col, "$.geometry.coordinates")
    polygons = F.when(geometry_type == "MultiPolygon", coordinates).when(
        geometry_type == "Polygon", F.concat(F.lit("["), coordinates, F.lit("]"))
    )
    has_invalid_values = coordinates.rlike(r"\[\]|[^\[\],0-9.eE+-]")
    geometry_json = F.regexp_replace(
        polygons, rf"\[({_NUMBER_PATTERN}),({_NUMBER_PATTERN})\]", '{"x":$1,"y":$2}'
    )
    return F.when(~has_invalid_values, F.from_json(geometry_json, GEOMETRY))


def _is_closed(ring: Column) -> Column:
    return (F.size(ring) >= 4) & (F.get(ring, 0) == F.try_element_at(ring, F.lit(-1)))


def parse_features(lines: DataFrame, name_property: str = "TOWN") -> DataFrame:
    """Parse one Feature per row from ``line_text``, adding ``status``, ``town`` and ``geometry``.

    The status is the first match among ``bad_json``, ``no_name``, ``bad_geometry``, ``bad_ring``
    (unclosed or fewer than four points) and ``ok``. The other two columns are null unless ``ok``.
    """
    features = compute_once(lines, feature=parse_json_object("line_text"))
    features = compute_once(
        features,
        town=get_json_string("feature", f"$.properties['{name_property}']"),
        geometry=_parse_geometry("feature"),
    )
    status = (
        F.when(F.isnull("feature"), "bad_json")
        .when(F.isnull("town"), "no_name")
        .when(F.isnull("geometry"), "bad_geometry")
        .when(~F.forall(F.flatten("geometry"), _is_closed), "bad_ring")
        .otherwise("ok")
    )
    validated_cols = [
        F.when(F.col("status") == "ok", F.col(c)).alias(c) for c in ("town", "geometry")
    ]
    return features.withColumn("status", status).select(
        *lines.columns, "status", *validated_cols
    )

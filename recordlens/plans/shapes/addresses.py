"""Spatial joins between gazetteer positions and town polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import split_address
from recordlens.functions.projection import LambertConic
from recordlens.operators.cleaning import compute_once
from recordlens.operators.joins import join_by_key
from recordlens.operators.overlay import locate_points
from recordlens.settings import Study


def assign_containing_towns(
    positions: DataFrame, towns: DataFrame, projection: LambertConic
) -> DataFrame:
    """Add each position's projected ``x`` and ``y`` coordinates and the ``town`` that contains it."""
    x, y = projection.project(F.col("lon"), F.col("lat"))
    return locate_points(
        compute_once(positions, x=x, y=y), "address_key", towns, "town"
    )


def find_town_mismatches(
    positions: DataFrame, towns: DataFrame, projection: LambertConic, study: Study
) -> DataFrame:
    """Return positions whose address names an in-state town but that fall in another town or none."""
    _, town, state = split_address("address_key")
    in_state = positions.filter(state == study.state.upper()).withColumn(
        "named_town", town
    )
    with_known_town = join_by_key(
        in_state, towns.select("town").toDF("named_town"), "named_town", "left_semi"
    )
    located = assign_containing_towns(
        with_known_town, towns, projection
    ).withColumnRenamed("town", "found_town")
    mismatches = located.filter(~F.col("found_town").eqNullSafe(F.col("named_town")))
    return mismatches.select("address_key", "lon", "lat", "named_town", "found_town")

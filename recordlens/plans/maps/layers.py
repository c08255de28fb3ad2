"""Render-ready map layers: coloured markers, town choropleths and per-tile aggregates."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.places import web_mercator_tile
from recordlens.functions.text import lookup_literal
from recordlens.operators.cleaning import union_tables
from recordlens.operators.geocode import compute_bounding_box, filter_geocoded
from recordlens.operators.summaries import top_label, min_max_scale
from recordlens.plans.geocoding.addresses import as_near_as_known
from recordlens.plans.maps.palettes import Palette
from recordlens.plans.maps.points import PointLayer
from recordlens.plans.trades.titles import split_titles
from recordlens.settings import Study

_VIEW_PADDING_DEGREES = 0.006
_MAX_TILE_LATITUDE = 85


def markers(points: DataFrame, layer: PointLayer, palette: Palette) -> DataFrame:
    """Build a marker with ``fill_color`` and ``popup`` for each geocoded point in a layer."""
    has_job_title = "job_title" in points.columns
    color = (
        lookup_literal("job_title", palette.markers)
        if has_job_title
        else F.lit(palette.persons)
    )
    optional_cols = [
        column for column in ("row_id", "job_title") if column in points.columns
    ]
    return filter_geocoded(points).select(
        *optional_cols,
        layer.address,
        "lon",
        "lat",
        color.alias("fill_color"),
        F.col(layer.popup).alias("popup"),
    )


def compute_initial_views(
    layers: Mapping[str, DataFrame], weight: str | None = None
) -> DataFrame:
    """Return the marker count and bounding box of each named point ``layer``."""
    boxes = [
        compute_bounding_box(points, _VIEW_PADDING_DEGREES, weight).select(
            F.lit(name).alias("layer"), "*"
        )
        for name, points in layers.items()
    ]
    return union_tables(*boxes)


def shade_by_count(counts: DataFrame) -> DataFrame:
    """Add each town's ``shade`` from 0 to 1, and flag towns with a null count as ``missing``."""
    return min_max_scale(counts, "number", "shade").withColumn(
        "missing", F.isnull("number")
    )


def color_by_title(top_titles: DataFrame, palette: Palette) -> DataFrame:
    """Return each town with its top job title and that title's ``color``."""
    color = F.coalesce(
        lookup_literal("job_title", palette.towns), F.lit(palette.other_towns)
    )
    return top_titles.select("city", "job_title", color.alias("color"))


def find_color_column(layer: DataFrame) -> str | None:
    """Return the name of the layer's colour column, or ``None`` if it has none."""
    return next(
        (column for column in ("color", "fill_color") if column in layer.columns), None
    )


def legend_color(layer: DataFrame, palette: Palette) -> Column:
    """Return each feature's legend entry: its colour, ``gradient`` if shaded, or ``none``."""
    if column := find_color_column(layer):
        return F.coalesce(column, F.lit("none"))
    return F.when(F.col("missing"), palette.other_towns).otherwise("gradient")


def summarize_tiles(
    ads: DataFrame, positions: DataFrame, study: Study, zooms: Sequence[int]
) -> DataFrame:
    """Compute the ad count, mean position and most common title per zoom level and web map tile."""
    geocoded = as_near_as_known(ads, ["row_id", "job_title"], positions, study)
    tile_x, tile_y = web_mercator_tile(F.col("lon"), F.col("lat"), F.col("zoom"))
    tiled = (
        geocoded.filter(F.abs("lat") <= _MAX_TILE_LATITUDE)
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .withColumns({"tile_x": tile_x, "tile_y": tile_y})
    )

    tile_keys = ["zoom", "tile_x", "tile_y"]
    # An ad counts towards each of its titles, but only its first title row counts as a marker.
    is_marker = F.col("position") == 1
    per_title = (
        split_titles(tiled, study)
        .groupBy(*tile_keys, "job_title")
        .agg(
            F.count("*").alias("n"),
            F.count_if(is_marker).alias("markers"),
            *[
                F.sum(F.when(is_marker, F.col(axis))).alias(axis)
                for axis in ("lon", "lat")
            ],
        )
    )
    return per_title.groupBy(tile_keys).agg(
        F.sum("markers").alias("markers"),
        *[(F.sum(axis) / F.sum("markers")).alias(axis) for axis in ("lon", "lat")],
        top_label("job_title", "n").alias("top_title"),
    )

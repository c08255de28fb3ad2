"""Jobs that build individual map layers.

A ``_points`` job writes a CSV file of points with popups. Addresses missing from the gazetteer keep
their rows with null coordinates, and all others get a small deterministic jitter so that no points
overlap. A ``_markers`` job writes the same file, then reads it back to build markers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.functions.geometry import point, point_to_wkt
from recordlens.functions.places import LON_LAT_CRS
from recordlens.functions.text import fill_template, concat_non_null
from recordlens.operators.geocode import filter_geocoded
from recordlens.operators.jitter import add_noise, compute_jitter_from_extent
from recordlens.plans.geocoding.index import read_positions
from recordlens.plans.inputs import Inputs, read_state
from recordlens.plans.maps import layers
from recordlens.plans.maps.districts import cluster_districts
from recordlens.plans.maps.listings import LISTING_COLUMNS, find_cross_source_listings
from recordlens.plans.maps.palettes import REPORT_PALETTE, SLIDE_PALETTE, Palette
from recordlens.plans.maps.points import (
    AD_POINTS,
    LISTING_POINTS,
    PERSON_POINTS,
    POINT_LAYERS,
    TRADE_POPUP_TEMPLATE,
)
from recordlens.plans.towns.counts import count_ads_per_town
from recordlens.plans.towns.trades import get_top_title_per_town
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.scratch import checkpoint
from recordlens.sources.tables import read_table


def town_listings(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Union one town's directory with its ads that have an address, using full street addresses.

    Duplicates are kept, both within and across sources. Null address parts are rendered as ``NA``.

    Returns:
        ``name``, ``job_title``, ``street_address``, ``year`` and ``source_name``.
    """
    return Inputs(spark, input_dir).town_listings(study).drop("is_ad")


def cross_source_listings(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Find town listings that appear in both the ads and the directory.

    Returns:
        One row per matching ``name_key``, ``address_key`` and ``year``, ignoring case and
        whitespace, with the row counts ``from_ads`` and ``from_listings``.
    """
    return find_cross_source_listings(Inputs(spark, input_dir).town_listings(study))


def listing_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write one town's listings to ``listing_points`` as street-level points with popups.

    Returns:
        The ``town_listings`` rows whose name is non-null and not excluded by the study, with
        ``lon``, ``lat`` and the HTML ``popup``.
    """
    return LISTING_POINTS.publish(
        Inputs(spark, input_dir), Outputs(spark, output_dir), study
    )


def ad_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write one state's ads to ``ad_points`` as town-level points with popups.

    Returns:
        The state's ads whose town is non-null and not excluded by the study, with the geocoded
        ``city_state``, ``lon``, ``lat`` and the HTML ``ma_popup``.
    """
    return AD_POINTS.publish(
        Inputs(spark, input_dir), Outputs(spark, output_dir), study
    )


def person_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write persons with a scanned ad and a state to ``person_points`` as biography points.

    Returns:
        One row per person and ``ad_image`` link, with their biographical fields, the ``lon`` and
        ``lat`` of their ``street_address``, and the HTML ``genealogy_popup``.
    """
    return PERSON_POINTS.publish(
        Inputs(spark, input_dir), Outputs(spark, output_dir), study
    )


def spread_listing_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write one town's listings as point geometries, jittered enough to be visually distinct.

    The jitter is scaled to the extent of the whole layer. The CSV output ``spread_listing_points``
    stores each point as well-known text (WKT) for GIS software.

    Returns:
        One row per geocoded listing: ``name``, ``street_address``, ``popup``, the original ``lon``
        and ``lat``, and the jittered ``x`` and ``y`` with their ``crs``.
    """
    layer = LISTING_POINTS
    points, positions = layer.locate(Inputs(spark, input_dir), study)
    jitter = compute_jitter_from_extent(positions, study.spread_factor)
    with_xy = filter_geocoded(points).withColumns(
        {"x": F.col("lon"), "y": F.col("lat")}
    )
    jittered = add_noise(
        with_xy, {"x": jitter["lon"], "y": jitter["lat"]}, study.seed, layer.key
    )
    with_popups = layer.label(checkpoint(jittered))

    geometry = point_to_wkt(point("x", "y")).alias("geometry")
    crs = F.lit(LON_LAT_CRS).alias("crs")
    output_df = with_popups.select(*LISTING_COLUMNS, "popup", geometry, crs)
    Outputs(spark, output_dir).replace_csv("spread_listing_points", output_df)
    return with_popups.select(
        "name", "street_address", "popup", "lon", "lat", "x", "y", crs
    )


def listing_markers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    palette: Palette = REPORT_PALETTE,
) -> DataFrame:
    """Write the street-level points and build coloured markers with popups from that file.

    Returns:
        One row per geocoded point: ``job_title``, ``street_address``, ``lon``, ``lat``, ``popup``
        and the ``fill_color`` for the unsplit title, or null if it is not in the palette.
    """
    points = listing_points(spark, input_dir, output_dir, study)
    return layers.markers(points, LISTING_POINTS, palette)


def ad_markers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    palette: Palette = SLIDE_PALETTE,
) -> DataFrame:
    """Write the town-level points and build coloured markers with popups from that file.

    Returns:
        One row per geocoded point: ``row_id``, ``job_title``, ``city_state``, ``lon``, ``lat``,
        ``popup`` and the ``fill_color`` for the unsplit title, or null if it is not in the palette.
    """
    return layers.markers(
        ad_points(spark, input_dir, output_dir, study), AD_POINTS, palette
    )


def person_markers(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    palette: Palette = REPORT_PALETTE,
) -> DataFrame:
    """Write the biography points and build single-colour markers with popups from that file.

    Returns:
        One row per geocoded point: ``row_id``, ``street_address``, ``lon``, ``lat``, ``fill_color``
        and ``popup``.
    """
    points = person_points(spark, input_dir, output_dir, study)
    return layers.markers(points, PERSON_POINTS, palette)


def layer_bounds(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the bounding box for the initial view of each point map.

    An axis with zero extent is padded slightly, since a map can't zoom to a zero-width box.

    Returns:
        One row per ``layer``, with its number of ``markers`` and its ``west``, ``south``, ``east``
        and ``north`` bounds before jitter.
    """
    inputs = Inputs(spark, input_dir)
    positions_by_layer = {
        layer.name: layer.positions(inputs, study) for layer in POINT_LAYERS
    }
    return layers.compute_initial_views(positions_by_layer, weight="rows")


def shop_districts(
    spark: SparkSession,
    input_dir: str,
    study: Study = DEFAULT_STUDY,
    radius_m: float = 50.0,
    min_addresses: int = 5,
) -> DataFrame:
    """Cluster the street map's addresses into districts with DBSCAN, and flag isolated addresses.

    An address is a ``core`` if at least ``min_addresses``, itself included, lie within
    ``radius_m``. Connected cores form a district, identified by its first core. An ``edge`` is a
    border point within range of a core, and is assigned to the first such district. Any other
    address is noise, marked ``alone``.

    Returns:
        One row per geocoded ``address_key`` in ``town_listings``: ``lon``, ``lat``, its number of
        ``entries``, its ``role``, its ``district``, and that district's total ``district_entries``.
    """
    inputs = Inputs(spark, input_dir)
    listings = inputs.town_listings(study)
    return cluster_districts(listings, inputs.positions(), radius_m, min_addresses)


def marker_tiles(
    spark: SparkSession,
    input_dir: str,
    study: Study = DEFAULT_STUDY,
    zooms: Sequence[int] = (8, 11),
) -> DataFrame:
    """Aggregate ad markers by web map tile, for layers too large to render point by point.

    Ads are geocoded the same way as in ``geocode_with_fallback``.

    Returns:
        One row per ``zoom``, ``tile_x`` and ``tile_y``: the number of ``markers``, their mean
        ``lon`` and ``lat``, and their most common job title, ``top_title``.
    """
    ads = read_table(spark, input_dir, "ads")
    return layers.summarize_tiles(ads, read_positions(spark, input_dir), study, zooms)


def escaped_popups(
    spark: SparkSession, input_dir: str, missing: str = "unknown"
) -> DataFrame:
    """Build an HTML-escaped popup for every ad, safe to embed in a web page.

    Returns:
        ``row_id`` and the HTML ``popup``, with values escaped and nulls replaced by ``missing``.
    """
    place = F.nullif(concat_non_null("address", "city", "state"), F.lit(""))
    popup = fill_template(
        TRADE_POPUP_TEMPLATE, {"place": place}, missing=missing, escape=True
    )
    return read_table(spark, input_dir, "ads").select("row_id", popup.alias("popup"))


def ads_choropleth(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Scale each town's ad count to a shade between 0 and 1, for a choropleth map.

    Returns:
        One row per ``city``, with its ``number`` of ads and the min-max scaled ``shade``.
        Both are null for a town without ads, which is flagged as ``missing``.
    """
    ads, towns = read_state(spark, input_dir, study)
    return layers.shade_by_count(count_ads_per_town(ads, towns, study))


def title_choropleth(
    spark: SparkSession,
    input_dir: str,
    study: Study = DEFAULT_STUDY,
    palette: Palette = REPORT_PALETTE,
) -> DataFrame:
    """Colour each town by its most common job title, for a choropleth map.

    Returns:
        One row per ``city``, with its top ``job_title`` and a non-null ``color`` from the palette.
    """
    ads, towns = read_state(spark, input_dir, study)
    return layers.color_by_title(get_top_title_per_town(ads, towns, study), palette)

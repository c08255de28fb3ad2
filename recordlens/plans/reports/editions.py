"""Map updates: append new ads, diff two editions, and rebuild layers from published files."""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.operators.cleaning import union_tables
from recordlens.operators.jitter import COPIES, update_duplicate_counts
from recordlens.operators.ordering import add_row_number
from recordlens.plans.maps.layers import legend_color
from recordlens.plans.maps.palettes import REPORT_PALETTE, Palette
from recordlens.plans.maps.points import LISTING_POINTS, PERSON_POINTS, POINT_LAYERS
from recordlens.plans.reports.steps import (
    ReportRun,
    Stored,
    compute_completeness,
    store_marker_layers,
    store_town_layers,
)
from recordlens.plans.towns.counts import filter_state_ads
from recordlens.plans.towns.trades import add_title_counts
from recordlens.session import run_concurrently
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.schemas import AD_FIELDS
from recordlens.sources.scratch import checkpoint, checkpoint_all
from recordlens.sources.sheet_lines import LINE_KEY

# The column displayed on the map for each town file.
_TOWN_VALUE_COLUMNS = {"ads_per_town": "number", "top_title_per_town": "job_title"}


def assign_unused_row_ids(accepted_lines: DataFrame, ads: DataFrame) -> DataFrame:
    """Convert accepted lines to ad rows, assigning the lowest unused positive row IDs in order."""
    candidate_ids = ads.sparkSession.range(
        1, ads.count() + accepted_lines.count() + 1
    ).toDF("row_id")
    unused_ids = add_row_number(
        candidate_ids.join(ads, "row_id", "left_anti"), ["row_id"], "turn"
    )
    numbered = add_row_number(accepted_lines, LINE_KEY, "turn").join(unused_ids, "turn")
    return checkpoint(numbered.select("row_id", *AD_FIELDS.names))


def publish_and_compare(
    base_run: ReportRun, updated_run: ReportRun, town_shapes: DataFrame
) -> DataFrame:
    """Publish the five map files for the base run, then for the updated run, and compare them.

    The updated run differs only in its ``new_ads`` and positions, so both runs share the biography
    map rows and ``town_shapes``, the materialized result of ``simplified_towns``. Place, title and
    listing counts are computed for the base run, then updated incrementally with the new ads.
    """
    persons, person_addresses = checkpoint_all(
        *PERSON_POINTS.contents(base_run.inputs, base_run.study)
    )

    def publish(run: ReportRun, listing_counts: DataFrame) -> Stored:
        """Publish an edition and return each file's towns or addresses with their ``rows`` count."""
        listing_contents = LISTING_POINTS.contents(
            run.inputs, run.study, listing_counts
        )
        geocoded = run.locate_points(
            listing_points=listing_contents, person_points=(persons, person_addresses)
        )
        files = run.map_files(town_shapes, geocoded)
        towns = {
            name: files[name].withColumn("rows", F.lit(1))
            for name in _TOWN_VALUE_COLUMNS
        }
        return towns | {
            name: used_addresses for name, (_, used_addresses) in geocoded.items()
        }

    count_listings = partial(LISTING_POINTS.counted, base_run.inputs, base_run.study)
    base_run, listing_counts = run_concurrently(
        base_run.inputs.spark, [base_run.with_counted_places, count_listings]
    )
    old_values = _values(publish(base_run, listing_counts))

    old_places = base_run.places.select("city", "state", COPIES)
    new_places = filter_state_ads(updated_run.inputs.new_ads, updated_run.study).select(
        "city", "state"
    )
    new_listings = LISTING_POINTS.new_listings(updated_run.inputs, updated_run.study)
    place_counts, listing_counts = checkpoint_all(
        update_duplicate_counts(old_places, new_places),
        update_duplicate_counts(listing_counts, new_listings),
    )
    title_counts = add_title_counts(
        base_run.titles, updated_run.inputs.new_ads, updated_run.study
    )
    published = publish(
        replace(updated_run, places=place_counts, titles=title_counts), listing_counts
    )
    new_values = _values(published).select(
        "output", "key", F.col("value").alias("later")
    )
    is_changed = ~F.col("value").eqNullSafe(F.col("later"))
    compared = old_values.join(new_values, ["output", "key"], "left").groupBy("output")
    base_stats = compared.agg(
        F.sum("rows").alias("rows"),
        F.sum(F.when(is_changed, F.col("rows"))).alias("changed"),
    )
    added = (F.col("row_count") - F.zeroifnull("rows")).alias("added")
    changed = F.zeroifnull("changed").alias("changed")
    summary = compute_completeness(published, weight="rows").join(
        base_stats, "output", "left"
    )
    return summary.select("output", "row_count", added, changed, "missing")


def _values(published: Stored) -> DataFrame:
    """Return the string ``value`` and ``rows`` count per ``output`` and ``key`` (town or address)."""

    def select_key_values(name: str, key: str, value: Column) -> DataFrame:
        values = published[name].select(F.lit(name), key, value, "rows")
        return values.toDF("output", "key", "value", "rows")

    town_values = [
        select_key_values(name, "city", F.col(column).cast("string"))
        for name, column in _TOWN_VALUE_COLUMNS.items()
    ]
    # Adding 0.0 normalizes -0.0 to 0.0.
    position = F.array(F.col("lon") + 0.0, F.col("lat") + 0.0).cast("string")
    point_values = [
        select_key_values(layer.name, "address_key", position) for layer in POINT_LAYERS
    ]
    # Checkpoint the town values, as the next edition overwrites their files. Positions stay materialized.
    return union_tables(checkpoint(union_tables(*town_values)), *point_values)


def rebuild_layers(
    published_dir: str,
    ads: DataFrame,
    towns: DataFrame,
    output_dir: str | None,
    study: Study = DEFAULT_STUDY,
    palette: Palette = REPORT_PALETTE,
) -> DataFrame:
    """Write the town layers from an ad sheet and the marker layers from published point files.

    Nothing is written unless all three point files exist. The point files are never modified.

    Returns:
        One row per feature with its ``layer``, ``label`` and ``color``, plus ``shade`` for towns
        with an ad count, and ``lon`` and ``lat`` for markers.
    """
    spark = ads.sparkSession
    published = Outputs(spark, published_dir)
    outputs = Outputs(spark, output_dir)
    points = {
        layer.name: published.read_csv(layer.name, layer.schema)
        for layer in POINT_LAYERS
    }
    town_step = partial(store_town_layers, outputs, ads, towns, study, palette)
    marker_step = partial(store_marker_layers, outputs, points, palette)
    town_layers, marker_layers = run_concurrently(spark, [town_step, marker_step])

    def select_features(name: str, layer: DataFrame) -> DataFrame:
        numeric_columns = ["shade", "lon", "lat"]
        missing_columns = dict.fromkeys(
            set(numeric_columns) - set(layer.columns), F.lit(None).cast("double")
        )
        return layer.withColumns(missing_columns).select(
            F.lit(name).alias("layer"),
            F.col("city" if name in town_layers else "popup").alias("label"),
            legend_color(layer, palette).alias("color"),
            *numeric_columns,
        )

    return union_tables(
        *[
            select_features(name, layer)
            for name, layer in (town_layers | marker_layers).items()
        ]
    )

"""End-to-end jobs. Each validates its inputs, writes its outputs, and returns a summary of them.

Every output is fully overwritten, so a job is safe to rerun at any time, including after a failure.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.operators.cleaning import union_tables
from recordlens.operators.jitter import COPIES, count_duplicates
from recordlens.operators.sizes import ensure_parallelism
from recordlens.plans.charts import figures
from recordlens.plans.geocoding.jobs import gazetteer_upsert
from recordlens.plans.identities.jobs import linked_records
from recordlens.plans.inputs import Inputs
from recordlens.plans.maps.layers import (
    find_color_column,
    legend_color,
    compute_initial_views,
)
from recordlens.plans.maps.palettes import REPORT_PALETTE, SLIDE_PALETTE, Palette
from recordlens.plans.reports import editions
from recordlens.plans.reports.steps import (
    ReportRun,
    Stored,
    compute_completeness,
    summarise_outputs,
)
from recordlens.plans.sheets.jobs import load_ad_sheets
from recordlens.plans.towns.publishing import simplified_towns
from recordlens.plans.trades.jobs import job_titles
from recordlens.session import run_concurrently
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.scratch import checkpoint
from recordlens.sources.sheet_lines import LINE_KEY, accepted_ads, parse_ad_lines
from recordlens.sources.tables import validate_table_schemas, read_tables

_MAP_INPUTS = ("ads", "people", "listings", "ad_links", "towns", "gazetteer")
# The ad columns required by the town layers.
_AD_COUNT_COLUMNS = ("job_title", "city", "state")


def clean_and_publish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Run the full cleaning pipeline, from raw sheets to five analysis tables and five map files.

    The tables are ``job_titles``, ``linked_records``, ``ages_at_ad``, ``first_marriages`` and
    ``age_summary``. The CSV files are ``ads_per_town``, ``top_title_per_town``, ``listing_points``,
    ``ad_points`` and ``person_points``. Each contains the result of the job with the same name.

    Returns:
        One row per ``output`` with its ``row_count`` and the number of rows whose main value, such
        as an age or a position, is ``missing``.
    """
    validate_table_schemas(spark, input_dir, *_MAP_INPUTS, "name_fixes")
    run = ReportRun(Inputs(spark, input_dir), Outputs(spark, output_dir), study)
    stored = run.together(
        run.map_files,
        run.age_tables,
        lambda: run.tables(
            job_titles=partial(job_titles, spark, input_dir, study),
            linked_records=partial(linked_records, spark, input_dir, study),
        ),
    )
    return compute_completeness(stored)


def exploration_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Write the data for the exploratory report's eight charts.

    The charts show ads by year, town and job title (``ad_year_density``, ``town_frequency``,
    ``title_frequency``, ``title_trends``), and people's ages at advertising and at marriage
    (``age_at_ad_density``, ``marriage_age_density``, ``married_age_curves``,
    ``ad_or_marriage_first``). In this report, the trend axis spans only the years in the data.

    Returns:
        One row per ``chart`` with its ``row_count`` and the number of underlying ``observations``.
    """
    validate_table_schemas(spark, input_dir, "ads", "people")
    run = ReportRun(Inputs(spark, input_dir), Outputs(spark, output_dir), study)
    ads = run.inputs.read("ads")
    stored = run.together(
        partial(run.age_charts, with_comparison=True),
        lambda: run.tables(
            ad_year_density=partial(figures.year_curve, ads),
            town_frequency=partial(figures.town_bars, ads, study),
            title_frequency=partial(figures.title_bars, ads, study),
            title_trends=partial(figures.title_curves, ads, study, span=None),
        ),
    )
    return summarise_outputs(
        stored, "chart", lambda _, chart: {"observations": _count_observations(chart)}
    )


def map_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    palette: Palette = REPORT_PALETTE,
) -> DataFrame:
    """Publish the point files, and write the map report's five layers and their ``marker_bounds``.

    ``ads_choropleth`` and ``title_choropleth`` are written with simplified geometries. The layers
    ``listing_markers``, ``ad_markers`` and ``person_markers`` are built from the published files,
    so that the maps show exactly what readers can download.

    Returns:
        The legend data: the number of ``features`` per ``layer`` and ``color``.
    """
    validate_table_schemas(spark, input_dir, *_MAP_INPUTS)
    run = ReportRun(Inputs(spark, input_dir), Outputs(spark, output_dir), study)
    stored = run.map_layers(palette)
    marker_layers = {
        name: layer for name, layer in stored.items() if "lon" in layer.columns
    }
    run.outputs.replace_table("marker_bounds", compute_initial_views(marker_layers))

    features = [
        layer.select(
            F.lit(name).alias("layer"), legend_color(layer, palette).alias("color")
        )
        for name, layer in stored.items()
    ]
    return (
        union_tables(*features)
        .groupBy("layer", "color")
        .agg(F.count("*").alias("features"))
    )


def slide_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    palette: Palette = SLIDE_PALETTE,
) -> DataFrame:
    """Write the data for the slide deck's six charts and five maps, using the deck's palette.

    The maps are the same as in ``map_report``. The charts are ``ad_year_density``,
    ``title_trends``, ``title_frequency`` (excluding ads without a title), ``age_at_ad_density``,
    ``marriage_age_density`` and ``ad_or_marriage_first``.

    Returns:
        One row per ``figure`` with its ``row_count`` and, if it has a colour column, its ``colors``.
    """
    validate_table_schemas(spark, input_dir, *_MAP_INPUTS)
    run = ReportRun(Inputs(spark, input_dir), Outputs(spark, output_dir), study)
    ads = run.inputs.read("ads")

    def store_ad_charts() -> Stored:
        # Titles and years have low cardinality, so pre-aggregate once for all three charts.
        title_year_counts = checkpoint(
            count_duplicates(ads.select("job_title", "year"))
        )
        return run.tables(
            ad_year_density=partial(figures.year_curve, title_year_counts, COPIES),
            title_frequency=lambda: figures.title_bars(
                title_year_counts, study, COPIES
            ).dropna(),
            title_trends=partial(
                figures.title_curves,
                title_year_counts,
                study,
                figures.YEAR_AXIS,
                COPIES,
            ),
        )

    stored = run.together(
        partial(run.map_layers, palette),
        partial(run.age_charts, with_comparison=False),
        store_ad_charts,
    )
    return summarise_outputs(
        stored, "figure", lambda _, figure: {"colors": _collect_distinct_colors(figure)}
    )


def update_and_republish(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Apply new sheets and geocoder responses to the five map files, and report what changed.

    The CSV files of ``clean_and_publish`` are first published from the existing inputs. They are
    then overwritten, with the valid lines from ``load_ad_sheets`` appended as ads and the positions
    from ``gazetteer_upsert``. Both jobs also write their own outputs, so nothing is silently dropped.

    Returns:
        One row per ``output`` with its new ``row_count`` and the number of rows ``added``, existing
        rows whose count, title or pre-jitter position ``changed``, and rows where it is ``missing``.
    """
    validate_table_schemas(
        spark, input_dir, *_MAP_INPUTS, "ad_lines", "geocoder_replies"
    )
    base_run = ReportRun(
        Inputs(spark, input_dir).with_stored_positions(),
        Outputs(spark, output_dir),
        study,
    )

    def load_new_ads() -> DataFrame:
        lines = load_ad_sheets(spark, input_dir, base_run.outputs.folder)
        return editions.assign_unused_row_ids(
            accepted_ads(lines), base_run.inputs.read("ads")
        )

    def simplify_towns() -> DataFrame:
        return checkpoint(simplified_towns(base_run.inputs.read("towns"), study))

    upsert = partial(gazetteer_upsert, spark, input_dir, base_run.outputs.folder)
    new_ads, gazetteer, town_shapes = run_concurrently(
        spark, [load_new_ads, upsert, simplify_towns]
    )
    updated_inputs = Inputs(
        spark, input_dir, new_ads, gazetteer.select("address_key", "lon", "lat")
    )
    return editions.publish_and_compare(
        base_run, ReportRun(updated_inputs, base_run.outputs, study), town_shapes
    )


def rebuild_maps(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    published_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    palette: Palette = REPORT_PALETTE,
) -> DataFrame:
    """Rebuild the five map layers from previously published point files, without geocoding again.

    Markers come only from the three point files, which are read from the output directory by
    default. Town layers come from the ads and the valid lines of ``ad_lines``, so new ads affect
    the town layers but add no markers.

    Returns:
        One row per feature with its ``layer``, ``label`` and ``color``, plus ``shade`` for towns
        with ads, and the published ``lon`` and ``lat`` for markers.
    """
    validate_table_schemas(spark, input_dir, "ads", "ad_lines", "towns")
    ads, lines, towns = read_tables(spark, input_dir, "ads", "ad_lines", "towns")
    # Parse before deduplicating, so only the columns needed for the counts are shuffled.
    valid_ads = accepted_ads(parse_ad_lines(ensure_parallelism(lines)))
    new_ads = checkpoint(valid_ads.dropDuplicates(LINE_KEY).select(*_AD_COUNT_COLUMNS))
    all_ads = ads.select(*_AD_COUNT_COLUMNS).unionByName(new_ads)
    published_dir = published_dir or output_dir
    return editions.rebuild_layers(
        published_dir, all_ads, towns, output_dir, study, palette
    )


def _count_observations(chart: DataFrame) -> Column:
    """Return an aggregate that counts the observations in a density, bar or scatter chart."""
    if "density" in chart.columns:
        return F.zeroifnull(F.sum(F.when(F.col("i") == 0, F.col("n"))))
    return F.zeroifnull(F.sum("n")) if "n" in chart.columns else F.count("*")


def _collect_distinct_colors(figure: DataFrame) -> Column:
    """Return an aggregate that lists a figure's distinct colours, bounded by the palette size."""
    if column := find_color_column(figure):
        return F.array_join(F.sort_array(F.collect_set(column)), ",")
    return F.lit(None).cast("string")

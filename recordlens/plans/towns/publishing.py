"""CSV exports of the ad count and top title town layers for GIS tools."""

from functools import partial

from pyspark.sql import DataFrame

from recordlens.operators.rings import assemble_layer
from recordlens.operators.simplify import simplify
from recordlens.plans.towns.counts import count_ads_per_town, add_town_geometry
from recordlens.plans.towns.trades import get_top_title_per_town
from recordlens.session import run_concurrently
from recordlens.settings import Study
from recordlens.sources.csv_files import layer_to_wkt, restore_na_names
from recordlens.sources.outputs import Outputs


def simplified_towns(towns: DataFrame, study: Study) -> DataFrame:
    """Simplify the town layer, retaining ``study.keep_share`` of its removable vertices."""
    return assemble_layer(simplify(towns, "town", study.keep_share), "town")


def publish_ad_counts(
    outputs: Outputs,
    ads: DataFrame,
    towns: DataFrame,
    study: Study,
    weight: str | None = None,
) -> DataFrame:
    """Write the ``ads_per_town`` CSV with full-resolution geometries and read it back."""
    return _publish(
        outputs, "ads_per_town", count_ads_per_town(ads, towns, study, weight), towns
    )


def publish_top_titles(
    outputs: Outputs,
    ads: DataFrame,
    towns: DataFrame,
    study: Study,
    simplified_layer: DataFrame | None = None,
    title_counts: DataFrame | None = None,
) -> DataFrame:
    """Write the ``top_title_per_town`` CSV, and write and return the ``top_title_counts`` table.

    To avoid recomputation, pass the result of ``simplified_towns`` as ``simplified_layer`` and the
    result of ``count_titles`` as ``title_counts``.
    """
    top_title_counts = get_top_title_per_town(ads, towns, study, title_counts)
    write_counts = partial(outputs.replace_table, "top_title_counts", top_title_counts)
    get_geometries = (
        partial(simplified_towns, towns, study)
        if simplified_layer is None
        else lambda: simplified_layer
    )
    top_titles, geometries = run_concurrently(
        outputs.spark, [write_counts, get_geometries]
    )
    _publish(outputs, "top_title_per_town", top_titles.drop("n"), geometries)
    return top_titles


def _publish(
    outputs: Outputs, name: str, town_metrics: DataFrame, towns: DataFrame
) -> DataFrame:
    """Write metrics per ``city`` to CSV with WKT geometries and read the result back."""
    stored = outputs.replace_csv(
        name, layer_to_wkt(add_town_geometry(town_metrics, towns))
    )
    return restore_na_names(stored, "city")

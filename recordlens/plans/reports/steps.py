"""Independent pipeline steps shared by the reports, each of which writes one or more outputs."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.operators.cleaning import union_tables
from recordlens.operators.jitter import COPIES
from recordlens.operators.summaries import row_count
from recordlens.plans.charts import figures
from recordlens.plans.inputs import Inputs
from recordlens.plans.lives.ages import (
    compute_ad_ages,
    materialize_ages_and_marriages,
    common_names,
    event_order,
    extract_first_marriages,
    marriage_ages,
)
from recordlens.plans.lives.statistics import medians_and_means
from recordlens.plans.maps import layers
from recordlens.plans.maps.palettes import Palette
from recordlens.plans.maps.points import (
    AD_POINTS,
    POINT_LAYERS,
    LayerContents,
    GeocodedFrames,
    PointLayer,
)
from recordlens.plans.towns.counts import count_ads_per_town, add_town_geometry
from recordlens.plans.towns.publishing import (
    publish_ad_counts,
    publish_top_titles,
    simplified_towns,
)
from recordlens.plans.towns.trades import (
    count_titles_by_place,
    count_titles,
    get_top_title_per_town,
)
from recordlens.session import run_concurrently
from recordlens.settings import Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.scratch import checkpoint

Stored = dict[str, DataFrame]

# For each output of the cleaning job, the column whose null count measures its completeness.
_COMPLETENESS_COLUMNS = {
    "job_titles": "job_title",
    "linked_records": "row_id_y",
    "ages_at_ad": "age_ad",
    "first_marriages": "age_marriage",
    "age_summary": "med_diff",
    "ads_per_town": "number",
    "top_title_per_town": "job_title",
    "listing_points": "lon",
    "ad_points": "lon",
    "person_points": "lon",
}


@dataclass(frozen=True)
class ReportRun:
    """A single report run. Each step returns its outputs by name, as read back from storage.

    Attributes:
        places: Materialized city and state values, whose ``COPIES`` sum to the number of in-state
            ads for each place.
        titles: The result of ``count_titles`` for the state's ads, if already computed.
    """

    inputs: Inputs
    outputs: Outputs
    study: Study
    places: DataFrame | None = None
    titles: DataFrame | None = None

    def with_counted_places(self) -> Self:
        """Return this run with ad counts computed once for both town layers and the state map."""
        if self.places is None:
            ads, _ = self.inputs.state(self.study)
            places = checkpoint(count_titles_by_place(ads, self.study))
            return replace(
                self, places=places, titles=count_titles(ads, self.study, places=places)
            )
        return self

    def together(self, *steps: Callable[[], Stored]) -> Stored:
        """Run steps concurrently and merge their outputs."""
        results = run_concurrently(self.outputs.spark, steps)
        return {name: df for stored in results for name, df in stored.items()}

    def tables(self, **builders: Callable[[], DataFrame]) -> Stored:
        """Build and write Parquet tables concurrently."""

        def store(name: str) -> Stored:
            return {name: self.outputs.replace_table(name, builders[name]())}

        return self.together(*[partial(store, name) for name in builders])

    def age_tables(self) -> Stored:
        """Write the three age tables."""
        people = self.inputs.read("people")
        ages = self.outputs.replace_table(
            "ages_at_ad", compute_ad_ages(people, self.study)
        )
        first_marriages = checkpoint(extract_first_marriages(people, self.study))
        skewed_names = common_names(ages, first_marriages)
        stored = self.tables(
            first_marriages=partial(marriage_ages, ages, first_marriages, skewed_names)
        )
        # A skewed name can produce far more pairs than dates, making it cheaper to rejoin the dates.
        marriages = stored["first_marriages"] if skewed_names.isEmpty() else None
        build_summary = partial(
            medians_and_means, ages, first_marriages, skewed_names, marriages
        )
        return {"ages_at_ad": ages} | stored | self.tables(age_summary=build_summary)

    def age_charts(self, with_comparison: bool) -> Stored:
        """Write the age charts, optionally comparing married people's ages at ad and at marriage."""
        ages, first_marriages = materialize_ages_and_marriages(
            self.inputs.read("people"), self.study
        )
        skewed_names = common_names(ages, first_marriages)
        marriages = marriage_ages(ages, first_marriages, skewed_names).dropna(
            subset=["age_marriage"]
        )
        # Reuse one join for both marriage charts, unless a skewed name has far more pairs than dates.
        checkpointed = checkpoint(marriages) if skewed_names.isEmpty() else None
        marriage_curve = partial(
            figures.marriage_age_curve,
            ages,
            first_marriages,
            skewed_names,
            checkpointed,
        )
        charts = {
            "age_at_ad_density": partial(figures.ad_age_curve, ages),
            "marriage_age_density": marriage_curve,
            "ad_or_marriage_first": partial(
                event_order, marriages if checkpointed is None else checkpointed
            ),
        }
        if with_comparison:
            charts["married_age_curves"] = partial(
                figures.curves_of_married, ages, first_marriages
            )
        return self.tables(**charts)

    def map_files(
        self,
        town_shapes: DataFrame | None = None,
        geocoded: Mapping[str, GeocodedFrames] | None = None,
    ) -> Stored:
        """Write the five map CSV files, reusing ``town_shapes`` and ``geocoded`` if provided.

        A title may equal the CSV null marker, so the top titles come from their table instead.
        """
        ads, towns = self.inputs.state(self.study)
        run = self.with_counted_places()
        title_args = self.outputs, ads, towns, self.study
        count_args = self.outputs, run.places, towns, self.study
        return self.together(
            lambda: {
                "top_title_per_town": publish_top_titles(
                    *title_args, town_shapes, run.titles
                )
            },
            lambda: {"ads_per_town": publish_ad_counts(*count_args, weight=COPIES)},
            partial(run.point_files, geocoded),
        )

    def locate_points(self, **contents: LayerContents) -> dict[str, GeocodedFrames]:
        """Geocode the three point layers, reusing any ``contents`` passed by layer name."""
        inputs = self.inputs.with_stored_positions()
        contents.setdefault(
            AD_POINTS.name, AD_POINTS.contents(inputs, self.study, self.places)
        )
        steps = [
            partial(layer.locate, inputs, self.study, contents.get(layer.name))
            for layer in POINT_LAYERS
        ]
        geocoded = run_concurrently(self.outputs.spark, steps)
        return {layer.name: frames for layer, frames in zip(POINT_LAYERS, geocoded)}

    def point_files(
        self, geocoded: Mapping[str, GeocodedFrames] | None = None
    ) -> Stored:
        """Write the CSV files for the three point layers, reusing ``geocoded`` if provided."""
        geocoded = geocoded or self.locate_points()
        args = self.inputs, self.outputs, self.study
        steps = [
            partial(layer.publish, *args, geocoded[layer.name])
            for layer in POINT_LAYERS
        ]
        published = run_concurrently(self.outputs.spark, steps)
        return {layer.name: points for layer, points in zip(POINT_LAYERS, published)}

    def map_layers(self, palette: Palette) -> Stored:
        """Write the two choropleth layers, and the three marker layers from newly published points."""
        ads, towns = self.inputs.state(self.study)
        run = self.with_counted_places()
        args = self.outputs, ads, towns, self.study, palette
        return self.together(
            partial(store_town_layers, *args, run.places, run.titles),
            lambda: store_marker_layers(self.outputs, run.point_files(), palette),
        )


def store_town_layers(
    outputs: Outputs,
    ads: DataFrame,
    towns: DataFrame,
    study: Study,
    palette: Palette,
    places: DataFrame | None = None,
    titles: DataFrame | None = None,
) -> Stored:
    """Write two choropleths of the simplified towns: shaded by ad count and coloured by top title.

    Passing the ``places`` and ``titles`` of a ``ReportRun`` avoids rescanning the ads to count them.
    """
    town_shapes = checkpoint(simplified_towns(towns, study))
    count_source, weight = (ads, None) if places is None else (places, COPIES)
    shaded = layers.shade_by_count(
        count_ads_per_town(count_source, towns, study, weight)
    )
    colored = layers.color_by_title(
        get_top_title_per_town(ads, towns, study, titles), palette
    )
    return outputs.replace_tables(
        ads_choropleth=add_town_geometry(shaded, town_shapes),
        title_choropleth=add_town_geometry(colored, town_shapes),
    )


def store_marker_layers(outputs: Outputs, points: Stored, palette: Palette) -> Stored:
    """Write a marker layer for each of the three published point files."""

    def store(layer: PointLayer) -> tuple[str, DataFrame]:
        name = f"{layer.subject}_markers"
        markers = layers.markers(points[layer.name], layer, palette)
        # Markers are mostly label text, which zstd compresses much better than Spark's default codec.
        return name, outputs.replace_table(name, markers, codec="zstd")

    return dict(
        run_concurrently(
            outputs.spark, [partial(store, layer) for layer in POINT_LAYERS]
        )
    )


def summarise_outputs(
    stored: Stored,
    name_col: str,
    build_metrics: Callable[[str, DataFrame], Mapping[str, Column]],
    weight: str | None = None,
) -> DataFrame:
    """Return one row per output, including empty ones, with its name, ``row_count`` and metrics.

    The row count is weighted by the ``weight`` column if one is given.
    """
    summaries = [
        df.agg(
            F.lit(name).alias(name_col),
            row_count(weight).alias("row_count"),
            *[
                metric.alias(column)
                for column, metric in build_metrics(name, df).items()
            ],
        )
        for name, df in stored.items()
    ]
    return union_tables(*summaries)


def compute_completeness(stored: Stored, weight: str | None = None) -> DataFrame:
    """Return each ``output``'s ``row_count`` and the number of rows ``missing`` its main value."""
    row_weight = F.col(weight) if weight else F.lit(1)

    def count_missing(name: str, _: DataFrame) -> dict[str, Column]:
        return {
            "missing": F.zeroifnull(
                F.sum(F.when(F.isnull(_COMPLETENESS_COLUMNS[name]), row_weight))
            )
        }

    return summarise_outputs(stored, "output", count_missing, weight)

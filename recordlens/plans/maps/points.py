"""The three point layers: street-level listings, town-level ads, and biographies."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructType

from recordlens.functions.text import (
    fill_template,
    concat_with_default,
    concat_non_null,
    replace_values,
)
from recordlens.operators.cleaning import exclude_values
from recordlens.operators.geocode import (
    count_addresses,
    geocode_with_skew_handling,
    geocode_address_counts,
)
from recordlens.operators.jitter import (
    COPIES,
    add_noise,
    count_duplicates,
    expand_duplicates,
    compute_jitter_from_gaps,
    number_duplicates,
)
from recordlens.operators.joins import join_by_key, mark_possible_matches, salted_join
from recordlens.operators.sizes import ensure_parallelism
from recordlens.plans.inputs import Inputs
from recordlens.plans.lives.ages import fill_ad_dates
from recordlens.plans.maps.listings import (
    LISTING_COLUMNS,
    combine_listings,
    filter_mapped_listings,
)
from recordlens.settings import Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.schemas import build_schema
from recordlens.sources.scratch import checkpoint

# HTML templates for the marker popups.
TRADE_POPUP_TEMPLATE = (
    "<b> {name} </b> <br> {year} <br> {job_title} <br> {place} <br> {source_name}"
)
BIOGRAPHY_POPUP_TEMPLATE = (
    "<b> {name} </b> <br> Birth Date:  {birth_date} <br> Parents:  {father}  and  {mother} "
    "<br> Spouse:  {spouse} <br> Marriage Date:  {marriage_date} <br> Address:  {place} "
    "<br> Death Date:  {death_date} <br><img src= {ad_image}  width = '200'>"
)

_NUMERIC_COLUMN_TYPES = {
    "row_id": LongType(),
    "year": IntegerType(),
    "lon": DoubleType(),
    "lat": DoubleType(),
}

# A layer's (rows, address counts), before and after geocoding respectively.
LayerContents = tuple[DataFrame, DataFrame]
GeocodedFrames = tuple[DataFrame, DataFrame]


class PointLayer(ABC):
    """Base class for point layers, with shared logic to geocode, jitter and write them.

    Attributes:
        subject: The entity that each point represents.
        key: The columns that uniquely identify a row, so that each row gets its own jitter.
        address: The column to geocode.
        popup: The name of the popup column.
        template: The popup template, in which ``{place}`` is the address.
        schema: The schema of the output file.
    """

    subject: str
    key: tuple[str, ...]
    address: str
    popup: str
    template: str
    schema: StructType

    @property
    def name(self) -> str:
        """The layer's output name."""
        return f"{self.subject}_points"

    @abstractmethod
    def contents(self, inputs: Inputs, study: Study) -> LayerContents:
        """Return the layer's rows, without coordinates or popups, and their address counts."""

    @abstractmethod
    def addresses(self, inputs: Inputs, study: Study) -> DataFrame:
        """Return the layer's address counts without building the full rows."""

    def positions(self, inputs: Inputs, study: Study) -> DataFrame:
        """Return the layer's geocoded address counts."""
        return geocode_address_counts(self.addresses(inputs, study), inputs.positions())

    def locate(
        self, inputs: Inputs, study: Study, contents: LayerContents | None = None
    ) -> GeocodedFrames:
        """Return the rows with ``lon`` and ``lat``, and the checkpointed geocoded address counts.

        Pass ``contents`` to reuse the layer's precomputed contents.
        """
        rows, address_counts = contents or self.contents(inputs, study)
        positions = checkpoint(
            geocode_address_counts(address_counts, inputs.positions())
        )
        return geocode_with_skew_handling(rows, self.address, positions), positions

    def label(self, df: DataFrame) -> DataFrame:
        """Add the popup column. It duplicates most of the row, so add it after all shuffles."""
        return df.withColumn(
            self.popup, fill_template(self.template, {"place": self.address})
        )

    def publish(
        self,
        inputs: Inputs,
        outputs: Outputs,
        study: Study,
        geocoded: GeocodedFrames | None = None,
    ) -> DataFrame:
        """Write the jittered points as CSV and read them back with the declared schema.

        Only distinct addresses are joined against the full gazetteer. The resulting positions
        determine the jitter and, if small enough, are broadcast to avoid shuffling the rows.
        Pass ``geocoded`` to reuse a result of ``locate``.
        """
        points, positions = geocoded or self.locate(inputs, study)
        jitter = compute_jitter_from_gaps(positions, study.jitter_factor)
        jittered = add_noise(points, jitter, study.seed, self.key)
        output_df = self.label(jittered).select(self.schema.names)
        outputs.replace_csv(
            self.name, output_df, "gzip" if study.gzip_point_files else None
        )
        return outputs.read_csv(self.name, self.schema)


class StreetMap(PointLayer):
    """Point layer of the directory town's listings, geocoded by street address.

    Pass ``counts`` to ``contents`` to reuse a checkpointed result of ``counted``.
    """

    subject = "listing"
    key = (*LISTING_COLUMNS, "copy")
    address = "street_address"
    popup = "popup"
    template = TRADE_POPUP_TEMPLATE
    schema = build_schema(
        "name job_title street_address year source_name lon lat popup",
        **_NUMERIC_COLUMN_TYPES,
    )

    def contents(
        self, inputs: Inputs, study: Study, counts: DataFrame | None = None
    ) -> LayerContents:
        # Duplicate counts are needed anyway, and reusing them avoids a second scan of both tables.
        counts = self.counted(inputs, study) if counts is None else counts
        return expand_duplicates(counts, "copy"), count_addresses(
            counts, self.address, weight=COPIES
        )

    def counted(self, inputs: Inputs, study: Study) -> DataFrame:
        """Return the checkpointed duplicate counts of the listings."""
        return checkpoint(count_duplicates(self._listings(inputs, study)))

    def new_listings(self, inputs: Inputs, study: Study) -> DataFrame:
        """Return the listings that ``inputs.new_ads`` adds to the map."""
        combined = combine_listings(
            inputs.new_ads, inputs.read("listings").limit(0), study
        )
        return filter_mapped_listings(combined, study).select(LISTING_COLUMNS)

    def addresses(self, inputs: Inputs, study: Study) -> DataFrame:
        return count_addresses(self._listings(inputs, study), self.address)

    def _listings(self, inputs: Inputs, study: Study) -> DataFrame:
        return filter_mapped_listings(inputs.town_listings(study), study).select(
            LISTING_COLUMNS
        )


class StateMap(PointLayer):
    """Point layer of the state's ads, geocoded by town.

    Pass ``place_counts`` to reuse precomputed ad counts (``COPIES``) per city and state.
    """

    subject = "ad"
    key = ("row_id",)
    address = "city_state"
    popup = "ma_popup"
    template = TRADE_POPUP_TEMPLATE
    _own_columns = (
        "row_id name city state location_type job_title source_name year ad_id"
    )
    schema = build_schema(
        f"{_own_columns} city_state lon lat ma_popup", **_NUMERIC_COLUMN_TYPES
    )

    def contents(
        self, inputs: Inputs, study: Study, place_counts: DataFrame | None = None
    ) -> LayerContents:
        # The counts need only two columns, so rescanning is cheaper than checkpointing the rows.
        return ensure_parallelism(self._ads(inputs, study)), self.addresses(
            inputs, study, place_counts
        )

    def addresses(
        self, inputs: Inputs, study: Study, place_counts: DataFrame | None = None
    ) -> DataFrame:
        if place_counts is None:
            return count_addresses(self._ads(inputs, study), self.address)
        return count_addresses(
            self._mapped(place_counts, study), self.address, weight=COPIES
        )

    def _ads(self, inputs: Inputs, study: Study) -> DataFrame:
        ads = inputs.ads("state", study.state)
        return self._mapped(ads, study).select(*self._own_columns.split(), self.address)

    def _mapped(self, ads: DataFrame, study: Study) -> DataFrame:
        return (
            exclude_values(ads, "city", study.excluded_from_state_map)
            .withColumn("city", replace_values("city", study.town_aliases))
            .withColumn(self.address, concat_with_default("city", "state"))
        )


class BiographyMap(PointLayer):
    """Point layer of persons with a known state, geocoded by home address, one row per ad image."""

    subject = "person"
    key = ("row_id", "ad_image", "copy")
    address = "street_address"
    popup = "genealogy_popup"
    template = BIOGRAPHY_POPUP_TEMPLATE
    _own_columns = (
        "row_id name birth_date father mother street_address spouse marriage_date ad_date "
        "death_date"
    )
    schema = build_schema(
        f"{_own_columns} ad_image ad_id genealogy_popup lon lat",
        **_NUMERIC_COLUMN_TYPES,
    )

    def contents(self, inputs: Inputs, study: Study) -> LayerContents:
        # Duplicate rows come only from duplicate links, which are much cheaper to number.
        links = checkpoint(count_duplicates(self._images(inputs)))
        # Person rows are wide, so drop definite non-matches before the checkpoint and shuffle.
        flagged = mark_possible_matches(
            self._persons(inputs, study), links, ["ad_id"], "has_image"
        )
        persons = checkpoint(flagged.filter("has_image").drop("has_image"))
        image_counts = links.groupBy("ad_id").agg(F.sum(COPIES).alias("images"))
        rows = salted_join(
            persons,
            expand_duplicates(links, "copy"),
            "ad_id",
            right_counts=image_counts,
        )
        return rows, self._pictured_homes(persons, image_counts)

    def addresses(self, inputs: Inputs, study: Study) -> DataFrame:
        image_counts = (
            self._images(inputs).groupBy("ad_id").agg(F.count("*").alias("images"))
        )
        return self._pictured_homes(self._persons(inputs, study), image_counts)

    def _pictured_homes(self, persons: DataFrame, image_counts: DataFrame) -> DataFrame:
        """Return address counts, weighting each person by their ad's number of ``images``."""
        person_counts = persons.groupBy("ad_id", self.address).agg(
            F.count("*").alias("persons")
        )
        pair_count = F.col("persons") * F.col("images")
        weighted = join_by_key(person_counts, image_counts, "ad_id").withColumn(
            "pairs", pair_count
        )
        return count_addresses(weighted, self.address, weight="pairs")

    def _persons(self, inputs: Inputs, study: Study) -> DataFrame:
        return (
            fill_ad_dates(inputs.read("people"), study)
            .dropna(subset=["state", "ad_id"])
            .withColumn(self.address, concat_non_null("address", "city", "state"))
            .select(*self._own_columns.split(), "ad_id")
        )

    def _images(self, inputs: Inputs) -> DataFrame:
        links = inputs.read("ad_links").dropna()
        return links.withColumnRenamed("ad_link", "ad_image")


LISTING_POINTS = StreetMap()
AD_POINTS = StateMap()
PERSON_POINTS = BiographyMap()
POINT_LAYERS = (LISTING_POINTS, AD_POINTS, PERSON_POINTS)

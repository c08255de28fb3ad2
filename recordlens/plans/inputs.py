"""Input readers shared by jobs across subject areas."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.plans.geocoding.index import read_positions
from recordlens.plans.identities.links import correct_labels
from recordlens.plans.maps.listings import combine_listings
from recordlens.settings import Study
from recordlens.sources.scratch import checkpoint
from recordlens.sources.tables import read_table, read_tables


@dataclass(frozen=True)
class Inputs:
    """Access to the tables in an input folder, with optional per-run overrides.

    Attributes:
        new_ads: Cleaned ads treated as additional rows of the ads sheet.
        stored_positions: A materialized lookup table used instead of the gazetteer's positions.
    """

    spark: SparkSession
    folder: str
    new_ads: DataFrame | None = None
    stored_positions: DataFrame | None = None

    def read(self, table: str) -> DataFrame:
        """Read a table from the input folder without applying overrides."""
        return read_table(self.spark, self.folder, table)

    def ads(self, column: str, value: str) -> DataFrame:
        """Return the existing and new ads where ``column`` equals ``value``."""
        existing_ads = read_table(self.spark, self.folder, "ads", **{column: value})
        if self.new_ads is None:
            return existing_ads
        return existing_ads.unionByName(self.new_ads.filter(F.col(column) == value))

    def state(self, study: Study) -> tuple[DataFrame, DataFrame]:
        """Return the ads for the study's state and the towns table."""
        return self.ads("state", study.state), self.read("towns")

    def town_listings(self, study: Study) -> DataFrame:
        """Return the ``combine_listings`` result for the study's directory town."""
        ads = self.ads("city", study.directory_town)
        return combine_listings(ads, self.read("listings"), study)

    def positions(self) -> DataFrame:
        """Return the geocoding lookup table, as produced by ``build_position_lookup``."""
        if self.stored_positions is None:
            return read_positions(self.spark, self.folder)
        return self.stored_positions

    def with_stored_positions(self) -> Self:
        """Return these inputs with the position lookup materialized once for reuse."""
        if self.stored_positions is None:
            return replace(self, stored_positions=checkpoint(self.positions()))
        return self


def read_corrected_ads(spark: SparkSession, input_dir: str, *columns: str) -> DataFrame:
    """Read each ad's ``name_id`` with the manual fixes applied, plus the requested columns."""
    ads, name_fixes = read_tables(spark, input_dir, "ads", "name_fixes")
    projected_ads = ads.select(*dict.fromkeys(["name", "name_id", *columns]))
    return correct_labels(projected_ads, name_fixes).select("name_id", *columns)


def read_state(
    spark: SparkSession, input_dir: str, study: Study
) -> tuple[DataFrame, DataFrame]:
    """Return ``Inputs.state`` for an input folder with no overrides."""
    return Inputs(spark, input_dir).state(study)

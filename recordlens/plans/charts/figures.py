"""Density curves and bar chart counts.

If a ``weight`` column is given, it holds the number of ads that each row represents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordlens.functions.dates import decade
from recordlens.operators.density import estimate_kernel_density
from recordlens.operators.summaries import build_frequency_table
from recordlens.plans.lives.measures import (
    build_married_age_measures,
    build_ad_age_measure,
    compute_years_to_marriage,
)
from recordlens.plans.towns.counts import filter_state_ads
from recordlens.plans.trades.titles import split_titles
from recordlens.settings import Study

# Minimum ranges of the chart axes.
AGE_AXIS = (0.0, 60.0)
YEAR_AXIS = (1810.0, 1850.0)


def year_curve(ads: DataFrame, weight: str | None = None) -> DataFrame:
    """Estimate the density of ad years."""
    years = ads.unpivot(weight or [], "year", "measure", "value")
    return estimate_kernel_density(years, "measure", "value", weight=weight)


def ad_age_curve(ages: DataFrame) -> DataFrame:
    """Estimate the density of age at first ad across all people."""
    return _estimate_age_densities(build_ad_age_measure(ages))


def marriage_age_curve(
    ages: DataFrame,
    weddings: DataFrame,
    common: DataFrame | None = None,
    marriages: DataFrame | None = None,
) -> DataFrame:
    """Estimate the density of age at first marriage, using precomputed ``marriages`` if given."""
    marriage_ages = compute_years_to_marriage(
        ages, weddings, "age_marriage", common=common, marriages=marriages
    )
    return _estimate_age_densities(marriage_ages)


def curves_of_married(ages: DataFrame, weddings: DataFrame) -> DataFrame:
    """Estimate the densities of age at first ad and at first marriage for married people."""
    return _estimate_age_densities(build_married_age_measures(ages, weddings))


def _estimate_age_densities(measures: DataFrame) -> DataFrame:
    return estimate_kernel_density(
        measures, "measure", "value", AGE_AXIS, weight="copies"
    )


def title_curves(
    ads: DataFrame,
    study: Study,
    span: tuple[float, float] | None,
    weight: str | None = None,
) -> DataFrame:
    """Estimate the density of ad years for each of the study's main job titles."""
    main_title_ads = split_titles(ads, study).filter(
        F.col("job_title").isin(list(study.main_titles))
    )
    return estimate_kernel_density(
        main_title_ads, "job_title", "year", span, weight=weight
    )


def estimate_age_density_by_decade(ages: DataFrame) -> DataFrame:
    """Estimate a binned density of age at first ad, grouped by the decade of that ad."""
    with_decade = ages.withColumn("decade", decade(F.year("ad_date_format")))
    return estimate_kernel_density(
        with_decade, "decade", "age_ad", AGE_AXIS, bins_per_bandwidth=32
    )


def town_bars(ads: DataFrame, study: Study) -> DataFrame:
    """Count the study state's ads per town, using the original spelling."""
    return build_frequency_table(filter_state_ads(ads, study), "city")


def title_bars(ads: DataFrame, study: Study, weight: str | None = None) -> DataFrame:
    """Count occurrences of each canonical job title. Ads without a title form the last bar."""
    return build_frequency_table(split_titles(ads, study), "job_title", weight)

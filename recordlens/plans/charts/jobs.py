"""Jobs that compute the data for individual charts.

A density curve is a Gaussian kernel density estimate with Silverman's bandwidth. It has 512 rows,
each with the point index ``i``, the axis coordinate ``x``, the ``bandwidth`` and the ``density``.
Curves in the same chart share an axis that spans all their values. A curve needs at least two
values.

A bar chart has one row per bar, with its count ``n`` and its ``position`` in code point order.
"""

from pyspark.sql import DataFrame, SparkSession

from recordlens.plans.charts import figures
from recordlens.plans.lives.ages import compute_ad_ages, materialize_ages_and_marriages
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.tables import read_table

_CURVE_COLUMNS = ["i", "x", "bandwidth", "density"]


def ad_year_density(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distribution of ads by year, as a density curve with automatic bandwidth.

    Returns:
        ``i``, ``x``, ``bandwidth`` and ``density`` at 512 points from the first year to the last.
    """
    return figures.year_curve(read_table(spark, input_dir, "ads")).select(
        _CURVE_COLUMNS
    )


def title_trends(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate trends in the main job titles, as one density curve of ad years per title.

    Each curve integrates to 1, so it shows when a title was in use, not how common it was.

    Returns:
        A 512-point curve per ``job_title``, on an axis that covers at least 1810 to 1850.
    """
    curves = figures.title_curves(
        read_table(spark, input_dir, "ads"), study, figures.YEAR_AXIS
    )
    return curves.select("job_title", *_CURVE_COLUMNS)


def age_at_ad_density(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the distribution of age at first ad, to show whether advertisers were mostly young.

    Returns:
        A 512-point curve over all ``ages_at_ad``, on an axis that covers at least 0 to 60.
    """
    ages = compute_ad_ages(read_table(spark, input_dir, "people"), study)
    return figures.ad_age_curve(ages).select(_CURVE_COLUMNS)


def marriage_age_density(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the distribution of age at first marriage.

    Returns:
        A 512-point curve over all ``first_marriages``, on an axis that covers at least 0 to 60.
    """
    ages, weddings = materialize_ages_and_marriages(
        read_table(spark, input_dir, "people"), study
    )
    return figures.marriage_age_curve(ages, weddings).select(_CURVE_COLUMNS)


def married_age_curves(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare age at first ad with age at marriage for married people, as two density curves.

    Returns:
        A 512-point curve per ``measure`` (``age_ad`` or ``age_marriage``), each with its own
        bandwidth, on a shared axis that covers at least 0 to 60.
    """
    ages, weddings = materialize_ages_and_marriages(
        read_table(spark, input_dir, "people"), study
    )
    return figures.curves_of_married(ages, weddings).select("measure", *_CURVE_COLUMNS)


def age_density_by_decade_approx(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the distribution of age at first ad in each decade, using binned ages.

    Returns:
        For each ``decade`` of first ad, the exact number of ages ``n`` and a 512-point curve with
        an error below 1% of its peak, on a shared axis that covers at least 0 to 60.
    """
    curves = figures.estimate_age_density_by_decade(
        compute_ad_ages(read_table(spark, input_dir, "people"), study)
    )
    return curves.select("decade", "i", "n", "x", "density")


def town_frequency(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count one state's ads per raw town name, in bar chart order.

    Aliases are not applied and names are case-sensitive, so the chart also shows spelling variants.

    Returns:
        ``city``, ``n`` and ``position``.
    """
    return figures.town_bars(
        read_table(spark, input_dir, "ads", state=study.state), study
    )


def title_frequency(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count occurrences of each canonical job title, in bar chart order.

    Returns:
        ``job_title``, ``n`` and ``position``. Ads without a title form a final null bar.
    """
    return figures.title_bars(read_table(spark, input_dir, "ads"), study)

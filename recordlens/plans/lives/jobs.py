"""Jobs for date parsing and age analysis.

Dates are entered with day, month or year precision, and a missing day or month defaults to 1.
Ages are whole calendar months / 12 plus the remaining days / 365.25. Negative and implausible ages
are kept because they are findings too; ``people_date_audit`` lists the dates that cause them.
"""

from pyspark.sql import DataFrame, SparkSession

from recordlens.plans.geocoding.index import read_positions
from recordlens.plans.inputs import read_corrected_ads
from recordlens.plans.lives import dates, moves, statistics, survival, working_years
from recordlens.plans.lives.ages import (
    compute_ad_ages,
    materialize_ages_and_marriages,
    event_order,
    fill_ad_dates,
    compute_first_marriage_ages,
)
from recordlens.plans.sheets.merging import merge_person_records
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.tables import read_table


def parse_partial_dates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse manually entered dates and report whether each has day, month or year precision.

    ``9 April 1802``, ``9/apr./1802``, ``April 1802`` and ``1802?`` are all supported. Other
    formats, such as ``abt 1802``, and invalid dates are left unparsed.

    Returns:
        One row per person and non-null birth, ad or death date: ``row_id``, ``field``,
        ``date_text``, ``parsed`` and ``precision``. The last two are null if parsing fails.
    """
    return dates.unpivot_dates(read_table(spark, input_dir, "people"))


def lifespans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each lifespan in calendar years, months and days, and in fractional years.

    Returns:
        One row per person with parseable birth and death dates: ``row_id``, ``born``, ``died``,
        ``years``, ``months``, ``days`` and ``lifespan``. Durations are negative if death precedes
        birth.
    """
    return dates.compute_lifespans(read_table(spark, input_dir, "people"))


def all_marriages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pair each person's spouses and marriage dates by position, with the age at each marriage.

    Returns:
        One row per person and position in the longer list: ``row_id``, ``marriage_no``, ``spouse``,
        ``marriage_date``, ``married_on`` and ``age``. The shorter list is padded with nulls.
    """
    return dates.pair_marriages_by_position(read_table(spark, input_dir, "people"))


def spouse_date_product(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every combination of a person's spouses and marriage dates for manual review.

    Intended for rows whose two lists may be misaligned. Spouses marked ``2nd`` are excluded.

    Returns:
        ``row_id``, ``spouse_no``, ``date_no``, ``name``, ``spouse`` and ``marriage_date``.
    """
    return dates.build_candidate_marriages(read_table(spark, input_dir, "people"))


def people_date_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the dates in the people sheet that are unparseable or outside the person's lifespan.

    Returns:
        ``row_id``, ``field``, ``date_text`` and the ``problem``: ``unreadable``, ``before_birth``
        or ``after_death``.
    """
    return dates.find_invalid_dates(read_table(spark, input_dir, "people"))


def ages_at_ad(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each person's age at their first ad.

    Missing ad dates are filled from the study's known dates by ``ad_id``. People are deduplicated
    by name, birth date and ad date.

    Returns:
        The raw ``name``, ``birth_date`` and ``ad_date``, the parsed ``birth_date_format`` and
        ``ad_date_format``, and ``age_ad``, which is null unless both dates can be parsed.
    """
    return compute_ad_ages(read_table(spark, input_dir, "people"), study)


def first_marriages(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute age at first marriage and the years between first ad and marriage.

    A first marriage is the first listed spouse with the first listed date, unless that spouse is
    marked ``2nd``. It is joined to ``ages_at_ad`` on name, so it appears once for each distinct
    pair of birth and ad dates recorded for that name.

    Returns:
        The columns of ``ages_at_ad`` with ``spouse``, ``marriage_date``, ``marriage_date_format``,
        ``age_marriage`` and ``diff_ad_marriage``, which is negative if the marriage came first.
    """
    return compute_first_marriage_ages(read_table(spark, input_dir, "people"), study)


def ad_or_marriage_first(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Determine for each married person whether the first ad or the marriage came first.

    Returns:
        The ``first_marriages`` rows with both ages known. ``side`` is 1 if the ad came first, -1 if
        the marriage did and 0 for a tie, i.e. the point's side of the diagonal in a scatter plot.
    """
    return event_order(first_marriages(spark, input_dir, study))


def age_summary(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute the median and mean age at first ad, age at marriage, and years between the two.

    Age at first ad includes everyone, married or not. The medians are exact at any input size.

    Returns:
        One row with ``med_`` and ``mean_`` columns for ``marriage_age``, ``ad_age`` and ``diff``.
    """
    ages, weddings = materialize_ages_and_marriages(
        read_table(spark, input_dir, "people"), study
    )
    return statistics.medians_and_means(ages, weddings)


def age_quantiles_approx(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the quartiles and medians of the three age measures for inputs of any size.

    The rank error is at most 0.1%. This tolerance allows a common name's dates to be compressed to
    about a thousand values before the join, regardless of how many people share the name. The
    measures are then sketched within each partition instead of being sorted.

    Returns:
        Nine rows of ``measure``, ``percent``, the number of values ``n``, and the ``estimate``.
    """
    ages, weddings = materialize_ages_and_marriages(
        read_table(spark, input_dir, "people"), study
    )
    return statistics.compute_quartiles(ages, weddings)


def age_quartiles_by_decade_approx(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Estimate the quartiles of age at first ad per decade, and overall by merging the sketches.

    The sketches are written to the ``age_sketches`` table. They can be queried for any other
    quantile or range of decades, and merged with sketches from other sheets. The rank error is at
    most 0.1%.

    Returns:
        One row per ``decade`` of the first ad, plus an overall row with a null decade: the number
        of ages ``n`` and the estimates ``p25``, ``p50`` and ``p75``.
    """
    sketches = statistics.age_sketches(ages_at_ad(spark, input_dir, study))
    stored_sketches = Outputs(spark, output_dir).replace_table("age_sketches", sketches)
    return statistics.compute_quartiles_by_decade(stored_sketches)


def marriage_order_by_decade(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize by decade how often advertising preceded marriage, and by how many years.

    Returns:
        Per ``decade`` of the first ad, the counts ``ad_first``, ``same_day`` and
        ``marriage_first``, and ``med_diff``, the exact median of the years from ad to marriage.
    """
    ages, weddings = materialize_ages_and_marriages(
        read_table(spark, input_dir, "people"), study
    )
    return statistics.summarize_event_order_by_decade(ages, weddings)


def time_to_marriage(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate survival curves by decade for the time from first ad to marriage.

    Unlike the other marriage statistics, this includes people who never married, censored at death.
    Records are merged as in ``merge_people``. Anyone who married before their first ad is excluded.

    Returns:
        Per ``decade`` of the first ad and number of ``days`` to a marriage or death: the number of
        people still ``at_risk``, how many ``married`` and ``died_single`` that day, and the
        estimated share that is ``still_single`` afterwards.
    """
    merged_people = fill_ad_dates(
        merge_person_records(read_table(spark, input_dir, "people")), study
    )
    return survival.estimate_survival_curves(
        survival.compute_time_to_event(merged_people)
    )


def ages_by_title(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare age at first ad across trades by joining people to the job titles in their ads.

    Each person with a known age is counted once per title, regardless of how many ads list it.

    Returns:
        Per ``job_title``, its number of ``persons``, their exact ``median_age`` and ``mean_age``.
    """
    people = read_table(spark, input_dir, "people")
    ads = read_corrected_ads(spark, input_dir, "job_title")
    return statistics.summarize_ages_by_title(people, ads, study)


def ads_around_marriage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Show whether people kept advertising after marriage, using all ads rather than the first.

    Returns:
        Per ``years_married`` (the ad's year minus the year of the advertiser's first marriage), the
        number of ``persons`` who advertised and their ``ads``. Negative years precede the marriage.
    """
    people = read_table(spark, input_dir, "people")
    return working_years.count_ads_by_years_married(
        people, read_corrected_ads(spark, input_dir, "year")
    )


def implausible_links(
    spark: SparkSession, input_dir: str, least_age: int = 10
) -> DataFrame:
    """List the ads linked to a person who was younger than ``least_age`` or dead at the time.

    Either the ad belongs to someone else with the same name and needs a name fix, or a researched
    date is wrong.

    Returns:
        The ad's ``row_id`` and ``year``, the ``name_id`` with the years ``born`` and ``died``, and
        the ``problem``: ``too_young`` or ``after_death``.
    """
    people = read_table(spark, input_dir, "people")
    ads = read_corrected_ads(spark, input_dir, "row_id", "year")
    return working_years.find_ads_outside_lifespan(people, ads, least_age)


def migration_flows(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count moves from birthplace to home and from home to place of death, with their distances.

    A place is the address key of a town and its state. People who did not move are included.

    Returns:
        Per ``leg`` (``birth_to_home`` or ``home_to_death``), ``origin`` and ``destination``: the
        number of ``persons``, their ``share`` of the total for that leg and origin, and the
        ``distance_km`` if both places are in the gazetteer.
    """
    people = read_table(spark, input_dir, "people")
    return moves.compute_migration_flows(
        people, read_positions(spark, input_dir), study
    )

"""Jobs on person labels.

A person has one label in ``name_id``, and an ad lists the labels of all its advertisers. Labels are
compared by exact string match. Jobs apply the manual ``name_fixes`` before using the ads' labels.
"""

from pyspark.sql import DataFrame, SparkSession

from recordlens.operators.sizes import ensure_parallelism
from recordlens.plans.identities.advertisers import resolve_individuals
from recordlens.plans.identities.careers import summarize_careers, build_timelines
from recordlens.plans.identities.families import find_sibling_businesses
from recordlens.plans.identities.links import (
    correct_labels,
    compute_fix_outcomes,
    compute_label_coverage,
    link_people_to_ads,
    find_near_matches,
)
from recordlens.plans.identities.networks import build_business_networks
from recordlens.plans.identities.turnover import compute_edition_changes
from recordlens.plans.inputs import read_corrected_ads
from recordlens.plans.lives.ages import fill_ad_dates
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.tables import read_table, read_tables


def apply_name_fixes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply manual identity corrections to the ads, with the latest correction taking precedence.

    A fix matches ads on the entire ``name`` value and replaces their entire ``name_id`` value. The
    cleaned ads are written to ``corrected_ads`` with only that column updated.

    Returns:
        Each ad's ``row_id``, ``name``, ``old_name_id``, ``name_id`` and any applied ``fix_id``.
    """
    corrected = correct_labels(*read_tables(spark, input_dir, "ads", "name_fixes"))
    written = Outputs(spark, output_dir).replace_table("corrected_ads", corrected)
    return written.select("row_id", "name", "old_name_id", "name_id", "fix_id")


def audit_name_fixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the effect of each manual correction, to identify misspelt and outdated ones.

    Returns:
        Each ``fix_id``, ``name`` and ``name_id``; the ``status``: ``incomplete``, ``overruled`` by
        a later fix, ``unmatched`` by any ad, ``needless`` or ``applied``; the number of ``ads``
        whose label it sets; and how many of those it ``changed``.
    """
    return compute_fix_outcomes(*read_tables(spark, input_dir, "ads", "name_fixes"))


def linked_records(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Link every researched person to their ads, after filling dates and correcting identities.

    Returns:
        One row per person and mention of their label in an ad, with all columns of both. Shared
        column names get the suffix ``_x`` for the person and ``_y`` for the ad. This is a left
        join: a person without ads keeps one row with null ad columns, and unmatched ads are dropped.
    """
    people = fill_ad_dates(read_table(spark, input_dir, "people"), study)
    return link_people_to_ads(
        people, *read_tables(spark, input_dir, "ads", "name_fixes")
    )


def link_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report whether each label occurs among the researched people, the ads, or both.

    Returns:
        Per ``name_id``, its ``persons`` and ``ads`` counts, and the ``status``: ``linked``,
        ``person_only``, or ``ad_only`` for advertisers who have not been researched yet.
    """
    people = read_table(spark, input_dir, "people")
    return compute_label_coverage(people, read_corrected_ads(spark, input_dir))


def near_miss_name_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest corrections by pairing unlinked person and ad labels at an edit distance of one.

    An edit is a single-character insertion, deletion or substitution. All such pairs are returned.

    Returns:
        ``person_name_id`` with its ``persons`` count, and ``ad_name_id`` with its ``ads`` count.
    """
    return find_near_matches(link_coverage(spark, input_dir))


def identify_advertisers(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Resolve the names in the ads to individuals, across name variants, partnerships and moves.

    This automates the researchers' manual labelling for unlabelled sheets. It uses only names,
    trades and towns, so the result is independent of existing labels and row order.

    Returns:
        Per ``row_id`` and ``position`` in its list of names, the ``name`` and its ``person``: a
        descriptive key that two names share if and only if they resolve to the same individual.
    """
    ads = read_table(spark, input_dir, "ads").select(
        "row_id", "name", "job_title", "city"
    )
    return resolve_individuals(ensure_parallelism(ads), study)


def life_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union people's life event dates and ad years into one ordered timeline per label.

    Returns:
        Each distinct ``name_id``, ``event`` (birth, marriage, ad or death) and ``date_text``, with
        its ``event_date``. ``seq`` numbers a label's events by date, with unparseable dates last.
    """
    people = read_table(spark, input_dir, "people")
    return build_timelines(people, read_corrected_ads(spark, input_dir, "year"))


def advertiser_careers(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Summarize each advertiser's career: ads, years, towns and moves.

    Returns:
        Per ``name_id``, its ``ads``, ``first_year`` and ``last_year``, its distinct ``places``
        (town and state), and its ``moves``: the number of place changes between consecutive ads.
    """
    return summarize_careers(
        read_corrected_ads(spark, input_dir, "row_id", "year", "city", "state"), study
    )


def partner_networks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group advertisers into business networks based on their joint ads.

    Two labels are partners if they share an ad. A network is a connected component of that graph.

    Returns:
        Per ``name_id``, its number of ``partners``, its ``network`` (identified by the first label
        in it), and the ``network_size``.
    """
    return build_business_networks(read_corrected_ads(spark, input_dir, "row_id"))


def family_businesses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find families with several children in the trade and count their joint ads.

    Siblings are labels with the same father and mother, ignoring case and spacing.

    Returns:
        Per ``father`` and ``mother``, in upper case, their number of ``children`` and the number of
        ``joint_ads`` that name at least two of them.
    """
    people = read_table(spark, input_dir, "people")
    return find_sibling_businesses(
        people, read_corrected_ads(spark, input_dir, "row_id")
    )


def directory_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the turnover of names between consecutive editions of the directory.

    Each distinct year is an edition. Names and addresses are compared ignoring case and spacing.

    Returns:
        Per ``year``, its number of distinct ``names``, split into ``entered`` (first appearance),
        ``returned`` (after a gap), ``moved`` (addresses in both editions but none in common) and
        ``stayed``. ``gone`` counts the previous edition's names that are missing from this one.
    """
    return compute_edition_changes(read_table(spark, input_dir, "listings"))

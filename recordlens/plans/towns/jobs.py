"""Jobs that aggregate the ads of one state by town.

Ads are joined to the town layer on their *town key*: the transcribed city, with the study's aliases
applied, in upper case. A town without ads has null metrics rather than zeros, so maps show it as
"no data". Ads from unknown towns are excluded and reported by ``unmatched_towns``.
"""

from pyspark.sql import DataFrame, SparkSession

from recordlens.functions.geometry import wkt_point_count
from recordlens.plans.inputs import read_state
from recordlens.plans.towns.counts import (
    estimate_distinct_advertisers,
    count_ads_per_town,
    find_unknown_towns,
)
from recordlens.plans.towns.publishing import publish_ad_counts, publish_top_titles
from recordlens.plans.towns.refresh import merge_new_lines
from recordlens.plans.towns.trades import (
    compute_morans_i,
    compute_title_shares,
    find_title_regions,
)
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.tables import read_table


def ads_per_town(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Count ads per town and publish the counts with the town geometries.

    The CSV output ``ads_per_town`` contains the full-resolution geometries as WKT.

    Returns:
        One row per ``city`` with its ``number`` of ads and the number of ``points`` in its
        published geometry.
    """
    ads, towns = read_state(spark, input_dir, study)
    published = publish_ad_counts(Outputs(spark, output_dir), ads, towns, study)
    return published.select(
        "city", "number", wkt_point_count("geometry").alias("points")
    )


def top_title_per_town(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Find the most common job title per town and publish it with simplified town geometries.

    Ties go to the first title in code point order. The CSV output ``top_title_per_town`` contains
    the ``simplify_towns`` geometries as WKT, and the counts are written to ``top_title_counts``.

    Returns:
        One row per ``city`` with its top ``job_title`` and that title's count, ``n``.
    """
    ads, towns = read_state(spark, input_dir, study)
    return publish_top_titles(Outputs(spark, output_dir), ads, towns, study)


def refresh_town_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Incrementally update the stored ad counts per town with newly transcribed sheets.

    The first run initializes the ``town_counts`` output from the ads. Every run then adds the
    valid, unprocessed lines of ``ad_lines`` and records them in ``merged_lines``, so reruns are
    idempotent.

    Returns:
        One row per ``city`` with the initial count ``old_number``, the ads ``added`` since, and the
        current ``number``.
    """
    ads, towns = read_state(spark, input_dir, study)
    initial_counts = count_ads_per_town(ads, towns, study)
    lines = read_table(spark, input_dir, "ad_lines")
    return merge_new_lines(
        Outputs(spark, output_dir), "town_counts", initial_counts, lines, study
    )


def unmatched_towns(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Report unmatched town spellings, whose ads are missing from the maps, and suggest aliases.

    Returns:
        One row per unmatched ``town_key`` with its number of ``ads``, the number of ``candidates``
        (towns one edit away), and the candidate with the most ads as the ``suggestion``.
    """
    return find_unknown_towns(*read_state(spark, input_dir, study), study)


def advertisers_per_town_approx(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Estimate the number of distinct advertisers per town and for the whole state.

    Uncorrected name IDs are counted with HyperLogLog sketches, whose standard error is below 1%.

    Returns:
        ``scope`` (``town`` or ``state``), ``place``, the exact number of ``ads`` with a name ID and
        the estimated ``advertisers``. Someone who advertised in two towns counts once statewide.
    """
    return estimate_distinct_advertisers(
        read_table(spark, input_dir, "ads", state=study.state), study
    )


def title_mix_by_town(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Count job titles per town and decade to show regional trends over time.

    Returns:
        One row per ``town_key`` (matched or not), ``decade`` and ``job_title`` with the count
        ``n``, its ``share`` in that town and decade, and ``is_top`` for the single top title there.
    """
    return compute_title_shares(
        read_table(spark, input_dir, "ads", state=study.state), study
    )


def title_regions(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Group adjacent towns with the same top job title into contiguous regions.

    Returns:
        One row per ``city`` that has a top ``job_title``, with its ``region`` (named after the
        region's first town) and the number of ``region_towns``.
    """
    return find_title_regions(*read_state(spark, input_dir, study), study)


def title_regionality(
    spark: SparkSession, input_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Measure the spatial autocorrelation of each job title's share across neighbouring towns.

    Only known towns with at least one titled ad are included. Neighbour pairs are weighted equally.

    Returns:
        One row per ``job_title`` with the number of ``towns`` that have it, its ``mean_share`` of a
        town's titles, and ``morans_i``. Moran's I is positive for a regionally clustered title, and
        null if there are no neighbours or the shares have no variance.
    """
    return compute_morans_i(*read_state(spark, input_dir, study), study)

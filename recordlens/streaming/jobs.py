"""Streaming jobs. Rerunning a job with the same output directory resumes from its checkpoint.

New records and redeliveries can arrive arbitrarily late and must still be counted exactly once, so
no job sets a watermark. Each job returns the state of its output after the stream terminates.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.operators.geocode import (
    filter_gazetteer_by_addresses,
    geocode,
    build_position_lookup,
)
from recordlens.operators.summaries import get_top_labels
from recordlens.plans.maps.listings import directory_entries, filter_mapped_listings
from recordlens.plans.maps.points import LISTING_POINTS
from recordlens.plans.towns.counts import join_to_all_towns, filter_state_ads
from recordlens.plans.towns.trades import count_titles
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.replies import parse_replies
from recordlens.sources.sheet_lines import (
    LINE_KEY,
    accepted_ads,
    parse_ad_lines,
    rejected_lines,
)
from recordlens.sources.tables import read_table, stream_table
from recordlens.sources.upserts import partition_by_day, partition_by_hash
from recordlens.streaming.copies import pre_deduplicate
from recordlens.streaming.sinks import (
    DEFAULT_TRIGGER,
    Pace,
    append_exactly_once,
    upsert_stream,
)

_SECONDS_PER_HOUR = 3600


def stream_sheet_intake(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Ingest each incoming sheet line exactly once into ``accepted_ads`` or ``rejected_lines``.

    Validation matches ``load_ad_sheets``. Rejected lines keep their raw text and rejection reason.

    Returns:
        One row per ``file_name`` with its ``accepted``, ``bad_fields`` and ``bad_year`` line counts
        and the ``first_year`` and ``last_year`` of its ads.
    """
    lines_df = stream_table(spark, input_dir, "ad_lines", pace.files_per_batch)
    accepted_df, rejected_df = append_exactly_once(
        Outputs(spark, output_dir),
        pace,
        "sheet_intake",
        parse_ad_lines(pre_deduplicate(lines_df).dropDuplicates(LINE_KEY)),
        accepted_ads=accepted_ads,
        rejected_lines=rejected_lines,
    )
    reasons = ("bad_fields", "bad_year")
    return (
        accepted_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if(F.isnull("reason")).alias("accepted"),
            *[
                F.count_if(F.col("reason") == reason).alias(reason)
                for reason in reasons
            ],
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )


def stream_ads_per_town(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each town's running ad count and year range in ``town_ad_totals``.

    Returns:
        One row per ``city`` with ``number`` (as in ``ads_per_town``), ``first_year`` and
        ``last_year``.
    """
    ads_df = stream_table(spark, input_dir, "ads", pace.files_per_batch)
    totals_df = (
        filter_state_ads(ads_df, study)
        .groupBy("town_key")
        .agg(
            F.count("*").alias("number"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
        )
    )
    outputs = Outputs(spark, output_dir)
    table_name = "town_ad_totals"
    result_df = upsert_stream(
        outputs,
        pace,
        table_name,
        totals_df,
        lambda df: _get_latest_totals(df, ["town_key"], count="number"),
        partition_by_hash(outputs, table_name, "town_key"),
    )
    return join_to_all_towns(read_table(spark, input_dir, "towns"), result_df)


def stream_top_title_per_town(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain each town's most frequent job title in ``town_leaders``.

    Counts never decrease, so the new top title is either the previous one or one updated in the
    current micro-batch.

    Returns:
        One row per ``city`` with the ``job_title`` and its count ``n``, as in ``top_title_per_town``.
    """
    ads_df = stream_table(spark, input_dir, "ads", pace.files_per_batch)
    outputs = Outputs(spark, output_dir)
    table_name = "town_leaders"
    result_df = upsert_stream(
        outputs,
        pace,
        table_name,
        count_titles(ads_df, study),
        lambda df: get_top_labels(df, ["town_key"], "job_title"),
        partition_by_hash(outputs, table_name, "town_key"),
    )
    return join_to_all_towns(read_table(spark, input_dir, "towns"), result_df)


def stream_listing_points(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Deduplicate and geocode directory entries, appending labelled points to ``directory_points``.

    No jitter is applied, since its magnitude would depend on entries that have not arrived yet.

    Returns:
        ``name``, ``job_title``, ``street_address``, ``year``, ``lon``, ``lat`` and ``popup``.
    """
    listings_df = pre_deduplicate(
        stream_table(spark, input_dir, "listings", pace.files_per_batch)
    )
    key_cols = ["name", "job_title", "street_address", "year"]
    entries_df = filter_mapped_listings(
        directory_entries(listings_df, study), study
    ).dropDuplicates(key_cols)

    def geocode_batch(batch_df: DataFrame) -> DataFrame:
        gazetteer_df = read_table(batch_df.sparkSession, input_dir, "gazetteer")
        lookup_df = build_position_lookup(
            filter_gazetteer_by_addresses(batch_df, "street_address", gazetteer_df)
        )
        geocoded_df = geocode(batch_df, "street_address", lookup_df)
        return LISTING_POINTS.label(geocoded_df).select(
            *key_cols, "lon", "lat", "popup"
        )

    outputs = Outputs(spark, output_dir)
    (result_df,) = append_exactly_once(
        outputs, pace, "directory_entries", entries_df, directory_points=geocode_batch
    )
    return result_df


def stream_geocoder_outcomes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    pace: Pace = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain geocoder response counts by UTC hour and status in ``hourly_replies``.

    This shows when a long geocoding run starts to fail. Late responses are bucketed by event time.

    Returns:
        One row per ``hour_start`` and ``status`` with counts of distinct responses (``replies``)
        and successful geocodes (``located``). A body with no parseable status is ``UNREADABLE``.
    """
    replies_df = stream_table(
        spark, input_dir, "geocoder_replies", pace.files_per_batch
    )
    epoch_seconds = F.unix_seconds("fetched_at")
    hour_start = F.timestamp_seconds(
        epoch_seconds - F.pmod(epoch_seconds, F.lit(_SECONDS_PER_HOUR))
    )
    parsed_df = parse_replies(replies_df).select(
        "reply_id", hour_start.alias("hour_start"), "status", "good"
    )
    totals_df = (
        pre_deduplicate(parsed_df)
        .dropDuplicates(["reply_id"])
        .groupBy("hour_start", "status")
        .agg(F.count("*").alias("replies"), F.count_if("good").alias("located"))
    )
    return upsert_stream(
        Outputs(spark, output_dir),
        pace,
        "hourly_replies",
        totals_df,
        lambda df: _get_latest_totals(df, ["hour_start", "status"], count="replies"),
        partition_by_day("hour_start"),
    )


def _get_latest_totals(totals_df: DataFrame, key: list[str], count: str) -> DataFrame:
    """Return the latest row for each key, which is the one with the highest count."""
    agg_exprs = [F.max_by(c, count).alias(c) for c in totals_df.columns if c not in key]
    return totals_df.groupBy(key).agg(*agg_exprs)

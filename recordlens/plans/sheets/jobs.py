"""Jobs that load, export and validate whole sheets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.operators.cleaning import clean_cells, union_tables
from recordlens.operators.patches import join_patches
from recordlens.plans.geocoding.index import write_index
from recordlens.plans.identities.links import correct_labels
from recordlens.plans.inputs import read_corrected_ads
from recordlens.plans.sheets.codebook import (
    find_ad_violations,
    find_person_violations,
    group_violations_by_row,
)
from recordlens.plans.sheets.merging import merge_person_records
from recordlens.plans.sheets.quality import (
    find_field_conflicts,
    profile_columns,
    deduplicate_rows,
)
from recordlens.settings import DEFAULT_STUDY, Study
from recordlens.sources.outputs import Outputs
from recordlens.sources.raw_files import read_raw_files
from recordlens.sources.schemas import SHEET_SCHEMAS
from recordlens.sources.scratch import checkpoint, checkpoint_all
from recordlens.sources.sheet_lines import (
    LINE_KEY,
    accepted_ads,
    parse_ad_lines,
    rejected_lines,
)
from recordlens.sources.tables import read_as_typed, read_table, table_path, write_table


def import_files(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Convert CSV sheets and a GeoJSON town layer into the input tables for all other jobs.

    The input directory may contain any of ``<table>.csv`` and ``towns.geojsonl``, as files or
    directories. The job fails if a table already exists in the output directory. Tables use the
    same storage layout as ``arrange_tables``.

    Returns:
        Each imported ``table`` with its ``row_count``.
    """
    tables = read_raw_files(spark, input_dir)
    if not tables:
        raise FileNotFoundError(f"{input_dir} holds no sheet and no town layer")
    row_counts = []
    for name, df in tables.items():
        write_table(df, table_path(output_dir, name), name)
        stored = read_table(spark, output_dir, name)
        row_counts.append(
            stored.agg(F.lit(name).alias("table"), F.count("*").alias("row_count"))
        )
    if "gazetteer" in tables:
        write_index(output_dir, Outputs(spark, output_dir))
    return union_tables(*row_counts)


def load_ad_sheets(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load manually transcribed CSV sheets of ads and quarantine malformed lines.

    Headers and empty lines are skipped, and redelivered lines are deduplicated. Valid lines are
    written to ``accepted_ads``, and invalid ones to ``rejected_lines`` with their raw text.

    Returns:
        One row per ``file_name`` and ``line_no`` with its ``status`` (``ok``, ``bad_fields`` or
        ``bad_year``) and, for valid lines, the cleaned ad columns.
    """
    lines = read_table(spark, input_dir, "ad_lines").dropDuplicates(LINE_KEY)
    parsed = checkpoint(parse_ad_lines(lines))
    outputs = Outputs(spark, output_dir)
    outputs.replace_tables(
        accepted_ads=accepted_ads(parsed), rejected_lines=rejected_lines(parsed)
    )
    return parsed.drop("line_text")


def people_csv_round_trip(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned people sheet to the CSV output ``people`` and read it back.

    Returns:
        The sheet as read back. Quotes, commas, backslashes, line breaks and nulls are preserved.
    """
    outputs = Outputs(spark, output_dir)
    outputs.replace_csv("people", read_table(spark, input_dir, "people"))
    return outputs.read_csv("people", SHEET_SCHEMAS["people"])


def distinct_ads(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate ads, keeping the first occurrence and counting the copies.

    Returns:
        One row per group of ads with identical cleaned values, with the group's minimum ``row_id``
        and its size, ``copies``.
    """
    return deduplicate_rows(read_table(spark, input_dir, "ads"))


def conflicting_research(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the fields that have conflicting values across a person's duplicate records.

    A missing value is not a conflict, and free-text fields are not compared.

    Returns:
        One row per ``name_id`` and ``field`` with the number of ``versions``, and the
        ``first_version`` and ``last_version`` in code point order.
    """
    people = read_table(spark, input_dir, "people")
    return find_field_conflicts(people.drop("row_id", "relatives", "notes"), "name_id")


def sheet_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every transcribed column of the four source sheets for use in a codebook.

    Returns:
        One row per ``sheet`` and ``column_name`` with the ``row_count``, the ``missing`` count, the
        exact number of ``distinct_values``, and their ``min_length`` and ``max_length``.
    """
    names = ("ads", "people", "listings", "ad_links")
    sheets = {name: read_table(spark, input_dir, name).drop("row_id") for name in names}
    return profile_columns(sheets)


def merge_people(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge duplicate person records, preferring values with the highest confidence.

    Rows with the same ``name_id`` are one person. Each field comes from the highest-confidence row
    that has a value, with ties broken by lowest ``row_id``. The birthplace, residence, marriage and
    first-ad column groups are each taken from a single row.

    Returns:
        One row per person with the minimum ``row_id``, the number of ``merged_rows``, and the
        sheet's columns.
    """
    return merge_person_records(read_table(spark, input_dir, "people"))


def check_codebook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Validate ads and people against the codebook and each other, and quarantine invalid rows.

    Ads are checked after name ID corrections for ``no_ad_id``, ``shared_ad_id`` (directories are
    exempt) and ``unpaired_names`` (different numbers of name IDs and names). People are checked for
    ``no_name_id``, ``shared_name_id``, ``bad_confidence``, ``unknown_ad``, ``foreign_ad`` (the
    referenced ad does not name them) and ``earlier_ad`` (an ad predates their recorded first ad).

    Each invalid row is written once, with its raw values and violated ``rules``, to
    ``quarantined_ads`` or ``quarantined_people``. Valid rows are cleaned and written to
    ``checked_ads`` and ``checked_people``.

    Returns:
        One row per ``sheet``, ``row_id`` and violated ``rule``, with the offending ``value``.
    """
    ads = read_corrected_ads(spark, input_dir, "row_id", "name", "ad_id", "year")
    people = read_table(spark, input_dir, "people")
    checkpointed = checkpoint_all(
        find_ad_violations(ads, study), find_person_violations(people, ads)
    )
    violations_by_sheet = dict(zip(("ads", "people"), checkpointed))
    tables = {}
    for sheet, violations in violations_by_sheet.items():
        flagged = join_patches(
            read_as_typed(spark, input_dir, sheet),
            group_violations_by_row(violations),
            "row_id",
        )
        tables[f"quarantined_{sheet}"] = flagged.filter(F.isnotnull("rules"))
        tables[f"checked_{sheet}"] = clean_cells(
            flagged.filter(F.isnull("rules")).drop("rules")
        )
    corrected = correct_labels(
        tables["checked_ads"], read_table(spark, input_dir, "name_fixes")
    )
    tables["checked_ads"] = corrected.select(SHEET_SCHEMAS["ads"].names)
    Outputs(spark, output_dir).replace_tables(**tables)
    return union_tables(
        *[
            df.select(F.lit(sheet).alias("sheet"), "*")
            for sheet, df in violations_by_sheet.items()
        ]
    )

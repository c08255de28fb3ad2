"""Parse manually entered ad CSVs line by line, so a malformed line cannot affect other records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.operators.cleaning import clean_cells, compute_once
from recordlens.sources.schemas import AD_FIELDS

LINE_KEY = ["file_name", "line_no"]

# Spark's CSV reader is lenient about stray and unclosed quotes, but we need to report them.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),){{{len(AD_FIELDS)}}}\z"


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'\A"|"\z|"(")', "$1")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def parse_ad_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into a ``status`` and typed, cleaned ad columns. Supports streaming input.

    Headers and empty lines are skipped. The status is ``bad_fields`` if the line has the wrong
    field count or invalid quoting, ``bad_year`` if its year is present but not one to four digits,
    and ``ok`` otherwise. The ad columns are null unless the status is ``ok``.
    """
    text = F.concat(F.regexp_replace("line_text", r"\r\z", ""), F.lit(","))
    fields = F.when(
        text.rlike(_LINE_PATTERN),
        F.regexp_extract_all(text, F.lit(f"({_FIELD_PATTERN}),")),
    )

    data_lines_df = lines_df.filter(
        (F.col("line_no") != 1) & ~F.col("line_text").isin("", "\r")
    )
    field_cols = {
        name: _unquote(F.get("fields", i)) for i, name in enumerate(AD_FIELDS.names)
    }
    cleaned_df = clean_cells(
        compute_once(data_lines_df, fields=fields).withColumns(field_cols),
        AD_FIELDS.names,
    )
    status = (
        F.when(F.isnull("fields"), "bad_fields")
        .when(~F.col("year").rlike(r"\A[0-9]{1,4}\z"), "bad_year")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    typed_cols = [
        F.when(is_valid, F.col(f.name).try_cast(f.dataType)).alias(f.name)
        for f in AD_FIELDS
    ]
    return compute_once(cleaned_df, status=status).select(
        *LINE_KEY, "line_text", "status", *typed_cols
    )


def accepted_ads(parsed: DataFrame) -> DataFrame:
    """Return valid lines as typed ad records with their source file name and line number."""
    return parsed.filter(F.col("status") == "ok").select(*LINE_KEY, *AD_FIELDS.names)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return malformed lines with their raw text and rejection ``reason``."""
    invalid_df = parsed.filter(F.col("status") != "ok")
    return invalid_df.select(*LINE_KEY, "line_text", F.col("status").alias("reason"))

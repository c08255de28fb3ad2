"""Input table schemas and schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from recordlens.functions.geometry import GEOMETRY


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def build_schema(names: str, **types: DataType) -> StructType:
    """Build a schema from space-separated column names. Types default to string."""
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


def _prepend_row_number_field(col_name: str, schema: StructType) -> StructType:
    return StructType([StructField(col_name, LongType()), *schema])


AD_FIELDS = build_schema(
    "name job_title address city state location_type additional_details source_type ad_type "
    "source_name year source_location ad_id name_id",
    year=IntegerType(),
)
PERSON_FIELDS = build_schema(
    "name birth_date birth_city birth_state father mother address city state spouse marriage_date "
    "ad_date death_date death_place relatives notes confidence ad_link ad_id name_id"
)

# Sheets are hand-entered, so their values are cleaned on read.
SHEET_SCHEMAS = {
    "ads": _prepend_row_number_field("row_id", AD_FIELDS),
    "people": _prepend_row_number_field("row_id", PERSON_FIELDS),
    "listings": build_schema(
        "name street_address city state job_title year source_name", year=IntegerType()
    ),
    "ad_links": build_schema("ad_id ad_link"),
    "name_fixes": _prepend_row_number_field("fix_id", build_schema("name name_id")),
}

TABLE_SCHEMAS = {
    **SHEET_SCHEMAS,
    "towns": build_schema("town geometry", geometry=GEOMETRY),
    "gazetteer": build_schema("address lon lat", lon=DoubleType(), lat=DoubleType()),
    "geocoder_replies": build_schema(
        "reply_id fetched_at address body",
        reply_id=LongType(),
        fetched_at=TimestampType(),
    ),
    "ad_lines": build_schema("file_name line_no line_text", line_no=LongType()),
    "boundary_lines": build_schema("line_id line_text", line_id=LongType()),
}


def find_schema_errors(
    df: DataFrame, expected_schema: StructType, table_name: str
) -> list[str]:
    """Return an error message for each missing or mistyped column. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    return [
        f"{table_name}.{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected_schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]


def require_schema(df: DataFrame, expected_schema: StructType, table_name: str) -> None:
    """Raise ``SchemaError`` if any expected column is missing or has the wrong type."""
    if errors := find_schema_errors(df, expected_schema, table_name):
        raise SchemaError("; ".join(errors))

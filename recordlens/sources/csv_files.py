"""CSV I/O for spreadsheets and statistics packages: header row, doubled quotes, ``NA`` for null."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlens.functions.geometry import GEOMETRY, geometry_from_wkt, geometry_to_wkt
from recordlens.functions.text import MISSING
from recordlens.operators.cleaning import compute_once
from recordlens.sources.schemas import build_schema, require_schema

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
_ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "nullValue": MISSING,
}
_PRESERVE_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}
_TRIM_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": True,
    "ignoreTrailingWhiteSpace": True,
}
_STRICT_READ_OPTIONS = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}


def write_csv(rows: DataFrame, path: str, codec: str | None = None) -> None:
    """Write CSV files to a new directory, uncompressed unless a ``codec`` is given."""
    writer = rows.write.options(
        **_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE
    )
    writer.csv(path, compression=codec)


def read_csv(
    spark: SparkSession, path: str | list[str], schema: StructType
) -> DataFrame:
    """Read ``write_csv`` output, failing if a header or value does not match the schema."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_PRESERVE_WHITESPACE_OPTIONS, **_STRICT_READ_OPTIONS)
        .csv(path)
    )


def read_hand_entered_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read hand-entered files like ``read_csv``, but allow any line ending and trim whitespace."""
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **_TRIM_WHITESPACE_OPTIONS, **_STRICT_READ_OPTIONS)
        .csv(path)
    )


def layer_to_wkt(layer: DataFrame) -> DataFrame:
    """Validate the type of the ``geometry`` column and serialize it to well-known text (WKT)."""
    require_schema(layer, build_schema("geometry", geometry=GEOMETRY), "layer")
    return layer.withColumn("geometry", geometry_to_wkt("geometry"))


def restore_na_names(rows: DataFrame, name_col: str) -> DataFrame:
    """Restore literal ``NA`` names that were read as null. The column must have no real nulls."""
    return rows.fillna({name_col: MISSING})


def layer_from_wkt(wkt_df: DataFrame, name_col: str) -> DataFrame:
    """Invert ``layer_to_wkt`` for a layer in which every feature has a name in ``name_col``."""
    parsed_df = compute_once(wkt_df, _parsed=geometry_from_wkt("geometry"))
    return (
        restore_na_names(parsed_df, name_col)
        .withColumn("geometry", F.col("_parsed"))
        .drop("_parsed")
    )

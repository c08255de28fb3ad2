"""Load tables from researchers' raw files: CSV sheets and a GeoJSON layer of towns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordlens.operators.ordering import add_row_number
from recordlens.sources.csv_files import read_hand_entered_csv
from recordlens.sources.files import Files
from recordlens.sources.geojson import parse_features
from recordlens.sources.schemas import SHEET_SCHEMAS, TABLE_SCHEMAS

_ROW_NUMBER_COLUMNS = ("row_id", "fix_id")
_TOWN_FILE = "towns.geojsonl"


def read_raw_files(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The tables for which a folder has a ``<table>.csv`` or ``towns.geojsonl``, file or folder."""
    file_names = Files(spark, raw_dir).names(raw_dir)
    tables = {
        name: _read_sheet(spark, f"{raw_dir}/{name}.csv", name)
        for name in (*SHEET_SCHEMAS, "gazetteer")
        if f"{name}.csv" in file_names
    }
    if _TOWN_FILE in file_names:
        tables["towns"] = _read_towns(spark, f"{raw_dir}/{_TOWN_FILE}")
    return tables


def _read_sheet(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a CSV sheet, numbering rows in file and row order if its schema has a row number."""
    schema = TABLE_SCHEMAS[table_name]
    if schema.names[0] not in _ROW_NUMBER_COLUMNS:
        return read_hand_entered_csv(spark, path, schema)
    order_cols = {
        "_file": F.col("_metadata.file_path"),
        "_row": F.monotonically_increasing_id(),
    }
    df = read_hand_entered_csv(spark, path, schema[1:]).withColumns(order_cols)
    return add_row_number(df, list(order_cols), schema.names[0]).select(schema.names)


def _read_towns(spark: SparkSession, path: str) -> DataFrame:
    """Read the town layer. Fail on an invalid feature rather than drop its town from every map."""
    lines = spark.read.text(path).toDF("line_text").filter(F.trim("line_text") != "")
    parse_error = F.raise_error(F.concat_ws(": ", "status", "line_text"))
    return parse_features(lines).select(
        F.coalesce("town", parse_error).alias("town"), "geometry"
    )

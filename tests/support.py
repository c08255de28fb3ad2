"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from recordlens.definitions import build_definition_sql
from recordlens.sources.schemas import TABLE_SCHEMAS


def frame(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and row tuples."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def add_rows(input_dir: Path, table_name: str, rows: Sequence[Mapping]) -> None:
    """Append rows to an input table as a new Parquet file. Omitted columns are null."""
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name])
    )
    pq.write_table(
        arrow_table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def make_inputs(input_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables and return the directory path. Omitted tables are written empty."""
    for name in TABLE_SCHEMAS:
        add_rows(input_dir, name, tables.get(name, []))
    return str(input_dir)


def read_input_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read the raw rows of an input table as dictionaries."""
    return pq.read_table(Path(input_dir, f"{table_name}.parquet")).to_pylist()


def run_sql_definition(
    name: str, input_dir: str, query: str = "SELECT * FROM result"
) -> pa.Table:
    """Materialize an SQL definition in DuckDB as the table ``result``, then run ``query``."""
    with duckdb.connect() as connection:
        for table_path in Path(input_dir).glob("*.parquet"):
            if table_path.stem in build_definition_sql(name) + query:
                connection.register(table_path.stem, pq.read_table(table_path))
        connection.execute(f"CREATE TEMP TABLE result AS {build_definition_sql(name)}")
        return connection.sql(query).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Return rows as sorted tuples, rounding floats in the sort key to tolerate numerical noise."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(_to_naive_utc(column).to_pylist() for column in rows.columns))

    def sort_key(row: tuple) -> tuple[list[str], list[float]]:
        non_float_key = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return non_float_key, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def _to_naive_utc(column: pa.ChunkedArray) -> pa.ChunkedArray:
    return (
        column.cast(pa.timestamp("us"))
        if pa.types.is_timestamp(column.type)
        else column
    )


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-13)
    return a == b


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[Sequence],
    expected: DataFrame | pa.Table | Iterable[Sequence],
) -> None:
    """Assert rows match in any order: floats to nine significant digits, other values exactly."""
    actual_rows = to_sorted_tuples(actual)
    expected_rows = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    row_counts = len(actual_rows), len(expected_rows)
    assert (
        row_counts[0] == row_counts[1]
    ), f"{row_counts[0]} rows instead of {row_counts[1]}"


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp that has no offset as a UTC datetime."""
    return datetime.fromisoformat(f"{text}+00:00")

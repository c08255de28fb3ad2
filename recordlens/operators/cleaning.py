"""Clean and reshape manually entered data. All operators are shuffle-free and support streaming."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordlens.functions.text import MISSING, lookup_literal, pieces

# Tabs are rare, and trimming only spaces is many times faster.
_TRIM_SQL = "if(contains({0}, chr(9)), btrim({0}, ' ' || chr(9)), trim({0})) AS {0}"
_NULL_IF_MISSING_SQL = "if({0} IN ('', '" + MISSING + "'), NULL, {0}) AS {0}"


def clean_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Trim spaces and tabs from string columns, then replace empty or ``NA`` values with null."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    for template in (_TRIM_SQL, _NULL_IF_MISSING_SQL):
        # One SQL string per column is much faster to pass to Spark than a tree of Column objects.
        df = df.selectExpr(
            *[
                (template if c in columns else "{0}").format(f"`{c}`")
                for c in df.columns
            ]
        )
    return df


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Append expensive columns, ensuring that each is evaluated only once per row.

    Spark inlines an ordinary column's expression into downstream filters, once per reference. It
    does not inline through a generator, so the columns are emitted by a single-row generator.
    """
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    computed = rows.withColumn("_values", F.array(values))
    return computed.select("*", F.inline_outer("_values")).drop("_values")


def exclude_values(rows: DataFrame, column: str, values: Iterable[str]) -> DataFrame:
    """Drop rows where the column is null or one of ``values``."""
    return rows.filter(F.isnotnull(column) & ~F.col(column).isin(list(values)))


def exclude_matching(rows: DataFrame, column: str, pattern: str) -> DataFrame:
    """Drop rows where the column contains a regex match. Rows with nulls are kept."""
    return rows.filter(F.isnull(column) | ~F.col(column).rlike(pattern))


def fill_nulls_by_key(
    rows: DataFrame, column: str, key: str, mapping: Mapping[str, str]
) -> DataFrame:
    """Fill a column's nulls by looking up ``key`` in ``mapping``. Unmapped rows are unchanged."""
    return rows.withColumn(column, F.coalesce(column, lookup_literal(key, mapping)))


def explode_delimited(rows: DataFrame, column: str, position_col: str) -> DataFrame:
    """Explode a delimited column, adding one-based positions. A null yields one null element."""
    elements = F.coalesce(pieces(column), F.array(F.lit(None).cast("string")))
    exploded = rows.select("*", F.posexplode(elements).alias(position_col, "_piece"))
    return exploded.withColumns(
        {column: F.col("_piece"), position_col: F.col(position_col) + 1}
    ).drop("_piece")


def explode_delimited_zipped(
    rows: DataFrame, columns: Sequence[str], position_col: str
) -> DataFrame:
    """Zip and explode delimited columns by position, padding null or shorter lists with nulls."""
    arrays = [F.coalesce(pieces(column), F.array()).alias(column) for column in columns]
    exploded = rows.select(
        "*", F.posexplode(F.arrays_zip(*arrays)).alias(position_col, "_pieces")
    )
    unpacked = {column: F.col("_pieces")[column] for column in columns}
    return exploded.withColumns(
        {**unpacked, position_col: F.col(position_col) + 1}
    ).drop("_pieces")


def union_tables(*tables: DataFrame) -> DataFrame:
    """Union tables by name, keeping duplicates. A column that is a string in any table becomes one.

    Spark's implicit coercion would instead cast the strings to numbers and fail on most values.
    """
    schemas = [dict(table.dtypes) for table in tables]
    string_cols = {
        name
        for schema in schemas
        for name, dtype in schema.items()
        if dtype == "string"
    }
    aligned = [
        table.withColumns(
            {
                c: F.col(c).cast("string")
                for c in string_cols
                if schema.get(c) != "string"
            }
        )
        for table, schema in zip(tables, schemas)
    ]
    return reduce(DataFrame.unionByName, aligned)

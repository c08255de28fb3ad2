"""Column expressions and Arrow batch helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Word delimiters: a word is a run of any other characters.
WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split a text into words. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def fingerprint(text: Column | str) -> Column:
    """Return a 16-byte hash of a text. An 8-byte hash would collide at a few billion texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark re-evaluates an expression referenced inside a higher-order function for every array
    element, whereas a lambda variable is only looked up.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow UDF.

    Arguments are converted row by row to avoid holding a batch of long texts in memory twice.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*columns)
        return pa.array(
            [func(*[scalar.as_py() for scalar in row]) for row in rows], arrow_type
        )

    return F.arrow_udf(apply_to_batch, return_type)


def rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch rows sorted by numeric ``keys`` so that no group spans two batches.

    Each batch is yielded with the zero-based group index of each of its rows.
    """
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        key_changed = np.any([np.diff(buffered[key]) for key in keys], axis=0)
        group_ids = np.append(0, np.cumsum(key_changed))
        if last_group_start := np.searchsorted(group_ids, group_ids[-1]):
            yield buffered[:last_group_start], group_ids[:last_group_start]
            buffered = buffered[last_group_start:]
    if buffered is not None:
        yield buffered, np.zeros(len(buffered), np.int64)

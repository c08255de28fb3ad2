"""The gazetteer index: a precomputed position lookup table, bucketed by address key.

When the input directory has an index, a lookup shuffles only its own addresses, and the gazetteer
is neither deduplicated nor shuffled again. A stale index is ignored.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from recordlens.operators.geocode import build_position_lookup
from recordlens.operators.sizes import get_shuffle_partitions
from recordlens.sources.buckets import read_bucketed_table, write_bucketed_table
from recordlens.sources.files import Files
from recordlens.sources.outputs import Outputs
from recordlens.sources.tables import read_table, table_path

INDEX_TABLE = "gazetteer_index"

_log = logging.getLogger(__name__)


def write_index(input_dir: str, outputs: Outputs) -> DataFrame:
    """Write the index for the gazetteer in ``input_dir``, with one bucket per shuffle partition."""
    source_version = _get_gazetteer_version(outputs.spark, input_dir)
    positions = build_position_lookup(read_table(outputs.spark, input_dir, "gazetteer"))
    num_buckets = get_shuffle_partitions(positions)
    return write_bucketed_table(
        outputs,
        INDEX_TABLE,
        positions,
        "address_key",
        num_buckets,
        source=source_version,
    )


def read_positions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the position lookup from the index if it is up to date, or build it from the gazetteer."""
    index_store = Outputs(spark, input_dir)
    if manifest := index_store.manifest(INDEX_TABLE):
        if manifest.properties["source"] == _get_gazetteer_version(spark, input_dir):
            return read_bucketed_table(index_store, INDEX_TABLE)
        _log.warning(
            "The gazetteer has changed since %s/%s was made", input_dir, INDEX_TABLE
        )
    return build_position_lookup(read_table(spark, input_dir, "gazetteer"))


def _get_gazetteer_version(spark: SparkSession, input_dir: str) -> str:
    path = table_path(input_dir, "gazetteer")
    return Files(spark, path).version(path)

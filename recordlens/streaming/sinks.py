"""Streaming sinks. Both resume after a restart without losing or duplicating rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from recordlens.session import session_settings
from recordlens.sources.outputs import Outputs, batch_output_name, create_empty_df
from recordlens.sources.scratch import temporary_tables
from recordlens.sources.upserts import PARTITION_COLUMN, upsert

BatchTransform = Callable[[DataFrame], DataFrame]

# The queries keep state for every key they have seen, which can outgrow the JVM heap, so default
# to RocksDB. Values already set on the session take precedence.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a file stream.

    Attributes:
        files_per_batch: Maximum files per micro-batch. By default, batches are capped at 1 TiB.
        interval: Processing-time trigger interval, such as ``"1 minute"``. If set, the job runs
            until stopped. By default it uses ``availableNow``, which suits scheduled runs.
    """

    files_per_batch: int | None = None
    interval: str | None = None


DEFAULT_TRIGGER = Pace()


def append_exactly_once(
    outputs: Outputs,
    trigger_config: Pace,
    checkpoint_name: str,
    stream_df: DataFrame,
    **transforms: BatchTransform,
) -> list[DataFrame]:
    """Append each micro-batch to the named tables via their transforms, and return the tables.

    Each batch is materialized once, regardless of the number of tables, and written to its own
    directory in each table. Replays are idempotent because existing batch outputs are skipped.
    """

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession) as materialize:
            materialized_df = materialize(batch_df)
            for table, transform in transforms.items():
                if not outputs.has(batch_output_name(table, batch_id)):
                    outputs.replace_table(
                        batch_output_name(table, batch_id), transform(materialized_df)
                    )

    _run(
        outputs,
        trigger_config,
        checkpoint_name,
        stream_df.writeStream.foreachBatch(append_batch),
    )
    empty_df = create_empty_df(outputs.spark, stream_df.schema)
    return [
        outputs.read_batches(table, transform(empty_df).schema)
        for table, transform in transforms.items()
    ]


def upsert_stream(
    outputs: Outputs,
    trigger_config: Pace,
    table_name: str,
    totals_df: DataFrame,
    deduplicate: BatchTransform,
    partition_expr: Column,
) -> DataFrame:
    """Upsert the updated rows of a streaming aggregation into a table after each micro-batch.

    The updates are running totals rather than deltas, so replaying a batch is idempotent. See
    ``upsert`` for ``deduplicate`` and ``partition_expr``.
    """

    def upsert_batch(updates_df: DataFrame, _batch_id: int) -> None:
        upsert(outputs, table_name, updates_df, deduplicate, partition_expr)

    _run(
        outputs,
        trigger_config,
        table_name,
        totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
    )
    return outputs.read_partitions(table_name, totals_df.schema, PARTITION_COLUMN)


def _run(
    outputs: Outputs,
    trigger_config: Pace,
    checkpoint_name: str,
    writer: DataStreamWriter,
) -> None:
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    session_conf = outputs.spark.conf.getAll
    settings = {
        key: session_conf.get(key, value)
        for key, value in _ROCKSDB_STATE_CONFIG.items()
    }
    with session_settings(outputs.spark, settings):
        checkpoint_path = f"{outputs.folder}/checkpoints/{checkpoint_name}"
        query = writer.trigger(**trigger_options).start(
            checkpointLocation=checkpoint_path
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

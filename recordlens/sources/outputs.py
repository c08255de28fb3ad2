"""Named outputs stored at fixed paths and overwritten through a staged commit.

An output is the directory ``<folder>/<name>``. A new version is written to ``_staging`` with a
manifest, committed by moving it to ``_pending``, and then swapped with the old version. As a
result, the fixed path never holds partial or duplicate data, an interrupted swap is completed by
the next commit, and a table can be overwritten with a DataFrame derived from it. Each output
supports only one writer at a time.

A run only deletes data that it wrote. Versions from earlier runs are archived under ``_superseded``
instead, and files not listed in a manifest keep their paths. Versions are deduplicated by digest:
if an intact version has the same rows as a new one, it is kept or restored and the new one is
discarded. Reruns on the same inputs are therefore idempotent.
"""

import logging
import re
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordlens.session import run_concurrently
from recordlens.sources.csv_files import read_csv, write_csv
from recordlens.sources.files import Files
from recordlens.sources.manifests import MANIFEST_FILE, Manifest, RowStatsObserver
from recordlens.sources.scratch import new_scratch_path

_SUCCESS_MARKER = "_SUCCESS"
# Identifies a version's files in a directory that Spark wrote without a manifest.
_SPARK_FILE_PATTERN = re.compile(
    rf"{_SUCCESS_MARKER}|part-[0-9]+-[0-9a-f-]{{36}}.*|\w+=.*"
)
_log = logging.getLogger(__name__)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    columns = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(columns).limit(0)


def batch_output_name(name: str, batch_id: int) -> str:
    """Return the output name for an incremental batch. A plain read of ``name`` has all batches."""
    return f"{name}/batch={batch_id}"


class Outputs:
    """Manages the output directory of one job run, on any file system that Spark can write to.

    If no directory is given, a new one is used under the session's shared scratch directory.
    """

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.folder = str(output_dir or new_scratch_path(spark, "output"))
        self._files = Files(spark, self.folder)
        self._run = uuid.uuid4().hex

    def replace_table(
        self, name: str, df: DataFrame, codec: str | None = None
    ) -> DataFrame:
        """Overwrite a Parquet output and return a DataFrame that reads the stored data."""

        def write_parquet(output_df: DataFrame, path: str) -> None:
            output_df.write.parquet(path, compression=codec)

        self._replace(name, RowStatsObserver(df, "parquet"), write_parquet)
        return self.read_table(name, df.schema)

    def replace_tables(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Run ``replace_table`` concurrently for several independent tables."""
        steps = [partial(self.replace_table, name, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, steps)))

    def replace_csv(
        self, name: str, df: DataFrame, codec: str | None = None
    ) -> DataFrame:
        """Overwrite a CSV output and return a DataFrame that reads the stored data."""
        observer = RowStatsObserver(df, f"csv.{codec}" if codec else "csv")
        self._replace(name, observer, partial(write_csv, codec=codec))
        return self.read_csv(name, df.schema)

    def replace_partitions(self, name: str, df: DataFrame, partition_col: str) -> None:
        """Overwrite only the Parquet partitions present in ``df``, in a single write.

        Each partition is committed as a separate output, ``<name>/<partition_col>=<value>``.
        """
        with self._staging() as path:
            df.hint("rebalance", partition_col).write.parquet(
                path, partitionBy=partition_col
            )
            for partition in self._files.names(path):
                if partition.startswith(f"{partition_col}="):
                    self._commit(f"{name}/{partition}", f"{path}/{partition}")

    @contextmanager
    def replacing(self, name: str, **properties: int | str) -> Iterator[str]:
        """Yield a staging path for Spark to write to, and commit it if the block succeeds."""
        with self._staging() as path:
            yield path
            self._commit(name, path, properties=properties)

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        """Read a Parquet output, or return an empty DataFrame if it was never written."""
        return self._read_parquet([name], schema)

    def read_partitions(
        self,
        name: str,
        schema: StructType,
        partition_col: str,
        values: Iterable[object] | None = None,
    ) -> DataFrame:
        """Read the given partitions of a Parquet table, or all partitions by default."""
        values = self.partitions(name, partition_col) if values is None else values
        return self._read_parquet(
            [f"{name}/{partition_col}={value}" for value in values], schema
        )

    def read_batches(
        self, name: str, schema: StructType, batch_ids: Iterable[int] | None = None
    ) -> DataFrame:
        """Read the given batches of an incremental table, or all batches by default."""
        return self.read_partitions(name, schema, "batch", batch_ids)

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a CSV output, raising ``FileNotFoundError`` if it was never written."""
        if not (path := self.current_path(name)):
            raise FileNotFoundError(f"{name} has not been published in {self.folder}")
        return read_csv(self.spark, self._paths_of_rows(path), schema)

    def partitions(self, name: str, partition_col: str) -> list[str]:
        """List a table's partition values."""
        locations = f"{self.folder}/{name}", self._pending(name)
        entries = {
            entry.partition("=")
            for path in locations
            for entry in self._files.names(path)
        }
        return sorted(
            value for col_name, _, value in entries if col_name == partition_col
        )

    def has(self, name: str) -> bool:
        """Return whether a complete version of an output exists at its fixed path."""
        return self._files.exists(f"{self.folder}/{name}/{_SUCCESS_MARKER}")

    def current_path(self, name: str) -> str | None:
        """Return the path of an output's latest complete version, if any."""
        locations = self._pending(name), f"{self.folder}/{name}"
        return next(
            (
                path
                for path in locations
                if self._files.exists(f"{path}/{_SUCCESS_MARKER}")
            ),
            None,
        )

    def manifest(self, name: str) -> Manifest | None:
        """Return the manifest of an output's latest complete version, if any."""
        return (
            Manifest.read(self._files, path)
            if (path := self.current_path(name))
            else None
        )

    def _replace(
        self,
        name: str,
        observer: RowStatsObserver,
        write_fn: Callable[[DataFrame, str], None],
    ) -> None:
        with self._staging() as path:
            write_fn(observer.rows, path)
            self._commit(name, path, **observer.result())

    @contextmanager
    def _staging(self) -> Iterator[str]:
        with self._files.temporary_folder(f"{self.folder}/_staging") as temp_dir:
            yield f"{temp_dir}/edition"

    def _commit(self, name: str, staging_path: str, **manifest_fields: object) -> None:
        self._files.touch(f"{staging_path}/{_SUCCESS_MARKER}")
        manifest = Manifest(
            self._run,
            _utc_timestamp(),
            self._files.sizes(staging_path),
            **manifest_fields,
        )
        manifest.write(self._files, staging_path)
        self._put_pending_in_place(name)
        source_path = self._edition_with(name, manifest.digest) or staging_path
        if source_path != f"{self.folder}/{name}":
            self._files.move(source_path, self._pending(name))
            self._put_pending_in_place(name)
        _log.info("Stored %s/%s", self.folder, name)

    def _edition_with(self, name: str, digest: str | None) -> str | None:
        """Return the path of an intact current or superseded version with this digest, if any."""
        if digest is None:
            return None
        archive_dir = f"{self.folder}/_superseded/{name}"
        archived_paths = [
            f"{archive_dir}/{entry}"
            for entry in self._files.names(archive_dir)
            if digest in entry
        ]
        for path in (f"{self.folder}/{name}", *archived_paths):
            manifest = Manifest.read(self._files, path)
            if (
                manifest
                and manifest.digest == digest
                and not manifest.damaged_files(self._files, path)
            ):
                return path
        return None

    def _pending(self, name: str) -> str:
        return f"{self.folder}/_pending/{name}"

    def _put_pending_in_place(self, name: str) -> None:
        pending_path = self._pending(name)
        target_path = f"{self.folder}/{name}"
        if not self._files.exists(pending_path):
            return
        if self._files.exists(target_path):
            old_manifest = Manifest.read(self._files, target_path)
            entries = set(self._files.names(target_path))
            tracked_files = (
                {MANIFEST_FILE, *old_manifest.files}
                if old_manifest
                else set(filter(_SPARK_FILE_PATTERN.fullmatch, entries))
            )
            for untracked_file in entries - tracked_files:
                self._files.move(
                    f"{target_path}/{untracked_file}",
                    f"{pending_path}/{untracked_file}",
                )
            if old_manifest and old_manifest.run == self._run:
                self._files.remove(target_path)
            else:
                archive_name = (
                    f"{_utc_timestamp()}-{old_manifest.digest}"
                    if old_manifest and old_manifest.digest
                    else _utc_timestamp()
                )
                self._files.move(
                    target_path, f"{self.folder}/_superseded/{name}/{archive_name}"
                )
                _log.info(
                    "Set an earlier run's edition of %s aside under _superseded", name
                )
        self._files.move(pending_path, target_path)

    def _paths_of_rows(self, version_dir: str) -> list[str]:
        """Validate a version and return its directory, or its data files if some are untracked."""
        if not (manifest := Manifest.read(self._files, version_dir)):
            return [version_dir]
        if damaged := manifest.damaged_files(self._files, version_dir):
            raise OSError(
                f"Files of {version_dir} are missing or changed: {', '.join(damaged)}"
            )
        if set(self._files.names(version_dir)) == {MANIFEST_FILE, *manifest.files}:
            return [version_dir]
        return [
            f"{version_dir}/{name}"
            for name in manifest.files
            if name != _SUCCESS_MARKER
        ]

    def _read_parquet(self, names: list[str], schema: StructType) -> DataFrame:
        version_dirs = filter(None, map(self.current_path, names))
        if paths := [
            path
            for version_dir in version_dirs
            for path in self._paths_of_rows(version_dir)
        ]:
            return self.spark.read.schema(schema).parquet(*paths)
        return create_empty_df(self.spark, schema)


def _utc_timestamp() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"

"""Tests for manifests and the output directory state after reruns, killed runs and upserts."""

import subprocess
import sys
import time
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recordlens.session import session_settings
from recordlens.sources.outputs import Outputs
from recordlens.sources.upserts import (
    PARTITION_COLUMN,
    NUM_PARTITIONS_KEY,
    partition_by_hash,
    upsert,
)
from tests.support import assert_same_rows, frame

KILL_DURING_WRITE_SCRIPT = """
import os, pathlib, signal, sys
from recordlens import build_session
from recordlens.sources.outputs import Outputs
with Outputs(build_session("local[1]"), sys.argv[1]).replacing("t") as path:
    pathlib.Path(path).mkdir()
    pathlib.Path(path, "part-half.csv").write_text("id")
    os.kill(os.getpid(), signal.SIGKILL)
"""


def list_files(directory):
    return set(filter(Path.is_file, directory.rglob("*")))


def test_manifest_records_row_count_and_file_sizes(spark, tmp_path):
    Outputs(spark, tmp_path).replace_csv("t", spark.range(0, 7, numPartitions=2))
    manifest = Outputs(spark, tmp_path).manifest("t")
    sizes = {file.name: file.stat().st_size for file in tmp_path.glob("t/*.csv")}
    assert manifest.rows == 7 and manifest.files == sizes | {"_SUCCESS": 0}


def test_digests_match_only_for_identical_rows(spark, tmp_path):
    def compute_digest(*rows):
        outputs = Outputs(spark, tmp_path / uuid.uuid4().hex)
        outputs.replace_table(
            "t", frame(spark, "a string, b string, c array<int>", rows)
        )
        return outputs.manifest("t").digest

    base = ("x", None, [1, None])
    swapped_columns = (None, "x", [1, None])
    swapped_elements = ("x", None, [None, 1])
    digests = [
        compute_digest(),
        compute_digest(base),
        compute_digest(swapped_columns),
        compute_digest(swapped_elements),
        compute_digest(base, base),
    ]
    assert len(set(digests)) == 5 and compute_digest(
        base, swapped_columns
    ) == compute_digest(swapped_columns, base)


def test_reruns_are_idempotent_and_preserve_unmanaged_files(spark, tmp_path):
    def run():
        outputs = Outputs(spark, tmp_path)
        for size in (2, 3):
            assert outputs.replace_table("t", spark.range(size)).count() == size

    run()
    (tmp_path / "t" / f"part-00000-{uuid.uuid4()}.mine").touch()
    files_before = list_files(tmp_path)
    run()
    assert list_files(tmp_path) == files_before == list_files(tmp_path / "t")


def test_corrupted_output_fails_on_read_and_can_be_replaced(spark, tmp_path):
    df = spark.range(0, 4, numPartitions=2)
    Outputs(spark, tmp_path).replace_csv("t", df)
    next(tmp_path.glob("t/*.csv")).write_text("id\n")
    with pytest.raises(OSError, match="missing or changed"):
        Outputs(spark, tmp_path).read_csv("t", df.schema)
    assert_same_rows(Outputs(spark, tmp_path).replace_csv("t", df), df)


def test_partial_output_is_cleaned_up_after_killed_run(spark, tmp_path):
    Outputs(spark, tmp_path).replace_csv("t", spark.range(2))
    files_before = list_files(tmp_path)
    command = [sys.executable, "-c", KILL_DURING_WRITE_SCRIPT, tmp_path]
    assert (
        subprocess.run(command, cwd=Path(__file__).parents[1], timeout=300).returncode
        == -9
    )
    deadline = time.monotonic() + 60
    while list_files(tmp_path) != files_before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert list_files(tmp_path) == files_before


def test_upsert_preserves_partitioning_and_recovers_from_interruption(spark, tmp_path):
    def run_upsert(num_keys, value):
        outputs = Outputs(spark, tmp_path)
        updates_df = spark.range(num_keys).withColumn("value", F.lit(value))

        def keep_max_value(df):
            return df.groupBy("id").agg(F.max("value").alias("value"))

        updated_partitions = upsert(
            outputs,
            "t",
            updates_df,
            keep_max_value,
            partition_by_hash(outputs, "t", "id"),
        )
        return updated_partitions, outputs.read_partitions(
            "t", updates_df.schema, PARTITION_COLUMN
        )

    with session_settings(spark, {NUM_PARTITIONS_KEY: "3"}):
        assert run_upsert(30, 1)[0] == ["1-of-3", "2-of-3", "3-of-3"]
    (partition,), _ = run_upsert(1, 2)
    (tmp_path / f"t/part={partition}").rename(tmp_path / f"_pending/t/part={partition}")
    assert run_upsert(0, 9)[0] == []
    expected = [(0, 3), *[(key, 1) for key in range(1, 30)]]
    assert_same_rows(run_upsert(1, 3)[1], expected)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/t").drop(PARTITION_COLUMN), expected
    )

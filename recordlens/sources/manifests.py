"""Manifests that record the run, files, row count and content digest of each output version."""

import hashlib
import json
from dataclasses import asdict, dataclass, field
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from recordlens.session import ObservedMetrics
from recordlens.sources.files import Files

MANIFEST_FILE = "_MANIFEST.json"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one version of an output, stored alongside its data files.

    Attributes:
        run: The ID of the run that wrote the version.
        made_at: The creation timestamp, in UTC.
        files: Mapping from file name to size in bytes. Unlisted files are not part of the version.
        rows: The row count, if collected.
        digest: A checksum of the format and rows, independent of row order and file layout.
        properties: Additional metadata needed by readers, such as the number of buckets.
    """

    run: str
    made_at: str
    files: dict[str, int]
    rows: int | None = None
    digest: str | None = None
    properties: dict[str, int | str] = field(default_factory=dict)

    @classmethod
    def read(cls, fs: Files, directory: str) -> Self | None:
        """Read the manifest from a directory, or return ``None`` if there is none."""
        path = f"{directory}/{MANIFEST_FILE}"
        return cls(**json.loads(fs.read_text(path))) if fs.exists(path) else None

    def write(self, fs: Files, directory: str) -> None:
        """Write the manifest to its version's directory."""
        fs.write_text(
            f"{directory}/{MANIFEST_FILE}", json.dumps(asdict(self), indent=1)
        )

    def damaged_files(self, fs: Files, directory: str) -> list[str]:
        """Return the listed files that are missing from the directory or differ in size."""
        actual_sizes = fs.sizes(directory)
        return [
            name for name, size in self.files.items() if actual_sizes.get(name) != size
        ]


class RowStatsObserver:
    """Collects a row count and content digest during a write, without an extra pass.

    Attributes:
        rows: The observed DataFrame. Write this instead of the input DataFrame.
    """

    def __init__(self, rows: DataFrame, file_format: str) -> None:
        # xxhash64 skips nulls, so also hash a null flag per column and hash nested values as JSON.
        hash_inputs = [
            (
                f"`{c.name}`, isnull(`{c.name}`)"
                if isinstance(c.dataType, AtomicType)
                else f"to_json(array(`{c.name}`))"
            )
            for c in rows.schema
        ]
        hashed_df = rows.withColumn(
            "_code", F.expr(f"xxhash64({', '.join(hash_inputs)})")
        )
        hash_sum = F.sum(F.col("_code").cast("decimal(28, 0)"))
        self._sums = ObservedMetrics(hashed_df, rows=F.count("*"), total=hash_sum)
        self._kind = f"{file_format} {rows.schema.simpleString()}"
        self.rows = self._sums.rows.drop("_code")

    def result(self) -> dict[str, int | str]:
        """Return the ``rows`` and ``digest`` manifest fields. Call after the write completes."""
        metrics = self._sums.result()
        row_count = metrics.get("rows", 0)
        hash_sum = metrics.get("total")
        digest = hashlib.sha256(
            f"{self._kind} {row_count} {hash_sum}".encode()
        ).hexdigest()[:32]
        return {"rows": row_count, "digest": digest}

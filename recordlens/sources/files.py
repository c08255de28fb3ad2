"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop ``FileSystem`` for a given directory."""

    def __init__(self, spark: SparkSession, directory: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(directory).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing directory."""
        return self._system.isDirectory(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        return list(self._entries(directory))

    def sizes(self, directory: str) -> dict[str, int]:
        """Return the total size in bytes of each entry in a directory, keyed by name."""

        def get_size(status: object) -> int:
            if status.isFile():
                return status.getLen()
            return self._system.getContentSummary(status.getPath()).getLength()

        return {
            name: get_size(status) for name, status in self._entries(directory).items()
        }

    def version(self, path: str) -> str:
        """Fingerprint a file or a directory's entries by name, size and modification time."""
        entries = sorted(self._entries(path).items())
        file_stats = [
            (name, status.getLen(), status.getModificationTime())
            for name, status in entries
        ]
        return hashlib.sha256(repr(file_stats).encode()).hexdigest()

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._system.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._system.createNewFile(self._path(path))

    def move(self, path: str, new_path: str) -> None:
        """Move a file or directory, failing if the destination already exists."""
        source = self._path(path)
        target = self._path(new_path)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(source, target):
            raise OSError(f"Cannot move {path} to {new_path}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Only use this on directories created by this run."""
        self._system.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark a scratch directory just created by this run for deletion on application exit."""
        self._system.deleteOnExit(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a new directory, deleted when the block exits or the application is terminated."""
        path = f"{parent}/{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(path))
        self.remove_at_exit(path)
        try:
            yield path
        finally:
            self.remove(path)
            self._system.cancelDeleteOnExit(self._path(path))

    def _entries(self, directory: str) -> dict[str, object]:
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return {status.getPath().getName(): status for status in statuses}

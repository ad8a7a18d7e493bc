"""Directory operations for Hadoop-compatible file systems."""

import posixpath
from concurrent.futures import ThreadPoolExecutor
from typing import ClassVar

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

COMPLETE_MARKER = "_COMPLETE"

# Object stores implement a move as a copy, so run moves in parallel.
_MAX_PARALLEL_MOVES = 16


class Storage:
    """Wrapper around the Hadoop file system for `location`.

    Tracks the directories created by this process and refuses to delete anything else, so no
    argument, setting or marker file can cause the library to delete pre-existing data.
    """

    _created: ClassVar[set[str]] = set()

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return `path` as a fully qualified URI, as required by the catalog."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at `path`."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether `path` is an existing file."""
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def is_empty(self, path: str) -> bool:
        """Return whether the directory at `path` is empty."""
        return len(self._fs.listStatus(self._path(path))) == 0

    def names_in(self, path: str) -> list[str]:
        """Return the sorted entry names in `path`, excluding those Spark treats as hidden."""
        if not self.exists(path):
            return []
        names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob `pattern`."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern))
        ]

    def size(self, path: str) -> int:
        """Return the total size in bytes of the files under `path`."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def ensure_folder(self, path: str) -> None:
        """Create a directory if it is missing, without registering it as deletable."""
        self._fs.mkdirs(self._path(path))

    def create_folder(self, path: str, remove_on_exit: bool = False) -> None:
        """Create a directory that `remove` is allowed to delete. Fail if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.ensure_folder(path)
        self._created.add(path)
        if remove_on_exit:
            self._fs.deleteOnExit(self._path(path))

    def created(self, path: str) -> bool:
        """Return whether `path` or its immediate parent was created by `create_folder`."""
        return path in self._created or posixpath.dirname(path) in self._created

    def remove(self, path: str) -> None:
        """Recursively delete `path`, which must have been `created` by this process."""
        if not self.created(path):
            raise PermissionError(f"{path} was not created by this run")
        self._fs.delete(self._path(path), True)
        self._created.discard(path)

    def rename(self, source: str, target: str) -> None:
        """Move a path without making it deletable. Tolerates an identical concurrent move."""
        try:
            if not self._fs.rename(self._path(source), self._path(target)):
                raise OSError(f"could not move {source} to {target}")
        except (OSError, Py4JJavaError):
            if self.exists(source) or not self.exists(target):
                raise

    def move_folder(self, source: str, target: str) -> None:
        """Move a directory. The target is deletable only if the source was."""
        self.rename(source, target)
        if self.created(source):
            self._created.add(target)
        else:
            self._disown(target)
        self._created.discard(source)

    def move_files(self, source_to_target: dict[str, str], own: bool) -> None:
        """Move each source directory's data files to its target, creating the target if needed.

        `own` indicates that this process owns the files. If false, the targets can no longer be deleted.
        """
        moves = []
        for source, target in source_to_target.items():
            self.ensure_folder(target)
            if not own:
                self._disown(target)
            moves += [
                (f"{source}/{name}", f"{target}/{name}")
                for name in self.names_in(source)
            ]
        with ThreadPoolExecutor(_MAX_PARALLEL_MOVES) as pool:
            list(pool.map(lambda move: self.rename(*move), moves))

    def touch(self, path: str) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path(path))

    def mark_complete(self, path: str) -> None:
        """Write the completion marker to indicate that a directory is fully written."""
        self.touch(f"{path}/{COMPLETE_MARKER}")

    def is_complete(self, path: str) -> bool:
        """Return whether the directory at `path` has a completion marker."""
        return self.exists(f"{path}/{COMPLETE_MARKER}")

    def completed_at(self, path: str) -> float:
        """Return the time `path` was marked complete, in seconds since the epoch."""
        marker_status = self._fs.getFileStatus(self._path(f"{path}/{COMPLETE_MARKER}"))
        return marker_status.getModificationTime() / 1000

    def _disown(self, path: str) -> None:
        self._created.difference_update([path, posixpath.dirname(path)])

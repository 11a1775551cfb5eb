"""File and folder operations on any file system Spark supports, including non-destructive folder replacement."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

# Spark's readers skip names with these prefixes, so in-progress output is never read as data.
_HIDDEN_PREFIXES = ("_", ".")

# Non-data output left by writers: uncommitted folders, commit markers and checksums.
_UNCOMMITTED_PREFIXES = ("_temporary", "_staging", ".")
_MARKER_FILE_PATTERN = r"_SUCCESS|\..*\.crc|.*\._COPYING_"


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip the file or folder, even when given its path explicitly."""
    return posixpath.basename(path).startswith(_HIDDEN_PREFIXES)


class _FolderEntry(NamedTuple):
    """A file or subfolder in a folder listing."""

    name: str
    is_folder: bool


class Storage:
    """File and folder operations on the Hadoop file system that contains ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop_conf = spark._jsc.hadoopConfiguration()
        self._files = self._path(path).getFileSystem(self._hadoop_conf)
        self._own: set[str] = set()

    def holds(self, path: str) -> bool:
        """Return whether the path is on this file system."""
        return (
            self._path(path)
            .getFileSystem(self._hadoop_conf)
            .getUri()
            .equals(self._files.getUri())
        )

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def subfolders(self, folder: str) -> list[str]:
        """Return the names of non-hidden subfolders, or an empty list if the folder does not exist."""
        return [
            entry.name
            for entry in self._entries(folder)
            if entry.is_folder and not is_hidden(entry.name)
        ]

    def files_under(
        self, folder: str, descend: Callable[[str], bool] = lambda path: True
    ) -> Iterator[str]:
        """Yield file paths recursively, skipping marker files and uncommitted output.

        If ``descend`` returns false for a subfolder, its path is yielded instead of its files.
        """
        for name, is_folder in self._entries(folder):
            path = posixpath.join(folder, name)
            if (
                name.startswith(_UNCOMMITTED_PREFIXES)
                if is_folder
                else re.fullmatch(_MARKER_FILE_PATTERN, name)
            ):
                continue
            yield from (
                self.files_under(path, descend)
                if is_folder and descend(path)
                else [path]
            )

    def first_part(self, folder: str) -> str:
        """Return the first part file's name, or an empty string. Spark generates new file names on every write."""
        parts = self._files.globStatus(
            self._path(re.sub(r"[][{}*?\\]", r"\\\g<0>", folder) + "/part-*")
        )
        return parts[0].getPath().getName() if parts else ""

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def write_line(self, path: str, line: str) -> None:
        """Create a new file containing a single line."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(f"{line}\n".encode())
        finally:
            stream.close()

    def read_line(self, path: str) -> str:
        """Read a file written by `write_line`, without the trailing newline."""
        stream = self._files.open(self._path(path))
        try:
            return stream.readAllBytes().decode().removesuffix("\n")
        finally:
            stream.close()

    def discard(self, folder: str) -> None:
        """Delete a folder only if this instance created it for staging or moved it out of a staging folder."""
        if folder in self._own:
            self._own.remove(folder)
            self._files.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")
        if posixpath.dirname(source) in self._own:
            self._own.add(target)

    @contextmanager
    def staging(self, parent: str) -> Iterator[str]:
        """Yield a new hidden staging folder, and delete it with any remaining contents on exit."""
        folder = f"{parent}/_staging-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._own.add(folder)
        try:
            yield folder
        finally:
            self.discard(folder)

    def temporary_folder(self, parent: str) -> str:
        """Create a hidden folder that is deleted when the application exits."""
        folder = f"{parent}/_scratch-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))
        return folder

    def set_aside(self, folder: str) -> str | None:
        """Archive a folder under the hidden sibling ``_replaced``. Return its new path, or ``None`` if missing."""
        if not self.exists(folder):
            return None
        parent, name = posixpath.split(folder)
        archive_path = f"{parent}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{name}"
        self.move(folder, archive_path)
        return archive_path

    def earlier_versions(self, folder: str) -> list[str]:
        """Return the paths of the folder's versions archived by `set_aside`, newest first."""
        parent, name = posixpath.split(folder)
        archived = reversed(self.subfolders(f"{parent}/_replaced"))
        return [
            f"{parent}/_replaced/{version}"
            for version in archived
            if version.partition("-")[2] == name
        ]

    def publish(self, staged: str, target: str) -> str | None:
        """Move a staged folder to ``target``, archiving any previous version and restoring it on failure.

        Return the path of the archived version, if any.
        """
        archive_path = self.set_aside(target)
        try:
            self.move(staged, target)
        except BaseException:
            if archive_path:
                self.move(archive_path, target)
            raise
        return archive_path

    def _entries(self, folder: str) -> list[_FolderEntry]:
        statuses = (
            self._files.listStatus(self._path(folder)) if self.is_folder(folder) else []
        )
        return sorted(
            _FolderEntry(status.getPath().getName(), status.isDirectory())
            for status in statuses
        )

"""File operations that jobs need beyond DataFrame I/O, for any Hadoop file system."""

import re
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Location:
    """A fully qualified path, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._settings = spark._jsc.hadoopConfiguration()
        unqualified = self._hadoop.Path(path)
        self._system = unqualified.getFileSystem(self._settings)
        self._path = self._system.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    @property
    def uri(self) -> str:
        return self._path.toUri().toASCIIString()

    @property
    def hides_non_ascii_names(self) -> bool:
        """Whether the JVM skips non-ASCII file names, as it does on a local disk without a UTF-8 locale."""
        encoding = self._spark._jvm.java.lang.System.getProperty(
            "sun.jnu.encoding", "UTF-8"
        )
        return self.uri.startswith("file:") and encoding != "UTF-8"

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isFile()

    def folders(self) -> list[str]:
        """Return the subdirectory names, or an empty list if this path does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return [
            status.getPath().getName() for status in statuses if status.isDirectory()
        ]

    def count_files(self) -> int:
        return self._system.getContentSummary(self._path).getFileCount()

    def find(self, name_glob: str) -> Iterator["Location"]:
        """Recursively find files and directories by name. Globbing runs in the JVM, so only matches reach Python."""
        parent_glob = _escape_glob(str(self))
        while len(self._glob(f"{parent_glob}/*")):
            for status in self._glob(f"{parent_glob}/{name_glob}"):
                yield Location(self._spark, status.getPath().toString())
            parent_glob += "/*"

    def _glob(self, pattern: str):
        return self._system.globStatus(self._hadoop.Path(pattern)) or []

    def is_named(self, name_glob: str) -> bool:
        return self._hadoop.GlobFilter(name_glob).accept(self._path)

    def copy_to(self, target: "Location") -> None:
        """Copy this file, preserving its modification time."""
        self._hadoop.FileUtil.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            self._settings,
        )
        target._system.setTimes(
            target._path,
            self._system.getFileStatus(self._path).getModificationTime(),
            -1,
        )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        self._system.mkdirs(self._path)

    def draft(self) -> "Location":
        """Return a unique temporary sibling path that Spark's readers ignore."""
        return Location(
            self._spark,
            f"{self._path.getParent().toString()}/_draft-{uuid.uuid4().hex}",
        )

    def move_to(self, target: "Location") -> None:
        """Atomically rename this directory. If the target exists, raise FileExistsError and leave its files intact.

        A file rename may overwrite a concurrent writer's file. A directory that loses the race ends up nested inside
        the target instead, so the conflict can be detected.
        """
        self._system.mkdirs(target._path.getParent())
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")
        if Location(self._spark, f"{target}/{self._path.getName()}").exists():
            raise FileExistsError(str(target))

    def create_text(self, text: str) -> None:
        """Atomically create this file and its parent directory. Only one concurrent writer can succeed."""
        parent_dir = Location(self._spark, self._path.getParent().toString())
        temp_dir = parent_dir.draft()
        stream = self._system.create(
            self._hadoop.Path(temp_dir._path, self._path.getName()), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_dir.move_to(parent_dir)

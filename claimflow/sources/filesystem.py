"""File system operations missing from the DataFrame API, for any storage Spark supports."""

import re
from contextlib import closing
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def resolve_arrow_path(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path, which is not percent-encoded, to a PyArrow file system and path."""
    if local_match := re.fullmatch(
        r"file:(?://)?(/.*)|((?!\w+://).*)", location, re.DOTALL
    ):
        return LocalFileSystem(), local_match[1] or local_match[2]
    return FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", location), safe=":/@"))


class Storage:
    """Wrapper around the Hadoop file system for a location, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, location: str) -> str:
        """Return the fully qualified path, including its scheme, as Spark reports file paths."""
        return self._system.makeQualified(self._path(location)).toString().rstrip("/")

    def exists(self, location: str) -> bool:
        return self._system.exists(self._path(location))

    def is_file(self, location: str) -> bool:
        return self._system.isFile(self._path(location))

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under ``folder`` that match a glob pattern."""
        statuses = self._system.globStatus(
            self._path(f"{escape_glob(folder)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in statuses or ())

    def create(self, location: str, content: bytes = b"") -> None:
        """Create a small file and its parent folders, failing if the file already exists."""
        with closing(self._system.create(self._path(location), False)) as file:
            if content:
                file.write(content)

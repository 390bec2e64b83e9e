"""Path utilities for any file system Spark is configured to use: local disk, HDFS or an object store."""

from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession

from farelake.errors import InputError

GLOB_CHARACTERS = "\\*?[]{}"
MAX_PARALLEL_MOVES = 32


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a pattern."""
    return "".join(f"\\{char}" if char in GLOB_CHARACTERS else char for char in path)


class Location:
    """A directory or file on a Hadoop file system. Methods take relative paths and never delete anything."""

    def __init__(self, spark: SparkSession, path: str):
        if not str(path).strip():
            raise InputError("a path must not be empty")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_class(str(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.url = self._system.makeQualified(hadoop_path).toString().rstrip("/")

    def _at(self, relative_path: str):
        return self._path_class(f"{self.url}/{relative_path}")

    def exists(self, relative_path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._at(relative_path))

    def is_file(self) -> bool:
        """Return whether this location is a regular file."""
        return self._system.isFile(self._at(""))

    def contains(self, other: "Location") -> bool:
        """Return whether ``other`` is this location or is nested under it."""
        return f"{other.url}/".startswith(f"{self.url}/")

    def encoded(self, relative_path: str) -> str:
        """A file's URL as Spark reports it in ``_metadata.file_path``."""
        return self._at(relative_path).toUri().toString()

    def relative(self, encoded_url: str) -> str:
        """Convert a file URL reported by Spark to a relative path, ignoring the scheme."""
        return unquote(urlsplit(encoded_url).path).removeprefix(
            f"{self._at('').toUri().getPath()}/"
        )

    def pattern(self, relative_pattern: str = "") -> str:
        """Build a glob pattern under this location, escaping the location's own path."""
        return f"{escape_glob(self.url)}/{relative_pattern}".rstrip("/")

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a pattern."""
        matches = self._system.globStatus(self._path_class(self.pattern(pattern))) or []
        return sorted(
            match.getPath().toString()[len(self.url) + 1 :] for match in matches
        )

    def existing(self, paths: Iterable[str]) -> set[str]:
        """Return the subset of ``paths`` that exist, listing each parent directory only once."""
        paths = set(paths)
        parents = {path[: path.rfind("/") + 1] for path in paths}
        return paths.intersection(
            entry
            for parent in parents
            for entry in self.glob(f"{escape_glob(parent)}*")
        )

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, creating the target's parent directory if needed."""
        destination = self._at(target)
        self._system.mkdirs(destination.getParent())
        if not self._system.rename(self._at(source), destination):
            raise OSError(f"could not move {source} to {target} in {self.url}")

    def move_all(self, moves: dict[str, str]) -> None:
        """Move each source to its target in parallel, since renames are slow on object stores."""
        with ThreadPoolExecutor(MAX_PARALLEL_MOVES) as pool:
            list(pool.map(self.move, moves, moves.values()))

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        """Write a small binary file, failing if it already exists."""
        stream = self._system.create(self._at(relative_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        self.write_bytes(relative_path, text.encode())

    def read_text(self, relative_path: str) -> str:
        """Return the contents of a small text file."""
        stream = self._system.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


def validate_paths(
    spark: SparkSession,
    inputs: Iterable[str | None],
    outputs: Iterable[str | None] = (),
) -> None:
    """Raise ``InputError`` if an input is missing, or an output is a file or overlaps an input or another output.

    ``None`` entries represent omitted optional paths and are skipped.
    """
    used_locations = [Location(spark, path) for path in inputs if path is not None]
    for source in used_locations:
        if not source.exists():
            raise InputError(f"input {source.url} doesn't exist")
    for target in (Location(spark, path) for path in outputs if path is not None):
        if target.is_file():
            raise InputError(f"output {target.url} is a file, not a folder")
        for other in used_locations:
            if target.contains(other) or other.contains(target):
                raise InputError(f"output {target.url} overlaps {other.url}")
        used_locations.append(target)

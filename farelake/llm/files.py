"""Direct file I/O from tasks, on any file system that Arrow supports.

Each task attempt writes to its own directory. Only attempts whose results Spark accepted are committed,
so failed or retried tasks never leave partial or duplicate files in the output.
"""

import uuid
from collections.abc import Iterable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from farelake.errors import InputError
from farelake.sources.locations import Location

ATTEMPTS_DIR = "_attempts"


def _resolve(url: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = url.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else url)


def open_file(url: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping on mounted file systems and range requests elsewhere."""
    filesystem, path = _resolve(url)
    return filesystem.open_input_file(path)


def create_file(url: str) -> pa.NativeFile:
    """Open a new file for writing, creating its parent directory if needed."""
    filesystem, path = _resolve(url)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, compression=None, buffer_size=1024**2)


def new_attempt_path() -> str:
    """Return a unique relative directory path for a task attempt."""
    return f"{ATTEMPTS_DIR}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, path: str) -> Location:
    """Return the output directory, which must be empty except for task attempts left by a failed job."""
    output_dir = Location(spark, path)
    if output_dir.is_file() or set(output_dir.glob("*")) - {ATTEMPTS_DIR}:
        raise InputError(f"output {output_dir.url} isn't an empty folder")
    return output_dir


def commit(output_dir: Location, staged_paths: Iterable[str]) -> None:
    """Move files from their task attempt directories to the output directory."""
    output_dir.move_all({path: path.rpartition("/")[2] for path in staged_paths})

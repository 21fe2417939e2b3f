"""File utilities for any file system that Spark can access."""

import posixpath
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

join = posixpath.join

# Random directory names generated by this run. Cleanup never deletes outside these directories.
_OWN_NAMES: set[str] = set()


class FileEntry(NamedTuple):
    """A file or directory in a listing."""

    path: str
    size: int
    modified: int

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


def _get_java_class(spark: SparkSession, class_name: str) -> JavaClass:
    return getattr(spark._jvm, class_name)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_entries(spark: SparkSession, path: str) -> list[FileEntry]:
    """List a directory's entries visible to Spark, or the file itself. Empty for a missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        _get_visible_entries(fs.listStatus(hadoop_path))
        if fs.exists(hadoop_path)
        else []
    )


def list_matches(spark: SparkSession, pattern: str) -> list[FileEntry]:
    """List the entries that match a glob pattern and are visible to Spark."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return _get_visible_entries(fs.globStatus(hadoop_path) or [])


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the lexicographically last path that matches a glob pattern, if any."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().toString() if matches else None


def _get_visible_entries(statuses: Iterable[JavaObject]) -> list[FileEntry]:
    entries = (
        FileEntry(
            status.getPath().toString(), status.getLen(), status.getModificationTime()
        )
        for status in statuses
    )
    return sorted(entry for entry in entries if not entry.name.startswith(("_", ".")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
    draft = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, draft)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    publish(spark, draft, path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a completed file or directory to its final path. Raises if that path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path) or not fs.rename(
        _resolve_hadoop_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def generate_owned_dir_name(label: str) -> str:
    """Generate a random directory name and register it as owned by this run for later cleanup."""
    name = f"{label}-{uuid.uuid4().hex[:16]}"
    _OWN_NAMES.add(name)
    return name


def remove_owned_dirs(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the paths owned by this run (see ``generate_owned_dir_name``) and return the rest."""
    skipped_paths = []
    for path in paths:
        if _OWN_NAMES.isdisjoint(path.split("/")[-2:]):
            skipped_paths.append(path)
        else:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)
    return skipped_paths


def create_temp_dir(spark: SparkSession, parent: str, label: str) -> str:
    """Create a randomly named directory that is deleted when the Spark application exits."""
    path = join(parent, f"{label}-{uuid.uuid4().hex}")
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a randomly named directory and delete it when the context exits."""
    path = create_temp_dir(spark, parent, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

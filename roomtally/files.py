"""Hadoop FileSystem helpers that work on any storage Spark can read.

These helpers only delete from directories that the current run created and gave its owner marker.
"""

import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

OWNER_MARKER_PREFIX = "_made-by-"
_OWNER_MARKER = OWNER_MARKER_PREFIX + uuid.uuid4().hex


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join_path(folder: str, *names: str) -> str:
    return "/".join([folder.rstrip("/"), *names])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme, so that equivalent paths compare equal."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def find_last_matching_path(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or None if none match."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    sorted_statuses = fs.globStatus(hadoop_path)
    return sorted_statuses[-1].getPath().toString() if sorted_statuses else None


def count(spark: SparkSession, pattern: str) -> int:
    """Count the existing paths that match a path or glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return len(fs.globStatus(hadoop_path) or [])


def exists(spark: SparkSession, pattern: str) -> bool:
    return count(spark, pattern) > 0


def is_write_incomplete(spark: SparkSession, folder: str) -> bool:
    """Check for an uncommitted Spark write: ``_temporary`` exists but ``_SUCCESS`` does not."""
    write_started = exists(spark, join_path(folder, "_temporary"))
    return write_started and not exists(spark, join_path(folder, "_SUCCESS"))


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file by writing a temporary file and renaming it."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    rename(spark, f"{path}.draft", path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"Cannot rename {source} to {target}")


def create_owned_folder(spark: SparkSession, path: str) -> None:
    """Create a directory with an owner marker so this run can delete it. Fails if it exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.create(hadoop_path.suffix(f"/{_OWNER_MARKER}")).close()


def create_temporary_folder(spark: SparkSession, path: str) -> None:
    """Create a directory owned by this run that is deleted when the application exits."""
    create_owned_folder(spark, path)
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def remove_if_own(spark: SparkSession, folder: str, *names: str) -> bool:
    """Delete a directory, or a path within it, only if this run owns the directory."""
    fs, marker_path = _get_fs_and_path(spark, join_path(folder, _OWNER_MARKER))
    if not fs.exists(marker_path):
        return False
    _, hadoop_path = _get_fs_and_path(spark, join_path(folder, *names))
    fs.cancelDeleteOnExit(hadoop_path)
    return fs.delete(hadoop_path, True)


def archive_path(spark: SparkSession, path: str) -> str:
    """Rename a file or directory to ``_retired-<name>-<id>``, which Spark readers ignore."""
    archived_path = _make_hidden_sibling_path(spark, path, "retired")
    rename(spark, path, archived_path)
    return archived_path


def switch(spark: SparkSession, staging_path: str, path: str) -> None:
    """Move staged output to ``path``. Existing data is archived, or deleted if this run owns it."""
    backup_path = archive_path(spark, path) if exists(spark, path) else None
    try:
        rename(spark, staging_path, path)
    except Exception:
        if backup_path:
            rename(spark, backup_path, path)
        raise
    spark.catalog.refreshByPath(path)
    if backup_path and not remove_if_own(spark, backup_path):
        log.warning("The files that were in %s are kept in %s", path, backup_path)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging directory to append to, which replaces ``path`` if the block succeeds."""
    staging_path = _make_hidden_sibling_path(spark, path, "draft")
    create_owned_folder(spark, staging_path)
    try:
        yield staging_path
        switch(spark, staging_path, path)
    finally:
        remove_if_own(spark, staging_path)


def _make_hidden_sibling_path(spark: SparkSession, path: str, prefix: str) -> str:
    parent, _, name = qualify_path(spark, path).rpartition("/")
    # Spark treats any name containing "=" as a partition, even with a leading underscore.
    stem = re.sub(r"\.[^.]*$", "", name).replace("=", "-")
    return join_path(parent, f"_{prefix}-{stem}-{uuid.uuid4().hex}")

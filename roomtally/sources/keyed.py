"""Upserts and deletes by key on plain Parquet.

A table is partitioned by a stable range of its key, such as an id range or a month. An upsert is
copy-on-write: it rewrites only the affected partitions into a new folder, then commits a manifest
with the location of every partition. An interrupted write has no manifest and so has no effect.
Reading is a plain scan, with no join or shuffle.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from roomtally import files
from roomtally.errors import MissingInputError
from roomtally.functions.missing import is_true
from roomtally.functions.names import quoted
from roomtally.operators.joins import Lookup
from roomtally.scratch import released_afterwards
from roomtally.session import overridden

DELETED_COLUMN = "_deleted"

# Partition expression for tables too small to benefit from partitioning.
SINGLE_PARTITION = "0"

_PARTITION_COLUMN = "key_range"
_MANIFEST_FILE = "manifest.json"

# Upserts compact files below this size so that small files do not accumulate.
SMALL_FILE_BYTES = 1 << 20

# Keeping one writer open per output partition lets a task avoid sorting and spilling its rows.
_CONCURRENT_WRITER_CONFIG = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def partition_by_id_range(column: str, range_size: int = 1 << 22) -> str:
    """Return SQL that partitions by id range, so new rows and recent changes touch few partitions."""
    return f"{quoted(column)} div {range_size:d}"


def partition_by_month(column: str) -> str:
    return f"100 * year({quoted(column)}) + month({quoted(column)})"


def partition_by_hash(*columns: str, partitions: int = 256) -> str:
    return f"pmod(hash({', '.join(map(quoted, columns))}), {partitions:d})"


@dataclass(frozen=True)
class _Manifest:
    """Metadata for a table version. ``history`` lists the readable version folders, this one last."""

    schema: dict
    keys: list[str]
    partition_by: str
    partitions: dict[str, str]
    history: list[str]

    @property
    def version(self) -> int:
        return _parse_version(self.history[-1])

    def columns(self, with_deleted: bool = False) -> StructType:
        schema = StructType.fromJson(self.schema).toNullable()
        return schema.add(DELETED_COLUMN, BooleanType()) if with_deleted else schema

    def partition(self) -> Column:
        return F.expr(self.partition_by).cast("bigint").cast("string")


def _parse_version(folder: str) -> int:
    return int(folder.split("-")[1])


class KeyedTable:
    """A versioned table with one row per key. Requires non-null keys and a single writer at a time.

    The last ``kept_versions`` versions are retained for retries and in-flight readers. Files used
    only by older versions are deleted, provided the current application run wrote them.
    """

    def __init__(self, spark: SparkSession, path: str, kept_versions: int = 3):
        self.spark = spark
        self.path = path
        self.kept_versions = kept_versions

    @property
    def version(self) -> int | None:
        """The latest committed version, or None if the table does not exist."""
        folder = self._latest_folder()
        return folder and _parse_version(folder)

    @property
    def keys(self) -> list[str]:
        return self._manifest().keys

    def create_if_missing(
        self, rows: DataFrame, keys: Sequence[str], partition_by: str, version: int = 0
    ) -> None:
        """Create the table with its initial rows. Does nothing if the table already exists.

        ``partition_by`` is an integer SQL expression over the keys, e.g. from ``partition_by_id_range``.
        """
        if self.version is not None:
            return
        if not files.exists(self.spark, self.path):
            files.create_owned_folder(self.spark, self.path)
        folder = self._new_folder(version)
        manifest = _Manifest(
            rows.schema.jsonValue(), list(keys), partition_by, {}, [folder]
        )
        written_partitions = self._write_rows(
            rows.withColumn(_PARTITION_COLUMN, manifest.partition()), folder
        )
        self._commit(replace(manifest, partitions=written_partitions))

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        delete_when: Column | None = None,
        keep_from: int | None = None,
    ) -> None:
        """Upsert ``rows``, which must be unique by key. Rows matching ``delete_when`` are deleted.

        Writing the table's current ``version`` again is a no-op, so retries are idempotent. All
        versions from ``keep_from`` onwards are retained for consumers that still need to catch up.
        """
        current = self._manifest()
        version = current.version + 1 if version is None else version
        if version < current.version:
            raise ValueError(
                f"{self.path} is at version {current.version}; cannot write {version}"
            )
        if version == current.version:
            return

        folder = self._new_folder(version)
        observation = Observation()
        is_deleted = F.lit(False) if delete_when is None else is_true(delete_when)
        changes_df = rows.withColumn(DELETED_COLUMN, is_deleted).to(
            current.columns(with_deleted=True)
        )
        changes_df = changes_df.observe(
            observation, F.collect_set(current.partition()).alias("partitions")
        )
        changes_df.write.parquet(files.join_path(self.path, folder, "changes"))

        affected_partitions = set(observation.get["partitions"])
        partitions = {
            name: location
            for name, location in current.partitions.items()
            if name not in affected_partitions
        }
        if affected_partitions:
            with released_afterwards():
                merged_df = self._merged(
                    current, affected_partitions, self._changes(current, folder)
                )
                partitions |= self._write_rows(merged_df, folder)

        history = [*current.history, folder]
        expired = history[: -self.kept_versions]
        if keep_from is not None:
            expired = [name for name in expired if _parse_version(name) < keep_from]
        self._commit(
            replace(current, partitions=partitions, history=history[len(expired) :])
        )
        for expired_folder, next_folder in pairwise(history[: len(expired) + 1]):
            self._expire(self._load(expired_folder), self._load(next_folder))

    def read(
        self, as_of: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot of the table, or the snapshot at version ``as_of``.

        If ``near`` is given, the scan is pruned to the partitions that its keys map to.
        """
        manifest = self._manifest(as_of)
        if near is None or len(manifest.partitions) < 2:
            return self._scan(manifest, manifest.partitions)
        return self._scan(
            manifest, near.agg(F.collect_set(manifest.partition())).first()[0]
        )

    def written_since(self, version: int) -> DataFrame:
        """Return the latest change per key after ``version``, with deletes flagged in ``DELETED_COLUMN``."""
        manifest = self._manifest()
        start_version = self._manifest(version).version
        folders = [
            name for name in manifest.history if _parse_version(name) > start_version
        ]
        changes_df = self._changes(manifest, *folders)
        if len(folders) < 2:
            return changes_df
        values = F.struct(*changes_df.drop(*manifest.keys).columns)
        latest_values = F.max_by(values, "_metadata.file_path").alias("_values")
        by_key = changes_df.select("*", "_metadata").groupBy(*manifest.keys)
        return by_key.agg(latest_values).select(*manifest.keys, "_values.*")

    def _latest_folder(self) -> str | None:
        manifest_path = files.find_last_matching_path(
            self.spark, files.join_path(self.path, "version-*", _MANIFEST_FILE)
        )
        return manifest_path and manifest_path.split("/")[-2]

    def _manifest(self, as_of: int | None = None) -> _Manifest:
        folder = self._latest_folder()
        if folder is None:
            raise MissingInputError(f"There is no table at {self.path}")
        latest = self._load(folder)
        if as_of is None or as_of >= latest.version:
            return latest
        candidates = [name for name in latest.history if _parse_version(name) <= as_of]
        if not candidates:
            raise MissingInputError(f"{self.path} does not keep version {as_of}")
        return self._load(candidates[-1])

    def _load(self, folder: str) -> _Manifest:
        text = files.read_text(
            self.spark, files.join_path(self.path, folder, _MANIFEST_FILE)
        )
        return _Manifest(**json.loads(text))

    def _commit(self, manifest: _Manifest) -> None:
        path = files.join_path(self.path, manifest.history[-1], _MANIFEST_FILE)
        files.write_text(self.spark, path, json.dumps(asdict(manifest)))

    def _new_folder(self, version: int) -> str:
        folder = f"version-{version:012d}-{uuid.uuid4().hex}"
        files.create_owned_folder(self.spark, files.join_path(self.path, folder))
        return folder

    def _scan(self, manifest: _Manifest, partitions: Iterable[str]) -> DataFrame:
        paths = [
            files.join_path(
                self.path,
                manifest.partitions[name],
                "rows",
                f"{_PARTITION_COLUMN}={name}",
            )
            for name in partitions
            if name in manifest.partitions
        ]
        return self._parquet(manifest.columns(), paths)

    def _changes(self, manifest: _Manifest, *folders: str) -> DataFrame:
        paths = [files.join_path(self.path, folder, "changes") for folder in folders]
        return self._parquet(manifest.columns(with_deleted=True), paths)

    def _parquet(self, schema: StructType, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.range(0, numPartitions=1).drop("id").to(schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _merged(
        self, manifest: _Manifest, affected_partitions: set[str], changes_df: DataFrame
    ) -> DataFrame:
        """Merge changes into the affected partitions and return their rows with the partition column.

        Changes and rows from small files are rebalanced by partition. From large files, only rows
        that may match a change are shuffled; the rest go straight from scan to writer.
        """

        def union_and_rebalance(retained_df: DataFrame) -> DataFrame:
            rows = retained_df.unionByName(
                changes_df.filter(~F.col(DELETED_COLUMN)).drop(DELETED_COLUMN)
            )
            return rows.withColumn(_PARTITION_COLUMN, manifest.partition()).hint(
                "rebalance", _PARTITION_COLUMN
            )

        existing_df = self._scan(manifest, affected_partitions)
        in_small_file = F.col("_metadata.file_size") < SMALL_FILE_BYTES
        if (
            affected_partitions.isdisjoint(manifest.partitions)
            or existing_df.filter(~in_small_file).isEmpty()
        ):
            return union_and_rebalance(
                existing_df.join(changes_df, manifest.keys, "left_anti")
            )
        changed_keys = Lookup(changes_df.select(manifest.keys), manifest.keys)
        candidates_df, unchanged_df = changed_keys.sift(
            existing_df.filter(~in_small_file)
        )
        to_shuffle_df = candidates_df.union(existing_df.filter(in_small_file))
        return union_and_rebalance(
            changed_keys.join_to(to_shuffle_df, "left_anti", unique=True)
        ).unionByName(unchanged_df.withColumn(_PARTITION_COLUMN, manifest.partition()))

    def _write_rows(self, rows: DataFrame, folder: str) -> dict[str, str]:
        """Write partitioned rows and return a mapping from each written partition to its folder."""
        observation = Observation()
        writer = rows.observe(
            observation, F.collect_set(_PARTITION_COLUMN).alias("partitions")
        ).write
        with overridden(rows.sparkSession, _CONCURRENT_WRITER_CONFIG):
            writer.partitionBy(_PARTITION_COLUMN).parquet(
                files.join_path(self.path, folder, "rows")
            )
        return dict.fromkeys(observation.get["partitions"], folder)

    def _expire(self, manifest: _Manifest, successor: _Manifest) -> None:
        """Delete an expired version's files that its successor no longer references."""

        def remove(folder: str, *names: str) -> None:
            files.remove_if_own(self.spark, files.join_path(self.path, folder), *names)

        remove(manifest.history[-1], _MANIFEST_FILE)
        remove(manifest.history[-1], "changes")
        for name, folder in manifest.partitions.items() - successor.partitions.items():
            remove(folder, "rows", f"{_PARTITION_COLUMN}={name}")
        referenced_folders = set(successor.partitions.values())
        for folder in {
            manifest.history[-1],
            *manifest.partitions.values(),
        } - referenced_folders:
            remove(folder)

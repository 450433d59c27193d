"""Named tables with row count validation on load, stored as Parquet folders or in the Spark catalog."""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from copy import copy
from dataclasses import dataclass, replace
from functools import partial, reduce
from pathlib import PurePosixPath

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roomtally import files
from roomtally.errors import MissingInputError, RowCountError, InvalidLocationError
from roomtally.functions.names import quoted
from roomtally.scratch import create_scratch_dir
from roomtally.session import run_concurrently
from roomtally.sources.keyed import KeyedTable

log = logging.getLogger(__name__)

# Spark's save mode for each load strategy.
SAVE_MODES = {"replace": "overwrite", "append": "append"}

# Partition column for tables written in micro-batches. It is not part of the table's schema.
_BATCH_COLUMN = "stream_batch"


@dataclass(frozen=True)
class LoadReport:
    table: str
    strategy: str
    rows_sent: int
    rows_stored: int


class TableStore(ABC):
    """Base class for stores of named tables. Every load is validated by reading back the row count."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    @abstractmethod
    def exists(self, table: str) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def table_names(self) -> list[str]:
        """Return the sorted names of the stored tables."""

    @abstractmethod
    def drop(self, table: str) -> None:
        """Drop a table and its data. Does nothing if the table does not exist."""

    @abstractmethod
    def _scan(self, table: str) -> DataFrame:
        """Read the full table. Raises MissingInputError if it does not exist."""

    @abstractmethod
    def _write(self, table: str, df: DataFrame, mode: str) -> int:
        """Write a DataFrame with the given Spark save mode and return the number of rows written."""

    def _count(self, table: str) -> int:
        """Return the row count of an existing table."""
        return self._scan(table).count()

    def read(self, table: str, required: Iterable[str] = ()) -> DataFrame:
        """Read the full table. Raises MissingInputError if it or a ``required`` column is missing."""
        df = self._scan(table)
        missing_columns = [name for name in required if name not in df.columns]
        if missing_columns:
            raise MissingInputError(
                f"Table {table} in {self} lacks columns {', '.join(missing_columns)}"
            )
        return df

    def load(self, table: str, df: DataFrame, strategy: str = "replace") -> LoadReport:
        """Overwrite a table and its schema, or append to it by column name with no key check.

        The table is created if it does not exist. Raises RowCountError if the final row count
        differs from the number of rows retained plus the number written.
        """
        if strategy not in SAVE_MODES:
            raise ValueError(
                f"strategy must be one of {list(SAVE_MODES)}, not {strategy!r}"
            )
        report = (
            self._replace(table, df) if strategy == "replace" else self._load(table, df)
        )
        log.info("%s", report)
        return report

    def _replace(self, table: str, df: DataFrame) -> LoadReport:
        return self._load(table, df, "replace")

    def _load(self, table: str, df: DataFrame, strategy: str = "append") -> LoadReport:
        existing_count = 0
        if strategy == "append" and self.exists(table):
            df = _conform_to_schema(df, self._scan(table))
            existing_count = self._count(table)
        written_count = self._write(table, df, SAVE_MODES[strategy])
        report = LoadReport(table, strategy, written_count, self._count(table))
        if report.rows_stored != existing_count + report.rows_sent:
            raise RowCountError(
                f"Table {table} in {self} holds {report.rows_stored} rows, but {existing_count} were there "
                f"and {report.rows_sent} were sent"
            )
        return report

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[LoadReport]:
        """Overwrite several independent tables concurrently."""
        loads = (partial(self.load, table, df) for table, df in tables.items())
        return run_concurrently(self.spark, *loads)


def write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Write a DataFrame to files and return the row count observed during the write."""
    observation = Observation()
    write(df.observe(observation, F.count("*").alias("rows")))
    return observation.get["rows"]


def _conform_to_schema(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Reorder and cast columns to match the target schema. Both must have the same column names."""
    mismatched = sorted(set(df.columns) ^ set(target_df.columns))
    if mismatched:
        raise ValueError(
            f"Cannot append: columns {', '.join(mismatched)} are not on both sides"
        )
    return df.to(target_df.schema)


class Warehouse(TableStore):
    """A folder of tables on any storage that Spark can read.

    A plain table is the Parquet file or folder ``<table>.parquet``. A keyed table, which supports
    upserts, is the folder ``<table>.keyed``. Both are read by name.

    An overwrite is staged next to the table and swapped in once its row count is validated. The
    files of a replaced or dropped table are deleted if the current application run wrote them.
    Otherwise they are archived as ``_retired-<table>-<id>`` for manual cleanup.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark)
        self.location = str(location)

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse on shared storage for the lifetime of the application."""
        return cls(spark, create_scratch_dir(spark, "warehouse"))

    def __str__(self) -> str:
        return files.qualify_path(self.spark, self.location)

    def path(self, table: str) -> str:
        return files.join_path(self.location, f"{table}.parquet")

    def keyed(self, table: str) -> KeyedTable:
        return KeyedTable(self.spark, files.join_path(self.location, f"{table}.keyed"))

    def exists(self, table: str) -> bool:
        return (
            files.exists(self.spark, self.path(table))
            or self.keyed(table).version is not None
        )

    def table_names(self) -> list[str]:
        paths = files.glob_paths(
            self.spark, files.join_path(self.location, "*.{parquet,keyed}")
        )
        return sorted({PurePosixPath(path).stem for path in paths})

    def drop(self, table: str) -> None:
        for path in (self.path(table), self.keyed(table).path):
            if files.exists(self.spark, path) and not files.remove_if_own(
                self.spark, path
            ):
                archived_path = files.archive_path(self.spark, path)
                log.warning("The files of %s are kept in %s", table, archived_path)

    def put_batch(self, table: str, df: DataFrame, batch: int) -> None:
        """Write a micro-batch to its own partition. Rewriting the same batch id is idempotent."""
        path = files.join_path(self.path(table), f"{_BATCH_COLUMN}={batch}")
        with files.replacing(self.spark, path) as staging_path:
            df.write.parquet(staging_path, "append")

    def _replace(self, table: str, df: DataFrame) -> LoadReport:
        self._refuse_keyed(table)
        staging = copy(self)
        staging.location = files.join_path(self.location, f"_draft-{uuid.uuid4().hex}")
        files.create_owned_folder(self.spark, staging.location)
        try:
            report = staging._load(table, df)
            files.switch(self.spark, staging.path(table), self.path(table))
        finally:
            files.remove_if_own(self.spark, staging.location)
        return replace(report, strategy="replace")

    def _refuse_keyed(self, table: str) -> None:
        if self.keyed(table).version is not None:
            raise InvalidLocationError(f"Table {table} in {self} takes upserts only")

    def _count(self, table: str) -> int:
        return self.spark.read.schema(StructType()).parquet(self.path(table)).count()

    def _scan(self, table: str) -> DataFrame:
        path = self.path(table)
        if not files.exists(self.spark, path):
            if not self.exists(table):
                raise MissingInputError(f"There is no table {table} in {self}")
            return self.keyed(table).read()
        if files.is_write_incomplete(self.spark, path):
            raise MissingInputError(f"Table {table} in {self} was never completed")
        try:
            return self.spark.read.parquet(path).drop(_BATCH_COLUMN)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            raise MissingInputError(f"Table {table} in {self} has no files") from error

    def _write(self, table: str, df: DataFrame, mode: str) -> int:
        self._refuse_keyed(table)
        if not files.exists(self.spark, self.path(table)):
            files.create_owned_folder(self.spark, self.path(table))
        return write_and_count(
            df, lambda observed_df: observed_df.write.parquet(self.path(table), mode)
        )


class Namespace(TableStore):
    """A database of managed tables in the Spark catalog, for querying with SQL."""

    def __init__(self, spark: SparkSession, name: str):
        super().__init__(spark)
        self.name = name
        if not spark.catalog.databaseExists(quoted(name)):
            raise MissingInputError(f"There is no {self} in the catalog")

    @classmethod
    def create(cls, spark: SparkSession, name: str, location: str) -> "Namespace":
        """Create the namespace if it does not exist, with its data under ``location``."""
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            args={"name": quoted(name), "location": location},
        )
        return cls(spark, name)

    def __str__(self) -> str:
        return f"namespace {self.name}"

    def _identifier(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._identifier(table))

    def table_names(self) -> list[str]:
        """Return the sorted table names, excluding temporary views."""
        tables = self.spark.catalog.listTables(quoted(self.name))
        return sorted(table.name for table in tables if not table.isTemporary)

    def drop(self, table: str) -> None:
        self.spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:table)",
            args={"table": self._identifier(table)},
        )

    def _replace(self, table: str, df: DataFrame) -> LoadReport:
        """Load into a staging table and swap it in only after validating the row count."""
        staging_table = f"{table}_draft_{uuid.uuid4().hex}"
        identifiers = {
            "draft": self._identifier(staging_table),
            "table": self._identifier(table),
        }
        try:
            report = self._load(staging_table, df, "replace")
        except Exception:
            self.drop(staging_table)
            raise
        self.drop(table)
        self.spark.sql(
            "ALTER TABLE IDENTIFIER(:draft) RENAME TO IDENTIFIER(:table)",
            args=identifiers,
        )
        return replace(report, table=table)

    def _scan(self, table: str) -> DataFrame:
        if not self.exists(table):
            raise MissingInputError(f"There is no table {table} in {self}")
        return self.spark.table(self._identifier(table))

    def _write(self, table: str, df: DataFrame, mode: str) -> int:
        name = self._identifier(table)
        return write_and_count(
            df, lambda observed_df: observed_df.write.saveAsTable(name, "parquet", mode)
        )


def get_table_sizes(store: TableStore, *extra_aggs: Column) -> DataFrame:
    """Return one row per table with table_name, row_count, column_count and any extra aggregates."""
    empty_df = _compute_table_size(store.spark.range(0), "").limit(0)
    size_dfs = (
        _compute_table_size(store.read(name), name, *extra_aggs)
        for name in store.table_names()
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), size_dfs, empty_df
    )


def _compute_table_size(df: DataFrame, name: str, *extra_aggs: Column) -> DataFrame:
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.lit(len(df.columns)).cast("bigint").alias("column_count"),
        *extra_aggs,
    )

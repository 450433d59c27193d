"""Checkpointing and staging of intermediate results on shared storage, to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from roomtally import files
from roomtally.errors import ConfigurationError
from roomtally.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    Only local mode falls back to a temporary directory when none is configured.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roomtally-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory on shared storage for the lifetime of the application."""
    scratch_dir = files.join_path(
        get_checkpoint_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )
    files.create_temporary_folder(spark, scratch_dir)
    return scratch_dir


@contextmanager
def released_afterwards() -> Iterator[None]:
    """Delete the checkpoints and staged data created by a block or function when it exits.

    DataFrames that depend on them must not escape the scope. Unscoped data is kept until shutdown.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so that it can be reused without recomputation."""
    get_checkpoint_dir(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (cleanup_stack := _CLEANUP_STACK.get()) is not None:
        cleanup_stack.callback(_clean_checkpoint, checkpointed_df)
    return checkpointed_df


def _clean_checkpoint(pinned: DataFrame) -> None:
    """Delete a checkpoint now; Spark's ContextCleaner otherwise does so only after GC, if at all."""
    rdd = pinned._jdf.queryExecution().logical().rdd()
    cleaner = rdd.context().cleaner()
    if cleaner.isDefined():
        cleaner.get().doCleanCheckpoint(rdd.id())


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return checkpointed(rows.observe(observation, *metric_columns)), observation.get


def staged(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Stage a DataFrame as Parquet; prefer to ``checkpointed`` for column pruning on large results."""
    spark = rows.sparkSession
    staging_dir = create_scratch_dir(spark, "staged")
    if (cleanup_stack := _CLEANUP_STACK.get()) is not None:
        cleanup_stack.callback(files.remove_if_own, spark, staging_dir)
    path = files.join_path(staging_dir, "rows")
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)

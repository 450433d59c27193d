"""Stream Parquet feeds from a landing folder, and replay stored feeds as streams."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from roomtally import files
from roomtally.errors import MissingInputError
from roomtally.scratch import create_scratch_dir
from roomtally.sources.tables import Warehouse

# Limits the micro-batch size, which also bounds the rows a task receives for any single key.
FILES_PER_BATCH = 1000

REPLAY_BATCHES = 3


def create_landing_reader(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataStreamReader:
    """Create a stream reader for all files in a landing folder, up to ``files_per_batch`` at a time.

    Overrides ``maxFileAge``, since by default Spark skips files over a week older than the newest.
    """
    if not files.exists(spark, folder):
        raise MissingInputError(f"There is no landing folder at {folder}")
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def read_feed(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the Parquet files in a landing folder as a stream."""
    return (
        create_landing_reader(spark, folder, files_per_batch)
        .schema(schema)
        .parquet(folder)
    )


def replay(
    warehouse: Warehouse,
    table: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay an entire stored feed as a stream of micro-batches, for a backfill or a test run.

    A micro-batch consists of whole files, so a feed with too few files is split up first.
    """
    spark = warehouse.spark
    folder = warehouse.path(table)
    feed_df = warehouse.read(table, required=schema.names)
    if files.count(spark, files.join_path(folder, "*.parquet")) < num_batches:
        folder = files.join_path(create_scratch_dir(spark, "replay"), "landing")
        feed_df.write.option(
            "maxRecordsPerFile", ceil(feed_df.count() / num_batches)
        ).parquet(folder)
    num_files = files.count(spark, files.join_path(folder, "*.parquet"))
    return read_feed(
        spark, folder, schema, files_per_replay_batch(num_files, num_batches)
    )


def files_per_replay_batch(num_files: int, num_batches: int = REPLAY_BATCHES) -> int:
    return min(max(ceil(num_files / num_batches), 1), FILES_PER_BATCH)

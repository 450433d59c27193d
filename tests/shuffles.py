"""Helpers to measure shuffle writes and build wide bookings that are expensive to shuffle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from contextlib import suppress
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.rows import VALID_BOOKING, history

NOTE_BYTES = 512


def make_wide_bookings_df(spark: SparkSession, count: int) -> DataFrame:
    """Build bookings with row ids from 1 and ``NOTE_BYTES`` of incompressible text in country."""
    digests = (
        F.expr(f"sha2(concat(id, '-{n}'), 512)") for n in range(NOTE_BYTES // 128)
    )
    columns = {
        name: F.lit(VALID_BOOKING.get(name)).cast(dtype)
        for name, dtype in history(spark, []).dtypes
    }
    columns |= {"row_id": F.col("id"), "country": F.concat(*digests)}
    return spark.range(1, count + 1, numPartitions=2).withColumns(columns).drop("id")


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files a local session writes during an action."""
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def get_file_sizes() -> dict[Path, int]:
        sizes = {}
        for local_dir in disk_block_manager.localDirs():
            for path in Path(local_dir.getPath()).glob("*/shuffle_*.data"):
                with suppress(FileNotFoundError):
                    sizes[path] = path.stat().st_size
        return sizes

    initial_sizes, observed_sizes = get_file_sizes(), {}
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        # Poll because Spark may clean up shuffle files before the action ends.
        while not wait([future], timeout=0.05).done:
            observed_sizes |= get_file_sizes()
    future.result()
    return sum(
        size
        for path, size in (observed_sizes | get_file_sizes()).items()
        if path not in initial_sizes
    )

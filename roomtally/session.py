"""SparkSession creation and configuration helpers."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
HOT_KEY_ROWS_KEY = "spark.roomtally.hotKeyRows"
JDBC_URL_KEY = "spark.roomtally.jdbcUrl"

_DEFAULT_HOT_KEY_ROWS = 50_000

_HUGE_METHOD_LIMIT_KEY = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8000

# Static settings that only take effect at session startup.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the project defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("roomtally").config(
        map=_STARTUP_CONFIG | dict(settings or {})
    )
    return apply_codegen_limit(
        (builder.master(master) if master else builder).getOrCreate()
    )


def apply_codegen_limit(spark: SparkSession) -> SparkSession:
    """Cap generated method size at the JVM's JIT limit, unless the session sets its own limit.

    With all booking columns in one stage, Spark generates a method too large for HotSpot to
    compile, and interpreting it is several times slower. The limit does not affect results.
    """
    if spark.conf.get(_HUGE_METHOD_LIMIT_KEY, None) is None:
        spark.conf.set(_HUGE_METHOD_LIMIT_KEY, _MAX_JIT_METHOD_BYTES)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if disabled."""
    setting = spark.conf.get(BROADCAST_THRESHOLD_KEY).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as skewed and split across tasks."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, str(_DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so straggler tasks do not leave executors idle.

    Returns their results in order. An exception is re-raised only after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]

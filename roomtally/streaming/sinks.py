"""Streaming sinks that write to a warehouse with exactly-once semantics across restarts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from roomtally import files
from roomtally.functions.names import quoted
from roomtally.scratch import checkpointed, released_afterwards
from roomtally.session import is_local, overridden, get_shuffle_partitions
from roomtally.sources.keyed import KeyedTable
from roomtally.sources.tables import Warehouse

# State that never expires must be stored on disk rather than on the heap. Values already set on
# the session take precedence over these defaults.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_empty_batch(df: DataFrame) -> DataFrame:
    """Return an empty batch DataFrame with the columns of a streaming or batch DataFrame."""
    null_exprs = [
        f"cast(NULL AS {dtype}) AS {quoted(name)}" for name, dtype in df.dtypes
    ]
    return df.sparkSession.range(0, numPartitions=1).selectExpr(*null_exprs)


def upsert_batch(table: KeyedTable, batch: DataFrame, number: int) -> None:
    """Upsert a micro-batch unless it was already committed before a restart.

    A replayed batch is still evaluated, because Spark only commits streaming state when it runs.
    """
    if table.version == number:
        batch.write.format("noop").mode("append").save()
    else:
        table.upsert(batch, number)


@dataclass(frozen=True)
class Sink:
    """The warehouse for a streaming job's tables and checkpoints, and its trigger interval.

    With an interval such as '30 seconds', the job runs until stopped. Without one, it processes
    all available data and terminates; the next run resumes from the checkpoint.
    """

    warehouse: Warehouse
    interval: str | None = None

    def append(self, stream: DataFrame, table: str) -> StreamingQuery:
        """Append a stream to a table. The file sink's metadata log ensures exactly-once writes."""
        writer = stream.writeStream.format("parquet").option(
            "path", self.warehouse.path(table)
        )
        return self._start(writer, table)

    def append_batches(
        self, stream: DataFrame, table: str, transform: Callable[[DataFrame], DataFrame]
    ) -> StreamingQuery:
        """Apply ``transform`` to each micro-batch and append the result.

        Use this for joins planned from measured data sizes. It keeps them out of the streaming
        query plan, which must stay the same across restarts.
        """

        def write_batch(batch: DataFrame, number: int) -> None:
            self.warehouse.put_batch(table, transform(checkpointed(batch)), number)

        return self.each_batch(stream, table, write_batch)

    def upsert(
        self, aggregated: DataFrame, table: str, keys: Sequence[str], partition_by: str
    ) -> StreamingQuery:
        """Keep a keyed table in sync with a streaming aggregate by upserting changed rows."""
        target = self.warehouse.keyed(table)
        target.create_if_missing(create_empty_batch(aggregated), keys, partition_by)
        return self.each_batch(aggregated, table, partial(upsert_batch, target))

    def each_batch(
        self,
        stream: DataFrame,
        name: str,
        write_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``write_batch`` with each micro-batch of new or updated rows and its 1-based number.

        After a restart, the last batch may be replayed with the same number.
        """

        @released_afterwards()
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            write_batch(batch, batch_id + 1)

        return self._start(
            stream.writeStream.outputMode("update").foreachBatch(process_batch), name
        )

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        spark = self.warehouse.spark
        settings = {
            key: spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONFIG.items()
        }
        if is_local(spark):
            # Each partition has a state store; in local mode, more than one per core is overhead.
            partitions = min(
                get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
            )
            settings["spark.sql.shuffle.partitions"] = str(partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint_path = files.join_path(self.warehouse.location, "_progress", name)
        with overridden(spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )

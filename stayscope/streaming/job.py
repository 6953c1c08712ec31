"""Base classes for streaming jobs, covering checkpointing, startup and replay of archived updates.

Rows can arrive arbitrarily late, so no job sets a watermark. State is aggregated instead,
so it grows with the number of listings or hours rather than the number of input rows.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from stayscope.sources.files import list_folders
from stayscope.sources.landed import read_table
from stayscope.sources.scratch import scratch_scope
from stayscope.sources.storage import Location, NewFolder
from stayscope.streaming.feeds import Feed

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# RocksDB keeps state on executor disks, avoiding heap limits. Changelog checkpointing saves only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def _state_store_config(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Apply state store defaults to streams started in this block, unless already set on the session."""
    defaults = _STATE_STORE_CONFIG | {
        _SHUFFLE_PARTITIONS: spark.sparkContext.defaultParallelism
    }
    original_conf = {key: spark.conf.get(key, None) for key in defaults}
    for key, value in defaults.items():
        spark.conf.set(key, original_conf[key] or value)
    if partitions:
        spark.conf.set(_SHUFFLE_PARTITIONS, partitions)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class StreamJob(ABC):
    """A job that stores its checkpoint and output in ``folder``. A new instance resumes from that checkpoint."""

    feeds: tuple[Feed, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the output stream writer from one input stream per feed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self,
        inbox_dir: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'; without one, process available data and stop.

        ``state_partitions`` is fixed on the first run, so set it to the core count of the largest expected
        cluster. It defaults to the session's shuffle partitions if set, otherwise its default parallelism.
        """
        writer = self.sink(*(feed.stream(self.spark, inbox_dir) for feed in self.feeds))
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        with _state_store_config(self.spark, state_partitions):
            return writer.option(
                "checkpointLocation", f"{self.folder}/progress"
            ).start()

    def replay(self, data_dir: str) -> DataFrame:
        """Backfill a new job from the archived updates in ``data_dir``, and return its result.

        Batches are processed in order. The job stops after each one and resumes from its checkpoint.
        """
        inbox_dir = f"{self.folder}/inbox"
        staging = NewFolder(self.spark, self.folder)
        batch_dirs = self._pack(data_dir, staging.uri)
        for batch_no in sorted(batch_dirs):
            for folder in batch_dirs[batch_no]:
                staging.hand_over(folder, Location(self.spark, f"{inbox_dir}/{folder}"))
            self.start(inbox_dir).awaitTermination()
        staging.remove()
        if not batch_dirs:
            # If the archive is empty, run one empty batch so that the output is still created.
            for feed in self.feeds:
                feed.deliver(read_table(self.spark, data_dir, feed.table), inbox_dir)
            self.start(inbox_dir).awaitTermination()
        return self.result()

    def _pack(self, data_dir: str, staging_dir: str) -> dict[int, list[str]]:
        """Stage each feed's archive under ``staging_dir`` and return the relative directories by batch number."""
        batch_dirs = defaultdict(list)
        for feed in self.feeds:
            feed.pack(read_table(self.spark, data_dir, feed.table), staging_dir)
            for dir_name in list_folders(f"{staging_dir}/{feed.table}"):
                batch_dirs[int(dir_name.removeprefix("batch="))].append(
                    f"{feed.table}/{dir_name}"
                )
        return batch_dirs


class TableJob(StreamJob):
    """A job that applies each micro-batch to stored tables.

    Spark reprocesses the last micro-batch after a failure, so ``store`` must be idempotent.
    """

    @abstractmethod
    def changes(self, *streams: DataFrame) -> DataFrame:
        """Return a stream of new rows or updated aggregates."""

    @abstractmethod
    def store(self, batch_df: DataFrame, epoch_id: int) -> None:
        """Apply the changes from micro-batch ``epoch_id``."""

    def sink(self, *streams: DataFrame) -> DataStreamWriter:
        """Build a ``foreachBatch`` sink that calls ``store`` on each micro-batch of ``changes``."""

        def store_batch(batch_df: DataFrame, epoch_id: int) -> None:
            with scratch_scope(self.spark):
                self.store(batch_df, epoch_id)

        return (
            self.changes(*streams)
            .writeStream.outputMode("update")
            .foreachBatch(store_batch)
        )

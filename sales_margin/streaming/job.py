"""Base class for streaming jobs, covering the source, restart behaviour and backfills."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from sales_margin.operators.portions import cut_ascending
from sales_margin.schemas import TABLE_SCHEMAS, to_ddl
from sales_margin.session import shuffle_partitions, using_settings
from sales_margin.sources.batch_tables import BatchTable, KeyedTable

# State grows with the history, so keep it on disk in RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_CHANGELOG_CHECKPOINTING_KEY = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)
ROWS_PER_STATE_PARTITION = 2_000_000


def estimate_state_partitions(history_df: DataFrame) -> int:
    """Estimate the number of state partitions from the row count and available cores.

    The result is capped at the session's shuffle partition count. Spark does not coalesce state
    partitions, and each one adds the overhead of a separate state store to every micro-batch.
    """
    spark = history_df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    # Use a multiple of the core count so that no core is idle during the last wave of tasks.
    num_partitions = cores * (
        1 + history_df.count() // (cores * ROWS_PER_STATE_PARTITION)
    )
    return min(num_partitions, shuffle_partitions(spark))


class StreamJob(ABC):
    """A streaming job that reads ``inbox`` and stores its checkpoint and tables under ``root``.

    On restart, Spark replays the unfinished micro-batch with the same batch id. The tables skip
    ids they have already committed, which gives exactly-once semantics.

    Args:
        max_batch_bytes: Maximum input size of a micro-batch.
        partitions: Number of state partitions. Defaults to the session's shuffle partition
            count and cannot be changed after the first run.
    """

    source_table: str
    arrival_column: str

    def __init__(
        self,
        spark: SparkSession,
        inbox: str,
        root: str,
        max_batch_bytes: int = 64 << 30,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.inbox = inbox
        self.root = root
        self.max_batch_bytes = max_batch_bytes
        self.partitions = partitions or shuffle_partitions(spark)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the streaming DataFrame before it reaches ``foreachBatch``."""
        return stream_df

    @property
    @abstractmethod
    def table(self) -> BatchTable | KeyedTable:
        """The table that ``apply`` writes last."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of prepared rows.

        If ``prepare`` is stateful, the batch must be evaluated only once.
        """

    def result(self) -> DataFrame:
        """Return the current contents of the job's output table."""
        return self.table.read()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        Args:
            every: Trigger interval, such as ``"5 minutes"``. If omitted, the query processes
                the available data and stops.
        """
        stream_df = (
            self.spark.readStream.schema(to_ddl(TABLE_SCHEMAS[self.source_table]))
            .option("maxBytesPerTrigger", self.max_batch_bytes)
            .parquet(self.inbox)
        )
        writer = (
            self.prepare(stream_df)
            .writeStream.foreachBatch(self._run_batch)
            .option("checkpointLocation", f"{self.root}/progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        settings = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(self.partitions),
        }
        # Changelog checkpointing makes frequent batches cheap, but every restart replays the log
        # key by key. An availableNow run uploads the new state files instead.
        settings[_CHANGELOG_CHECKPOINTING_KEY] = "true" if every else "false"
        with using_settings(self.spark, settings):
            return writer.start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def backfill(self, history_df: DataFrame, num_chunks: int = 3) -> DataFrame:
        """Replay historical data through the job in arrival order and return the result.

        The job stops after each chunk and resumes from its checkpoint for the next.
        """
        for chunk_df in cut_ascending(history_df, self.arrival_column, num_chunks):
            chunk_df.write.mode("append").parquet(self.inbox)
            self.catch_up()
        return self.result()

    def _run_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.table.holds(batch_id):
            # The batch is already committed, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        # Spark disables adaptive query execution for stateful streams; re-enable it for the joins.
        with using_settings(
            batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ):
            self.apply(batch_df, batch_id)

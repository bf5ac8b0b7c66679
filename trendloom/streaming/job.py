"""Base classes for streaming jobs, covering checkpointing, state store configuration and triggers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from trendloom.session import preferred_settings
from trendloom.sources.folders import escape_glob
from trendloom.sources.keyed_table import KeyedTable

# No job uses a watermark because late rows must never be dropped. State therefore grows with the number of keys,
# so it is kept on disk in RocksDB, with changelog checkpointing to persist only each batch's changes.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
FILES_PER_BATCH = 20_000


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType
) -> DataFrame:
    """Stream rows from Parquet files arriving in `folder` or any of its subdirectories."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFilesPerTrigger=FILES_PER_BATCH
    )
    return reader.parquet(escape_glob(folder))


class StreamJob(ABC):
    """Maintains a table under `target_dir` and resumes on restart from a checkpoint stored alongside it."""

    def __init__(self, spark: SparkSession, target_dir: str):
        self.spark = spark
        self.table_path = f"{target_dir}/table"
        self.progress_path = f"{target_dir}/progress"

    @abstractmethod
    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations to the streaming `source_df` and configure the sink."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the current contents of the output table."""

    def settings(self) -> dict[str, str]:
        """Return the job's preferred Spark session settings."""
        return STATE_SETTINGS

    def start(
        self, source_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger such as `1 minute`, or `availableNow` if none is given."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        with preferred_settings(self.spark, self.settings()):
            return (
                self.writer(source_df)
                .option("checkpointLocation", self.progress_path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, source_df: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.run(source_df)

    def run(self, source_df: DataFrame, trigger_interval: str | None = None) -> None:
        """Start the query and block until it terminates."""
        # A file source reads its settings from this session for as long as it runs.
        with preferred_settings(self.spark, self.settings()):
            self.start(source_df, trigger_interval).awaitTermination()


class KeyedStreamJob(StreamJob):
    """A job that upserts into a keyed table. Committed batches are skipped if Spark replays them after a restart."""

    schema: str
    keys: tuple[str, ...]
    bucket_by: tuple[str, ...] | None = None

    def __init__(self, spark: SparkSession, target_dir: str):
        super().__init__(spark, target_dir)
        self.table = KeyedTable(
            spark, self.table_path, self.schema, self.keys, self.bucket_by
        )

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations. They run in update mode, so each batch has only new or changed rows."""

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to upsert for one micro-batch of the transformed stream."""
        return batch_df

    def writer(self, source_df: DataFrame) -> DataStreamWriter:
        return (
            self.transform(source_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._store)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.last_batch():
            self.table.commit(batch_id, self.changes(batch_df))
        else:
            # The batch is already committed, but Spark only persists its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

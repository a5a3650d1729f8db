"""Base classes and helpers for streaming jobs: file sources, checkpointing and query startup."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from patronage.operators.frames import create_local_dataframe
from patronage.operators.joins import null_safe_join
from patronage.scratch import materialize
from patronage.session import (
    LISTING_PARALLELISM_KEY,
    SHUFFLE_PARTITIONS_KEY,
    overriding,
)
from patronage.sources.namespace import Namespace
from patronage.sources.schemas import EXTRACT_SCHEMAS
from patronage.sources.tables import BucketedTable

# By default, Spark ignores files over a week older than the newest one, which could skip moved or restored files.
MAX_FILE_AGE = "3650000d"

# State grows with the number of orders, so use RocksDB to keep it off the JVM heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def create_file_stream_reader(
    spark: SparkSession, max_files_per_trigger: int
) -> DataStreamReader:
    """Create a stream reader that discovers files recursively, regardless of their age."""
    options = {
        "recursiveFileLookup": True,
        "maxFilesPerTrigger": max_files_per_trigger,
        "maxFileAge": MAX_FILE_AGE,
    }
    return spark.readStream.options(**options)


def read_source_stream(
    spark: SparkSession, path: str, source: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream Parquet files from `path` and its subdirectories using the source's declared schema."""
    return (
        create_file_stream_reader(spark, max_files_per_trigger)
        .schema(EXTRACT_SCHEMAS[source])
        .parquet(path)
    )


def append_and_read_affected(
    fact_table: BucketedTable, batch_df: DataFrame, batch_id: int, key: str
) -> tuple[DataFrame, DataFrame]:
    """Append a micro-batch to the fact table, and return its distinct keys and the full history for those keys.

    Results recomputed from this history are independent of arrival order and micro-batch boundaries. Unlike
    Spark's state store, a table can hold any number of rows per key.
    """
    batch_df = materialize(
        batch_df.withColumn("batch_id", F.lit(batch_id).cast("long"))
    )
    buckets = fact_table.merge(batch_df, [key, "batch_id"])
    affected_keys = batch_df.select(key).distinct()
    return affected_keys, null_safe_join(
        fact_table.read_partitions(buckets), affected_keys, [key], "left_semi"
    ).drop("batch_id")


class StreamJob(ABC):
    """A streaming job that publishes SQL-queryable tables to a namespace and resumes from its checkpoint on restart.

    The checkpoint and internal tables are stored in `folder`. Spark replays a micro-batch if the job stops while
    writing it, so `store` must be idempotent. `settings` are Spark config overrides for this query only.
    """

    name: str
    output_mode = "append"

    def __init__(
        self, namespace: Namespace, settings: Mapping[str, str | int] | None = None
    ):
        self.spark = namespace.spark
        self.folder = f"{namespace.location}/_{self.name}"
        self.settings = {
            LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism,
            **(settings or {}),
        }

    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations. By default, return the single input stream unchanged."""
        (stream,) = streams
        return stream

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of the transformed stream."""

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all available data and block until it is written."""
        self.start(*streams).awaitTermination()

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start a background query with an `availableNow` trigger, or a trigger interval such as `every="1 minute"`."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/_progress")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self.store)
        )
        # The query copies the session config at startup, so the overrides can be reverted immediately afterwards.
        with overriding(self.spark, self.settings):
            return writer.start()


class StatefulJob(StreamJob):
    """A streaming job that uses Spark's state store and emits only the rows updated by each micro-batch.

    `state_partitions` defaults to the cluster's default parallelism and is fixed by the first run.
    """

    def __init__(self, namespace: Namespace, state_partitions: int | None = None):
        num_partitions = (
            state_partitions or namespace.spark.sparkContext.defaultParallelism
        )
        super().__init__(
            namespace,
            {**ROCKSDB_STATE_SETTINGS, SHUFFLE_PARTITIONS_KEY: num_partitions},
        )

    def changes(self, batch_df: DataFrame) -> DataFrame:
        """Materialize the micro-batch and bind it to the job's session, as a stateful query's session disables AQE."""
        return create_local_dataframe(self.spark, [], batch_df.schema).union(
            materialize(batch_df)
        )

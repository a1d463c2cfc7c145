"""Base class and shared helpers for streaming jobs, including replay of historical data through a job."""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldsky.plans.lakehouse import Lakehouse
from fieldsky.session import cached
from fieldsky.sources.table import MicroBatch

STATION_BUCKETS = 16

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_TASKS_PER_CORE = 16


@contextmanager
def _scoped_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Temporarily default shuffle partitions to one state store per core, unless the session sets them explicitly.

    The count is fixed for the lifetime of the stream, and each state store costs a task and a file per batch.
    """
    is_unset = spark.conf.get(_PARTITIONS_SETTING, None) is None
    if is_unset:
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_PARTITIONS_SETTING)


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind ``df`` to ``spark``. A stateful stream's own session disables AQE, so it cannot split skewed joins."""
    view_name = f"batch_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def with_station_bucket(df: DataFrame, num_buckets: int) -> DataFrame:
    """Add a station hash ``bucket`` to partition current-state tables by, so a batch rewrites only affected buckets."""
    return df.withColumn("bucket", F.pmod(F.hash("station_id"), F.lit(num_buckets)))


def get_affected_partitions(df: DataFrame, partition_column: str) -> list:
    """Return the distinct partition values in a batch."""
    return [row[0] for row in df.select(partition_column).distinct().collect()]


class StreamingJob(ABC):
    """Base class for streaming queries that update lakehouse tables in micro-batches.

    On restart, Spark reruns the unfinished micro-batch. Every write is tagged with its batch ID and is skipped if
    the table has already committed that batch, which gives exactly-once results.
    """

    name: str
    output_mode = "append"

    def __init__(self, lake: Lakehouse) -> None:
        self.lake = lake
        self.folder = f"{lake.path}/streams/{self.name}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query, including any stateful operators."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        """Write one non-empty, cached micro-batch of ``prepare`` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        """Start or resume the job with trigger interval ``every``. If unset, process the available data and stop."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._store_once(batch_df, batch_id)
            if after_batch:
                after_batch()

        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.prepare(stream_df)
            .writeStream.outputMode(self.output_mode)
            .trigger(**trigger)
        )
        with _scoped_state_partitions(stream_df.sparkSession):
            return (
                writer.option("checkpointLocation", f"{self.folder}/progress")
                .foreachBatch(process_batch)
                .start()
            )

    def _store_once(self, batch_df: DataFrame, batch_id: int) -> None:
        sc = batch_df.sparkSession.sparkContext
        batch = MicroBatch(sc.getLocalProperty("sql.streaming.queryId"), batch_id)
        # Spark 4.1 cannot cache a batch that is sorted by a dropped column. Coalescing discards the output ordering.
        unordered_df = batch_df.coalesce(sc.defaultParallelism * _TASKS_PER_CORE)
        with cached(_rebind_to_session(self.lake.spark, unordered_df)) as cached_df:
            # count() evaluates every partition, which stateful operators need in order to commit their state.
            if cached_df.count():
                self.store(cached_df, batch)


def _split_by_arrival(
    df: DataFrame, arrival_time: Column, num_chunks: int
) -> Iterator[DataFrame]:
    """Yield similarly sized chunks in arrival order. Ties stay in the same chunk, and null times go in the first."""
    probabilities = [i / num_chunks for i in range(num_chunks)]
    quantiles = (
        df.agg(
            F.percentile_approx(arrival_time, probabilities).cast("array<string>")
        ).first()[0]
        or []
    )
    boundaries = [
        F.lit(quantile).cast("timestamp_ntz")
        for quantile in dict.fromkeys(quantiles[1:])
    ]
    for lower, upper in pairwise([None, *boundaries, None]):
        within_upper_bound = F.lit(True) if upper is None else arrival_time <= upper
        yield df.filter(
            within_upper_bound | arrival_time.isNull()
            if lower is None
            else within_upper_bound & (arrival_time > lower)
        )


def replay(
    job: StreamingJob, history_df: DataFrame, arrival_time: Column, num_chunks: int = 3
) -> DataFrame:
    """Replay historical rows through a new job in ``arrival_time`` order and return its result.

    The rows are written to the job's inbox folder in chunks. Each chunk is written at the end of the previous
    batch, while the source is not listing files, so that no batch reads a partially written chunk.
    """
    inbox_path = f"{job.folder}/inbox"
    pending_chunks = _split_by_arrival(history_df, arrival_time, num_chunks)

    def write_next_chunk() -> None:
        if (chunk_df := next(pending_chunks, None)) is not None:
            chunk_df.write.mode("append").parquet(inbox_path)

    write_next_chunk()
    stream_df = history_df.sparkSession.readStream.schema(history_df.schema).parquet(
        inbox_path
    )
    query = job.start(stream_df, every="0 seconds", after_batch=write_next_chunk)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return job.result()

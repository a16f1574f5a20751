"""Lifecycle management and sink helpers shared by all streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis
from pyspark.sql.streaming import StreamingQuery

from truestars.columns import DELETED
from truestars.operators.skew import get_shuffle_partitions
from truestars.session import session_settings
from truestars.sources import files
from truestars.sources.tables import write_partitions
from truestars.sources.upserts import BucketedTable, read_upserted
from truestars.sources.workspace import temporary_stages

_END_OF_INPUT = "end_of_input"

# The first day of the year 20000 in epoch milliseconds, later than any real event time.
_MAX_EVENT_TIME_MILLIS = 568_971_820_800_000


def read_result(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current output of a job that upserts into `<folder>/table`."""
    return read_upserted(spark, f"{folder}/table")


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer (`store`) and output reader (`read`).

    `folder` must be on storage shared by all executors. After a restart, Spark replays an
    unfinished batch with the same ID. `store` is idempotent, so no rows are lost or duplicated.
    `settings` apply only to this stream.
    """

    stream: DataFrame
    folder: str
    store: Callable[[DataFrame, int], object]
    read: Callable[[SparkSession, str], DataFrame] = read_result
    output_mode: str = "append"
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, partitions: int | None = None, **trigger) -> StreamingQuery:
        """Start or resume the query, with a trigger such as `processingTime="5 minutes"`.

        The number of shuffle and state partitions is fixed when a stream first starts, so use
        `partitions` to set it independently of the session config.
        """
        writer = self.stream.writeStream.outputMode(self.output_mode).foreachBatch(
            self._process
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        conf = {
            "spark.sql.shuffle.partitions": partitions
            or get_shuffle_partitions(self.stream)
        }
        with session_settings(self.stream.sparkSession, {**conf, **self.settings}):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, partitions: int | None = None) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start(partitions, availableNow=True).awaitTermination()
        return self.result()

    def finish(self, partitions: int | None = None) -> DataFrame:
        """Catch up, then signal end of input to flush all results waiting on the watermark."""
        result = self.catch_up(partitions)
        spark = self.stream.sparkSession
        signal_path = f"{self.folder}/{_END_OF_INPUT}"
        if not files.matching(spark, signal_path):
            return result
        spark.range(1, numPartitions=1).write.parquet(signal_path, mode="append")
        # The advanced watermark only takes effect in the next micro-batch, which has no data.
        with session_settings(
            spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "true"}
        ):
            return self.catch_up(partitions)

    def result(self) -> DataFrame:
        """Read the output written so far."""
        return self.read(self.stream.sparkSession, self.folder)

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        # Stateful streams disable AQE. Re-enable it, since the write is an ordinary batch query.
        spark = batch.sparkSession
        aqe_conf = {"spark.sql.adaptive.enabled": "true"}
        with session_settings(spark, aqe_conf), temporary_stages(spark):
            self.store(batch, batch_id)


def end_of_input_stream(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Return a stream that is empty until `finish` is called, then emits a far-future timestamp.

    Union it with the input before defining a watermark on `column`.
    """
    signal_path = files.make_folder(spark, f"{folder}/{_END_OF_INPUT}")
    end_time = timestamp_millis(col("id") + _MAX_EVENT_TIME_MILLIS)
    return (
        spark.readStream.schema("id long")
        .parquet(signal_path)
        .select(end_time.alias(column))
    )


def upsert_job(
    aggregate: DataFrame, keys: Sequence[str], bucket_by: Sequence[str], folder: str
) -> StreamJob:
    """Upsert the changed rows of a streaming aggregate into `<folder>/table` after each batch."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table = BucketedTable(f"{folder}/table", batch.drop(DELETED), bucket_by)
        table.upsert(str(batch_id), batch, keys)

    return StreamJob(aggregate, folder, write_batch, output_mode="update")


def append_batch(
    df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()
) -> None:
    """Append a batch idempotently: a replay overwrites the same `batch_id` partitions."""
    write_partitions(
        df.withColumn("batch_id", lit(batch_id)), path, [*partition_by, "batch_id"]
    )


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all batches appended to `path` using `schema`. The result is empty if there are none."""
    return (
        spark.read.schema(schema).parquet(*files.matching(spark, path)).drop("batch_id")
    )

"""Read landed files as a stream and run micro-batch jobs over them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from worthline.sources.schemas import TABLE_SCHEMAS, to_ddl


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    """Build a stream reader limited to `files_per_batch` files per batch, or all available files if unset."""
    return (
        spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else spark.readStream
    )


def read_parquet_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema.

    If the folder is partitioned (e.g. by date), at least one partition must exist when the stream starts.
    """
    return (
        build_stream_reader(spark, files_per_batch)
        .schema(to_ddl(TABLE_SCHEMAS[table_name]))
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its `foreachBatch` handler and checkpoint location.

    Spark replays an uncommitted batch after a restart, so the `absorb` handler must be idempotent.
    """

    stream: DataFrame
    absorb: Callable[[DataFrame, int], None]
    checkpoint: str

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Run until stopped if `interval` is set, otherwise until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.foreachBatch(self.absorb).option(
            "checkpointLocation", self.checkpoint
        )
        return writer.trigger(**trigger).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

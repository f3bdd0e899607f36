"""File-based streaming source with exactly-once micro-batch writes to a table."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from loadwright.errors import ConcurrentWriteError
from loadwright.sources.maintenance import vacuum_expired_folders
from loadwright.sources.tables import MAX_APPENDS, Marks, Table

LAST_BATCH = "last_batch"
QUERY_ID_PROPERTY = "sql.streaming.queryId"
BATCHES_BETWEEN_FREEING = 20


@dataclass(frozen=True)
class FileFeed:
    """A landing directory to stream from, with its rate limit and trigger settings.

    With a trigger `interval` such as '1 minute', the query runs until stopped. Otherwise it processes
    the available files and terminates. If `grace` is set, the query periodically vacuums directories
    that it wrote and that were superseded at least that long ago.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    grace: timedelta | None = None

    def rows(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read incoming Parquet files as a stream."""
        return self._reader(spark).schema(schema).parquet(self.path)

    def lines(self, spark: SparkSession, separator: str | None = None) -> DataFrame:
        """Read incoming text files as a stream."""
        return self._reader(spark).text(self.path, lineSep=separator)

    def load(
        self,
        stream_df: DataFrame,
        open_table: Callable[[], Table],
        write_batch: Callable[[DataFrame, Table, Marks], None],
    ) -> StreamingQuery:
        """Start a query that calls `write_batch` per micro-batch. It must commit data and marks in a single write.

        The marks record the batch ID, so a committed batch that is replayed after a failure is skipped.
        The checkpoint is stored under the table's directory because neither is valid without the other.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            table = open_table()
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                QUERY_ID_PROPERTY
            )
            last_query_id, last_batch_id = table.marks.get(LAST_BATCH, (query_id, -1))
            if last_query_id != query_id:
                raise ConcurrentWriteError(
                    f"{table.path} was fed from another checkpoint; its rows would be doubled"
                )
            if batch_id > last_batch_id:
                write_batch(batch_df, table, {LAST_BATCH: (query_id, batch_id)})
                table.compact(MAX_APPENDS)
                if self.grace is not None and batch_id % BATCHES_BETWEEN_FREEING == 0:
                    vacuum_expired_folders(table, self.grace)

        writer = stream_df.writeStream.foreachBatch(process_batch)
        triggered_writer = (
            writer.trigger(processingTime=self.interval)
            if self.interval
            else writer.trigger(availableNow=True)
        )
        return triggered_writer.option(
            "checkpointLocation", f"{open_table().path}/checkpoint"
        ).start()

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        reader = spark.readStream
        return (
            reader.option("maxFilesPerTrigger", self.files_per_batch)
            if self.files_per_batch
            else reader
        )

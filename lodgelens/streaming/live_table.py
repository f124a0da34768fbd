"""A streaming sink that writes to a stored table exactly once, across restarts and failures."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lodgelens.sources.store import StoredTable
from lodgelens.workspace import working_space


class LiveTable:
    """Base class for streaming tables, with stream, micro-batch and read-time hooks to override.

    Each micro-batch writes only its changed rows, labelled with the batch ID. Spark replays the
    in-flight micro-batch after a crash, and the label makes that write idempotent. The checkpoint
    is stored in the table's folder because batch IDs are only meaningful for that checkpoint.
    """

    # Merges rows from multiple micro-batches into the current state; None for append-only tables.
    merge: Callable[[DataFrame], DataFrame] | None = None

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.inbox = f"{path}/inbox"
        self._table = StoredTable(spark, path, self.merge)

    def on_stream(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformation, which may be stateful."""
        return stream

    def on_batch(self, batch: DataFrame) -> DataFrame:
        """Return the rows to write for one micro-batch of `on_stream` output."""
        return batch

    def read(self) -> DataFrame:
        """Read the table as of the last committed micro-batch."""
        return self._table.read()

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, passing `trigger` to `DataStreamWriter.trigger`."""
        writer = (
            self.on_stream(stream)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._table.path}/checkpoint")
            .foreachBatch(self._store)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self._table.last_label() == label:
            # Spark only commits streaming state once a batch is fully consumed, even on replay.
            batch.write.format("noop").mode("append").save()
            return
        with working_space():
            self._table.add(self.on_batch(batch), label)

"""A streaming query and the output table it maintains."""

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from colscope.plans.settings import session_options
from colscope.sources.tables import create_small_df
from colscope.streaming.tables import StreamTable

# Rows can arrive arbitrarily late, so there is no watermark to evict state. RocksDB keeps the state off-heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A streaming query copies the session configuration on startup, so queries must start one at a time.
_start_lock = threading.Lock()


@dataclass(frozen=True)
class StreamJob:
    """A job that passes each micro-batch of ``stream`` to ``write(batch_df, label)`` to update ``table``.

    Spark replays an interrupted micro-batch under the same label, and a stored table treats a repeated label
    as a replacement, so restarts neither lose nor duplicate data. The checkpoint is stored under the table path.
    ``large_state`` indicates that the streaming state grows with the data.
    """

    stream: DataFrame
    output_mode: str
    table: StreamTable
    write: Callable[[DataFrame, str], object]
    large_state: bool = False

    def start(self, **trigger_kwargs) -> StreamingQuery:
        """Start or resume the query. Keyword arguments are passed to ``DataStreamWriter.trigger``."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.write(batch_df, f"batch-{batch_id}")

        writer = self.stream.writeStream.outputMode(self.output_mode)
        writer = writer.trigger(**trigger_kwargs) if trigger_kwargs else writer
        with _start_lock, session_options(
            self.stream.sparkSession, STATE_OPTIONS if self.large_state else {}
        ):
            return writer.foreachBatch(process_batch).start(
                checkpointLocation=f"{self.table.path}/_progress"
            )

    def catch_up(self) -> DataFrame:
        """Process all available data, stop the query and return the output table."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not self.table.commits():
            self.write(
                create_small_df(self.table.spark, [], self.stream.schema), "start"
            )
        return self.table.read()

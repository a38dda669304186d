"""Base class for streaming jobs, with checkpointing and idempotent micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


class StreamJob(ABC):
    """A job that merges a stream into the tables under one folder.

    Each table applies a batch ID only once, so a micro-batch that Spark retries after a restart
    creates no duplicates. The checkpoint is stored in the same folder because batch IDs are only
    meaningful relative to that checkpoint.
    """

    def __init__(self, folder: str) -> None:
        self._checkpoint = f"{folder}/checkpoints/{type(self).__name__}"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: str) -> None:
        """Merge one micro-batch into the job's tables."""

    def start(self, stream: DataFrame, **trigger: bool | str) -> StreamingQuery:
        """Start or resume the job; ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = stream.writeStream.option("checkpointLocation", self._checkpoint)
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.foreachBatch(
            lambda df, epoch: self.process(df, f"stream-{epoch}")
        ).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream, availableNow=True).awaitTermination()

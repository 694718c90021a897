"""Base classes for streaming jobs with checkpointing and exactly-once batch writes."""

from abc import ABC, abstractmethod
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridshift.functions.clock import local_date
from gridshift.operators.merge import SHARD, merge_shards
from gridshift.sources.table import Table
from gridshift.warehouse.layout import Warehouse


class StreamJob(ABC):
    """Writes a stream to warehouse tables. A new instance resumes from the last checkpoint.

    Spark replays the last batch after a failure. Each table commits the job's last applied batch
    ID along with the data, so replayed batches can be skipped.
    """

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def checkpoint(self) -> str:
        """The checkpoint path, which tracks each batch's input. Keep it with the job's tables."""
        return f"{self.warehouse.root}/checkpoints/{self.name}"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last completed batch."""

    def start(self, stream_df: DataFrame, **trigger: Any) -> StreamingQuery:
        """Start the query with the given trigger, such as ``processingTime="5 minutes"``."""
        return (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self.apply)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start(stream_df, availableNow=True).awaitTermination()
        return self.result()

    def _lacks(self, table: Table, batch_id: int) -> bool:
        last_commit = table.mark(self.name)
        if last_commit is None:
            return True
        if last_commit["checkpoint"] != self._checkpoint_id():
            raise RuntimeError(
                f"{table.path} was filled under another checkpoint of {self.name}"
            )
        return last_commit["batch"] < batch_id

    def _mark(self, batch_id: int) -> dict[str, Any]:
        return {self.name: {"checkpoint": self._checkpoint_id(), "batch": batch_id}}

    def _checkpoint_id(self) -> str:
        """Return the query ID, which identifies the checkpoint.

        A new checkpoint restarts batch IDs at 0, so its batches would otherwise look like replays.
        """
        return self.warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )


class MergingJob(StreamJob):
    """Merges each batch into ``state``, a sharded table that is unique on ``keys``."""

    keys: tuple[str, ...]

    @property
    def state(self) -> Table:
        """The table that persists the job's state between batches."""
        return self.warehouse.table(f"{self.name}_state", SHARD)

    def day(self) -> Column | None:
        """Return the date expression to shard by, if any. It must depend only on the key."""
        return local_date()

    @abstractmethod
    def combine(self, df: DataFrame) -> DataFrame:
        """Reduce existing and incoming rows to one per key, preserving their columns.

        The result must not depend on row order or batch boundaries.
        """

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._lacks(self.state, batch_id):
            merge_args = self.keys, self.day(), self.combine, self.warehouse.sharding
            merge_shards(self.state, batch_df, *merge_args, **self._mark(batch_id))

    def result(self) -> DataFrame:
        return self.state.read().drop(SHARD)


class DerivingJob(MergingJob):
    """A merging job that also recomputes ``output`` for every state shard that changes."""

    @property
    def output(self) -> Table:
        """The derived table for downstream consumers."""
        return self.warehouse.table(self.name, SHARD)

    @abstractmethod
    def derive(self, state_df: DataFrame) -> DataFrame:
        """Compute output rows from complete state shards, retaining the ``SHARD`` column."""

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply(batch_df, batch_id)
        if self._lacks(self.output, batch_id):
            output_df = self.derive(self.state.read_last_write())
            self.output.replace_partitions(output_df, **self._mark(batch_id))

    def result(self) -> DataFrame:
        return self.output.read().drop(SHARD)

"""Streaming ingestion of landing files and bucket payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gridshift.domain import DAILY_SERIES_KEY, POINT_KEY, SERIES_KEY
from gridshift.functions.clock import local_date
from gridshift.ingest.load import Delivery
from gridshift.operators.latest import drop_null_values
from gridshift.operators.merge import SHARD
from gridshift.sources import payloads
from gridshift.sources.scratch import ScratchSpace
from gridshift.sources.table import Table
from gridshift.streaming.job import StreamJob


class LandingIngest(StreamJob):
    """Appends each landing file to the raw table exactly once, or quarantines it.

    Consumes a stream of lines from ``jsonl.split_upload_lines`` or ``jsonl.read_folder_lines``.
    All lines of a file arrive in the same batch.
    """

    name = "landing_ingest"

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        raw = self.warehouse.raw
        quarantine = self.warehouse.quarantine
        if not self._lacks(raw, batch_id):
            return
        delivery = Delivery.of(batch_df)
        if self._lacks(quarantine, batch_id):
            delivery = delivery.set_aside(quarantine, **self._mark(batch_id))
        raw.append(delivery.points, **self._mark(batch_id))

    def result(self) -> DataFrame:
        return self.warehouse.raw.read()


class FolderIngest(LandingIngest):
    """Ingests a folder with a separate checkpoint, so it can run alongside the upload stream."""

    name = "folder_ingest"


class PayloadPoints(StreamJob):
    """Flattens bucket responses and appends each distinct value of a point once.

    The output table doubles as deduplication state: each batch is anti-joined against the stored
    rows of its series in the affected shards. This also makes batch replays idempotent.
    """

    name = "payload_points"

    @property
    def output(self) -> Table:
        """The table of distinct point values emitted so far."""
        return self.warehouse.table(self.name, SHARD, cluster_by=DAILY_SERIES_KEY)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return drop_null_values(payloads.bucket_points(stream_df)).select(
            *POINT_KEY, "value"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        output = self.output.pinned()
        sharding = self.warehouse.sharding.of(output)
        points_df = batch_df.distinct().withColumn("date", local_date())
        points_df = points_df.withColumn(SHARD, sharding.shard(col("date")))
        with ScratchSpace(output.spark, self.name) as scratch:
            if output.exists():
                points_df = scratch.store(points_df, "values")
                series_df = scratch.store(
                    points_df.select(*SERIES_KEY).distinct(), "series"
                )
                shards_df = output.read(output.partitions_of(points_df))
                existing_df = shards_df.join(series_df, list(SERIES_KEY), "left_semi")
                points_df = points_df.join(existing_df, batch_df.columns, "left_anti")
            output.append(points_df, **sharding.marks)

    def result(self) -> DataFrame:
        return self.output.read().drop(SHARD)

"""Upsert into stored tables, rewriting only the partitions that contain changed rows."""

from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from typing import Any, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_sub,
    floor,
    lit,
    pmod,
    unix_date,
    xxhash64,
)

from gridshift.functions.clock import DAY_MS
from gridshift.operators.hot_keys import find_hot_keys
from gridshift.operators.sieve import BLOOM_FILTER_CAPACITY, BloomFilter
from gridshift.sources.scratch import ScratchSpace
from gridshift.sources.table import Table

SHARD = "shard"

Combine = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Sharding:
    """Shard layout: ``days`` consecutive dates for one of ``region_groups`` region hash buckets.

    Both common load patterns touch only a small part of the table: one date range for a daily
    load, and one bucket for a region backfill. Size shards to a few gigabytes at most, e.g. 7 days
    and 256 buckets for 100 TB. A table keeps the layout it was created with.
    """

    days: int = 128
    region_groups: int = 16

    def __post_init__(self) -> None:
        if min(self.days, self.region_groups) < 1:
            raise ValueError(
                f"a shard needs at least one day and one group, not {self}"
            )

    def of(self, table: Table) -> Self:
        """Return the table's stored shard layout, defaulting to this one."""
        return type(self)(**table.mark("sharding", asdict(self)))

    @property
    def marks(self) -> dict[str, Any]:
        """Table metadata that a write must record so that ``of`` can restore this layout."""
        return {"sharding": asdict(self)}

    def shard(self, day: Column | None) -> Column:
        """Return the shard ID from ``region`` and ``day``, or region alone if ``day`` is None."""
        bucket = pmod(xxhash64("region"), self.region_groups).cast("string")
        if day is None:
            return concat(lit("all_"), bucket)
        first_day = date_sub(day, pmod(unix_date(day), self.days))
        return concat_ws("_", first_day.cast("string"), bucket)


def merge_partitions(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    partition_expr: Column,
    combine: Combine,
    **marks: Any,
) -> list[object] | None:
    """Upsert ``rows`` atomically and return their partitions, or None for all partitions.

    ``combine`` reduces existing and incoming rows to one per key and preserves their columns.
    ``keys`` must be non-null. ``partition_expr`` derives the partition column from the keys. Only
    existing rows matching the batch's keys are combined, and only changed partitions are rewritten.
    A Bloom filter lets most other rows bypass the joins, so they are shuffled only for the write.

    The initial load of a points table is range-partitioned by time, so ``combine`` and the write
    share one shuffle. If there are hot keys, rows are combined before repartitioning so that no
    task receives all duplicates. A batch exceeding the Bloom filter's capacity would send all
    existing rows through the joins, so its partitions are instead rebuilt as in an initial load,
    whether or not they changed.
    """

    def with_partition(df: DataFrame) -> DataFrame:
        return df.withColumn(table.partition_by, partition_expr)

    def rebuild_partitions(df: DataFrame) -> None:
        if "timestamp_ms" in keys and find_hot_keys(df, keys).isEmpty():
            series_keys = (key for key in keys if key != "timestamp_ms")
            partitioned = df.repartitionByRange("timestamp_ms", *series_keys)
            table.unshuffled().replace_partitions(
                with_partition(combine(partitioned)), **marks
            )
        else:
            table.replace_partitions(with_partition(combine(df)), **marks)

    keys, table = list(keys), table.pinned()
    if not table.exists():
        rebuild_partitions(rows)
        return None

    with ScratchSpace(table.spark, "merge") as scratch:
        batch = scratch.store(combine(rows), "batch")
        batch_partitions = table.partitions_of(with_partition(batch))
        if batch.count() > BLOOM_FILTER_CAPACITY:
            rebuild_partitions(
                batch.unionByName(table.read(batch_partitions).select(rows.columns))
            )
            return batch_partitions

        bloom_filter = BloomFilter(
            batch, [_coarsen_key(key) for key in keys], store=scratch.store
        )
        candidates, _ = bloom_filter.split(
            table.read(batch_partitions).select(rows.columns)
        )
        matched = candidates.join(batch, keys, "left_semi")
        merged = combine(batch.unionByName(matched))
        changes = scratch.store(
            merged.subtract(matched.select(merged.columns)), "changes"
        )

        existing = table.read(table.partitions_of(with_partition(changes))).select(
            rows.columns
        )
        candidates, unmatched = bloom_filter.split(existing)
        unchanged = candidates.join(changes, keys, "left_anti").unionByName(unmatched)
        table.replace_partitions(
            with_partition(changes.unionByName(unchanged)), **marks
        )
    return batch_partitions


def _coarsen_key(key: str) -> Column:
    """Bucket timestamps by day. Points arrive daily, so the Bloom filter needs far fewer keys."""
    return floor(col(key) / DAY_MS) if key == "timestamp_ms" else col(key)


def merge_shards(
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    day: Column | None,
    combine: Combine,
    sharding: Sharding,
    **marks: Any,
) -> None:
    """Upsert ``rows`` into a table partitioned by ``SHARD``. See ``merge_partitions``."""
    sharding = sharding.of(table)
    merge_partitions(
        table, rows, keys, sharding.shard(day), combine, **marks, **sharding.marks
    )

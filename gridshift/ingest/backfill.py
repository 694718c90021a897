"""Resumable backfill that is safe to interrupt at any point."""

import logging
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from gridshift.ingest.archive import Archive, fetched_points
from gridshift.sources.dataset import RAW_COLUMNS
from gridshift.sources.table import Table

log = logging.getLogger(__name__)

RUNS_PER_LOAD = 100_000


@dataclass(frozen=True)
class Backfill:
    """Loads the data points of each archived run into ``raw`` exactly once.

    Each load first records its runs in the ``ledger``, then atomically commits their points and
    its load ID to the raw table. A run is complete only once that ID is committed, so an
    interruption leaves neither partial data nor a completed run with missing rows. The raw table's
    checkpoint stores only the latest load ID and the IDs of earlier interrupted loads.
    """

    archive: Archive
    raw: Table
    ledger: Table

    def pending_runs(self) -> DataFrame:
        """Return the runs that have not been committed yet."""
        checkpoint = self.raw.mark("backfill_loads")
        load_id = col("load")
        if not checkpoint:
            return self.archive.runs
        is_committed = (load_id <= checkpoint["last"]) & ~load_id.isin(
            checkpoint["stopped"]
        )
        committed_runs = self.ledger.read().filter(is_committed)
        return self.archive.runs.join(committed_runs, "run_id", "left_anti")

    def load_next(self, max_runs: int = RUNS_PER_LOAD) -> int:
        """Load up to ``max_runs`` of the oldest pending runs and return the number loaded."""
        raw = self.raw.pinned()
        ledger = self.ledger.pinned()
        load_id = ledger.writes() + 1
        oldest_runs = (
            self.pending_runs().select("run_id").orderBy("run_id").limit(max_runs)
        )
        n_runs = ledger.append(oldest_runs.withColumn("load", lit(load_id)))

        batch = self.archive.runs.join(
            self.ledger.read_last_write(), "run_id", "left_semi"
        )
        points = fetched_points(replace(self.archive, runs=batch).narrowed())
        previous = raw.mark("backfill_loads", {"last": 0, "stopped": []})
        interrupted_ids = [*previous["stopped"], *range(previous["last"] + 1, load_id)]
        checkpoint = {"last": load_id, "stopped": interrupted_ids}
        n_points = raw.append(
            points.select(*RAW_COLUMNS, "run_id"), backfill_loads=checkpoint
        )
        log.info("finished %d runs with %d points", n_runs, n_points)
        return n_runs

    def finish(self, runs_per_load: int = RUNS_PER_LOAD) -> None:
        """Load all pending runs. The tables are unchanged if no runs are pending."""
        if runs_per_load < 1:
            raise ValueError(f"runs_per_load must be positive, not {runs_per_load}")
        while not self.raw.mark("backfill_loads") or not self.pending_runs().isEmpty():
            self.load_next(runs_per_load)

    def summary(self) -> DataFrame:
        """Return per-run statistics for the raw table, with zero counts for runs without points."""
        run_stats = (
            self.raw.read()
            .groupBy("run_id")
            .agg(
                count_distinct("filter_id").alias("series"),
                count("*").alias("points"),
                count_if(col("value").isNull()).alias("null_points"),
                F.min("timestamp_ms").alias("first_ms"),
                F.max("timestamp_ms").alias("last_ms"),
            )
        )
        runs = self.archive.runs.select("run_id").join(run_stats, "run_id", "left")
        return runs.fillna(0, ["series", "points", "null_points"])

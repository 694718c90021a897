"""Inject a job failure after data files are written but before they are committed to the table."""

from contextlib import AbstractContextManager
from unittest.mock import patch

from gridshift.sources.table import Table


class SimulatedCrash(Exception):
    """Raised to simulate a failure of the node running the job."""


def crash_before_commit(table: Table) -> AbstractContextManager:
    original_commit = Table._commit

    def commit_or_crash(self: Table, version: object) -> None:
        if self.path == table.path:
            raise SimulatedCrash(table.path)
        original_commit(self, version)

    return patch.object(Table, "_commit", commit_or_crash)

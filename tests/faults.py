"""Fault injection helpers for crashing a job at a specific point."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from worktally.files import Location


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@contextmanager
def stop_before_commit(*tables: str, batch: int) -> Iterator[None]:
    """Crash once per table at the worst-case point: after the given batch is written but before it is committed."""
    original_create_text = Location.create_text
    pending_tables = set(tables)

    def create_text_or_crash(location: Location, text: str) -> None:
        for table in tables:
            if table in pending_tables and f"/{table}/{batch:010d}-" in location.path:
                pending_tables.remove(table)
                raise SimulatedCrash
        original_create_text(location, text)

    with patch.object(Location, "create_text", create_text_or_crash):
        yield

"""Fault injection for crash recovery tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from unittest.mock import patch

from searoom.sources.files import Files


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def stopping_before_commit(table_path: str) -> Iterator[None]:
    """Make writes to a table fail after the data files are written but before the commit."""
    original_publish = Files.publish_json

    def crash_on_commit(fs: Files, path: str, content: Any) -> None:
        if path.startswith(f"{table_path}/commits/"):
            raise SimulatedCrash(path)
        original_publish(fs, path, content)

    with patch.object(Files, "publish_json", crash_on_commit):
        yield

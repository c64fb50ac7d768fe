"""Fault injection that simulates a node failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException


class SimulatedCrash(Exception):
    """An injected failure, raised only in tests."""


@contextmanager
def crash_after(owner: type, method: str, calls: int = 1) -> Iterator[None]:
    """Patch `method` to raise after completing `calls` calls, and assert that the block fails with that error."""
    original, results = getattr(owner, method), []

    def wrapper(*args, **kwargs):
        results.append(original(*args, **kwargs))
        if len(results) == calls:
            raise SimulatedCrash("staged crash")
        return results[-1]

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        (SimulatedCrash, StreamingQueryException), match="staged crash"
    ):
        patch.setattr(owner, method, wrapper)
        yield

"""Fault injection for simulating a job failure between writing and publishing a version."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from saldoverk.sinks import versions


@contextmanager
def stopped_before_publishing(successes: int = 0) -> Iterator[None]:
    """Let `successes` versions publish, then fail the next between write and publish. Expect the block to raise."""
    create_marker = versions.create_marker
    outcomes = iter([True] * successes)

    def create_marker_or_fail(*args: object) -> None:
        if not next(outcomes, False):
            raise OSError("stopped by the test")
        create_marker(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(versions, "create_marker", create_marker_or_fail)
        yield

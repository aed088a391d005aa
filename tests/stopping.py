"""Fault injection: crash a job after its files are written but before they are committed."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from postwright.sources.filesystem import Location


@contextmanager
def stopped(after_steps: int = 0) -> Iterator[None]:
    """Allow `after_steps` commits, fail the next one, and assert that the block raises the injected error."""
    original_create_text = Location.create_text
    commit_counter = count()

    def create_text_or_fail(location: Location, text: str) -> None:
        if next(commit_counter) >= after_steps:
            raise OSError("stopped by the test")
        original_create_text(location, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Location, "create_text", create_text_or_fail)
        yield

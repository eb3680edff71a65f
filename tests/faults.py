"""Fault injection that simulates a cluster failure at a specific point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from tapmart.sources.locations import Location


@contextmanager
def stopped_at_commit(table_name: str, committed: bool = False) -> Iterator[None]:
    """Inject a failure when the enclosed job commits to ``table_name``, and assert that the job raises it.

    The failure occurs just before the commit, or just after it if ``committed`` is true.
    """
    original_create_text = Location.create_text

    def create_text_with_failure(location: Location, name: str, text: str) -> None:
        is_target = location.path.endswith(f"/{table_name}")
        if committed or not is_target:
            original_create_text(location, name, text)
        if is_target:
            raise ConnectionAbortedError("stopped by the test")

    with mock.patch.object(
        Location, "create_text", create_text_with_failure
    ), pytest.raises(Exception, match="stopped by the test"):
        yield

"""Fault injection helpers that fail a job at a chosen point in a table write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from enum import Enum

import pytest

from tidemart.storage.table import Table


class FailurePoint(Enum):
    """The ``Table`` method to fail, and whether it completes before the error is raised."""

    BEFORE_WRITING = "write_files", False
    WHILE_WRITING = "write_files", True
    AFTER_WRITING = "publish", True


@contextmanager
def crashing(name: str, moment: FailurePoint) -> Iterator[None]:
    """Inject a failure into the first write to table ``name`` and assert the block raises it."""
    method_name, fail_after_call = moment.value
    original_method = getattr(Table, method_name)

    def inject_failure(table: Table, *args: object) -> None:
        is_target = table.path.endswith(f"/{name}")
        if fail_after_call or not is_target:
            original_method(table, *args)
        if is_target:
            raise RuntimeError("crashed for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="for the test"
    ):
        patch.setattr(Table, method_name, inject_failure)
        yield

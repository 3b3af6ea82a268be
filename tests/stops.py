"""Fault injection that fails a job after each commit to test recovery on restart."""

from collections.abc import Callable
from typing import Any

import pytest

from footfall.sources.tables import FolderTable

_FAILURE_MESSAGE = "stopped by the test"


class FaultInjector:
    def __init__(self, monkeypatch: pytest.MonkeyPatch):
        self.monkeypatch = monkeypatch
        self.passed: set[tuple] = set()

    def rerun_until_done(self, job: Callable[[], Any]) -> Any:
        """Retry ``job`` until it completes, injecting a failure right after each new commit."""
        original_publish = FolderTable._publish

        def publish_and_fail(
            table: FolderTable, folders: dict, position: tuple, *args
        ) -> None:
            original_publish(table, folders, position, *args)
            commit = (table.path, position)
            if table.version > 1 and commit not in self.passed:
                self.passed.add(commit)
                raise InterruptedError(_FAILURE_MESSAGE)

        with self.monkeypatch.context() as patch:
            patch.setattr(FolderTable, "_publish", publish_and_fail)
            while True:
                try:
                    result = job()
                except Exception as error:
                    if _FAILURE_MESSAGE not in str(error):
                        raise
                else:
                    assert self.passed, "The job made no commit to stop at."
                    return result

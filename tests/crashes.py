"""Fault injection for crashing a job at a chosen commit point."""

import re
from contextlib import contextmanager

import pytest

from scoregap.sources import files


@contextmanager
def crash_at(pattern: str):
    """Fail just before committing a metadata file or directory whose path matches, then simulate a restart."""
    original_move = files.FileStore.move

    def failing_move(self, name: str, target: str) -> None:
        if re.search(pattern, f"{self.root}/{target}".rpartition("/lake/")[2]):
            raise OSError("on purpose")
        original_move(self, name, target)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="on purpose"
    ):
        monkeypatch.setattr(files.FileStore, "move", failing_move)
        yield
    files._MADE.clear()

"""Fault injection helpers that simulate a node failure at a chosen commit."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from tillhouse.sources.files import Folder

_original_publish_text = Folder.publish_text

# Maps the path of each table to crash on to whether its commit completes before the crash.
_crash_points: dict[str, bool] = {}


def publish_or_stop(folder: Folder, name: str, text: str) -> None:
    """Test replacement for ``Folder.publish_text`` that raises at registered crash points."""
    if _crash_points.get(folder.path, True):
        _original_publish_text(folder, name, text)
    if folder.path in _crash_points:
        raise RuntimeError("stopped on purpose")


@contextmanager
def stopped_at_commit(table: Path | str, after: bool = False) -> Iterator[None]:
    """Inject a crash just before (or after) a commit to the ``table`` path and assert that the block raises."""
    _crash_points[str(table)] = after
    try:
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
    finally:
        del _crash_points[str(table)]

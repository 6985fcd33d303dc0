"""Fault injection that simulates a cluster failure at a chosen point in a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from taktline.sources.folders import HadoopPath


@contextmanager
def stopped_at(*fragments: str, after_writing: bool = False) -> Iterator[None]:
    """Inject and expect a failure at the first marker file whose path contains all ``fragments``."""
    original_write_text = HadoopPath.write_text

    def failing_write_text(location: HadoopPath, text: str = "") -> None:
        should_fail = all(fragment in location.path for fragment in fragments)
        if after_writing or not should_fail:
            original_write_text(location, text)
        if should_fail:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopPath, "write_text", failing_write_text)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield

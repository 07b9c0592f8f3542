"""Fault injection helper that simulates a job crash just before a commit."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

from skysieve.sources.folders import Folder


@contextmanager
def stopped_before_commit(table: str) -> Iterator[None]:
    """Inject a failure before a commit to ``table`` and assert that the block raises it."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if f"/tables/{table}/" in str(folder.path):
            raise RuntimeError("stopped by the test")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="stopped by the test"):
            yield

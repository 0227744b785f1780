"""Fault injection for simulating job failures at commit boundaries."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from tallydesk.storage.files import Folder

FAILURE_POINTS = ("before the commit", "after the commit")


@contextmanager
def stopped(moment: str, commit: int = 1) -> Iterator[None]:
    """Inject a failure just before or just after the block's nth commit and assert that it is raised."""
    original_create_text = Folder.create_text
    commit_counter = count(1)

    def failing_create_text(folder: Folder, entry: str, text: str) -> None:
        commit_number = next(commit_counter)
        if commit_number < commit or (
            commit_number == commit and moment == "after the commit"
        ):
            original_create_text(folder, entry, text)
        if commit_number >= commit:
            raise RuntimeError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(Folder, "create_text", failing_create_text)
        yield

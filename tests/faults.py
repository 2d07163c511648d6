"""Fault injection helpers: simulate a crash at a chosen step, or make files unreadable."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pytest


class InjectedFailure(Exception):
    """A failure raised deliberately by a test."""


@contextmanager
def stopping_at(owner: object, step: str, when: Callable[..., bool]) -> Iterator[None]:
    """Patch `owner.step` to raise if `when` is true for its arguments, and assert that the block raises that error."""
    original = getattr(owner, step)

    def wrapper(*args, **kwargs):
        if when(*args, **kwargs):
            raise InjectedFailure("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, step, wrapper), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Corrupt the given files for the duration of the block, so that any job that reads them fails."""
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents, "there is no file to spoil"
    for path in original_contents:
        path.write_text("not Parquet")
    yield
    for path, content in original_contents.items():
        assert path.exists(), f"{path} was rewritten"
        path.write_bytes(content)

"""Fault injection helpers that fail a job at a chosen write to simulate cluster loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest

from earlytally.storage.files import HadoopFileSystem

STOP_MESSAGE = "stopped for the test"


@contextmanager
def stopping(should_stop: Callable[[str], bool]) -> Iterator[None]:
    """Raise instead of committing a table version or publishing a file at a matching path."""
    original_write = HadoopFileSystem.write_text
    original_move = HadoopFileSystem.move_over

    def maybe_fail(path: str) -> None:
        if should_stop(path):
            raise RuntimeError(STOP_MESSAGE)

    def patched_write(fs: HadoopFileSystem, path: str, text: str) -> None:
        if "_staging" not in path:
            maybe_fail(path)
        original_write(fs, path, text)

    def patched_move(fs: HadoopFileSystem, source: str, target: str) -> None:
        maybe_fail(target)
        original_move(fs, source, target)

    with mock.patch.multiple(
        HadoopFileSystem, write_text=patched_write, move_over=patched_move
    ):
        yield


@contextmanager
def stopped_at(part_of_path: str) -> Iterator[None]:
    """Inject a failure at a path containing `part_of_path` and assert that the job raises it."""
    with stopping(lambda path: part_of_path in path), pytest.raises(
        Exception, match=STOP_MESSAGE
    ):
        yield


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time, in nanoseconds, of each file under the directory."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }

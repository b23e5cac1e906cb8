"""Binary files in storage that every task can reach."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO

from pyarrow import fs


def storage_of(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system behind a folder's URI or absolute path, and its path there."""
    return fs.FileSystem.from_uri(folder)


@contextmanager
def whole_file(folder: str, name: str) -> Iterator[BinaryIO]:
    """Write ``folder/name`` so that it only ever appears complete.

    The bytes go to a name of this attempt's own, renamed at the end. Repeated and
    parallel attempts of a task replace each other's equal results.
    """
    storage, path = storage_of(folder)
    storage.create_dir(path, recursive=True)
    attempt = f"{path}/.{name}.{uuid.uuid4().hex}"
    with storage.open_output_stream(attempt) as out:
        yield out
    storage.move(attempt, f"{path}/{name}")

"""Objects made of NumPy arrays, stored in the shared folder and memory-mapped by the tasks that use them.

The arrays never pass through the driver.  All workers on a machine share the
pages they read; a folder on an object store is read into memory instead.
"""

from __future__ import annotations

import pickle
import uuid
from dataclasses import dataclass
from functools import lru_cache
from typing import Any

import pyarrow.fs as pafs

ALIGN = 64


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith(("/", "file:")):
        return pafs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(path)


@dataclass(frozen=True)
class Mapped:
    """Where an object's arrays lie in a file, and the rest of it."""

    path: str
    spans: tuple[tuple[int, int], ...]
    rest: bytes

    @property
    def value(self) -> Any:
        return _opened(self)


@lru_cache(maxsize=10_000)
def _opened(stored: Mapped) -> Any:
    filesystem, path = _filesystem(stored.path)
    with filesystem.open_input_file(path) as file:
        data = file.read_buffer()
    return pickle.loads(stored.rest, buffers=[data.slice(start, size) for start, size in stored.spans])


def store(value: Any, folder: str) -> Mapped:
    """Write an object's arrays to a new file in ``folder``, so that a task run twice writes two files."""
    buffers: list[pickle.PickleBuffer] = []
    rest = pickle.dumps(value, protocol=5, buffer_callback=buffers.append)
    filesystem, path = _filesystem(f"{folder}/{uuid.uuid4().hex}")
    filesystem.create_dir(path.rpartition("/")[0], recursive=True)
    spans, at = [], 0
    with filesystem.open_output_stream(path) as file:
        for buffer in (b.raw() for b in buffers):
            spans.append((at, buffer.nbytes))
            file.write(buffer)
            file.write(bytes(-buffer.nbytes % ALIGN))
            at += buffer.nbytes + -buffer.nbytes % ALIGN
        if not at:  # an empty file can't be mapped
            file.write(bytes(ALIGN))
    return Mapped(f"{folder}/{path.rpartition('/')[2]}", tuple(spans), rest)

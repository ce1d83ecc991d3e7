"""Files that tasks write to the shared folder and read back."""

from __future__ import annotations

import re
import uuid

from pyarrow import fs


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and plain path of a local path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def write_file(path: str, data: bytes) -> None:
    """Write under a temporary name, then rename, so that a lost or repeated task leaves no partial file."""
    store, to = locate(path)
    store.create_dir(to.rpartition("/")[0], recursive=True)
    temporary = f"{to}.{uuid.uuid4().hex}.tmp"
    with store.open_output_stream(temporary, compression=None) as out:
        out.write(data)
    store.move(temporary, to)


def read_file(path: str) -> bytes:
    store, at = locate(path)
    with store.open_input_stream(at, compression=None) as source:
        return source.read()

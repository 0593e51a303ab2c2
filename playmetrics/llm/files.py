"""Binary files in a folder that all executors share.

Executors open files by URI through pyarrow, so a shared mount (file:) and the
object stores and HDFS that pyarrow knows work alike.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile, fs


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI or an absolute path; ``file:/a`` counts as ``file:///a``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


@contextmanager
def new_file(folder: str, name: str) -> Iterator[tuple[str, NativeFile]]:
    """URI and stream of a file that no other task attempt writes.

    A retried or doubled task writes a file of its own; readers go by the URIs
    that successful tasks returned, so what a lost attempt left is never read.
    """
    system, path = locate(folder)
    system.create_dir(path, recursive=True)
    file = f"{uuid.uuid4().hex}-{name}"
    with system.open_output_stream(f"{path}/{file}", compression=None) as stream:
        yield f"{folder}/{file}", stream


def open_file(uri: str) -> NativeFile:
    """A seekable stream of an existing file."""
    system, path = locate(uri)
    return system.open_input_file(path)

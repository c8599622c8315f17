"""Files that tasks write to shared storage, complete or not at all."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def open_storage(uri: str) -> tuple[FileSystem, str]:
    """The file system of a folder's URI and the folder's path there."""
    return FileSystem.from_uri(re.sub("^file:/+", "/", uri))


@contextmanager
def committed_file(storage: FileSystem, path: str) -> Iterator[NativeFile]:
    """Write under a name of this attempt's own, then rename to ``path``.

    Attempts of one task write the same bytes, so whichever ends last is fine.
    """
    folder, _, name = path.rpartition("/")
    storage.create_dir(folder)
    own = f"{folder}/.{name}.{uuid.uuid4().hex}.tmp"
    with storage.open_output_stream(own, compression=None) as out:
        yield out
    storage.move(own, path)

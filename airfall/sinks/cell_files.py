"""A keyed-store client that writes cells to files, for places without a store service."""

from __future__ import annotations

import json

from pyarrow.fs import FileSystem
from pyspark import TaskContext


def local_path(uri: str) -> str:
    """A plain file-system path for a path or ``file:`` URI; other URIs stay as they are."""
    if uri.startswith("file:"):
        return "/" + uri[len("file:"):].lstrip("/")
    return uri


class DirectoryCellClient:
    """A keyed-store client that keeps each task's puts as one JSON-lines file.

    Files are named by the Spark partition, so a retried task overwrites its
    own file and puts stay idempotent.  Useful where no keyed-store service
    is reachable.  The folder is a path or URI that every executor can write,
    on HDFS or in an object store too.  A cell counts as stored once its line is
    written; if the file cannot be finished, the task fails and is tried again.
    """

    def __init__(self, folder: str):
        storage, folder = FileSystem.from_uri(local_path(folder))
        ctx = TaskContext.get()
        part = ctx.partitionId() if ctx else 0
        storage.create_dir(folder)
        self._out = storage.open_output_stream(f"{folder}/part-{part:05d}.jsonl", compression=None)

    def ensure_table(self, table: str, family: str) -> None:
        """Nothing to do: every line names its table and family."""

    def put(self, table: str, row_key: str, family: str, qualifier: str, value: str) -> None:
        self.put_many([(table, row_key, family, qualifier, value)])

    def put_many(self, rows) -> None:
        """Write a batch of ``(table, row_key, family, qualifier, value)`` cells."""
        self._out.write("".join(json.dumps(list(r)) + "\n" for r in rows).encode())

    def close(self) -> None:
        self._out.close()

"""A user sink that lands the rows it receives as JSON-lines files.

It follows the ``foreach`` sink protocol: one file per partition and micro-batch. Rows are
written as they arrive, under a name that readers skip; :meth:`close` gives the file its own. Files go
through ``pyarrow.fs``, so the folder may be local or on a cluster file system.
A partition whose ``open`` returns False is skipped.
"""

from __future__ import annotations

import json
import uuid
from typing import Any

from txflow.streaming.republish import RowSink


def _filesystem(path: str):
    """A pyarrow file system and the path within it; ``file:`` paths are local."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    if "://" in path:
        return fs.FileSystem.from_uri(path)
    return fs.LocalFileSystem(), path


class JsonLinesSink(RowSink):
    def __init__(self, folder: str, accept=None):
        self.folder = folder.rstrip("/")
        self.accept = accept
        self._out = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        if self.accept is not None and not self.accept(partition_id, epoch_id):
            return False
        self._filesystem, base = _filesystem(self.folder)
        self._filesystem.create_dir(base, recursive=True)
        name = f"epoch={epoch_id:012d}-part={partition_id:05d}-{uuid.uuid4().hex}.json"
        self._path, self._hidden = f"{base}/{name}", f"{base}/_{name}"
        self._out = self._filesystem.open_output_stream(self._hidden)
        return True

    def process(self, row: Any) -> None:
        self._out.write((json.dumps(row.asDict(), ensure_ascii=False, default=str) + "\n").encode("utf-8"))

    def close(self, error: BaseException | None) -> None:
        if self._out is None:
            return
        self._out.close()
        self._out = None
        if error is None:
            self._filesystem.move(self._hidden, self._path)
        else:
            self._filesystem.delete_file(self._hidden)

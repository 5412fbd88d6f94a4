"""A per-row sink: user code that stores each row as a JSON line."""

from __future__ import annotations

import json
from datetime import datetime, timezone


def _text(value) -> str:
    """A time as its instant in UTC: rows hold the worker's local time, which readers elsewhere don't know."""
    return value.astimezone(timezone.utc).isoformat() if isinstance(value, datetime) else str(value)


class JsonLinesWriter:
    """Spark ``ForeachWriter`` storing rows as JSON lines, one file per
    partition and epoch.

    ``open`` learns the partition and epoch; the file for that pair is
    rewritten from scratch, so a replayed epoch replaces what it wrote before
    instead of adding rows twice. Files are written through PyArrow's file
    systems, so ``folder`` may be local or a cluster file system URI.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self._out = None
        self._fs = None
        self._path = None

    def open(self, partition_id: int, epoch_id: int) -> bool:
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(self.folder if "://" in self.folder else "file://" + self.folder)
        filesystem.create_dir(base, recursive=True)
        self._fs = filesystem
        self._path = f"{base}/epoch-{epoch_id:08d}-part-{partition_id:05d}.json"
        self._out = filesystem.open_output_stream(self._path)
        return True

    def process(self, row) -> None:
        line = json.dumps(row.asDict(), default=_text, ensure_ascii=False) + "\n"
        self._out.write(line.encode("utf-8"))

    def close(self, error) -> None:
        if self._out is not None:
            self._out.close()
            self._out = None
        if error is not None:
            raise error

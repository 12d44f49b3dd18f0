"""Binary files in the shared storage that Spark tasks write and read."""

from __future__ import annotations

from pyarrow import fs


def open_store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a URI or an absolute local path."""
    return fs.FileSystem.from_uri(uri)


class Upload:
    """A file that appears under its name only when it is complete.

    Each attempt writes its own temporary file, so a task that is lost and run
    again never leaves or reads half a file.
    """

    def __init__(self, uri: str, attempt: str):
        self.store, self.path = open_store(uri)
        self.part = f"{self.path}.{attempt}.part"
        self.store.create_dir(self.path.rpartition("/")[0], recursive=True)
        self.out = self.store.open_output_stream(self.part, compression=None)
        self.write = self.out.write

    def finish(self) -> None:
        self.out.close()
        self.store.move(self.part, self.path)

"""Small-file and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession

from orderwake.session import new_work_folder

# A local rename silently overwrites its target, so the existence check and rename run under a lock.
_RENAME_LOCK = threading.Lock()


class StorageUsage(NamedTuple):
    """File count and total size in bytes under a location."""

    files: int
    bytes: int


class Location:
    """A file or folder, addressed by a path or URI."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def scheme(self) -> str:
        """Return the scheme, such as ``hdfs``. The file system is not contacted if the URI includes one."""
        return self._path.toUri().getScheme() or self._fs.getUri().getScheme()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def usage(self) -> StorageUsage:
        summary = self._fs.getContentSummary(self._path)
        return StorageUsage(summary.getFileCount(), summary.getLength())

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of this folder's entries that match a glob pattern."""
        return [
            status.getPath().getName()
            for status in self._fs.globStatus((self / pattern)._path) or []
        ]

    def move_to(self, target: Location) -> bool:
        """Rename to ``target``. Return True on success, or False if the target already exists."""
        with _RENAME_LOCK:
            moved = not target.exists() and self._fs.rename(self._path, target._path)
        if not moved and not target.exists():
            raise OSError(f"could not move {self.uri} to {target.uri}")
        return moved

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> bool:
        return self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> bool:
        """Atomically create the file with ``content``. Return False if it already exists."""
        if self.scheme() == "file":
            return _link_new_file(
                Path(self._fs.makeQualified(self._path).toUri().getPath()), content
            )
        parent_uri, _, _ = self.uri.rpartition("/")
        temp_file = Location(self.spark, f"{parent_uri}/.draft-{uuid.uuid4().hex}")
        with closing(self._fs.create(temp_file._path, False)) as stream:
            stream.write(bytearray(content))
        return temp_file.move_to(self)

    def remember(self, default_factory: Callable[[], str]) -> str:
        """Return the file's text, initializing it from ``default_factory`` only if the file does not exist."""
        if not self.exists():
            self.create_text(default_factory())
        return self.read_text()


def find_last_entry_number(
    get_entry: Callable[[int], Location], last_known: int = -1
) -> int:
    """Return the last number of entries 0, 1, 2, ..., or -1 if none exist. Uses binary search to avoid a listing."""
    step = 1
    while get_entry(last_known + step).exists():
        last_known, step = last_known + step, 2 * step
    while step := step // 2:
        last_known += step * get_entry(last_known + step).exists()
    return last_known


def _link_new_file(target: Path, content: bytes) -> bool:
    """Create a file via a hard link, which unlike a local rename fails if the target exists, even across processes."""
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_file = target.with_name(f".draft-{uuid.uuid4().hex}")
    temp_file.write_bytes(content)
    try:
        target.hardlink_to(temp_file)
    except FileExistsError:
        return False
    finally:
        temp_file.unlink()
    return True


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[Location]:
    """Create a temporary folder under the shared work folder and delete it on exit."""
    folder = Location(spark, new_work_folder(spark))
    folder.make_folder()
    try:
        yield folder
    finally:
        folder._fs.delete(folder._path, True)

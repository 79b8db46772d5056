"""File-system access for completion markers, leaf moves and deletions.

Spark readers cannot see `_SUCCESS` markers and Spark writers do not place
them in partition folders, so everything that decides or records whether an
output unit is complete goes through Hadoop's ``FileSystem`` API. That API
works the same on HDFS, object stores and local disk, and it is what Spark's
own committers use. It needs the JVM gateway of a classic Spark session.

Only metadata calls are made here (list, exists, rename, delete, create an
empty marker). No row data passes through the driver.
"""

from __future__ import annotations

import posixpath
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

MARKER = "_SUCCESS"


def join(*parts: str) -> str:
    """Join path segments with single slashes, keeping any scheme prefix."""
    head, *rest = parts
    out = head.rstrip("/") if head not in ("/", "") else head
    for part in rest:
        part = part.strip("/")
        if part:
            out = f"{out}/{part}" if out not in ("", "/") else f"{out}{part}"
    return out


def check_name(name: str, what: str = "name") -> str:
    """Reject names that would escape or alias their parent folder."""
    if not isinstance(name, str) or not name or name.strip() != name:
        raise ValueError(f"invalid {what}: {name!r}")
    if name in (".", "..") or "/" in name or "\\" in name or "\x00" in name:
        raise ValueError(f"invalid {what}: {name!r}")
    return name


@dataclass(frozen=True)
class FileEntry:
    path: str
    is_dir: bool
    size: int
    mtime_ms: int


class HadoopFS:
    """Thin helper over ``org.apache.hadoop.fs.FileSystem`` for one root."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(path).getFileSystem(self._conf)

    def _p(self, path: str):
        return self._Path(path)

    def qualify(self, path: str) -> str:
        return str(self._fs.makeQualified(self._p(path)).toString())

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._p(path)))

    def is_file(self, path: str) -> bool:
        p = self._p(path)
        return bool(self._fs.exists(p)) and bool(self._fs.getFileStatus(p).isFile())

    def is_dir(self, path: str) -> bool:
        p = self._p(path)
        return bool(self._fs.exists(p)) and bool(self._fs.getFileStatus(p).isDirectory())

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._p(path))

    def delete(self, path: str) -> None:
        """Delete a folder or file; a refusal is an error, a missing path is not."""
        if not self._fs.delete(self._p(path), True) and self.exists(path):
            raise OSError(f"delete refused: {path}")

    def rename(self, src: str, dst: str) -> None:
        if self.exists(dst):  # else the folder would land inside the existing one
            raise FileExistsError(dst)
        parent = self._p(dst).getParent()
        if parent is not None:
            self._fs.mkdirs(parent)
        if not self._fs.rename(self._p(src), self._p(dst)):
            raise OSError(f"rename failed: {src} -> {dst}")

    def touch(self, path: str) -> None:
        """Create an empty file, replacing any existing one."""
        self._fs.create(self._p(path), True).close()

    def write_bytes(self, path: str, data: bytes) -> None:
        out = self._fs.create(self._p(path), True)
        try:
            if data:
                out.write(bytearray(data))
        finally:
            out.close()

    def copy(self, src: str, dst: str) -> None:
        self._jvm.org.apache.hadoop.fs.FileUtil.copy(
            self._fs, self._p(src), self._fs, self._p(dst), False, self._conf
        )

    def glob(self, pattern: str) -> list[str]:
        found = self._fs.globStatus(self._p(pattern))
        if found is None:
            return []
        return [str(s.getPath().toString()) for s in found]

    def list_dir(self, path: str) -> list[FileEntry]:
        if not self.exists(path):
            return []
        return [
            FileEntry(str(s.getPath().toString()), bool(s.isDirectory()), int(s.getLen()),
                      int(s.getModificationTime()))
            for s in self._fs.listStatus(self._p(path))
        ]

    def list_files(self, path: str) -> list[FileEntry]:
        """All files under a folder, recursively."""
        if not self.exists(path):
            return []
        it = self._fs.listFiles(self._p(path), True)
        out = []
        while it.hasNext():
            s = it.next()
            out.append(FileEntry(str(s.getPath().toString()), False, int(s.getLen()),
                                 int(s.getModificationTime())))
        return out

    def new_hidden_dir(self, parent: str, prefix: str) -> str:
        """A fresh folder name under ``parent`` that Spark readers skip (leading '_')."""
        return join(parent, f"_{prefix}-{uuid.uuid4().hex}")


def is_data_file(name: str) -> bool:
    """Data files are those Spark's readers would pick up: not hidden, not markers."""
    base = posixpath.basename(name)
    return not (base.startswith("_") or base.startswith("."))

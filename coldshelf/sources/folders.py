"""File-level access to a shared folder, for operations that Spark's readers and writers do not support.

These are opening exactly the files in the catalog without listing the store, tolerating
corrupt files, and writing a file with a specific name. A ``Folder`` can be serialized to tasks.
"""

from __future__ import annotations

import json
import os
import posixpath
import re
import shutil
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from typing import Any

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
"""Write options that disable .crc files on mounted file systems, since gzip and Parquet have their own checksums."""

_LOCATION = re.compile(
    r"(?:([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*))?)?(/.*|)", re.DOTALL
)

_HIDDEN = re.compile(r"(?:^|/)(?:\.|_[^=/]*(?:/|$))")

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_COPY_BYTES = 8 << 20


def path_of(location: str) -> str:
    """Return the path of a fully qualified location without its scheme and host, which have several equivalent forms."""
    return _LOCATION.fullmatch(location)[3]


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and fully qualified path for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def _publish_if_absent(filesystem: fs.FileSystem, temp_path: str, path: str) -> None:
    """Move a temporary file to its final path, raising FileExistsError if that path exists.

    Hard links and HDFS renames never overwrite a file. On object stores, the existence check is the only safeguard.
    """
    try:
        if isinstance(filesystem, fs.LocalFileSystem):
            os.link(temp_path, path)
        elif filesystem.get_file_info(path).is_file:
            raise FileExistsError
        else:
            filesystem.move(temp_path, path)
    except OSError as error:
        if filesystem.get_file_info(path).is_file:
            raise FileExistsError(f"{path} exists already") from error
        raise
    finally:
        if filesystem.get_file_info(temp_path).is_file:
            filesystem.delete_file(temp_path)


class Folder:
    """A folder on a local or shared file system or in an object store, identified by its fully qualified location."""

    def __init__(self, location: str):
        self.location = location.rstrip("/")
        self._opened: tuple[fs.FileSystem, str] | None = None

    @classmethod
    def at(cls, spark: SparkSession, location: str | Folder) -> Folder:
        """Resolve ``location`` to a folder the way Spark would. It may be relative or have no scheme."""
        return (
            location
            if isinstance(location, Folder)
            else cls(resolve_hadoop_path(spark, str(location))[1].toString())
        )

    def __getstate__(self) -> dict:
        return {"location": self.location, "_opened": None}

    def __truediv__(self, name: str) -> Folder:
        return Folder(f"{self.location}/{name}")

    def fresh(self, prefix: str) -> Folder:
        """Return a uniquely named subfolder without creating it."""
        return self / f"{prefix}-{uuid.uuid4().hex[:12]}"

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[Folder]:
        """Yield a uniquely named subfolder for the caller to create. It is deleted on success and kept on failure."""
        temp_folder = self.fresh(prefix)
        yield temp_folder
        filesystem, path = temp_folder._resolve("")
        filesystem.delete_dir(path)

    def relative(self, subfolder: Folder) -> str:
        """Return the path of ``subfolder`` relative to this folder."""
        return subfolder.location.removeprefix(self.location + "/")

    def _resolve(self, name: str) -> tuple[fs.FileSystem, str]:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} leaves {self.location}")
        if self._opened is None:
            scheme, authority, path = _LOCATION.fullmatch(self.location).groups()
            if scheme in (None, "file"):
                self._opened = fs.LocalFileSystem(), path
            else:
                filesystem, root = fs.FileSystem.from_uri(
                    f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
                )
                self._opened = filesystem, root.rstrip("/") + path
        filesystem, base_path = self._opened
        return filesystem, f"{base_path}/{name}" if name else base_path

    def info(self, name: str = "") -> fs.FileInfo:
        filesystem, path = self._resolve(name)
        return filesystem.get_file_info(path)

    def make(self) -> None:
        filesystem, path = self._resolve("")
        filesystem.create_dir(path)

    def children(self, name: str = "") -> list[fs.FileInfo]:
        """List a subfolder's direct children, sorted by name. Return an empty list if it does not exist."""
        filesystem, path = self._resolve(name)
        entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
        return sorted(entries, key=lambda child: child.base_name)

    def data_files(self, name: str = "") -> list[fs.FileInfo]:
        """List a subfolder's direct children, excluding marker, checksum and temporary files."""
        return [
            child
            for child in self.children(name)
            if not child.base_name.startswith(("_", "."))
        ]

    def partitioned_files(self) -> list[str]:
        """Recursively list the relative paths of the data files in this folder and its ``column=value`` partitions."""
        filesystem, path = self._resolve("")
        entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
        names = (
            child.path.removeprefix(f"{path}/") for child in entries if child.is_file
        )
        return sorted(name for name in names if not _HIDDEN.search(name))

    def open(self, name: str) -> pa.NativeFile:
        filesystem, path = self._resolve(name)
        return filesystem.open_input_file(path)

    @contextmanager
    def publish(self, name: str, exclusive: bool = False) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it once complete. If ``exclusive``, fail rather than overwrite."""
        filesystem, path = self._resolve(name)
        parent = posixpath.dirname(path)
        temp_path = f"{parent}/.{uuid.uuid4().hex}.unfinished"
        filesystem.create_dir(parent)
        with filesystem.open_output_stream(temp_path, compression=None) as stream:
            yield stream
        if exclusive:
            _publish_if_absent(filesystem, temp_path, path)
        else:
            filesystem.move(temp_path, path)

    def copy_to(self, target: Folder, name: str) -> None:
        """Copy a file to ``target``, where it becomes visible only once complete."""
        with self.open(name) as source, target.publish(name) as sink:
            shutil.copyfileobj(source, sink, _COPY_BYTES)

    def deliver(self, target: Folder, name: str) -> None:
        """Transfer a staged file to ``target`` by renaming it, falling back to a copy. This is idempotent."""
        (source_fs, source_path), (target_fs, target_path) = self._resolve(
            name
        ), target._resolve(name)
        if not target.info(name).is_file and source_fs.equals(target_fs):
            with suppress(OSError):
                source_fs.move(source_path, target_path)
        if not target.info(name).is_file:
            self.copy_to(target, name)

    def read_json(self, name: str) -> dict | None:
        """Read a small JSON file, or return None if it does not exist."""
        if not self.info(name).is_file:
            return None
        with self.open(name) as stream:
            return json.loads(stream.read())

    def create_json(self, name: str, document: dict) -> None:
        """Create a small JSON file without overwriting. With concurrent writers, all but one get FileExistsError."""
        with self.publish(name, exclusive=True) as stream:
            stream.write(json.dumps(document, indent=1).encode())

    def remember(self, name: str, compute: Callable[[], Any]) -> Any:
        """Return a small value cached in a JSON file, computing and persisting it on first access."""
        if not self.info(f"{name}.json").is_file:
            self.create_json(f"{name}.json", {"value": compute()})
        return self.read_json(f"{name}.json")["value"]

"""List, read and write raw files from Spark tasks.

Spark has no sink for raw files, and its ``binaryFile`` source skips empty and hidden files and
collects the full listing on the driver. These operators take their paths from a DataFrame instead
and use Arrow's file systems (local or mounted, HDFS, S3, GCS).
"""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import suppress
from datetime import datetime, timedelta

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.expand import expand_rows
from quayside.runtime import create_local_df, materialize, ensure_parallelism
from quayside.storage import paths

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Arrow file systems with atomic writes: a file becomes visible only once it is complete.
_OBJECT_STORES = {"s3", "gcs"}
# Concurrent file operations per task when each one requires a network round trip.
_REMOTE_THREADS = 8

_FILE_SIZE_SCHEMA = "path string, n_bytes bigint"


class Folder:
    """A serializable handle to a root folder, for use in tasks. Paths are relative to the root."""

    def __init__(self, spark: SparkSession, root: str):
        uri = paths.qualify_path(spark, root)
        scheme, host, path = re.fullmatch(r"(\w+):(?://([^/]*))?(.*)", uri).groups("")
        self._files, base_path = arrow_fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{host}/"
        )
        self._root = (base_path.rstrip("/") + path).rstrip("/")
        self.threads = 1 if scheme == "file" else _REMOTE_THREADS

    def _locate(self, path: str) -> str:
        return f"{self._root}/{path}".rstrip("/")

    def read(self, path: str) -> bytes:
        with self._files.open_input_stream(
            self._locate(path), compression=None
        ) as stream:
            return stream.read()

    def unwrite(self, path: str) -> None:
        """Roll back a `write` from this run by deleting the file, if it exists."""
        with suppress(FileNotFoundError):
            self._files.delete_file(self._locate(path))

    def write(self, path: str, content: bytes, drafts_outside: bool = False) -> None:
        """Atomically create or replace a file, so readers and task retries see no partial write."""
        final_path = temp_path = self._locate(path)
        if self._files.type_name not in _OBJECT_STORES:
            temp_dir = (
                f"{self._root}.drafts"
                if drafts_outside
                else posixpath.dirname(final_path)
            )
            for folder in {posixpath.dirname(final_path), temp_dir}:
                self._files.create_dir(folder)
            temp_path = f"{temp_dir}/{uuid.uuid4().hex}.draft"
        with self._files.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        if temp_path != final_path:
            self._files.move(temp_path, final_path)

    def entries(self, folder: str) -> Iterator[tuple[str, int | None, datetime | None]]:
        """Yield each entry's path, size and UTC modification time. Folder paths end in ``/``."""
        selector = arrow_fs.FileSelector(self._locate(folder), allow_not_found=True)
        for entry in self._files.get_file_info(selector):
            if entry.is_file:
                modified = datetime(1970, 1, 1) + timedelta(
                    microseconds=entry.mtime_ns // 1000
                )
                yield folder + entry.base_name, entry.size, modified
            elif entry.type == arrow_fs.FileType.Directory:
                yield f"{folder}{entry.base_name}/", None, None


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List ``path``, ``n_bytes`` and ``last_modified`` for files whose path starts with ``prefix``.

    Paths are relative to ``root``. The tree is traversed breadth-first, with each level's folders
    distributed across the executors.
    """
    if not paths.exists(spark, root):
        raise FileNotFoundError(f"No such file or folder: {root}")
    folder = Folder(spark, root)
    is_folder = F.col("path").endswith("/")
    pending_df = create_local_df(
        spark, [(prefix[: prefix.rfind("/") + 1],)], "folder string"
    )
    listing_df = None
    while listing_df is None or not pending_df.isEmpty():
        ddl = f"{_FILE_SIZE_SCHEMA}, last_modified timestamp_ntz"
        entries_df = expand_rows(
            ensure_parallelism(pending_df), ["folder"], folder.entries, ddl
        )
        level_df = materialize(entries_df.filter(F.col("path").startswith(prefix)))
        pending_df = level_df.filter(is_folder).select(F.col("path").alias("folder"))
        listing_df = level_df if listing_df is None else listing_df.union(level_df)
    return listing_df.filter(~is_folder)


def read_files(df: DataFrame, root: str) -> DataFrame:
    """Replace ``path`` (relative to ``root``) with the file's ``content``, preserving nulls."""
    folder = Folder(df.sparkSession, root)

    def read_file(path: str | None) -> list[tuple[bytes | None]]:
        return [(None if path is None else folder.read(path),)]

    return expand_rows(df, ["path"], read_file, "content binary", folder.threads)


def write_files(df: DataFrame, root: str, drafts_outside: bool = False) -> DataFrame:
    """Write each ``content`` to its ``path`` under ``root``, skipping rows with a null path.

    Files are written lazily, so materialize the result exactly once. It has the input columns,
    with ``n_bytes`` in place of ``content``. An interrupted run can leave a temporary ``*.draft``
    file next to the output files, or in ``<root>.drafts`` if ``drafts_outside`` is set.
    """
    folder = Folder(df.sparkSession, root)

    def write_file(
        path: str | None, content: bytes | None
    ) -> list[tuple[str | None, int | None]]:
        if path is None:
            return [(None, None)]
        if ".." in path.split("/"):
            raise ValueError(f"{path!r} leads outside the destination")
        folder.write(path, content, drafts_outside)
        return [(path, len(content))]

    return expand_rows(
        df, ["path", "content"], write_file, _FILE_SIZE_SCHEMA, folder.threads
    )

"""Helpers for paths and small control files on any file system accessible to the session."""

from __future__ import annotations

import json
import re
import uuid
from typing import Any
from urllib.parse import quote

from pyspark.sql import SparkSession

_SPARK_OUTPUT_PATTERN = re.compile(
    r"part-.*|_SUCCESS|_temporary|\.spark-staging.*|\..*\.crc|\w+=.*"
)
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")


def get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, using the default file system if it has no scheme."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or ``[]`` if it does not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a JSON control file. Raises `FileExistsError` if it already exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(value, indent=1).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} was written by another run")


def check_replaceable(spark: SparkSession, folder: str) -> None:
    """Raise `FileExistsError` if the folder contains anything other than previous Spark output."""
    unexpected = [
        name
        for name in list_directory(spark, folder)
        if not _SPARK_OUTPUT_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{folder} is not an earlier output: it holds {unexpected[0]!r}"
        )


def sanitize_path_segment(name: str) -> str:
    """Percent-encode a source-provided name so it is safe to use as a single path segment."""
    return re.sub(
        r"[^\w\- ]", lambda match: quote(match[0], safe="").replace(".", "%2E"), name
    )


def format_partition_dir(name: str, value: str) -> str:
    """Return the partition directory ``<name>=<value>``, escaped so Spark can read it back."""
    return "=".join(
        _PARTITION_ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", text)
        for text in (name, value)
    )


def escape_glob(path: str) -> str:
    """Escape the characters that Spark's readers would expand as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

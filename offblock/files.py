"""Small-file I/O and directory listing on any Hadoop-compatible file system (local, HDFS, S3).

Used only for snapshots, logs, manifests and header lines. Spark reads and writes the data itself.
"""

import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_WRAPPER_CLASS = "org.apache.hadoop.fs.FilterFileSystem"
_PATTERN_CHARACTER = re.compile(r"[\\*?\[\]{}]")
_OPEN_FILES = 16


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    # The checksummed local file system cannot append, and rejects a file after a manual edit.
    is_wrapped = is_instance_of(spark.sparkContext._gateway, fs, _WRAPPER_CLASS)
    if is_wrapped and fs.getUri().getScheme() == "file":
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def _write_and_close(stream, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified absolute path, including the file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted non-hidden names in a directory, or an empty list if it is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_first_lines(spark: SparkSession, uris: Iterable[str]) -> dict[str, str]:
    """Read the first line of each plain or compressed text file.

    Results are keyed by glob-escaped paths that can be passed to Spark readers.
    """
    hadoop = spark._jvm.org.apache.hadoop
    conf = spark._jsc.hadoopConfiguration()
    path_cls = hadoop.fs.Path
    split_cls = hadoop.mapred.FileSplit
    reader_cls = hadoop.mapred.LineRecordReader
    empty_hosts = spark.sparkContext._gateway.new_array(spark._jvm.String, 0)

    def read_first_line(path: str) -> tuple[str, str]:
        reader = reader_cls(conf, split_cls(path_cls(path), 0, 1 << 62, empty_hosts))
        try:
            reader.next(reader.createKey(), line := reader.createValue())
        finally:
            reader.close()
        return _PATTERN_CHARACTER.sub(r"\\\g<0>", path), line.toString()

    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        return dict(pool.map(read_first_line, map(unquote, uris)))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a small UTF-8 file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _write_and_close(fs.create(hadoop_path, True), text)


def append_text(spark: SparkSession, path: str, text: str) -> None:
    """Append text to an existing file, rewriting it where append is unsupported (object stores)."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.hasPathCapability(hadoop_path, "fs.capability.paths.append"):
        _write_and_close(fs.append(hadoop_path), text)
    else:
        write_text(spark, path, read_text(spark, path) + text)


def publish_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Create a file atomically by renaming a temporary file; fail if the target already exists."""
    fs, target_path = _resolve_hadoop_path(spark, f"{folder}/{name}")
    _, temp_path = _resolve_hadoop_path(spark, f"{folder}/.draft-{uuid4().hex}")
    _write_and_close(fs.create(temp_path, False), text)
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        fs.delete(temp_path, False)
        raise FileExistsError(f"{folder}/{name} was written by another job")


class ManagedDirectory:
    """A new directory with a random name. Only directories created this way are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self._system, self._location = _resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._system.deleteOnExit(self._location)

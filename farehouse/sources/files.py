"""File system utilities not covered by the DataFrame API, built on Spark's configured Hadoop FileSystem."""

import re
import threading
import uuid

from pyspark.sql import SparkSession

_publish_lock = threading.Lock()
# Folders created by the current run. Nothing outside them is ever deleted.
_own_folders: set[str] = set()


def require_path(path: str | None, description: str) -> str:
    """Return the path without a trailing slash, or raise ``ValueError`` if it is blank."""
    if path is None or not str(path).strip():
        raise ValueError(f"the path of the {description} is blank")
    return str(path).rstrip("/") or "/"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return True if a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return True if the path is an existing file rather than a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return (
        re.sub(r"([\\{},*?\[\]])", r"\\\1", path)
        if re.search(r"[\\{}*?\[\]]", path)
        else path
    )


def list_hidden_entries(spark: SparkSession, folder: str) -> list[str]:
    """Recursively list the files and folders that Spark readers skip because their names start with ``_`` or ``.``."""
    hidden_paths, level_glob = [], escape_glob(folder)
    while True:
        fs, hidden_glob = _get_fs_and_path(spark, f"{level_glob}/[_.]*")
        hidden_paths += [
            status.getPath().toString() for status in fs.globStatus(hidden_glob) or ()
        ]
        level_glob += "/[^_.]*"
        if not fs.globStatus(_get_fs_and_path(spark, level_glob)[1]):
            return hidden_paths


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small file atomically. Returns False without overwriting if the path already exists."""
    folder, _, name = path.rpartition("/")
    fs, target_path = _get_fs_and_path(spark, path)
    _, temp_path = _get_fs_and_path(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _publish_lock:
        published = not fs.exists(target_path) and fs.rename(temp_path, target_path)
    if not published:
        fs.delete(temp_path, False)
    return published


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder if it does not exist, and return its path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def new_folder_path(spark: SparkSession, parent: str, prefix: str) -> str:
    """Generate a unique folder path under ``parent`` and register it as owned by the current run."""
    _own_folders.add(
        folder := qualify_path(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
    )
    return folder


def make_temporary_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder under ``parent`` that is deleted when the application exits."""
    fs, hadoop_path = _get_fs_and_path(
        spark, folder := new_folder_path(spark, parent, "farehouse")
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


def publish_folder(spark: SparkSession, source: str, destination: str) -> None:
    """Atomically rename a folder written by the current run to ``destination``, which must not exist."""
    fs, target_path = _get_fs_and_path(spark, destination)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not publish {destination}")


def remove_own_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a folder registered by ``new_folder_path`` in this run, or its direct child. Returns False for other paths."""
    if folder not in _own_folders and folder.rpartition("/")[0] not in _own_folders:
        return False
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    removed = fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)
    _own_folders.discard(folder)
    return removed

"""Directory listing and small text file I/O on any Hadoop-compatible file system configured for Spark."""

import re
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_to_glob(uri: str) -> str:
    """Convert a file URI reported by a scan into a decoded, glob-escaped path for Spark readers."""
    return escape_glob(unquote(uri))


def absolute_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(
    spark: SparkSession, directory: str, pattern: str, last: int | None = None
) -> list[str]:
    """List the sorted names in a directory that match a glob pattern, optionally only the final `last` entries."""
    fs, hadoop_path = _resolve_hadoop_path(spark, f"{escape_glob(directory)}/{pattern}")
    statuses = fs.globStatus(hadoop_path) or []
    start = max(len(statuses) - last, 0) if last else 0
    return [
        statuses[index].getPath().getName() for index in range(start, len(statuses))
    ]


def create_temporary_folder(spark: SparkSession, parent_dir: str, prefix: str) -> str:
    """Create a temporary directory under `parent_dir`. It is deleted recursively when the application exits."""
    temp_dir = f"{parent_dir}/{prefix}-{uuid4().hex}"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return temp_dir


def change_extension(
    spark: SparkSession, directory: str, old_ext: str, new_ext: str
) -> None:
    """Rename the part files in a directory from `old_ext` to `new_ext`, so the extension matches their format."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    for name in list_names(spark, directory, f"part-*{old_ext}"):
        if not fs.rename(
            hadoop_path.suffix(f"/{name}"),
            hadoop_path.suffix(f"/{name.removesuffix(old_ext)}{new_ext}"),
        ):
            raise OSError(f"Could not rename {directory}/{name}.")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. An existing file is never overwritten."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"Another writer has created {path}.")

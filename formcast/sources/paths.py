"""Hadoop FileSystem helpers that work with any storage the session is configured for."""

import re
import uuid

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def table_path(directory: str, name: str) -> str:
    """Return the path of table ``name`` in ``directory``, either a Parquet file or a directory of Parquet files."""
    return f"{directory}/{name}.parquet"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the filesystem scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def has_glob_match(spark: SparkSession, directory: str, pattern: str) -> bool:
    """Return whether any entry in ``directory`` matches a glob pattern."""
    return bool(_glob_statuses(spark, directory, pattern))


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the names of the entries in ``directory`` that match a glob pattern."""
    return [
        status.getPath().getName()
        for status in _glob_statuses(spark, directory, pattern)
    ]


def _glob_statuses(spark: SparkSession, directory: str, pattern: str):
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", directory)
    fs, hadoop_path = _resolve(spark, f"{escaped_dir}/{pattern}")
    return fs.globStatus(hadoop_path) or []


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the caller created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
    fs.cancelDeleteOnExit(hadoop_path)


def create_temp_dir(spark: SparkSession, path: str) -> None:
    """Create a directory that is deleted when the application exits. ``path`` must not already exist."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)


def read_marker_file(spark: SparkSession, path: str) -> str:
    """Return the contents of a small progress marker file, or an empty string if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small progress marker file, overwriting any existing one."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_marker_file_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a marker file atomically by renaming a temporary file, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_marker_file(spark, temp_path, text)
    (fs, source), (_, target) = _resolve(spark, temp_path), _resolve(spark, path)
    if not fs.rename(source, target):
        # HDFS only renames over an existing file when the OVERWRITE option is passed.
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
            source, target, options
        )

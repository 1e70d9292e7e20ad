"""File system utilities built on the Hadoop FileSystem API, for any storage the cluster uses."""

import contextlib
import posixpath

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS_MARKER = "_SUCCESS"
_HIDDEN_PREFIXES = ("_", ".")
_SPARK_OUTPUT_PREFIXES = ("part-", *_HIDDEN_PREFIXES)


def join(directory: str, *parts: str) -> str:
    """Join path components onto `directory`, which may be a URI."""
    return posixpath.join(directory, *parts)


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the normalized, fully qualified URI of a path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_signatures(spark: SparkSession, path: str) -> dict[str, str]:
    """Map each file that Spark would read at or under `path` to its size and modification time."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    signatures = {}
    pending_paths = [hadoop_path] if fs.exists(hadoop_path) else []
    while pending_paths:
        for status in fs.listStatus(pending_paths.pop()):
            entry_path = status.getPath().toString()
            if posixpath.basename(entry_path).startswith(_HIDDEN_PREFIXES):
                continue
            if status.isDirectory():
                pending_paths.append(status.getPath())
            else:
                signatures[entry_path] = (
                    f"{status.getLen()} bytes at {status.getModificationTime()}"
                )
    return signatures


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with contextlib.closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating parent directories as needed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the `_SUCCESS` marker of a completed Spark write."""
    return exists(spark, join(directory, _SUCCESS_MARKER))


class ManagedDirectory:
    """A directory created by this run. The path must be new, so existing data is never deleted."""

    def __init__(self, spark: SparkSession, path: str):
        self._system, self._location = _get_filesystem_and_path(spark, path)
        if self._system.exists(self._location):
            raise FileExistsError(f"{path} exists already")
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._system.deleteOnExit(self._location)


def create_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites `path`, raising if it contains anything but Spark output."""
    unexpected_entries = [
        name
        for name in list_directory(df.sparkSession, path)
        if not name.startswith(_SPARK_OUTPUT_PREFIXES)
    ]
    if unexpected_entries:
        raise FileExistsError(
            f"{path} holds {unexpected_entries[0]}, which is not earlier output"
        )
    writer = df.write.mode("overwrite").option("path", str(path))
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame as Parquet, overwriting previous output, and return the data read back."""
    create_overwrite_writer(df, path).format("parquet").save()
    return df.sparkSession.read.schema(df.schema).parquet(str(path))

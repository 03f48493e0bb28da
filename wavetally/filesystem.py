"""File listing and marker file helpers for any Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    filesystem, path = _resolve(spark, location)
    return filesystem.exists(path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted full paths under ``folder`` that match the glob ``pattern``."""
    filesystem, path = _resolve(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or ()
    )


def find_any_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the path of any data file in ``folder``, or None. Skips marker and hidden files; avoids a full listing."""
    filesystem, path = _resolve(spark, folder)
    entries = filesystem.listStatusIterator(path)
    while entries.hasNext():
        entry = entries.next().getPath()
        if not entry.getName().startswith(("_", ".")):
            return entry.toString()
    return None


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file. The destination must not exist."""
    filesystem, path = _resolve(spark, location)
    if not filesystem.rename(path, _resolve(spark, new_location)[1]):
        raise OSError(f"Could not rename {location} to {new_location}.")


def read_marker(spark: SparkSession, location: str) -> str | None:
    """Return the contents of a marker file, or None if it does not exist."""
    filesystem, path = _resolve(spark, location)
    if not filesystem.exists(path):
        return None
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_marker(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a marker file."""
    filesystem, path = _resolve(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()

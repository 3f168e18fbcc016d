"""Hadoop FileSystem helpers for operations the DataFrame API lacks, on any storage that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Fail fast with ``FileExistsError`` if any of the output paths already exists."""
    existing_paths = [path for path in paths if exists(spark, path)]
    if existing_paths:
        raise FileExistsError(f"Refusing to overwrite {', '.join(existing_paths)}")


def create_temp_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a temporary folder and return a cleanup callback. Fails if ``path`` exists.

    The folder is deleted when the callback is called or the application exits.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    return cleanup


def list_completed_outputs(spark: SparkSession, parent: str, prefix: str) -> list[str]:
    """Return the sorted names of folders in ``parent`` that start with ``prefix`` and have a ``_SUCCESS`` marker."""
    return [folder for folder, _ in glob_entries(spark, parent, f"{prefix}*/_SUCCESS")]


def glob_entries(
    spark: SparkSession, parent: str, pattern: str
) -> list[tuple[str, str]]:
    """Return the sorted (folder, entry) pairs under ``parent`` that match a two-level glob ``pattern``."""
    escaped_parent = re.sub(r"([*?\[\]{}\\])", r"\\\1", parent)
    fs, glob_path = resolve_hadoop_path(spark, f"{escaped_parent}/{pattern}")
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(glob_path)
    )
    # Fetch the whole listing in one Py4J call to avoid several round trips per folder.
    listing = getattr(spark._jvm, "org.apache.commons.lang3.ArrayUtils").toString(paths)
    return sorted(re.findall(r"([^/]+)/([\w=]+)(?:,(?=[\w+.-]+:/)|}$)", listing))

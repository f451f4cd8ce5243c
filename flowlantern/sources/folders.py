"""Path utilities and versioned dataset writes for any file system that Spark supports.

This module never deletes data. A dataset is replaced by writing its next ``version=<n>`` folder
and then marking it complete; readers use the latest complete version. A failed write or a cluster
failure therefore leaves the previous data intact. Once the new version is complete, older
versions are archived in ``_replaced``, which readers ignore.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow.fs
from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_COMPLETE_MARKER = "_COMPLETE"
_ARCHIVE_FOLDER = "_replaced"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and path that Spark would use for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, which resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def resolve_arrow_path(qualified_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the Arrow file system and path for a ``qualify_path`` result, for use on executors."""
    scheme, authority, path = re.fullmatch(
        r"(?s)(\w+):(?://([^/]*))?(.*)", qualified_path
    ).groups()
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    fs, root = pyarrow.fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}://{authority}"
    )
    return fs, root.rstrip("/") + path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    stream = fs.create(temp_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"cannot write {path}")


def read_text_file(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def list_folder_numbers(spark: SparkSession, path: str, key: str) -> list[int]:
    """Return the numbers of the ``<key>=<number>`` folders in ``path``, in descending order."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    # Fetch the listing as a single string to avoid one JVM call per entry.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(map(int, re.findall(rf"/{key}=(-?\d+)[,}}]", listing)), reverse=True)


@contextmanager
def new_version(spark: SparkSession, path: str, note: str = "") -> Iterator[str]:
    """Yield the next version's path and mark it complete if the block exits without error."""
    version_path = f"{path}/version={max(list_folder_numbers(spark, path, 'version'), default=0) + 1}"
    yield version_path
    write_text_atomic(spark, f"{version_path}/{_COMPLETE_MARKER}", note)


@contextmanager
def replacement(spark: SparkSession, path: str, note: str = "") -> Iterator[str]:
    """Yield a ``new_version``, then archive older ones to hide them from any reader of ``path``.

    Only versions with a completion marker are archived; other files are left in place.
    """
    with new_version(spark, path, note) as version_path:
        yield version_path
    fs, archive_path = resolve_hadoop_path(spark, f"{path}/{_ARCHIVE_FOLDER}")
    for old_version in list(iter_complete_versions(spark, path))[1:]:
        if not (
            fs.mkdirs(archive_path)
            and fs.rename(resolve_hadoop_path(spark, old_version)[1], archive_path)
        ):
            raise OSError(f"cannot archive {old_version}")


def iter_complete_versions(spark: SparkSession, path: str) -> Iterator[str]:
    """Iterate over the paths of the complete versions, newest first."""
    versions = (
        f"{path}/version={number}"
        for number in list_folder_numbers(spark, path, "version")
    )
    return (
        folder for folder in versions if exists(spark, f"{folder}/{_COMPLETE_MARKER}")
    )


def find_latest_version(spark: SparkSession, path: str) -> str | None:
    """Return the path of the latest complete version, or ``None`` if there is none."""
    return next(iter_complete_versions(spark, path), None)


def require_latest_version(spark: SparkSession, path: str) -> str:
    """Return the path of the latest complete version, or raise ``FileNotFoundError``."""
    version_path = find_latest_version(spark, path)
    if version_path is None:
        raise FileNotFoundError(f"{path} holds no complete version")
    return version_path


def read_version_metadata(spark: SparkSession, version_path: str) -> str:
    """Read the metadata (``note``) stored in a version's completion marker."""
    return read_text_file(spark, f"{version_path}/{_COMPLETE_MARKER}")

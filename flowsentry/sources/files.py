"""File operations on any file system configured for Spark (local, HDFS, object stores)."""

import re
from fnmatch import fnmatchcase
from urllib.parse import quote
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import SparkSession


def get_hadoop_fs_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = JavaClass("org.apache.hadoop.fs.Path", spark._jsc._gateway_client)(
        path
    )
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing path, resolved through any mount table."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.resolvePath(fs.makeQualified(hadoop_path)).toString()


def get_arrow_fs_and_path(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a URI from `resolve_uri`.

    Unlike the Hadoop objects, these can be used on executors.
    """
    # Hadoop does not percent-encode its URIs and uses its own scheme for S3.
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def glob_files(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted URIs of the files matching a glob pattern, including hidden files."""
    folder_pattern, _, name_pattern = pattern.rpartition("/")
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder_pattern)
    uris = []
    for status in fs.globStatus(hadoop_path) or []:
        if status.isDirectory():
            # Arrow lists a folder in one call; the Hadoop API needs several Py4J calls per file.
            folder = fs.resolvePath(status.getPath()).toString()
            arrow_fs, path = get_arrow_fs_and_path(folder)
            names = [
                info.base_name
                for info in arrow_fs.get_file_info(FileSelector(path))
                if info.is_file
            ]
            uris += [
                f"{folder}/{name}" for name in names if fnmatchcase(name, name_pattern)
            ]
    return sorted(uris)


def list_dir(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def read(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

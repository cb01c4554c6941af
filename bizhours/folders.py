"""File system operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work on any storage that Spark can access.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession

_APP_DIR_NAME = f"bizhours-{uuid.uuid4().hex}"
_CHECKSUM_FS_CLASS = "org.apache.hadoop.fs.ChecksumFileSystem"


def _resolve(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if is_instance_of(spark.sparkContext._gateway, fs, _CHECKSUM_FS_CLASS):
        # Skip checksum sidecar files so that local files can be replaced atomically.
        fs = fs.getRawFileSystem()
    return fs, hadoop_path


def own_folder(spark: SparkSession, parent: str) -> str:
    """Get or create this application's scratch directory in `parent`. It is deleted on exit."""
    path = f"{parent}/{_APP_DIR_NAME}"
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return path


def delete_app_path(spark: SparkSession, path: str) -> None:
    """Recursively delete `path`. Raise ValueError if it is outside the scratch directory."""
    if f"/{_APP_DIR_NAME}/" not in path:
        raise ValueError(f"{path} is not a scratch path of this application")
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)


@contextmanager
def temporary_path(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique path in the scratch directory and delete it when the block exits."""
    path = f"{own_folder(spark, parent)}/{uuid.uuid4().hex}"
    try:
        yield path
    finally:
        delete_app_path(spark, path)


def glob_paths(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern, relative to `parent`."""
    escaped_parent = re.sub(r"([\\*?\[\]{}])", r"\\\1", parent)
    fs, glob = _resolve(spark, f"{escaped_parent}/{pattern}")
    depth = pattern.count("/") + 1
    statuses = fs.globStatus(glob)
    paths = (statuses[index].getPath().toString() for index in range(len(statuses)))
    return sorted("/".join(path.split("/")[-depth:]) for path in paths)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, omitting `file:` if the default file system is local."""
    fs, hadoop_path = _resolve(spark, path)
    qualified_path = fs.makeQualified(hadoop_path).toString()
    default_fs_is_local = _resolve(spark, "/")[0].getUri().getScheme() == "file"
    return (
        qualified_path.removeprefix("file:") if default_fs_is_local else qualified_path
    )


def get_subfolder_sizes(spark: SparkSession, parent: str) -> dict[str, int]:
    """Return the size in bytes of each immediate subdirectory of `parent`, keyed by name."""
    fs, hadoop_path = _resolve(spark, parent)
    status_array = fs.listStatus(hadoop_path)
    statuses = (status_array[index] for index in range(len(status_array)))
    paths = (status.getPath() for status in statuses if status.isDirectory())
    return {path.getName(): fs.getContentSummary(path).getLength() for path in paths}


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small UTF-8 file, or return None if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def put_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file via a temp file and rename, so readers never see a partial write."""
    parent, _, name = qualify_path(spark, path).rpartition("/")
    fs, temp_path = _resolve(spark, f"{parent}/.{name}.{uuid.uuid4().hex}")
    with closing(fs.create(temp_path)) as stream:
        stream.write(text.encode())
    target = _resolve(spark, path)[1]
    if fs.getUri().getScheme() != "file" and fs.exists(target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
        context.rename(temp_path, target, options)
    elif not fs.rename(temp_path, target):
        raise OSError(f"could not write {path}")


def move_app_folder(spark: SparkSession, path: str, target: str) -> None:
    """Move a directory that this application has just written to its final path."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.rename(hadoop_path, _resolve(spark, target)[1]):
        raise OSError(f"could not move {path} to {target}")

"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from collections.abc import Iterable
from contextlib import closing
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_names(spark: SparkSession, pattern: str, depth: int = 1) -> list[str]:
    """Return the last ``depth`` path components of each glob match, sorted and deduplicated."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not (statuses := fs.globStatus(hadoop_path)):
        return []
    # Join the paths in the JVM, as fetching them individually takes several Py4J calls per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    joined_paths = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    )
    return sorted(
        {"/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0")}
    )


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a staged file or folder to its final path, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path.getParent())
    if fs.exists(hadoop_path) or not fs.rename(
        _get_fs_and_path(spark, draft)[1], hadoop_path
    ):
        raise FileExistsError(f"another job has already published {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file."""
    write_bytes_atomic(spark, path, text.encode())


def write_bytes_atomic(spark: SparkSession, path: str, content: bytes) -> None:
    """Atomically create a small binary file."""
    staging_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(content)
    publish(spark, staging_path, path)


class TemporaryFolder:
    """A unique folder under ``parent``, deleted on request or at application exit. The parent is left intact."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/tellerlake-{uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)

    def remove_inside(self, paths: Iterable[str]) -> None:
        """Delete the given paths inside the folder. Raise ``ValueError`` for any other path."""
        for path in paths:
            relative_path = path.removeprefix(f"{self.path}/")
            if relative_path == path or {"", ".."} & set(relative_path.split("/")):
                raise ValueError(f"{path} is not inside {self.path}")
            self._system.delete(self._location.suffix(f"/{relative_path}"), True)

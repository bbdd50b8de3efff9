"""Folder operations on any file system accessible to the Spark session."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

# Safe as a delimiter because it never appears in a normalized path.
_PATH_SEPARATOR = "/./"


@dataclass(frozen=True)
class Folder:
    """A path, resolved with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the unescaped absolute path with its scheme, such as `file:` or `hdfs:`."""
        hadoop_fs, path = self._resolve()
        return hadoop_fs.makeQualified(path).toString()

    def exists(self) -> bool:
        hadoop_fs, path = self._resolve()
        return hadoop_fs.exists(path)

    def is_file(self) -> bool:
        hadoop_fs, path = self._resolve()
        return hadoop_fs.exists(path) and hadoop_fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        hadoop_fs, path = self._resolve()
        return hadoop_fs.getContentSummary(path).getLength()

    def create(self) -> Folder:
        hadoop_fs, path = self._resolve()
        hadoop_fs.mkdirs(path)
        return self

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match `pattern`, relative to this folder."""
        hadoop_fs, glob = (self / pattern)._resolve()
        depth = pattern.count("/") + 1
        statuses = hadoop_fs.globStatus(glob)
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string to avoid a Py4J round trip per path.
        paths = self.spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined = self.spark._jvm.scala.Predef.genericWrapArray(paths).mkString(
            _PATH_SEPARATOR
        )
        return [
            "/".join(path.split("/")[-depth:]) for path in joined.split(_PATH_SEPARATOR)
        ]

    def move_to(self, target: Folder) -> None:
        """Rename this folder. The target must not exist."""
        hadoop_fs, source = self._resolve()
        _, destination = target._resolve()
        if hadoop_fs.exists(destination) or not hadoop_fs.rename(source, destination):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this folder. Use only on folders that the caller created."""
        hadoop_fs, path = self._resolve()
        hadoop_fs.delete(path, True)

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def resolve_executor_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a `Folder.uri` to a PyArrow file system and path for Python code on executors."""
    return fs.FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))

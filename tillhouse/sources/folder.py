"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing
from posixpath import basename
from urllib.parse import unquote, urlsplit

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. Path arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._file_system.makeQualified(path)
        self._root_path = self._root.toUri().getPath().rstrip("/")
        self.location = self._root.toString().rstrip("/")

    def _child(self, path: str):
        return self._path_class(self.locate(path))

    def locate(self, path: str) -> str:
        """Resolve a path to its fully qualified location. Paths with a URI scheme are returned unchanged."""
        return path if urlsplit(path).scheme else f"{self.location}/{path}"

    def name_of(self, file_uri: str) -> str:
        """Convert a percent-encoded file URI reported by Spark to a relative path; the inverse of ``locate``."""
        path = unquote(urlsplit(file_uri).path)
        prefix = f"{self._root_path}/"
        return (
            path.removeprefix(prefix) if path.startswith(prefix) else unquote(file_uri)
        )

    def exists(self, path: str) -> bool:
        return self._file_system.exists(self._child(path))

    def entries(self, path: str) -> list[str]:
        """List the names directly under ``path``, except those Spark treats as hidden. Empty if it does not exist."""
        if not self.exists(path):
            return []
        dir_path = self._child(path)
        child_paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._file_system.listStatus(dir_path)
        )
        # Fetch "{path,path,...}" in a single Py4J call; one call per entry takes minutes for a large table.
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            child_paths
        )[1:-1]
        names = map(basename, listing.split(f",{dir_path.toString()}"))
        return sorted(entry for entry in names if entry and entry[0] not in "._")

    def read_text(self, path: str) -> str:
        with closing(self._file_system.open(self._child(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write(self, path: str, content: bytes) -> None:
        """Create a file, failing if it already exists."""
        with closing(self._file_system.create(self._child(path), False)) as stream:
            stream.write(content)

    def make_folder(self, path: str) -> None:
        if not self.exists(path):
            self._file_system.mkdirs(self._child(path))

    def rename(self, src: str, dst: str) -> None:
        """Move a file or directory. ``dst`` must not exist, but its parent directory must."""
        if not self._file_system.rename(self._child(src), self._child(dst)):
            raise OSError(f"cannot move {self.locate(src)} to {self.locate(dst)}")

    def remove(self) -> None:
        """Recursively delete the directory. Use only for scratch directories created by the current run."""
        self._file_system.delete(self._root, True)

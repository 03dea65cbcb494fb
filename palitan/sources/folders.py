"""Directory operations for any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class StorageFolder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the directory exists."""
        return self._files.exists(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths under the directory that match a glob pattern."""
        matches = self._files.globStatus(self._make_path(self._path, pattern)) or ()
        return sorted(status.getPath().toString() for status in matches)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self._path}")

    def create_temporary(self) -> None:
        """Create a new directory that is deleted on application exit."""
        if self.exists():
            raise FileExistsError(str(self._path))
        self.create()
        self._files.deleteOnExit(self._path)

    def move_to(self, path: str) -> None:
        """Rename the directory so that all its files become visible at ``path`` at once."""
        if not self._files.rename(self._path, self._make_path(path)):
            raise OSError(f"cannot move {self._path} to {path}")

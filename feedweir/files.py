"""Hadoop file system operations that Spark's readers and writers do not provide."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def extent(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes of ``path``."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def names(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        entries = self._system.listStatus(self._path(directory))
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self, directory: str) -> None:
        self._system.mkdirs(self._path(directory))

    def write_text(self, path: str, text: str) -> None:
        with closing(self._system.create(self._path(path))) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def remove_own(self, path: str) -> None:
        """Delete a path recursively. Callers must only pass paths they created in this run."""
        self._system.delete(self._path(path), True)

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

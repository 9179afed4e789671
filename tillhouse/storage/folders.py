"""Basic file operations on any file system that Spark is configured for."""

import uuid

from pyarrow import fs
from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder, or occasionally a single file. The path need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def _child(self, name: str):
        return self._new_path(self._path, name) if name else self._path

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def changed_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def copy_to(self, path: str) -> str:
        """Copy this file or folder to a new path on any file system, and return that path."""
        target = self._new_path(path)
        hadoop_conf = self._fs.getConf()
        self._hadoop.FileUtil.copy(
            self._fs,
            self._path,
            target.getFileSystem(hadoop_conf),
            target,
            False,
            False,
            hadoop_conf,
        )
        return path

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of the folder or a subfolder, or an empty list if it does not exist."""
        path = self._child(subfolder)
        if not self._fs.exists(path):
            return []
        return sorted(entry.getPath().getName() for entry in self._fs.listStatus(path))

    def size(self, name: str) -> int:
        """Return the total size of a child file or folder in bytes."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def create(self, subfolder: str = "") -> None:
        """Create the folder or a subfolder if it does not exist."""
        self._fs.mkdirs(self._child(subfolder))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file as a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        target = self._child(name)
        temp_path = self._new_path(target.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target) or not self._fs.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def for_tasks(self) -> tuple[fs.FileSystem, str]:
        """Return a serializable PyArrow file system for Python tasks, and the folder's path within it.

        Credentials and endpoints come from the environment, not from Spark's Hadoop configuration.
        """
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.uri.removeprefix("file:")
        return fs.FileSystem.from_uri(self.uri.replace("s3a://", "s3://", 1))


class TemporaryFolder(Folder):
    """A randomly named folder under ``parent``. This is the only folder type that is ever deleted."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/scratch-{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._fs.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        self._fs.deleteOnExit(self._path)

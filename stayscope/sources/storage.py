"""Directory and marker-file operations using the same Hadoop FileSystem that Spark writes to."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def byte_count(self) -> int:
        """Return the total size in bytes of all files in the directory, including subdirectories."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        """Read a small UTF-8 file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._files.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class NewFolder(Location):
    """A newly created directory with a random name. These are the only paths the library deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/stayscope-{uuid.uuid4().hex}")
        self.make_folder()

    def hand_over(self, name: str, target: Location) -> None:
        """Move the subdirectory ``name`` to ``target``, making all its files visible at once."""
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(
            self._path.suffix(f"/{name}"), target._path
        ):
            raise OSError(f"cannot move {self.uri}/{name} to {target.uri}")

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the Spark application exits."""
        self._files.deleteOnExit(self._path)

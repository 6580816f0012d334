"""Basic folder operations for any file system available through the cluster's Hadoop configuration."""

from copy import copy
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A handle to a folder, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI, for tools that do not know the cluster's default file system."""
        return self._files.makeQualified(self._at()).toUri().toASCIIString()

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or its entry ``name`` if given, exists."""
        return self._files.exists(self._at(name))

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._files.mkdirs(self._at())

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``, or an empty list if the folder is missing."""
        entries = self._files.listStatus(self._at()) if self.exists() else []
        return sorted(
            name
            for entry in entries
            if (name := entry.getPath().getName()).startswith(prefix)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using ``create_file``."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_name = f".{name}.{uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename an entry, creating the target's parents. Raises ``FileExistsError`` instead of overwriting."""
        if "/" in target:
            self._files.mkdirs(self._at(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._at(source), self._at(target)
        ):
            raise FileExistsError(f"{self.path}/{target} is taken or cannot be written")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Use only on entries that the caller created."""
        self._files.delete(self._at(name), True)

    def _at(self, name: str = ""):
        return self._hadoop_path(f"{self.path}/{name}")

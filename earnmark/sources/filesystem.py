"""Small-file access through Hadoop's file system API, which works wherever Spark can write."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark is configured for. Names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._fs = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(root_path)
        self.path: str = self._root.toString()

    @property
    def uri(self) -> str:
        """The folder's percent-encoded URI."""
        return self._root.toUri().toASCIIString()

    def exists(self, name: str = ".") -> bool:
        """Return whether the file or folder ``name`` exists."""
        return self._fs.exists(self._at(name))

    def is_folder(self, name: str = ".") -> bool:
        """Return whether ``name`` exists and is a folder."""
        return self._fs.isDirectory(self._at(name))

    def folder_names(self, folder: str = ".") -> list[str]:
        """Return the sorted names of the immediate subfolders of ``folder``."""
        return sorted(
            s.getPath().getName() for s in self._list(folder) if s.isDirectory()
        )

    def data_files(self, path: str) -> dict[str, int]:
        """Map each file at or under ``path`` to its size, excluding hidden files Spark skips."""
        sizes = {}
        for status in self._list(path):
            entry = status.getPath().toString()
            if not entry.rpartition("/")[2].startswith(("_", ".")):
                sizes |= (
                    {entry: status.getLen()}
                    if status.isFile()
                    else self.data_files(entry)
                )
        return sizes

    def modification_times(self, folder: str) -> dict[str, float]:
        """Map each entry in ``folder`` to its mtime in seconds, using the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._list(folder)
        }

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._fs.create(self._at(name), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return ``False`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write_text(temp_name, text)
        if not self.exists(name) and self._fs.rename(
            self._at(temp_name), self._at(name)
        ):
            return True
        self.remove(temp_name)
        return False

    def put(self, source: str, name: str) -> None:
        """Move or copy the fully written file ``source`` to ``name``, overwriting if it exists."""
        self._fs.mkdirs(self._at(name).getParent())
        if not self._fs.rename(self._at(source), self._at(name)):
            # Some file systems can't rename onto an existing file, so fall back to a copy.
            copy = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy
            copy(
                self._fs,
                self._at(source),
                self._fs,
                self._at(name),
                False,
                self._fs.getConf(),
            )

    def make_temporary(self, name: str) -> str:
        """Create a subfolder that is deleted when the application exits, and return its path."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        self._fs.mkdirs(self._at(name))
        self._fs.deleteOnExit(self._at(name))
        return f"{self.path}/{name}"

    def remove(self, name: str) -> None:
        """Recursively delete a file or folder. Use only on paths the caller generated and wrote."""
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._hadoop_path(self._root, name)

    def _list(self, folder: str) -> list:
        return (
            list(self._fs.listStatus(self._at(folder))) if self.exists(folder) else []
        )

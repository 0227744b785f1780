"""Basic file operations on any file system available through the cluster's Hadoop configuration."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system, with entries addressed by relative path."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        path = self._path_class(location)
        self._file_system = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._file_system.makeQualified(path).toString()

    def locate(self, path: str) -> str:
        """Resolve a relative path to its fully qualified location."""
        return f"{self.location}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether the file or subfolder exists."""
        return self._file_system.exists(self._path(path))

    def make(self, path: str = ".") -> None:
        """Create a subfolder, or the folder itself by default, if it does not exist."""
        self._file_system.mkdirs(self._path(path))

    def names(self, path: str) -> list[str]:
        """List the entry names in a subfolder."""
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path(path))
        ]

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._file_system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or subfolder. Never overwrites an existing target."""
        if self.exists(target):
            raise FileExistsError(self.locate(target))
        if not self._file_system.rename(self._path(source), self._path(target)):
            raise OSError(
                f"cannot rename {self.locate(source)} to {self.locate(target)}"
            )

    def remove(self, path: str) -> None:
        """Recursively delete a subfolder if it exists."""
        if not self._file_system.delete(self._path(path), True) and self.exists(path):
            raise OSError(f"cannot remove {self.locate(path)}")

    def _path(self, path: str):
        return self._path_class(self.locate(path))

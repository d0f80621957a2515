"""Basic file operations for any file system that Spark supports."""

from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob such as ``{a,b}/c``, has any matches."""
        return bool(self._files.globStatus(self._path))

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def qualified(self) -> str:
        """Return the absolute path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the folder."""
        return self._files.getContentSummary(self._path).getLength()

    def modified(self) -> datetime:
        """Return the file's last modification time in UTC."""
        seconds = self._files.getFileStatus(self._path).getModificationTime() / 1000
        return datetime.fromtimestamp(seconds, UTC).replace(tzinfo=None)

    def names(self) -> list[str]:
        """List the folder's entries, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self._path.toString()} was written by another job")

    def remove(self) -> None:
        """Delete the folder recursively. Only use on folders the caller made in this application."""
        self._files.delete(self._path, True)

    def new_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._path.suffix(f"/{prefix}-{uuid4().hex}")
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        return self._files.makeQualified(folder).toString()

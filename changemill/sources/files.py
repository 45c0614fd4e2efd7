"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder on a Hadoop file system. Methods take names relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path_class(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def scheme(self) -> str:
        """The file system's URI scheme, such as 'file' or 'hdfs'."""
        return self._fs.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including scheme and host."""
        return self._fs.makeQualified(self._at("")).toUri().toASCIIString()

    def create(self, name: str = "") -> None:
        """Create a subfolder (by default, the folder itself) if it does not exist."""
        self._fs.mkdirs(self._at(name))

    def create_until_exit(self, name: str) -> None:
        """Create a subfolder that is deleted when the application exits. ``name`` must be unique."""
        self.create(name)
        self._fs.deleteOnExit(self._at(name))

    def exists(self, name: str = "") -> bool:
        """Return whether an entry (by default, the folder itself) exists."""
        return self._fs.exists(self._at(name))

    def entries(self, name: str = "") -> dict[str, int]:
        """Map each entry name in a subfolder to its modification time in epoch milliseconds."""
        statuses = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        return {
            status.getPath().getName(): status.getModificationTime()
            for status in statuses
        }

    def matches(self, pattern: str) -> list[str]:
        """Return the full paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._at(pattern)) or []
        ]

    def size(self, name: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._at(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._fs.create(self._at(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> bool:
        """Rename an entry and return True on success. If the target is an existing folder, the entry moves into it."""
        return self._fs.rename(self._at(name), self._at(new_name))

    def move_in(self, path: str, name: str) -> None:
        """Move ``path`` from elsewhere on the same file system to ``name``, which must not exist yet."""
        if not self._fs.rename(self._path_class(path), self._at(name)):
            raise OSError(f"could not move {path} to {self.path}/{name}")

    def discard(self, name: str) -> None:
        """Recursively delete an entry. Use only for uniquely named entries that the caller just created."""
        if not name:
            raise ValueError("refusing to remove the folder itself")
        self._fs.delete(self._at(name), True)

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

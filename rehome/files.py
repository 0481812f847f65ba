"""File system operations not covered by Spark's readers and writers."""

from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def children(self, path: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(path))
        ]

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, path: str, text: str = "") -> None:
        """Create a small text file. The file must not already exist."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(bytearray(text.encode()))

    def also_holds(self, path: str) -> bool:
        """Return whether ``path`` is on the same file system."""
        return (
            self._path(path)
            .getFileSystem(self._files.getConf())
            .getUri()
            .equals(self._files.getUri())
        )

    def move(self, path: str, destination: str) -> None:
        """Move a directory written by the current job to a destination that does not exist yet."""
        self._files.mkdirs(self._path(destination).getParent())
        if not self._files.rename(self._path(path), self._path(destination)):
            raise OSError(f"cannot move {path} to {destination}")

    def put_in_place(self, path: str, destination: str) -> None:
        """Replace ``destination`` with a file written by the current job, atomically where supported."""
        jvm = self._spark._jvm
        rename_enum = getattr(jvm, "org.apache.hadoop.fs.Options$Rename")
        options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self._files.getUri(), self._files.getConf()
        )
        context.rename(
            *[
                self._files.makeQualified(self._path(name))
                for name in (path, destination)
            ],
            options,
        )

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Use only for directories named and written by the current job."""
        self._files.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path(path))

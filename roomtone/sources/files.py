"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from contextlib import suppress

from pyspark.sql import SparkSession


def new_staging_name() -> str:
    """Return a unique staging name. Spark readers ignore names that start with an underscore."""
    return f"_draft-{uuid.uuid4().hex}"


class Folder:
    """A directory on shared storage. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._resolve("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def address(self, name: str) -> str:
        """Return the fully qualified URI of ``name``, including the file system scheme."""
        return self._files.makeQualified(self._resolve(name)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._resolve(name))

    def is_file(self, name: str = "") -> bool:
        """Return whether ``name`` is a regular file."""
        return self._files.isFile(self._resolve(name))

    def children(self, name: str = "") -> list[str]:
        """Return the sorted entry names of a subdirectory, or an empty list if it is missing."""
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._resolve(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def make(self, name: str) -> None:
        """Create a subdirectory if it does not exist."""
        self._files.mkdirs(self._resolve(name))

    def rename(self, src: str, dst: str) -> None:
        """Move a file or directory, failing if the destination already exists."""
        target = self._resolve(dst)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target):
            raise FileExistsError(f"{self.path}/{dst}")
        if not self._files.rename(self._resolve(src), target):
            raise OSError(f"could not move {src} to {dst} in {self.path}")

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def claim(self, name: str, file_name: str, text: str) -> bool:
        """Try to atomically create the directory ``name`` containing one small file.

        Exactly one of several concurrent jobs succeeds: a rename can overwrite a file, but
        never a non-empty directory.
        """
        staging_dir = new_staging_name()
        stream = self._files.create(self._resolve(f"{staging_dir}/{file_name}"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        with suppress(OSError):
            self.rename(staging_dir, name)
        return self.read_text(f"{name}/{file_name}") == text

    def remove(self, name: str) -> None:
        """Recursively delete a subdirectory. Use only on ones the caller created in this run."""
        self._files.delete(self._resolve(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Like `remove`, but deferred until the application exits."""
        self._files.deleteOnExit(self._resolve(name))

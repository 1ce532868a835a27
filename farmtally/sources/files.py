"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark can read and write."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system the session is configured for. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        hadoop_path = self._make_path(str(path))
        self._fs = hadoop_path.getFileSystem(self._settings)
        self.path = self._fs.makeQualified(hadoop_path).toString().rstrip("/")
        self._reserved: set[str] = set()

    def path_of(self, name: str) -> str:
        return f"{self.path}/{name}"

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._child(subfolder))
        )

    def last_name(self, subfolder: str) -> str | None:
        """Return the entry name that sorts last in a subfolder, without fetching every name from the JVM."""
        if not self.exists(subfolder):
            return None
        jvm = self._gateway.jvm
        listing = self._fs.listStatusIterator(self._child(subfolder))
        entries = jvm.org.apache.hadoop.util.functional.RemoteIterators.toList(listing)
        return (
            jvm.java.util.Collections.max(entries).getPath().getName()
            if entries
            else None
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def modified_millis(self, name: str) -> int:
        return self._fs.getFileStatus(self._child(name)).getModificationTime()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Fails if it already exists."""
        with self.draft() as staging_name:
            stream = self._fs.create(self._child(staging_name), False)
            try:
                stream.write(text.encode())
            finally:
                stream.close()
            self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name. Fails if the target already exists."""
        self._fs.mkdirs(self._child(name).getParent())
        if self.exists(name) or not self._fs.rename(
            self._child(staging_name), self._child(name)
        ):
            raise FileExistsError(f"{self.path_of(name)} already exists")

    def replace_file(self, staging_name: str, name: str) -> None:
        """Overwrite ``name`` with a staged file in a single rename."""
        target = self._child(name)
        if self.exists(name) and self._fs.getFileStatus(target).isDirectory():
            raise IsADirectoryError(self.path_of(name))
        hadoop = self._gateway.jvm.org.apache.hadoop.fs
        options = self._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(self._fs.getUri(), self._settings)
        context.rename(self._child(staging_name), target, options)

    def reserve(self, prefix: str) -> str:
        """Reserve and return a unique name in this folder. ``discard`` only deletes reserved names."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._reserved.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry if this instance reserved it; otherwise do nothing."""
        if name in self._reserved:
            self._fs.delete(self._child(name), True)
            self._reserved.remove(name)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a reserved staging name that Spark readers ignore, and delete the entry on exit."""
        name = self.reserve("_draft-")
        try:
            yield name
        finally:
            self.discard(name)

    def _child(self, name: str):
        return self._make_path(self.path_of(name))


def split_path(spark: SparkSession, path: str) -> tuple[Folder, str]:
    """Split a path into its parent folder and base name."""
    parent, name = posixpath.split(str(path).rstrip("/"))
    return Folder(spark, posixpath.join(parent or ".", "")), name

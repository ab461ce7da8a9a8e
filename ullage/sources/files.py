"""Directory operations using the Hadoop FileSystem API, so they work wherever Spark can read."""

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on any file system accessible to the session.

    It only ever deletes subdirectories that it created with :meth:`temporary`.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._locate().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def uri(self) -> str:
        """Return the directory's normalized, fully qualified URI."""
        return self._system.makeQualified(self._locate()).toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._system.mkdirs(self._locate())

    def names(self, subdir: str = "", prefix: str = "") -> list[str]:
        """List the sorted entry names in the directory or ``subdir``; empty if it does not exist."""
        return sorted(self.sizes(subdir, prefix))

    def sizes(self, subdir: str = "", prefix: str = "") -> dict[str, int]:
        """Map each entry name starting with ``prefix`` to its size in bytes."""
        dir_path = self._locate(subdir)
        statuses = (
            self._system.listStatus(dir_path) if self._system.exists(dir_path) else ()
        )
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status.getLen() for name, status in entries if name.startswith(prefix)
        }

    def exists(self, name: str = "") -> bool:
        """Return whether the directory, or the named file or subdirectory in it, exists."""
        return self._system.exists(self._locate(name))

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write a small new text file."""
        staging_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(staging_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staging_name, name)

    def publish(self, staging_name: str, name: str) -> None:
        """Rename a staged file or subdirectory to its final name, which must not already exist."""
        if not self.move(self / staging_name, self / name):
            raise FileExistsError(
                f"{self / name} was written by another job in the meantime"
            )

    def move(self, source: str, target: str) -> bool:
        """Rename a path on this file system unless the target exists. Return whether it moved."""
        target_path = self._hadoop_path(target)
        if self._system.exists(target_path):
            return False
        self._system.mkdirs(target_path.getParent())
        if not self._system.rename(self._hadoop_path(source), target_path):
            raise OSError(f"could not move {source} to {target}")
        return True

    @contextmanager
    def temporary(
        self, name_prefix: str, keep_if: Callable[[], bool] = lambda: False
    ) -> Iterator[str]:
        """Create a subdirectory and yield its path. Delete it on exit unless ``keep_if()`` is true."""
        name = f"{name_prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(name))
        try:
            yield self / name
        finally:
            if not keep_if():
                self._system.delete(self._locate(name), True)

    def _locate(self, name: str = ""):
        return self._hadoop_path(self / name)


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)

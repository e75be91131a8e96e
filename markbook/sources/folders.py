"""Folder operations on any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession


class Folder:
    """Wraps the Hadoop FileSystem operations that tables need. None of them deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._as_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._as_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system's scheme if the path has none."""
        return self._fs.makeQualified(self._root).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def has(self, name: str) -> bool:
        return self._fs.exists(self._as_path(self.child(name)))

    def names(self, subfolder: str = "") -> list[str]:
        """List the sorted entry names in the folder or a subfolder, excluding those Spark treats as hidden."""
        directory = self._as_path(self.child(subfolder)) if subfolder else self._root
        if not self._fs.exists(directory):
            return []
        # Fetch all paths in one JVM call, since a stream's folders have an entry for every batch.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(directory)
        )
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        names = (line.rpartition("/")[2] for line in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size_of(self, name: str) -> int:
        return self._fs.getContentSummary(self._as_path(self.child(name))).getLength()

    def create(self, name: str = "") -> None:
        """Create the folder or a subfolder. An empty subfolder can serve as an atomically created marker."""
        self._fs.mkdirs(self._as_path(self.child(name)))

    def publish(self, name: str, write_fn: Callable[[str], None]) -> None:
        """Write to a hidden staging folder with `write_fn`, then rename it to `name`.

        Readers never see partial output, even if the writer fails. Like Spark's streaming
        checkpoints, this requires a file system with atomic renames.
        """
        staging_path = self.child(f"_staging-{uuid.uuid4().hex}")
        write_fn(staging_path)
        if self.has(name) or not self._fs.rename(
            self._as_path(staging_path), self._as_path(self.child(name))
        ):
            raise OSError(
                f"could not publish {self.child(name)}: is another job writing there?"
            )

    def publish_first_free(
        self, names: Iterable[str], write_fn: Callable[[str], None]
    ) -> None:
        """Like `publish`, but for concurrent writers: commit to the first available name in `names`."""
        staging_path = staging_name = f"_staging-{uuid.uuid4().hex}"
        write_fn(self.child(staging_path))
        for name in names:
            if self.has(name):
                continue
            if self._fs.rename(
                self._as_path(self.child(staging_path)), self._as_path(self.child(name))
            ):
                # If another writer just created the target, the staging folder moves inside it and stays hidden.
                staging_path = f"{name}/{staging_name}"
                if not self.has(staging_path):
                    return
            elif not self.has(name):
                break
        raise OSError(f"could not publish {self.child(staging_path)}")

"""Directory operations on any file system that Spark can read."""

from __future__ import annotations

import uuid
from copy import copy

from pyspark.sql import DataFrame, SparkSession

from tagtrail.session import configured


class Folder:
    """A path on cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._system = self._location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> Folder:
        child = copy(self)
        child.path, child._location = f"{self.path}/{name}", self._location.suffix(
            f"/{name}"
        )
        return child

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding hidden entries (prefixed with ``_`` or ``.``)."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._system.getContentSummary(self._location).getLength()

    def lines(self) -> list[str]:
        """Return the lines of the text file at this path. Intended for small files."""
        stream = self._system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode().splitlines()
        finally:
            stream.close()

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this path. Use only on paths that the caller created in this run."""
        self._system.delete(self._location, True)

    def publish(self, name: str, df: DataFrame, **options: int) -> None:
        """Atomically publish ``df`` as a new subdirectory by writing to a hidden staging directory and renaming it."""
        staging = self / f"_writing-{uuid.uuid4().hex}"
        try:
            with configured(df.sparkSession):
                df.write.options(**options).parquet(staging.path)
            staging.move_to(self / name)
        except Exception:
            staging.remove()
            raise

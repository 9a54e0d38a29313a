"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they support any path that Spark can write to. Publishing
relies on an atomic rename, as Spark's own streaming checkpoints do.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millwatch.runtime import create_small_dataframe

_HIDDEN_PREFIXES = ("_", ".")


class Folder:
    """A directory on the cluster's file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def literal_path(self) -> str:
        """The path with glob characters escaped so that Spark's readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))

    def numbers(self, partition_key: str) -> list[int]:
        """Return the integer values of the ``<partition_key>=N`` entries in ascending order."""
        matches = (
            re.fullmatch(rf"{partition_key}=(\d+)", name) for name in self.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def skipped_by_readers(self) -> Iterator[tuple[str, bool]]:
        """Yield ``(path, is_hidden)`` for each empty file and hidden entry under this path or glob."""
        file_system, path = self._resolve()
        stack = list(file_system.globStatus(path) or [])
        while stack:
            status = stack.pop()
            if status.isDirectory():
                for entry in file_system.listStatus(status.getPath()):
                    entry_path = entry.getPath().toString()
                    if entry_path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES):
                        yield entry_path, True
                    else:
                        stack.append(entry)
            elif status.getLen() == 0:
                yield status.getPath().toString(), False

    def new_staging_folder(self) -> Folder:
        """Return a unique hidden staging path inside this directory."""
        return self / f"_staging-{uuid.uuid4().hex}"

    def move_to(self, target: Folder) -> None:
        file_system, path = self._resolve()
        _, target_path = target._resolve()
        file_system.mkdirs(target_path.getParent())
        if file_system.exists(target_path) or not file_system.rename(path, target_path):
            raise OSError(f"cannot publish {self.path} as {target.path}")

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        """Write ``df`` as Parquet to the subdirectory ``name`` unless it exists. Return True if it was written.

        The write is atomic and never overwrites published data.
        """
        target = self / name
        if target.exists():
            return False
        staging = self.new_staging_folder()
        df.write.partitionBy(*partition_by).parquet(staging.path)
        staging.move_to(target)
        return True

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnedFolder(Folder):
    """A directory that tracks the entries published through this instance and can delete only those."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        self._published: set[str] = set()

    def publish(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> bool:
        written = super().publish(name, df, partition_by)
        if written:
            self._published.add(name)
        return written

    def withdraw(self, name: str) -> None:
        if name in self._published:
            file_system, path = (self / name)._resolve()
            file_system.delete(path, True)
            self._published.remove(name)


def read_folders(
    spark: SparkSession, folders: Sequence[Folder], schema: StructType | str
) -> DataFrame:
    """Read Parquet data from ``folders``, or return an empty DataFrame if none are given."""
    if not folders:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(
        *(folder.literal_path for folder in folders)
    )

"""Partitioned Parquet directories on any Hadoop file system that supports atomic rename."""

import json
import uuid
from collections.abc import Container, Iterable, Iterator
from contextlib import closing, contextmanager
from copy import copy
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from roadband.workspace import escape_glob_path, new_scratch_path, store

# Temporary directories created by this process. Only these are ever deleted.
_OWNED_FOLDERS: set[str] = set()


def to_glob_pattern(path: str) -> str:
    """Return a glob that matches only this path. A file stream source accepts a single file only as a glob."""
    parent, separator, name = escape_glob_path(path).rpartition("/")
    return f"{parent}{separator}{{{name}}}"


class FileStatus(NamedTuple):
    path: str
    length: int
    modified_millis: int


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def require(self, description: str) -> "Location":
        if not self.exists():
            raise FileNotFoundError(f"no {description} at {self.path}")
        return self

    def require_new(self, description: str) -> "Location":
        if self.exists():
            raise FileExistsError(
                f"{self.path} exists already, and {description} needs a new folder"
            )
        return self

    def uri(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against its warehouse directory."""
        return self._files.makeQualified(self._path).toString()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, if it exists. They are joined in the JVM to save Py4J round trips."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path)
        )
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def values(self, column: str) -> list[str]:
        """Return the values of the entries named ``column=value``."""
        return [
            name.removeprefix(f"{column}=")
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def files(self, excluded_uris: Container[str] = ()) -> Iterator[FileStatus]:
        """Recursively yield the files at this path, including hidden files and skipping ``excluded_uris``."""
        status = self._files.getFileStatus(self._path)
        uri = self.uri()
        if not status.isDirectory():
            yield FileStatus(uri, status.getLen(), status.getModificationTime())
            return
        for name in self.names():
            if f"{uri}/{name}" not in excluded_uris and (self / name).exists():
                yield from (self / name).files(excluded_uris)

    def size(self) -> int:
        """Return the total size in bytes of this file or directory."""
        return self._files.getContentSummary(self._path).getLength()

    def starts_with(self, prefix: bytes) -> bool:
        with closing(self._files.open(self._path)) as file:
            return all(file.read() == byte for byte in prefix)

    def modified_millis(self) -> int:
        return self._files.getFileStatus(self._path).getModificationTime()

    def write_json(self, value: object) -> None:
        """Write a small JSON file. Fails if the file already exists."""
        with closing(self._files.create(self._path, False)) as file:
            file.write(json.dumps(value, indent=2).encode())

    def read_json(self) -> object:
        with closing(self._files.open(self._path)) as file:
            return json.loads(file.readAllBytes())

    def setting(self, name: str, initial_value: str | None = None) -> str | None:
        """Return an immutable directory property, stored as a hidden ``_name=value`` entry.

        If the directory or the property is missing, it is created with ``initial_value``, if given.
        """
        if stored_values := self.values(f"_{name}"):
            return stored_values[0]
        if initial_value is not None:
            (self / f"_{name}={initial_value}").make_folder()
        return initial_value

    def read_partitions(self, partition_names: Iterable[str], schema: str) -> DataFrame:
        """Read the given Parquet partitions. The schema must include the partition columns."""
        paths = [escape_glob_path(f"{self.path}/{name}") for name in partition_names]
        return (
            self.spark.read.schema(schema)
            .options(**{"basePath": self.path} if paths else {})
            .parquet(*paths)
        )

    @contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a hidden staging path in this directory. It is deleted on exit unless committed by :meth:`publish`."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        with _cleanup_on_exit(staging_dir):
            yield staging_dir

    def publish(self, target: "Location", temporary: bool = False) -> bool:
        """Atomically rename this staging directory to ``target`` and return whether it was committed.

        If the target exists, an earlier attempt or another writer has already committed, and that output is kept.
        A ``temporary`` directory can be deleted later with :meth:`remove_if_own`.
        """
        if target.exists():
            return False
        self._files.mkdirs(target._path.getParent())
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")
        # If a concurrent writer created the target after the check, the rename moved the staging directory into it.
        if (nested_dir := target / self._path.getName()).exists():
            self._files.rename(nested_dir._path, self._path)
            return False
        if temporary:
            _OWNED_FOLDERS.add(target.uri())
        return True

    def remove_if_own(self) -> bool:
        """Delete this directory if the current process created it as temporary, and return whether it was deleted."""
        uri = self.uri()
        if uri not in _OWNED_FOLDERS:
            return False
        _OWNED_FOLDERS.discard(uri)
        return self._files.delete(self._path, True)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a new path in the shared directory for a temporary table, deleted when the ``with`` block exits."""
    folder = Location(spark, new_scratch_path(spark, purpose))
    with _cleanup_on_exit(folder):
        yield folder.path


@contextmanager
def _cleanup_on_exit(new_location: Location) -> Iterator[None]:
    _OWNED_FOLDERS.add(new_location.uri())
    try:
        yield
    finally:
        new_location.remove_if_own()


class PartitionedFolder:
    """A Parquet table with write-once partitions, partitioned by an integer column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, partition_col: str = "part"
    ) -> None:
        self.spark = spark
        self.location = Location(spark, path)
        self.schema = schema
        self.column = partition_col
        self._highest_seen: int | None = None

    def part(self, partition_no: int) -> Location:
        return self.location / f"{self.column}={partition_no}"

    def parts(self) -> list[int]:
        return sorted(map(int, self.location.values(self.column)))

    def parts_after(self, partition_no: int | None) -> list[int]:
        """Return the partition numbers after the given one. If it exists, they are found without listing the table."""
        if partition_no is None or not self.part(partition_no).exists():
            return [
                part
                for part in self.parts()
                if partition_no is None or part > partition_no
            ]
        return list(
            takewhile(lambda part: self.part(part).exists(), count(partition_no + 1))
        )

    def next_part(self) -> int:
        self._highest_seen = max(
            self.parts_after(self._highest_seen), default=self._highest_seen
        )
        return 0 if self._highest_seen is None else self._highest_seen + 1

    def write_part(
        self,
        partition_no: int,
        df: DataFrame,
        even_if_empty: bool = True,
        temporary: bool = False,
        **options,
    ) -> bool:
        """Write ``df`` as the given partition and return whether it was committed.

        ``df`` is evaluated even if the partition exists, because a stateful stream would not save its state otherwise.
        """
        with self.location.draft() as staging_dir:
            if even_if_empty:
                df.write.options(**options).parquet(staging_dir.path)
            elif not store(df, staging_dir.path, options).size:
                return False
            return staging_dir.publish(self.part(partition_no), temporary=temporary)

    def read_parts(self, partition_nos: Iterable[int]) -> DataFrame:
        """Read the given partitions, with the partition column. Partitions added later do not affect the result."""
        partition_names = (
            f"{self.column}={partition_no}" for partition_no in partition_nos
        )
        return self.location.read_partitions(
            partition_names, f"{self.schema}, {self.column} bigint"
        )


class BatchOutput(PartitionedFolder):
    """Streaming output partitioned by ``batch_no``. Writes are idempotent, so a replayed batch is stored only once.

    Batch numbers are tied to a checkpoint, so this directory and the checkpoint must be kept or discarded together.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        super().__init__(spark, path, schema, "batch_no")

    def write(self, df: DataFrame, batch_no: int, even_if_empty: bool = True) -> None:
        self.write_part(batch_no, df, even_if_empty)

    def read(self) -> DataFrame:
        """Read all batches."""
        return self.read_parts(self.parts())

    def read_batch(self, batch_no: int) -> DataFrame:
        return self.read_parts([batch_no] if self.part(batch_no).exists() else []).drop(
            "batch_no"
        )


class SnapshotOutput(BatchOutput):
    """Streaming output with a full snapshot per batch. Recent snapshots are retained for in-progress readers."""

    KEPT_BATCHES = 100

    def write(self, df: DataFrame, batch_no: int) -> None:
        self.write_part(batch_no, df, temporary=True)
        self.part(batch_no - self.KEPT_BATCHES).remove_if_own()

    def read_last(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the one immediately preceding batch ``before``."""
        return self.read_batch((self.next_part() if before is None else before) - 1)

"""Helpers for paths and intermediate results on the cluster's shared file system."""

import copy
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from functools import cache, partial

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from shopsignal.session import is_local


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._java = cache(partial(getattr, spark._jvm))
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path = f"{self.path.rstrip('/')}/{name}"
        return child

    @property
    def _handle(self) -> JavaObject:
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_mounted(self) -> bool:
        """Return whether the path is on a locally mounted file system, rather than HDFS or an object store."""
        return self._files.getUri().getScheme() == "file"

    def is_file(self) -> bool:
        return self.exists() and self._files.getFileStatus(self._handle).isFile()

    def partition_values(self, column: str) -> list[str]:
        """List the values of the immediate ``column=value`` subdirectories, fetched from the JVM in bulk."""
        if not self.exists():
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._handle)
        )
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(re.findall(f"/{column}=([^/,]*)[,}}]", listing))

    def create(self) -> None:
        self._files.mkdirs(self._handle)

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, which must not already exist."""
        with closing(self._files.create(self._handle, False)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._handle)) as file:
            return file.readAllBytes().decode()

    def move_to(self, target: "Location") -> None:
        self._files.mkdirs(target._handle.getParent())
        if not self._files.rename(self._handle, target._handle):
            raise OSError(f"could not move {self.path} to {target.path}")

    @contextmanager
    def draft(self) -> Iterator["Location"]:
        """Yield a new hidden staging subdirectory, and delete anything left in it on exit."""
        staging_dir = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self._files.delete(staging_dir._handle, True)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset and get a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="shopsignal-"))
    return sc.getCheckpointDir()


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path in the shared directory, for jobs with no explicit output location."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage, using a reliable checkpoint that survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. The path must not exist."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table. Unlike ``materialize``, this also resets Spark's size estimate.

    A checkpoint inherits the estimate, so an iterative self-join would square it on every iteration.
    """
    return write_table(df, generate_output_path(df.sparkSession, "intermediate"))


class Scratch:
    """Context manager for temporary tables in the shared directory, which are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[Location] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error) -> None:
        self.release()

    def store(self, df: DataFrame) -> DataFrame:
        self._made.append(
            Location(self._spark, generate_output_path(self._spark, "scratch"))
        )
        return write_table(df, self._made[-1].path)

    def release(self, keep: int = 0) -> None:
        """Delete all but the ``keep`` most recent tables."""
        while len(self._made) > keep:
            table = self._made.pop(0)
            table._files.delete(table._handle, True)

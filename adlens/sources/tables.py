"""Stored tables under fixed names that a stopped or repeated run can never leave half-written.

A table has a few folders that are written in turn. A write replaces the oldest contents; Spark
puts the ``_SUCCESS`` marker there only after every task has committed, and readers take the folder
with the newest marker. So a run stopped mid-write leaves the current contents in place, queries that
still read one of the earlier copies can finish, and the number of copies stays fixed.

When a catalog schema is given, each table is also registered there as an external Parquet table
that is pointed at the new contents, so SQL users and views follow refreshes. The catalog also
records which inputs a table was made from; :meth:`TableStore.is_current` compares them.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SUCCESS_MARKER = "_SUCCESS"
INPUTS = "adlens.inputs"
#: Folders of a table: its current contents and three earlier ones.
COPIES = ("a", "b", "c", "d")


def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and stream progress.

    ``adlens.storage.root`` wins when set; otherwise the cluster's checkpoint
    folder (``spark.checkpoint.dir``), and failing that the catalog's
    warehouse folder (``spark.sql.warehouse.dir``). All of these are shared
    by every executor on a cluster; no machine-local folder is invented here.
    """
    root = spark.conf.get("adlens.storage.root", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


class _Fs:
    """Minimal Hadoop FileSystem access (works for local, HDFS and object stores)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self.fs = self._Path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self.fs.exists(self._Path(path))

    def modified(self, path: str) -> int | None:
        """Time of the last change in milliseconds, None for a path that doesn't exist."""
        p = self._Path(path)
        return self.fs.getFileStatus(p).getModificationTime() if self.fs.exists(p) else None

    def list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self.fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self.fs.listStatus(p) if s.isDirectory())


def folder_tag(spark: SparkSession, source_dir: str, with_contents: bool = False) -> str:
    """A short name for a delivery folder, the same from wherever a job is started.

    With ``with_contents`` it also changes whenever a file directly in the folder, or
    the size or number of files below it, does.
    """
    fs = _Fs(spark, source_dir)
    path = fs.fs.makeQualified(fs._Path(source_dir))
    parts = [path.toString()]
    if with_contents:
        for entry in fs.fs.listStatus(path):
            inside = fs.fs.getContentSummary(entry.getPath())
            parts.append(f"{entry.getPath().getName()} {entry.getModificationTime()} "
                         f"{inside.getLength()} {inside.getFileCount()}")
    return hashlib.sha1("\n".join([parts[0], *sorted(parts[1:])]).encode()).hexdigest()[:12]


class TableStore:
    """Parquet tables under ``root``, optionally registered in a catalog schema.

    ``inputs`` names the state of the data that the tables are made from.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str | None = None, inputs: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.inputs = inputs
        self._fs = _Fs(spark, self.root)
        if schema:
            spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")

    def table_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _written(self, name: str, marker: str = SUCCESS_MARKER) -> list[str]:
        """The folders of ``name`` that hold complete contents, oldest first."""
        base = self.table_dir(name)
        times = {f"{base}/{v}": self._fs.modified(f"{base}/{v}/{marker}") for v in self._fs.list_dirs(base)}
        return sorted((path for path, time in times.items() if time is not None), key=lambda path: (times[path], path))

    def current_path(self, name: str, marker: str = SUCCESS_MARKER) -> str | None:
        return next(reversed(self._written(name, marker)), None)

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def is_current(self, name: str) -> bool:
        """Whether ``name`` was stored in this catalog from the same state of the inputs."""
        if not self.schema or not self.spark.catalog.tableExists(self.qualified(name)):
            return False
        found = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(name)} ('{INPUTS}')").first()
        return found.value == self.inputs and self.exists(name)

    def new_version_path(self, name: str, tag: str) -> str:
        """A new folder below ``name``, for contents that are kept beside earlier ones."""
        return f"{self.table_dir(name)}/v{time.time_ns():020d}-{tag}"

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Replace the contents of ``name`` by ``df`` and return them read back."""
        written = self._written(name)
        unused = [path for copy in COPIES if (path := f"{self.table_dir(name)}/{copy}") not in written]
        path = (unused or written)[0]
        df.write.mode("overwrite").parquet(path)
        self._register(name, path)
        return self.spark.read.parquet(path)

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no stored contents under {self.root}")
        return self.spark.read.parquet(path)

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}" if self.schema else name

    def _register(self, name: str, path: str) -> None:
        if not self.schema:
            return
        qualified, properties = self.qualified(name), f"TBLPROPERTIES ('{INPUTS}' = '{self.inputs}')"
        if self.spark.catalog.tableExists(qualified):
            self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
            self.spark.sql(f"ALTER TABLE {qualified} SET {properties}")
            self.spark.sql(f"REFRESH TABLE {qualified}")
        else:
            self.spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}' {properties}")


def overwrite_partitions(rows: DataFrame, path: str, *columns: str) -> None:
    """Write ``rows`` under ``path``, replacing only the partitions (by ``columns``) that they fall in.

    Rows are first gathered by partition, large ones in several tasks, so that files don't get small.
    """
    rows.hint("rebalance", *columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def overwrite_batch(rows: DataFrame, path: str, batch: int) -> None:
    """Write ``rows`` under ``path`` as the partition ``batch``, replacing what it held.

    As all rows fall in one partition, every task writes a file of its own and no row is shuffled.
    """
    (rows.withColumn("batch", F.lit(batch).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """What :func:`overwrite_partitions` or :func:`overwrite_batch` left under ``path``; no rows when nothing was written yet."""
    if not _Fs(spark, path).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def in_values(column: Column, values: list) -> Column:
    """``column`` is one of ``values``, where a None in ``values`` matches a NULL; never NULL itself.

    Without a function around it, the condition picks partitions before any file is opened.
    """
    known = [v for v in values if v is not None]
    found = column.isNotNull() & column.isin(known) if known else F.lit(False)
    return found | column.isNull() if len(known) < len(values) else found

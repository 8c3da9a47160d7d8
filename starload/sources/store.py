"""Versioned Parquet tables on a shared file system.

Parquet has no in-place update, and Spark refuses to overwrite a table it is
reading.  Each write therefore goes to a new version folder under the table's
folder, and a version becomes visible only once a ``_COMMITTED`` marker is
written after the data.  Readers take the newest committed version, so a write
that fails or stops halfway never replaces what was there before, and a rerun
simply writes another version.

A warehouse load publishes several tables together: ``WarehouseVersions``
gives each load a fresh root and marks it ``_COMPLETE`` after its last table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from starload.functions.names import is_plain_identifier

COMMITTED = "_COMMITTED"
COMPLETE = "_COMPLETE"
# Loads write every row several times, so smaller files save more than packing them costs.
# The second format version stores ids and times as differences.
PACKED = {"compression": "zstd", "parquet.writer.version": "PARQUET_2_0"}


class _FS:
    """The Hadoop file system behind a path, as seen by the Spark driver."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self.path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return self._fs.exists(self.path(p))

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def touch(self, p: str) -> None:
        self._fs.create(self.path(p), True).close()

    def list_dirs(self, p: str) -> list[str]:
        if not self._fs.exists(self.path(p)):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(self.path(p)) if s.isDirectory())

    def delete(self, p: str) -> None:
        self._fs.delete(self.path(p), True)


def new_version_id() -> str:
    """Sortable version name: nanosecond clock, then a random suffix."""
    return f"v{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def _split(name: str) -> tuple[str, str]:
    ns, dot, table = name.partition(".")
    if not dot:
        ns, table = "", ns
    for part in (ns, table):
        if part and not is_plain_identifier(part):
            raise ValueError(f"table name {name!r} is not a plain identifier")
    if not table:
        raise ValueError("empty table name")
    return ns, table


class TableStore:
    """Named, versioned tables (``namespace.table``) under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def table_path(self, name: str) -> str:
        ns, table = _split(name)
        return f"{self.root}/{ns}/{table}" if ns else f"{self.root}/{table}"

    def create_namespace(self, namespace: str) -> None:
        if not is_plain_identifier(namespace):
            raise ValueError(f"namespace {namespace!r} is not a plain identifier")
        self._fs.mkdirs(f"{self.root}/{namespace}")

    def namespace_exists(self, namespace: str) -> bool:
        return self._fs.exists(f"{self.root}/{namespace}")

    def committed_versions(self, name: str) -> list[str]:
        base = self.table_path(name)
        return [v for v in self._fs.list_dirs(base) if self._fs.exists(f"{base}/{v}/{COMMITTED}")]

    def current_path(self, name: str) -> str | None:
        versions = self.committed_versions(name)
        return f"{self.table_path(name)}/{versions[-1]}" if versions else None

    def exists(self, name: str) -> bool:
        return self.current_path(name) is not None

    def read(self, name: str) -> DataFrame:
        path = self.current_path(name)
        if path is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(path)

    def write(self, name: str, df: DataFrame, validate=None, partition_by=None) -> str:
        """Write ``df`` as a new version; commit it only if ``validate`` passes.

        ``validate`` receives the written rows, read back, and raises to refuse
        the version.  Returns the committed version's path.
        """
        path = f"{self.table_path(name)}/{new_version_id()}"
        writer = df.write.mode("errorifexists").options(**PACKED)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        if validate is not None:
            validate(self.spark.read.parquet(path))
        self._fs.touch(f"{path}/{COMMITTED}")
        return path

    def write_named(self, name: str, df: DataFrame, version: str) -> str:
        """Write ``df`` as the version called ``version`` unless it is already committed.

        Streaming writers name versions after their micro-batch, so a batch
        replayed after a restart finds its version done and never adds a second
        copy.  Every attempt writes a folder of its own (``version.suffix``), so a
        half-written one is left as it is and never read.
        """
        base = self.table_path(name)
        for done in self.committed_versions(name):
            if done.partition(".")[0] == version:
                return f"{base}/{done}"
        path = f"{base}/{version}.{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").options(**PACKED).parquet(path)
        self._fs.touch(f"{path}/{COMMITTED}")
        return path

    def read_all(self, name: str, schema=None) -> DataFrame:
        """Every committed version together: the table as an append-only log of segments."""
        base = self.table_path(name)
        paths = [f"{base}/{v}" for v in self.committed_versions(name)]
        if not paths:
            if schema is None:
                raise FileNotFoundError(f"table {name} has no committed segment under {self.root}")
            return self.spark.createDataFrame([], schema)
        return self.spark.read.parquet(*paths)

    def write_empty(self, name: str, schema) -> str:
        return self.write(name, self.spark.createDataFrame([], schema))

    def scratch_path(self, label: str) -> str:
        """A new folder for intermediate data of this run, under ``_scratch``."""
        return f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:8]}"

    def drop_scratch(self, path: str) -> None:
        """Remove a folder that ``scratch_path`` named for this run; nothing else."""
        if not path.startswith(f"{self.root}/_scratch/"):
            raise ValueError(f"{path} is not a scratch folder of this store")
        self._fs.delete(path)


class WarehouseVersions:
    """Whole-warehouse versions: each load writes a fresh root, marked complete last."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = _FS(spark, self.root)

    def complete_versions(self) -> list[str]:
        return [v for v in self._fs.list_dirs(self.root) if self._fs.exists(f"{self.root}/{v}/{COMPLETE}")]

    def current(self) -> TableStore | None:
        versions = self.complete_versions()
        return TableStore(self.spark, f"{self.root}/{versions[-1]}") if versions else None

    def begin(self) -> TableStore:
        return TableStore(self.spark, f"{self.root}/{new_version_id()}")

    def complete(self, store: TableStore) -> None:
        self._fs.touch(f"{store.root}/{COMPLETE}")

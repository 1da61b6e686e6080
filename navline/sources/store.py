"""Stored tables that are replaced as a whole, atomically.

A plain ``overwrite`` deletes the old files before the new ones exist, so a
failed job leaves no table.  ``TableStore`` instead writes every version of a
table into its own folder under ``<root>/<namespace>/<table>/`` and marks it
committed only after all its parts are written; readers take the newest
committed version.  A failed or interrupted run therefore leaves the previous
version current, and a rerun simply commits a new one.  Old versions are kept
for audit; removing them is an operator's retention decision.

The root is a location that all machines share (HDFS, an object store or a
mounted folder).  ``session_root`` derives it from the session's warehouse
directory.
"""

from __future__ import annotations

import hashlib
import logging
import time
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LOG = logging.getLogger(__name__)

COMMITTED = "_COMMITTED"
VERSION_PREFIX = "v="


def session_root(spark: SparkSession, scope: str | None = None) -> str:
    """``<warehouse dir>/navline[/<scope>]``; ``scope`` keeps unrelated sources apart.

    On a cluster a ``file:`` path may be a mount that all machines share or a folder of each one.  The path does not
    tell, so it is taken with a warning, as Spark takes its checkpoint folder.
    """
    base = qualified(spark, spark.conf.get("spark.sql.warehouse.dir"))
    if base.startswith("file:") and not spark.sparkContext.master.startswith("local"):
        _LOG.warning("Stored tables go to %s, which must be the same shared folder on every machine of the cluster", base)
    root = base.rstrip("/") + "/navline"
    return root + "/" + scope if scope else root


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` in full, with the scheme and host of its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(found).toString()


def source_scope(spark: SparkSession, folder: str) -> str:
    """A short stable name for a source folder, so state of different sources never mixes."""
    return "src-" + hashlib.sha1(qualified(spark, folder).encode()).hexdigest()[:12]


def checkpoint_root(spark: SparkSession, fallback_root: str) -> str:
    """The cluster's checkpoint folder (``spark.checkpoint.dir``), else one under ``fallback_root``."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return configured.rstrip("/") if configured else fallback_root.rstrip("/") + "/_checkpoints"


def stored_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the checkpoint folder, so that all later uses see the same rows."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(checkpoint_root(df.sparkSession, session_root(df.sparkSession)))
    return df.checkpoint()


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # paths -----------------------------------------------------------------
    def table_dir(self, namespace: str, table: str) -> str:
        return f"{self.root}/{namespace}/{table}"

    def _fs(self, path: str):
        return self._Path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs(path).exists(self._Path(path))

    def versions(self, namespace: str, table: str) -> list[str]:
        """Committed version folders of a table, oldest first."""
        base = self.table_dir(namespace, table)
        fs = self._fs(base)
        if not fs.exists(self._Path(base)):
            return []
        names = sorted(
            st.getPath().getName() for st in fs.listStatus(self._Path(base))
            if st.isDirectory() and st.getPath().getName().startswith(VERSION_PREFIX)
        )
        return [f"{base}/{n}" for n in names if fs.exists(self._Path(f"{base}/{n}/{COMMITTED}"))]

    def current(self, namespace: str, table: str) -> str | None:
        found = self.versions(namespace, table)
        return found[-1] if found else None

    def checkpoint_location(self, name: str) -> str:
        """A streaming checkpoint folder that belongs to this store, under the cluster's checkpoint root.

        Keyed by the store's root, so a query's checkpointed progress and state
        always pair with the tables it wrote.
        """
        owner = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        return f"{checkpoint_root(self.spark, self.root)}/navline-{owner}/{name}"

    # writes ----------------------------------------------------------------
    def new_version(self, namespace: str, table: str, label: str | None = None) -> str:
        stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + f"{int(time.time() * 1e6) % 1_000_000:06d}"
        tag = label if label is not None else uuid.uuid4().hex[:8]
        return f"{self.table_dir(namespace, table)}/{VERSION_PREFIX}{stamp}-{tag}"

    def commit(self, version: str) -> None:
        out = self._fs(version).create(self._Path(f"{version}/{COMMITTED}"), True)
        out.close()

    def publish(self, namespace: str, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new committed version of ``namespace.table`` and return its folder."""
        version = self.new_version(namespace, table)
        self.write_part(version, "data", df, partition_by)
        self.commit(version)
        return version

    def ensure(self, namespace: str, table: str, schema: T.StructType) -> str:
        """Create ``namespace.table`` empty with ``schema`` if it has no committed version; leave it otherwise."""
        current = self.current(namespace, table)
        if current is not None:
            return current
        return self.publish(namespace, table, self.spark.createDataFrame([], schema))

    def publish_parts(self, namespace: str, table: str, parts: Mapping[str, DataFrame], label: str | None = None) -> str:
        """Write several named parts into one version that commits only when all are written."""
        version = self.new_version(namespace, table, label)
        for name, df in parts.items():
            self.write_part(version, name, df)
        self.commit(version)
        return version

    def write_part(self, version: str, part: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{version}/{part}")

    # reads -----------------------------------------------------------------
    def read_part(self, version: str, part: str = "data", schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(f"{version}/{part}")

    def read(self, namespace: str, table: str, part: str = "data", schema: T.StructType | None = None) -> DataFrame | None:
        version = self.current(namespace, table)
        return None if version is None else self.read_part(version, part, schema)

    def register(self, namespace: str, table: str, part: str = "data") -> None:
        """Point the catalog table ``namespace.table`` at the current version (namespace created if absent).

        An existing table is moved to the new version in one step, so readers always find it.  Only a table whose
        columns have changed is dropped and created again.
        """
        version = self.current(namespace, table)
        if version is None:
            return
        name, location = f"`{namespace}`.`{table}`", f"{version}/{part}"
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}`")
        if self.spark.catalog.tableExists(f"{namespace}.{table}"):
            columns = lambda df: [(f.name, f.dataType) for f in df.schema]
            empty = self.spark.sql(f"SELECT * FROM {name} LIMIT 0")
            if columns(empty) == columns(self.read_part(version, part)):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{location}'")

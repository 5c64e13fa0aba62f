"""A folder of stored tables that are replaced safely.

Spark's Parquet overwrite deletes the old files before writing the new ones,
so a failed write loses the table. Here every write goes to a new version
folder; the version becomes current only when a commit record is appended to
the table's commit log, after the data is fully written and, for keyed
tables, its key has been checked. Readers always read the last committed
version, so a failed or interrupted write never shows: the previous version
stays readable, and a half-written folder is simply never committed.

Layout under ``root``::

    <table>/versions/<version>/part-*.parquet
    <table>/_commits/part-*.json      # version, run_id, row_count, committed_at

A partitioned table (:meth:`TableStore.write_partitioned`) keeps one folder
per partition value inside each version, and its commit carries a manifest
naming, for every partition, the version folder that holds it. Replacing
some partitions (:meth:`TableStore.replace_partitions`) writes only those
and copies the rest of the manifest, so an update costs the partitions it
touches, not the table.

The commit log is appended with ordinary Spark writes; each commit is one
small file, so the log grows by one file per refresh. Old versions are kept
for reproducing earlier reports; removing them is left to retention tooling,
except that a store can remove versions that it wrote itself
(:meth:`TableStore.remove_old_versions`).
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)

_COMMIT_SCHEMA = T.StructType([
    T.StructField("table", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("run_id", T.StringType()), T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.StringType()),
    T.StructField("part_col", T.StringType()), T.StructField("manifest", T.StringType()),
    T.StructField("schema", T.StringType()), T.StructField("external", T.StringType()),
])


class TableRejected(Exception):
    """A table failed its key check; the previous version stays current."""


class TableStore:
    """Versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Commits made through this object, so that reading a table it just
        # wrote does not need a job over the commit log.
        self._known: dict[str, dict] = {}
        # Version folders written through this object: the only ones it may remove.
        self._written: dict[str, list[str]] = {}

    def _commits_path(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/versions/{version}"

    def _new_version(self, name: str) -> str:
        version = (dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
                   + "-" + uuid.uuid4().hex[:8])
        self._written.setdefault(name, []).append(version)
        return version

    def remove_old_versions(self, name: str, keep_current: bool = True) -> list[str]:
        """Remove the table's versions that this object wrote, but for the current one.

        Returns the folders of other old versions that are still there. They were written
        by earlier runs and are left to retention tooling. Without ``keep_current`` the
        table must not be read again before it is written anew.
        """
        current = self.current_version(name)
        keep = {current["version"]} if current and keep_current else set()
        if current and keep_current and current.get("manifest"):
            keep |= {entry["version"] for entry in json.loads(current["manifest"]).values()}
        mine = [version for version in self._written.get(name, []) if version not in keep]
        files = self.spark._jvm.org.apache.hadoop.fs
        settings = self.spark._jsc.hadoopConfiguration()
        for version in mine:
            path = files.Path(self._version_path(name, version))
            path.getFileSystem(settings).delete(path, True)
        self._written[name] = [version for version in self._written.get(name, []) if version in keep]
        left = []
        for row in self.commits(name).where("external is null").select("version").distinct().toLocalIterator():
            path = files.Path(self._version_path(name, row.version))
            if row.version not in keep and path.getFileSystem(settings).exists(path):
                left.append(path.toString())
        return left

    def commits(self, name: str) -> DataFrame:
        """The table's commit log (empty when it was never written)."""
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).json(self._commits_path(name))
        except Exception as err:  # the log folder does not exist yet
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return self.spark.createDataFrame([], _COMMIT_SCHEMA)
            raise

    def current_version(self, name: str) -> dict | None:
        """The last commit of the table, or None."""
        if name in self._known:
            return self._known[name]
        # The last commit wins, whenever its write started.
        row = (self.commits(name).orderBy(F.col("committed_at").desc(), F.col("version").desc())
               .limit(1).collect())
        return row[0].asDict() if row else None

    def exists(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        """The current version of a stored table."""
        current = self.current_version(name)
        if current is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        if current.get("external") is not None:
            return self.spark.read.parquet(current["external"])
        if current.get("manifest") is not None:
            manifest = json.loads(current["manifest"])
            return self._read_partitions(name, current, list(manifest))
        return self.spark.read.parquet(self._version_path(name, current["version"]))

    def _partition_path(self, name: str, version: str, part_col: str, value) -> str:
        return f"{self._version_path(name, version)}/{part_col}={value}"

    def _read_partitions(self, name: str, current: dict, values: list) -> DataFrame:
        manifest = json.loads(current["manifest"])
        schema = T.StructType.fromJson(json.loads(current["schema"]))
        paths = [self._partition_path(name, manifest[str(v)]["version"], current["part_col"], v)
                 for v in values if str(v) in manifest]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_partitions(self, name: str, values: list) -> DataFrame:
        """Rows of the listed partitions of a partitioned table (absent ones are empty)."""
        return self._read_partitions(name, self.current_version(name), values)

    def committed_in_run(self, name: str, run_id: str) -> bool:
        """True when the table already has a commit from ``run_id``."""
        known = self._known.get(name)
        if known is not None and known["run_id"] == run_id:
            return True
        return self.commits(name).where(F.col("run_id") == run_id).limit(1).count() > 0

    def write(self, df: DataFrame, name: str, key: Sequence[str] | str | None = None,
              sort_by: Sequence[str] | None = None,
              partition_by: Sequence[str] | None = None,
              run_id: str | None = None, cluster_by: Sequence[str] | None = None) -> int:
        """Write ``df`` as the table's next version and commit it; return its row count.

        With ``key``, the written rows are checked first: a null or repeated
        key raises :class:`TableRejected` and nothing is committed.
        ``sort_by`` orders the whole table (a range shuffle); ``cluster_by``
        only sorts each task's rows, which costs no shuffle and still lets
        Parquet row-group statistics skip data for filters on those columns.
        """
        if cluster_by and not sort_by:
            df = df.sortWithinPartitions(*cluster_by)
        version, rows = self.prepare(df, name, key, sort_by, partition_by)
        self.publish(name, version, rows, run_id)
        return rows

    def prepare(self, df: DataFrame, name: str, key: Sequence[str] | str | None = None,
                sort_by: Sequence[str] | None = None,
                partition_by: Sequence[str] | None = None) -> tuple[str, int]:
        """Write and check a new version without making it current.

        Returns ``(version, row_count)`` for :meth:`publish`; until then
        readers keep seeing the previous version.
        """
        version = self._new_version(name)
        path = self._version_path(name, version)
        out = df.orderBy(*sort_by) if sort_by else df
        writer = out.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return version, self._validate(self.spark.read.parquet(path), name, key)

    def write_partitioned(self, df: DataFrame, name: str, part_col: str,
                          key: Sequence[str] | str | None = None,
                          run_id: str | None = None) -> int:
        """Write ``df`` as a new version laid out by the integer column ``part_col``.

        ``part_col`` is dropped from the stored rows (it must be derivable
        from them); every partition of the new version becomes current.
        """
        return self._write_parts(df, name, part_col, {}, [], key, run_id)

    def replace_partitions(self, df: DataFrame, name: str, part_col: str, values: list,
                           key: Sequence[str] | str | None = None,
                           run_id: str | None = None) -> int:
        """Replace the partitions ``values`` of a partitioned table with the rows of ``df``.

        ``df`` must hold only rows of those partitions; a listed partition
        with no rows in ``df`` becomes empty, and all other partitions stay
        as they are. Returns the rows written.
        """
        current = self.current_version(name)
        manifest = json.loads(current["manifest"])
        return self._write_parts(df, name, part_col, manifest, [str(v) for v in values], key,
                                 run_id)

    def _write_parts(self, df, name, part_col, manifest, replaced, key, run_id) -> int:
        version = self._new_version(name)
        path = self._version_path(name, version)
        df.write.mode("errorifexists").partitionBy(part_col).parquet(path)
        # The schema is given because a write without rows leaves no file to take it from.
        written = self.spark.read.schema(df.schema).parquet(path)
        if key:
            self._validate(written.drop(part_col), name, key)
        # One row per partition value: the partition column comes from folder names.
        counts = {str(r[0]): r[1] for r in written.groupBy(part_col).count().collect()}
        new_manifest = {p: entry for p, entry in manifest.items() if p not in replaced}
        new_manifest.update({p: {"version": version, "rows": n} for p, n in counts.items()})
        schema = json.dumps(written.drop(part_col).schema.jsonValue())
        total = sum(entry["rows"] for entry in new_manifest.values())
        self._commit(name, version, run_id, total,
                     extra={"part_col": part_col, "manifest": json.dumps(new_manifest),
                            "schema": schema})
        return sum(counts.values())

    def register_external(self, name: str, path: str, run_id: str | None = None) -> int:
        """Make Parquet data that already exists at ``path`` the table's current version.

        Nothing is copied: staged feeds that are already Parquet become
        staging tables by reference. Returns the row count (from file footers).
        """
        rows = self.spark.read.parquet(path).count()
        version = (dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
                   + "-" + uuid.uuid4().hex[:8])
        self._commit(name, version, run_id, rows, extra={"external": path})
        return rows

    def append(self, df: DataFrame, name: str, run_id: str | None = None) -> int:
        """Add rows to a table as a part of their own; the parts before it stay as they are."""
        current = self.current_version(name)
        part = len(json.loads(current["manifest"])) if current else 0
        rows = df.withColumn("part", F.lit(part))
        if current is None:
            return self.write_partitioned(rows, name, "part", run_id=run_id)
        return self.replace_partitions(rows, name, "part", [part], run_id=run_id)

    def read_version(self, name: str, version: str) -> DataFrame:
        """A prepared or committed version of a table."""
        return self.spark.read.parquet(self._version_path(name, version))

    def publish(self, name: str, version: str, rows: int, run_id: str | None = None) -> None:
        """Make a prepared version current by appending its commit record."""
        self._commit(name, version, run_id, rows)

    def reload(self, df: DataFrame, name: str, run_id: str | None = None) -> int:
        """Replace a staging table's rows with one load, keeping its stored schema.

        The first load creates the table with ``df``'s schema. Later loads
        bind columns by name: an input column the stored schema lacks fails
        the load; a stored column the input lacks becomes null. Returns the
        row count of the load.
        """
        current = self.current_version(name)
        if current is not None:
            stored = self.read(name).schema
            extra = [c for c in df.columns if c not in stored.fieldNames()]
            if extra:
                raise ValueError(f"{name}: input columns {extra} are not in the stored schema")
            df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) if f.name in df.columns
                             else F.lit(None).cast(f.dataType).alias(f.name) for f in stored])
        return self.write(df, name, run_id=run_id)

    def append_log(self, rows: DataFrame, name: str) -> None:
        """Append records to an append-only log (e.g. the loads a table has applied)."""
        rows.coalesce(1).write.mode("append").parquet(f"{self.root}/_logs/{name}")

    def read_log(self, name: str) -> DataFrame | None:
        """All records of a log, or None when nothing was appended yet."""
        try:
            return self.spark.read.parquet(f"{self.root}/_logs/{name}")
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def _validate(self, stored: DataFrame, name: str, key) -> int:
        if not key:
            return stored.count()
        keys = [key] if isinstance(key, str) else list(key)
        null_key = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 \
            else F.col(keys[0]).isNull()
        stats = (stored.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
                       .agg(F.sum("_n").alias("rows"),
                            F.count_if(null_key).alias("null_keys"),
                            F.count_if(F.col("_n") > 1).alias("repeated_keys"))
                       .collect()[0])
        if stats["null_keys"] or stats["repeated_keys"]:
            raise TableRejected(f"{name}: {stats['null_keys']} null and "
                                f"{stats['repeated_keys']} repeated values of key {keys}")
        return int(stats["rows"] or 0)

    def _commit(self, name: str, version: str, run_id: str | None, rows: int,
                extra: dict | None = None) -> None:
        extra = extra or {}
        record = (name, version, run_id, rows, dt.datetime.now(dt.timezone.utc).isoformat(),
                  extra.get("part_col"), extra.get("manifest"), extra.get("schema"),
                  extra.get("external"))
        (self.spark.createDataFrame([record], _COMMIT_SCHEMA).coalesce(1)
             .write.mode("append").json(self._commits_path(name)))
        self._known[name] = dict(zip(_COMMIT_SCHEMA.fieldNames(), record))
        log.info("committed %s version %s (%d rows)", name, version, rows)

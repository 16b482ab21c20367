"""Committed Parquet writes: new data beside the old, switched by a commit record.

Every write goes to a folder of its own that no reader looks at yet. Only
after the write job has succeeded is a one-row commit record appended to the
table's ``commit_log`` folder, and readers resolve what to read from that log. A
failed or interrupted write therefore leaves the previous version readable,
a reader always sees one whole version, and a rerun simply writes again.

Two kinds of table use this:

* a *versioned* table (layout tables, the published sales table): readers
  see the newest committed version;
* an *append log* (reports filed into the archive): readers see the union
  of all committed batches.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMITS = "commit_log"
_COMMIT_SCHEMA = "version string, action string, committed_at timestamp, run_date date, rows map<string, bigint>"
ADD = "add"
DROP = "drop"


def new_version() -> str:
    """A version id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/v={version}"


def write_version(df: DataFrame, root: str, version: str | None = None) -> str:
    """Write ``df`` as a new, not yet visible version; returns its id."""
    version = version or new_version()
    df.write.mode("errorifexists").parquet(version_path(root, version))
    return version


def commit(
    spark: SparkSession,
    root: str,
    version: str | None,
    action: str = ADD,
    dropped: Sequence[str] = (),
    run_date: dt.date | None = None,
    rows: dict[str, int] | None = None,
) -> None:
    """Append one commit record: ``add`` makes a written version visible, ``drop`` hides it.

    ``dropped`` hides further versions in the same record, so that readers see
    all of it or nothing. ``rows``, the row count of each table in the
    version, and the date of the run that wrote it outlive the version itself.
    A table that the run left as it was has NULL for a count.
    """
    now = dt.datetime.now(dt.timezone.utc)
    records = [(version, action, now, run_date, rows)] if version else []
    records += [(v, DROP, now, None, None) for v in dropped]
    spark.createDataFrame(records, _COMMIT_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{root.rstrip('/')}/{COMMITS}"
    )


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """(run_date, table_name, version, committed_at, rows) of every version whose rows were recorded, dropped ones too.

    Versions of a table are numbered from 1 in the order of their commits. A run
    that left a table as it was is listed with the version before.
    """
    log = f"{root.rstrip('/')}/{COMMITS}"
    schema = "run_date date, table_name string, version bigint, committed_at timestamp, rows bigint"
    if not _exists(spark, log):
        return spark.createDataFrame([], schema)
    added = spark.read.schema(_COMMIT_SCHEMA).parquet(log).where(f"action = '{ADD}' and rows is not null")
    # A handful of records for each run.
    so_far = Window.partitionBy("table_name").orderBy("committed_at", "version").rowsBetween(Window.unboundedPreceding, 0)
    tables = added.select("run_date", "version", "committed_at", F.explode("rows").alias("table_name", "rows"))
    written = F.when(F.col("rows").isNotNull(), F.col("committed_at"))
    return tables.select(
        "run_date",
        "table_name",
        F.count("rows").over(so_far).alias("version"),
        F.last(written, ignorenulls=True).over(so_far).alias("committed_at"),
        F.last("rows", ignorenulls=True).over(so_far).alias("rows"),
    )


def write_and_commit(df: DataFrame, root: str, version: str | None = None, keep: int | None = None) -> str:
    """Write and show a version; with ``keep``, hide all but the newest ``keep`` versions."""
    version = write_version(df, root, version)
    older = committed_versions(df.sparkSession, root)
    commit(df.sparkSession, root, version, dropped=[] if keep is None else older[: max(len(older) + 1 - keep, 0)])
    return version


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def read_records(spark: SparkSession, path: str, schema: str) -> list:
    """All rows of a log of short records; none before the first."""
    return spark.read.schema(schema).parquet(path).collect() if _exists(spark, path) else []


def committed_versions(spark: SparkSession, root: str) -> list[str]:
    """Committed version ids, oldest first (a small metadata read)."""
    log = f"{root.rstrip('/')}/{COMMITS}"
    if not _exists(spark, log):
        return []
    rows = spark.read.schema(_COMMIT_SCHEMA).parquet(log).select("version", "action").collect()
    added = {r["version"] for r in rows if r["action"] == ADD}
    dropped = {r["version"] for r in rows if r["action"] == DROP}
    return sorted(added - dropped)


def current_version(spark: SparkSession, root: str) -> str | None:
    versions = committed_versions(spark, root)
    return versions[-1] if versions else None


def read_version(spark: SparkSession, root: str, version: str, schema: StructType | str) -> DataFrame:
    return spark.read.schema(schema).parquet(version_path(root, version))


def read_current(spark: SparkSession, root: str, schema: StructType | str | None = None) -> DataFrame:
    """The newest committed version; an empty table of ``schema`` when none."""
    version = current_version(spark, root)
    if version is None:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(version_path(root, version))


def read_all(
    spark: SparkSession, root: str, schema: StructType | str, part: str | None = None
) -> DataFrame:
    """Union of every committed batch of an append log (or of one named part of each batch)."""
    versions = committed_versions(spark, root)
    if not versions:
        return spark.createDataFrame([], schema)
    paths = [version_path(root, v) + (f"/{part}" if part else "") for v in versions]
    return spark.read.schema(schema).parquet(*paths)


def merge_batches(
    spark: SparkSession, root: str, parts: dict[str, str], most: int = 100, merged: str | None = None
) -> None:
    """Rewrite an append log of more than ``most`` batches as one, part by part (name: schema).

    One commit record shows the merged batch and hides the old ones.
    """
    versions = committed_versions(spark, root)
    if len(versions) <= most:
        return
    merged = merged or new_version()
    for part, schema in parts.items():
        read_all(spark, root, schema, part).write.mode("errorifexists").parquet(f"{version_path(root, merged)}/{part}")
    commit(spark, root, merged, dropped=versions)


def dropped_paths(spark: SparkSession, root: str) -> list[str]:
    """Folders that no reader looks at any more.

    A run deletes only what it wrote itself; folders hidden by later runs are
    left to the storage's own retention rules, which can take this list.
    """
    log = f"{root.rstrip('/')}/{COMMITS}"
    if not _exists(spark, log):
        return []
    rows = spark.read.schema(_COMMIT_SCHEMA).parquet(log).where(f"action = '{DROP}'").select("version").distinct()
    return [path for r in rows.collect() if _exists(spark, path := version_path(root, r["version"]))]


def drop_version(spark: SparkSession, root: str, version: str, dropped: Sequence[str] = ()) -> None:
    """Hide a version that this run wrote, and any ``dropped`` ones, then delete the former's folder."""
    commit(spark, root, version, DROP, dropped)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(version_path(root, version))
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)

"""Session settings and the shared working folder.

Jobs that write (landing reports, layout tables, the published table) keep
their state under the cluster's shared checkpoint folder, read from the
session's ``spark.checkpoint.dir``; they never fall back to a machine-local
temporary folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are planned for: adaptive execution with skew splitting,
# partial aggregation, and no UI server.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "salesledger",
    conf: dict[str, str] | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for job state.

    ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    session names one, else the session's warehouse folder, where the
    catalog keeps its tables and which is shared storage as well.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir", None)
        if not warehouse:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        found = warehouse.rstrip("/") + "/_salesledger_state"
    return found.rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    return "/".join([checkpoint_dir(spark), "salesledger", *parts])


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the cluster's shared checkpoint folder.

    Later steps read the saved rows, also after executors are lost. Meant for
    narrow or aggregated tables that several steps read.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir(df.sparkSession))
    return df.checkpoint()


def saved_keys(df: DataFrame) -> DataFrame:
    """``df`` saved as plain values, to be joined to a much larger table.

    The optimizer repeats the filters a join side has passed on the other side. For
    keys found by parsing file names, that would parse the name again on every
    line. It knows no filters of rows that come out of an array.
    """
    return saved(df.select(F.inline(F.array(F.struct(*df.columns)))))

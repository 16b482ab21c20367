"""What to correct in the archive, and what a correction changes in the published table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesledger.functions import columns as C
from salesledger.operators import backfill as B
from salesledger.operators import reports as RP
from salesledger.operators import store as ST
from salesledger.session import saved_keys

REFILED = "refiled"
DROPPED = "dropped"
CONFLICT = "conflict"


def changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Distinct rows that two versions of a table hold a different number of times, with both numbers."""
    copies = [
        table.select("*", F.lit(own).alias("before"), F.lit(1 - own).alias("after")) for table, own in ((before, 1), (after, 0))
    ]
    counted = copies[0].unionByName(copies[1]).groupBy(*before.columns).agg(
        F.sum("before").cast("bigint").alias("copies_before"), F.sum("after").cast("bigint").alias("copies_after")
    )
    return counted.where("copies_before <> copies_after")


def in_layout(line: str, layout: str) -> Column:
    """A report line with the field count of a layout: last fields cut, or empty ones added."""
    wanted = C.layout_field_count(layout)
    fields = F.concat(RP.fields_of(line), F.array_repeat(F.lit(""), wanted))
    return F.array_join(F.slice(fields, F.lit(1), wanted), RP.FIELD_SEPARATOR)


def own_path(layout: str, vendor: str, day: str) -> Column:
    """Where a report of a layout is filed; the oldest layout has no folder for each day."""
    flat = F.concat(C.layout_prefix(layout), C.delivered_name(vendor, day))
    return F.when(F.col(layout) == "v1", flat).otherwise(C.archive_key(layout, vendor, day))


def misfiled_reports(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Archive files whose day belongs to another layout, and what to do with each.

    A file without a report of its account and day under the right prefix is
    to be refiled there, the first by path if there are several. One that holds the
    same sales as a report there, or as the one refiled, can be dropped.
    The rest are conflicts. ``day_layout`` is the layout that the day belongs to.
    """
    key = ["vendor_number", "report_day", "day_layout"]
    archive = B.stored_files(files).where("size_bytes > 0 and layout is not null and vendor_number is not null")
    archive = archive.withColumn("day_layout", C.day_layout("report_day")).where("day_layout is not null")
    # One row for each file: nothing as large as the lines.
    misfiled = saved_keys(archive.where("layout <> day_layout").select("file_path", *key))
    filed = archive.where("layout = day_layout").select(F.col("file_path").alias("filed_path"), *key)
    first = misfiled.join(filed, key, "left_anti").groupBy(*key).agg(F.min("file_path").alias("filed_path"))
    pairs = saved_keys(misfiled.join(filed.unionByName(first), key))

    data = RP.data_lines(lines).select("file_path", "line")
    compared = pairs.where("file_path <> filed_path")
    own = data.join(compared, "file_path").select("file_path", "filed_path", F.lit("own").alias("side"), in_layout("line", "day_layout").alias("line"))
    other = data.withColumnRenamed("file_path", "filed_path").join(compared, "filed_path").select(
        "file_path", "filed_path", F.lit("filed").alias("side"), in_layout("line", "day_layout").alias("line")
    )
    sides = compared.select("file_path", "filed_path", F.explode(F.array(F.lit("own"), F.lit("filed"))).alias("side"))
    same = ST.same_multisets(sides, own.unionByName(other), ["file_path", "filed_path"], "side", "line")
    held = same.groupBy("file_path").agg(F.max("same").alias("held"))

    counts = data.join(misfiled, "file_path", "left_semi").groupBy("file_path").agg(F.count(F.lit(1)).alias("data_lines"))
    chosen = pairs.where("file_path = filed_path").select("file_path", F.lit(True).alias("chosen"))
    action = F.when(F.col("chosen"), REFILED).when(F.col("held"), DROPPED).otherwise(CONFLICT)
    judged = misfiled.join(chosen, "file_path", "left").join(held, "file_path", "left").join(counts, "file_path", "left")
    return judged.withColumn("action", action).select(
        "file_path",
        "report_day",
        "day_layout",
        "action",
        F.when(F.col("action") == REFILED, own_path("day_layout", "vendor_number", "report_day")).alias("new_path"),
        F.coalesce("data_lines", F.lit(0)).cast("bigint").alias("data_lines"),
    )

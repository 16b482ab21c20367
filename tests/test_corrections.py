"""Corrections of the archive against plain computations of the same over the given tables."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter, defaultdict

import pytest

from builders import LINES_SCHEMA, archive_path
from compare import duck
from salesledger.functions import columns as C
from salesledger.layouts import LAYOUTS
from salesledger.plans import corrections
from salesledger.session import saved_keys


def tables_with_lines(spark, tables_dir: str, lines) -> str:
    """The given tables with other report lines."""
    folder = tempfile.mkdtemp(prefix="tables-")
    shutil.copy(os.path.join(tables_dir, "exchange_rates.parquet"), folder)
    lines.write.parquet(f"{folder}/report_lines.parquet")
    return folder


def misfiled_by_hand(tables: str) -> list[tuple]:
    """What to do with each misfiled report, one account and day at a time."""
    con = duck(tables)
    sales = defaultdict(Counter)
    for path, line in con.execute("SELECT file_path, line FROM report_lines WHERE line_no > 1").fetchall():
        sales[path][line] += 1
    places = defaultdict(lambda: ([], []))
    for path, size in con.execute("SELECT file_path, size_bytes FROM report_files ORDER BY file_path").fetchall():
        own = [lay for lay in LAYOUTS if path.startswith(lay.prefix)]
        if not own or not size:
            continue
        _, _, vendor, day = path.split("/")[-1].removesuffix(".txt.gz").split("_")
        day = con.execute("SELECT strptime(?, '%Y%m%d')::DATE", [day.replace("-", "")]).fetchall()[0][0]
        right = next(lay for lay in LAYOUTS if not lay.last_day or day <= lay.last_day)
        places[vendor, day, right][own[0] is right].append(path)
    found = []
    for (vendor, day, right), (misfiled, filed) in places.items():
        held = [sales[path] for path in filed]
        for path in misfiled:
            own = Counter()
            for line, times in sales[path].items():
                own["\t".join((line.split("\t") + [""] * right.n_fields)[: right.n_fields])] += times
            action = "dropped" if own in held else "conflict" if held else "refiled"
            name = f"S_D_{vendor}_{day:%Y%m%d}.txt.gz" if right.name == "v1" else f"{day:%Y%m%d}/S_D_{vendor}_{day:%Y-%m-%d}.txt.gz"
            found.append((path, day, action, right.prefix + name if action == "refiled" else None, own.total()))
            held = held or [own]
    return found


def test_keys_from_file_names_are_not_parsed_again_on_every_line(spark):
    path = archive_path("v4", dt.date(2016, 10, 1))
    files = spark.createDataFrame([(path,)], "file_path string").withColumn("vendor_number", C.file_vendor("file_path"))
    keys = saved_keys(files.where("vendor_number is not null"))
    lines = spark.createDataFrame([(path, 2, "a"), ("other", 2, "b")], LINES_SCHEMA)
    joined = lines.join(keys, "file_path")
    assert [tuple(r) for r in joined.collect()] == [(path, 2, "a", "1")]
    assert "regexp_extract" not in joined._jdf.queryExecution().optimizedPlan().toString()

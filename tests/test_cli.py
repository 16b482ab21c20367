"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile

import pyarrow.parquet as pq


def test_cli_writes_result(sf0001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "days")
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    done = subprocess.run(
        [sys.executable, "-m", "salesledger", "backfill_day_status", sf0001, "--out", out],
        cwd=repo,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.num_rows > 0
    assert table.column_names == ["vendor_id", "report_day", "layout", "status"]

"""The daily job: filing, publishing, reruns, failures and restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest


def _state() -> str:
    return tempfile.mkdtemp(prefix="ledger-state-")


def test_inbox_quarantine(spark, sf001):
    from salesledger.plans import store_audits

    state = _state()
    verdicts = store_audits.validate_inbox_deliveries(spark, sf001, state_dir=state).collect()
    bad = {v["file_path"] for v in verdicts if v["verdict"] == "bad"}
    quarantined = store_audits.read_quarantine(spark, state)
    assert bad and {r["file_path"] for r in quarantined.collect()} == bad

"""The command line runs a catalog query into a new Parquet folder."""

from __future__ import annotations

import os
import subprocess
import sys
import tempfile
from pathlib import Path

import pyarrow.parquet as pq

REPO = Path(__file__).resolve().parents[1]


def test_query_command_writes_the_result(small):
    out = Path(tempfile.mkdtemp(prefix="haulstar-cli-")) / "lanes"
    env = dict(os.environ, PYTHONPATH=str(REPO))
    done = subprocess.run([sys.executable, "-m", "haulstar", "query", "lane_network", "--extracts", small, "--out", str(out)],
                          env=env, capture_output=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    table = pq.read_table(out)
    assert table.column_names == ["lane_id", "origin_city", "dest_city", "distance_km"]
    assert table.num_rows > 0


def test_unknown_query_is_refused(small):
    env = dict(os.environ, PYTHONPATH=str(REPO))
    done = subprocess.run([sys.executable, "-m", "haulstar", "query", "no_such_query", "--extracts", small, "--out", "/nonexistent"],
                          env=env, capture_output=True, timeout=600)
    assert done.returncode == 2

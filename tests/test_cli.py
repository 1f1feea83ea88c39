"""The command-line runner lists jobs and writes a job's result."""

from __future__ import annotations

import subprocess
import sys
import tempfile

import duckdb

from clickflow.__main__ import job_names
from clickflow.operators import funnels


def test_lists_every_job():
    names = job_names()
    assert "conversion_funnel" in names and "history_load" in names and len(names) >= 80


def test_runs_a_job_to_parquet(data_root):
    out = tempfile.mkdtemp(prefix="cli-") + "/funnel"
    folder = f"{data_root.rstrip('/')}/sf0.001"
    done = subprocess.run([sys.executable, "-m", "clickflow", "conversion_funnel", folder, out,
                           "--master", "local[2]", "--checkpoint-dir", tempfile.mkdtemp(prefix="cli-cp-")],
                          capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    got = sorted(duckdb.sql(f"SELECT stage_no, count FROM read_parquet('{out}/*.parquet')").fetchall())
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW shop_events AS SELECT * FROM read_parquet('{folder}/shop_events.parquet')")
    want = sorted((r[0], r[2]) for r in con.sql(funnels.CONVERSION_FUNNEL_SQL).fetchall())
    assert got == want

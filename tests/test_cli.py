"""The command-line runner lists the jobs and writes a job's result."""

import os
import subprocess
import sys

import pyarrow.parquet as pq

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def run(*args):
    return subprocess.run(
        [sys.executable, "-m", "txflow", *args], cwd=REPO, capture_output=True, text=True, timeout=600, check=True
    )


def test_lists_jobs():
    jobs = run("--list").stdout.split()
    assert "windowed_tx_summary" in jobs and "tag_and_republish" in jobs
    assert "messages" not in jobs  # helpers are not jobs


def test_writes_a_job_result(sf0001, tmp_path):
    out = tmp_path / "daily"
    run("account_daily_totals", "--tables", sf0001, "--out", str(out), "--master", "local[2]")
    table = pq.read_table(str(out))
    assert table.column_names == ["day_start", "account", "tx_count", "total_amount"]
    assert table.num_rows > 0

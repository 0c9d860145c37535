"""The command-line runner."""

import subprocess
import sys


def test_lists_jobs():
    out = subprocess.run([sys.executable, "-m", "worklens", "--list"], capture_output=True,
                         text=True, check=True, timeout=120).stdout.split()
    assert "kpi_report" in out and "stream_upsert_batches" in out


def test_writes_a_job_result(spark, small_dir, tmp_path):
    out = tmp_path / "report"
    subprocess.run([sys.executable, "-m", "worklens", "kpi_report", small_dir, "--master",
                    "local[2]", "--output", str(out), "--checkpoint-dir", str(tmp_path / "ckpt")],
                   check=True, timeout=600, capture_output=True)
    written = spark.read.parquet(str(out))
    assert written.columns == ["metric", "group_key", "item_count"]
    assert written.count() > 0

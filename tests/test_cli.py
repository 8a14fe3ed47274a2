"""The command line lists every job and runs one over a data folder."""

import os
import subprocess
import sys


def test_run_writes_parquet(small_dir, tmp_path, spark):
    out = tmp_path / "ltv"
    code = subprocess.run(
        [sys.executable, "-m", "churnwise", "run", "churn_by_segment", "--data", small_dir, "--out", str(out),
         "--master", "local[2]"],
        capture_output=True, text=True, timeout=600, cwd=os.path.dirname(os.path.dirname(os.path.abspath(__file__))),
    )
    assert code.returncode == 0, code.stderr[-2000:]
    assert spark.read.parquet(str(out)).count() > 0

"""Jobs that checkpoint must work in a session that names no checkpoint folder."""

import os
import subprocess
import sys
import textwrap
from pathlib import Path

from tests.conftest import data_dir

ROOT = Path(__file__).resolve().parents[1]


def test_checkpointing_jobs_in_a_fresh_session(tmp_path):
    script = textwrap.dedent(f"""
        import sys
        sys.path.insert(0, {str(ROOT)!r})
        from tillroll.session import build_session
        from tillroll.plans import jobs
        spark = build_session("local[2]")
        assert spark.sparkContext.getCheckpointDir() is None
        tables = {data_dir("sf0.001")!r}
        for name in ["customer_daily_summary_dedup", "register_identity_clusters",
                     "product_amount_quantiles", "report_reconciliation"]:
            assert getattr(jobs, name)(spark, tables).count() > 0, name
        print("fine")
    """)
    env = dict(os.environ)
    env["SPARK_CONF_DIR"] = str(tmp_path)  # an empty configuration folder: no default checkpoint folder
    out = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, timeout=900, env=env)
    assert "fine" in out.stdout, out.stderr[-3000:]

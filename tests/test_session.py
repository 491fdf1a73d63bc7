"""The shared working folder of a session without ``spark.checkpoint.dir``."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path


def test_local_session_without_checkpoint_setting_gets_a_folder():
    # A separate process, so the session starts without the setting the test session has.
    code = textwrap.dedent("""
        from pyspark.sql import SparkSession
        from tidemark.session import checkpoint_root, run_folder
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .getOrCreate())
        first = checkpoint_root(spark)
        assert first == checkpoint_root(spark)
        assert run_folder(spark, "job").startswith(first)
        print("ok")
    """)
    root = Path(__file__).resolve().parents[1]
    out = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True,
                         timeout=300, env={**os.environ, "PYTHONPATH": str(root)})
    assert out.stdout.strip().endswith("ok"), out.stderr[-2000:]

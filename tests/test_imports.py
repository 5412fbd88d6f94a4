"""The library imports without a running Spark session."""

import subprocess
import sys
from pathlib import Path

MODULES = [
    "clickpulse",
    "clickpulse.__main__",
    "clickpulse.config",
    "clickpulse.functions.text",
    "clickpulse.functions.time",
    "clickpulse.operators.batches",
    "clickpulse.operators.clicks",
    "clickpulse.operators.delays",
    "clickpulse.operators.offsets",
    "clickpulse.operators.ranking",
    "clickpulse.operators.sums",
    "clickpulse.operators.synthetic",
    "clickpulse.operators.trends",
    "clickpulse.operators.words",
    "clickpulse.plans.clicks",
    "clickpulse.plans.numbers",
    "clickpulse.plans.offsets",
    "clickpulse.plans.synthetic",
    "clickpulse.plans.words",
    "clickpulse.sources.custom",
    "clickpulse.sources.messages",
    "clickpulse.sources.tables",
    "clickpulse.streaming.click_jobs",
    "clickpulse.streaming.replay",
    "clickpulse.streaming.row_writer",
    "clickpulse.streaming.runs",
    "clickpulse.streaming.sinks",
    "clickpulse.streaming.state",
    "clickpulse.streaming.word_jobs",
]


def test_modules_import_without_a_session():
    root = Path(__file__).resolve().parents[1]
    code = "import importlib\n" + "".join(f"importlib.import_module({m!r})\n" for m in MODULES)
    code += "from pyspark import SparkContext\nassert SparkContext._active_spark_context is None\n"
    done = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True, timeout=120)
    assert done.returncode == 0, done.stderr

"""The command-line runner."""

import os

from clickpulse.__main__ import main


def test_run_writes_parquet(spark, data_root, tmp_path):
    out = str(tmp_path / "top")
    assert main(["top_ads", os.path.join(data_root, "sf0.001"), out, "--param", "n=1"]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["day", "area", "ad_id", "clicks", "rnk"]
    assert written.where("rnk > 1").count() == 0
    assert written.count() == written.select("day", "area").distinct().count()

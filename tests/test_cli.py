"""The command line runs a report and a full refresh."""

import os
import tempfile

from starforge.__main__ import main


def test_report_writes_parquet(spark, sf_small):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "orders")
    assert main(["report", "order_summary", "--source", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0

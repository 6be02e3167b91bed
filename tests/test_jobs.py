"""The job registry and the command line."""

from __future__ import annotations

import os
import tempfile

from leadspark.__main__ import main


def test_command_line_writes_result(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="leadspark-cli-test-"), "kpis")
    main(["dashboard_kpis", base, "--output", out])
    row = spark.read.parquet(out).first()
    assert row.total_prospects == row.hot_leads + row.warm_leads + row.cold_leads

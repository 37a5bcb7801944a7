"""Jobs give the same rows when tasks fail and are retried (as when an executor is lost)."""

from __future__ import annotations

import json
import os
import subprocess
import sys

from wardline.operators import incremental
from wardline.operators import report as sections
from wardline.sources.tables import TableSet


def test_retried_tasks_give_the_same_rows(spark, odd_dir):
    script = os.path.join(os.path.dirname(os.path.abspath(__file__)), "retry_run.py")
    done = subprocess.run(
        [sys.executable, script, odd_dir], capture_output=True, text=True, timeout=900, check=True
    )
    retried = json.loads(done.stdout.strip().splitlines()[-1])

    t = TableSet(spark, odd_dir)
    changes = sections.covid_row_change(sections.enrich_with_hospital(sections.report_window(t.weekly), t.hospital))
    audit = incremental.audit(
        incremental.classify_weekly_lines(incremental.weekly_lines(t.weekly_feed), t.weekly), "weekly"
    )
    assert retried["changes"] == sorted([list(map(str, r)) for r in changes.collect()])
    assert retried["audit"] == sorted([list(map(str, r)) for r in audit.collect()])

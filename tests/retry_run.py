"""Run order-sensitive jobs while the first attempt of some tasks fails; print their rows as JSON.

Used by test_retries.py in a separate process whose Spark master allows task retries.
"""

from __future__ import annotations

import json
import os
import sys
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from wardline.operators import incremental
from wardline.operators import report as sections
from wardline.sources.tables import TableSet


@F.udf(T.BooleanType())
def fails_first_attempt(_value) -> bool:
    from pyspark import TaskContext

    context = TaskContext.get()
    if context.attemptNumber() == 0 and context.partitionId() == 0:
        raise RuntimeError("first attempt of this task is failed on purpose")
    return True


def main() -> None:
    tables_dir = sys.argv[1]
    spark = (
        SparkSession.builder.master("local[4, 3]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    t = TableSet(spark, tables_dir)
    weekly = t.weekly.where(fails_first_attempt("hospital_pk"))
    changes = sections.covid_row_change(sections.enrich_with_hospital(sections.report_window(weekly), t.hospital))
    feed = t.weekly_feed.where(fails_first_attempt("feed_file"))
    lines = incremental.weekly_lines(feed)
    audit = incremental.audit(incremental.classify_weekly_lines(lines, t.weekly), "weekly")
    out = {
        "changes": sorted([list(map(str, r)) for r in changes.collect()]),
        "audit": sorted([list(map(str, r)) for r in audit.collect()]),
    }
    print(json.dumps(out))
    spark.stop()


if __name__ == "__main__":
    main()

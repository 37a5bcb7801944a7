"""Properties: results do not depend on how many partitions the work is cut into."""

from __future__ import annotations

import pytest

from wardline.operators import incremental
from wardline.plans import history, report
from wardline.sources.tables import TableSet


def _rows(df) -> list:
    return sorted((tuple("NaN" if isinstance(v, float) and v != v else v for v in r) for r in df.collect()), key=str)


@pytest.fixture
def partitions(spark):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    before = {k: spark.conf.get(k) for k in keys}

    def use(n: int) -> None:
        spark.conf.set("spark.sql.shuffle.partitions", str(n))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    yield use
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize(
    "fn", [report.covid_row_change, report.top_states_by_increase, history.rolling_top_states_by_increase]
)
def test_ordered_results_do_not_depend_on_partitions(spark, odd_dir, partitions, fn):
    partitions(1)
    one = _rows(fn(spark, odd_dir))
    partitions(16)
    many = _rows(fn(spark, odd_dir))
    assert one == many


def test_load_classification_does_not_depend_on_partitions(spark, odd_dir, partitions):
    t = TableSet(spark, odd_dir)
    lines = incremental.weekly_lines(t.weekly_feed)

    def classify():
        return _rows(incremental.classify_weekly_lines(lines, t.weekly)) + _rows(
            incremental.classify_geo_lines(lines, t.geo)
        )

    partitions(1)
    one = classify()
    partitions(16)
    assert classify() == one

"""Loads stopped right after a write, before the write is recorded, then run again."""

from __future__ import annotations

import pytest

from wardline.functions.parse import is_bad_number, parse_double
from wardline.plans import store_jobs
from wardline.sources.store import Store


class Stopped(RuntimeError):
    pass


class StopsBeforeRecording(Store):
    """A store handle that fails instead of recording one step."""

    def __init__(self, store: Store, step: str):
        super().__init__(store.spark, store.namespace)
        self.step = step

    def record_step(self, load_id: str, step: str, detail: str = "") -> None:
        if step == self.step:
            raise Stopped(step)
        super().record_step(load_id, step, detail)


def test_a_report_run_again_drops_rows_that_no_longer_exist(spark, sf_small):
    store = Store.create_in_work_folder(spark, "test-report").seed(sf_small)
    store_jobs.build_report_in_store(store, "2022-10-21")
    assert store_jobs.report_table(store, "icu_beds_by_rating").count() > 0
    store.replace_table("quality", spark.createDataFrame([], store.table("quality").schema))
    counts = {r.dataset: r.n_rows for r in store_jobs.build_report_in_store(store, "2022-10-21").collect()}
    assert counts["icu_beds_by_rating"] == 0
    assert store_jobs.report_table(store, "icu_beds_by_rating").count() == 0


def test_text_that_only_a_cast_would_take_is_not_a_number(spark):
    rows = spark.createDataFrame([(t,) for t in ("5d", "12f", "0x1p3", "12.5", "-1e3", " 7 ", ".5")], "v string")
    found = [tuple(r) for r in rows.select("v", parse_double("v"), is_bad_number("v")).collect()]
    assert found == [
        ("5d", None, True), ("12f", None, True), ("0x1p3", None, True),
        ("12.5", 12.5, False), ("-1e3", -1000.0, False), (" 7 ", 7.0, False), (".5", 0.5, False),
    ]

"""Corrections, refreshed reports, the report from files, and the views over all history."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from wardline.operators import hospitals, locations
from wardline.plans import history
from wardline.sources.tables import TableSet

WEEK = dt.date(2022, 10, 7)


def _value(v):
    return ("NaN" if math.isnan(v) else float(f"{v:.10g}")) if isinstance(v, float) else v


def rows(found) -> Counter:
    return Counter(tuple(map(_value, row)) for row in found)


@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
@pytest.mark.parametrize("job, sql", [
    (history.hospital_history, history.HOSPITAL_HISTORY_SQL),
    (history.nearest_free_icu, history.NEAREST_FREE_ICU_SQL),
])
def test_jobs_agree_with_their_sql(spark, request, folder, job, sql):
    tables_dir = request.getfixturevalue(folder)
    assert rows(job(spark, tables_dir).collect()) == rows(duck(tables_dir).execute(sql).fetchall())


def test_utilization_equals_the_ratio_scaled_afterwards_to_the_last_digit(spark, sf_medium):
    found = Counter(map(str, history.bed_utilization_rows(spark, sf_medium).collect()))
    stored = TableSet(spark, sf_medium).weekly.collect()
    used, beds = "all_adult_hospital_inpatient_bed_occupied_7_day_coverage", "all_adult_hospital_beds_7_day_avg"

    def share(row) -> float | None:
        a, b = row[used], row[beds]
        return None if a is None or not b or a != a or b != b else a / b * 100

    names = history.bed_utilization_rows(spark, sf_medium)
    expected = spark.createDataFrame([(r.hospital_pk, r.collection_week, share(r)) for r in stored], names.schema)
    assert found == Counter(map(str, expected.collect()))


# -- hospital history ------------------------------------------------------------------


def test_returning_attributes_start_a_new_version(spark):
    # Made-up snapshots: name A, A, (none), A, B, A; a second line and an unusable ZIP code do not count.
    feed = TableSet(spark, "").spark.createDataFrame(
        [("f", f"2022-{m:02}-01", line, "1", name, zip_code) for m, line, name, zip_code in [
            (1, 5, "A", "01001"), (2, 3, "A", "01001"), (2, 9, "Z", "01001"), (4, 1, "A", "01001"), (5, 1, "B", None),
            (6, 1, "A", "01001"), (7, 1, "C", "12345-6789"),
        ]],
        "feed_file string, snapshot_date string, line_no long, facility_id string, facility_name string, zip_code string",
    )
    for name in ("address", "city", "state", "county_name", "hospital_type", "emergency_services"):
        feed = feed.withColumn(name, F.lit(None).cast("string"))
    found = sorted((r.valid_from.month, r.valid_to and r.valid_to.month, r.n_snapshots, r.hospital_name) for r in hospitals.hospital_history(feed).collect())
    assert found == [(1, 5, 3, "A"), (5, 6, 1, "B"), (6, None, 1, "A")]


# -- nearest free ICU --------------------------------------------------------------------


def _nearest(spark, places: dict[str, tuple[float, float, float]]) -> dict:
    """Nearest free hospital per full one. Places are (lon, lat, ICU beds in use of 10)."""
    weekly = spark.createDataFrame(
        [(pk, WEEK, 10.0, float(used)) for pk, (*_, used) in places.items()],
        "hospital_pk string, collection_week date, total_icu_beds_7_day_avg double, icu_beds_used_7_day_avg double",
    )
    geo = spark.createDataFrame([(pk, f"POINT ({lon} {lat})") for pk, (lon, lat, _) in places.items()], "hospital_pk string, geocode string")
    return {r.hospital_pk: (r.nearest_pk, r.distance_km) for r in locations.nearest_free_icu(weekly, geo).collect()}


def test_search_crosses_the_date_line_and_the_poles(spark):
    found = _nearest(spark, {
        "east": (179.9, 0, 10), "west": (-179.9, 0, 1), "near": (178, 0, 1),
        "pole": (10, 89.9, 12), "over": (-170, 89.8, 1), "south": (0, -90, 10),
    })
    assert found["east"][0] == "west" and found["east"][1] == pytest.approx(0.2 * math.pi / 180 * 6371)
    assert found["pole"][0] == "over"
    assert found["south"][1] == pytest.approx(math.pi / 2 * 6371, rel=1e-6)


def test_ties_go_to_the_smaller_key_and_no_free_hospital_gives_null(spark):
    assert _nearest(spark, {"f": (0, 0, 10), "b": (1, 1, 0), "a": (1, 1, 0), "c": (1, 1, 0)})["f"][0] == "a"
    assert _nearest(spark, {"f": (0, 0, 10), "g": (1, 1, 11)}) == {"f": (None, None), "g": (None, None)}


# -- rolling and refreshed reports --------------------------------------------------------

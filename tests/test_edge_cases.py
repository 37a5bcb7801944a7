"""Edge cases of the report and the loads, on small made-up rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wardline.operators import incremental
from wardline.operators import report as sections
from wardline.schemas import MEASURES, QUALITY_FEED, WEEKLY


def _weekly(spark, rows):
    """Weekly rows from (hospital_pk, week, adult beds, covid beds); other measures 1.0."""
    full = []
    for pk, week, beds, covid in rows:
        values = {m: 1.0 for m in MEASURES}
        values["all_adult_hospital_beds_7_day_avg"] = beds
        values["inpatient_beds_used_covid_7_day_avg"] = covid
        full.append((pk, week, *[values[m] for m in MEASURES]))
    return spark.createDataFrame(full, WEEKLY)


def test_six_dates_in_window_keep_five_in_bed_summary_only(spark):
    end = dt.date(2022, 10, 21)
    days = [end - dt.timedelta(days=d) for d in (0, 5, 11, 17, 23, 29)]
    weekly = _weekly(spark, [("h1", d, 10.0, 1.0) for d in days] + [("h1", end - dt.timedelta(days=30), 10.0, 1.0)])
    window = sections.report_window(weekly, end)
    assert sections.records_per_week(window).count() == 6
    assert sections.beds_used_per_week(window).count() == 6
    summary = [r.collection_week for r in sections.weekly_bed_summary(window).collect()]
    assert summary == sorted(days)[1:]


def test_tenth_place_tie_goes_to_the_earlier_state(spark):
    # Eleven made-up states; each rises by exactly 1 bed from its first to second row.
    states = [f"S{chr(ord('A') + i)}" for i in range(11)]
    hospital = spark.createDataFrame(
        [(f"h{i}", s, "Acute") for i, s in enumerate(states)], "hospital_pk string, state string, hospital_type string"
    )
    end = dt.date(2022, 10, 21)
    weekly = _weekly(
        spark,
        [(f"h{i}", end - dt.timedelta(days=7), 10.0, 1.0) for i in range(11)]
        + [(f"h{i}", end, 10.0, 2.0) for i in range(11)],
    )
    changes = sections.covid_row_change(sections.enrich_with_hospital(sections.report_window(weekly, end), hospital))
    top = sections.top_states_by_increase(sections.state_change_totals(changes))
    got = [(r.rank, r.state) for r in top.collect()]
    assert got == [(i + 1, s) for i, s in enumerate(states[:10])]


def test_half_changes_round_to_even(spark):
    hospital = spark.createDataFrame([("h1", "AL", "Acute"), ("h2", "AL", "Acute")], "hospital_pk string, state string, hospital_type string")
    end = dt.date(2022, 10, 21)
    weekly = _weekly(spark, [("h1", end, 10.0, 1.0), ("h2", end, 10.0, 3.5), ("h1", end + dt.timedelta(days=-7), 10.0, 4.0)])
    changes = sections.covid_row_change(sections.enrich_with_hospital(sections.report_window(weekly, end), hospital))
    got = [(r.row_in_state, r.covid_cases_change) for r in changes.orderBy("row_in_state").collect()]
    # 4.0 -> 1.0 is -3; 1.0 -> 3.5 is 2.5, which rounds to 2 (half to even).
    assert got == [(1, None), (2, -3.0), (3, 2.0)]


def test_ratings_zero_and_minus_one_and_bad_text(spark):
    # Made-up snapshot lines: ratings 0, -1, 6, abc, 3.5, Not Available and blank.
    values = ["0", "-1", "6", "abc", "3.5", "Not Available", None]
    lines = [
        ("Hospital_General_Information-2022-10.csv", "2022-10-01", i + 1, f"F{i}", "Name", "1 St", "City", "AL", "01001",
         "County", "Acute", "Private", "Yes", v)
        for i, v in enumerate(values)
    ]
    feed = spark.createDataFrame(lines, QUALITY_FEED)
    empty = spark.createDataFrame([], "hospital_pk string, date date, rating int")
    classified = incremental.classify_quality_lines(incremental.quality_lines(feed), empty)
    got = {r.hospital_pk: (r.status, r.rating) for r in classified.collect()}
    assert got["F0"] == ("inserted", 0)
    assert got["F1"] == ("inserted", None)
    assert got["F5"] == ("inserted", None)
    for pk in ("F2", "F3", "F4", "F6"):
        assert got[pk][0] == "rejected"
    hospitals = incremental.classify_hospital_lines(incremental.quality_lines(feed), empty.select("hospital_pk"))
    assert hospitals.where(F.col("status") == "inserted").count() == 7

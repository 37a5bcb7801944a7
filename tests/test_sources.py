"""Reading published CSV feeds: exact round trip of small files the test writes, odd fields included."""

from __future__ import annotations

import csv
import os
import tempfile

from wardline.sources.csv_feeds import read_quality_csv, read_weekly_csv

WEEKLY_HEADER = [
    "hospital_pk", "collection_week", "state", "all_adult_hospital_beds_7_day_avg",
    "all_pediatric_inpatient_beds_7_day_avg", "all_adult_hospital_inpatient_bed_occupied_7_day_coverage",
    "all_pediatric_inpatient_bed_occupied_7_day_avg", "total_icu_beds_7_day_avg", "icu_beds_used_7_day_avg",
    "inpatient_beds_used_covid_7_day_avg", "staffed_icu_adult_patients_confirmed_covid_7_day_avg", "fips_code",
    "geocoded_hospital_address", "an_extra_column",
]

# Made-up capacity lines: leading zeros, a sentinel, NA tokens, an empty field and a quoted comma.
WEEKLY_ROWS = [
    ["010001", "2022-09-22", "AL", "100", "10", "7", "5", "20", "10", "9", "1", "01001", "POINT (-86.1 32.1)", "x"],
    ["010002", "2022/09/22", "AL", "0", "-999999", "7", "", "10", "4", "12.5", "2", "01001", "NA", "y, with comma"],
    ["", "09/22/2022", "AK", "NaN", "abc", "5", "2", "8", "6", "4", "0", "", "POINT (-149.9 61.2)", ""],
]


def _write(path: str, header: list[str], rows: list[list[str]]) -> None:
    with open(path, "w", newline="") as f:
        writer = csv.writer(f)
        writer.writerow(header)
        writer.writerows(rows)


def test_weekly_csv_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    other = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    _write(os.path.join(folder, "2022-10-07-hhs-data.csv"), WEEKLY_HEADER, WEEKLY_ROWS)
    _write(os.path.join(other, "2022-10-14-hhs-data.csv"), WEEKLY_HEADER[::-1], [r[::-1] for r in WEEKLY_ROWS[:1]])
    df = read_weekly_csv(spark, [folder, other])
    rows = sorted(df.collect(), key=lambda r: (r.feed_file, r.line_no))
    rows.sort(key=lambda r: (os.path.basename(r.feed_file), r.line_no))
    paths = [os.path.join(folder, "2022-10-07-hhs-data.csv")] * 3 + [os.path.join(other, "2022-10-14-hhs-data.csv")]
    assert all(r.feed_file.startswith("file:") and r.feed_file.endswith(p) for r, p in zip(rows, paths, strict=True))
    first_file = rows[:3]
    assert [r.line_no for r in first_file] == sorted(r.line_no for r in first_file)
    assert [r.hospital_pk for r in first_file] == ["010001", "010002", None]
    assert first_file[1].geocoded_hospital_address == "NA"
    assert first_file[0].fips_code == "01001"
    assert rows[-1].hospital_pk == "010001" and rows[-1].all_adult_hospital_beds_7_day_avg == "100"
    assert "an_extra_column" not in df.columns


def test_quality_csv_renames_headers_and_stamps_date(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = [
        "Facility ID", "Facility Name", "Address", "City", "State", "ZIP Code", "County Name", "Hospital Type",
        "Hospital Ownership", "Emergency Services", "Hospital overall rating",
    ]
    # Made-up facilities, one with a comma inside a quoted address.
    rows = [
        ["010001", "Alpha", "1 Main St, Ste 2", "Avon", "AL", "01001", "Ash", "Acute", "Private", "Yes", "3"],
        ["010002", "Beta", "2 Oak St", "Avon", "AL", "35002", "Ash", "Critical", "Private", "No", "Not Available"],
    ]
    _write(os.path.join(folder, "Hospital_General_Information-2022-07.csv"), header, rows)
    df = read_quality_csv(spark, folder, "2022-07-01")
    got = sorted(df.collect(), key=lambda r: r.line_no)
    assert [r.facility_id for r in got] == ["010001", "010002"]
    assert got[0].address == "1 Main St, Ste 2" and got[0].zip_code == "01001"
    assert {r.snapshot_date for r in got} == {"2022-07-01"}
    assert got[1].hospital_overall_rating == "Not Available"


def test_export_keeps_only_new_keys(spark):
    from wardline.sources.jdbc import new_rows

    # Made-up rows: one key already in the target, one repeated in the store rows.
    rows = spark.createDataFrame(
        [("a", "x"), ("b", "y"), ("b", "y2"), ("c", None)], "hospital_pk string, geocode string"
    )
    existing = spark.createDataFrame([("a",)], "hospital_pk string")
    got = sorted(r.hospital_pk for r in new_rows(rows, existing, "geo").collect())
    assert got == ["b", "c"]
    weekly = spark.createDataFrame(
        [("a", "2022-10-21"), ("a", "2022-10-21"), ("a", "2022-10-14")], "hospital_pk string, collection_week string"
    )
    existing_weeks = spark.createDataFrame([("a", "2022-10-14")], "hospital_pk string, collection_week string")
    assert new_rows(weekly, existing_weeks, "weekly").count() == 2


def test_quoted_line_break_stays_in_its_field(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = [
        "Facility ID", "Facility Name", "Address", "City", "State", "ZIP Code", "County Name", "Hospital Type",
        "Emergency Services", "Hospital overall rating",
    ]
    # Made-up facilities; the first address spans two lines inside quotes.
    rows = [
        ["010001", "Alpha", "1 Main St\nBuilding 2", "Avon", "AL", "01001", "Ash", "Acute", "Yes", "3"],
        ["010002", "Beta", "2 Oak St", "Avon", "AL", "35002", "Ash", "Critical", "No", "4"],
    ]
    _write(os.path.join(folder, "Hospital_General_Information-2022-07.csv"), header, rows)
    got = sorted(read_quality_csv(spark, folder, "2022-07-01").collect(), key=lambda r: r.line_no)
    assert [r.facility_id for r in got] == ["010001", "010002"]
    assert got[0].address == "1 Main St\nBuilding 2"


def test_creating_a_store_over_existing_tables_fails(spark):
    import pytest

    from wardline.sources.store import Store

    store = Store.create_in_work_folder(spark, "test-create")
    with pytest.raises(RuntimeError):
        Store.create(spark, store.namespace, store.location)
    assert all(store.exists(t) for t in ("hospital", "weekly", "quality", "geo"))

"""Hospitals' weekly values as series: gaps between reports filled, and the weeks ahead forecast.

Rows are first reduced to one mean per hospital and week, so a hospital that
reports far more often than others costs no more afterwards.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.schemas import COVID_BEDS, MEASURES

_A_FRIDAY = dt.date(2022, 1, 7)

FORECAST_WEEKS = 4
# How much a value counts against one a week younger. 1 is the plain mean of all weeks.
FADING = (1.0, 0.95, 0.85, 0.7, 0.4)


def nearest_friday(date: Column) -> Column:
    """The Friday at most three days from a date."""
    return F.date_sub(date, F.pmod(F.date_diff(date, F.lit(_A_FRIDAY)) + 3, F.lit(7)) - 3)


def _reported(measure: str) -> Column:
    """Mean of a measure's finite values of at least 0. Spark orders NaN above infinity."""
    value = F.col(measure)
    return F.avg(F.when((value >= 0) & (value < float("inf")), value))


def fill_reporting_gaps(weekly: DataFrame) -> DataFrame:
    """One row per hospital and Friday, from its first to its last report, with missing measures interpolated.

    A measure without a value lies on the straight line between the nearest
    earlier and later ones, and stays null outside them. n_filled counts the
    row's interpolated measures. Rows without a date are left out.
    """
    friday = nearest_friday(F.col("collection_week"))
    means = weekly.where("collection_week is not null").groupBy("hospital_pk", friday.alias("week")).agg(*(_reported(m).alias(m) for m in MEASURES))

    weeks = Window.partitionBy("hospital_pk")
    so_far = weeks.orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = weeks.orderBy(F.desc("week")).rowsBetween(Window.unboundedPreceding, -1)

    def known(measure: str) -> Column:
        return F.when(F.col(measure).isNotNull(), F.struct("week", F.col(measure).alias("value")))

    before = {f"{m}_before": F.last(known(m), ignorenulls=True).over(so_far) for m in MEASURES}
    after = {f"{m}_after": F.last(known(m), ignorenulls=True).over(later) for m in MEASURES}
    until = F.coalesce(F.date_sub(F.lead("week").over(weeks.orderBy("week")), 7), F.col("week"))
    spans = means.withColumns({**before, "until": until}).withColumns(after)
    rows = spans.withColumn("collection_week", F.explode(F.sequence("week", "until", F.expr("interval 7 days"))))

    def line(measure: str) -> Column:
        a, b = F.col(f"{measure}_before"), F.col(f"{measure}_after")
        part = F.date_diff("collection_week", a["week"]) / F.date_diff(b["week"], a["week"])
        return a["value"] + (b["value"] - a["value"]) * part

    own = {m: F.when(F.col("week") == F.col("collection_week"), F.col(m)) for m in MEASURES}
    filled = reduce(Column.__add__, ((own[m].isNull() & line(m).isNotNull()).cast("bigint") for m in MEASURES))
    return rows.select("hospital_pk", "collection_week", *(F.coalesce(own[m], line(m)).alias(m) for m in MEASURES), filled.alias("n_filled"))


def _levels(values: DataFrame, until: dt.date) -> DataFrame:
    """Each hospital's faded mean of its values up to a date, one column per entry of FADING."""
    known = values.where(F.col("collection_week") <= F.lit(until))
    last = F.max("collection_week").over(Window.partitionBy("hospital_pk"))
    aged = known.withColumn("age", F.date_diff(last, "collection_week") / 7)
    weights = [F.pow(F.lit(rate), F.col("age")) for rate in FADING]
    return aged.groupBy("hospital_pk").agg(*((F.sum(w * F.col("value")) / F.sum(w)).alias(f"level_{k}") for k, w in enumerate(weights)))


def forecast_covid_beds(weekly: DataFrame, as_of: dt.date | str) -> DataFrame:
    """COVID-occupied beds of each hospital on the four Fridays after a date.

    The forecast is a mean of the hospital's values that fades with their age.
    How fast is decided by a trial on the last four weeks up to `as_of`: the
    rate with the least total error over all hospitals is used. Later rows are
    never read. Hospitals without any value up to `as_of` have no forecast.
    """
    as_of = dt.date.fromisoformat(str(as_of))
    known = weekly.where(F.col("collection_week") <= F.lit(as_of))
    values = known.groupBy("hospital_pk", "collection_week").agg(_reported(COVID_BEDS).alias("value")).where("value is not null")

    trial_start = as_of - dt.timedelta(weeks=FORECAST_WEEKS)
    trial = values.where(F.col("collection_week") > F.lit(trial_start)).join(_levels(values, trial_start), "hospital_pk")
    # Rounded, so that the order of adding never decides between two rates.
    errors = trial.agg(*(F.round(F.avg(F.abs(F.col("value") - F.col(f"level_{k}"))), 9) for k in range(len(FADING)))).first()
    best = min(range(len(FADING)), key=lambda k: (errors[k] or 0.0, k))

    fridays = F.array(*(F.date_add(F.next_day(F.lit(as_of), "Fri"), 7 * k) for k in range(FORECAST_WEEKS)))
    return _levels(values, as_of).select("hospital_pk", F.explode(fridays).alias("collection_week"), F.col(f"level_{best}").alias("covid_beds"))

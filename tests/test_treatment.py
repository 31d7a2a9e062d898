"""Treatment courses, responses and forecasts, cohort descriptions and note words: boundary cases written out.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from careline import schemas
from careline.operators import cleaning, describe, extract, treatment
from careline.operators.panel import VITAL_SIGNS

STAY = "subject_id bigint, hadm_id bigint, icustay_id bigint"


def at(hour, minute=0, micro=0):
    return dt.datetime(2130, 1, 1) + dt.timedelta(hours=hour, minutes=minute, microseconds=micro)


def courses_of(spark, *episodes):
    rows = spark.createDataFrame([(1, 10, 100, *e) for e in episodes], f"{STAY}, treatment string, starttime timestamp_ntz, endtime timestamp_ntz")
    return treatment.treatment_courses(rows)


def test_courses_join_what_touches(spark):
    got = courses_of(
        spark,
        ("a", at(4), at(5)), ("a", at(1), at(3)), ("a", at(3), at(4)),  # touch one another
        ("a", at(5, 0, 1), at(8)), ("a", at(6), at(7)), ("a", at(7, 30), at(7, 45)),  # a gap of a microsecond; one holds the others
        ("a", at(9), at(8, 30)),  # ends before it starts
        ("b", at(2), at(2)), ("b", at(2), at(2)))  # repeated, without length
    assert [(r.treatment, r.course, r.starttime, r.endtime, r.episodes, r.hours_off) for r in got.orderBy("treatment", "course").collect()] == [
        ("a", 1, at(1), at(5), 3, None), ("a", 2, at(5, 0, 1), at(8), 3, pytest.approx(1 / 3.6e9)), ("b", 1, at(2), at(2), 2, None)]
    assert sorted(r.hours for r in got.collect()) == [0, pytest.approx(3 - 1 / 3.6e9), 4]


def test_hours_do_not_follow_the_clocks(spark):
    """Clinical times have no zone, so a night in which clocks change has no missing hour."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        night = dt.datetime(2024, 3, 10)
        got = courses_of(spark, ("a", night, night + dt.timedelta(hours=6, minutes=30))).first()
        assert got.hours == 6.5
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_response_at_the_bounds(spark):
    courses = courses_of(spark, ("a", at(10), at(11)), ("b", at(10), at(12)), ("c", at(20), at(21)))
    signs = spark.createDataFrame(
        [(100, at(8), "x", 1.0), (100, at(7, 59), "x", 50.0), (100, at(9, 59), "x", 3.0), (100, at(10), "x", 10.0), (100, at(10), "x", 10.0),
         (100, at(12), "x", 70.0), (100, at(9), "y", 5.0), (101, at(10), "y", 5.0), (100, at(20), "x", 1.0)],
        "icustay_id bigint, charttime timestamp_ntz, sign string, value double")
    got = treatment.treatment_response(courses, signs).orderBy("treatment").collect()
    assert [(r.treatment, r.vital_sign, r.before, r.after, r.values_before, r.values_after) for r in got] == [
        (t, "x", 2.0, 10.0, 2, 2) for t in "ab"]
    wider = treatment.treatment_response(courses, signs, 3).where("treatment = 'a'").first()
    assert (wider.values_before, wider.values_after) == (3, 3)


def test_forecast_looks_ahead_only_where_it_says(spark):
    def rows(hours, on):
        return [(1, 10, 100, h, *[float(h) if h in (0, 4) else None] * len(VITAL_SIGNS), h in on, False) for h in range(hours)]

    schema = f"{STAY}, hour bigint, {', '.join(f'{s} double' for s in VITAL_SIGNS)}, ventilated boolean, vasopressor boolean"
    forecast = lambda hours, on: treatment.treatment_forecast(spark.createDataFrame(rows(hours, on), schema)).orderBy("hour").collect()
    assert forecast(15, ()) == []
    (only,) = forecast(16, (15,))
    assert (only.hour, only.ventilation_next, only.vasopressor_next) == (5, "onset", "off")
    assert (only.heart_rate_last, only.heart_rate_hours_since, only.heart_rate_mean) == (4.0, 1, 2.0)
    assert forecast(16, (11, 12, 13, 14))[0].ventilation_next == "wean"
    assert forecast(16, (11, 12, 13, 14, 15))[0].ventilation_next == "on"
    assert forecast(16, (10,))[0].ventilation_next == "off"
    late = forecast(21, ())[-1]
    assert (late.hour, late.temperature_last, late.temperature_hours_since, late.temperature_mean) == (10, 4.0, 6, None)


def test_characteristics_add_up(spark):
    static = f"{STAY}, gender string, admission_type string, insurance string, first_careunit string, age_adjusted double, icudur bigint"
    stays = spark.createDataFrame([(1, 10, 100, "F", "URGENT", "x", "MICU", 40.0, 20), (2, 20, 200, "f ", None, "x", "MICU", 90.0, 31)], static)
    admissions = spark.createDataFrame([(10, "white", 1), (20, " WHITE", None)], "hadm_id bigint, ethnicity string, hospital_expire_flag int")
    drugs = spark.createDataFrame([(100,), (100,)], "icustay_id bigint")
    got = {(r.characteristic, r.level): tuple(r[2:]) for r in describe.characteristics(stays, admissions, drugs, drugs.limit(0)).collect()}
    both, first, second = (2, 1, 65.0, 25.5), (1, 1, 40.0, 20.0), (1, 0, 90.0, 31.0)
    assert got == {("all", "ALL"): both, ("gender", "F"): both, ("ethnicity", "WHITE"): both, ("insurance", "X"): both,
                   ("first_careunit", "MICU"): both, ("admission_type", "URGENT"): first, ("admission_type", None): second,
                   ("vasopressor", "YES"): first, ("vasopressor", "NO"): second, ("ventilation", "NO"): both}
    assert describe.characteristics(stays.limit(0), admissions, drugs, drugs).collect() == []


def test_note_terms(spark):
    notes = spark.createDataFrame([(1, "Don't  stop_STOP\r\n37°C µg"), (1, "stop"), (2, "Über-stop"), (3, "12 / 7"), (4, None)],
                                  "icustay_id bigint, text string")
    got = {(r.icustay_id, r.term): (r.occurrences, r.stays, round(r.weight, 9)) for r in describe.note_terms(notes).collect()}
    once = (1, 1, round(math.log(2), 9))
    assert got == {(1, "stop"): (3, 2, 0.0), (2, "stop"): (1, 2, 0.0), (2, "über"): once,
                   **{(1, w): once for w in ("don", "t", "c", "µg")}}


def test_notes_of_the_first_hours(spark):
    stays = spark.createDataFrame([(1, 10, 100, at(0), at(90))], f"{STAY}, intime timestamp_ntz, outtime timestamp_ntz")
    day = at(0).date()
    times = [None, at(-50), at(24), at(24, 0, 1)]
    notes = spark.createDataFrame([(k, 1, 10, day, t, None, "c", "d", None, None, str(k)) for k, t in enumerate(times)], schemas.NOTEEVENTS)
    assert sorted(r.text for r in extract.stay_notes(notes, stays, 24).collect()) == ["0", "1", "2"]
    assert extract.stay_notes(notes, stays).count() == 4


def test_uncleaned_items_name_the_near_rule(spark):
    items = spark.createDataFrame([(1, "Heart Rate"), (2, "Heart Rate"), (3, " heart  rate"), (4, None), (5, "Pain"), (6, "Never")], schemas.ITEMS)
    rules = spark.createDataFrame([("heart rate ",), ("Heart Rate",), ("HEART RATE",)], "level2 string") \
        .selectExpr("level2", "0D AS valid_low", "1D AS valid_high", "1D AS impute")
    events = spark.createDataFrame([(k, s) for k in (1, 2, 3, 4, 5, 7) for s in (100, 100, 101)], "itemid bigint, icustay_id bigint")
    got = sorted(tuple(r) for r in cleaning.uncleaned_items(events, items, rules).collect())
    assert got == [(1, "Heart Rate", 3, 2, "Heart Rate"), (3, " heart  rate", 3, 2, "HEART RATE"), (4, None, 3, 2, None),
                   (5, "Pain", 3, 2, None), (7, None, 3, 2, None)]

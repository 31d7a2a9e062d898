"""Operators against plain-Python re-computations on random rows built here.

The rows are made up for the tests: random stays, times, texts and units,
including the odd cases (padding, words, NaN, null units, bound times).
"""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from collections import defaultdict

from careline import schemas
from careline.functions.values import NUMERIC_TEXT
from careline.operators import extract, hourly

UNITS = ["oz", "OZ", "lbs", " LBS ", "lb", "Deg. F", "?F", "deg F", "°F", "in", "Inch", "In ",
         "cm", "kg", "bpm", None, "mg"]
TEXTS = ["12", " 7.5 ", "-3", "1e2", "NaN", "n/a", "Error", "", "1d", "98.6", "0", "250", ".5"]
BASE = dt.datetime(2130, 3, 1)


def number(text):
    if text is None or not re.match(NUMERIC_TEXT, text):
        return None
    return float(text.strip())


def convert(text, unit):
    v = number(text)
    u = unit.lower() if unit is not None else None
    if u is None:
        return v, unit
    if "oz" in u:
        return (None if v is None else v / 16 * 0.45359237), "kg"
    if "lbs" in u:
        return (None if v is None else v * 0.45359237), "kg"
    if re.fullmatch(r".*deg.*f.*", u, re.S) or u == "?f":
        return (None if v is None else round((v - 32) * 5 / 9, 15)), "Deg C"
    if u == "in" or "inch" in u:
        return (None if v is None else v * 2.54), "cm"
    return v, unit


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)


def random_world(seed=7, stays=30, events=3000):
    rnd = random.Random(seed)
    stay_rows = []
    for i in range(stays):
        start = BASE + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 20))
        end = None if i % 13 == 0 else start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 5))
        stay_rows.append(dict(row_id=i, subject_id=i // 3, hadm_id=i // 2, icustay_id=1000 + i,
                              dbsource="carevue", first_careunit="MICU", last_careunit="MICU",
                              intime=start, outtime=end))
    chart_rows = []
    for e in range(events):
        s = rnd.choice(stay_rows)
        t = s["intime"] + dt.timedelta(minutes=rnd.randrange(-600, 60 * 24 * 6))
        if e % 50 == 0:
            t = s["intime"]
        if e % 51 == 0 and s["outtime"] is not None:
            t = s["outtime"]
        text = rnd.choice(TEXTS)
        chart_rows.append(dict(
            row_id=e, subject_id=s["subject_id"] + (e % 7 == 0), hadm_id=s["hadm_id"],
            icustay_id=None if e % 97 == 0 else (s["icustay_id"] if e % 89 else 999999),
            itemid=rnd.randrange(1, 6), charttime=t, value=text,
            valuenum=None if e % 23 == 0 else (float("nan") if text == "NaN" else 1.0),
            valueuom=rnd.choice(UNITS), error=rnd.choice([0, 1, None, 0, 0])))
    return stay_rows, chart_rows


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def test_conversion_matches_python(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(TEXTS), rnd.choice(UNITS)) for _ in range(500)]
    got = extract.normalize_units(
        spark.createDataFrame([(i, t, u) for i, (t, u) in enumerate(rows)],
                              "i long, value string, valueuom string")).orderBy("i").collect()
    for (text, unit), r in zip(rows, got):
        v, u = convert(text, unit)
        assert r["valueuom"] == u, (text, unit)
        assert close(r["value"], v), (text, unit, r["value"], v)


def test_stay_events_and_hourly_match_python(spark):
    stay_rows, chart_rows = random_world()
    stays = {s["icustay_id"]: s for s in stay_rows}
    expected = []
    for c in chart_rows:
        s = stays.get(c["icustay_id"])
        if s is None or s["outtime"] is None or c["error"] == 1 or c["valuenum"] is None:
            continue
        if not (s["intime"] <= c["charttime"] <= s["outtime"]):
            continue
        v, u = convert(c["value"], c["valueuom"])
        expected.append((c["subject_id"], s["hadm_id"], c["icustay_id"], c["charttime"],
                         c["itemid"], v, u))
    events = extract.stay_chart_events(frame(spark, schemas.CHARTEVENTS, chart_rows),
                                       frame(spark, schemas.ICUSTAYS, stay_rows))
    got = [tuple(r) for r in events.collect()]
    assert len(got) == len(expected)
    key = lambda r: (r[2], r[3], r[4], str(r[6]), str(r[5]))
    for a, b in zip(sorted(got, key=key), sorted(expected, key=key)):
        assert a[:5] == b[:5] and a[6] == b[6] and close(a[5], b[5])

    buckets = defaultdict(list)
    for r in expected:
        if r[5] is None or math.isnan(r[5]) or r[6] is None:
            continue
        start = r[3].replace(minute=0, second=0, microsecond=0)
        buckets[(r[0], r[1], r[2], r[4], r[6], start)].append(r[5])
    table = {(r["subject_id"], r["hadm_id"], r["icustay_id"], r["itemid"], r["valueuom"],
              r["charttime_start"]): r for r in hourly.hourly_measurements(events).collect()}
    assert table.keys() == buckets.keys()
    for k, values in buckets.items():
        r = table[k]
        assert r["charttime_end"] == k[5] + dt.timedelta(hours=1)
        assert r["value_count"] == len(values)
        assert close(r["value_sum"], math.fsum(values)) or math.isclose(
            r["value_sum"], math.fsum(values), rel_tol=1e-9)
        assert math.isclose(r["value_avg"], math.fsum(values) / len(values), rel_tol=1e-9,
                            abs_tol=1e-9)


def test_episode_starts_match_python(spark):
    stay_rows, _ = random_world(seed=11)
    rnd = random.Random(5)
    episodes = []
    for n in range(400):
        s = rnd.choice(stay_rows)
        start = s["intime"] + dt.timedelta(minutes=rnd.randrange(-120, 60 * 24 * 5))
        end = None if n % 17 == 0 else start + dt.timedelta(minutes=rnd.randrange(-30, 600))
        episodes.append(dict(icustay_id=s["icustay_id"], drug="vasopressor", vasonum=n,
                             starttime=start, endtime=end))
    stays = {s["icustay_id"]: s for s in stay_rows}
    counts = defaultdict(int)
    for e in episodes:
        s = stays[e["icustay_id"]]
        if s["outtime"] is None or e["endtime"] is None:
            continue
        if s["intime"] <= e["starttime"] <= s["outtime"] and s["intime"] <= e["endtime"] <= s["outtime"]:
            hour = e["starttime"].replace(minute=0, second=0, microsecond=0)
            counts[(s["subject_id"], s["hadm_id"], e["icustay_id"], hour)] += 1
    got = hourly.hourly_starts(extract.drug_episodes(
        frame(spark, schemas.DRUG_DURATIONS, episodes), frame(spark, schemas.ICUSTAYS, stay_rows),
        "vasopressor")).collect()
    assert {(r[0], r[1], r[2], r[3]): r[5] for r in got} == dict(counts)

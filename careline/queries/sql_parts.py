"""Shared fragments of the SQL statements (DuckDB dialect) that the queries are tested against.

Each query module states, beside its Spark code, a SQL text that computes the
same rows over the raw tables registered as views under their own names.
"""

from __future__ import annotations


def number_sql(col: str = "value") -> str:
    """Measurement text read as a double (outer spaces ignored, words null)."""
    return f"try_cast(trim({col}) AS DOUBLE)"


def converted_value_sql(value: str = "value", unit: str = "valueuom") -> str:
    """The metric value of ``value`` in unit ``unit``; first matching rule wins."""
    n = number_sql(value)
    u = f"lower({unit})"
    return (
        f"CASE WHEN {u} LIKE '%oz%' THEN {n} / 16 * 0.45359237 "
        f"WHEN {u} LIKE '%lbs%' THEN {n} * 0.45359237 "
        f"WHEN {u} LIKE '%deg%f%' OR {u} = '?f' THEN round(({n} - 32) * 5 / 9, 15) "
        f"WHEN {u} = 'in' OR {u} LIKE '%inch%' THEN {n} * 2.54 "
        f"ELSE {n} END"
    )


def converted_unit_sql(unit: str = "valueuom") -> str:
    """The metric unit for ``unit``; unmatched and null units unchanged."""
    u = f"lower({unit})"
    return (
        f"CASE WHEN {u} LIKE '%oz%' THEN 'kg' "
        f"WHEN {u} LIKE '%lbs%' THEN 'kg' "
        f"WHEN {u} LIKE '%deg%f%' OR {u} = '?f' THEN 'Deg C' "
        f"WHEN {u} = 'in' OR {u} LIKE '%inch%' THEN 'cm' "
        f"ELSE {unit} END"
    )


def is_converted_sql(unit: str = "valueuom") -> str:
    """True when some metric conversion applies to ``unit`` (false for null)."""
    u = f"lower({unit})"
    return (
        f"coalesce({u} LIKE '%oz%' OR {u} LIKE '%lbs%' OR {u} LIKE '%deg%f%' OR {u} = '?f' "
        f"OR {u} = 'in' OR {u} LIKE '%inch%', false)"
    )


STAY_CHART_EVENTS_CTE = f"""
SELECT c.subject_id, s.hadm_id, c.icustay_id, c.charttime, c.itemid,
       {converted_value_sql('c.value', 'c.valueuom')} AS value,
       {converted_unit_sql('c.valueuom')} AS valueuom
FROM chartevents c JOIN icustays s ON c.icustay_id = s.icustay_id
WHERE c.charttime BETWEEN s.intime AND s.outtime
  AND c.error IS DISTINCT FROM 1
  AND c.valuenum IS NOT NULL
"""

STAY_LAB_EVENTS_CTE = f"""
SELECT DISTINCT subject_id, hadm_id, icustay_id, charttime, itemid, value, valueuom, value_text
FROM (
  SELECT s.subject_id, s.hadm_id, s.icustay_id, l.charttime, l.itemid,
         {converted_value_sql('l.value', 'l.valueuom')} AS value,
         {converted_unit_sql('l.valueuom')} AS valueuom,
         CASE WHEN {is_converted_sql('l.valueuom')}
              THEN CAST({converted_value_sql('l.value', 'l.valueuom')} AS VARCHAR)
              ELSE l.value END AS value_text
  FROM labevents l JOIN icustays s ON l.hadm_id = s.hadm_id
  WHERE l.charttime BETWEEN s.intime - INTERVAL 6 HOUR AND s.outtime
    AND l.valuenum > 0 AND NOT isnan(l.valuenum)
)
"""

ITEM_RANGES_CTE = """
SELECT i.itemid, r.valid_low, r.valid_high, r.impute
FROM (SELECT label, max(itemid) AS itemid FROM d_items WHERE label IS NOT NULL GROUP BY label) i
JOIN variable_ranges r ON i.label = r.level2
"""


def imputed_sql(events_cte: str) -> str:
    """Rows of ``events_cte`` with NaN and out-of-range values replaced by the item's rule."""
    return f"""
SELECT e.subject_id, e.hadm_id, e.icustay_id, e.charttime, e.itemid,
       CASE WHEN r.itemid IS NOT NULL AND e.value IS NOT NULL
                 AND (isnan(e.value) OR e.value < r.valid_low OR e.value > r.valid_high)
            THEN r.impute ELSE e.value END AS value,
       e.valueuom
FROM ({events_cte}) e LEFT JOIN ({ITEM_RANGES_CTE}) r ON e.itemid = r.itemid
"""


def bucket_sql(events_sql: str, width: str = "1 hour") -> str:
    """Sum, mean and count per stay, item, unit and clock bucket of ``width``."""
    start = ("date_trunc('hour', charttime)" if width == "1 hour"
             else "CAST(CAST(charttime AS DATE) AS TIMESTAMP)")
    return f"""
SELECT subject_id, hadm_id, icustay_id, itemid, valueuom,
       {start} AS charttime_start,
       {start} + INTERVAL {width} AS charttime_end,
       sum(value) AS value_sum, avg(value) AS value_avg, CAST(count(*) AS BIGINT) AS value_count
FROM ({events_sql}) e
WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND icustay_id IS NOT NULL
  AND charttime IS NOT NULL AND itemid IS NOT NULL AND valueuom IS NOT NULL
  AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
"""


def episodes_sql(source: str, number_col: str, where: str = "TRUE") -> str:
    """Episodes of ``source`` lying wholly inside their stay."""
    return f"""
SELECT s.subject_id, s.hadm_id, d.icustay_id, d.{number_col}, d.starttime, d.endtime
FROM {source} d JOIN icustays s ON d.icustay_id = s.icustay_id
WHERE {where}
  AND d.starttime BETWEEN s.intime AND s.outtime
  AND d.endtime BETWEEN s.intime AND s.outtime
"""


def hourly_starts_sql(episodes: str, number_col: str) -> str:
    """Episodes of ``episodes`` starting per stay and clock hour, complete rows only."""
    return f"""
SELECT subject_id, hadm_id, icustay_id,
       date_trunc('hour', starttime) AS windowstart,
       date_trunc('hour', starttime) + INTERVAL 1 HOUR AS windowend,
       CAST(count({number_col}) AS BIGINT) AS intervention_count
FROM ({episodes}) e
WHERE subject_id IS NOT NULL AND hadm_id IS NOT NULL AND icustay_id IS NOT NULL
  AND {number_col} IS NOT NULL AND starttime IS NOT NULL AND endtime IS NOT NULL
GROUP BY ALL
"""


PATIENT_STATIC_CTE = """
SELECT s.subject_id, s.hadm_id, s.icustay_id, p.dob, p.gender, a.admittime, a.dischtime,
       s.intime, s.outtime, a.admission_type, a.insurance, s.first_careunit,
       CAST(date_sub('year', p.dob, a.admittime) AS DOUBLE) AS age,
       least(CAST(date_sub('year', p.dob, a.admittime) AS DOUBLE), 90.0) AS age_adjusted,
       CAST(date_sub('hour', s.intime, s.outtime) AS BIGINT) AS icudur,
       s.visit
FROM (SELECT *, CAST(dense_rank() OVER (PARTITION BY subject_id ORDER BY intime) AS BIGINT) AS visit
      FROM icustays) s
JOIN admissions a ON s.hadm_id = a.hadm_id
JOIN patients p ON s.subject_id = p.subject_id
"""

COHORT_CTE = f"""
SELECT * FROM ({PATIENT_STATIC_CTE})
WHERE icudur BETWEEN 12 AND 240 AND visit = 1 AND age >= 15
"""

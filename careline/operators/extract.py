"""Extraction: attach raw events, notes, diagnoses and treatment episodes to ICU stays.

Each function takes DataFrames and returns a lazy DataFrame.  Stay joins are
equi-joins on a stay or admission id with a time-range residual, so the planner
uses a hash or sort-merge join (broadcasting the stay table only when its
measured size allows) and never a nested loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careline.functions.values import METRIC_RULES, UnitRule, convert_units, text_to_double

EVENT_COLUMNS = ["subject_id", "hadm_id", "icustay_id", "charttime", "itemid", "value", "valueuom"]

# How far before the ICU admission a laboratory result still belongs to the stay.
LAB_LOOKBACK = "6 hours"

# Treatment series stored in the drug duration table, one per 'drug' value.
DRUG_SERIES = (
    "adenosine", "dobutamine", "dopamine", "epinephrine", "milrinone",
    "norepinephrine", "phenylephrine", "vasopressin", "vasopressor",
)


def _stays(icustays: DataFrame, *cols: str) -> DataFrame:
    return icustays.select(*cols)


def normalize_units(events: DataFrame, rules: tuple[UnitRule, ...] = METRIC_RULES) -> DataFrame:
    """Every event row with ``value`` read as a double and converted to metric units.

    Keeps every input row (repeats included) and replaces the text ``value`` and
    ``valueuom`` by the converted double and unit; other columns pass through.
    """
    return convert_units(events, "value", "valueuom", rules)


def valid_chart_row() -> Column:
    """Chart rows not marked in error (null ``error`` kept) that carry a number."""
    return ~F.col("error").eqNullSafe(1) & F.col("valuenum").isNotNull()


def chart_rows_in_stays(chartevents: DataFrame, icustays: DataFrame) -> DataFrame:
    """Valid chart rows inside their ICU stay, before unit conversion.

    A row is kept when its ``icustay_id`` names a stay with
    ``intime <= charttime <= outtime`` (both inclusive; a null ``outtime`` matches
    nothing), ``error`` is not 1 and ``valuenum`` is not null.  ``subject_id``
    comes from the event and ``hadm_id`` from the stay; ``value`` is still text.
    """
    ev = chartevents.where(valid_chart_row()).select(
        "subject_id", "icustay_id", "charttime", "itemid", "value", "valueuom"
    )
    st = _stays(icustays, "icustay_id", "hadm_id", "intime", "outtime")
    joined = ev.join(
        st,
        (ev["icustay_id"] == st["icustay_id"])
        & ev["charttime"].between(st["intime"], st["outtime"]),
        "inner",
    )
    return joined.select(
        ev["subject_id"], st["hadm_id"], ev["icustay_id"], ev["charttime"], ev["itemid"],
        ev["value"], ev["valueuom"],
    )


def stay_chart_events(chartevents: DataFrame, icustays: DataFrame,
                      rules: tuple[UnitRule, ...] = METRIC_RULES) -> DataFrame:
    """Valid chart measurements inside their ICU stay, in metric units.

    See :func:`chart_rows_in_stays` for the stay filter; ``value`` becomes the
    converted double and ``valueuom`` the converted unit.
    """
    return normalize_units(chart_rows_in_stays(chartevents, icustays), rules)


def _lab_window_join(labevents: DataFrame, icustays: DataFrame, lookback: str) -> DataFrame:
    st = _stays(icustays, "subject_id", "hadm_id", "icustay_id", "intime", "outtime")
    lab = labevents.select("row_id", "hadm_id", "charttime", "itemid", "value", "valuenum", "valueuom")
    return lab.join(
        st,
        (lab["hadm_id"] == st["hadm_id"])
        & lab["charttime"].between(st["intime"] - F.expr(f"INTERVAL {lookback}"), st["outtime"]),
        "inner",
    ).select(
        st["subject_id"], st["hadm_id"], st["icustay_id"], lab["charttime"], lab["itemid"],
        lab["value"], lab["valuenum"], lab["valueuom"],
    )


def lab_rows_in_stays(labevents: DataFrame, icustays: DataFrame,
                      lookback: str = LAB_LOOKBACK) -> DataFrame:
    """Positive lab rows joined to every stay window of their admission, before conversion
    and before repeats are removed."""
    positive = labevents.where(positive_number(F.col("valuenum")))
    return _lab_window_join(positive, icustays, lookback).drop("valuenum")


def positive_number(valuenum: Column) -> Column:
    """True for a numeric result above zero; null, NaN, zero and negatives are false."""
    return F.coalesce((valuenum > 0) & ~F.isnan(valuenum), F.lit(False))


def stay_lab_events(labevents: DataFrame, icustays: DataFrame, lookback: str = LAB_LOOKBACK,
                    rules: tuple[UnitRule, ...] = METRIC_RULES) -> DataFrame:
    """Positive lab results of each stay's admission, from ``lookback`` before the stay to its end.

    A result joins every stay of its admission whose window
    ``[intime - lookback, outtime]`` holds its time, so it can land in two stays;
    all three ids come from the stay.  Values are converted as chart values.
    Repeats collapse: rows equal in ids, time, item, unit and value text become
    one, where the text is the raw text of unconverted rows and the converted
    number otherwise (``7`` and ``7.0`` stay two rows).
    """
    positive = labevents.where(positive_number(F.col("valuenum")))
    rows = convert_units(_lab_window_join(positive, icustays, lookback), rules=rules,
                         text_key="value_text")
    keys = ["subject_id", "hadm_id", "icustay_id", "charttime", "itemid", "valueuom", "value_text"]
    # The converted value is a function of (unit, value_text) within a group, so
    # any row of the group carries the right number.
    return (
        rows.groupBy(*keys)
        .agg(F.first("value").alias("value"))
        .select(*EVENT_COLUMNS)
    )


def stay_notes(noteevents: DataFrame, icustays: DataFrame, first_hours: int | None = None) -> DataFrame:
    """Free-text notes attached to every ICU stay of their admission.

    A note with null ``iserror`` joins each stay of its admission when its date
    (at midnight) is not after ``intime`` or its ``charttime`` is not after
    ``outtime``.  There is no lower bound, so an early note attaches to every
    later stay.  With ``first_hours``, notes charted more than that many hours after
    ``intime`` are left out.  Note text passes through unchanged.
    """
    notes = noteevents.where(F.col("iserror").isNull()).select(
        "subject_id", "hadm_id", "chartdate", "charttime", "category", "description", "text"
    )
    st = _stays(icustays, "hadm_id", "icustay_id", "intime", "outtime")
    in_time = F.lit(True) if first_hours is None else (
        notes["charttime"].isNull() | (notes["charttime"] <= st["intime"] + F.make_dt_interval(hours=F.lit(first_hours))))
    joined = notes.join(
        st,
        (notes["hadm_id"] == st["hadm_id"])
        & (
            (notes["chartdate"].cast("timestamp_ntz") <= st["intime"])
            | (notes["charttime"] <= st["outtime"])
        )
        & in_time,
        "inner",
    )
    return joined.select(
        notes["subject_id"], notes["hadm_id"], st["icustay_id"], notes["chartdate"],
        notes["charttime"], notes["category"], notes["description"], notes["text"],
    )


def diagnosis_codes(diagnoses: DataFrame, icustays: DataFrame,
                    ccs: DataFrame | None = None) -> DataFrame:
    """Diagnosis codes of each ICU stay, ordered by coding priority.

    Diagnoses with null ``seq_num`` are dropped.  When ``ccs`` is given, a code it
    lists k times appears k times (a left join that adds no column).  The list is
    built once per admission and then attached to each of its stays, so the
    aggregation shuffles diagnoses rather than diagnoses times stays.  Order is
    ascending ``seq_num``, ties by code with null first; null codes stay.
    """
    diag = diagnoses.where(F.col("seq_num").isNotNull()).select(
        "subject_id", "hadm_id", "seq_num", "icd9_code"
    )
    if ccs is not None:
        diag = diag.join(ccs.select("icd9_code"), "icd9_code", "left")
    per_admission = diag.groupBy("hadm_id", "subject_id").agg(
        F.sort_array(F.collect_list(F.struct("seq_num", "icd9_code")))
        .getField("icd9_code").alias("icd9_codes")
    )
    st = _stays(icustays, "icustay_id", "hadm_id", "subject_id")
    return st.join(per_admission, ["hadm_id", "subject_id"], "inner").select(
        "icustay_id", "subject_id", "hadm_id", "icd9_codes"
    )


def item_dictionary(d_items: DataFrame) -> DataFrame:
    """Item lookup: item id to label and metadata, exactly as stored."""
    return d_items.select("itemid", "label", "dbsource", "linksto", "category", "unitname")


def contained(start: Column, end: Column, lo: Column, hi: Column) -> Column:
    """True when both ``start`` and ``end`` lie in ``[lo, hi]``; false when any is null."""
    return F.coalesce(start.between(lo, hi) & end.between(lo, hi), F.lit(False))


def stay_episodes(durations: DataFrame, icustays: DataFrame, number_col: str = "vasonum",
                  keep: list[str] | None = None) -> DataFrame:
    """Treatment episodes that lie wholly inside their ICU stay.

    Joined on ``icustay_id``; an episode is kept only when both ``starttime`` and
    ``endtime`` lie in ``[intime, outtime]`` (inclusive).  Episodes crossing a
    bound are dropped, not clipped; a null end or open stay drops it.  ``keep``
    names extra episode columns to carry (for example ``drug``).
    """
    extra = keep or []
    ep = durations.select("icustay_id", number_col, "starttime", "endtime", *extra)
    st = _stays(icustays, "icustay_id", "subject_id", "hadm_id", "intime", "outtime")
    joined = ep.join(
        st,
        (ep["icustay_id"] == st["icustay_id"])
        & contained(ep["starttime"], ep["endtime"], st["intime"], st["outtime"]),
        "inner",
    )
    return joined.select(
        *[ep[c] for c in extra], st["subject_id"], st["hadm_id"], ep["icustay_id"],
        ep[number_col], ep["starttime"], ep["endtime"],
    )


def stay_diagnosis_groups(diagnoses: DataFrame, icustays: DataFrame, ccs_dx: DataFrame) -> DataFrame:
    """Diagnosis groups of each stay: distinct codes in the group and their lowest ``seq_num``.

    Codes match the group table exactly.  A code of several groups counts in each; repeated
    rows on either side change nothing.  Groups are formed per admission, then attached to
    its stays.
    """
    codes = diagnoses.where(F.col("seq_num").isNotNull()).groupBy("hadm_id", "subject_id", "icd9_code") \
        .agg(F.min("seq_num").alias("seq_num"))
    groups = ccs_dx.select("icd9_code", "ccs_matched_id", "ccs_group").distinct()
    of_admission = codes.join(groups, "icd9_code").groupBy("hadm_id", "subject_id", "ccs_matched_id", "ccs_group") \
        .agg(F.count(F.lit(1)).alias("codes"), F.min("seq_num").alias("first_seq_num"))
    stays = icustays.select("hadm_id", "subject_id", "icustay_id").distinct()
    return of_admission.join(stays, ["hadm_id", "subject_id"]).select(
        "icustay_id", "ccs_matched_id", "ccs_group", "codes", "first_seq_num")


def drug_episodes(drug_durations: DataFrame, icustays: DataFrame, drug: str) -> DataFrame:
    """Episodes of one drug series (exact ``drug`` text) that lie inside their stay."""
    return stay_episodes(drug_durations.where(F.col("drug") == drug), icustays, "vasonum")


def ventilation_episodes(ventilation_durations: DataFrame, icustays: DataFrame) -> DataFrame:
    """Ventilation episodes inside their stay; ``ventnum`` is kept for counting."""
    return stay_episodes(ventilation_durations, icustays, "ventnum")


def typed_events(events: DataFrame) -> DataFrame:
    """A stored event table bound to the event record: ids as long, ``charttime`` as
    ``timestamp_ntz``, ``value`` as double and ``valueuom`` as text.

    Tables written by other tools may carry times and values as text, and
    column names in any case: times that do not parse and values that are not
    numbers become null instead of failing the job.  Columns already of the
    right type pass through unchanged.
    """
    fields = {f.name.lower(): (f.name, f.dataType.simpleString()) for f in events.schema.fields}
    missing = [c for c in EVENT_COLUMNS if c not in fields]
    if missing:
        raise ValueError(f"event table lacks column(s): {', '.join(missing)}")

    def cast(name: str, target: str) -> Column:
        source, dtype = fields[name]
        col = F.col(f"`{source}`")
        if dtype == target:
            return col.alias(name)
        if name == "value" and dtype == "string":
            return text_to_double(col).alias(name)
        return col.try_cast(target).alias(name)

    return events.select(
        cast("subject_id", "bigint"), cast("hadm_id", "bigint"), cast("icustay_id", "bigint"),
        cast("charttime", "timestamp_ntz"), cast("itemid", "bigint"), cast("value", "double"),
        cast("valueuom", "string"),
    )

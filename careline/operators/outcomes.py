"""What became of the cohort's stays: outcomes, expected mortality, and how the cohort came about."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careline.operators import cohort as cohort_ops
from careline.operators.hourly import STAY_KEYS
from careline.operators.panel import VITAL_SIGNS

READMISSION_HOURS = 30 * 24

# Hours of the first day, and the weight of the squared coefficients in the fit.
FIRST_HOURS = 24
PENALTY = 0.05
TOLERANCE, MAX_STEPS = 1e-10, 100


def stay_outcomes(stays: DataFrame, admissions: DataFrame, readmission_hours: int = READMISSION_HOURS) -> DataFrame:
    """Death in the ICU, death in hospital and early readmission of each stay; none is ever null.

    ``stays`` are static records.  A readmission is any other admission of the patient that
    begins from the discharge to ``readmission_hours`` after it, both included.
    """
    own = admissions.select("hadm_id", "deathtime", "hospital_expire_flag")
    # A patient's admissions are few, so they travel as one array to the patient's stays.
    all_of = admissions.groupBy("subject_id").agg(F.collect_list(F.struct("hadm_id", "admittime")).alias("admissions"))
    latest = F.col("dischtime") + F.make_dt_interval(hours=F.lit(readmission_hours))
    again = F.exists("admissions", lambda a: (a["hadm_id"] != F.col("hadm_id")) & a["admittime"].between(F.col("dischtime"), latest))
    known = lambda c: F.coalesce(c, F.lit(False))
    return stays.join(own, "hadm_id", "left").join(all_of, "subject_id", "left").select(
        *STAY_KEYS, known(F.col("deathtime").between(F.col("intime"), F.col("outtime"))).alias("died_in_icu"),
        known(F.col("hospital_expire_flag") == 1).alias("died_in_hospital"), known(again).alias("readmitted_30d"))


def attrition(static: DataFrame, min_age: int = cohort_ops.MIN_AGE, visit: int = cohort_ops.VISIT,
              min_icu_hours: int = cohort_ops.MIN_ICU_HOURS, max_icu_hours: int = cohort_ops.MAX_ICU_HOURS) -> DataFrame:
    """Stays and patients that remain after each criterion of the cohort, in four rows.

    Stays are counted per patient first, so one pass gives both numbers for all steps.
    """
    criteria: list[tuple[str, Column]] = [
        ("all ICU stays", F.lit(True)),
        (f"age at least {min_age}", F.col("age") >= min_age),
        (f"ICU visit number {visit}", F.col("visit") == visit),
        (f"ICU stay of {min_icu_hours} to {max_icu_hours} hours", F.col("icudur").between(min_icu_hours, max_icu_hours)),
    ]
    counts, passed = [], F.lit(True)
    for step, (_, criterion) in enumerate(criteria):
        passed = passed & F.coalesce(criterion, F.lit(False))
        counts.append(F.count_if(passed).alias(f"stays_{step}"))
    totals = static.groupBy("subject_id").agg(*counts).agg(*[
        F.struct(F.coalesce(F.sum(f"stays_{k}"), F.lit(0)).alias("stays"), F.count_if(F.col(f"stays_{k}") > 0).alias("patients"))
        .alias(f"step_{k}") for k in range(len(criteria))])
    rows = [F.struct(F.lit(k + 1).alias("step"), F.lit(text).alias("criterion"), F.col(f"step_{k}.stays").alias("stays"),
                     F.col(f"step_{k}.patients").alias("patients"),
                     (F.col(f"step_{max(k - 1, 0)}.stays") - F.col(f"step_{k}.stays")).alias("excluded"))
            for k, (text, _) in enumerate(criteria)]
    return totals.select(F.inline(F.array(*rows)))


def first_day_features(stays: DataFrame, panel: DataFrame, admissions: DataFrame) -> DataFrame:
    """Per stay its outcome ``died``, its age and the mean of each vital sign's hourly values on the first day."""
    day = panel.where(F.col("hour") < FIRST_HOURS).groupBy("icustay_id").agg(*[F.avg(s).alias(s) for s in VITAL_SIGNS])
    outcome = admissions.select("hadm_id", F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False)).alias("died"))
    return stays.select(*STAY_KEYS, F.col("age_adjusted").alias("age")).join(outcome, "hadm_id").join(day, "icustay_id", "left")


def standardised(rows: DataFrame, features: list[str]) -> DataFrame:
    """Each feature less its mean, in sample standard deviations; 0 where it is missing or does not vary."""
    found = rows.agg(*[F.struct(F.mean(f).alias("mean"), F.stddev_samp(f).alias("sd")).alias(f) for f in features]).first()
    return rows.withColumns({
        f: F.coalesce((F.col(f) - found[f]["mean"]) / found[f]["sd"], F.lit(0.0)) if found[f]["sd"] else F.lit(0.0)
        for f in features})


def _linear(features: list[str], weights: np.ndarray) -> Column:
    return sum((F.col(f) * float(w) for f, w in zip(features, weights[1:])), F.lit(float(weights[0])))


def fit_logistic(rows: DataFrame, features: list[str], outcome: str, penalty: float = PENALTY) -> np.ndarray | None:
    """Intercept and weights that minimise the mean log loss plus ``penalty`` times the sum of squared weights.

    Each Newton step is one aggregation of the rows into the loss, its gradient and its
    curvature: a fixed, small number of sums.  A step that raises the loss is halved.  None if
    all rows have the same outcome, for which there is no minimum.
    """
    share = rows.agg(F.avg(F.col(outcome).cast("double"))).first()[0]
    if share is None or share in (0.0, 1.0):
        return None
    size = len(features) + 1
    x = [F.lit(1.0), *[F.col(f) for f in features]]
    ridge = np.diag([0.0, *[2 * penalty] * len(features)])
    y = F.col(outcome).cast("double")

    def sums(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        score = _linear(features, weights)
        scored = rows.withColumns({"_p": 1 / (1 + F.exp(-score)), "_s": score})
        loss = F.greatest(F.col("_s"), F.lit(0.0)) + F.log1p(F.exp(-F.abs("_s"))) - y * F.col("_s")
        found = scored.agg(F.avg(loss), *[F.avg((F.col("_p") - y) * a) for a in x],
                           *[F.avg(F.col("_p") * (1 - F.col("_p")) * x[i] * x[j]) for i in range(size) for j in range(i, size)]).first()
        curve = np.zeros((size, size))
        curve[np.triu_indices(size)] = found[size + 1:]
        curve = curve + np.triu(curve, 1).T
        return (found[0] + penalty * float(weights[1:] @ weights[1:]), np.array(found[1:size + 1]) + ridge @ weights, curve + ridge)

    weights = np.array([np.log(share / (1 - share)), *[0.0] * len(features)])
    loss, slope, curve = sums(weights)
    for _ in range(MAX_STEPS):
        if np.abs(slope).max() < TOLERANCE:
            break
        step = np.linalg.solve(curve, slope)
        after = sums(weights - step)
        while after[0] > loss + 1e-12:
            step = step / 2
            after = sums(weights - step)
        weights, (loss, slope, curve) = weights - step, after
    return weights


def mortality_risk(rows: DataFrame, features: list[str], outcome: str = "died") -> DataFrame:
    """``rows`` with ``risk``, the probability of the outcome under one model fitted to all of them.

    The rows are read once for every Newton step, so pass stored ones.
    """
    ready = standardised(rows, features)
    weights = fit_logistic(ready, features, outcome)
    if weights is None:
        return rows.withColumn("risk", F.col(outcome).cast("double"))
    return ready.withColumn("risk", 1 / (1 + F.exp(-_linear(features, weights))))

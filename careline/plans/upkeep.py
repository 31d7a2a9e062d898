"""Keeping stored derived tables current as raw rows arrive in batches.

* Hourly measurement and start-count tables are additive: each batch adds its
  own sums and counts to the hours it touches, so late rows (charted long before
  they are stored) still land in their own hour.  Tables are partitioned by the
  bucket's month and only touched months are rewritten.
* The static stay table is keyed: a batch of patients, admissions or stays
  replaces the static rows of every subject it touches, recomputing their visit
  ranks from the accumulated source rows.  Tables are partitioned by a hash
  bucket of the subject, and only touched buckets are rewritten.

Every step goes through :func:`careline.plans.incremental.apply_batch`, so
reapplying a batch after a failure changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careline.operators import cleaning, cohort, extract, hourly
from careline.plans.incremental import add_batch, apply_batch, read_table, replace_by_key

BUCKET_MONTH = "bucket_month"
SUBJECT_BUCKET = "subject_bucket"
# Hash buckets of subjects for keyed tables: the unit a batch rewrites.
SUBJECT_BUCKETS = 64

HOURLY_KEYS = [*hourly.MEASUREMENT_KEYS, "charttime_start", "charttime_end"]
STARTS_KEYS = [*hourly.STAY_KEYS, "windowstart", "windowend"]

_STAY = "subject_id bigint, hadm_id bigint, icustay_id bigint"
HOURLY = (f"{_STAY}, itemid bigint, valueuom string, charttime_start timestamp_ntz, charttime_end timestamp_ntz, "
          "value_sum double, value_avg double, value_count bigint")
STARTS = f"{_STAY}, windowstart timestamp_ntz, windowend timestamp_ntz, intervention_count bigint"


# ---------------------------------------------------------------- hourly measurements


def merge_hourly_batch(spark: SparkSession, table_path: str, chart_batch: DataFrame,
                       icustays: DataFrame, ranges: DataFrame, batch_id: int) -> bool:
    """Add one batch of raw chart rows to the stored hourly measurement table.

    The batch goes through the stay filter, unit conversion and cleaning, and its
    values are added to the stored hours.
    Returns False when the batch had already been applied.
    """
    events = cleaning.impute_outliers(extract.stay_chart_events(chart_batch, icustays), ranges)
    return merge_events_batch(spark, table_path, events, batch_id)


def merge_events_batch(spark: SparkSession, table_path: str, events: DataFrame,
                       batch_id: int) -> bool:
    """Add one batch of stay events (already scoped, converted and cleaned as wanted) to a
    stored hourly table: sums and counts per key and hour are added to the stored hours."""
    values = hourly.bucket_values(events).withColumn(BUCKET_MONTH, F.trunc("charttime_start", "month"))
    return add_batch(spark, table_path, batch_id, BUCKET_MONTH, HOURLY_KEYS, ["value_sum", "value_count"], values)


def hourly_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored hourly measurement table, with means, in the published columns; empty before any row."""
    stored = read_table(spark, table_path)
    if stored is None:
        return spark.createDataFrame([], HOURLY)
    return hourly.finish_buckets(stored)


# ---------------------------------------------------------------- hourly treatment starts


def merge_starts_batch(spark: SparkSession, table_path: str, episodes_batch: DataFrame,
                       icustays: DataFrame, number_col: str, batch_id: int) -> bool:
    """Add one batch of raw episodes (drug or ventilation) to a stored hourly start table.

    ``episodes_batch`` must already hold only the series to count (for example
    the vasopressor rows of the drug table).
    """
    episodes = extract.stay_episodes(episodes_batch, icustays, number_col)
    partials = hourly.hourly_starts(episodes, number_col).withColumn(
        BUCKET_MONTH, F.trunc("windowstart", "month"))
    return add_batch(spark, table_path, batch_id, BUCKET_MONTH, STARTS_KEYS, ["intervention_count"], partials)


def starts_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored hourly start counts, in the published columns; empty before any row."""
    stored = read_table(spark, table_path)
    if stored is None:
        return spark.createDataFrame([], STARTS)
    return stored.select(*STARTS_KEYS, F.col("intervention_count").cast("long"))


# ---------------------------------------------------------------- static stay table


def _subject_bucket(buckets: int):
    return F.pmod(F.xxhash64("subject_id"), F.lit(buckets)).cast("int")


def upsert_static_batch(spark: SparkSession, store_path: str, patients: DataFrame,
                        admissions: DataFrame, icustays: DataFrame, batch_id: int,
                        buckets: int = SUBJECT_BUCKETS) -> None:
    """Apply one batch of new or changed patients, admissions and stays to the static table.

    The source rows are first upserted by key into stored copies of the three
    source tables (``<store>/sources/...``).  Then every subject named by the
    batch gets all its static rows recomputed from those copies, so changed
    rows are replaced, new stays inserted, and visit ranks of the subject's
    other stays follow.  Any of the three inputs may be empty.
    """
    bucket = _subject_bucket(buckets)
    sources = {
        "patients": (patients, ["subject_id"]),
        "admissions": (admissions, ["hadm_id"]),
        "icustays": (icustays, ["icustay_id"]),
    }
    for name, (rows, key) in sources.items():
        apply_batch(spark, f"{store_path}/sources/{name}", batch_id, SUBJECT_BUCKET,
                    replace_by_key(key, SUBJECT_BUCKET, rows.withColumn(SUBJECT_BUCKET, bucket)))

    def stored(name: str) -> DataFrame:
        table = read_table(spark, f"{store_path}/sources/{name}")
        if table is None:
            # Nothing of this source has arrived yet: an empty copy with its columns.
            rows = sources[name][0]
            table = rows.withColumn(SUBJECT_BUCKET, bucket).where(F.lit(False))
        return table

    # Subjects whose static rows can change: those named by the batch, those with a
    # stay on an admission the batch changes (an admission's own subject need not be
    # its stays' subject in dirty data), and those that held a changed stay until now.
    # The static table still shows the latter, as it is written last.
    static_now = read_table(spark, f"{store_path}/patient_static")
    held = icustays.select("subject_id") if static_now is None else static_now.join(
        icustays.select("icustay_id"), "icustay_id", "left_semi").select("subject_id")
    stays_all = stored("icustays").drop(SUBJECT_BUCKET)
    subjects = (patients.select("subject_id")
                .unionByName(admissions.select("subject_id"))
                .unionByName(icustays.select("subject_id"))
                .unionByName(stays_all.join(admissions.select("hadm_id"), "hadm_id", "left_semi")
                             .select("subject_id"))
                .unionByName(held)
                .where(F.col("subject_id").isNotNull()).distinct())
    stays = stays_all.join(subjects, "subject_id", "left_semi")
    adm = stored("admissions").drop(SUBJECT_BUCKET).join(
        stays.select("hadm_id"), "hadm_id", "left_semi")
    # Patients are keyed by subject, so only the buckets of these subjects are read.
    touched = subjects.select(bucket.alias(SUBJECT_BUCKET)).distinct()
    pat = stored("patients").join(touched, SUBJECT_BUCKET, "left_semi").drop(SUBJECT_BUCKET)
    static = cohort.patient_static(stays, adm, pat)
    apply_batch(spark, f"{store_path}/patient_static", batch_id, SUBJECT_BUCKET,
                replace_by_key(["subject_id"], SUBJECT_BUCKET, static.withColumn(SUBJECT_BUCKET, bucket),
                               replaced_keys=subjects))


def static_table(spark: SparkSession, store_path: str) -> DataFrame:
    """The stored static stay table, in the published columns."""
    stored = read_table(spark, f"{store_path}/patient_static")
    if stored is None:
        raise FileNotFoundError(f"no static table stored at {store_path}")
    return stored.select(*cohort.STATIC_COLUMNS)

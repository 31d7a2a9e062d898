"""From raw documents to a training mix, one stored stage after the other.

Each stage takes what the one before it kept.  Its result is written as Parquet under the
session's storage root and read back, so a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careline.llm import decontamination, host_rules, mixing, near_duplicates, personal_data
from careline.llm.queries import table
from careline.sources.files import new_run_dir


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if there is such a column, counted anew."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pass_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the rules on their own text and on their source."""
    return host_rules.drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    return decontamination.drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    return _measured(personal_data.redact(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: a row for each pass over a document, numbered by ``epoch``."""
    return _measured(mixing.mixed_documents(docs))


STAGES = [
    ("quality_rules", pass_quality_rules),
    ("near_duplicates", keep_one_copy),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the stored mix."""
    docs = table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}_{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

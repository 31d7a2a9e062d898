"""Reading plausibility rules from a CSV file with a header, or from any Spark table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careline import schemas
from careline.sources.tables import read_table


def read_range_rules(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """The rule table at ``path`` with its declared schema (label text, five double bounds).

    CSV files are read with a header row and the declared column types, without
    schema inference; labels keep their spaces (a trailing space is part of the
    label) and bound text that is not a number becomes null.  The format is
    taken from the file extension unless ``fmt`` is given.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return read_table(spark, path, schemas.VARIABLE_RANGES, "csv", check_columns=False,
                          header="true", enforceSchema="false", mode="PERMISSIVE",
                          quote='"', escape='"', ignoreLeadingWhiteSpace="false",
                          ignoreTrailingWhiteSpace="false")
    return read_table(spark, path, schemas.VARIABLE_RANGES, fmt, check_columns=False)

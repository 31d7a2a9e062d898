"""Stored derived tables in any Spark format, described by place, format and options."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careline.functions.values import text_to_double
from careline.sources.tables import MissingColumnError

# Formats whose files name a column only where it has a value.
NAMES_ONLY_VALUES = ("json", "xml")


@dataclass(frozen=True)
class StoredTable:
    """Where one stored table lies and how Spark reads it."""

    path: str
    fmt: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The table bound to ``schema``.

        Columns are matched by name, in any case and order.  Text that is no number or no
        time becomes null where ``schema`` wants one.  A column that the files lack raises
        MissingColumnError, except in formats that leave out columns without values.
        """
        # Without types guessed from JSON, its numbers reach the columns as they were written.
        df = spark.read.format(self.fmt).options(**{"primitivesAsString": "true", **self.options}).load(self.path)
        found = {f.name.lower(): f for f in df.schema.fields}
        missing = [f.name for f in schema.fields if f.name.lower() not in found]
        if missing and self.fmt.lower() not in NAMES_ONLY_VALUES:
            raise MissingColumnError(f"{self.path} lacks column(s): {', '.join(missing)}")
        return df.select(*[_typed(found.get(f.name.lower()), f.dataType).alias(f.name) for f in schema.fields])


def _typed(source: T.StructField | None, target: T.DataType):
    if source is None:
        return F.lit(None).cast(target)
    column = F.col(f"`{source.name}`")
    if isinstance(source.dataType, T.StringType) and isinstance(target, T.DoubleType):
        return text_to_double(column)
    return column if source.dataType == target else column.try_cast(target)

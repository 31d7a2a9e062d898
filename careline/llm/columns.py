"""Small column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careline.sources.files import storage_root

#: A word is a maximal run of characters other than these: space, tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fresh(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` stored in the session's checkpoint folder and read from there.

    A session without such a folder gets one under its storage root first.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(f"{storage_root(df.sparkSession)}/checkpoints")
    return df.checkpoint()


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z, and only those, in lower case."""
    return F.translate(text, _UPPER, _UPPER.lower())


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def row_hash(df: DataFrame) -> Column:
    """A hash of a row's plain columns, to deal rows out evenly and alike in every run."""
    plain = [F.col(f"`{f.name}`") for f in df.schema.fields
             if not isinstance(f.dataType, (T.MapType, T.ArrayType, T.StructType, T.VariantType))]
    return F.xxhash64(*plain) if plain else F.lit(0).cast("bigint")

"""Reading raw tables with declared schemas.

A table is addressed by a folder and a name; by default the data lives at
``<folder>/<name>.parquet`` (a file or a folder of part files).  Any Spark file
format works through ``fmt``.  Reads are lazy: nothing is scanned until an
action runs, so filters and column selections made later reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from careline import schemas


class MissingColumnError(ValueError):
    """A table lacks a column that a job needs."""


# Default file name of a table in its folder; use "{name}" for tables stored as
# folders without an extension.
NAME_PATTERN = "{name}.{fmt}"


def table_path(tables_dir: str, name: str, fmt: str = "parquet",
               pattern: str = NAME_PATTERN) -> str:
    """Location of table ``name`` under ``tables_dir``."""
    return os.path.join(tables_dir, pattern.format(name=name, fmt=fmt))


def conform(df: DataFrame, schema: T.StructType, required: list[str] | None = None,
            table: str = "table") -> DataFrame:
    """Bind ``df`` to ``schema``: check required columns, cast, and order columns.

    Column names match case-insensitively.  A declared column that is absent
    becomes a typed null, unless it is listed in ``required`` (all declared
    columns when ``required`` is None), in which case MissingColumnError is raised.
    """
    present = {c.lower(): c for c in df.columns}
    needed = [f.name for f in schema.fields] if required is None else required
    missing = [c for c in needed if c.lower() not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks required column(s): {', '.join(missing)}")
    cols: list[Column] = []
    for field in schema.fields:
        src = present.get(field.name.lower())
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif df.schema[src].dataType == field.dataType:
            cols.append(F.col(src).alias(field.name))
        else:
            cols.append(F.col(src).try_cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None,
               fmt: str = "parquet", required: list[str] | None = None,
               table: str | None = None, check_columns: bool = True,
               **options: str) -> DataFrame:
    """Read one table, bound to ``schema`` when given.

    With ``check_columns`` the file's own schema is read first and checked (see
    :func:`conform`), which costs one small job per table.  Without it the
    declared schema is handed to the reader directly: no schema inference runs,
    and a declared column the files lack reads as null.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is None:
        return reader.load(path)
    if not check_columns:
        return reader.schema(schema).load(path)
    return conform(reader.load(path), schema, required, table or path)


class Tables:
    """The raw tables of one data set, read lazily with their declared schemas.

    ``Tables(spark, folder)["chartevents"]`` reads ``<folder>/chartevents.parquet``
    (``pattern="{name}"`` reads ``<folder>/chartevents``) with its declared schema.  When ``required`` is given (a table name mapped to
    the columns that must exist), each table's own schema is checked first and a
    missing required column raises :class:`MissingColumnError`.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, fmt: str = "parquet",
                 required: dict[str, list[str]] | None = None, pattern: str = NAME_PATTERN,
                 **options: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.fmt = fmt
        self.required = required
        self.pattern = pattern
        self.options = options
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Location of table ``name``."""
        return table_path(self.tables_dir, name, self.fmt, self.pattern)

    def register_views(self, names: list[str] | None = None, prefix: str = "") -> list[str]:
        """Register tables as temporary views (``prefix + name``) for ``spark.sql``.

        Views carry the declared schemas; only tables whose files exist are
        registered when ``names`` is not given.  Returns the view names.
        """
        wanted = names if names is not None else list(schemas.RAW_TABLES)
        registered = []
        for name in wanted:
            if names is None and not os.path.exists(self.path(name)) and "://" not in self.path(name):
                continue
            self[name].createOrReplaceTempView(prefix + name)
            registered.append(prefix + name)
        return registered

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            check = self.required is not None
            self._cache[name] = read_table(
                self.spark, self.path(name), schemas.RAW_TABLES.get(name), self.fmt,
                (self.required or {}).get(name), name, check, **self.options,
            )
        return self._cache[name]


def as_tables(spark: SparkSession, tables: str | Tables) -> Tables:
    """``tables`` itself when it is a :class:`Tables`, else the ``<name>.parquet`` tables of that folder."""
    return tables if isinstance(tables, Tables) else Tables(spark, tables)

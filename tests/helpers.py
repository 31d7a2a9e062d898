"""Comparison helpers: a Spark result against DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = [
    "patients", "admissions", "icustays", "chartevents", "labevents", "noteevents",
    "diagnoses_icd", "drug_durations", "ventilation_durations", "d_items",
    "variable_ranges", "ccs_dx",
]


def data_root() -> str:
    """Folder holding the sf* table sets, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.6g}"))
        else:
            out.append((2, repr(v)))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, float) and isinstance(b, float) and math.isnan(a) and math.isnan(b):
            return True
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    return df.columns, rows


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    return cols, rows


def diff(spark_result, sql_result, limit: int = 5) -> str | None:
    """None when both results hold the same rows in any order, else a description."""
    scols, srows = spark_result
    qcols, qrows = sql_result
    if [c.lower() for c in scols] != [c.lower() for c in qcols]:
        return f"columns differ: {scols} vs {qcols}"
    if len(srows) != len(qrows):
        return f"row counts differ: spark {len(srows)} vs sql {len(qrows)}"
    srows = sorted(srows, key=_sort_key)
    qrows = sorted(qrows, key=_sort_key)
    bad = [(a, b) for a, b in zip(srows, qrows)
           if not all(_close(x, y) for x, y in zip(a, b))]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:limit]}"
    return None

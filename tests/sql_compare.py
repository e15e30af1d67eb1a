"""Running the DuckDB statements over the raw tables and comparing rows."""

from __future__ import annotations

import math
import os
from collections import Counter
from datetime import datetime
from decimal import Decimal

import duckdb

from strata.plans import retail


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for raw in retail.RAW_NAMES.values():
        path = os.path.join(source_dir, raw + ".parquet")
        con.execute(f"CREATE VIEW {raw} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(v)
    return v


def same_rows(spark_df, source_dir: str, sql: str) -> tuple[bool, str]:
    """Compare a Spark result with a DuckDB statement as multisets of rows.

    Columns are matched by name; the Spark result must have exactly the
    statement's columns.
    """
    cols, rows = duckdb_rows(source_dir, sql)
    if sorted(spark_df.columns) != sorted(cols):
        return False, f"columns differ: {spark_df.columns} vs {cols}"
    got = Counter(tuple(_norm(r[c]) for c in cols) for r in spark_df.select(*cols).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    if got == want:
        return True, ""
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return False, f"{sum(got.values())} vs {sum(want.values())} rows; extra {extra}; missing {missing}"

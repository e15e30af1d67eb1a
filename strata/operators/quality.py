"""Column checks on a table: not-null, unique and accepted values.

A check reports, it does not stop anything.  Each returns its violations as
a DataFrame, and :func:`run_checks` turns a list of checks into one report
row per check with a failure count.  All ``not_null`` checks of a table share
one conditional aggregate (one scan); each ``unique`` or ``accepted_values``
check is one grouping whose partial aggregate runs before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    """One declared check on a column of a table."""

    table: str
    column: str
    kind: str  # "not_null", "unique" or "accepted_values"
    values: tuple[str, ...] = ()


def not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where ``column`` is NULL."""
    return df.where(F.col(column).isNull())


def unique(df: DataFrame, *columns: str) -> DataFrame:
    """Non-NULL values found on two or more rows, with their row counts."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return (
        df.where(cond)
        .groupBy(*columns)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def accepted_values(df: DataFrame, column: str, values) -> DataFrame:
    """Non-NULL values outside ``values`` (exact, case and spaces count), with counts."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """One row per check: ``table_name, column_name, check_name, failures, passed``.

    ``failures`` is the number of NULL rows for ``not_null`` and the number of
    offending distinct values for ``unique`` and ``accepted_values``.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        by_table.setdefault(c.table, []).append(c)
    for table, table_checks in by_table.items():
        df = tables[table]
        nn = [c for c in table_checks if c.kind == "not_null"]
        if nn:
            counts = df.agg(
                *[F.count(F.when(F.col(c.column).isNull(), 1)).alias(f"_{i}") for i, c in enumerate(nn)]
            )
            stacked = F.array(
                *[
                    F.struct(
                        F.lit(c.column).alias("column_name"),
                        F.col(f"_{i}").cast("bigint").alias("failures"),
                    )
                    for i, c in enumerate(nn)
                ]
            )
            parts.append(
                counts.select(F.explode(stacked).alias("r")).select(
                    F.lit(table).alias("table_name"),
                    "r.column_name",
                    F.lit("not_null").alias("check_name"),
                    "r.failures",
                )
            )
        for c in table_checks:
            if c.kind == "unique":
                bad = unique(df, c.column)
            elif c.kind == "accepted_values":
                bad = accepted_values(df, c.column, c.values)
            else:
                continue
            parts.append(
                bad.agg(F.count(F.lit(1)).cast("bigint").alias("failures")).select(
                    F.lit(table).alias("table_name"),
                    F.lit(c.column).alias("column_name"),
                    F.lit(c.kind).alias("check_name"),
                    "failures",
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)

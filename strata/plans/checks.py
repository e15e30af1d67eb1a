"""The declared source checks of the retail schema, run on a load's extracts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import quality
from strata.operators.quality import Check
from strata.plans import retail
from strata.plans.warehouse import warehouse_for

#: Gender values a customer row may hold.
ACCEPTED_GENDERS = ("male", "female")

#: The eighteen declared checks on the source tables.
SOURCE_CHECKS: tuple[Check, ...] = (
    Check("currency_exchange", "Exchange", "not_null"),
    Check("customer", "CustomerKey", "not_null"),
    Check("customer", "CustomerKey", "unique"),
    Check("customer", "Gender", "accepted_values", ACCEPTED_GENDERS),
    Check("date", "Date", "not_null"),
    Check("date", "Date", "unique"),
    Check("order_rows", "OrderKey", "not_null"),
    Check("order_rows", "LineNumber", "not_null"),
    Check("order_rows", "Quantity", "not_null"),
    Check("orders", "OrderKey", "not_null"),
    Check("orders", "OrderKey", "unique"),
    Check("product", "ProductKey", "not_null"),
    Check("product", "ProductKey", "unique"),
    Check("sales", "OrderKey", "not_null"),
    Check("sales", "LineNumber", "not_null"),
    Check("sales", "Quantity", "not_null"),
    Check("store", "StoreKey", "not_null"),
    Check("store", "StoreKey", "unique"),
)


def latest_extracts(wh, tables, load_date: date | None = None) -> dict[str, DataFrame]:
    out = {}
    for t in tables:
        d = load_date or wh.extracts.load_dates(t)[-1]
        out[t] = wh.extracts.extract(t, d)
    return out


def run_source_checks(extracts: dict[str, DataFrame]) -> DataFrame:
    """Run the eighteen checks on the given extracts; one report row per check."""
    return quality.run_checks(extracts, list(SOURCE_CHECKS))


def source_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The eighteen column checks on the newest extract of each table.

    The report is kept with the load as the report table ``source_checks``.
    """
    wh = warehouse_for(spark, source_dir)
    tables = sorted({c.table for c in SOURCE_CHECKS})
    report = run_source_checks(latest_extracts(wh, tables))
    wh.reports.replace(report, "source_checks")
    return wh.reports.read("source_checks")


def check_not_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Newest sales rows breaking a not-null check, once per NULL checked column."""
    wh = warehouse_for(spark, source_dir)
    sales = latest_extracts(wh, ["sales"])["sales"]
    checked = [c.column for c in SOURCE_CHECKS if c.table == "sales" and c.kind == "not_null"]
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in checked])
    return sales.select(
        F.explode(F.array_compact(names)).alias("column_name"), *retail.columns("sales")
    )


def check_unique_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every repeated value breaking a uniqueness check in the newest extracts."""
    wh = warehouse_for(spark, source_dir)
    checks = [c for c in SOURCE_CHECKS if c.kind == "unique"]
    extracts = latest_extracts(wh, sorted({c.table for c in checks}))
    parts = []
    for c in checks:
        bad = quality.unique(extracts[c.table], c.column)
        parts.append(
            bad.select(
                F.lit(c.table).alias("table_name"),
                F.lit(c.column).alias("column_name"),
                F.col(c.column).cast("string").alias("value"),
                F.col("occurrences").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_accepted_values_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer gender values outside the accepted list in the newest extract."""
    wh = warehouse_for(spark, source_dir)
    customer = latest_extracts(wh, ["customer"])["customer"]
    return quality.accepted_values(customer, "Gender", ACCEPTED_GENDERS).select(
        F.col("Gender").alias("value"), F.col("occurrences").cast("bigint")
    )

"""The daily refresh: one load end to end, from source to gold.

For one load date: copy every source table to bronze and register it, run
the eighteen source checks on bronze and keep their report with the load,
apply one history run per table from the bronze copies, then rebuild the
three marts.  Every step is idempotent: bronze folders are replaced, a
history run already applied is a no-op, marts are replaced atomically.  A
refresh stopped in any step and started again ends in the state of one clean
run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.plans import checks, ingest, marts, retail
from strata.plans.warehouse import PARALLEL_TABLES, Warehouse, warehouse_for
from strata.sources.history_store import EmptyExtractError, run_ts_for
from strata.sources.tables import literal_rows


def checks_name(load_date: date) -> str:
    """The name under which the check report of a load is kept."""
    return f"source_checks_{load_date:%Y%m%d}"


def refresh(wh: Warehouse, load_date: date, allow_empty: bool = False) -> dict:
    """Run one load through every layer and return the sizes written.

    ``allow_empty`` lets an empty extract close every open version of its
    table; by default such a load is refused before anything is written.
    """
    source = ingest.source_for(wh, load_date)
    if not allow_empty:
        with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
            empty = [t for t, none in zip(retail.TABLES, pool.map(lambda t: source.read(t).isEmpty(), retail.TABLES)) if none]
        if empty:
            raise EmptyExtractError(f"empty extracts for {load_date}: {', '.join(empty)} (pass allow_empty=True to apply them)")
    copied = ingest.ingest(wh, load_date, retail.TABLES)
    # Read this day's copies: the catalog tables may already show a later day.
    bronze = {t: wh.spark.read.parquet(path) for t, _, path in copied}

    def check() -> None:
        report = checks.run_source_checks(bronze)
        wh.reports.replace(report, checks_name(load_date))

    def historize(t: str):
        return wh.history_store(t).apply(
            bronze[t], run_ts_for(load_date), load_date=load_date, allow_empty=allow_empty
        )

    # The checks and the history runs only read the finished bronze copies,
    # so they run side by side; the checks report, they never block the load.
    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES + 1) as pool:
        checked = pool.submit(check)
        runs = dict(zip(retail.TABLES, pool.map(historize, retail.TABLES)))
        checked.result()

    with ThreadPoolExecutor(max_workers=len(marts.MART_TABLES)) as pool:
        counts = pool.map(lambda m: marts.refresh_mart(wh, m).count(), marts.MART_TABLES)
        gold = dict(zip(marts.MART_TABLES, counts))
    if load_date == max(wh.history_store(t).last_run().load_date for t in retail.TABLES):
        for m in marts.MART_TABLES:
            wh.gold.point(marts.name_after(m, load_date), wh.gold.location(m))
    return {
        "bronze": {t: rows for t, rows, _ in copied},
        "silver": {t: wh.history_store(t).last_run().versions for t in runs},
        "gold": gold,
        "checks": {"source_checks": len(checks.SOURCE_CHECKS)},
    }


def warehouse_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every stored load in date order; report the tables after the last.

    One row per written table: ``layer`` (bronze, silver, gold, checks),
    ``table_name`` and ``rows`` (extract rows, history versions, mart rows,
    or the number of checks in the report).
    """
    wh = warehouse_for(spark, source_dir, purpose="refresh")
    sizes: dict = {}
    for d in wh.extracts.all_load_dates():
        sizes = refresh(wh, d)
    rows = [(layer, name, int(n)) for layer, tables in sizes.items() for name, n in tables.items()]
    return literal_rows(spark, rows, "layer string, table_name string, rows bigint")

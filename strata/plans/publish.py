"""Histories and marts under stable names in the catalog, for analysts who write SQL.

A published name is a view over the folders that hold the table's present
state.  The catalog replaces a view's text in one step and the folders of the
state before are never rewritten, so a reader sees one whole state, old or
new, and a stop in between leaves the old one.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strata.plans import marts, refresh, retail
from strata.plans.warehouse import Warehouse, warehouse_for
from strata.sources.history_store import HistoryStore, run_ts_for
from strata.sources.tables import CATALOG_LOCK, literal_rows, quote_identifier

SILVER_DB, GOLD_DB = "silver", "gold"


def _from_folder(path: str) -> str:
    return f"FROM parquet.{quote_identifier(path)}"


def history_select(store: HistoryStore, upto: date | None = None) -> str:
    """SQL that reads every version of a history as of a load, missing columns as NULL."""
    until = run_ts_for(upto) if upto else None
    fields = store.last_run(until).schema.fields
    selects, derived = [], store.spec.derived_sql()
    for part in store.parts(until):
        held = set(store.spark.read.parquet(part.path).columns) - ({"valid_to"} if part.reopened else set())
        columns = ", ".join(
            f"CAST({quote_identifier(f.name) if f.name in held else derived.get(f.name, 'NULL')} AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}" for f in fields
        )
        selects.append(f"SELECT {columns} {_from_folder(part.path)}" + (f" WHERE {part.condition}" if part.condition else ""))
    if not selects:
        columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {quote_identifier(f.name)}" for f in fields)
        return f"SELECT {columns} WHERE false"
    return " UNION ALL ".join(selects)


def publish(
    wh: Warehouse, silver_db: str = SILVER_DB, gold_db: str = GOLD_DB, load_date: date | None = None
) -> list[tuple[str, str]]:
    """Point the eleven names at the state after a load (default: the newest); returns (database, table) of each."""
    selects = {(silver_db, f"{t}_snapshot"): history_select(wh.history_store(t), load_date) for t in retail.TABLES}
    for m in marts.MART_TABLES:
        location = wh.gold.location(marts.name_after(m, load_date) if load_date else m)
        selects[gold_db, f"mart_{m}"] = f"SELECT * {_from_folder(location)}"
    with CATALOG_LOCK:
        for db in dict.fromkeys((silver_db, gold_db)):
            wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(db)}")
        for (db, table), select in selects.items():
            wh.spark.sql(f"CREATE OR REPLACE VIEW {quote_identifier(db)}.{quote_identifier(table)} AS {select}")
    return list(selects)


def publish_warehouse_tables(
    spark: SparkSession, source_dir: str, silver_db: str = SILVER_DB, gold_db: str = GOLD_DB
) -> DataFrame:
    """Refresh every load in order, publish after each, and count each table by its name in SQL.

    A load that was applied before is published as it stood then.
    """
    wh = warehouse_for(spark, source_dir, purpose="publish")
    rows = []
    for load_date in wh.extracts.all_load_dates():
        refresh.refresh(wh, load_date)
        names = publish(wh, silver_db, gold_db, load_date)
        counts = " UNION ALL ".join(
            f"SELECT '{db}' AS d, '{t}' AS t, count(*) AS n FROM {quote_identifier(db)}.{quote_identifier(t)}" for db, t in names
        )
        rows += [(load_date, r.d, r.t, r.n) for r in spark.sql(counts).collect()]
    return literal_rows(spark, rows, "load_date date, database_name string, table_name string, rows bigint")

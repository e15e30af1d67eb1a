"""Putting the warehouse right after a missed or a faulty load, and keeping histories small.

* A missed day is inserted below the loads applied since, as if it had come in order.
* The newest load is taken back out of bronze, histories, marts and reports.
* Compaction gathers closed versions and lets go of superseded open sets.

Each can be stopped at any moment and started again.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import checks, ingest, marts, refresh, retail
from strata.plans.warehouse import PARALLEL_TABLES, Warehouse, warehouse_for
from strata.session import work_root
from strata.sources import bronze
from strata.sources.history_store import run_ts_for
from strata.sources.tables import literal_rows, quote_identifier

#: Report that names the load being undone until all layers are done.
PENDING_UNDO = "pending_undo"


def _each_table(work) -> list:
    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        return list(pool.map(work, retail.TABLES))


def backfill(wh: Warehouse, load_date: date) -> None:
    """Insert the extracts of a missed day into all histories at their own date.

    The extracts of later loads are read again for the keys that the missed day
    changes.  Each history switches to its repaired state by itself; a table
    already repaired is passed over.
    """

    def insert(t: str) -> None:
        if load_date in wh.extracts.load_dates(t):
            extract = wh.extracts.extract(t, load_date)
            wh.history_store(t).insert(extract, run_ts_for(load_date), lambda run: wh.extracts.extract(t, run.load_date), load_date)

    _each_table(insert)


def history_backfill_load(spark: SparkSession, source_dir: str, missed: date | None = None) -> DataFrame:
    """All histories after a day (by default the last but one) was missed and inserted after the later ones.

    One row per version: its table, its key as text and when it was valid.
    """
    wh = warehouse_for(spark, source_dir, purpose="backfill")
    loads = wh.extracts.all_load_dates()
    missed = missed or loads[-2:][0]

    def apply(t: str) -> None:
        for d in wh.extracts.load_dates(t):
            if d != missed:
                wh.history_store(t).apply(wh.extracts.extract(t, d), run_ts_for(d), load_date=d)

    _each_table(apply)
    backfill(wh, missed)
    return reduce(DataFrame.unionByName, [
        wh.history_store(t).history().select(
            F.lit(t).alias("table_name"), F.col(retail.HISTORY_SPECS[t].key).cast("string").alias("record_key"), "valid_from", "valid_to"
        )
        for t in retail.TABLES
    ])


def changed_extracts(spark: SparkSession, source_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Stored extracts compared with what was applied: a change made since is reported, as reruns pass over it.

    One row per table and applied load.  ``changed`` is NULL where the run kept
    no checksum and true where the extract is gone.
    """
    wh = wh or warehouse_for(spark, source_dir)
    wh.replay()

    def compare(t: str) -> list[tuple]:
        store, there = wh.history_store(t), set(wh.extracts.load_dates(t))
        found = []
        for run in store.runs():
            same = store.is_same_extract(run, wh.extracts.extract(t, run.load_date)) if run.load_date in there else False
            found.append((t, run.load_date, None if same is None else not same))
        return found

    rows = [row for table in _each_table(compare) for row in table]
    return literal_rows(spark, rows, "table_name string, load_date date, changed boolean")


def undo_load(wh: Warehouse, load_date: date | None = None) -> date:
    """Take a load, by default the newest, back out of every layer; returns its date.

    Only the newest load can be undone.  An undo that was stopped is finished by
    the next call, whatever date that asks for.
    """
    runs = {t: wh.history_store(t).runs() for t in retail.TABLES}
    if wh.reports.location(PENDING_UNDO):
        load_date = wh.reports.read(PENDING_UNDO).first().load_date
    newest = max(r.load_date for rs in runs.values() for r in rs)
    load_date = load_date or newest
    if load_date < newest:
        raise ValueError(f"only the newest load can be undone, which is {newest}")
    wh.reports.replace(literal_rows(wh.spark, [(load_date,)], "load_date date"), PENDING_UNDO)
    before = max((r.load_date for rs in runs.values() for r in rs if r.load_date < load_date), default=None)

    for t in retail.TABLES:
        if before:
            path = bronze.bronze_folder(ingest.bronze_root(wh), before, retail.SOURCE_SCHEMA, t)
            bronze.register(wh.spark, ingest.BRONZE_DB, t, path)
        else:
            wh.spark.sql(f"DROP TABLE IF EXISTS {quote_identifier(ingest.BRONZE_DB)}.{quote_identifier(t)}")
    _each_table(lambda t: wh.history_store(t).undo(run_ts_for(load_date)))
    for m in marts.MART_TABLES:
        wh.gold.point(m, wh.gold.location(marts.name_after(m, before)) if before else None)
        wh.gold.point(marts.name_after(m, load_date), None)
    wh.reports.point(refresh.checks_name(load_date), None)
    wh.reports.point(PENDING_UNDO, None)
    return load_date


def warehouse_undo_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every load, undo the newest, and report what each table of each layer holds then."""
    wh = warehouse_for(spark, source_dir, purpose="undo")
    for d in wh.extracts.all_load_dates():
        refresh.refresh(wh, d)
    undo_load(wh)
    rows = []
    for t in retail.TABLES:
        last = wh.history_store(t).last_run()
        held = wh.spark.table(f"{quote_identifier(ingest.BRONZE_DB)}.{quote_identifier(t)}").count()
        rows += [("bronze", t, held, None), ("silver", t, last.versions if last else 0, last.open_versions if last else 0)]
    rows += [("gold", m, wh.gold.read(m).count(), None) for m in marts.MART_TABLES if wh.gold.location(m)]
    rows.append(("checks", "source_checks", len(checks.SOURCE_CHECKS), None))
    return literal_rows(spark, rows, "layer string, table_name string, rows bigint, open_rows bigint")


def history_compaction(spark: SparkSession, source_dir: str, retention: timedelta = timedelta(0)) -> DataFrame:
    """Replay all loads, compact every history, and count the versions valid at each load date afterwards.

    Each call builds histories of its own, so the number of files before is
    always that of histories nobody compacted yet.
    """
    wh = Warehouse(spark, source_dir, f"{work_root(spark, source_dir)}/compaction-{uuid4().hex[:8]}")
    loads = wh.extracts.all_load_dates()

    def compact(t: str) -> list[tuple]:
        wh.replay_table(t)
        store = wh.history_store(t)
        before = len(store.data_files())
        store.compact(retention)
        after = len(store.data_files())
        return [(t, d, store.as_of(run_ts_for(d)).count(), before, after) for d in loads]

    rows = [row for table in _each_table(compact) for row in table]
    return literal_rows(spark, rows, "table_name string, load_date date, rows bigint, files_before bigint, files_after bigint")

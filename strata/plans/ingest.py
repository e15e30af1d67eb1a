"""Bronze ingest of the retail source: discover, copy, land, register and stage.

One load copies every base table of the source schema for a load date to
Snappy Parquet under ``<bronze>/<yyyyMMdd>/dbo.<table>`` and points the
catalog table ``bronze.<table>`` at it.  Each table is one Spark job (read,
convert, write); its row count is observed during the write, not by a
second pass.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.plans import retail
from strata.plans.warehouse import Warehouse, warehouse_for
from strata.session import scratch_path
from strata.sources import bronze
from strata.sources.slices import Slice, even_slices
from strata.sources.tables import literal_rows, quote_identifier

#: Catalog databases of the layers.
BRONZE_DB = "bronze"
STAGING_PREFIX = "stg_"

#: Key by whose ranges each table is read in slices; other tables use their first column.
SLICE_KEYS = {t: "DateKey" if t == "date" else parts[0] for t, parts in retail.NATURAL_KEYS.items()}

#: Tables copied at the same time.
PARALLEL_COPIES = 8


def bronze_root(wh: Warehouse) -> str:
    return f"{wh.root}/bronze"


def source_for(wh: Warehouse, load_date: date) -> bronze.ExtractSource:
    return bronze.ExtractSource(wh.extracts, load_date, retail.SOURCE_SCHEMA)


def _newest(wh: Warehouse) -> date:
    return wh.extracts.all_load_dates()[-1]


def copy_table(
    wh: Warehouse, table: str, load_date: date, register: bool = True, rows: DataFrame | None = None
) -> tuple[str, int, str]:
    """Copy one source table for one day to bronze; returns ``(table, rows, folder)``.

    ``rows`` are those of the table when it was read by another source than
    the stored extracts.  Columns that nobody declared are copied too.  The catalog table is pointed
    at the copy unless it already reads a later day.
    """
    rows = source_for(wh, load_date).read(table) if rows is None else rows
    df = bronze.conform(rows, retail.ddl(table), allow_truncation=True, keep_undeclared=True)
    obs = Observation()
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    path = bronze.land(observed, bronze_root(wh), retail.SOURCE_SCHEMA, table, load_date)
    rows = int(obs.get["rows"])
    reads = bronze.registered_date(wh.spark, BRONZE_DB, table, bronze_root(wh)) if register else None
    if register and (reads is None or reads <= load_date):
        bronze.register(wh.spark, BRONZE_DB, table, path, f"{wh.root}/catalog/{BRONZE_DB}.db")
    return table, rows, path


def ingest(wh: Warehouse, load_date: date, tables=None) -> list[tuple[str, int, str]]:
    """Copy every discovered source table for ``load_date`` and register it.

    Tables are copied concurrently; registration runs on the driver after
    each copy succeeds, so a failed copy leaves the previous bronze table in
    place.
    """
    if tables is None:
        tables = [r.TableName for r in source_for(wh, load_date).discover().collect()]
    with ThreadPoolExecutor(max_workers=PARALLEL_COPIES) as pool:
        return list(pool.map(lambda t: copy_table(wh, t, load_date), tables))


def ingest_sliced(wh: Warehouse, source, load_date: date, most_slices: int = 8) -> dict[str, list[Slice]]:
    """Copy every table of a relational source in even parallel slices of its key; returns the slices.

    ``source`` has the methods ``discover``, ``read`` and ``read_slices`` of
    :class:`strata.sources.bronze.JdbcSource`.  Of each table its key column is
    read first, to see how the rows lie, and then every slice.
    """

    def copy(table: str) -> list[Slice]:
        column = SLICE_KEYS.get(table) or source.read(table).columns[0]
        slices = even_slices(source.read(table).select(column), most_slices, scratch_path(wh.root, f"keys-{table}"))
        copy_table(wh, table, load_date, rows=source.read_slices(table, column, slices))
        return slices

    tables = [r.TableName for r in source.discover().collect()]
    with ThreadPoolExecutor(max_workers=PARALLEL_COPIES) as pool:
        return dict(zip(tables, pool.map(copy, tables)))


def ingest_relational_source(
    spark: SparkSession, source_dir: str, load_date: date | None = None, most_slices: int = 8
) -> DataFrame:
    """Copy every source table to bronze in parallel slices of its key.

    One row per slice: its place in key order, its smallest and largest key as
    text and its rows.  The stored extracts stand in for the database, which
    is read through the same methods.
    """
    wh = warehouse_for(spark, source_dir)
    load_date = load_date or _newest(wh)
    copied = ingest_sliced(wh, source_for(wh, load_date), load_date, most_slices)
    rows = [(t, i, s.first, s.last, s.rows) for t, slices in copied.items() for i, s in enumerate(slices, 1)]
    return literal_rows(spark, rows, "table_name string, slice int, first_key string, last_key string, rows bigint")


def discover_source_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The base tables of the source schema that the ingest copies."""
    wh = warehouse_for(spark, source_dir)
    return source_for(wh, _newest(wh)).discover()


def read_source_extract(
    spark: SparkSession, source_dir: str, load_date: date | None = None, parts: int = 4
) -> DataFrame:
    """One source table (sales) read whole for a load date, in ``parts`` key-range slices.

    Bounds come from the smallest and largest order key; keys outside them and
    NULL keys are still read by the open-ended first and last slices.
    """
    wh = warehouse_for(spark, source_dir)
    load_date = load_date or _newest(wh)
    src = source_for(wh, load_date)
    bounds = src.read("sales").agg(F.min("OrderKey"), F.max("OrderKey")).first()
    return src.read("sales", "OrderKey", bounds[0], bounds[1], parts)


def conform_extract_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest sales extract mapped by name onto the declared sales types."""
    wh = warehouse_for(spark, source_dir)
    return bronze.conform(source_for(wh, _newest(wh)).read("sales"), retail.ddl("sales"))


def land_dated_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the newest sales extract twice for its day, then another day once,
    and read back the newest day's folder: its rows once, not twice."""
    wh = warehouse_for(spark, source_dir)
    dates = wh.extracts.load_dates("sales")
    newest = dates[-1]
    root = f"{wh.root}/landed"
    for d in (newest, newest, *dates[:1]):
        bronze.land(source_for(wh, d).read("sales"), root, retail.SOURCE_SCHEMA, "sales", d)
    return spark.read.parquet(bronze.bronze_folder(root, newest, retail.SOURCE_SCHEMA, "sales"))


def _bronze_report(wh: Warehouse, tables) -> DataFrame:
    """Rows and load date of what each registered bronze table returns now.

    The load date is read from the folder of the files the table returns.
    """
    parts = []
    for t in tables:
        df = wh.spark.table(f"{quote_identifier(BRONZE_DB)}.{quote_identifier(t)}")
        day = F.to_date(F.regexp_extract(F.input_file_name(), r"/(\d{8})/[^/]+/[^/]*$", 1), "yyyyMMdd")
        parts.append(
            df.select(day.alias("load_date")).groupBy("load_date").agg(
                F.count(F.lit(1)).alias("rows")
            ).select(F.lit(t).alias("table_name"), "load_date", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest_source_extracts(spark: SparkSession, source_dir: str, load_date: date | None = None) -> DataFrame:
    """Copy every source table's extract for one day to bronze and register it.

    One row per table with the number of rows written.  A rerun for the same
    day replaces the day's folders, leaving one copy of the rows.
    """
    wh = warehouse_for(spark, source_dir)
    load_date = load_date or _newest(wh)
    copied = ingest(wh, load_date)
    return literal_rows(
        spark,
        [(t, load_date, rows) for t, rows, _ in copied], "table_name string, load_date date, rows bigint"
    )


def register_bronze_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land and register the first load, then the newest one; report what the
    bronze tables return afterwards (load date and rows per table)."""
    wh = warehouse_for(spark, source_dir)
    dates = wh.extracts.all_load_dates()
    for d in (dates[0], dates[-1]):
        ingest(wh, d)
    return _bronze_report(wh, retail.TABLES)


def create_staging_views(spark: SparkSession, tables=retail.TABLES) -> list[str]:
    """One view ``stg_<table>`` per bronze table, returning its rows unchanged."""
    names = []
    for t in tables:
        view = f"{STAGING_PREFIX}{t}"
        spark.sql(
            f"CREATE OR REPLACE TEMP VIEW {quote_identifier(view)} AS "
            f"SELECT * FROM {quote_identifier(BRONZE_DB)}.{quote_identifier(t)}"
        )
        names.append(view)
    return names


def staging_views(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staging views over the bronze tables of the newest load, with their row counts."""
    wh = warehouse_for(spark, source_dir)
    ingest(wh, _newest(wh))
    parts = []
    for view in create_staging_views(spark):
        parts.append(
            spark.table(quote_identifier(view)).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(view).alias("view_name"), "rows"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

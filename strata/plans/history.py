"""History jobs: building the eight histories and reading changes out of them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import scd2, versions
from strata.plans import retail
from strata.plans.warehouse import PARALLEL_TABLES, Warehouse, warehouse_for
from strata.session import scratch_path
from strata.sources.history_store import run_ts_for
from strata.sources.tables import literal_rows, write_scratch

_RUN_COUNTS = (
    "table_name string, opened bigint, closed bigint, unchanged bigint, "
    "quarantined_keys bigint, versions bigint, open_versions bigint"
)


def snapshot_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """Type 2 history of one source table after applying every stored extract.

    One row per version: the (derived) key, the source columns, ``valid_from``,
    ``valid_to`` (NULL while open), ``updated_at`` and ``version_id``.  The
    history is written after each run; runs already applied are skipped.
    """
    wh = warehouse_for(spark, source_dir)
    return wh.history(table)


def snapshot_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of sales lines, keyed by a hash of order and line; any change versions."""
    return snapshot_table(spark, source_dir, "sales")


def snapshot_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of order headers; any column change opens a version."""
    return snapshot_table(spark, source_dir, "orders")


def snapshot_order_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of order rows, keyed by a hash of order and line."""
    return snapshot_table(spark, source_dir, "order_rows")


def snapshot_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of customers; only address, occupation or company changes version."""
    return snapshot_table(spark, source_dir, "customer")


def snapshot_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of products; any column change opens a version."""
    return snapshot_table(spark, source_dir, "product")


def snapshot_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of stores; any column change opens a version."""
    return snapshot_table(spark, source_dir, "store")


def snapshot_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of the calendar keyed by ``DateKey``; any column change versions."""
    return snapshot_table(spark, source_dir, "date")


def snapshot_currency_exchange(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of daily rates keyed by a hash of day and pair; only the rate versions."""
    return snapshot_table(spark, source_dir, "currency_exchange")


def snapshot_all_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply the newest load to all eight histories and report what it changed.

    Earlier loads are applied first when missing.  One row per table with the
    versions opened and closed by the newest run, the open versions it kept
    (quarantined keys included), the distinct keys it quarantined and the
    history's size afterwards.  The counts are those recorded by the run, so
    asking again after the run gives the same report.
    """
    wh = warehouse_for(spark, source_dir)
    runs = wh.replay()
    rows = []
    for t in retail.TABLES:
        r = runs[t][-1]
        rows.append(
            (t, r.opened, r.closed, r.unchanged, r.quarantined_keys, r.versions, r.open_versions)
        )
    return literal_rows(spark, rows, _RUN_COUNTS)


def history_replay_all_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the eight histories load by load and report every run.

    Runs are applied strictly in load-date order, each written before the
    next starts; a restart resumes at the first load not yet applied.  One row
    per table and load date: versions opened, versions closed and open
    versions after the run.
    """
    wh = warehouse_for(spark, source_dir)
    runs = wh.replay()
    rows = [
        (t, r.load_date, r.opened, r.closed, r.open_versions)
        for t in retail.TABLES
        for r in runs[t]
    ]
    return literal_rows(
        spark, rows, "table_name string, load_date date, opened bigint, closed bigint, open_after bigint"
    )


def _previous_run(wh: Warehouse, table: str) -> tuple[datetime | None, object]:
    dates = wh.extracts.load_dates(table)
    if not dates:
        raise ValueError(f"no extracts for {table}")
    before = run_ts_for(dates[-2]) if len(dates) > 1 else None
    return before, dates[-1]


def extract_change_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify each customer key of the newest extract against its open history.

    ``quarantined`` (two different rows in the extract), ``new`` (no open
    version), ``deleted`` (open but absent), ``changed`` (a tracked column
    differs) or ``unchanged``.  NULL keys are left out.  The history is the
    one that stood before the newest load was applied.
    """
    wh = warehouse_for(spark, source_dir)
    store = wh.history_store("customer")
    wh.replay_table("customer")
    before, last = _previous_run(wh, "customer")
    spec = store.spec
    cols = spec.columns
    open_versions = store.current(upto=before) if before else None
    source = scd2.dedupe_by_key(scd2.keyed_extract(wh.extracts.extract("customer", last), spec, cols), spec, cols)
    classified = scd2.classify(open_versions, source, spec, cols)
    label = (
        F.when(F.col("quarantined"), F.lit("quarantined"))
        .when(F.col("action") == scd2.OPEN, F.lit("new"))
        .when(F.col("action") == scd2.CLOSE, F.lit("deleted"))
        .when(F.col("action") == scd2.CHANGE, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return classified.where(F.col("_key").isNotNull()).select(
        F.col("_key").cast("bigint").alias("CustomerKey"), label.alias("change_class")
    )


def history_as_of(spark: SparkSession, source_dir: str, ts: datetime | None = None) -> DataFrame:
    """The customer dimension as it stood at instant ``ts``.

    Default: noon of the day of the load before the newest, a moment between
    the last two runs.
    """
    wh = warehouse_for(spark, source_dir)
    wh.replay_table("customer")
    if ts is None:
        before, _ = _previous_run(wh, "customer")
        ts = (before or run_ts_for(wh.extracts.load_dates("customer")[-1])) + timedelta(hours=12)
    return wh.history_store("customer").as_of(ts).select(*retail.columns("customer"))


def history_integrity_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Broken version chains in all eight histories: 4 checks per table."""
    wh = warehouse_for(spark, source_dir)
    wh.replay()
    parts = []
    for t in retail.TABLES:
        key = retail.HISTORY_SPECS[t].key
        counts = versions.integrity_counts(wh.history(t), key)
        parts.append(counts.select(F.lit(t).alias("table_name"), "check_name", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def customer_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each tracked customer attribute change: old and new value and when."""
    wh = warehouse_for(spark, source_dir)
    tracked = list(retail.CUSTOMER_TRACKED)
    pairs = versions.version_pairs(wh.history("customer"), "CustomerKey", tracked)
    entries = F.array(
        *[
            F.when(
                versions.differs(c),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"old_{c}").cast("string").alias("old_value"),
                    F.col(f"new_{c}").cast("string").alias("new_value"),
                ),
            )
            for c in tracked
        ]
    )
    return pairs.select(
        "CustomerKey", "changed_at", F.explode(F.array_compact(entries)).alias("e")
    ).select("CustomerKey", "changed_at", "e.column_name", "e.old_value", "e.new_value")


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product price and cost changes over time; renames alone give no row."""
    wh = warehouse_for(spark, source_dir)
    pairs = versions.version_pairs(wh.history("product"), "ProductKey", ["Price", "Cost"])
    return pairs.where(versions.differs("Price") | versions.differs("Cost")).select(
        "ProductKey",
        "changed_at",
        F.col("old_Price").alias("old_price"),
        F.col("new_Price").alias("new_price"),
        F.col("old_Cost").alias("old_cost"),
        F.col("new_Cost").alias("new_cost"),
    )


def sales_line_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines changed between loads, with the sorted names of changed columns."""
    wh = warehouse_for(spark, source_dir)
    cols = list(retail.columns("sales"))
    pairs = versions.version_pairs(wh.history("sales"), "SalesKey", cols)
    return pairs.select(
        "SalesKey",
        F.col("new_OrderKey").alias("OrderKey"),
        F.col("new_LineNumber").alias("LineNumber"),
        "changed_at",
        versions.changed_columns(cols).alias("changed_columns"),
    )


def history_column_change_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per table, run and source column: how many version changes touched it."""
    wh = warehouse_for(spark, source_dir)
    wh.replay()
    parts = []
    for t in retail.TABLES:
        spec = retail.HISTORY_SPECS[t]
        cols = list(retail.columns(t))
        pairs = versions.version_pairs(wh.history(t), spec.key, cols)
        exploded = pairs.select(
            "changed_at", F.explode(versions.changed_columns(cols)).alias("column_name")
        )
        parts.append(
            exploded.groupBy("changed_at", "column_name")
            .agg(F.count(F.lit(1)).alias("changes"))
            .select(F.lit(t).alias("table_name"), "changed_at", "column_name", "changes")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _key_null(parts: tuple[str, ...]):
    cond = F.lit(False)
    for p in parts:
        cond = cond | F.col(p).isNull()
    return cond


def extract_key_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that cannot enter history, per table and load.

    ``null_key_rows``: rows with a NULL key part; ``repeated_rows``: rows beyond
    the first of each group of identical rows; ``conflicting_keys``: non-NULL
    keys with two or more different rows.  The quarantined rows themselves
    (NULL keys and every row of a conflicting key) are written to the report
    table ``quarantine_<table>`` for inspection.

    Per table: identical rows are counted by one aggregate over all columns
    (combined map-side), then keys by a second aggregate over its output.  Only
    keys that are NULL or have several rows matter from there on; they are
    written once, for the counts and for finding their rows.
    """
    wh = warehouse_for(spark, source_dir)
    load = retail.LOAD_DATE

    def one_table(t: str) -> DataFrame:
        raw = wh.extracts.table(t)
        keys = retail.NATURAL_KEYS[t]
        cols = [load] + list(retail.columns(t))
        distinct_rows = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct_rows.groupBy(load, *keys).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        null_key = _key_null(keys)
        per_key = write_scratch(per_key.where(null_key | (F.col("_rows") > 1)), scratch_path(wh.root, f"keys-{t}"))
        conflicting = per_key.where(~null_key & (F.col("_distinct") > 1)).select(load, *keys)
        quarantined = raw.where(null_key).unionByName(
            raw.join(conflicting, [load, *keys], "left_semi")
        )
        wh.reports.replace(quarantined, f"quarantine_{t}")
        # every load is reported, also one without such keys
        loads = raw.select(load).distinct().withColumns({"_rows": F.lit(0), "_distinct": F.lit(0)})
        counts = per_key.unionByName(loads, allowMissingColumns=True).groupBy(load).agg(
            F.sum(F.when(null_key, F.col("_rows")).otherwise(0)).alias("null_key_rows"),
            F.sum(F.col("_rows") - F.col("_distinct")).alias("repeated_rows"),
            F.count(F.when(~null_key & (F.col("_distinct") > 1), 1)).alias("conflicting_keys"),
        )
        return counts.select(
            F.lit(t).alias("table_name"),
            F.col(load).alias("load_date"),
            F.col("null_key_rows").cast("bigint"),
            F.col("repeated_rows").cast("bigint"),
            F.col("conflicting_keys").cast("bigint"),
        )

    with ThreadPoolExecutor(max_workers=PARALLEL_TABLES) as pool:
        parts = list(pool.map(one_table, retail.TABLES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def history_storage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Size of each history on storage, to watch growth and plan compaction.

    One row per table: runs applied, versions and open versions (from the run
    manifests), and files and bytes of the current open set, of all closed
    versions, and of the open sets of earlier runs that the current one
    superseded (kept for point-in-time reads, removable by an operator).
    File sizes come from Spark's ``binaryFile`` source with only ``path`` and
    ``length`` selected, so no file content is read.
    """
    wh = warehouse_for(spark, source_dir)
    runs = wh.replay()
    parts = []
    for t in retail.TABLES:
        store = wh.history_store(t)
        last = runs[t][-1]
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .option("recursiveFileLookup", "true")
            .load(store.path)
            .select("path", "length")
        )
        current = F.col("path").contains(f"/{last.open_at}/version_state=open/")
        closed = F.col("path").contains("/version_state=closed/")
        superseded = F.col("path").contains("/version_state=open/") & ~current

        def files_and_bytes(cond, name):
            return [
                F.count(F.when(cond, 1)).alias(f"{name}_files"),
                F.coalesce(F.sum(F.when(cond, F.col("length"))), F.lit(0)).alias(f"{name}_bytes"),
            ]

        sizes = files.agg(
            *files_and_bytes(current, "open"),
            *files_and_bytes(closed, "closed"),
            *files_and_bytes(superseded, "superseded"),
        )
        parts.append(
            sizes.select(
                F.lit(t).alias("table_name"),
                F.lit(len(runs[t])).cast("bigint").alias("runs"),
                F.lit(last.versions).cast("bigint").alias("versions"),
                F.lit(last.open_versions).cast("bigint").alias("open_versions"),
                *[
                    F.col(c).cast("bigint").alias(c)
                    for c in (
                        "open_files", "open_bytes", "closed_files", "closed_bytes",
                        "superseded_files", "superseded_bytes",
                    )
                ],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

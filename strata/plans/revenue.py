"""Reports that account for the revenue in the sales performance mart.

* :func:`revenue_reconciliation` follows the newest extract's revenue into the mart;
* :func:`revenue_restatement` explains how reported months moved between loads;
* :func:`sales_as_sold` states sales with the products and stores of the time.

The revenue of a line is ``NetPrice * Quantity``, 0 where either is NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.keys import surrogate_key
from strata.plans import marts, retail
from strata.plans.duckdb_sql import SNAPSHOT_SQL, current_sql, load_before, sales_performance_sql
from strata.plans.warehouse import Warehouse, warehouse_for
from strata.sources.history_store import run_ts_for

INPUTS = ("sales", "product", "store", "date")
#: From the extract to the mart; the steps before the last add up to it.
STEPS = ("extract", "repeated", "quarantined", "kept", "unmatched", "mart")
#: Columns of a sales line that a correction of its revenue or of its place in the mart changes.
PLACED_BY = ("OrderDate", "StoreKey", "ProductKey", "Quantity", "NetPrice", "CurrencyCode")

_REVENUE_SQL = "coalesce(NetPrice * Quantity, 0)"

#: The same results as plain SQL over the raw tables.
REVENUE_RECONCILIATION_SQL = f"""
    WITH x AS (SELECT sha1(CAST(OrderKey AS VARCHAR) || '_' || CAST(LineNumber AS VARCHAR)) AS k, * EXCLUDE (LoadDate)
               FROM raw_sales WHERE LoadDate = (SELECT max(LoadDate) FROM raw_sales)),
    u AS (SELECT DISTINCT * FROM x),
    bad AS (SELECT k FROM u GROUP BY k HAVING k IS NULL OR count(*) > 1),
    s AS ({current_sql('sales')}),
    m AS (SELECT *, ProductKey IN (SELECT ProductKey FROM ({current_sql('product')}) WHERE ProductKey IS NOT NULL)
                 AND StoreKey IN (SELECT StoreKey FROM ({current_sql('store')}) WHERE StoreKey IS NOT NULL)
                 AND OrderDate IN (SELECT Date FROM ({current_sql('date')}) WHERE Date IS NOT NULL) AS found FROM s),
    part AS (
      SELECT CurrencyCode, 'extract' AS step, 1 AS sign, {_REVENUE_SQL} AS r FROM x
      UNION ALL SELECT CurrencyCode, 'repeated', -1, {_REVENUE_SQL} FROM x
      UNION ALL SELECT CurrencyCode, 'repeated', 1, {_REVENUE_SQL} FROM u
      UNION ALL SELECT CurrencyCode, 'quarantined', -1, {_REVENUE_SQL} FROM u WHERE k IS NULL OR k IN (SELECT k FROM bad WHERE k IS NOT NULL)
      UNION ALL SELECT CurrencyCode, 'kept', 1, {_REVENUE_SQL} FROM s WHERE SalesKey IN (SELECT k FROM bad WHERE k IS NOT NULL)
      UNION ALL SELECT CurrencyCode, 'unmatched', -1, {_REVENUE_SQL} FROM m WHERE found IS NOT TRUE
      UNION ALL SELECT CurrencyCode, 'mart', 1, {_REVENUE_SQL} FROM m WHERE found),
    grid AS (SELECT * FROM (SELECT CurrencyCode FROM x UNION SELECT CurrencyCode FROM s), (SELECT unnest({list(STEPS)}) AS step))
    SELECT g.CurrencyCode, g.step, CAST(coalesce(sum(sign), 0) AS BIGINT) AS lines,
           CAST(coalesce(sum(sign * r), 0) AS DECIMAL(38,4)) AS revenue
    FROM grid g LEFT JOIN part p ON p.step = g.step AND p.CurrencyCode IS NOT DISTINCT FROM g.CurrencyCode GROUP BY ALL"""


def _placed_sql(drop_last: int) -> str:
    return f"""
    SELECT s.SalesKey AS k, d.Year, d.MonthNumber, s.CurrencyCode, {_REVENUE_SQL} AS r
    FROM ({current_sql('sales', drop_last)}) s JOIN ({current_sql('product', drop_last)}) p USING (ProductKey)
    JOIN ({current_sql('store', drop_last)}) t ON t.StoreKey = s.StoreKey JOIN ({current_sql('date', drop_last)}) d ON d.Date = s.OrderDate"""


def _restatement_sql(drop_last: int) -> str:
    fields = ", ".join(PLACED_BY)
    return f"""
    SELECT * FROM (
      WITH moved AS (
        SELECT k, Year, MonthNumber, CurrencyCode, sum(r) AS r FROM (
          SELECT * FROM ({_placed_sql(drop_last)}) UNION ALL SELECT * REPLACE (-r AS r) FROM ({_placed_sql(drop_last + 1)}))
        GROUP BY ALL HAVING sum(r) <> 0),
      a AS (SELECT SalesKey AS k, row({fields}) AS v FROM ({current_sql('sales', drop_last)})),
      b AS (SELECT SalesKey AS k, row({fields}) AS v FROM ({current_sql('sales', drop_last + 1)}))
      SELECT {load_before('raw_sales', drop_last)} AS LoadDate, Year, MonthNumber, CurrencyCode,
             CASE WHEN b.k IS NULL THEN 'new' WHEN a.k IS NULL THEN 'cancelled'
                  WHEN a.v IS DISTINCT FROM b.v THEN 'corrected' ELSE 'reference' END AS cause,
             count(*) AS lines, CAST(sum(r) AS DECIMAL(38,4)) AS revenue_change
      FROM moved LEFT JOIN a ON a.k = moved.k LEFT JOIN b ON b.k = moved.k GROUP BY ALL)"""


#: Changes by the newest two of three loads.
REVENUE_RESTATEMENT_SQL = " UNION ALL ".join(_restatement_sql(k) for k in range(2))


def _as_sold_sql(table: str, key: str) -> str:
    """One version per key and order date: valid then, else the latest before, else the earliest."""
    return f"""
    SELECT h.*, o.OrderDate AS _sold FROM (SELECT DISTINCT {key}, OrderDate FROM s WHERE OrderDate IS NOT NULL) o
    JOIN ({SNAPSHOT_SQL[table]}) h ON h.{key} = o.{key}
    QUALIFY row_number() OVER (PARTITION BY o.{key}, o.OrderDate ORDER BY
      CASE WHEN valid_from > o.OrderDate THEN 2 WHEN valid_to IS NULL OR valid_to > o.OrderDate THEN 0 ELSE 1 END,
      CASE WHEN valid_from > o.OrderDate THEN epoch_us(valid_from) ELSE -epoch_us(valid_from) END) = 1"""


SALES_AS_SOLD_SQL = sales_performance_sql(f"""
    s AS ({current_sql('sales')}), d AS ({current_sql('date')}),
    p AS ({_as_sold_sql('product', 'ProductKey')}), st AS ({_as_sold_sql('store', 'StoreKey')}),
    lines AS (
      SELECT s.*, p.CategoryKey, p.CategoryName, p.Brand, p.ProductName, st.StoreCode, st.CountryName, d.Year, d.Month, d.MonthNumber
      FROM s JOIN p ON s.ProductKey = p.ProductKey AND s.OrderDate = p._sold
             JOIN st ON s.StoreKey = st.StoreKey AND s.OrderDate = st._sold JOIN d ON s.OrderDate = d.Date)""")


def _revenue() -> Column:
    return F.coalesce(F.col("NetPrice") * F.col("Quantity"), F.lit(0)).cast(marts.MONEY)


def _step(rows: DataFrame, step: str, sign: int = 1) -> DataFrame:
    """Lines and revenue of ``rows`` by currency, as one step."""
    return rows.groupBy("CurrencyCode").agg(
        F.lit(step).alias("step"), (sign * F.count("*")).alias("lines"), (sign * F.sum(_revenue())).cast(marts.MONEY).alias("revenue")
    )


def reconcile(extract: DataFrame, sales: DataFrame, product: DataFrame, store: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines and revenue that each step between an extract and the mart takes away or adds.

    ``sales``, ``product``, ``store`` and ``calendar`` are the current versions
    once ``extract`` was applied.  The last step counts the mart's own lines
    rather than the rest of the others, so that a line lost or doubled anywhere
    shows as a difference.  One row per currency, NULL included, and step.
    """
    rows = extract.groupBy(*retail.columns("sales")).agg(F.count("*").alias("copies"))
    rows = rows.withColumn("SalesKey", surrogate_key("OrderKey", "LineNumber"))
    # Keys are counted per currency first: rows without a key may be many, their currencies are few.
    counted = rows.groupBy("SalesKey", "CurrencyCode").agg(
        F.count("*").alias("distinct_rows"),
        F.sum("copies").alias("all_rows"),
        F.sum(_revenue()).alias("distinct_revenue"),
        F.sum(_revenue() * F.col("copies")).alias("all_revenue"),
    )
    conflict = F.col("SalesKey").isNull() | (F.sum("distinct_rows").over(Window.partitionBy("SalesKey")) > 1)
    counted = counted.withColumn("conflict", conflict)

    def taken(lines: str, revenue: str) -> list[Column]:
        return [F.expr(lines).alias("lines"), F.expr(revenue).cast(marts.MONEY).alias("revenue")]

    of_extract = counted.groupBy("CurrencyCode").agg(
        F.struct(*taken("sum(all_rows)", "sum(all_revenue)")).alias("extract"),
        F.struct(*taken("sum(distinct_rows - all_rows)", "sum(distinct_revenue - all_revenue)")).alias("repeated"),
        F.struct(*taken("-sum(if(conflict, distinct_rows, 0))", "-sum(if(conflict, distinct_revenue, 0))")).alias("quarantined"),
    )
    parts = [of_extract.select("CurrencyCode", F.lit(s).alias("step"), f"{s}.lines", f"{s}.revenue") for s in STEPS[:3]]

    conflicting = counted.where("conflict AND SalesKey IS NOT NULL").select("SalesKey").distinct()
    parts.append(_step(sales.join(conflicting, "SalesKey", "left_semi"), "kept"))
    found = sales.select("CurrencyCode", "NetPrice", "Quantity", "ProductKey", "StoreKey", "OrderDate")
    for dimension, key, column in ((product, "ProductKey", "ProductKey"), (store, "StoreKey", "StoreKey"), (calendar, "Date", "OrderDate")):
        keys = dimension.select(F.col(key).alias(column)).distinct().withColumn(f"has_{column}", F.lit(True))
        found = found.join(keys, column, "left")
    parts.append(_step(found.where("has_ProductKey IS NULL OR has_StoreKey IS NULL OR has_OrderDate IS NULL"), "unmatched", -1))
    parts.append(_step(marts.sales_lines(sales, product, store, calendar), "mart"))
    parts.append(_step(sales, "current"))  # names every currency of the history

    def total(step: str) -> Column:
        here = F.col("step") == step
        return F.struct(
            F.lit(step).alias("step"),
            F.coalesce(F.sum(F.when(here, F.col("lines"))), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.sum(F.when(here, F.col("revenue"))), F.lit(0)).cast(marts.MONEY).alias("revenue"),
        )

    steps = reduce(DataFrame.unionByName, parts).groupBy("CurrencyCode").agg(F.array(*map(total, STEPS)).alias("steps"))
    return steps.select("CurrencyCode", F.inline("steps"))


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue of the newest sales extract, followed step by step into the mart, per currency."""
    wh = warehouse_for(spark, source_dir)
    wh.replay(INPUTS)
    newest = wh.extracts.load_dates("sales")[-1]
    return reconcile(wh.extracts.extract("sales", newest), *(wh.current(t) for t in INPUTS))


def _moved_lines(wh: Warehouse, load) -> DataFrame:
    """Lines that a load changed, once per side, and all others once, with what became of them."""
    ts = F.lit(run_ts_for(load)).cast("timestamp")
    columns = ["SalesKey", *PLACED_BY]
    changes = wh.history_store("sales").run_changes(run_ts_for(load)).select(*columns, F.col("valid_to").isNull().alias("after"))
    placed = F.struct(*PLACED_BY)
    causes = changes.groupBy("SalesKey").agg(F.max(F.when(F.col("after"), placed)).alias("a"), F.max(F.when(~F.col("after"), placed)).alias("b"))
    cause = F.expr("CASE WHEN b IS NULL THEN 'new' WHEN a IS NULL THEN 'cancelled' WHEN a <=> b THEN 'reference' ELSE 'corrected' END")
    sides = F.array(F.struct(F.col("a").alias("line"), F.lit(True).alias("after"), F.lit(False).alias("before")),
                    F.struct(F.col("b").alias("line"), F.lit(False).alias("after"), F.lit(True).alias("before")))
    changed = causes.select("SalesKey", cause.alias("cause"), F.inline(sides)).where("line IS NOT NULL").select("SalesKey", "cause", "line.*", "after", "before")
    kept = wh.current("sales", load).where(F.col("valid_from") < ts)
    return changed.unionByName(kept.select("SalesKey", F.lit("reference").alias("cause"), *PLACED_BY, F.lit(True).alias("after"), F.lit(True).alias("before")))


def restatement(wh: Warehouse, before, load) -> DataFrame:
    """Changes of reported revenue from the load ``before`` to ``load``, by month, currency and cause.

    Lines that the load left alone can only move with their product, store or
    day.  They meet both states of these in one join, and those that did not
    move, nearly all, are gone before anything is shuffled by line.
    """

    def states(table: str, *columns: str) -> DataFrame:
        """Both states of a dimension, one row per key; NULL where the key was absent."""
        row = F.struct(*columns)
        now, then = (wh.current(table, d).select(F.col(columns[0]).alias("key"), row.alias(n)) for d, n in ((load, "now"), (before, "then")))
        return now.join(then, "key", "full_outer").select(F.col("key").alias(f"{table}_key"), F.col("now").alias(f"{table}_now"), F.col("then").alias(f"{table}_then"))

    lines = _moved_lines(wh, load)
    for table, column, read in (("product", "ProductKey", ["ProductKey"]), ("store", "StoreKey", ["StoreKey"]), ("date", "OrderDate", ["Date", "Year", "MonthNumber"])):
        lines = lines.join(states(table, *read), F.col(column) == F.col(f"{table}_key"))

    def revenue(side: str, state: str) -> Column:
        held = F.col(side) & F.expr(" AND ".join(f"{t}_{state} IS NOT NULL" for t in ("product", "store", "date")))
        return F.when(held, _revenue()).otherwise(F.lit(0).cast(marts.MONEY))

    lines = lines.withColumns({"revenue_now": revenue("after", "now"), "revenue_then": revenue("before", "then")})
    same = "date_now.Year <=> date_then.Year AND date_now.MonthNumber <=> date_then.MonthNumber"

    def at(state: str, change: str) -> str:
        return f"named_struct('Year', date_{state}.Year, 'MonthNumber', date_{state}.MonthNumber, 'change', CAST({change} AS {marts.MONEY}))"

    moves = F.expr(f"""CASE WHEN {same} THEN array({at('now', 'revenue_now - revenue_then')})
                       ELSE array({at('now', 'revenue_now')}, {at('then', '-revenue_then')}) END""")
    moved = lines.select("SalesKey", "cause", "CurrencyCode", F.inline(moves)).where("change != 0")
    group = ["Year", "MonthNumber", "CurrencyCode", "cause"]
    by_line = moved.groupBy("SalesKey", *group).agg(F.sum("change").alias("change")).where("change != 0")
    return by_line.groupBy(*group).agg(F.count("*").alias("lines"), F.sum("change").cast(marts.MONEY).alias("revenue_change")).select(
        F.lit(load).alias("LoadDate"), *group, "lines", "revenue_change"
    )


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each load moved the revenue reported for each month, by cause.

    ``new`` and ``cancelled`` lines came or went, ``corrected`` ones changed
    themselves, and under ``reference`` their product, store or day did.
    """
    wh = warehouse_for(spark, source_dir)
    wh.replay(INPUTS)
    loads = sorted({d for t in INPUTS for d in wh.extracts.load_dates(t)})
    changes = [restatement(wh, before, load) for before, load in zip(loads, loads[1:])]
    return reduce(DataFrame.unionByName, changes) if changes else restatement(wh, loads[0], loads[0]).limit(0)


def versions_as_sold(history: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Versions of ``history`` with the order days, since 1970, that they answer for.

    A version answers from the first day that it saw begin until the next one
    does so, and the first version also for all days before.  Each day thus has
    one version: that valid at its start, else the latest before, else the earliest.
    """
    day = 86_400_000_000
    begins = F.ceil(F.unix_micros("valid_from") / F.lit(day))
    by_key = Window.partitionBy(key).orderBy("valid_from")
    return history.where(F.col(key).isNotNull()).select(
        key, *columns,
        F.when(F.row_number().over(by_key) > 1, begins).alias("sold_from"),
        F.lead(begins).over(by_key).alias("sold_until"),
    )


def sales_as_sold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales performance with each order's products and stores as they stood on its day.

    Renaming a product or closing a store leaves earlier sales as they were reported.
    """
    wh = warehouse_for(spark, source_dir)
    wh.replay(INPUTS)
    lines = wh.current("sales").select("OrderKey", "ProductKey", "StoreKey", "OrderDate", "Quantity", "NetPrice", "UnitCost", "CurrencyCode")
    sold = F.unix_date("OrderDate")
    for table, key, columns in (("product", "ProductKey", ["CategoryKey", "CategoryName", "Brand", "ProductName"]), ("store", "StoreKey", ["StoreCode", "CountryName"])):
        versions = versions_as_sold(wh.history(table), key, columns).withColumnRenamed(key, "version_of")
        answers = (F.col("sold_from").isNull() | (sold >= F.col("sold_from"))) & (F.col("sold_until").isNull() | (sold < F.col("sold_until")))
        lines = lines.join(versions, (F.col(key) == F.col("version_of")) & answers).drop("version_of", "sold_from", "sold_until")
    days = wh.current("date").select(F.col("Date").alias("OrderDate"), "Year", "Month", "MonthNumber")
    return marts.sales_performance_from_lines(lines.join(days, "OrderDate"))

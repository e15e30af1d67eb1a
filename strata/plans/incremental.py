"""Keeping the sales performance mart current after each load, incrementally.

After a history run only some mart groups can change: those holding a sales
line that the run changed, and those holding a line whose product, store or day
it changed, each in a column that the mart reads.  Those groups are found on both sides of
the run (old and new dimension values), recomputed from the current lines,
and swapped into the stored mart; every other group is carried over as it
was.  Distinct order counts are not additive, which is why a touched group
is recomputed from its lines rather than patched with deltas.  The result is
the full rebuild's, at the cost of the changed groups plus one pass over the
stored mart.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import marts
from strata.plans.warehouse import Warehouse, warehouse_for
from strata.sources.history_store import run_ts_for
from strata.sources.tables import TableStore

KEYS = marts.SALES_PERFORMANCE_KEYS
DIM_KEYS = {"product": "ProductKey", "store": "StoreKey", "date": "Date"}
#: Columns of each history that the mart depends on.
READ_COLUMNS = {
    "sales": ("OrderKey", "ProductKey", "StoreKey", "OrderDate", "Quantity", "NetPrice", "UnitCost", "CurrencyCode"),
    "product": ("CategoryKey", "CategoryName", "Brand", "ProductName"),
    "store": ("StoreCode", "CountryName"),
    "date": ("Year", "Month", "MonthNumber"),
}


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[k])
    return cond


def _changed_keys(wh: Warehouse, table: str, key: str, ts: datetime) -> DataFrame:
    """Distinct keys for which the run at ``ts`` changed something that the mart reads.

    A version closed and another opened with equal values cancel out, such as a
    line that only got its delivery date.  Only that run's own output is read,
    never the older history.
    """
    changes = wh.history_store(table).run_changes(ts)
    balance = changes.groupBy(*dict.fromkeys((key, *READ_COLUMNS[table]))).agg(F.sum(F.when(F.col("valid_to").isNull(), 1).otherwise(-1)).alias("n"))
    return balance.where("n != 0").select(key).distinct()


def affected_groups(
    sales_before: DataFrame,
    sales_after: DataFrame,
    dims_before: dict[str, DataFrame],
    dims_after: dict[str, DataFrame],
    sales_changed: DataFrame,
    dims_changed: dict[str, DataFrame],
) -> DataFrame:
    """Mart group keys that a run can have changed, from both sides of it.

    ``sales_changed`` holds the ``SalesKey`` of lines opened or closed by the
    run; ``dims_changed`` the keys of dimension rows opened or closed by it.
    """

    def side(sales: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
        s = sales.join(sales_changed.withColumn("_hit", F.lit(True)), "SalesKey", "left")
        for name, key in DIM_KEYS.items():
            changed = dims_changed.get(name)
            if changed is None:
                continue
            col = "OrderDate" if name == "date" else key
            s = s.join(
                changed.select(F.col(key).alias(f"_c_{name}")).withColumn(f"_hit_{name}", F.lit(True)),
                F.col(col) == F.col(f"_c_{name}"),
                "left",
            )
        hit = F.col("_hit").isNotNull()
        for name in DIM_KEYS:
            if dims_changed.get(name) is not None:
                hit = hit | F.col(f"_hit_{name}").isNotNull()
        lines = marts.sales_lines(s.where(hit), dims["product"], dims["store"], dims["date"])
        return lines.select(*KEYS)

    return side(sales_before, dims_before).unionByName(side(sales_after, dims_after)).distinct()


def update_mart(
    previous: DataFrame | None,
    sales_after: DataFrame,
    dims_after: dict[str, DataFrame],
    affected: DataFrame | None,
) -> DataFrame:
    """The mart after a run: untouched groups carried over, touched ones recomputed."""
    if previous is None or affected is None:
        return marts.sales_performance(
            sales_after, dims_after["product"], dims_after["store"], dims_after["date"]
        )
    lines = marts.sales_lines(
        sales_after, dims_after["product"], dims_after["store"], dims_after["date"]
    )
    recompute_lines = lines.join(affected, _null_safe_on(lines, affected, KEYS), "left_semi")
    recomputed = marts.sales_performance_from_lines(recompute_lines)
    kept = previous.join(affected, _null_safe_on(previous, affected, KEYS), "left_anti")
    return kept.unionByName(recomputed)


def incremental_sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stored sales performance mart after each load, kept up to date incrementally.

    One row per load date and mart row stored after it.  Each load's mart is
    written before the next load is applied; a restart resumes at the first
    load whose mart is missing.
    """
    wh = warehouse_for(spark, source_dir)
    tables = ("sales", "product", "store", "date")
    wh.replay(tables)
    loads = sorted({d for t in tables for d in wh.extracts.load_dates(t)})
    store = TableStore(spark, f"{wh.root}/gold/incremental")
    previous, prev_load, outputs = None, None, []
    for load in loads:
        name = f"sales_performance_{load:%Y%m%d}"
        if store.location(name) is None:
            mart = _mart_after(wh, previous, prev_load, load)
            store.replace(mart, name)
        previous, prev_load = store.read(name), load
        outputs.append(previous.select(F.lit(load).alias("LoadDate"), *previous.columns))
    out = outputs[0]
    for o in outputs[1:]:
        out = out.unionByName(o)
    return out


def _mart_after(wh: Warehouse, previous, prev_load: date | None, load: date) -> DataFrame:
    ts = run_ts_for(load)
    after = {t: wh.current(t, load) for t in ("sales", "product", "store", "date")}
    if previous is None:
        return update_mart(None, after["sales"], after, None)
    before = {t: wh.current(t, prev_load) for t in ("sales", "product", "store", "date")}
    sales_changed = _changed_keys(wh, "sales", "SalesKey", ts)
    dims_changed = {name: _changed_keys(wh, name, key, ts) for name, key in DIM_KEYS.items()}
    affected = affected_groups(
        before["sales"], after["sales"], before, after, sales_changed, dims_changed
    )
    return update_mart(previous, after["sales"], after, affected)

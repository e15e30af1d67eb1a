"""Forecast of the quantity that each store sells per product category and month.

A store sells few items of one category in a month, so the same month of the year
before says little about the next.  The forecast takes the level of two years,
drawn towards what the store's and the category's shares of all sales suggest
(the more, the fewer lines the pair has), times the season of the month, which is
learned from all sales together.  No growth is carried forward.
"""

from __future__ import annotations

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.plans import marts
from strata.plans.warehouse import warehouse_for
from strata.session import scratch_path
from strata.sources.tables import write_scratch

#: Months that the level of a store and category is taken from.
LEVEL_MONTHS = 24
#: Lines at which a pair's own sales weigh as much as what its shares suggest.
PRIOR_LINES = 100
#: Months held out to judge the forecast by, and months to come.
HELD_OUT, AHEAD = 12, 3


def add_months(month: date, n: int) -> date:
    years, months = divmod(month.month - 1 + n, 12)
    return date(month.year + years, months + 1, 1)


def seasons(totals: dict[date, int], cut: date) -> dict[int, float]:
    """Sales of each calendar month relative to the year around it, over whole years before ``cut``.

    1 for every month while there is no whole year.
    """
    ratios = defaultdict(list)
    first = min(totals, default=cut)
    while (start := add_months(cut, -12)) >= first:
        year = [add_months(start, n) for n in range(12)]
        mean = sum(totals.get(m, 0) for m in year) / 12
        for m in year if mean > 0 else []:
            ratios[m.month].append(totals.get(m, 0) / mean)
        cut = start
    return {m: sum(ratios[m]) / len(ratios[m]) if ratios[m] else 1.0 for m in range(1, 13)}


def forecast(monthly: DataFrame, totals: dict[date, int], cut: date, months: int) -> DataFrame:
    """(StoreKey, CategoryKey, month, forecast) for ``months`` months from ``cut`` on.

    ``monthly`` has the quantity and lines of each StoreKey, CategoryKey and
    month, ``totals`` the quantity of each month.  Only months before ``cut``
    are learned from; a pair without any gets what its shares suggest.
    """
    start = add_months(cut, -LEVEL_MONTHS)
    total = sum(q for m, q in totals.items() if start <= m < cut)
    level = (F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(cut))
    pairs = monthly.groupBy("StoreKey", "CategoryKey").agg(
        F.coalesce(F.sum(F.when(level, F.col("quantity"))), F.lit(0)).cast("double").alias("own"),
        F.coalesce(F.sum(F.when(level, F.col("lines"))), F.lit(0)).alias("lines"),
    )
    of_store, of_category = (F.sum("own").over(Window.partitionBy(c)) for c in ("StoreKey", "CategoryKey"))
    shares = of_store * of_category / F.lit(float(total)) if total else F.lit(0.0)
    weight = F.col("lines") / (F.col("lines") + PRIOR_LINES)
    pairs = pairs.withColumn("shares", shares).withColumn("level", (F.col("shares") + (F.col("own") - F.col("shares")) * weight) / LEVEL_MONTHS)
    season = seasons({m: q for m, q in totals.items() if m < cut}, cut)
    ahead = [add_months(cut, n) for n in range(months)]
    coming = F.array(*(F.struct(F.lit(m).alias("month"), F.lit(season[m.month]).alias("season")) for m in ahead))
    return pairs.select("StoreKey", "CategoryKey", "level", F.inline(coming)).select(
        "StoreKey", "CategoryKey", "month", (F.col("level") * F.col("season")).alias("forecast")
    )


def forecast_with_held_out_year(monthly: DataFrame, cut: date) -> DataFrame:
    """The coming months, and the last year as it would have been forecast at its start.

    ``actual`` is the quantity sold, 0 if none, and NULL for months to come.
    """
    totals = {r.month: r.q or 0 for r in monthly.groupBy("month").agg(F.sum("quantity").alias("q")).collect()}  # a row per month
    held_out = forecast(monthly, totals, add_months(cut, -HELD_OUT), HELD_OUT)
    sold = monthly.select(F.col("StoreKey").alias("s"), F.col("CategoryKey").alias("c"), F.col("month").alias("m"), "quantity")
    same = (F.col("StoreKey") == F.col("s")) & F.col("CategoryKey").eqNullSafe(F.col("c")) & (F.col("month") == F.col("m"))
    judged = held_out.join(sold, same, "left").withColumn("actual", F.coalesce("quantity", F.lit(0)).cast("bigint"))
    coming = forecast(monthly, totals, cut, AHEAD).withColumn("actual", F.lit(None).cast("bigint"))
    columns = ["StoreKey", "CategoryKey", "month", "actual", "forecast"]
    return judged.select(*columns).unionByName(coming.select(*columns))


def demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quantity that each store will sell per category in the month of the newest load and the two after."""
    wh = warehouse_for(spark, source_dir)
    tables = ("sales", "product", "store", "date")
    wh.replay(tables)
    cut = wh.extracts.load_dates("sales")[-1].replace(day=1)
    lines = marts.sales_lines(*(wh.current(t) for t in tables)).where(F.col("OrderDate") < F.lit(cut))
    monthly = lines.groupBy("StoreKey", "CategoryKey", F.trunc("OrderDate", "month").alias("month")).agg(
        F.sum("Quantity").alias("quantity"), F.count("*").alias("lines")
    )
    return forecast_with_held_out_year(write_scratch(monthly, scratch_path(wh.root, "demand")), cut)

"""Gold marts: sales performance, delivery logistics and customer segmentation.

Each mart is a pure function of current-version DataFrames.  Joins are plain
inner equi-joins with no hint: the dimensions are small and Spark (with AQE at
run time) broadcasts them only when their measured size is under the
broadcast threshold, otherwise it shuffles.  Facts keep their partial
aggregation before the shuffle, so a store or customer holding a large share
of the lines is combined map-side.  ``count(DISTINCT OrderKey)`` is planned as
a two-level aggregate keyed by ``(group, OrderKey)``, which spreads a hot
group's orders over many tasks.  Sales performance has nearly as many groups as
lines, so nothing combines before the shuffle; its lines are dealt by group
once, and carry short codes in place of names.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.arithmetic import days_between, exact_round_ratio, percent_ratio, unscaled
from strata.operators.ranking import global_rank, label_top_fraction
from strata.plans.warehouse import Warehouse, warehouse_for
from strata.session import scratch_path
from strata.sources.history_store import run_ts_for
from strata.sources.tables import literal_rows, write_scratch

#: Group columns of the sales performance mart, in output order.
SALES_PERFORMANCE_KEYS = (
    "Year",
    "Month",
    "MonthNumber",
    "StoreKey",
    "StoreCode",
    "CountryName",
    "CategoryKey",
    "CategoryName",
    "Brand",
    "ProductName",
    "CurrencyCode",
)

#: Group columns of the category-grain sales mart.
SALES_BY_CATEGORY_KEYS = (
    "Year",
    "Month",
    "MonthNumber",
    "StoreKey",
    "StoreCode",
    "CountryName",
    "CategoryKey",
    "CategoryName",
    "CurrencyCode",
)

#: Group columns of the sales marts that come from each dimension.
DIMENSION_COLUMNS = {
    "product": ("CategoryKey", "CategoryName", "Brand", "ProductName"),
    "store": ("StoreKey", "StoreCode", "CountryName"),
    "date": ("Year", "Month", "MonthNumber"),
}

#: Group columns of the delivery logistics mart, in output order.
DELIVERY_KEYS = ("Year", "Month", "MonthNumber", "StoreKey", "StoreCode", "CountryName", "State")

#: Days after the order date beyond which a delivery is late.
LATE_AFTER_DAYS = 7

#: Share of customers, by spend rank, labelled as the top segment.
TOP_FRACTION = 0.10
TOP_LABEL = "Top 10%"
STANDARD_LABEL = "Standard"

#: Names of the gold tables.
MART_TABLES = ("sales_performance", "delivery_logistics", "customer_segmentation")

MONEY = "decimal(38,4)"


def _money_sum(expr: Column) -> Column:
    return F.sum(expr).cast(MONEY)


def sales_lines(
    sales: DataFrame, product: DataFrame, store: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Current sales lines joined to their current product, store and day.

    Unmatched or NULL keys drop the line (inner joins); the fact comes first.
    Only the columns the marts read are selected, so the scans are pruned.
    """
    s = sales.select(
        "OrderKey",
        "ProductKey",
        "StoreKey",
        "OrderDate",
        "DeliveryDate",
        "CustomerKey",
        "Quantity",
        "NetPrice",
        "UnitCost",
        "CurrencyCode",
        "ExchangeRate",
    )
    p = product.select("ProductKey", "CategoryKey", "CategoryName", "Brand", "ProductName")
    st = store.select("StoreKey", "StoreCode", "CountryName", "State")
    d = calendar.select(F.col("Date").alias("_day"), "Year", "Month", "MonthNumber")
    return (
        s.join(p, "ProductKey", "inner")
        .join(st, "StoreKey", "inner")
        .join(d, F.col("OrderDate") == F.col("_day"), "inner")
        .drop("_day")
    )


def _line_measures(df: DataFrame) -> DataFrame:
    revenue = F.col("NetPrice") * F.col("Quantity")
    cost = F.col("UnitCost") * F.col("Quantity")
    return df.withColumns({"_revenue": revenue, "_cost": cost, "_margin": revenue - cost})


def sales_performance(
    sales: DataFrame,
    product: DataFrame,
    store: DataFrame,
    calendar: DataFrame,
    keys: tuple[str, ...] = SALES_PERFORMANCE_KEYS,
) -> DataFrame:
    """Revenue, cost and margin per group of ``keys`` (default: the mart grain).

    Sums skip NULL terms; the margin is summed per line, so a line with a NULL
    price or cost adds nothing to it.  ``MarginRate`` is ``100 * margin /
    revenue`` rounded half away from zero to 2 places, NULL on zero revenue.
    """
    lines = sales.select("OrderKey", "ProductKey", "StoreKey", "OrderDate", "Quantity", "NetPrice", "UnitCost", "CurrencyCode")
    codes, names = [k for k in keys if k == "CurrencyCode"], []
    for name, dim, key, line_key in (
        ("product", product, "ProductKey", "ProductKey"),
        ("store", store, "StoreKey", "StoreKey"),
        ("date", calendar, "Date", "OrderDate"),
    ):
        columns = [k for k in keys if k in DIMENSION_COLUMNS[name]]
        code = [f"_{name}", f"_{name}_no"]
        coded = _with_code(dim, key, columns, code)
        lines = lines.join(coded.select(F.col(key).alias(line_key), *code), line_key, "inner")
        names.append((coded.select(*code, *columns).distinct(), code))
        codes += code
    out = sales_performance_from_lines(lines, codes)
    for named, code in names:
        out = out.join(named, code, "inner")
    return out.select(*keys, *[c for c in out.columns if c not in codes and c not in keys])


def _with_code(dim: DataFrame, key: str, columns: list[str], code: list[str]) -> DataFrame:
    """``dim`` with a short ``code`` for its values of ``columns``.

    It is the least key with these values and, should a key repeat with other
    values, a number that tells them apart.  Rows without a key are left out.
    """
    least, number = code
    return (
        dim.where(F.col(key).isNotNull())
        .select(*dict.fromkeys((key, *columns)))
        .withColumn(least, F.min(key).over(Window.partitionBy(*columns)))
        .withColumn(number, F.dense_rank().over(Window.partitionBy(least).orderBy(*columns)))
    )


def sales_performance_from_lines(
    lines: DataFrame, keys: Sequence[str] = SALES_PERFORMANCE_KEYS
) -> DataFrame:
    """The sales performance measures over already joined lines.

    Dealing the lines by group serves both levels of the distinct count.
    """
    needed = dict.fromkeys((*keys, "OrderKey", "Quantity", "NetPrice", "UnitCost"))
    lines = _line_measures(lines.select(*needed).repartition(*keys))
    agg = lines.groupBy(*keys).agg(
        F.count_distinct("OrderKey").alias("TotalOrders"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
        _money_sum(F.col("_revenue")).alias("TotalRevenue"),
        _money_sum(F.col("_cost")).alias("TotalCost"),
        _money_sum(F.col("_margin")).alias("TotalMargin"),
    )
    return agg.withColumn("MarginRate", percent_ratio("TotalMargin", "TotalRevenue", 2))


def sales_in_base_currency(
    sales: DataFrame, product: DataFrame, store: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Sales performance with amounts in US dollars before they are added.

    A line's rate is its USD-to-currency ``ExchangeRate``, so dollars are the
    amount divided by the rate; a NULL or zero rate leaves the line's amounts
    NULL.  Without the currency in the grain, currencies add up.
    """
    keys = tuple(k for k in SALES_PERFORMANCE_KEYS if k != "CurrencyCode")
    lines = sales_lines(sales, product, store, calendar)
    rate = F.when(F.col("ExchangeRate") != 0, F.col("ExchangeRate").cast("double"))
    revenue = (F.col("NetPrice") * F.col("Quantity")).cast("double") / rate
    cost = (F.col("UnitCost") * F.col("Quantity")).cast("double") / rate
    agg = (
        lines.withColumns({"_rev": revenue, "_cost": cost, "_margin": revenue - cost})
        .groupBy(*keys)
        .agg(
            F.count_distinct("OrderKey").alias("TotalOrders"),
            F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
            F.sum("_rev").alias("TotalRevenueUSD"),
            F.sum("_cost").alias("TotalCostUSD"),
            F.sum("_margin").alias("TotalMarginUSD"),
        )
    )
    rev = F.col("TotalRevenueUSD")
    return agg.withColumn(
        "MarginRate", F.when(rev != 0, F.lit(100.0) * F.col("TotalMarginUSD") / rev)
    )


def delivered_lines(sales: DataFrame, store: DataFrame, calendar: DataFrame) -> DataFrame:
    """Delivered current lines with their store, order month and days taken."""
    s = sales.where(F.col("DeliveryDate").isNotNull()).select(
        "OrderKey", "StoreKey", "OrderDate", "DeliveryDate"
    )
    st = store.select("StoreKey", "StoreCode", "CountryName", "State")
    d = calendar.select(F.col("Date").alias("_day"), "Year", "Month", "MonthNumber")
    return (
        s.join(st, "StoreKey", "inner")
        .join(d, F.col("OrderDate") == F.col("_day"), "inner")
        .drop("_day")
        .withColumn("_days", days_between("DeliveryDate", "OrderDate"))
    )


def delivery_logistics(
    sales: DataFrame, store: DataFrame, calendar: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Delivery time and lateness per order month and store, counted over lines.

    ``TotalDelayedOrders`` counts *lines* over the limit while
    ``TotalOrdersDelivered`` counts distinct orders, so the rate can exceed 100;
    :func:`delivery_by_order` is the per-order form.
    """
    lines = delivered_lines(sales, store, calendar)
    agg = lines.groupBy(*DELIVERY_KEYS).agg(
        F.count_distinct("OrderKey").alias("TotalOrdersDelivered"),
        F.sum("_days").alias("_sum_days"),
        F.count("_days").alias("_n_days"),
        F.count(F.when(F.col("_days") > late_after_days, 1)).alias("TotalDelayedOrders"),
    )
    return _delivery_output(agg)


def delivery_by_order(
    sales: DataFrame, store: DataFrame, calendar: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Delivery per order: each order counts once, by its longest line delay."""
    lines = delivered_lines(sales, store, calendar)
    orders = lines.groupBy(*DELIVERY_KEYS, "OrderKey").agg(F.max("_days").alias("_days"))
    agg = orders.groupBy(*DELIVERY_KEYS).agg(
        F.count(F.lit(1)).alias("TotalOrdersDelivered"),
        F.sum("_days").alias("_sum_days"),
        F.count("_days").alias("_n_days"),
        F.count(F.when(F.col("_days") > late_after_days, 1)).alias("TotalDelayedOrders"),
    )
    return _delivery_output(agg)


def _delivery_output(agg: DataFrame) -> DataFrame:
    return agg.select(
        *DELIVERY_KEYS,
        F.col("TotalOrdersDelivered").cast("bigint").alias("TotalOrdersDelivered"),
        exact_round_ratio("_sum_days", "_n_days", 1)
        .cast("decimal(10,1)")
        .alias("AverageDaysToDeliver"),
        F.col("TotalDelayedOrders").cast("bigint").alias("TotalDelayedOrders"),
        exact_round_ratio(F.col("TotalDelayedOrders") * 100, "TotalOrdersDelivered", 2).alias(
            "DelayRatePercentage"
        ),
    )


def customer_spend(sales: DataFrame) -> DataFrame:
    """Spend, distinct orders and basket value per customer key (NULL is a group)."""
    agg = sales.groupBy("CustomerKey").agg(
        _money_sum(F.col("NetPrice") * F.col("Quantity")).alias("TotalSpend"),
        F.count_distinct("OrderKey").alias("TotalOrders"),
    )
    return agg.withColumn(
        "AverageOrderValue",
        exact_round_ratio(unscaled("TotalSpend"), F.col("TotalOrders") * 10_000, 2),
    )


def ranked_customer_spend(sales: DataFrame, scratch: str) -> DataFrame:
    """Customer spend with its global rank and percent rank by spend, descending.

    The per-customer aggregate is written once under ``scratch`` and read back,
    so the ranking's small jobs do not recompute it.
    """
    spend = write_scratch(customer_spend(sales), scratch)
    return global_rank(
        spend,
        "TotalSpend",
        rank_col="SpendRank",
        percent_col="SpendPercentRank",
        scratch=f"{scratch}-values",
    )


def customer_segmentation(
    sales: DataFrame, customer: DataFrame, scratch: str, top_fraction: float = TOP_FRACTION
) -> DataFrame:
    """Spend, orders, basket and segment label per current customer.

    Every customer key is ranked first, unknown and NULL keys included; only
    then are customers joined, so those keys take ranks and vanish.
    """
    ranked = ranked_customer_spend(sales, scratch)
    return _segment_output(ranked, customer, label_top_fraction("SpendPercentRank", top_fraction))


def _segment_output(ranked: DataFrame, customer: DataFrame, label: Column) -> DataFrame:
    c = customer.select("CustomerKey", "Gender", "Age", "Continent", "Country", "State")
    return ranked.withColumn("CustomerSegment", label).join(c, "CustomerKey", "inner").select(
        "CustomerKey",
        "Gender",
        "Age",
        "Continent",
        "Country",
        "State",
        "TotalSpend",
        "TotalOrders",
        "AverageOrderValue",
        "CustomerSegment",
    )


def approx_customer_segmentation(
    sales: DataFrame,
    customer: DataFrame,
    scratch: str,
    top_fraction: float = TOP_FRACTION,
    relative_error: float = 0.002,
) -> DataFrame:
    """Segmentation with the top cut taken from one approximate spend quantile.

    No ranking at all: the spend at the cut is estimated with
    ``approxQuantile`` and every customer at or above it is top.  The label is
    monotone in spend, ties share it and NULL spend is standard.  A customer's
    percent rank can be off by about ``relative_error`` near the cut.
    """
    spend = write_scratch(customer_spend(sales), scratch)
    stats = spend.agg(
        F.count(F.lit(1)).alias("n"), F.count("TotalSpend").alias("m")
    ).first()
    n, m = int(stats["n"]), int(stats["m"])
    if m == 0:
        label = F.lit(STANDARD_LABEL)
    else:
        # the percent rank counts larger values among all n groups; NULLs sort
        # last, so the quantile is taken among the m non-NULL values.
        above = top_fraction * max(n - 1, 0)
        phi = min(max(1.0 - above / m, 0.0), 1.0)
        cut = spend.select(F.col("TotalSpend").cast("double").alias("v")).approxQuantile(
            "v", [phi], relative_error
        )[0]
        label = F.when(
            F.col("TotalSpend").cast("double") >= F.lit(cut), F.lit(TOP_LABEL)
        ).otherwise(F.lit(STANDARD_LABEL))
    return _segment_output(spend, customer, label)


def segment_profile(segments: DataFrame) -> DataFrame:
    """Customers, spend and basket by segment, gender, age band and geography."""
    band = (F.floor(F.col("Age") / 10) * 10).cast("int")
    agg = segments.withColumn("AgeBand", band).groupBy(
        "CustomerSegment", "Gender", "AgeBand", "Continent", "Country"
    ).agg(
        F.count(F.lit(1)).alias("Customers"),
        F.sum("TotalSpend").cast(MONEY).alias("TotalSpend"),
        F.sum("TotalOrders").cast("bigint").alias("TotalOrders"),
    )
    return agg.withColumn(
        "AverageOrderValue",
        exact_round_ratio(unscaled("TotalSpend"), F.col("TotalOrders") * 10_000, 2),
    )


# ---------------------------------------------------------------- queries


_ALL_INPUTS = ("sales", "product", "store", "date", "customer")


def _mart_inputs(wh: Warehouse, upto: date | datetime | None = None, tables=_ALL_INPUTS):
    """Current versions of the given histories, brought up to date concurrently."""
    wh.replay(tables)
    return {t: wh.current(t, upto) for t in tables}


def build_sales_performance(wh: Warehouse, upto=None) -> DataFrame:
    c = _mart_inputs(wh, upto, ("sales", "product", "store", "date"))
    return sales_performance(c["sales"], c["product"], c["store"], c["date"])


def build_delivery_logistics(wh: Warehouse, upto=None) -> DataFrame:
    c = _mart_inputs(wh, upto, ("sales", "store", "date"))
    return delivery_logistics(c["sales"], c["store"], c["date"])


def build_customer_segmentation(wh: Warehouse, upto=None) -> DataFrame:
    c = _mart_inputs(wh, upto, ("sales", "customer"))
    return customer_segmentation(c["sales"], c["customer"], scratch_path(wh.root, "spend"))


MART_BUILDERS = {
    "sales_performance": build_sales_performance,
    "delivery_logistics": build_delivery_logistics,
    "customer_segmentation": build_customer_segmentation,
}


def name_after(name: str, load_date: date) -> str:
    """The name under which the state of a gold table after a load is kept."""
    return f"{name}_{load_date:%Y%m%d}"


def refresh_mart(wh: Warehouse, name: str) -> DataFrame:
    """Rebuild one gold table in full from current history and return it."""
    wh.gold.replace(MART_BUILDERS[name](wh), name)
    return wh.gold.read(name)


def mart_sales_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, cost and margin by month, store, product and currency; replaces
    the gold ``sales_performance`` table and returns what it now holds."""
    return refresh_mart(warehouse_for(spark, source_dir), "sales_performance")


def mart_delivery_logistics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery time and lateness by order month and store; replaces the gold
    ``delivery_logistics`` table and returns what it now holds."""
    return refresh_mart(warehouse_for(spark, source_dir), "delivery_logistics")


def mart_customer_segmentation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spend, orders, basket and top-decile label per current customer; replaces
    the gold ``customer_segmentation`` table and returns what it now holds."""
    return refresh_mart(warehouse_for(spark, source_dir), "customer_segmentation")


def build_all_marts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the three gold tables in one run; one row per mart with its size.

    Each table is replaced atomically, so a mart that fails leaves its previous
    version readable and the others are still rebuilt.
    """
    wh = warehouse_for(spark, source_dir)
    _mart_inputs(wh)
    with ThreadPoolExecutor(max_workers=len(MART_TABLES)) as pool:
        counts = list(pool.map(lambda m: refresh_mart(wh, m).count(), MART_TABLES))
    return literal_rows(spark, list(zip(MART_TABLES, counts)), "mart_name string, rows bigint")


def mart_preview(spark: SparkSession, source_dir: str, n: int = 5) -> DataFrame:
    """A few rows of the gold sales performance table for a quick look."""
    wh = warehouse_for(spark, source_dir)
    if wh.gold.location("sales_performance") is None:
        refresh_mart(wh, "sales_performance")
    return wh.gold.read("sales_performance").limit(n)


def customer_spend_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Global spend rank and percent rank of every customer key, unknown ones included."""
    wh = warehouse_for(spark, source_dir)
    sales = wh.current("sales")
    ranked = ranked_customer_spend(sales, scratch_path(wh.root, "spend"))
    return ranked.select("CustomerKey", "TotalSpend", "TotalOrders", "SpendRank", "SpendPercentRank")


def sales_by_category_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales performance at month, store, category and currency grain, from lines."""
    c = _mart_inputs(warehouse_for(spark, source_dir), None, ("sales", "product", "store", "date"))
    return sales_performance(
        c["sales"], c["product"], c["store"], c["date"], keys=SALES_BY_CATEGORY_KEYS
    )


def sales_in_base_currency_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales performance in US dollars, currencies added together."""
    c = _mart_inputs(warehouse_for(spark, source_dir), None, ("sales", "product", "store", "date"))
    return sales_in_base_currency(c["sales"], c["product"], c["store"], c["date"])


def delivery_by_order_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery performance with each order counted once, by its longest delay."""
    c = _mart_inputs(warehouse_for(spark, source_dir), None, ("sales", "store", "date"))
    return delivery_by_order(c["sales"], c["store"], c["date"])


def segment_profile_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the two customer segments by gender, age band and geography."""
    wh = warehouse_for(spark, source_dir)
    return segment_profile(build_customer_segmentation(wh))


def approx_customer_segmentation_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer segmentation with an approximate top-decile cut, for very many customers."""
    wh = warehouse_for(spark, source_dir)
    c = _mart_inputs(wh, None, ("sales", "customer"))
    return approx_customer_segmentation(c["sales"], c["customer"], scratch_path(wh.root, "spend"))


def approx_distinct_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct orders and exact quantity per order month and currency.

    HyperLogLog++ with 1% relative standard deviation: one small sketch per
    group, merged across tasks, instead of an exact distinct aggregate.
    """
    c = _mart_inputs(warehouse_for(spark, source_dir), None, ("sales", "date"))
    s = c["sales"].select("OrderKey", "OrderDate", "CurrencyCode", "Quantity")
    d = c["date"].select(F.col("Date").alias("_day"), "Year", "MonthNumber")
    joined = s.join(d, F.col("OrderDate") == F.col("_day"), "inner")
    return joined.groupBy("Year", "MonthNumber", "CurrencyCode").agg(
        F.approx_count_distinct("OrderKey", 0.01).cast("bigint").alias("ApproxOrders"),
        F.sum("Quantity").cast("bigint").alias("TotalQuantity"),
    )


def mart_sales_performance_as_of(
    spark: SparkSession, source_dir: str, ts: datetime | None = None
) -> DataFrame:
    """The sales performance mart as the warehouse stood at instant ``ts``.

    Uses the versions valid at ``ts`` in place of the current ones.  Default:
    the start of the load before the newest, the moment its run applied.
    """
    wh = warehouse_for(spark, source_dir)
    tables = ("sales", "product", "store", "date")
    wh.replay(tables)
    if ts is None:
        loads = sorted({d for t in tables for d in wh.extracts.load_dates(t)})
        ts = run_ts_for(loads[-2] if len(loads) > 1 else loads[-1])
    c = {t: wh.history_store(t).as_of(ts) for t in tables}
    return sales_performance(c["sales"], c["product"], c["store"], c["date"])

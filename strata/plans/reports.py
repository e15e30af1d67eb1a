"""Operational reports over the raw extracts and the current histories.

They find what the marts silently drop or restate: late and cancelled lines,
lines without a matching dimension, disagreeing copies of the same facts and
gaps in the exchange rates.  All are joins and aggregates; the only values
that reach the driver are the load dates, one per daily extract.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.arithmetic import days_between, exact_round_ratio
from strata.functions.keys import surrogate_key
from strata.plans import marts, retail
from strata.plans.warehouse import warehouse_for
from strata.session import scratch_path
from strata.sources.tables import literal_rows

LOAD = retail.LOAD_DATE
LINE_KEY = ("OrderKey", "LineNumber")


def _date_map(pairs: list[tuple[date, date]]) -> Column:
    """A literal map from each load date to another one (e.g. the next)."""
    if not pairs:
        return F.create_map().cast("map<date,date>")
    flat = []
    for k, v in pairs:
        flat += [F.lit(k), F.lit(v)]
    return F.create_map(*flat)


def late_posted_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines first seen in an extract later than the one that should have held them.

    A line is late when its first load is not the first load of the table and
    its order date lies before the load preceding that first load.  One
    aggregate per line finds both at once: the smallest ``(LoadDate, OrderDate
    is NULL, OrderDate)`` is the first load with its smallest non-NULL order
    date, combined map-side before the shuffle.
    """
    wh = warehouse_for(spark, source_dir)
    loads = wh.extracts.load_dates("sales")
    previous = _date_map(list(zip(loads[1:], loads[:-1])))
    first = (
        wh.extracts.table("sales")
        .groupBy(*LINE_KEY)
        .agg(F.min(F.struct(LOAD, F.col("OrderDate").isNull().alias("_nul"), "OrderDate")).alias("_f"))
        .select(
            *LINE_KEY,
            F.col("_f.OrderDate").alias("OrderDate"),
            F.col(f"_f.{LOAD}").alias("first_load_date"),
        )
    )
    prev = F.element_at(previous, F.col("first_load_date"))
    return first.where(
        prev.isNotNull() & F.col("OrderDate").isNotNull() & (F.col("OrderDate") < prev)
    ).select(
        *LINE_KEY,
        "OrderDate",
        "first_load_date",
        days_between("first_load_date", "OrderDate").alias("days_late"),
    )


def cancelled_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines present in one full extract and absent from the next one.

    Each line's set of load dates is gathered by one aggregate (at most one
    entry per load, combined map-side); the disappearances are then found by
    array functions against the ordered list of load dates.
    """
    wh = warehouse_for(spark, source_dir)
    loads = wh.extracts.load_dates("sales")
    if len(loads) < 2:
        return literal_rows(
            spark, [], "OrderKey bigint, LineNumber int, last_seen date, missing_from date"
        )
    steps = F.array(
        *[
            F.struct(F.lit(a).alias("last_seen"), F.lit(b).alias("missing_from"))
            for a, b in zip(loads[:-1], loads[1:])
        ]
    )
    seen = wh.extracts.table("sales").groupBy(*LINE_KEY).agg(F.collect_set(LOAD).alias("_loads"))
    gone = F.filter(
        steps,
        lambda s: F.array_contains("_loads", s["last_seen"])
        & ~F.array_contains("_loads", s["missing_from"]),
    )
    return seen.select(*LINE_KEY, F.explode(gone).alias("g")).select(
        *LINE_KEY, "g.last_seen", "g.missing_from"
    )


def sales_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hashed line key of every distinct (order, line) seen in any load."""
    wh = warehouse_for(spark, source_dir)
    lines = (
        wh.extracts.table("sales")
        .select(*LINE_KEY)
        .where(F.col("OrderKey").isNotNull() & F.col("LineNumber").isNotNull())
        .distinct()
    )
    return lines.withColumn("SalesKey", surrogate_key(*LINE_KEY))


def sales_rate_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current non-USD lines whose carried rate is missing from, or disagrees with,
    the current rate table for their order day and currency."""
    wh = warehouse_for(spark, source_dir)
    wh.replay(("sales", "currency_exchange"))
    sales = wh.current("sales").where(
        F.col("CurrencyCode").isNull() | (F.col("CurrencyCode") != "USD")
    )
    rates = (
        wh.current("currency_exchange")
        .where(F.col("FromCurrency") == "USD")
        .select(F.col("Date").alias("_d"), F.col("ToCurrency").alias("_to"), "Exchange")
    )
    joined = sales.join(
        rates,
        (F.col("OrderDate") == F.col("_d")) & (F.col("CurrencyCode") == F.col("_to")),
        "left",
    )
    status = F.when(F.col("Exchange").isNull(), F.lit("no_rate")).when(
        ~F.col("ExchangeRate").eqNullSafe(F.col("Exchange")), F.lit("differs")
    )
    return joined.select(
        "SalesKey",
        "OrderDate",
        "CurrencyCode",
        "ExchangeRate",
        F.col("Exchange").alias("TableRate"),
        status.alias("status"),
    ).where(F.col("status").isNotNull())


def orphan_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current sales lines that some mart drops: no current product, store, day or customer.

    Each dimension is reduced to its distinct keys before a left join, so a
    line is never multiplied; a NULL key counts as missing.
    """
    wh = warehouse_for(spark, source_dir)
    wh.replay(("sales", "product", "store", "date", "customer"))
    s = wh.current("sales").select(
        "SalesKey", "ProductKey", "StoreKey", "OrderDate", "CustomerKey"
    )

    def keys(table: str, col: str, alias: str) -> DataFrame:
        return wh.current(table).select(F.col(col).alias(alias)).distinct().withColumn(
            f"{alias}_hit", F.lit(True)
        )

    joined = (
        s.join(keys("product", "ProductKey", "_p"), F.col("ProductKey") == F.col("_p"), "left")
        .join(keys("store", "StoreKey", "_s"), F.col("StoreKey") == F.col("_s"), "left")
        .join(keys("date", "Date", "_d"), F.col("OrderDate") == F.col("_d"), "left")
        .join(keys("customer", "CustomerKey", "_c"), F.col("CustomerKey") == F.col("_c"), "left")
    )
    flags = {
        "missing_product": F.col("_p_hit").isNull(),
        "missing_store": F.col("_s_hit").isNull(),
        "missing_date": F.col("_d_hit").isNull(),
        "missing_customer": F.col("_c_hit").isNull(),
    }
    any_missing = F.lit(False)
    for f in flags.values():
        any_missing = any_missing | f
    return joined.where(any_missing).select(
        "SalesKey", *[v.alias(k) for k, v in flags.items()]
    )


def orders_sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load: line keys only in sales, only in order rows, differing, or matched.

    Each side is reduced to one row per load and line key holding the sorted
    set of its distinct line tuples (combined map-side, so repeated rows never
    cross the network).  Both sides then share their partitioning and meet in
    one full outer join; a key matches when the two sets are equal, NULL equal
    to NULL.
    """
    wh = warehouse_for(spark, source_dir)
    key = [LOAD, "OrderKey", "LineNumber"]
    values = ["ProductKey", "Quantity", "UnitPrice", "NetPrice", "UnitCost"]

    def tuples(table: str, name: str) -> DataFrame:
        return (
            wh.extracts.table(table)
            .groupBy(*key)
            .agg(F.array_sort(F.collect_set(F.struct(*values))).alias(name))
        )

    joined = tuples("sales", "_s").join(tuples("order_rows", "_o"), key, "full_outer")
    has_s, has_o = F.col("_s").isNotNull(), F.col("_o").isNotNull()
    same = has_s & has_o & (F.col("_s") == F.col("_o"))
    return joined.groupBy(F.col(LOAD).alias("load_date")).agg(
        F.count(F.when(has_s & ~has_o, 1)).alias("only_in_sales"),
        F.count(F.when(has_o & ~has_s, 1)).alias("only_in_order_rows"),
        F.count(F.when(has_s & has_o & ~same, 1)).alias("differing"),
        F.count(F.when(same, 1)).alias("matched"),
    )


#: Header fields repeated on every sales line of an order.
HEADER_FIELDS = ("CustomerKey", "StoreKey", "OrderDate", "CurrencyCode")


def order_header_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose header row disagrees with the header fields on their lines.

    Each side is reduced to one row per load and order holding, per field, the
    sorted set of its distinct non-NULL values and whether a NULL occurs
    (combined map-side).  The two sides join once on load and order; a field
    mismatches when its sets or NULL flags differ.  Orders on one side only
    give no row.
    """
    wh = warehouse_for(spark, source_dir)
    key = [LOAD, "OrderKey"]

    def fields(table: str, side: str) -> DataFrame:
        aggs = []
        for c in HEADER_FIELDS:
            aggs.append(F.array_sort(F.collect_set(c)).alias(f"{side}_{c}"))
            aggs.append(F.max(F.col(c).isNull()).alias(f"{side}_{c}_null"))
        return wh.extracts.table(table).groupBy(*key).agg(*aggs)

    joined = fields("orders", "o").join(fields("sales", "s"), key, "inner")
    entries = F.array(
        *[
            F.when(
                (F.col(f"o_{c}") != F.col(f"s_{c}"))
                | (F.col(f"o_{c}_null") != F.col(f"s_{c}_null")),
                F.lit(c),
            )
            for c in HEADER_FIELDS
        ]
    )
    return joined.select(
        F.col(LOAD).alias("load_date"), "OrderKey", F.explode(F.array_compact(entries)).alias("column_name")
    )


def inactive_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current customers without any current sales line.

    The sales side is reduced to distinct customer keys first, so a customer
    holding a large share of the lines is collapsed map-side before the
    anti-join.
    """
    wh = warehouse_for(spark, source_dir)
    wh.replay(("sales", "customer"))
    buyers = wh.current("sales").select("CustomerKey").where(F.col("CustomerKey").isNotNull()).distinct()
    return (
        wh.current("customer")
        .join(buyers, "CustomerKey", "left_anti")
        .select("CustomerKey", "Continent", "Country", "State")
    )


def late_delivery_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current lines delivered more than seven days after their order; no joins."""
    s = warehouse_for(spark, source_dir).current("sales")
    days = days_between("DeliveryDate", "OrderDate")
    return s.where(days > marts.LATE_AFTER_DAYS).select(
        "SalesKey",
        "OrderKey",
        "LineNumber",
        "StoreKey",
        "OrderDate",
        "DeliveryDate",
        days.alias("DaysToDeliver"),
    )


def undelivered_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Backlog per store of current lines still without a delivery date."""
    s = warehouse_for(spark, source_dir).current("sales")
    return (
        s.where(F.col("DeliveryDate").isNull())
        .groupBy("StoreKey")
        .agg(
            F.count(F.lit(1)).alias("UndeliveredLines"),
            F.count_distinct("OrderKey").alias("UndeliveredOrders"),
            F.min("OrderDate").alias("OldestOrderDate"),
        )
    )


def exchange_rate_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days without a usable current rate inside each currency pair's span.

    The span of a pair runs from its first to its last day; each day of it is
    generated with ``sequence`` and anti-matched against the rates.
    """
    wh = warehouse_for(spark, source_dir)
    rates = wh.current("currency_exchange").select("FromCurrency", "ToCurrency", "Date", "Exchange")
    spans = rates.groupBy("FromCurrency", "ToCurrency").agg(
        F.min("Date").alias("_lo"), F.max("Date").alias("_hi")
    )
    days = spans.select(
        "FromCurrency", "ToCurrency", F.explode(F.sequence("_lo", "_hi")).alias("Date")
    )
    joined = days.join(
        rates.withColumn("_hit", F.lit(True)), ["FromCurrency", "ToCurrency", "Date"], "left"
    )
    reason = F.when(F.col("_hit").isNull(), F.lit("missing")).when(
        F.col("Exchange").isNull(), F.lit("null")
    )
    return joined.select(
        "FromCurrency", "ToCurrency", "Date", reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def segment_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose segment changed, appeared or vanished between the
    segmentation after the previous load and the one after the newest."""
    wh = warehouse_for(spark, source_dir)
    wh.replay(("sales", "customer"))
    loads = sorted(set(wh.extracts.load_dates("sales")) | set(wh.extracts.load_dates("customer")))
    before_day = loads[-2] if len(loads) > 1 else None

    def seg(upto):
        if upto is None:
            return literal_rows(spark, [], "CustomerKey bigint, CustomerSegment string")
        return marts.customer_segmentation(
            wh.current("sales", upto), wh.current("customer", upto), scratch_path(wh.root, "spend")
        ).select("CustomerKey", "CustomerSegment")

    before = seg(before_day).withColumnRenamed("CustomerSegment", "SegmentBefore")
    after = seg(loads[-1]).withColumnRenamed("CustomerSegment", "SegmentAfter")
    return (
        before.join(after, "CustomerKey", "full_outer")
        .where(~F.col("SegmentBefore").eqNullSafe(F.col("SegmentAfter")))
        .select("CustomerKey", "SegmentBefore", "SegmentAfter")
    )


def delivery_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivery delay and lateness by the weekday of the order.

    Current delivered lines joined to the calendar on their order day; one row
    per weekday and working-day flag: lines, distinct orders, mean days to
    deliver (1 place), lines over the seven-day limit and their share of the
    lines in percent (2 places).  Shows whether orders placed on some days ship
    late.  Stores are not joined, so lines of unknown stores count.
    """
    wh = warehouse_for(spark, source_dir)
    wh.replay(("sales", "date"))
    s = wh.current("sales").where(F.col("DeliveryDate").isNotNull()).select(
        "OrderKey", "OrderDate", days_between("DeliveryDate", "OrderDate").alias("_days")
    )
    cal = wh.current("date").select(
        F.col("Date").alias("_day"), "DayofWeekNumber", "DayofWeek", "WorkingDay"
    )
    agg = (
        s.join(cal, F.col("OrderDate") == F.col("_day"), "inner")
        .groupBy("DayofWeekNumber", "DayofWeek", "WorkingDay")
        .agg(
            F.count(F.lit(1)).alias("Lines"),
            F.count_distinct("OrderKey").alias("Orders"),
            F.sum("_days").alias("_sum"),
            F.count(F.when(F.col("_days") > marts.LATE_AFTER_DAYS, 1)).alias("LateLines"),
        )
    )
    return agg.select(
        "DayofWeekNumber",
        "DayofWeek",
        "WorkingDay",
        "Lines",
        "Orders",
        exact_round_ratio("_sum", "Lines", 1).cast("decimal(10,1)").alias("AverageDaysToDeliver"),
        "LateLines",
        exact_round_ratio(F.col("LateLines") * 100, "Lines", 2).alias("LateLinePercentage"),
    )


def _untracked_customer_columns() -> list[str]:
    """Customer columns that do not open a version when they change."""
    return [
        c for c in retail.columns("customer")
        if c not in retail.CUSTOMER_TRACKED and c != "CustomerKey"
    ]


def stale_customer_attributes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Untracked customer attributes that the current version holds out of date.

    A customer version opens only when address, occupation or company change,
    so other columns (age, gender, country, ...) keep the value they had when
    the version opened.  For each current customer whose key has exactly one
    distinct row in the newest extract, one row per untracked column whose
    stored value differs from that row (NULL equal to NULL): CustomerKey,
    column_name, stored_value and extract_value as text.
    """
    wh = warehouse_for(spark, source_dir)
    cols = _untracked_customer_columns()
    current = wh.current("customer").select("CustomerKey", *[F.col(c).alias(f"old_{c}") for c in cols])
    newest = wh.extracts.load_dates("customer")[-1]
    extract = wh.extracts.extract("customer", newest).where(F.col("CustomerKey").isNotNull())
    row = F.struct(*[F.col(c) for c in retail.columns("customer")])
    clean = (
        extract.groupBy("CustomerKey")
        .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("_lo").eqNullSafe(F.col("_hi")))
        .select("CustomerKey", *[F.col(f"_lo.{c}").alias(f"new_{c}") for c in cols])
    )
    joined = current.join(clean, "CustomerKey", "inner")
    entries = F.array(
        *[
            F.when(
                ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")),
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"old_{c}").cast("string").alias("stored_value"),
                    F.col(f"new_{c}").cast("string").alias("extract_value"),
                ),
            )
            for c in cols
        ]
    )
    return joined.select("CustomerKey", F.explode(F.array_compact(entries)).alias("e")).select(
        "CustomerKey", "e.column_name", "e.stored_value", "e.extract_value"
    )

"""The marts on small hand-built rows, and the plans they produce."""

from __future__ import annotations

import os
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from strata.plans import marts

SALES = (
    "OrderKey bigint, LineNumber int, OrderDate date, DeliveryDate date, CustomerKey bigint, "
    "StoreKey int, ProductKey bigint, Quantity int, NetPrice decimal(18,4), "
    "UnitCost decimal(18,4), CurrencyCode string, ExchangeRate decimal(18,6), valid_to timestamp"
)


def d(s):
    return date.fromisoformat(s) if s else None


def _sales(spark):
    # sales lines made up for the test: late, on-time, undelivered, unknown
    # store and customer, negative delay, zero revenue and a NULL cost
    rows = [
        (1, 0, "2024-01-10", "2024-01-18", 1, 1, 10, 2, "10", "6", "USD"),
        (1, 1, "2024-01-10", "2024-01-18", 1, 1, 11, 1, "30", "20", "USD"),
        (1, 2, "2024-01-10", "2024-01-18", 1, 1, 10, 1, "10", "6", "USD"),
        (2, 0, "2024-01-20", "2024-01-27", 2, 1, 10, 6, "10", "6", "EUR"),
        (3, 0, "2024-02-05", None, 3, 1, 11, 1, "0", "20", "USD"),
        (4, 0, "2024-02-05", "2024-02-06", 3, 9, 10, 1, "10", "6", "USD"),
        (5, 0, "2024-02-05", "2024-02-04", 99, 1, 10, 1, "5", None, "USD"),
    ]
    data = [
        (o, l, d(od), d(dd), c, s, p, q, Decimal(n), Decimal(u) if u else None, cur, Decimal("1"), None)
        for o, l, od, dd, c, s, p, q, n, u, cur in rows
    ]
    # a closed version that must not count anywhere
    data.append((1, 0, d("2024-01-10"), None, 1, 1, 10, 50, Decimal("99"), Decimal("1"), "USD",
                 Decimal("1"), datetime(2024, 3, 1)))
    return spark.createDataFrame(data, SALES).where(F.col("valid_to").isNull())


def _dims(spark):
    # products, a store and customers made up for the test
    product = spark.createDataFrame(
        [(10, "Speaker", "B", 1, "Audio"), (11, "Screen", "B", 1, "Audio")],
        "ProductKey bigint, ProductName string, Brand string, CategoryKey int, CategoryName string",
    )
    store = spark.createDataFrame([(1, 101, "Land", "ST")], "StoreKey int, StoreCode int, CountryName string, State string")
    cal = spark.sql(
        "SELECT d AS Date, year(d) AS Year, date_format(d, 'MMMM') AS Month, month(d) AS MonthNumber "
        "FROM (SELECT explode(sequence(DATE'2024-01-01', DATE'2024-12-31')) AS d)"
    )
    customer = spark.createDataFrame(
        [(1, "male", 30, "EU", "FR", "P"), (2, "female", 40, "EU", "FR", "P"), (3, "male", 50, "EU", "FR", "P")],
        "CustomerKey bigint, Gender string, Age int, Continent string, Country string, State string",
    )
    return product, store, cal, customer


def test_golden_sales_performance(spark):
    product, store, cal, _ = _dims(spark)
    got = {
        (r.MonthNumber, r.ProductName, r.CurrencyCode): (
            r.TotalOrders, r.TotalQuantity, r.TotalRevenue, r.TotalCost, r.TotalMargin, r.MarginRate
        )
        for r in marts.sales_performance(_sales(spark), product, store, cal).collect()
    }
    D = Decimal
    assert got == {
        (1, "Screen", "USD"): (1, 1, D("30"), D("20"), D("10"), D("33.33")),
        (1, "Speaker", "EUR"): (1, 6, D("60"), D("36"), D("24"), D("40.00")),
        (1, "Speaker", "USD"): (1, 3, D("30"), D("18"), D("12"), D("40.00")),
        (2, "Screen", "USD"): (1, 1, D("0"), D("20"), D("-20"), None),
        (2, "Speaker", "USD"): (1, 1, D("5"), None, None, None),
    }


def test_sales_performance_with_shared_missing_and_repeated_names(spark):
    _, _, cal, _ = _dims(spark)
    # made up for the test: two products of one name, one without a name, and keys that repeat with other values
    product = spark.createDataFrame(
        [(10, "Speaker", "B", 1, "Audio"), (11, "Speaker", "B", 1, "Audio"), (11, None, "B", 1, "Audio"),
         (10, "Horn", None, 1, "Audio"), (10, "Horn", None, 1, "Audio"), (None, "Horn", None, 1, "Audio")],
        "ProductKey bigint, ProductName string, Brand string, CategoryKey int, CategoryName string",
    )
    store = spark.createDataFrame(
        [(1, 101, "Land", "ST"), (1, None, "Land", "ST"), (None, 101, "Land", "ST")], "StoreKey int, StoreCode int, CountryName string, State string"
    )
    cal = cal.unionByName(cal.where("Date = '2024-02-05'").withColumn("Month", F.lit("Feb")))
    sales = _sales(spark)
    lines = marts.sales_lines(sales, product, store, cal)
    for keys in (marts.SALES_PERFORMANCE_KEYS, marts.SALES_BY_CATEGORY_KEYS):
        want = lines.groupBy(*keys).agg(F.count_distinct("OrderKey"), F.sum("Quantity"), F.sum(F.col("NetPrice") * F.col("Quantity")))
        got = marts.sales_performance(sales, product, store, cal, keys)
        assert got.columns[: len(keys)] == list(keys)
        got = got.select(*keys, "TotalOrders", "TotalQuantity", "TotalRevenue")
        assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, map(tuple, want.collect())))


def test_sales_performance_moves_lines_once_and_without_names(spark):
    product, store, cal, _ = _dims(spark)
    plan = marts.sales_performance(_sales(spark), product, store, cal)._jdf.queryExecution().executedPlan().toString()
    by_group = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "CurrencyCode" in line]
    assert len(by_group) == 1 and "ProductName" not in by_group[0]


def test_golden_delivery_logistics(spark):
    _, store, cal, _ = _dims(spark)
    got = {
        r.MonthNumber: (r.TotalOrdersDelivered, r.AverageDaysToDeliver, r.TotalDelayedOrders, r.DelayRatePercentage)
        for r in marts.delivery_logistics(_sales(spark), store, cal).collect()
    }
    assert got == {
        1: (2, Decimal("7.8"), 3, Decimal("150.00")),
        2: (1, Decimal("-1.0"), 0, Decimal("0.00")),
    }


def test_golden_customer_segmentation(spark, scratch):
    _, _, _, customer = _dims(spark)
    got = {
        r.CustomerKey: (r.TotalSpend, r.TotalOrders, r.AverageOrderValue, r.CustomerSegment)
        for r in marts.customer_segmentation(_sales(spark), customer, os.path.join(scratch, "s")).collect()
    }
    assert got == {
        1: (Decimal("60"), 1, Decimal("60.00"), "Top 10%"),
        2: (Decimal("60"), 1, Decimal("60.00"), "Top 10%"),
        3: (Decimal("10"), 2, Decimal("5.00"), "Standard"),
    }


def test_mart_plan_has_no_python_and_no_single_partition(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    from strata.plans.warehouse import warehouse_for

    wh = warehouse_for(spark, source)
    for build in (marts.build_sales_performance, marts.build_delivery_logistics):
        plan = build(wh)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_preview_rows_come_from_the_mart(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    mart = {tuple(r) for r in marts.mart_sales_performance(spark, source).collect()}
    preview = [tuple(r) for r in marts.mart_preview(spark, source).collect()]
    assert len(preview) == min(5, len(mart))
    assert len(set(preview)) == len(preview) and set(preview) <= mart


def test_approx_segmentation_within_bounds(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    exact = {r.CustomerKey: r for r in marts.customer_spend_rank(spark, source).collect()}
    approx = marts.approx_customer_segmentation_query(spark, source).collect()
    top_spend = [r.TotalSpend for r in approx if r.CustomerSegment == "Top 10%"]
    std_spend = [r.TotalSpend for r in approx if r.CustomerSegment == "Standard" and r.TotalSpend is not None]
    if top_spend and std_spend:
        assert max(std_spend) < min(top_spend)
    for r in approx:
        p = exact[r.CustomerKey].SpendPercentRank
        if r.TotalSpend is None:
            assert r.CustomerSegment == "Standard"
        elif p <= 0.09:
            assert r.CustomerSegment == "Top 10%"
        elif p > 0.11:
            assert r.CustomerSegment == "Standard"


def test_approx_distinct_orders_within_five_percent(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    from strata.plans.warehouse import warehouse_for

    wh = warehouse_for(spark, source)
    s = wh.current("sales")
    cal = wh.current("date").select(F.col("Date").alias("_d"), "Year", "MonthNumber")
    exact = {
        (r.Year, r.MonthNumber, r.CurrencyCode): (r.n, r.q)
        for r in s.join(cal, F.col("OrderDate") == F.col("_d"))
        .groupBy("Year", "MonthNumber", "CurrencyCode")
        .agg(F.count_distinct("OrderKey").alias("n"), F.sum("Quantity").alias("q"))
        .collect()
    }
    got = marts.approx_distinct_orders_by_month(spark, source).collect()
    assert len(got) == len(exact)
    for r in got:
        n, q = exact[(r.Year, r.MonthNumber, r.CurrencyCode)]
        assert abs(r.ApproxOrders - n) <= 0.05 * n
        assert r.TotalQuantity == q

"""What customers buy together and whether they come back, over current sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.duckdb_sql import current_sql
from strata.plans.warehouse import warehouse_for

#: The same results as plain SQL over the raw tables.
COHORT_RETENTION_SQL = f"""
    WITH s AS (SELECT CustomerKey AS c, date_trunc('month', OrderDate)::DATE AS m FROM ({current_sql('sales')})
               WHERE CustomerKey IS NOT NULL AND OrderDate IS NOT NULL),
    f AS (SELECT c, min(m) AS cohort_month FROM s GROUP BY c),
    n AS (SELECT cohort_month, count(*) AS customers FROM f GROUP BY cohort_month)
    SELECT cohort_month, m AS order_month, customers, count(DISTINCT c) AS active_customers,
           count(DISTINCT c) / customers::DOUBLE AS retention
    FROM s JOIN f USING (c) JOIN n USING (cohort_month) GROUP BY cohort_month, m, customers"""

BOUGHT_TOGETHER_SQL = f"""
    WITH s AS (SELECT DISTINCT OrderKey AS o, ProductKey AS p FROM ({current_sql('sales')})),
    n AS (SELECT p, count(*) AS orders FROM s GROUP BY p)
    SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together, na.orders AS orders_a, nb.orders AS orders_b,
           count(*)::DOUBLE * (SELECT count(DISTINCT o) FROM s) / (na.orders::DOUBLE * nb.orders) AS lift
    FROM s a JOIN s b ON a.o = b.o AND a.p < b.p JOIN n na ON na.p = a.p JOIN n nb ON nb.p = b.p
    GROUP BY a.p, b.p, na.orders, nb.orders"""


def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of the customers of each first-order month that order in each later month.

    Lines collapse to one row per customer and month before anything is joined,
    so a customer with a tenth of all lines weighs no more than its months.
    """
    sales = warehouse_for(spark, source_dir).current("sales").dropna(subset=["CustomerKey", "OrderDate"])
    months = sales.select("CustomerKey", F.trunc("OrderDate", "month").alias("order_month")).distinct()
    first = months.groupBy("CustomerKey").agg(F.min("order_month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count("*").alias("customers"))
    active = months.join(first, "CustomerKey").groupBy("cohort_month", "order_month").agg(F.count("*").alias("active_customers"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "order_month", "customers", "active_customers", (F.col("active_customers") / F.col("customers")).alias("retention")
    )


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products in the same order, with the lift over chance.

    The join is by order, and an order holds a few products, so a popular
    product does not multiply its rows.
    """
    sales = warehouse_for(spark, source_dir).current("sales")
    lines = sales.select("OrderKey", F.col("ProductKey").alias("product_a")).distinct()
    other = lines.select("OrderKey", F.col("product_a").alias("product_b"))
    pairs = lines.join(other, "OrderKey").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    sold = lines.groupBy("product_a").agg(F.count("*").alias("orders_a"))
    total = lines.select("OrderKey").distinct().count()
    lift = F.col("orders_together").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return (
        pairs.join(sold, "product_a")
        .join(sold.toDF("product_b", "orders_b"), "product_b")
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
    )

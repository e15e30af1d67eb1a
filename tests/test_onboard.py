"""Source schemas whose tables nobody declared."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.plans.onboard import onboard, onboard_and_profile
from strata.sources import bronze
from strata.sources.folders import FolderSource
from strata.sources.tables import literal_rows

DAY = date(2025, 3, 5)


def test_every_table_and_column_arrives(spark, scratch):
    source = FolderSource(spark, scratch, "shop_a")
    orders = spark.sql("SELECT 1L AS Id, CAST(NULL AS string) AS `odd name`, float('nan') AS f, array(1, 2) AS a, TIMESTAMP_NTZ'2025-01-01 00:00:00' AS t")
    orders.unionAll(orders).write.parquet(f"{scratch}/shop_a/select.parquet")
    spark.range(0).write.parquet(f"{scratch}/shop_a/Empty")
    spark.range(1).write.parquet(f"{scratch}/shop_a/_hidden")
    for _ in range(2):
        got = {tuple(r) for r in onboard_and_profile(spark, source, f"{scratch}/bronze", DAY).collect()}
        assert got == {("shop_a", "Empty", "id", 0, 0)} | {("shop_a", "select", c, 2, 2 if c == "odd name" else 0) for c in ("Id", "odd name", "f", "a", "t")}
    kept = spark.table("bronze_shop_a.`select`")
    assert kept.dtypes == orders.dtypes
    # A further table and a further column need no change to the job.
    spark.range(3).write.parquet(f"{scratch}/shop_a/more")
    orders.withColumn("new", F.lit(1)).write.mode("append").parquet(f"{scratch}/shop_a/select.parquet")
    got = {tuple(r)[1:] for r in onboard_and_profile(spark, source, f"{scratch}/bronze", DAY).collect()}
    assert ("more", "id", 3, 0) in got and ("select", "new", 3, 2) in got


def test_schemas_do_not_mix(spark, scratch):
    for schema, n in (("shop_b", 1), ("shop_c", 2)):
        spark.range(n).write.parquet(f"{scratch}/{schema}/customer")
        onboard(spark, FolderSource(spark, scratch, schema), f"{scratch}/bronze", DAY)
    assert spark.table("bronze_shop_b.customer").count() == 1 and spark.table("bronze_shop_c.customer").count() == 2


def test_any_source_will_do_and_a_failed_copy_leaves_the_earlier_one(spark, scratch):
    class Database:  # stands in for a relational source
        schema = "erp"
        rows = spark.range(5)

        def discover(self):
            return literal_rows(spark, [("erp", "stock")], "SchemaName string, TableName string")

        def read(self, table):
            return self.rows

    source = Database()
    onboard(spark, source, f"{scratch}/bronze", DAY)
    source.rows = spark.range(9).withColumn("id", F.when(F.col("id") == 7, F.raise_error(F.lit("connection lost"))).otherwise(F.col("id")).cast("long"))
    with pytest.raises(Exception, match="connection lost"):
        onboard(spark, source, f"{scratch}/bronze", DAY)
    assert spark.table("bronze_erp.stock").count() == 5
    source.rows = spark.range(6)
    onboard(spark, source, f"{scratch}/bronze", DAY)
    assert Counter(r.id for r in spark.table("bronze_erp.stock").collect()) == Counter(range(6))
    assert spark.read.parquet(bronze.bronze_folder(f"{scratch}/bronze", DAY, "erp", "stock")).count() == 6

"""Loads that arrive late, repeat, are empty or bring new columns."""

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.plans import history, publish, refresh, retail
from strata.plans.warehouse import Warehouse
from strata.sources.bronze import slice_predicates
from strata.sources.history_store import EmptyExtractError

LAST = date(2025, 3, 5)


@pytest.fixture
def source(spark, data_dir, scratch):
    """A source folder that holds the first two loads; ``source.arrive`` adds the third."""

    class Source(str):
        def arrive(self, extra=()):
            for name in retail.RAW_NAMES.values():
                rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet")).where(F.col("LoadDate") == LAST)
                rows = rows.withColumns({c: F.lit("new") for c in extra})
                rows.coalesce(1).write.mode("append").parquet(f"{self}/{name}.parquet")

    for name in retail.RAW_NAMES.values():
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        rows.where(F.col("LoadDate") < LAST).coalesce(1).write.parquet(f"{scratch}/source/{name}.parquet")
    return Source(f"{scratch}/source")


def test_a_load_that_arrives_later_is_seen(spark, data_dir, source):
    before = history.snapshot_store(spark, source).count()
    source.arrive()
    after = history.snapshot_store(spark, source).count()
    assert before < after == history.snapshot_store(spark, os.path.join(data_dir, "sf0.001")).count()


def test_repeating_an_old_load_changes_nothing(spark, source, scratch):
    source.arrive()
    wh = Warehouse(spark, source, f"{scratch}/warehouse", auto_replay=False)
    dates = wh.extracts.all_load_dates()
    sizes = [refresh.refresh(wh, d) for d in dates]
    newest = spark.table("bronze.sales").count()
    again = refresh.refresh(wh, dates[0])
    assert again["silver"] == sizes[-1]["silver"] and again["gold"] == sizes[-1]["gold"]
    assert spark.table("bronze.sales").count() == newest == sizes[-1]["bronze"]["sales"]

    names = publish.publish(wh, "silver_test", "gold_test")
    assert len(names) == 11
    for t, n in sizes[-1]["silver"].items():
        assert spark.sql(f"SELECT * FROM silver_test.{t}_snapshot").count() == n
    for m, n in sizes[-1]["gold"].items():
        assert spark.sql(f"SELECT * FROM gold_test.mart_{m}").count() == n


def test_empty_extract_is_refused_before_anything_is_written(spark, source, scratch):
    wh = Warehouse(spark, source, f"{scratch}/warehouse", auto_replay=False)
    with pytest.raises(EmptyExtractError):
        refresh.refresh(wh, LAST)
    assert not os.path.exists(f"{scratch}/warehouse/bronze") and not wh.history_store("sales").runs()


def test_slices_reach_the_scan(spark, source):
    sales = spark.read.parquet(f"{source}/raw_sales.parquet")
    slices = slice_predicates("OrderKey", 1, 1000, 4)
    assert sum(sales.where(p).count() for p in slices) == sales.count()
    plan = sales.where(slices[1])._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(OrderKey,250)" in plan and "LessThan(OrderKey,500)" in plan


def test_new_columns_reach_bronze_and_history(spark, source, scratch):
    wh = Warehouse(spark, source, f"{scratch}/warehouse", auto_replay=False)
    refresh.refresh(wh, wh.extracts.all_load_dates()[0])
    source.arrive(extra=["Channel"])
    refresh.refresh(wh, LAST)
    assert "Channel" in spark.table("bronze.store").columns
    assert wh.history_store("store").current().where("Channel = 'new'").count() > 0

"""Storage behaviour: sliced reads, registration, atomic replacement, refusals."""

from __future__ import annotations

import os
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.operators.scd2 import HistorySpec
from strata.plans import retail
from strata.sources import bronze
from strata.sources.extracts import DatedExtracts
from strata.sources.history_store import EmptyExtractError, HistoryStore
from strata.sources.tables import TableStore, register_external


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_sliced_read_returns_every_row_once(spark, data_dir):
    extracts = DatedExtracts(spark, os.path.join(data_dir, "odd"), retail.RAW_NAMES)
    newest = extracts.load_dates("sales")[-1]
    src = bronze.ExtractSource(extracts, newest)
    whole = _rows(src.read("sales"))
    lo, hi = src.read("sales").agg(F.min("OrderKey"), F.max("OrderKey")).first()
    for parts, lower, upper in ((1, lo, hi), (3, lo, hi), (7, lo + 5, hi - 5), (4, hi + 10, hi + 20)):
        assert _rows(src.read("sales", "OrderKey", lower, upper, parts)) == whole


def test_slices_keep_nulls(spark):
    df = spark.createDataFrame([(None, 1), (1, 2), (5, 3), (9, 4), (100, 5)], "k bigint, v int")
    got = _rows(bronze.sliced(df, "k", 2, 8, 3))
    assert got == _rows(df)


def test_register_reserved_names_and_odd_paths(spark, scratch):
    # reserved words as names, spaces, quotes and non-ASCII letters in paths
    db, table = "select", "date"
    a = os.path.join(scratch, "a dir")
    b = os.path.join(scratch, "b's földer")
    spark.createDataFrame([(1,)], "x int").write.parquet(a)
    spark.createDataFrame([(2,), (3,)], "x int").write.parquet(b)
    loc = os.path.join(scratch, "db")
    register_external(spark, db, table, a, loc)
    register_external(spark, db, table, a, loc)
    full = "`select`.`date`"
    assert spark.table(full).count() == 1
    register_external(spark, db, table, b, loc)
    assert sorted(r.x for r in spark.table(full).collect()) == [2, 3]


def test_failed_replace_keeps_previous_version(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace(spark.createDataFrame([(1,)], "x int"), "mart")
    bad = spark.createDataFrame([(0,)], "x int").select(
        F.raise_error(F.lit("boom")).cast("int").alias("x")
    )
    with pytest.raises(Exception):
        store.replace(bad, "mart")
    assert [r.x for r in store.read("mart").collect()] == [1]


def test_empty_extract_is_refused_and_not_committed(spark, scratch):
    spec = HistorySpec(name="e", columns=("k",), key="k", types={"k": "bigint"})
    store = HistoryStore(spark, scratch, spec)
    t1 = datetime(2024, 1, 1, tzinfo=timezone.utc)
    t2 = datetime(2024, 1, 2, tzinfo=timezone.utc)
    store.apply(spark.createDataFrame([(1,), (2,)], "k bigint"), t1)
    with pytest.raises(EmptyExtractError):
        store.apply(spark.createDataFrame([], "k bigint"), t2, allow_empty=False)
    fresh = HistoryStore(spark, scratch, spec)
    assert [r.run_ts for r in fresh.runs()] == [t1]
    assert fresh.current().count() == 2
    info = fresh.apply(spark.createDataFrame([], "k bigint"), t2, allow_empty=True)
    assert (info.closed, info.open_versions) == (2, 0)


def test_land_replaces_same_day(spark, scratch):
    df = spark.createDataFrame([(1,), (1,)], "x int")
    day = date(2025, 3, 5)
    p1 = bronze.land(df, scratch, "dbo", "t", day)
    p2 = bronze.land(df, scratch, "dbo", "t", day)
    assert p1 == p2 and p1.endswith("/20250305/dbo.t")
    assert spark.read.parquet(p1).count() == 2


def test_conform_maps_by_name_and_handles_truncation(spark):
    from decimal import Decimal

    df = spark.createDataFrame(
        [("1", Decimal("1.123456"), True, "x"), ("abc", Decimal("2.5"), False, "y")],
        "ID string, rate decimal(18,6), flag boolean, extra string",
    )
    target = "id int, rate decimal(18,4), flag boolean, missing date"
    out = bronze.conform(df, target, allow_truncation=True)
    assert out.columns == ["id", "rate", "flag", "missing"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == [
        "int", "decimal(18,4)", "boolean", "date"
    ]
    rows = sorted(out.collect(), key=lambda r: r.rate)
    assert [tuple(r) for r in rows] == [
        (1, Decimal("1.1235"), True, None),
        (None, Decimal("2.5000"), False, None),
    ]
    with pytest.raises(ValueError):
        bronze.conform(df, target, allow_truncation=False)
    exact = df.where(F.col("ID") == "1").select("ID", F.lit(Decimal("2.5")).cast("decimal(18,6)").alias("rate"))
    assert bronze.conform(exact, "id int, rate decimal(18,4)", allow_truncation=False).count() == 1

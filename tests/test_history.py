"""Type 2 history: the Spark runs against a plain-Python replay, and the golden case."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.operators.scd2 import HistorySpec
from strata.plans import retail
from strata.plans.warehouse import Warehouse
from strata.sources.history_store import HistoryStore
from tests.brute_history import raw_rows, replay


def _rows(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def replayed(request, spark, data_dir, tmp_path_factory):
    source = os.path.join(data_dir, request.param)
    wh = Warehouse(spark, source, str(tmp_path_factory.mktemp("wh")))
    wh.replay()
    return wh, source


@pytest.mark.parametrize("table", retail.TABLES)
def test_history_matches_plain_replay(replayed, table):
    wh, source = replayed
    spec = retail.HISTORY_SPECS[table]
    expected = replay(
        raw_rows(os.path.join(source, retail.RAW_NAMES[table] + ".parquet")),
        list(spec.columns),
        spec.key,
        key_parts=spec.key_parts,
        tracked=spec.tracked,
    )
    cols = [spec.key, *spec.columns, "valid_from", "valid_to"]
    got = wh.history(table)
    assert got.columns == list(spec.history_columns())
    got_rows = got.select(*cols).collect()
    assert len(got_rows) == len(expected)
    assert {tuple(r) for r in got_rows} == {tuple(v[c] for c in cols) for v in expected}
    ids = got.agg(F.count_distinct("version_id"), F.count("*")).first()
    assert ids[0] == ids[1]
    assert got.where(F.col("updated_at") != F.col("valid_from")).count() == 0


def test_rerun_changes_nothing(replayed):
    wh, _ = replayed
    store = wh.history_store("sales")
    before = [r.run_id for r in store.runs()]
    again = wh.replay_table("sales")
    assert [r.run_id for r in again] == before
    fresh = HistoryStore(wh.spark, f"{wh.root}/silver", retail.HISTORY_SPECS["sales"])
    assert [r.versions for r in fresh.runs()] == [r.versions for r in store.runs()]


def _t(day: int) -> datetime:
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def test_golden_customer_history(spark, scratch):
    spec = HistorySpec(
        name="people",
        columns=("CustomerKey", "City", "Age"),
        key="CustomerKey",
        tracked=("City",),
        types={"CustomerKey": "bigint", "City": "string", "Age": "int"},
    )
    schema = "CustomerKey bigint, City string, Age int"
    # customers made up for the test
    t1 = [(1, "Paris", 30), (2, "Lyon", 40), (3, None, 50), (4, "Nice", 60)]
    t2 = [(1, "Lille", 31), (2, "Lyon", 41), (3, "Metz", 50), (5, "Brest", 20)]
    t3 = t2 + [(4, "Nice", 60)]
    store = HistoryStore(spark, scratch, spec)
    for day, rows in ((1, t1), (2, t2), (3, t3), (4, t3)):
        store.apply(spark.createDataFrame(rows, schema), _t(day))
    got = _rows(store.history(), ["CustomerKey", "City", "Age", "valid_from", "valid_to"])

    def ts(day):
        return datetime(2024, 1, day)

    assert got == {
        (1, "Paris", 30, ts(1), ts(2)),
        (1, "Lille", 31, ts(2), None),
        (2, "Lyon", 40, ts(1), None),
        (3, None, 50, ts(1), ts(2)),
        (3, "Metz", 50, ts(2), None),
        (4, "Nice", 60, ts(1), ts(2)),
        (4, "Nice", 60, ts(3), None),
        (5, "Brest", 20, ts(2), None),
    }
    last = store.runs()[-1]
    assert (last.opened, last.closed) == (0, 0)


def test_quarantine_and_repeats(spark, scratch):
    spec = HistorySpec(
        name="q", columns=("k", "v"), key="k", types={"k": "bigint", "v": "string"}
    )
    schema = "k bigint, v string"
    store = HistoryStore(spark, scratch, spec)
    # rows made up for the test
    store.apply(spark.createDataFrame([(1, "a"), (2, "b")], schema), _t(1))
    # key 1 repeated identically, key 2 conflicting, NULL keys present
    second = [(1, "a"), (1, "a"), (2, "x"), (2, "y"), (None, "n"), (None, "m"), (3, None)]
    info = store.apply(spark.createDataFrame(second, schema), _t(2))
    assert (info.opened, info.closed, info.unchanged, info.quarantined_keys) == (1, 0, 2, 2)
    got = _rows(store.current(), ["k", "v"])
    assert got == {(1, "a"), (2, "b"), (3, None)}


def test_out_of_order_run_is_refused(spark, scratch):
    spec = HistorySpec(name="o", columns=("k",), key="k", types={"k": "bigint"})
    store = HistoryStore(spark, scratch, spec)
    store.apply(spark.createDataFrame([(1,)], "k bigint"), _t(2))
    with pytest.raises(ValueError):
        store.apply(spark.createDataFrame([(1,)], "k bigint"), _t(1))


def test_new_source_column_is_added(spark, scratch):
    spec = HistorySpec(name="d", columns=("k", "v"), key="k", types={"k": "bigint", "v": "string"})
    store = HistoryStore(spark, scratch, spec)
    store.apply(spark.createDataFrame([(1, "a"), (2, "b")], "k bigint, v string"), _t(1))
    store.apply(
        spark.createDataFrame([(1, "a", None), (2, "b", "new")], "k bigint, v string, w string"),
        _t(2),
    )
    hist = store.history()
    assert "w" in hist.columns
    got = _rows(hist, ["k", "v", "w", "valid_to"])
    assert got == {(1, "a", None, None), (2, "b", None, datetime(2024, 1, 2)), (2, "b", "new", None)}


def test_as_of_equals_validity_filter(replayed):
    from datetime import timedelta

    from strata.functions.keys import version_id
    from strata.operators.versions import current, valid_at

    wh, _ = replayed
    store = wh.history_store("customer")
    history = store.history()
    cols = list(retail.columns("customer"))
    first = store.runs()[0].run_ts
    instants = [first - timedelta(hours=1)]
    for r in store.runs():
        instants += [r.run_ts, r.run_ts + timedelta(hours=12)]
    for ts in instants:
        assert _rows(store.as_of(ts), cols) == _rows(valid_at(history, ts), cols), ts
    assert _rows(store.current(), cols) == _rows(current(history), cols)
    mismatched = history.where(version_id("CustomerKey", "valid_from") != F.col("version_id"))
    assert mismatched.count() == 0


def test_stored_keys_are_read_as_they_are(spark, scratch):
    spec = HistorySpec(name="s", columns=("a", "b", "v"), key="k", key_parts=("a", "b"), types={"a": "int", "b": "int", "v": "string"})
    schema = "a int, b int, v string"
    # rows made up for the test
    first, second = [(1, 1, "x"), (1, 2, "y"), (2, None, "z")], [(1, 1, "x"), (1, 2, "w")]
    store = HistoryStore(spark, scratch, spec)
    run = store.apply(spark.createDataFrame(first, schema), _t(1))
    # A history whose files hold the derived columns and are not bucketed.
    whole = HistoryStore(spark, f"{scratch}/whole", spec)
    store.current().withColumn("version_state", F.lit("open")).write.partitionBy("version_state").parquet(f"{whole.path}/run=first")
    whole._write_manifest([replace(run, open_at="run=first", closed_at="run=first", bucketed_by=())], 0, "first")
    for s in (store, whole):
        s.apply(spark.createDataFrame(second, schema), _t(2))
    assert sorted(whole.history().collect(), key=str) == sorted(store.history().collect(), key=str)
    assert whole.history().count() == 3 and whole.history().where("k IS NULL OR version_id IS NULL").count() == 0

"""Missed, faulty and compacted loads leave the histories that an in-order replay gives."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from strata.operators.scd2 import HistorySpec
from strata.plans import marts, publish, refresh, repair, retail
from strata.plans.warehouse import Warehouse, warehouse_for
from strata.sources.history_store import HistoryStore
from tests.brute_history import replay as brute_replay

DAYS = [datetime(2025, 3, d, tzinfo=timezone.utc) for d in range(1, 6)]
SPEC = HistorySpec("things", ("k", "a", "b"), "k", tracked=("a",), types={"k": "bigint", "a": "string", "b": "int"})
#: Keys that change, vanish, return, repeat, conflict or are NULL on some days.
EXTRACTS = [
    [(1, "x", 1), (2, "x", 1), (3, "x", 1), (4, "x", 1), (None, "x", 1), (8, "x", 1)],
    [(1, "x", 2), (2, "y", 2), (4, "x", 2), (5, "x", 2), (5, "x", 2), (6, "x", 2), (6, "y", 2), (8, "q", 2), (9, "n", 2)],
    [(1, "x", 3), (2, "x", 3), (3, "x", 3), (4, "z", 3), (5, "x", 3), (6, "x", 3), (8, "x", 3), (8, "y", 3)],
    [(1, "w", 4), (2, "x", 4), (3, None, 4), (5, "x", 4), (7, "x", 4), (8, "q", 4), (9, "n", 4)],
    [(1, "w", 5), (2, "y", 5), (3, None, 5), (4, "z", 5), (7, "x", 5), (9, "m", 5)],
]


def frame(spark, day):
    return spark.createDataFrame(EXTRACTS[day], "k bigint, a string, b int")


def store_of(spark, root, days):
    store = HistoryStore(spark, root, SPEC)
    for d in days:
        store.apply(frame(spark, d), DAYS[d], load_date=DAYS[d].date())
    return store


def expected(days):
    rows = [{"k": k, "a": a, "b": b, "LoadDate": DAYS[d].date()} for d in days for k, a, b in EXTRACTS[d]]
    found = brute_replay(rows, ["k", "a", "b"], "k", tracked=["a"])
    return sorted((v["k"], v["a"] or "", v["b"], v["valid_from"], v["valid_to"] or datetime.max) for v in found)


def seen(df):
    return sorted((r.k, r.a or "", r.b, r.valid_from, r.valid_to or datetime.max) for r in df.collect())


def same_as_replay(store, days):
    """Every read, at and between the loads, and every count."""
    for n in range(len(days)):
        upto = days[: n + 1]
        at = DAYS[days[n]] + timedelta(hours=5)
        assert seen(store.history(at)) == expected(upto)
        still_open = [v for v in expected(upto) if v[4] == datetime.max]
        assert seen(store.as_of(at)) == still_open
        run = store.last_run(at)
        assert (run.versions, run.open_versions) == (len(expected(upto)), len(still_open))
    assert seen(HistoryStore(store.spark, os.path.dirname(store.path), SPEC).history()) == expected(days)


@pytest.mark.parametrize("missed", [0, 2])
def test_inserted_load_equals_replay_in_order(spark, scratch, missed):
    store = store_of(spark, scratch, [d for d in range(4) if d != missed])

    def later(run):
        return frame(spark, DAYS.index(run.run_ts))

    def stopped(run):
        raise RuntimeError("stopped")

    before = seen(store.history())
    with pytest.raises(RuntimeError):
        store.insert(frame(spark, missed), DAYS[missed], stopped, DAYS[missed].date())
    assert seen(HistoryStore(spark, scratch, SPEC).history()) == before
    for _ in range(2):
        store.insert(frame(spark, missed), DAYS[missed], later, DAYS[missed].date())
        same_as_replay(store, [0, 1, 2, 3])
    store.apply(frame(spark, 4), DAYS[4], load_date=DAYS[4].date())
    same_as_replay(store, [0, 1, 2, 3, 4])


def test_compaction_changes_no_read(spark, scratch):
    store = store_of(spark, scratch, [0, 1, 2, 3])
    files = len(store.data_files())
    store.compact(timedelta(days=2))
    assert store.runs()[2].open_at and not store.runs()[1].open_at
    same_as_replay(store, [0, 1, 2, 3])
    store.compact()
    assert len(store.data_files()) < files
    assert [r.open_at is None for r in store.runs()] == [True, True, True, False]
    same_as_replay(store, [0, 1, 2, 3])
    store.compact()
    # Later loads, an undone load and a missed one still work on the compacted history.
    store.apply(frame(spark, 4), DAYS[4], load_date=DAYS[4].date())
    same_as_replay(store, [0, 1, 2, 3, 4])
    assert store.undo(DAYS[4]) and store.undo(DAYS[3]) and not store.undo(DAYS[3])
    same_as_replay(store, [0, 1, 2])
    store.apply(frame(spark, 4), DAYS[4], load_date=DAYS[4].date())
    store.insert(frame(spark, 3), DAYS[3], lambda run: frame(spark, DAYS.index(run.run_ts)), DAYS[3].date())
    same_as_replay(store, [0, 1, 2, 3, 4])


def test_only_the_newest_run_is_undone(spark, scratch):
    store = store_of(spark, scratch, [0, 1])
    with pytest.raises(ValueError):
        store.undo(DAYS[0])
    assert store.undo(DAYS[1]) and store.undo(DAYS[0]) and not store.runs()
    store.apply(frame(spark, 1), DAYS[1], load_date=DAYS[1].date())
    same_as_replay(store, [1])


def versions(wh, table):
    df = wh.history(table)
    return sorted(df.select([c for c in sorted(df.columns) if c != "version_id"]).collect(), key=str)


def test_missed_day_of_all_tables(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    found = repair.history_backfill_load(spark, source)
    assert found.columns == ["table_name", "record_key", "valid_from", "valid_to"]
    repaired, replayed = warehouse_for(spark, source, "backfill"), warehouse_for(spark, source)
    for t in retail.TABLES:
        assert versions(repaired, t) == versions(replayed, t), t
    assert found.count() == sum(replayed.history(t).count() for t in retail.TABLES)


def test_compaction_report(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    wh = warehouse_for(spark, source)
    for r in repair.history_compaction(spark, source).collect():
        assert r.files_after <= r.files_before
        assert r.rows == wh.current(r.table_name, r.load_date).count()


def test_undone_load_leaves_no_trace(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    wh = Warehouse(spark, source, f"{scratch}/warehouse", auto_replay=False)
    first, second, newest = wh.extracts.all_load_dates()
    sizes = {d: refresh.refresh(wh, d) for d in (first, second, newest)}

    def state():
        tables = {t: spark.table(f"bronze.{t}").count() for t in retail.TABLES}
        marts_ = {m: sorted(map(str, wh.gold.read(m).collect())) for m in marts.MART_TABLES}
        return tables, marts_, {t: versions(wh, t) for t in ("sales", "customer", "store")}

    whole = state()
    # An undo that stopped after the first histories is finished by the next call.
    stores, undo = [], HistoryStore.undo
    with pytest.MonkeyPatch.context() as patch:
        def failing(store, ts):
            stores.append(store)
            if len(stores) > 3:
                raise RuntimeError("stopped")
            return undo(store, ts)

        patch.setattr(HistoryStore, "undo", failing)
        with pytest.raises(RuntimeError):
            repair.undo_load(wh)
    assert repair.undo_load(wh) == newest
    replayed = warehouse_for(spark, source)
    tables, gold, silver = state()
    assert tables == sizes[second]["bronze"]
    for t, found in silver.items():
        df = replayed.history(t, second)
        assert found == sorted(df.select([c for c in sorted(df.columns) if c != "version_id"]).collect(), key=str)
    assert {m: len(rows) for m, rows in gold.items()} == sizes[second]["gold"]
    assert gold["sales_performance"] == sorted(map(str, marts.build_sales_performance(replayed, second).collect()))
    assert refresh.refresh(wh, newest) == sizes[newest]
    assert state() == whole

    # Publishing an older load shows that load, and the newest one again afterwards.
    for d in (first, newest):
        names = publish.publish(wh, "silver_undo", "gold_undo", d)
        counts = {t: spark.table(f"{db}.{t}").count() for db, t in names}
        assert counts == {f"{t}_snapshot": n for t, n in sizes[d]["silver"].items()} | {f"mart_{m}": n for m, n in sizes[d]["gold"].items()}


def test_changed_extracts_are_noticed(spark, scratch):
    store = store_of(spark, scratch, [0, 2])
    store.insert(frame(spark, 1), DAYS[1], lambda run: frame(spark, DAYS.index(run.run_ts)), DAYS[1].date())
    for d, run in enumerate(HistoryStore(spark, scratch, SPEC).runs()):
        same = frame(spark, d)
        assert store.is_same_extract(run, same.unionAll(same).orderBy("b", "a"))
        assert not store.is_same_extract(run, same.where("k is null or k > 1"))
        assert not store.is_same_extract(run, same.selectExpr("k", "a", "if(k = 1, 99, b) as b"))


def test_report_of_changed_extracts(spark, data_dir, scratch):
    for name in retail.RAW_NAMES.values():
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))
        rows.write.partitionBy("LoadDate").parquet(f"{scratch}/source/{name}.parquet")
    source = f"{scratch}/source"
    wh = Warehouse(spark, source, f"{scratch}/warehouse")
    assert {r.changed for r in repair.changed_extracts(spark, source, wh).collect()} == {False}
    day = wh.extracts.all_load_dates()[1]
    late = spark.read.parquet(f"{source}/raw_store.parquet").where("StoreKey = 999999").limit(1).selectExpr("* except (LoadDate, StoreKey)", "-5 as StoreKey")
    late.coalesce(1).write.mode("append").parquet(f"{source}/raw_store.parquet/LoadDate={day}")
    changed = [(r.table_name, r.load_date) for r in repair.changed_extracts(spark, source, wh).where("changed").collect()]
    assert changed == [("store", day)]

"""Plan shapes that keep the jobs scalable: checked on the physical plans."""

from __future__ import annotations

import os
import re
from decimal import Decimal

from strata.operators import scd2
from strata.operators.ranking import global_rank
from strata.operators.versions import version_pairs
from strata.plans import retail
from strata.plans.history import extract_key_quarantine
from strata.sources.extracts import DatedExtracts
from strata.sources.history_store import HistoryStore, run_ts_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_second_history_run_shuffles_only_the_extract(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    extracts = DatedExtracts(spark, source, retail.RAW_NAMES)
    loads = extracts.load_dates("sales")
    spec = retail.HISTORY_SPECS["sales"]
    # as many buckets as shuffle partitions, as a large history would get
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    store = HistoryStore(spark, scratch, spec, buckets=buckets)
    store.apply(extracts.extract("sales", loads[0]), run_ts_for(loads[0]))
    cols = spec.columns
    source_rows = scd2.dedupe_by_key(
        scd2.keyed_extract(extracts.extract("sales", loads[1]), spec, cols), spec, cols
    )
    versions = scd2.emit_versions(
        scd2.classify(store.current(), source_rows, spec, cols), spec, cols, run_ts_for(loads[1])
    )
    plan = _plan(versions)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan and "partial_max" in plan
    assert "Bucketed: true" in plan
    assert "PushedFilters: [IsNotNull(LoadDate), EqualTo(LoadDate" in plan


def test_history_moves_and_stores_each_row_once(spark, data_dir, scratch):
    extracts = DatedExtracts(spark, os.path.join(data_dir, "sf0.001"), retail.RAW_NAMES)
    loads = extracts.load_dates("sales")
    spec = retail.HISTORY_SPECS["sales"]
    # fewer buckets than shuffle partitions, as most histories get
    store = HistoryStore(spark, scratch, spec, buckets=2)
    run = store.apply(extracts.extract("sales", loads[0]), run_ts_for(loads[0]))
    source_rows = scd2.dedupe_by_key(
        scd2.keyed_extract(extracts.extract("sales", loads[1]), spec, spec.columns), spec, spec.columns, run.buckets
    )
    plan = _plan(scd2.classify(store.current(), source_rows, spec, spec.columns))
    assert plan.count("Exchange hashpartitioning") == 1
    stored = spark.read.parquet(f"{store.path}/{run.open_at}")
    assert set(stored.columns) == {*spec.columns, "valid_from", "valid_to", "updated_at", scd2.STATE}
    assert store.current().columns == list(spec.history_columns())


def test_comparing_an_extract_with_its_run_shuffles_only_hashes(spark, data_dir):
    extracts = DatedExtracts(spark, os.path.join(data_dir, "sf0.001"), retail.RAW_NAMES)
    spec = retail.HISTORY_SPECS["sales"]
    keyed = scd2.keyed_extract(extracts.extract("sales", extracts.load_dates("sales")[0]), spec, spec.columns)
    hashes = HistoryStore._key_hashes(keyed, spec, spec.columns)
    plan = spark._jvm.PythonSQLUtils.explainString(hashes._jdf.queryExecution(), "formatted")
    assert re.findall(r"\) Exchange\nInput \[(\d+)\]", plan) == ["3"]


def test_version_pairs_leave_out_versions_that_replaced_nothing(spark):
    # versions made up for the test
    rows = "VALUES (1, 'a', 1, 2), (1, 'b', 2, NULL), (2, 'c', 1, NULL) AS t(k, v, f, t)"
    history = spark.sql(f"SELECT k, v, timestamp_seconds(f) AS valid_from, timestamp_seconds(t) AS valid_to FROM {rows}")
    pairs = version_pairs(history, "k", ["v"])
    assert [(r.k, r.old_v, r.new_v) for r in pairs.collect()] == [(1, "a", "b")]
    assert "LeftSemi, BuildRight" in _plan(pairs)


def test_quarantine_counts_do_not_compare_rows_again(spark, data_dir):
    plan = _plan(extract_key_quarantine(spark, os.path.join(data_dir, "sf0.001")))
    assert "count(1)" not in plan


def test_global_rank_never_uses_one_partition(spark):
    # spend values made up for the test, one of them shared by a third of the rows
    rows = [(i, Decimal(7) if i % 3 == 0 else Decimal(i)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, v decimal(10,0)")
    plan = _plan(global_rank(df, "v", buckets=4))
    assert "SinglePartition" not in plan

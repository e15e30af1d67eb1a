"""Reports read out of the histories, against plain Python over the replayed versions."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from strata.plans import history, marts, retail
from tests.brute_history import raw_rows, replay, sha1_key


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request, data_dir):
    return os.path.join(data_dir, request.param)


def _versions(source, table):
    spec = retail.HISTORY_SPECS[table]
    rows = raw_rows(os.path.join(source, retail.RAW_NAMES[table] + ".parquet"))
    return rows, replay(rows, list(spec.columns), spec.key, spec.key_parts, spec.tracked)


def _pairs(versions, key):
    by_key = defaultdict(list)
    for v in versions:
        by_key[v[key]].append(v)
    out = []
    for vs in by_key.values():
        starts = {v["valid_from"]: v for v in vs}
        for v in vs:
            if v["valid_to"] is not None and v["valid_to"] in starts:
                out.append((v, starts[v["valid_to"]]))
    return out


def _differs(a, b, c):
    return a[c] != b[c] and not (a[c] is None and b[c] is None)


def test_customer_change_log(spark, sample):
    _, vs = _versions(sample, "customer")
    want = Counter()
    for old, new in _pairs(vs, "CustomerKey"):
        for c in retail.CUSTOMER_TRACKED:
            if _differs(old, new, c):
                want[(old["CustomerKey"], new["valid_from"], c, old[c], new[c])] += 1
    got = Counter(tuple(r) for r in history.customer_change_log(spark, sample).collect())
    assert got == want


def test_product_price_history(spark, sample):
    _, vs = _versions(sample, "product")
    want = Counter(
        (o["ProductKey"], n["valid_from"], o["Price"], n["Price"], o["Cost"], n["Cost"])
        for o, n in _pairs(vs, "ProductKey")
        if _differs(o, n, "Price") or _differs(o, n, "Cost")
    )
    got = Counter(tuple(r) for r in history.product_price_history(spark, sample).collect())
    assert got == want


def test_sales_line_corrections(spark, sample):
    _, vs = _versions(sample, "sales")
    cols = retail.columns("sales")
    want = Counter(
        (o["SalesKey"], n["OrderKey"], n["LineNumber"], n["valid_from"],
         tuple(sorted(c for c in cols if _differs(o, n, c))))
        for o, n in _pairs(vs, "SalesKey")
    )
    got = Counter(
        (r.SalesKey, r.OrderKey, r.LineNumber, r.changed_at, tuple(r.changed_columns))
        for r in history.sales_line_corrections(spark, sample).collect()
    )
    assert got == want


def test_column_change_counts(spark, sample):
    want = Counter()
    for t in retail.TABLES:
        _, vs = _versions(sample, t)
        for o, n in _pairs(vs, retail.HISTORY_SPECS[t].key):
            for c in retail.columns(t):
                if _differs(o, n, c):
                    want[(t, n["valid_from"], c)] += 1
    got = {
        (r.table_name, r.changed_at, r.column_name): r.changes
        for r in history.history_column_change_counts(spark, sample).collect()
    }
    assert got == dict(want)


def test_replay_report_and_last_run(spark, sample):
    report = {
        (r.table_name, r.load_date): (r.opened, r.closed, r.open_after)
        for r in history.history_replay_all_loads(spark, sample).collect()
    }
    last = {r.table_name: r for r in history.snapshot_all_tables(spark, sample).collect()}
    for t in retail.TABLES:
        rows, vs = _versions(sample, t)
        loads = sorted({r["LoadDate"] for r in rows})
        for d in loads:
            ts = datetime(d.year, d.month, d.day)
            opened = sum(v["valid_from"] == ts for v in vs)
            closed = sum(v["valid_to"] == ts for v in vs)
            open_after = sum(
                v["valid_from"] <= ts and (v["valid_to"] is None or v["valid_to"] > ts) for v in vs
            )
            assert report[(t, d)] == (opened, closed, open_after), (t, d)
        spec = retail.HISTORY_SPECS[t]
        groups = defaultdict(set)
        for r in rows:
            if r["LoadDate"] == loads[-1]:
                k = sha1_key(*[r[p] for p in spec.key_parts]) if spec.key_parts else r[spec.key]
                groups[k].add(tuple(r[c] for c in spec.columns))
        quarantined = sum(1 for k, s in groups.items() if k is None or len(s) > 1)
        r = last[t]
        assert r.quarantined_keys == quarantined, t
        assert (r.opened, r.closed) == report[(t, loads[-1])][:2]
        assert r.open_versions == report[(t, loads[-1])][2]
        assert r.unchanged == r.open_versions - r.opened
        assert r.versions == len(vs)


def test_integrity_audit_is_clean(spark, sample):
    rows = history.history_integrity_audit(spark, sample).collect()
    assert len(rows) == 32
    assert all(r.violations == 0 for r in rows)


def test_integrity_audit_finds_breaks(spark):
    from strata.operators.versions import integrity_counts

    t = datetime
    # versions made up for the test: key 1 has two open versions and an overlap,
    # key 2 an empty interval, one version has no key
    rows = [
        (1, t(2024, 1, 1), None, "a"),
        (1, t(2024, 1, 2), None, "b"),
        (2, t(2024, 1, 3), t(2024, 1, 3), "c"),
        (None, t(2024, 1, 1), None, "d"),
    ]
    df = spark.createDataFrame(rows, "k bigint, valid_from timestamp, valid_to timestamp, version_id string")
    got = {r.check_name: r.violations for r in integrity_counts(df, "k").collect()}
    assert got == {"multiple_open": 1, "overlap": 1, "empty_interval": 1, "null_key": 1}


def test_sales_in_base_currency_matches_python(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    from strata.plans.warehouse import warehouse_for

    wh = warehouse_for(spark, source)
    lines = marts.sales_lines(wh.current("sales"), wh.current("product"), wh.current("store"), wh.current("date"))
    keys = [k for k in marts.SALES_PERFORMANCE_KEYS if k != "CurrencyCode"]
    want = defaultdict(lambda: [set(), 0, 0.0, 0.0, 0.0, False, False, False])
    for r in lines.collect():
        g = want[tuple(r[k] for k in keys)]
        g[0].add(r.OrderKey)
        g[1] += r.Quantity or 0
        rate = float(r.ExchangeRate) if r.ExchangeRate not in (None, 0) else None
        rev = float(r.NetPrice * r.Quantity) / rate if rate and r.NetPrice is not None and r.Quantity is not None else None
        cost = float(r.UnitCost * r.Quantity) / rate if rate and r.UnitCost is not None and r.Quantity is not None else None
        if rev is not None:
            g[2] += rev
            g[5] = True
        if cost is not None:
            g[3] += cost
            g[6] = True
        if rev is not None and cost is not None:
            g[4] += rev - cost
            g[7] = True
    got = {tuple(r[k] for k in keys): r for r in marts.sales_in_base_currency_query(spark, source).collect()}
    assert got.keys() == want.keys()
    for k, g in want.items():
        r = got[k]
        assert r.TotalOrders == len(g[0])
        for value, total, seen in ((r.TotalRevenueUSD, g[2], g[5]), (r.TotalCostUSD, g[3], g[6]), (r.TotalMarginUSD, g[4], g[7])):
            if not seen:
                assert value is None
            else:
                assert value == pytest.approx(total, rel=1e-9, abs=1e-6)


def test_storage_report(spark, data_dir):
    source = os.path.join(data_dir, "sf0.001")
    rows = {r.table_name: r for r in history.history_storage_report(spark, source).collect()}
    assert set(rows) == set(retail.TABLES)
    for t, r in rows.items():
        assert r.versions == history.snapshot_table(spark, source, t).count()
        assert r.open_files > 0 and r.open_bytes > 0
        assert r.runs == 3
        assert r.superseded_files > 0

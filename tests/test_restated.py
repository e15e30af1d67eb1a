"""Corrections of loads that were already complete, against a plain-Python version."""

import os
from collections import defaultdict

import pytest

from strata.plans.restated import restated_order_loads


def brute(rows):
    loads = defaultdict(list)
    for r in rows:
        loads[r.ServerKey, r.LoadDate].append(r)
    out = []
    for load, own in loads.items():
        def counting(upto):
            seen = [r for r in own if upto is None or r.ArrivedAt <= upto]
            newest = {n: max(r.ArrivedAt for r in seen if r.FileNumber == n) for n in {r.FileNumber for r in seen}}
            orders = defaultdict(set)
            for r in seen:
                if r.ArrivedAt == newest[r.FileNumber]:
                    orders[r.OrderKey].add(tuple(v for k, v in r.asDict().items() if k not in ("FileNumber", "FileCount", "ArrivedAt")))
            whole = set(range(1, max(r.FileCount for r in seen) + 1)) <= set(newest)
            return whole, orders

        at = next((t for t in sorted({r.ArrivedAt for r in own}) if counting(t)[0]), None)
        if at is not None:
            before, after = counting(at)[1], counting(None)[1]
            counts = (len(after.keys() - before.keys()), len(before.keys() - after.keys()), sum(before[k] != after[k] for k in before.keys() & after.keys()))
            if any(counts):
                out.append((*load, at, *counts))
    return sorted(out)


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_equals_plain_python(spark, data_dir, sample):
    source = os.path.join(data_dir, sample)
    got = restated_order_loads(spark, source)
    assert got.columns == ["ServerKey", "LoadDate", "complete_at", "orders_added", "orders_removed", "orders_changed"]
    want = brute(spark.read.parquet(f"{source}/order_files.parquet").collect())
    assert want and sorted(map(tuple, got.collect())) == want

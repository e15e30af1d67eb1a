"""Loads that arrive in many files give the same rows in any order of arrival."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from strata.streaming.split_loads import SplitLoads

SCHEMA = "ServerKey bigint, LoadDate date, FileNumber int, FileCount int, ArrivedAt timestamp, OrderKey bigint, Freight string"
START = datetime(2025, 3, 3)


def arrivals():
    """Files of five loads: one never whole, one sent again, one whose file count grows."""
    rng = random.Random(3)
    files = []
    for server, day, count, present in [(1, 3, 3, 3), (1, 4, 2, 2), (2, 3, 4, 3), (2, 4, 1, 1), (3, 3, 2, 2)]:
        for n in range(1, present + 1):
            copies = 2 if (server, n) in ((1, 2), (2, 1)) else 1
            for c in range(copies):
                at = START + timedelta(hours=10 * c + rng.randint(0, 9), minutes=n)
                total = count + (1 if (server, c) == (2, 1) and day == 4 else 0)
                rows = [(server, date(2025, 3, day), n, total, at, rng.randint(1, 9), rng.choice([None, "", " 1.5"])) for _ in range(rng.randint(1, 6))]
                files.append(rows + rows[:1])
    return files


def expected(files):
    rows = [r for f in files for r in f]
    out, missing = Counter(), {}
    for load in {r[:2] for r in rows}:
        own = [r for r in rows if r[:2] == load]
        absent = sorted(set(range(1, max(r[3] for r in own) + 1)) - {r[2] for r in own})
        missing[load] = absent
        if not absent:
            newest = {n: max(r[4] for r in own if r[2] == n) for n in {r[2] for r in own}}
            out.update((*r[:2], *r[5:]) for r in own if r[4] == newest[r[2]])
    return out, missing


def test_any_order_restarts_and_repeats(spark, scratch):
    files = arrivals()
    for seed in (1, 2):
        root = f"{scratch}/{seed}"
        order = random.Random(seed).sample(range(len(files)), len(files))
        for n, part in enumerate((order[:7], order[7:])):
            for i in part:
                spark.createDataFrame(files[i], SCHEMA).coalesce(1).write.parquet(f"{root}/in/{n}-{i}")
            loads = SplitLoads(spark, f"{root}/out", SCHEMA)  # a new process
            loads.land(f"{root}/in/*", files_per_batch=4)
            rows, missing = expected([files[i] for i in order[: order.index(part[-1]) + 1]])
            assert Counter(map(tuple, loads.orders().collect())) == rows
            assert {(r.ServerKey, r.LoadDate): sorted(r.missing) for r in loads.loads().collect()} == missing
        loads.land(f"{root}/in/*")
        assert Counter(map(tuple, loads.orders().collect())) == rows
    # A batch that is repeated after a stop changes nothing.
    last = loads.loads().selectExpr("max(version)").first()[0]
    again = loads._files().where(f"batch = {last}").select(*spark.createDataFrame([], SCHEMA).columns).collect()
    loads._take(spark.createDataFrame(again, SCHEMA), last)
    assert Counter(map(tuple, loads.orders().collect())) == rows


def test_nothing_arrived(spark, scratch):
    assert SplitLoads(spark, scratch, SCHEMA).orders().count() == 0

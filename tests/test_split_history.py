"""Histories of split loads equal a replay in date order, whatever order the files came in."""

import random
from collections import Counter
from datetime import date, datetime, timedelta

from strata.streaming.split_history import SplitHistory
from tests.brute_history import replay

SCHEMA = "ServerKey bigint, LoadDate date, FileNumber int, FileCount int, ArrivedAt timestamp, OrderKey bigint, Freight string, Express int"
NAMES = [c.split()[0] for c in SCHEMA.split(", ")]
START = datetime(2025, 3, 1)


def arrivals(seed):
    """Files of six days from three servers, some never sent, some sent again with other rows."""
    rng = random.Random(seed)
    files = []
    for server in (1, 2, 3):
        for day in range(1, 7):
            count = rng.randint(1, 3)
            for n in range(1, count + 1):
                if rng.random() < 0.08:
                    continue
                for copy in range(rng.choice([1, 1, 2])):
                    at = START + timedelta(days=day, hours=copy, minutes=n)
                    keys = [rng.choice([None, *range(10 * n, 10 * n + 6)]) for _ in range(5)]
                    rows = [(server, date(2025, 3, day), n, count, at, k, rng.choice([None, "", "1.5"]), rng.choice([None, 1])) for k in keys]
                    files.append(rows + rows[:1])
    return files


def expected(files):
    """Each server's complete loads, newest copies of files only, applied in date order."""
    rows = [dict(zip(NAMES, r)) for f in files for r in f]
    out = Counter()
    for server in {r["ServerKey"] for r in rows}:
        counting, loads = [], []
        for day in {r["LoadDate"] for r in rows if r["ServerKey"] == server}:
            own = [r for r in rows if (r["ServerKey"], r["LoadDate"]) == (server, day)]
            newest = {n: max(r["ArrivedAt"] for r in own if r["FileNumber"] == n) for n in {r["FileNumber"] for r in own}}
            if len(newest) == own[0]["FileCount"]:
                loads.append(day)
                counting += [r for r in own if r["ArrivedAt"] == newest[r["FileNumber"]]]
        for v in replay(counting, ["OrderKey", "Freight", "Express"], "OrderKey", loads=loads):
            out[(server, v["OrderKey"], v["Freight"], v["Express"], v["valid_from"], v["valid_to"])] += 1
    return out


def stored(history):
    return Counter(map(tuple, history.history().selectExpr("ServerKey", "OrderKey", "Freight", "Express", "valid_from", "valid_to").collect()))


def test_late_and_repeated_files_leave_the_history_they_would_have_left_in_time(spark, scratch):
    for seed in (1, 2):
        files = arrivals(seed)
        order = random.Random(seed + 10).sample(range(len(files)), len(files))
        half = len(order) // 2
        for n, part in enumerate((order[:half], order[half:])):
            for i in part:
                spark.createDataFrame(files[i], SCHEMA).coalesce(1).write.parquet(f"{scratch}/{seed}/in/{n}-{i}")
            history = SplitHistory(spark, f"{scratch}/{seed}/out", SCHEMA, "OrderKey")  # a new process
            history.land(f"{scratch}/{seed}/in/*", files_per_batch=9)
            assert stored(history) == expected([files[i] for i in order[: half if n == 0 else None]])
    # The last batch again, as after a stop before its progress was saved.
    last = history.loads().selectExpr("max(version)").first()[0]
    again = history._files().where(f"batch = {last}").select(*NAMES).collect()
    history._take(spark.createDataFrame(again, SCHEMA), last)
    assert stored(history) == expected(files)
    assert history.conflicts().count() > 0


def test_nothing_arrived(spark, scratch):
    assert SplitHistory(spark, scratch, SCHEMA, "OrderKey").history().count() == 0

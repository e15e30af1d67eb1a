"""Random load sequences: the Spark history equals the plain replay and stays well formed."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timezone

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from strata.operators.scd2 import HistorySpec
from strata.sources.history_store import HistoryStore
from tests.brute_history import replay

KEYS = st.one_of(st.none(), st.integers(min_value=1, max_value=6))
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", ""]))
ROWS = st.lists(st.tuples(KEYS, VALUES, st.integers(min_value=0, max_value=2)), max_size=12)
LOADS = st.lists(ROWS, min_size=1, max_size=4)


@settings(
    max_examples=12,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    phases=[Phase.explicit, Phase.reuse, Phase.generate],
)
@given(loads=LOADS, tracked_all=st.booleans())
def test_random_loads_match_plain_replay(spark, tmp_path_factory, loads, tracked_all):
    spec = HistorySpec(
        name="p",
        columns=("k", "v", "n"),
        key="k",
        tracked=None if tracked_all else ("v",),
        types={"k": "bigint", "v": "string", "n": "int"},
    )
    store = HistoryStore(spark, str(tmp_path_factory.mktemp("prop")), spec)
    raw = []
    for i, rows in enumerate(loads):
        day = date(2024, 1, i + 1)
        store.apply(
            spark.createDataFrame(rows, "k bigint, v string, n int"),
            datetime(2024, 1, i + 1, tzinfo=timezone.utc),
        )
        raw += [{"k": k, "v": v, "n": n, "LoadDate": day} for k, v, n in rows]
    # a load with no rows at all still counts as a load for the replay
    days = [date(2024, 1, i + 1) for i in range(len(loads))]
    want = replay(raw, ["k", "v", "n"], "k", tracked=spec.tracked, loads=days)
    cols = ["k", "v", "n", "valid_from", "valid_to"]
    got = Counter(tuple(r) for r in store.history().select(*cols).collect())
    assert got == Counter(tuple(v[c] for c in cols) for v in want)

    by_key: dict = {}
    for k, _, _, start, end in got.elements():
        by_key.setdefault(k, []).append((start, end))
    for spans in by_key.values():
        assert sum(end is None for _, end in spans) <= 1
        spans.sort()
        for (s1, e1), (s2, _) in zip(spans, spans[1:]):
            assert e1 is not None and e1 <= s2

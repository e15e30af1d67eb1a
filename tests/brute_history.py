"""A plain-Python replay of type 2 history, used to check the Spark operator.

It reads the raw Parquet files with pyarrow and walks the loads one by one
with dictionaries, following the history rules literally: identical rows
count once, a NULL key or a key with two different rows is left alone, an
unchanged key keeps its old row, a changed key is closed and reopened, an
absent key is closed.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from datetime import date, datetime

import pyarrow.parquet as pq


def raw_rows(path: str) -> list[dict]:
    return pq.read_table(path).to_pylist()


def text(v) -> str:
    if isinstance(v, date):
        return v.isoformat()
    return str(v)


def sha1_key(*parts):
    if any(p is None for p in parts):
        return None
    return hashlib.sha1("_".join(text(p) for p in parts).encode()).hexdigest()


def replay(
    rows: list[dict], columns, key, key_parts=None, tracked=None, load_column="LoadDate", loads=None
):
    """All versions after applying every load in order.

    ``loads`` lists every load date, including loads whose extract was empty;
    by default the dates found in ``rows``.

    Returns dicts with the key (derived when ``key_parts`` is given), the
    source columns, ``valid_from`` and ``valid_to`` (naive UTC datetimes).
    """
    tracked = list(tracked or columns)
    by_load = defaultdict(list)
    for r in rows:
        by_load[r[load_column]].append(r)
    versions: list[dict] = []
    open_: dict = {}
    for load in sorted(set(loads or ()) | set(by_load)):
        ts = datetime(load.year, load.month, load.day)
        groups = defaultdict(set)
        for r in by_load[load]:
            k = sha1_key(*[r[p] for p in key_parts]) if key_parts else r[key]
            groups[k].add(tuple(r[c] for c in columns))
        clean = {k: next(iter(s)) for k, s in groups.items() if k is not None and len(s) == 1}
        quarantined = {k for k, s in groups.items() if k is None or len(s) > 1}
        for k in list(open_):
            if k in quarantined:
                continue
            v = open_[k]
            if k not in groups:
                v["valid_to"] = ts
                del open_[k]
                continue
            new = dict(zip(columns, clean[k]))
            if any(v[c] != new[c] and not (v[c] is None and new[c] is None) for c in tracked):
                v["valid_to"] = ts
                del open_[k]
        for k, row in clean.items():
            if k not in open_:
                v = {key: k, **dict(zip(columns, row)), "valid_from": ts, "valid_to": None}
                versions.append(v)
                open_[k] = v
    return versions

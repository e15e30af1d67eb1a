"""Even slices: whole, disjoint and balanced, whatever the keys are like."""

import os
import random
from collections import Counter

import pytest

from strata.plans import ingest, retail
from strata.plans.warehouse import warehouse_for
from strata.sources.slices import even_slices

CASES = {
    "gappy": [10**i for i in range(12)] * 3,
    "one hot key": [5] * 600 + list(range(400)),
    "two hot keys and NULL": [None] * 300 + [1] * 300 + [2] * 5 + [9] * 300 + list(range(100)),
    "few values": [1, 1, 2],
    "hot first and last": [0] * 50 + list(range(1, 40)) + [99] * 70,
    "only NULL": [None] * 4,
    "empty": [],
}


@pytest.mark.parametrize("case", CASES)
def test_slices_are_whole_and_even(spark, scratch, case):
    keys = CASES[case]
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(3)
    for most in (1, 4, 8):
        slices = even_slices(df, most, f"{scratch}/{most}")
        assert len(slices) <= most and sum(s.rows for s in slices) == len(keys)
        read = []
        for s in slices:
            rows = [r.k for r in df.where(s.condition("k")).collect()]
            assert len(rows) == s.rows and (len(set(rows)) == 1 or len(rows) * most <= 2 * len(keys))
            read += rows
        assert Counter(read) == Counter(keys)


def test_text_keys(spark, scratch):
    rng = random.Random(1)
    keys = [rng.choice(["o'neil", "a", "b", "", "é", None]) for _ in range(50)]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    slices = even_slices(df, 3, f"{scratch}/keys")
    assert sum(df.where(s.condition("k")).count() for s in slices) == 50


def test_bronze_equals_a_plain_copy(spark, data_dir):
    source = os.path.join(data_dir, "odd")
    slices = ingest.ingest_relational_source(spark, source).collect()
    wh = warehouse_for(spark, source)
    day = wh.extracts.all_load_dates()[-1]
    for t in retail.TABLES:
        own = [r for r in slices if r.table_name == t]
        assert [r.slice for r in own] == list(range(1, len(own) + 1)) and len(own) <= 8
        plain = wh.extracts.extract(t, day)
        assert sum(r.rows for r in own) == plain.count()
        assert Counter(map(tuple, spark.table(f"bronze.{t}").select(*plain.columns).collect())) == Counter(map(tuple, plain.collect()))

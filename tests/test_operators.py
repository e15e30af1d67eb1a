"""Generic operators against brute force: exact rounding, global rank, checks, keys."""

from __future__ import annotations

import hashlib
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.arithmetic import exact_round_ratio
from strata.functions.keys import surrogate_key
from strata.operators import quality
from strata.operators.quality import Check
from strata.operators.ranking import global_rank


def test_surrogate_key_vectors(spark):
    df = spark.createDataFrame(
        [(1, 0, "2024-01-01", "USD", "EUR"), (None, 0, None, "USD", "EUR")],
        "o bigint, l int, d string, f string, t string",
    ).withColumn("d", F.to_date("d"))
    got = df.select(
        surrogate_key("o", "l").alias("line"), surrogate_key("d", "f", "t").alias("rate")
    ).collect()
    assert got[0].line == "e79e527bbcef0c4e5e267131063d6866232cec3a"
    assert got[0].rate == "9f6ebf64fbef72f335606cbe05040d8bd7901fc8"
    assert got[1].line is None and got[1].rate is None
    assert got[0].line == hashlib.sha1(b"1_0").hexdigest()


def test_exact_round_matches_decimal(spark):
    rng = random.Random(7)
    pairs = [(0, 5), (5, 0), (None, 3), (3, None), (1, 8), (-1, 8), (1, -8), (5, 2), (-5, 2)]
    pairs += [(rng.randint(-10**12, 10**12), rng.choice([-1, 1]) * rng.randint(1, 10**9)) for _ in range(400)]
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = df.select("n", "d", exact_round_ratio("n", "d", 2).alias("r")).collect()
    for row in got:
        if row.n is None or row.d is None or row.d == 0:
            assert row.r is None
            continue
        q = Decimal(row.n) / Decimal(row.d)
        want = abs(q).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        want = -want if q < 0 else want
        assert row.r == want, (row.n, row.d, row.r, want)


def test_global_rank_equals_window(spark):
    rng = random.Random(3)
    values = [rng.choice([None, 0, 1, 2, 2, 5, 7, 7, 7, 100]) for _ in range(300)]
    values += [Decimal(rng.randint(-1000, 1000)) / 10 for _ in range(300)]
    rows = [(i, None if v is None else Decimal(v)) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "id int, v decimal(10,1)")
    w = Window.orderBy(F.col("v").desc_nulls_last())
    want = {
        r.id: (r.rk, r.pr)
        for r in df.select("id", F.rank().over(w).alias("rk"), F.percent_rank().over(w).alias("pr")).collect()
    }
    for buckets in (1, 3, 16):
        got = {r.id: (r.rank, r.percent_rank) for r in global_rank(df, "v", buckets=buckets).collect()}
        assert got.keys() == want.keys()
        for k in want:
            assert got[k][0] == want[k][0]
            assert abs(got[k][1] - want[k][1]) < 1e-12


def test_global_rank_single_row(spark):
    df = spark.createDataFrame([(1, Decimal("3.0"))], "id int, v decimal(10,1)")
    r = global_rank(df, "v").first()
    assert (r.rank, r.percent_rank) == (1, 0.0)


def test_golden_checks(spark):
    # (CustomerKey, Gender) rows made up for the test
    rows = [(1, "male"), (1, "female"), (None, "male"), (None, None), (2, "Male"), (3, "Male")]
    df = spark.createDataFrame(rows, "CustomerKey bigint, Gender string")
    assert quality.not_null(df, "CustomerKey").count() == 2
    assert [tuple(r) for r in quality.unique(df, "CustomerKey").collect()] == [(1, 2)]
    assert [tuple(r) for r in quality.accepted_values(df, "Gender", ["male", "female"]).collect()] == [
        ("Male", 2)
    ]
    report = quality.run_checks(
        {"customer": df},
        [
            Check("customer", "CustomerKey", "not_null"),
            Check("customer", "CustomerKey", "unique"),
            Check("customer", "Gender", "accepted_values", ("male", "female")),
        ],
    )
    got = {(r.check_name, r.failures, r.passed) for r in report.collect()}
    assert got == {("not_null", 2, False), ("unique", 1, False), ("accepted_values", 1, False)}

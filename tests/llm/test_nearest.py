import math
import random

import pytest

from strata.llm import nearest
from strata.llm.nearest import greatest_products

SCHEMA = "vec_id long, embedding array<float>, score long, id string"


def brute(rows, queries, k=5, scale=256):
    def whole(rows):
        return [(i, [math.floor(scale * x) for x in v]) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]

    out, rows = [], whole(rows)
    for q, a in whole(queries):
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in rows if i != q)[:k]
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)]
    return sorted(out)


def invented(seed, rows=400, width=6, size=1.0):
    rng = random.Random(seed)
    vectors = [[rng.choice([-size, 0.0, size / 2, rng.uniform(-size, size)]) for _ in range(width)] for _ in range(rows // 2)]
    found = [(i, rng.choice(vectors), 1, "x") for i in range(rows)]
    return found + [(rows, None, 1, "x"), (rows + 1, [None] * width, 1, "x"), (rows + 2, [float("nan")] * width, 1, "x"), (None, [1.0] * width, 1, "x"),
                    (rows + 3, [-float("inf")] * width, 1, "x"), (rows + 4, [], 1, "x"), (rows + 5, [size], 1, "x"), (rows + 6, [size] * (width + 3), 1, "x")]


@pytest.mark.parametrize("seed, size, lists", [(1, 1.0, 2), (2, 1.0, 1), (3, 3.0, 3), (4, 500.0, 2), (5, 1e6, 2)])
def test_equals_scoring_everything(spark, monkeypatch, seed, size, lists):
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 30)
    rows = [(i, v and [spark_float(x) for x in v], *rest) for i, v, *rest in invented(seed, size=size)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    asked = [r for r in rows if r[0] is None or r[0] % 5 == 0]
    got = greatest_products(docs, spark.createDataFrame(asked, SCHEMA), lists=lists)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute(rows, asked)


def spark_float(x):
    """The value as the table's single precision column holds it."""
    import numpy as np

    return None if x is None else float(np.float32(x))


def test_many_equal_vectors_and_few_candidates(spark):
    rows = [(i, [1.0, -1.0], 0, "") for i in range(3000)] + [(5000, [2.0, 0.5], 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert sorted(map(tuple, greatest_products(docs, docs.where("vec_id % 1000 = 0")).collect())) == brute(rows, [r for r in rows if r[0] % 1000 == 0])
    few = docs.where("vec_id < 3")
    assert greatest_products(few, few).count() == 6
    assert greatest_products(few, few.limit(0)).count() == 0 and greatest_products(few.limit(0), few).count() == 0


def test_repeated_queries_are_answered_each(spark):
    rows = [(1, [1.0], 0, ""), (1, [1.0], 0, ""), (2, [3.0], 0, ""), (2, [3.0], 0, "")]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(tuple, greatest_products(docs, docs).collect())) == brute(rows, rows)

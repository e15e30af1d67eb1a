import hashlib
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from strata.llm.periodic import periodic_runs, run_report, texts_runs


def brute(words, min_words=24, min_periods=3):
    """Every maximal stretch of every period, compared word by word."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            if words[i] != words[i + q]:
                i += 1
                continue
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(min_words, min_periods * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def invented(rng):
    words = [rng.choice("abcd") for _ in range(rng.randint(0, 60))]
    for _ in range(rng.randint(0, 3)):
        period = [rng.choice("ab") for _ in range(rng.randint(1, 12))]
        stretch = period * rng.randint(1, 8)
        words[rng.randint(0, len(words)) : 0] = stretch[: rng.randint(0, len(stretch))]
    return words


@pytest.mark.parametrize("min_words, min_periods", [(24, 3), (6, 2), (2, 2), (10, 4)])
def test_finds_every_run(min_words, min_periods):
    rng = random.Random(min_words)
    texts = [invented(rng) for _ in range(400)] + [[], ["a"], ["a"] * 100, list("ab") * 50 + ["a"]]
    for words, runs in zip(texts, texts_runs(texts, min_words, min_periods)):
        assert [tuple(r) for r in runs.tolist()] == brute(words, min_words, min_periods), words


def test_report_equals_brute_force(spark):
    rng = random.Random(5)
    texts = ["\n ".join(invented(rng)) for _ in range(200)]
    texts += [None, "", " \t\n", "x " * 30_000, "a b c " * 9, texts[0], " é " * 40]
    docs = spark.createDataFrame([(i % 205, t, 1, "r") for i, t in enumerate(texts)], "doc_id long, text string, n_runs long, runs string")
    want = []
    for i, text in enumerate(texts):
        words = [w for w in "".join(" " if c in "\t\n\v\f\r" else c for c in text or "").split(" ") if w]
        runs = brute(words) if len(set(words)) > 1 else [(0, len(words), 1)] * (len(words) >= 24)
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        dropped = {j for a, n, q in runs for j in range(a + q, a + n)}
        digests = ["".join(f"{a},{n},{q}\n" for a, n, q in runs), " ".join(w for j, w in enumerate(words) if j not in dropped)]
        shown = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        want.append((i % 205, len(runs), *shown, *(hashlib.sha256(d.encode()).hexdigest() for d in digests)))
    got = run_report(docs)
    assert got.columns == ["doc_id", "n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256"]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_collapses_to_one_period(spark):
    docs = spark.createDataFrame([("intro " + "home about contact " * 10 + "the end",)], "text string")
    found = docs.select(periodic_runs("text").alias("f")).select("f.*").first()
    assert found.collapsed == "intro home about contact the end"
    assert [tuple(r) for r in found.runs] == [(1, 30, 3)]
    assert docs.where(F.lit(False)).select(periodic_runs("text")).count() == 0

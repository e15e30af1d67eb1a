import random
import re
from collections import Counter, defaultdict

import pytest

from strata.llm.collocations import collocations, hopeful_hashes

COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def brute(rows, support, most=2000):
    """Every phrase counted in one dictionary per language."""
    counts, sizes = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for i in range(len(words)):
                for k in range(1, 5):
                    if i + k <= len(words):
                        counts[lang][tuple(words[i : i + k])] += 1
    out = []
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= support}
        hidden = set()
        for p, a in found.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    if 100 * a >= 80 * found[p[i : i + size]]:
                        hidden.add(p[i : i + size])
        scored = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            if p not in hidden:
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def invented(seed, rows=300):
    rng = random.Random(seed)
    words = ["New", "York", "the", "a", "b", "été", "of", "state", "x", "\x1c", "ÉTÉ", "don't"]
    marks = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ; "]
    texts = []
    for _ in range(rows):
        text = "".join(rng.choice(["New York", "state of the", *words]) + rng.choice(marks) for _ in range(rng.randint(0, 40)))
        texts.append((text, rng.choice(["en", "en", "en", "fr", None, "und"])))
    return texts + [(None, "en"), ("", "fr"), ("...", None), ("one", "single")] + texts[:20]


@pytest.mark.parametrize("shard_words, support", [(100, 5), (1500, 5), (10**6, 9), (300, 40)])
def test_equals_counting_everything(spark, shard_words, support):
    rows = invented(shard_words)
    docs = spark.createDataFrame([(*r, 1, "p") for r in rows], "text string, lang string, n long, phrase string").repartition(3)
    got = collocations(docs, support=support, shard_words=shard_words)
    assert got.columns == COLUMNS
    want = brute(rows, support)
    assert want and sorted(map(tuple, got.collect())) == want


def test_only_the_strongest(spark):
    rows = invented(1)
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations(docs, support=5, most=3).collect())) == brute(rows, 5, most=3)


def test_very_long_text_and_empty_table(spark):
    rows = [("a b c. " * 100_000, "en")]
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, collocations(docs).collect())) == brute(rows, 30)
    assert collocations(docs.limit(0)).count() == 0


def test_reported_hashes_are_dealt_out_before_they_are_added_up(spark):
    mined = spark.createDataFrame([(1, 20, 3), (2, 20, 3), (1, 7, 3), (3, 27, 3)], "hash long, n long, missed long")
    hopeful = hopeful_hashes(mined, 30)
    plan = spark._jvm.PythonSQLUtils.explainString(hopeful._jdf.queryExecution(), "simple")
    assert plan.count("Exchange") == 1 and "HashAggregate" not in plan[plan.index("Exchange") :]
    assert sorted(r.hash for r in hopeful.collect()) == [1, 3]

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from strata.llm.toxicity import class_counts, drop_toxic, fit_toxicity, segments, toxicity


def best_first(scores, offset=0):
    """Maximal segments by definition: the best one, then those on each side of it."""
    sums = [(sum(scores[a:b]), a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
    total, a, b = max(sums, default=(0, 0, 0))
    if total <= 0:
        return []
    return [*best_first(scores[:a], offset), (offset + a, offset + b, total), *best_first(scores[b:], offset + b)]


def test_segments_equal_the_definition():
    rnd = np.random.default_rng(3)
    for n in [0, 1, 2, *rnd.integers(3, 25, 150)]:
        scores = rnd.normal(-0.2, 1, n)
        found, expected = segments(scores), best_first(scores.tolist())
        assert [f[:2] for f in found] == [e[:2] for e in expected]
        assert np.allclose([f[2] for f in found], [e[2] for e in expected])


#: Invented words that stand for insults in the made-up texts of these tests.
INSULTS = ["grumfle", "blorzig", "snarvok", "wugdrek"]


def made_up(rnd, toxic):
    words = ["".join(rnd.choices("aeioulnrst", k=5)) for _ in range(rnd.randint(5, 60))]
    if toxic:
        at = rnd.randrange(len(words))
        words[at:at] = rnd.choices(INSULTS, k=4)
    return " ".join(words)


def test_unseen_documents_and_odd_rows(spark):
    rnd = random.Random(8)
    rows = [(i, made_up(rnd, i % 4 == 0), i % 4 == 0, "x", "y") for i in range(400)]
    odd = [(900, None, False, "x", "y"), (901, "", False, "x", "y"), (902, "12 !?", False, None, None), (None, "plain words", False, "x", "y")]
    odd += [(903, "plain words " * 60_000, False, "x", "y"), rows[1], rows[1]]
    # Columns whose names the operator uses itself must not matter.
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, truth boolean, label string, score string")
    labels = spark.createDataFrame([(i, int(t)) for i, _, t, _, _ in rows if i < 200] + [(901, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    judged = docs.select("doc_id", "text", "truth", toxicity(spark, model, "text").alias("t")).collect()
    assert len(judged) == len(rows) + len(odd)
    assert all(0 <= r.t.score <= 1 and (r.t.score >= 0.5) == r.truth for r in judged)
    for r in judged:
        if r.truth:  # clean texts may hold weak passages that do not add up
            worst = max(r.t.passages, key=lambda p: p.score)
            assert any(w in r.text[worst.start : worst.end] for w in INSULTS)
    kept = drop_toxic(docs, model)
    assert kept.columns == docs.columns and kept.count() == 300 + len(odd)


def test_without_examples_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    for labels in ([], [(1, 0)], [(1, 1)]):
        model = fit_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
        assert drop_toxic(docs, model).count() == 2
    assert drop_toxic(docs.limit(0), model).count() == 0


def test_training_holds_the_words_of_few_texts_at_once():
    rnd = random.Random(5)
    texts = [" ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(4000)) for _ in range(120)]  # made up
    frame = pa.RecordBatch.from_arrays([pa.array(texts), pa.array([0, 1] * 60, pa.int32())], ["text", "label"])
    documents = 0
    tracemalloc.start()
    for counted in class_counts(iter([frame])):
        documents += dict(zip(counted["key"].to_pylist(), counted["total"].to_pylist()))[0]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert documents == 120 and peak < 60e6

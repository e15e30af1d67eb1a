import random

import numpy as np

from strata.llm.passages import PARAGRAPH_WORDS, SHINGLE_WORDS, banded, bands_for, best_stretch, repeated_passages, same_passages, sliding


def make_docs():
    rnd = random.Random(11)
    text = lambda n: ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(n)]
    shared, near, short, line = text(60), text(80), text(30), text(8)
    edited = near[:40] + ["changed"] + near[40:]
    docs = {
        1: text(100) + shared + text(30), 2: shared + text(10), 3: text(45) + shared, 4: text(300),
        5: text(20) + near + text(20), 6: text(70) + edited + text(5), 7: text(50) + short + text(50), 8: short + text(60),
        9: line + text(60) + line, 10: line + text(90), 11: ["A"] * 200, 12: ["a"] * 150, 13: text(500), 15: text(60) + shared[:55] + text(9),
    }
    docs[14] = docs[13]
    rows = [(i, " ".join(w) if i % 2 else "\n".join(w).upper(), 0) for i, w in docs.items()]
    return rows + [(20, None, 0), (21, "", 0), (None, rows[0][1], 0), rows[3]]


def test_finds_long_repeats_and_nothing_else(spark):
    docs = spark.createDataFrame(make_docs(), "doc_id long, text string, start int")
    got = {(r.doc_id, r.start, r.end): (r.keep_id, r.keep_start, r.removed) for r in repeated_passages(docs).collect()}
    assert got == {
        (1, 100, 160): (1, 100, False), (2, 0, 60): (1, 100, True), (3, 45, 105): (1, 100, True), (15, 60, 115): (1, 100, True),
        (5, 20, 100): (5, 20, False), (6, 70, 151): (5, 20, True),
        (11, 0, 200): (11, 0, False), (12, 0, 150): (11, 0, True),
        (13, 0, 500): (13, 0, False), (14, 0, 500): (13, 0, True),
    }
    assert repeated_passages(docs.limit(0)).count() == 0


def test_a_line_repeated_on_and_on_is_one_passage(spark):
    rnd = random.Random(5)
    text = lambda n: ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(n)]
    line = text(7)
    docs = [(1, text(30) + line * 60 + text(9)), (2, line[3:] + line * 20 + text(50)), (3, text(60) + line * 5), (4, text(80))]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in docs], "doc_id long, text string")
    got = {(r.doc_id, r.start, r.end, r.keep_id) for r in repeated_passages(rows).collect()}
    assert got == {(1, 30, 450, 1), (2, 0, 144, 1)}  # five lines are too short a passage


def test_one_collision_is_enough(spark):
    rnd = random.Random(8)
    text = lambda n: ["".join(rnd.choices("abcdefgh", k=5)) for _ in range(n)]
    rows = []
    for i in range(0, 60, 2):
        passage = text(50)  # most of them share a single smallest shingle
        rows += [(i, " ".join(text(60) + passage + text(60))), (i + 1, " ".join(text(70) + passage + text(60)))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), similarity=1.0)
    assert {(r.doc_id, r.start, r.end) for r in found.collect()} == {(i, 70 if i % 2 else 60, 120 if i % 2 else 110) for i in range(60)}


def test_copies_meet_among_many_texts_with_the_same_line(spark):
    rnd = random.Random(3)
    text = lambda n, size=4: ["".join(rnd.choices("abcdefgh", k=size)) for _ in range(n)]
    line = text(9, 12)  # its long words hold the smallest shingles
    passage = text(26) + line + text(25)
    docs = [text(50) + (passage if i in (70, 140) else text(26) + line + text(25)) + text(50) for i in range(200)]
    rows = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(docs)], "doc_id long, text string")
    assert {(r.doc_id, r.start, r.end) for r in repeated_passages(rows).collect()} == {(70, 50, 110), (140, 50, 110)}


def test_every_paragraph_has_its_smallest_shingle():
    rnd = np.random.default_rng(2)
    values = rnd.integers(0, 1000, 200, dtype=np.uint64)
    for width in (1, 2, 7, 36):
        assert sliding(values, width, np.minimum).tolist() == [values[i : i + width].min() for i in range(201 - width)]
    texts = [" ".join(map(str, rnd.integers(0, 10**6, n))) for n in (300, 39, 41, 0, 120)]
    for owner, pos, *_ in banded(texts, 2):
        assert set(owner.tolist()) == {0, 2, 4}
        for doc in (0, 2, 4):
            own = np.sort(pos[owner == doc])
            n = len(texts[doc].split())
            for start in range(n - PARAGRAPH_WORDS + 1):
                assert ((own >= start) & (own <= start + PARAGRAPH_WORDS - SHINGLE_WORDS)).any()


def test_bands_and_exact_check():
    assert bands_for(0.8) == 3 and bands_for(1.0) == 1
    x = np.arange(100, dtype=np.uint64)
    assert same_passages(x, x[20:90], 50, 0.8) == [(20, 90, 0, 70)]
    assert same_passages(x, x[20:60], 50, 0.8) == []
    y = x.copy()
    y[::12] += np.uint64(1000)  # every shingle pair differs too often
    assert same_passages(x, y, 50, 0.8) == []


def test_every_shared_stretch_is_found():
    x = np.arange(400, dtype=np.uint64)
    y = x.copy()
    y[60:80] += np.uint64(1000)
    y[140:] += np.uint64(1000)
    assert same_passages(x, y, 50, 0.8) == [(0, 60, 0, 60), (80, 140, 80, 140)]
    y = x.copy()
    y[100::12] += np.uint64(1000)  # the hundred words before are the same
    assert same_passages(x, y, 50, 0.8) == [(0, 100, 0, 100)]


def test_stretches_with_too_few_covered_words_are_not_searched():
    shingles = np.arange(100, dtype=np.uint64)
    assert best_stretch(shingles, shingles[20:50], 8) == (20, 54)
    assert best_stretch(shingles, shingles[20:50], 8, at_least=30) == (20, 54)
    assert best_stretch(shingles, shingles[20:50], 8, at_least=50) == (0, 0)

import random

import numpy as np
import xxhash

from strata.llm import simhash
from strata.llm.simhash import bit_mask, drop_near_duplicates, near_duplicates, nearest_labels, plan_parts


def slow_fingerprint(text):
    words = bytes(b + 32 if 65 <= b <= 90 else b for b in (text or "").encode()).split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_roots(fps, max_bits=3):
    label = list(range(len(fps)))
    for _ in fps:
        for i, a in enumerate(fps):
            for j, b in enumerate(fps):
                if (a ^ b).bit_count() <= max_bits:
                    label[i] = label[j] = min(label[i], label[j])
    return label


def make_texts():
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choices("abcdefgh", k=4))
    texts = [None, "", " \t", "One", "one two", "ONE  two", "ünï x y z"]
    for _ in range(12):
        base = [word() for _ in range(150)]
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            copy[rnd.randrange(150)] = word()
            texts.append("\n".join(copy))
    return texts


def test_groups_match_brute_force(spark):
    texts = make_texts()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    fps = [slow_fingerprint(t) for t in texts]
    assert [int(got[i].fingerprint, 16) for i in range(len(texts))] == fps
    assert [got[i].component_id for i in range(len(texts))] == slow_roots(fps)
    assert len(set(slow_roots(fps))) < len(set(fps))  # some links join different fingerprints
    left = drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == set(slow_roots(fps))


def test_every_plan_finds_every_link():
    rnd = np.random.default_rng(3)
    sample = rnd.integers(0, 1 << 63, 400, dtype=np.uint64)
    sample[:200] = sample[:200] & np.uint64(0xFFFFFFFF)  # half of the bits are correlated
    for total in (400, 10**6, 10**10):
        plan = plan_parts(sample, total, 3)
        for a in sample[:50]:
            bits = rnd.choice(64, 3, replace=False)
            b = a ^ bit_mask(bits)
            assert any(((a ^ b) & mask) in flips for mask, flips in plan)


def test_large_buckets_give_the_same_links(monkeypatch):
    rnd = np.random.default_rng(5)
    base = rnd.integers(0, 1 << 63, 6, dtype=np.uint64)
    fps = np.unique([b ^ bit_mask(rnd.choice(64, 2, replace=False)) for b in base for _ in range(15)])
    direct = nearest_labels(fps, 3)
    monkeypatch.setattr(simhash, "DIRECT_LIMIT", 10)
    assert (nearest_labels(fps, 3) == direct).all() and len(set(direct)) <= 6 * 15


def test_empty_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicates(empty).count() == 0
    twice = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d")], "doc_id long, text string")
    assert sorted((str(r.doc_id), r.component_id) for r in near_duplicates(twice).collect()) == [("1", 1), ("1", 1), ("None", 1)]

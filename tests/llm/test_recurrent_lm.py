import math
import random
from collections import Counter

import numpy as np
import pytest

from strata.llm import gru, recurrent_lm
from strata.llm.recurrent_lm import text_scores


def test_gradients_match_differences():
    rnd = np.random.default_rng(0)
    w = {k: v.astype(float) for k, v in gru.new_weights(np.arange(1, 11.0), hidden=5, members=4).items()}
    previous, target = rnd.integers(0, 10, (2, 6, 3))
    goes_on, state = rnd.random((6, 3)) > 0.2, np.zeros((3, 5))

    def loss():
        states, _ = gru.forward(w, previous, goes_on, state)
        return -gru.outputs(w, states.reshape(-1, 5).astype(float), target.ravel())[0].mean()

    grads, keep = {k: np.zeros_like(v) for k, v in w.items()}, []
    states, _ = gru.forward(w, previous, goes_on, state, keep)
    back = gru.outputs(w, states.reshape(-1, 5), target.ravel(), grads)[1]
    gru.backward(w, grads, previous, goes_on, keep, back.reshape(states.shape))
    for name, value in w.items():
        at = np.unravel_index(np.argmax(np.abs(grads[name])), value.shape)
        old, around = value[at], []
        for step in (1e-3, -1e-3):
            value[at] = old + step
            around.append(loss())
        value[at] = old
        assert (around[0] - around[1]) / 2e-3 == pytest.approx(grads[name][at], rel=1e-2)


def test_windows_and_lanes_do_not_change_the_score():
    rnd = np.random.default_rng(1)
    w = gru.new_weights(np.arange(1, 41.0), hidden=6, members=8)
    w = {k: v * 3 for k, v in w.items()}
    texts = [rnd.integers(0, 40, n) for n in (1, 90, 3, 17, 200, 1)]
    together = gru.log_likelihoods(w, texts, steps=7, most_lanes=3)
    assert np.allclose(together, [gru.log_likelihoods(w, [t], steps=1000)[0] for t in texts], atol=1e-3)


def make_texts():
    rnd = random.Random(4)
    kinds = [[a + b for a in x for b in x] for x in ("abcdef", "uvwxyz")]
    return [" ".join(rnd.choices(rnd.choice(kinds), k=rnd.randrange(5, 60))) for _ in range(300)]


def test_scores_match_brute_force_and_beat_frequencies(spark, monkeypatch):
    monkeypatch.setattr(recurrent_lm, "HEAD_WORDS", 30)  # the other words are looked up by a join
    rows = [(i, t, 1.0) for i, t in enumerate(make_texts())] + [(900, None, 0.0), (901, "", 0.0), (902, "New AB words, new", 0.0), (None, "ab", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    training = docs.where("doc_id < 250 or doc_id >= 900")
    split = lambda t: [*(t or "").lower().split(), "\n"]
    count = Counter(w for i, t, _ in rows if i is not None and (i < 250 or i >= 900) for w in split(t))
    n = sum(count.values())
    got = {r.doc_id: r for r in text_scores(docs, training).collect()}
    for i, t, _ in rows:
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(split(t)), sum(count[w] > 0 for w in split(t)), n)
        assert got[i].base_score == pytest.approx(sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in split(t)))
        assert got[i].score < 0
    held = range(250, 300)
    assert sum(got[i].score for i in held) > 0.9 * sum(got[i].base_score for i in held)
    assert text_scores(docs.limit(0), training.limit(0)).count() == 0
    unseen = text_scores(docs.where("doc_id = 902"), training.limit(0)).first()
    assert (unseen.n_known, unseen.train_tokens, unseen.base_score) == (0, 0, 0.0)


def test_texts_end_only_where_they_end(spark):
    texts = spark.createDataFrame([("ab cd ef " * 100 + "last",)] * 60, "text string")
    vocabulary, frequent = recurrent_lm.vocabulary_of(recurrent_lm.count_words(texts))
    weights = recurrent_lm.train_network(texts, vocabulary, frequent)
    codes, _, hashes, groups = recurrent_lm.words_of(["ab cd ef ab cd ef ab", "ab cd ef last"])
    ids = recurrent_lm.network_ids(vocabulary, hashes, groups)[codes]
    inside, end = ids[:8], ids[8:]
    ends = [np.subtract(*gru.log_likelihoods(weights, [t, t[:-1]])) for t in (inside, end)]
    assert ends[0] < math.log(0.001) and ends[1] > math.log(0.5)

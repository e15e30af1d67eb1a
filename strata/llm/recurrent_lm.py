"""Log-likelihood of whole texts under a gated recurrent language model.

Words are split at ASCII white space after lower-casing A-Z, and a text ends
with an end token.  The network predicts the most frequent words one by one and all
other words by groups of like endings; within a group a word has its share of
the group's training count, one count being kept for unseen words.  The
probabilities of all texts therefore add up to one, and compare with those of
the unigram model returned beside them.

* Word counts cover every training document.  They stay distributed; the
  ``HEAD_WORDS`` most frequent ones are sent to the executors, and the rest of the
  words of a text meet their counts in a join.
* The network learns from every word of every training document, in rounds that
  each take a share of the documents: each task trains a copy and the copies
  are averaged by the number of words they saw.
* Training and scoring carry the network's state from window to window, so a
  text of any length counts as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import gru
from strata.llm.common import batched_texts, flatten, hash_distinct, held_out, read_table, stored

END = b"\n"
GROUPS, WORDS, MEMBERS, HIDDEN = 64, 512, 16, 16
HEAD_WORDS = 100_000
#: Learning rate of each round.
RATES = (0.01, 0.005, 0.003, 0.001)
#: Few texts are gone through again until the network has seen so many words, but not more often than this.
LEAST_WORDS, MOST_PASSES = 1_000_000, 20
#: Fewest words for which a further task trains a copy of its own.
COPY_WORDS = 100_000
#: Words whose ids are trained on or scored together, so that a long text shares its steps with many.
HELD_WORDS = 3_000_000
_CHUNK = 1024


@dataclass
class Vocabulary:
    """The most frequent words; the first of them have ids of their own in the network."""

    hashes: np.ndarray  # sorted
    logs: np.ndarray  # log10(count + 1)
    ids: np.ndarray  # network id, or 0
    group_logs: np.ndarray  # log10 of the counts in each group
    tokens: int
    distinct: int

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64), np.zeros(len(hashes), bool)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return at, self.hashes[at] == hashes


def words_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes of all tokens, start of each text, hashes of the distinct words, their groups)."""
    words, starts = flatten([[*t.encode().lower().split(), END] for t in texts])
    codes, distinct, hashes = hash_distinct(words)
    tail_codes, tails = pd.factorize(np.array([w[-3:] for w in distinct], object))
    return codes, starts, hashes, np.array([ending_group(t) for t in tails], np.int64)[tail_codes]


def ending_group(ending: bytes) -> int:
    """Group 1.. of the words that end like this, whatever punctuation follows; 0 is the end token alone."""
    if ending == END:
        return 0
    return 1 + sum(b * 31**k for k, b in enumerate(ending.rstrip(b".,;:!?")[-2:])) % (GROUPS - 1)


def network_ids(vocabulary: Vocabulary, hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    at, known = vocabulary.find(hashes)
    own = np.where(known, vocabulary.ids[at] if len(vocabulary.ids) else 0, 0)
    return np.where(own > 0, own, groups).astype(np.int32)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, grp, n): how often each word, given by its hash, stands in the texts."""

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pd.DataFrame] = []
        for frame in frames:
            for batch in batched_texts(frame.column("text").to_pylist()):
                codes, _, hashes, groups = words_of(batch)
                held.append(pd.DataFrame({"word": hashes.view(np.int64), "grp": groups, "n": np.bincount(codes, minlength=len(hashes))}))
                if len(held) == 8:
                    held = [pd.concat(held).groupby(["word", "grp"], as_index=False, sort=False)["n"].sum()]
                    if len(held[0]) > 1_000_000:
                        yield pa.RecordBatch.from_pandas(held.pop(), preserve_index=False)
        if held:
            yield pa.RecordBatch.from_pandas(pd.concat(held).groupby(["word", "grp"], as_index=False, sort=False)["n"].sum(), preserve_index=False)

    counted = texts.mapInArrow(count, "word long, grp long, n long")
    return stored(counted.groupBy("word", "grp").agg(F.sum("n").alias("n")), "word-counts")


def vocabulary_of(counts: DataFrame) -> tuple[Vocabulary, np.ndarray]:
    """The vocabulary, and the training count of each network id."""
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toArrow().to_pandas()
    sums = counts.groupBy("grp").agg(F.sum("n").alias("n"), F.count("*").alias("v")).toPandas().set_index("grp")
    by_group = sums.reindex(range(GROUPS), fill_value=0).astype(float)
    tokens, distinct = int(by_group.n.sum()), int(by_group.v.sum())
    own = head[head.grp != 0][: WORDS - GROUPS]
    totals = by_group.n.to_numpy().copy(), by_group.v.to_numpy().copy()
    np.subtract.at(totals[0], own.grp.to_numpy(int), own.n.to_numpy(float))
    np.subtract.at(totals[1], own.grp.to_numpy(int), 1.0)
    ids = np.zeros(len(head), np.int64)
    ids[own.index.to_numpy()] = GROUPS + np.arange(len(own))
    hashes = head.word.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    logs = np.log10(head.n.to_numpy(float) + 1)
    frequent = np.zeros(WORDS)
    frequent[:GROUPS], frequent[GROUPS : GROUPS + len(own)] = totals[0], own.n
    return Vocabulary(hashes[order], logs[order], ids[order], np.log10(totals[0] + totals[1] + 1), tokens, distinct), frequent


def train_network(texts: DataFrame, vocabulary: Vocabulary, frequent: np.ndarray) -> gru.Weights:
    """Train on all texts in all tasks; the copies are averaged after each round."""
    context = texts.sparkSession.sparkContext
    weights = gru.new_weights(frequent, HIDDEN, MEMBERS)
    names = list(weights)
    known = context.broadcast(vocabulary)
    passes = int(np.clip(LEAST_WORDS // max(1, vocabulary.tokens), 1, MOST_PASSES))

    def encode(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = 0
        for frame in frames:
            for batch in batched_texts(frame.column("text").to_pylist()):
                codes, starts, hashes, groups = words_of(batch)
                ids = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(network_ids(known.value, hashes, groups)[codes]))
                yield pa.RecordBatch.from_arrays([pa.array((done + np.arange(len(batch))) % len(RATES), pa.int32()), ids], ["turn", "ids"])
                done += len(batch)

    def trained(start, rate: float):
        def run(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            new, held, size, seen = start.value, [], 0, 0
            for frame in frames:
                for ids in frame.column("ids"):
                    held.append(ids.values.to_numpy())
                    size += len(held[-1])
                    if size > HELD_WORDS:
                        new, held, size, seen = gru.train(new, held, passes, rate=rate), [], 0, seen + size
            if held:
                new, seen = gru.train(new, held, passes, rate=rate), seen + size
            if seen:
                flat = np.concatenate([new[k].ravel() for k in names])
                flat = np.pad(flat, (0, -len(flat) % _CHUNK)).reshape(-1, _CHUNK)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(np.full(len(flat), float(seen))), pa.array(list(flat * float(seen)), pa.list_(pa.float64()))],
                    ["chunk", "size", "total"],
                )

        return run

    def added(chunk: pa.Table) -> pa.Table:
        total = np.sum([x.values.to_numpy() for x in chunk["total"]], 0) / np.sum(chunk["size"].to_numpy())
        return pa.table({"chunk": chunk["chunk"][:1], "mean": pa.array([total], pa.list_(pa.float64()))})

    def averaged(rows: DataFrame, before: gru.Weights) -> gru.Weights:
        means = rows.groupBy("chunk").applyInArrow(added, "chunk long, mean array<double>").toPandas().sort_values("chunk")
        if not len(means):
            return before
        flat, new, at = np.concatenate(means["mean"].to_list()).astype(np.float32), {}, 0
        for k in names:
            new[k] = flat[at : at + before[k].size].reshape(before[k].shape)
            at += before[k].size
        return new

    encoded = stored(texts.mapInArrow(encode, "turn int, ids array<int>"), "training-ids")
    encoded = encoded.coalesce(max(1, vocabulary.tokens // COPY_WORDS))
    for turn, rate in enumerate(RATES):
        part = encoded.where(F.col("turn") == turn).select("ids")
        weights = averaged(part.mapInArrow(trained(context.broadcast(weights), rate), "chunk long, size double, total array<double>"), weights)
    return weights


def text_scores(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score), one row per input row.

    Scores are base-10 logarithms of the probability of the whole text:
    ``base_score`` by add-one smoothed word frequencies, ``score`` by the
    network.  NULL counts as an empty text, which holds the end token only.
    Without training texts every word is unseen.
    """
    spark = docs.sparkSession
    texts = training.select(F.coalesce(text_col, F.lit("")).alias("text"))
    counts = count_words(texts)
    vocabulary, frequent = vocabulary_of(counts)
    weights = train_network(texts, vocabulary, frequent)
    model = spark.sparkContext.broadcast((vocabulary, weights))

    def score(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, weights = model.value
        first = TaskContext.get().partitionId() << 40
        names, sums, ids = [], [], []

        def finished() -> pa.RecordBatch:
            nonlocal first
            n_tokens, n_known, base, own = (np.array(c, float) for c in zip(*sums))
            own = own + gru.log_likelihoods(weights, ids, most_lanes=512) / np.log(10)
            out = pa.RecordBatch.from_arrays(
                [pa.array(first + np.arange(len(names))), pa.array(names, pa.int64()), pa.nulls(len(names), pa.int64()), pa.array(n_tokens.astype(np.int64)), pa.array(n_known.astype(np.int64)), pa.array(base), pa.array(own)],
                ["row", "id", "word", "n", "known", "base", "own"],
            )
            first += len(names)
            names.clear(), sums.clear(), ids.clear()
            return out

        for frame in frames:
            frame_ids, done = frame.column("id").to_pylist(), 0
            for batch in batched_texts(frame.column("text").to_pylist()):
                codes, starts, hashes, groups = words_of(batch)
                at, known = vocabulary.find(hashes)
                network = network_ids(vocabulary, hashes, groups)
                logs = np.where(known, vocabulary.logs[at] if len(vocabulary.logs) else 0.0, 0.0)
                alone = (network >= GROUPS) | (network == 0)
                inner = np.where(alone, 0.0, logs - vocabulary.group_logs[groups])  # within the group
                owner = np.repeat(np.arange(len(batch)), np.diff(starts))
                total = lambda values: np.bincount(owner, values[codes], len(batch))
                columns = np.diff(starts), total(known.astype(float)), total(logs), total(inner)
                rare = ~known[codes]
                pairs, times = np.unique(owner[rare] * len(hashes) + codes[rare], return_counts=True)
                row, word = np.divmod(pairs, max(1, len(hashes)))
                rows = pa.array(first + len(names) + row)
                none, zero = pa.nulls(len(row), pa.int64()), pa.nulls(len(row), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [rows, none, pa.array(hashes.view(np.int64)[word]), pa.array(times), none, zero, zero],
                    ["row", "id", "word", "n", "known", "base", "own"],
                )
                names += frame_ids[done : done + len(batch)]
                done += len(batch)
                sums += zip(*columns)
                ids += np.split(network[codes], starts[1:-1])
                if sum(map(len, ids)) > HELD_WORDS:
                    yield finished()
        if names:
            yield finished()

    given = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    scored = stored(given.mapInArrow(score, "row long, id long, word long, n long, known long, base double, own double"), "text-scores")
    rest = scored.where("word is not null").select("row", "word", F.col("n").alias("times"))
    found = rest.join(counts, "word").groupBy("row").agg(
        F.sum("times").alias("more"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("logs")
    )
    more, logs = F.coalesce("more", F.lit(0)), F.coalesce("logs", F.lit(0.0))
    whole = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.where("word is null").join(found, "row", "left").select(
        F.col("id").alias(id_col),
        F.col("n").alias("n_tokens"),
        (F.col("known") + more).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n") * whole).alias("base_score"),
        (F.col("own") + logs).alias("score"),
    )


def documents_likelihood(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-likelihood of every document, learned without the held-out seventh."""
    docs = read_table(spark, source_dir, "documents")
    held = held_out("doc_id", folds=7, fold=2)
    scores = text_scores(docs, docs.where(~held))
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")

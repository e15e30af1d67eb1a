"""Toxic passages: maximum-scoring segments over token log-odds.

Training counts, for every word and word stem, the labelled documents of each
class that hold it.  A word's log-odds come from these counts under Dirichlet
priors: a rare word leans on its stem, the stem on a shorter one, and that on
the share of toxic documents.  In a text, words of the toxic lexicon score
their log-odds and every other word costs a constant, so that a linear scan
finds all passages whose score is locally greatest.

How high a passage can score by chance follows from the passages of clean
training documents: their scores have an exponential tail, so the best of a
text with n words is extreme-value distributed.  A document's evidence sums its
passages' excess over that level and a logistic curve maps it to 0..1.

The classifier is fitted on at most ``max_labelled`` labelled rows, chosen by a
hash of their id, so everything sent to the executors is bounded by it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import batched_texts, each_text, flatten, held_out, read_table

WORD = re.compile(r"[^\W\d_]+")
#: Letters of the two stems a word leans on, shorter first.
STEMS = (4, 5)
#: Documents that a prior is worth.
PRIOR = 3.0
#: Cost of a word outside the lexicon, and the least log-odds of one inside.
STEP_COST, LEAST_ODDS = 0.5, 1.0
#: Characters split into words at once where memory is short: in training and in filters, which carry whole rows along.
FEW_CHARS = 500_000


@dataclass
class ToxicModel:
    """Document counts of the lexicon's words and stems, and the calibration."""

    keys: np.ndarray  # sorted hashes
    toxic: np.ndarray  # toxic documents that hold the word or stem
    total: np.ndarray
    base: float  # share of toxic documents
    tail: float = 1.0  # decay of passage scores in clean text
    rate: float = 0.01  # passages per word of clean text
    slope: float = 1.0
    offset: float = -1.0

    def odds(self, hashes: list[np.ndarray], own: int | None) -> np.ndarray:
        """Log-odds of words given the hashes of [short stem, stem, word].

        ``own`` leaves out one document of that class: the one being scored.
        """
        share = np.full(len(hashes[0]), self.base)
        for h in hashes:
            at = np.minimum(np.searchsorted(self.keys, h), max(0, len(self.keys) - 1))
            known = self.keys[at] == h if len(self.keys) else np.zeros(len(h), bool)
            toxic, total = (np.where(known, c[at], 0.0) if len(c) else np.zeros(len(h)) for c in (self.toxic, self.total))
            if own is not None:
                toxic, total = np.maximum(toxic - own, 0), np.maximum(total - 1, 0)
            share = (toxic + PRIOR * share) / (total + PRIOR)
        share = np.clip(share, 1e-9, 1 - 1e-9)
        return np.log(share / (1 - share)) - np.log(self.base / (1 - self.base))

    def evidence(self, scores, n_words: int) -> float:
        """Excess of the passages' scores over what clean text of this length reaches."""
        return float(np.log1p(np.exp(np.minimum(self.tail * np.asarray(scores, float), 500)) / (1 + self.rate * n_words)).sum())

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.offset, -30, 30))))


def word_hashes(words: np.ndarray) -> list[np.ndarray]:
    """Hashes of the short stem, the stem and the word itself, told apart by a mark."""
    kinds = [np.array([f"{n}{w[:n]}" for w in words], object) for n in STEMS] + [words.astype(object)]
    return [pd.util.hash_array(k, categorize=False) for k in kinds]


def segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score), found in one pass over the scores."""
    upto = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[tuple[int, int]] = []
    for i in np.flatnonzero(scores > 0).tolist():
        start, end = i, i + 1
        while True:
            j = len(found) - 1
            while j >= 0 and upto[found[j][0]] >= upto[start]:
                j -= 1
            if j < 0 or upto[found[j][1]] >= upto[end]:
                break
            start = found[j][0]
            del found[j:]
        found.append((start, end))
    return [(a, b, float(upto[b] - upto[a])) for a, b in found]


def scored_words(model: ToxicModel, texts: list[str], own: list[int] | None = None) -> Iterator[np.ndarray]:
    """The word scores of each text; ``own`` gives the labels of training texts."""
    words, starts = flatten([WORD.findall(t.lower()) for t in texts])
    codes, distinct = pd.factorize(np.array(words, object))
    hashes = word_hashes(distinct)

    def table(label: int | None) -> np.ndarray:
        odds = model.odds(hashes, label)
        return np.where(odds >= LEAST_ODDS, odds, -STEP_COST)

    tables = {label: table(label) for label in set(own or [None])}
    for i, (a, b) in enumerate(zip(starts, starts[1:])):
        yield tables[own[i] if own else None][codes[a:b]]


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, most: int) -> DataFrame:
    """(text, label) of at most about ``most`` labelled documents, chosen by a hash of the id."""
    labels = labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("label")).where("label in (0, 1)")
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("_id"), F.lit(1 << 20)) < int(share * (1 << 20)))
    texts = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return texts.join(F.broadcast(chosen), "_id").select("text", "label")


def class_counts(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, toxic, total): of each word and stem, the documents that hold it, counted for a few texts at a time."""
    for frame in frames:
        label = frame.column("label").to_numpy()
        done = 0
        for texts in batched_texts(each_text(frame.column("text")), FEW_CHARS):
            held = [list(set(WORD.findall(t.lower()))) for t in texts]
            words, starts = flatten(held)
            of = np.repeat(label[done : done + len(texts)], np.diff(starts))
            done += len(texts)
            codes, distinct = pd.factorize(np.array(words, object))
            doc = np.repeat(np.arange(len(texts)), np.diff(starts))
            parts = [pd.DataFrame({"doc": -1, "key": np.zeros(len(texts), np.uint64), "toxic": label[done - len(texts) : done]})]
            for h in word_hashes(distinct):
                parts.append(pd.DataFrame({"doc": doc, "key": h[codes], "toxic": of}).drop_duplicates(["doc", "key"]))
            sums = pd.concat(parts).groupby("key")["toxic"].agg(["sum", "size"])
            columns = [sums.index.to_numpy(np.uint64).view(np.int64), sums["sum"].to_numpy(np.int64), sums["size"].to_numpy(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "toxic", "total"])


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", max_labelled: int = 200_000
) -> ToxicModel:
    """Learn the lexicon and the calibration from labelled documents.

    Rows with a NULL label are passed over.  Without a toxic or without a
    clean document the model knows no toxic word.
    """
    sample = labelled_sample(docs, labels, id_col, text_col, label_col, max_labelled)

    counted = sample.mapInArrow(class_counts, "key long, toxic long, total long")
    counts = counted.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("total").alias("total"))
    # Key 0 holds the number of documents.  Words held by one toxic document only say nothing.
    table = counts.where("key = 0 or toxic > 1").toArrow().to_pandas()
    whole = table[table.key == 0]
    toxic, total = (int(whole[c].sum()) for c in ("toxic", "total"))
    none = np.empty(0)
    if toxic == 0 or toxic == total:
        return ToxicModel(none.astype(np.uint64), none, none, base=0.5)
    base = toxic / total
    table = table[(table.key != 0) & (table.toxic > base * table.total)]
    keys = table.key.to_numpy(np.int64).view(np.uint64)
    order = np.argsort(keys)
    model = ToxicModel(keys[order], table.toxic.to_numpy(float)[order], table.total.to_numpy(float)[order], base)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def passages(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            labels, rows = frame.column("label").to_pylist(), []
            for texts in batched_texts(each_text(frame.column("text")), FEW_CHARS):
                own = labels[len(rows) : len(rows) + len(texts)]
                for label, scores in zip(own, scored_words(shared.value, texts, own)):
                    rows.append({"label": label, "words": len(scores), "scores": [s for _, _, s in segments(scores)]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("label", pa.int32()), ("words", pa.int64()), ("scores", pa.list_(pa.float64()))]))

    seen = sample.mapInArrow(passages, "label int, words long, scores array<double>").toArrow().to_pandas()
    return calibrated(model, seen)


def calibrated(model: ToxicModel, seen: pd.DataFrame) -> ToxicModel:
    """Fit the tail of clean passages, then the logistic curve over the evidence."""
    clean = seen[seen.label == 0]
    count = clean.scores.map(len).sum() + 1
    tail = min(1.0, count / (clean.scores.map(sum).sum() + 1))
    model = replace(model, tail=float(tail), rate=float(count / (clean.words.sum() + 1)))
    x = np.array([model.evidence(s, n) for s, n in zip(seen.scores, seen.words)])
    y = seen.label.to_numpy(float)
    design, weights = np.stack([x, np.ones(len(x))], 1), np.zeros(2)
    for _ in range(30):  # Newton's method; the ridge keeps separable classes finite
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        gradient = design.T @ (p - y) + 0.01 * weights
        weights = weights - np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2), gradient)
    return replace(model, slope=float(weights[0]), offset=float(weights[1]))


def toxicity(spark: SparkSession, model: ToxicModel, text: str | Column) -> Column:
    """A struct column: ``score`` (0..1) and ``passages`` (start, end, score) in characters.

    A passage is listed when its score beats what clean text of that length
    reaches.  NULL, empty and wordless texts have no passage and the score
    of a text without evidence.
    """
    shared = spark.sparkContext.broadcast(model)
    passage = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
    kind = pa.struct([("score", pa.float64()), ("passages", pa.list_(passage))])

    @F.arrow_udf("struct<score: double, passages: array<struct<start: int, end: int, score: double>>>")
    def judge(column: pa.Array) -> pa.Array:
        model, rows = shared.value, []
        for texts in batched_texts(each_text(column)):
            for text, scores in zip(texts, scored_words(model, texts)):
                found = segments(scores)
                score = model.probability(model.evidence([s for _, _, s in found], len(scores)))
                beyond = np.log1p(model.rate * len(scores)) / model.tail
                found = [f for f in found if f[2] > beyond]
                at = [m.span() for m in WORD.finditer(text)] if found else []
                if found and len(at) != len(scores):  # lower-casing changed the word count
                    at = [(0, len(text))] * len(scores)
                rows.append({"score": score, "passages": [{"start": at[a][0], "end": at[b - 1][1], "score": s} for a, b, s in found]})
        return pa.array(rows, kind)

    return judge(text)


def toxicity_score(spark: SparkSession, model: ToxicModel, text: str | Column) -> Column:
    """The score alone (0..1), for filters that need no passages."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def judge(column: pa.Array) -> pa.Array:
        model, scores = shared.value, []
        for texts in batched_texts(each_text(column), FEW_CHARS):
            for words in scored_words(model, texts):
                scores.append(model.probability(model.evidence([s for _, _, s in segments(words)], len(words))))
        return pa.array(scores, pa.float64())

    return judge(text)


def drop_toxic(docs: DataFrame, model: ToxicModel, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """The rows whose text scores below ``limit``, with all their columns."""
    return docs.where(toxicity_score(docs.sparkSession, model, text_col) < limit)


def documents_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learned without the held-out fifth."""
    docs = read_table(spark, source_dir, "documents")
    held = held_out("doc_id", folds=5, fold=0)
    model = fit_toxicity(docs.where(~held), read_table(spark, source_dir, "labels").where(~held))
    judged = docs.select("doc_id", held.alias("held_out"), toxicity(spark, model, "text").alias("_t"))
    return judged.select(
        "doc_id", "held_out", "_t.score", (F.col("_t.score") >= 0.5).cast("int").alias("predicted"), "_t.passages"
    )

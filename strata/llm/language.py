"""Languages of a text as a mixture, found by expectation maximisation.

Every language is a distribution over letter trigrams, learned from labelled
documents.  A text is a mixture: each of its words was written in one of the
languages, with unknown proportions.  Expectation maximisation estimates the
proportions from the words' likelihoods, and the set of languages is the one
with the best likelihood after a penalty for each language in it.

The trigram counts come from at most ``max_labelled`` documents, chosen by a
hash of their text; trigrams share a fixed number of buckets, so the model's size
depends on the number of languages alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import batched_texts, held_out, mix, read_table

BUCKETS = 1 << 16
#: Steps of expectation maximisation; proportions settle well before.
STEPS = 12
#: Log-likelihood that each further language must gain, times the logarithm of the words.
PENALTY = 3.0
UNKNOWN = "und"


@dataclass
class LanguageModel:
    names: list[str]
    log_p: np.ndarray  # trigram buckets x languages


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def word_trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each letter's trigram, first trigram of each word, text of each word)."""
    lowered = [t.lower() for t in texts]
    joined = " " + " ".join(lowered) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    owner_end = np.cumsum([len(t) + 1 for t in lowered]) + 1
    letter = letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    key = (codes[at - 1] << np.uint64(42)) | (codes[at] << np.uint64(21)) | codes[at + 1]
    first = np.flatnonzero(~letter[at - 1])
    owner = np.searchsorted(owner_end, at[first], "right")
    return (mix(key) & np.uint64(BUCKETS - 1)).astype(np.int64), first, owner


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_labelled: int = 100_000) -> LanguageModel:
    """Learn one trigram distribution for each language that a row names.

    Rows whose text or language is NULL are passed over.
    """
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    share = min(1.0, max_labelled / max(1, known.count()))
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for frame in frames:
            langs, done = np.array(frame.column("lang").to_pylist(), object), 0
            for texts in batched_texts(frame.column("text").to_pylist()):
                own = langs[done : done + len(texts)]
                done += len(texts)
                for lang in set(own):
                    buckets, _, _ = word_trigrams([t for t, o in zip(texts, own) if o == lang])
                    sums[lang] = sums.get(lang, 0) + np.bincount(buckets, minlength=BUCKETS)
        for lang, total in sums.items():
            held = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(held)), pa.array(held), pa.array(total[held])], ["lang", "bucket", "n"])

    counts = sample.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = counts.toArrow().to_pandas()
    names = sorted(set(table["lang"]))
    n = np.zeros((BUCKETS, len(names)))
    n[table["bucket"], [names.index(x) for x in table["lang"]]] = table["n"]
    return LanguageModel(names, np.log((n + 0.1) / (n.sum(0) + 0.1 * BUCKETS)).astype(np.float32))


def mixture(like: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(proportions, log-likelihood) of each text, whose words' likelihoods begin at ``starts``."""
    words = np.diff(np.append(starts, len(like)))
    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(STEPS):
        weight = like * np.repeat(share, words, axis=0)
        weight /= np.maximum(weight.sum(1, keepdims=True), 1e-300)
        share = np.add.reduceat(weight, starts) / words[:, None]
    total = np.log(np.maximum((like * np.repeat(share, words, axis=0)).sum(1), 1e-300))
    return share, np.add.reduceat(total, starts)


def language_shares(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Proportion of each language in each text, 0 outside the selected set; all 0 without a letter."""
    out = np.zeros((len(texts), len(model.names)))
    buckets, first, owner = word_trigrams(texts)
    if not len(first) or not model.names:
        return out
    logs = np.add.reduceat(model.log_p[buckets].astype(np.float64), first)
    top = logs.max(1, keepdims=True)
    like = np.exp(logs - top)
    texts_with, starts = np.unique(owner, return_index=True)
    words = np.diff(np.append(starts, len(owner)))
    alone = np.add.reduceat(logs - top, starts)  # log-likelihood of each language by itself
    best = alone.max(1)
    chosen = np.eye(len(model.names))[alone.argmax(1)]
    penalty = PENALTY * np.log(words + 1)

    share, full = mixture(like, starts, np.ones_like(alone))
    rank = np.argsort(-share, axis=1, kind="stable")
    open_texts = np.flatnonzero(full - best > penalty)  # no set of two or more can win elsewhere
    for size in range(2, len(model.names) + 1):
        if not len(open_texts):
            break
        rows = np.concatenate([np.arange(starts[i], starts[i] + words[i]) for i in open_texts])
        allowed = np.zeros((len(open_texts), len(model.names)))
        np.put_along_axis(allowed, rank[open_texts, :size], 1.0, axis=1)
        begins = np.concatenate([[0], np.cumsum(words[open_texts])[:-1]])
        found, gained = mixture(like[rows], begins, allowed)
        gained = gained - (size - 1) * penalty[open_texts]
        better = gained > best[open_texts]
        chosen[open_texts[better]] = found[better]
        best[open_texts[better]] = gained[better]
        open_texts = open_texts[full[open_texts] - size * penalty[open_texts] > best[open_texts]]
    out[texts_with] = chosen
    return out


def languages(spark: SparkSession, model: LanguageModel, text: str | Column) -> Column:
    """A struct column: ``lang`` (largest share), ``score`` (that share) and ``shares`` by language.

    A text that is NULL or holds no letter is ``und`` with score 0.  Equal
    shares go to the language whose code comes first.
    """
    shared = spark.sparkContext.broadcast(model)
    share = pa.struct([("lang", pa.string()), ("share", pa.float64())])
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("shares", pa.list_(share))])

    @F.arrow_udf("struct<lang: string, score: double, shares: array<struct<lang: string, share: double>>>")
    def identify(column: pa.Array) -> pa.Array:
        model, rows = shared.value, []
        for texts in batched_texts(column.to_pylist()):
            for shares in language_shares(model, texts):
                held = [{"lang": model.names[i], "share": float(shares[i])} for i in np.argsort(-shares, kind="stable") if shares[i] > 0]
                lang, score = (held[0]["lang"], min(1.0, held[0]["share"])) if held else (UNKNOWN, 0.0)
                rows.append({"lang": lang, "score": score, "shares": held})
        return pa.array(rows, kind)

    return identify(text)


def documents_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Languages of every document, learned without the held-out fifth."""
    docs = read_table(spark, source_dir, "documents")
    held = held_out("doc_id", folds=5, fold=0)
    model = fit_languages(docs.where(~held))
    found = docs.select("doc_id", held.alias("held_out"), languages(spark, model, "text").alias("_l"))
    return found.select("doc_id", "held_out", F.col("_l.lang").alias("lang_pred"), "_l.score", "_l.shares")

"""Phrases whose words keep together, mined in shards and counted exactly.

A phrase of two to four words is frequent when its language holds it at least
``support`` times.  Mining follows the partition principle: if it is frequent,
it reaches a proportional share of that support in at least one shard.

1. Texts become *shards*: the word codes of one language from one part of the
   documents, half a million words each.
2. Each shard is mined completely at its lowered support.  The phrases that are
   frequent somewhere are united, by a hash, as far as what the other shards may
   hold at most can still lift them to the support.
3. All of these candidates are counted in all shards, by their words.

Step 2 goes from one word to four.  A longer phrase is only looked at where both
of its shorter parts are candidates, which keeps this step small even when there
are so many shards that the lowered support is a single occurrence.  The shards
learn the candidates from a bit table of fixed size; a false hit there costs time
and never changes a count.

NULL texts have no words and NULL languages count as ``und``.  Repeated rows
count as often as they occur, and columns other than text and language are
ignored.  An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import MIX, batched_texts, each_text, mix, read_table, stored

LONGEST = 4
#: Words, and the marks between which a phrase must lie.
TOKEN = re.compile("[^ \t.,;:!?\n-\r]+|[.,;:!?\n-\r]+")
MARKS = frozenset(".,;:!?\n\v\f\r")
#: Words after which a shard is closed.
SHARD_WORDS = 500_000
#: Phrases of a shard that are spelled out and sent together.
SENT_AT_ONCE = 50_000
#: Bits of the table of frequent phrases (16 MB).
TABLE_BITS = 1 << 27
#: Bits of a phrase hash that shards report.  Phrases that agree in them count as one, which only adds candidates.
SENT_BITS = np.uint64((1 << 40) - 1)

_SHARD = "lang string, n long, codes binary, words array<string>"


class Shard:
    """Words of one language as they are read: a code per word, -1 between pieces."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, tokens: list[str]) -> None:
        values = np.empty(len(tokens), object)
        values[:] = tokens
        codes, distinct = pd.factorize(values)
        known = self.known
        place = np.array([-1 if w[0] in MARKS else known.setdefault(w, len(known)) for w in distinct], np.int32)
        self.parts.append(place[codes])
        self.size += len(codes)

    def row(self, lang: str) -> dict:
        codes = np.concatenate(self.parts)
        return {"lang": lang, "n": int((codes >= 0).sum()), "codes": codes.tobytes(), "words": list(self.known)}


def word_shards(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", shard_words: int = SHARD_WORDS) -> DataFrame:
    """The documents as shards: one row per language and half a million words of a partition."""
    rows = docs.select(F.coalesce(lang_col, F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))

    def read(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.schema([("lang", pa.string()), ("n", pa.int64()), ("codes", pa.binary()), ("words", pa.list_(pa.string()))])
        shards: dict[str, Shard] = defaultdict(Shard)
        for frame in frames:
            langs, done = frame.column("lang").to_pylist(), 0
            for texts in batched_texts(each_text(pc.ascii_lower(frame.column("text"))), 1_000_000):
                tokens = defaultdict(list)
                for lang, text in zip(langs[done : done + len(texts)], texts):
                    tokens[lang] += TOKEN.findall(text)
                    tokens[lang].append("\n")
                done += len(texts)
                for lang, found in tokens.items():
                    shards[lang].add(found)
                    if shards[lang].size >= shard_words:
                        yield pa.RecordBatch.from_pylist([shards.pop(lang).row(lang)], kind)
        for lang, shard in shards.items():
            yield pa.RecordBatch.from_pylist([shard.row(lang)], kind)

    return rows.mapInArrow(read, _SHARD)


def hashed(words: list[str]) -> np.ndarray:
    values = np.empty(len(words), object)
    values[:] = words
    return pd.util.hash_array(values, categorize=False)


class HopefulTable:
    """A bit for each phrase hash that may reach the support; may hold more, never misses one."""

    def __init__(self, bits: int = TABLE_BITS):
        self.bits = np.zeros(bits // 64, np.int64)

    def add(self, hashes: DataFrame) -> None:
        """Add the values of column ``hash``, gathered as at most ``bits / 64`` rows."""
        place = F.col("hash").bitwiseAND(len(self.bits) * 64 - 1)
        places = hashes.select(F.shiftright(place, 6).alias("block"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("bit"))
        blocks = places.groupBy("block").agg(F.bit_or("bit").alias("bits")).toArrow()
        self.bits[blocks.column("block").to_numpy()] |= blocks.column("bits").to_numpy()

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(len(self.bits) * 64 - 1)
        return (self.bits[place >> np.uint64(6)].view(np.uint64) >> (place & np.uint64(63))) & np.uint64(1) > 0


def shard_phrases(lang: str, codes: np.ndarray, words: list[str], longest: int, hopeful: HopefulTable) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(first place, count, hash) of all phrases of one word, then of two, and so on.

    Phrases of which a shorter part has no hope are left out.
    """
    word_hashes = hashed(words)
    hashes = mix(hashed([lang]) * MIX + word_hashes)
    ids = codes.astype(np.int64)  # of the phrase that starts at each place
    first = np.zeros(len(words) + 1, np.int64)  # the last one takes the marks
    first[codes[::-1]] = np.arange(len(codes))[::-1]
    yield first[:-1], np.bincount(codes[codes >= 0], minlength=len(words)), hashes
    for size in range(2, longest + 1):
        known = np.append(hopeful.holds(hashes), False)  # the last one answers for -1
        ids = np.where(known[ids], ids, -1)
        starts = np.flatnonzero((ids[:-1] >= 0) & (ids[1:] >= 0))
        last = codes[starts + size - 1]
        groups, distinct = pd.factorize(ids[starts] * len(words) + last)
        first = np.zeros(len(distinct), np.int64)
        first[groups[::-1]] = np.arange(len(groups))[::-1]
        hashes = mix(hashes[ids[starts[first]]] * MIX + word_hashes[last[first]])
        ids = np.full(max(0, len(ids) - 1), -1)
        ids[starts] = groups
        yield starts[first], np.bincount(groups, minlength=len(first)), hashes


def hopeful_hashes(mined: DataFrame, support: int) -> DataFrame:
    """The hashes that may reach the support, given what each shard reports of them.

    Few hashes repeat within a task, so they are dealt out before they are added
    up: tables of sums beside the mining would take much memory and save little.
    """
    sums = mined.repartition("hash").groupBy("hash").agg(F.sum("n").alias("n"), F.max("missed").alias("missed"))
    return sums.where(F.col("n") + F.col("missed") >= support)


def frequent_phrases(shards: DataFrame, support: int = 30, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase, words, n) of every word and phrase found ``support`` times or more in its language."""
    spark = shards.sparkSession
    parts = [(r.lang, r.n) for r in shards.select("lang", "n").collect()]
    sizes, missed = defaultdict(int), defaultdict(int)
    for lang, n in parts:
        sizes[lang] += n

    def lowered(lang: str, n: int) -> int:
        """The shard's proportional share of the support, rounded up."""
        return -(-support * n // max(1, sizes[lang]))

    for lang, n in parts:  # what a phrase may have at most in shards that do not report it
        missed[lang] += max(0, lowered(lang, n) - 1)

    def rows(frames: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, np.ndarray, pa.Array]]:
        for frame in frames:
            for lang, n, codes, words in zip(*(frame.column(c) for c in ("lang", "n", "codes", "words"))):
                if n.as_py():
                    yield lang.as_py(), n.as_py(), np.frombuffer(codes.as_buffer(), np.int32), words.values
                    pa.default_memory_pool().release_unused()

    hopeful = HopefulTable()
    for length in range(1, longest + 1):
        shared = spark.sparkContext.broadcast(hopeful)

        def mine(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for lang, n, codes, words in rows(frames):
                *_, (_, counts, hashes) = shard_phrases(lang, codes, words.to_pylist(), length, shared.value)
                share = lowered(lang, n)
                sent = (hashes & SENT_BITS).view(np.int64)
                chosen = np.argsort(sent)  # neighbours that are alike take less room in a shuffle
                chosen = chosen[counts[chosen] >= share]
                found = [sent[chosen], counts[chosen] - max(0, share - 1), np.full(len(chosen), missed[lang])]
                yield from pa.table(found, ["hash", "n", "missed"]).to_batches(SENT_AT_ONCE)

        hopeful.add(hopeful_hashes(shards.mapInArrow(mine, "hash long, n long, missed long"), support))
    shared = spark.sparkContext.broadcast(hopeful)

    def count(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, _, codes, words in rows(frames):
            for length, (at, counts, hashes) in enumerate(shard_phrases(lang, codes, words.to_pylist(), longest, shared.value), 1):
                chosen = np.flatnonzero(shared.value.holds(hashes))
                for some in np.split(chosen, range(SENT_AT_ONCE, len(chosen), SENT_AT_ONCE)):
                    spelled = [words.take(pa.array(codes[at[some] + i])) for i in range(length)]
                    columns = [pa.array([lang] * len(some), pa.string()), pc.binary_join_element_wise(*spelled, " "), pa.array(np.full(len(some), length, np.int32)), pa.array(counts[some])]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

    counted = shards.mapInArrow(count, "lang string, phrase string, words int, n long")
    return counted.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= support)


def collocations(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", support: int = 30, most: int = 2000, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """The ``most`` strongest phrases of each language.

    A phrase with ``a`` occurrences is cut after each of its words; the cut
    whose parts have ``l`` and ``r`` occurrences scores
    ``floor(2000000 * a / (l + r))``.  The weakest cut counts, of equal ones
    the first.  A phrase is left out when a longer one that contains it is
    found at least 0.8 times as often.  ``n`` is the language's number of words.
    """
    shards = stored(word_shards(docs, text_col, lang_col, shard_words), "shards")
    found = stored(frequent_phrases(shards, support), "phrases")
    phrases = found.where("words > 1").select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("w"))

    def part(frame: DataFrame, name: str) -> DataFrame:
        return frame.join(found.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name)), ["lang", f"{name}_part"])

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k",
        F.expr("array_join(slice(w, 1, k), ' ')").alias("l_part"), F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("r_part"),
    )
    scored = part(part(cuts, "l"), "r").withColumn("score", F.expr("(cast(a as decimal(19, 0)) * 2000000) div (cast(l as decimal(19, 0)) + r)"))
    weakest = scored.groupBy("lang", "phrase", "a").agg(F.expr("min(struct(score, k, l, r))").alias("cut"))
    inside = phrases.where("size(w) > 2").select(
        "lang", F.col("a").alias("longer"),
        F.explode(F.expr("flatten(transform(sequence(2, size(w) - 1), s -> transform(sequence(1, size(w) - s + 1), i -> array_join(slice(w, i, s), ' '))))")).alias("phrase"),
    ).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    left = weakest.join(inside, ["lang", "phrase"], "left").where("longer is null or cast(longer as decimal(19, 0)) * 100 < cast(a as decimal(19, 0)) * 80")
    sizes = shards.groupBy("lang").agg(F.sum("n").alias("n"))
    ranked = left.selectExpr("*", "row_number() over (partition by lang order by cut.score desc, a desc, phrase) as rank").where(F.col("rank") <= most)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", F.col("cut.score").cast("long").alias("score"))


def documents_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The phrases of each language's documents whose words occur together more than apart."""
    return collocations(read_table(spark, source_dir, "documents"))

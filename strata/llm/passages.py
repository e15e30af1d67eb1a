"""Repeated passages: paragraph MinHash banding with an exact check.

Text that recurs seldom keeps its line breaks, so a paragraph here is any
stretch of ``PARAGRAPH_WORDS`` words, wherever it starts.  Its MinHash under one hash
function is the smallest hash of its word shingles, and one such value is one
band.  ``bands_for`` picks as many bands as give the wanted recall at the
similarity asked for.  Shingles of short
words, which meet by chance, come last in the order of hashes.  Neighbouring
paragraphs mostly share their smallest shingle, so a text is described by a few per cent of its shingles, and every
passage of ``min_words`` words holds at least one whole paragraph.

1. Paragraphs that collide in a band are joined.  Each is paired with the first
   one and with the one before it.  Where more than three share a value, as with
   a line that stands in many texts, those with like surroundings are paired in
   the same way, so n copies of a passage give at most 2n pairs for each value
   and each surrounding shingle.
2. The words around each pair are read again and compared: a passage is as
   far as their shingles agree, and counts when it has ``min_words`` words and
   a Jaccard similarity of ``similarity``.  A pair can share several.
3. Passages are clustered by connected components; in each cluster the first
   one by document and position stays.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import MIX, batched_texts, flatten, hash_distinct, mix, read_table, stored
from strata.llm.components import connected_components

SHINGLE_WORDS = 5
PARAGRAPH_WORDS = 40
#: Letters of a shingle that put it in the first, second or third rank of the hash order.
LETTERS = (40, 33, 26)
#: Words compared on each side of the shingles that collided.
MARGIN = PARAGRAPH_WORDS + SHINGLE_WORDS
#: Places of the surrounding shingles that tell a line's texts apart.  A passage of fifty words reaches
#: over all those of one side at least, and an edited word spoils only one.
AROUND = (-23, -16, -9, 9, 16, 23)


def bands_for(similarity: float, recall: float = 0.99) -> int:
    """Bands of one MinHash each that a pair of this similarity shares at least one of."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each run of ``SHINGLE_WORDS`` word hashes."""
    n = max(0, len(words) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for k in range(SHINGLE_WORDS):
        total = total * MIX + words[k : k + n]
    return mix(total)


def sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    done = 1
    while done * 2 <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return pick(values[: len(values) - rest], values[rest:]) if rest else values


def runs(owner: np.ndarray, at: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, first position, last position, value), joining a value's places that lie within a paragraph of each other.

    A line repeated hundreds of times in a text is thus described once.
    """
    order = np.lexsort((at, value, owner))
    owner, at, value = owner[order], at[order], value[order]
    new = np.ones(len(at), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1]) | (np.diff(at) > PARAGRAPH_WORDS)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    return owner[first], at[first], at[last], value[first]


def banded(texts: list[str], bands: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each band: the runs of every smallest shingle, and the shingles ``AROUND`` them (0 outside the text)."""
    width = PARAGRAPH_WORDS - SHINGLE_WORDS + 1
    words, starts = flatten([t.lower().split() for t in texts])
    if len(words) < PARAGRAPH_WORDS:
        return
    codes, distinct, hashes = hash_distinct(words)
    shingles = shingle_hashes(hashes[codes])
    owner = np.repeat(np.arange(len(texts)), np.diff(starts))
    inside = owner[: len(shingles)] == owner[SHINGLE_WORDS - 1 :]
    inside &= np.diff(starts)[owner[: len(shingles)]] >= PARAGRAPH_WORDS
    letters = np.cumsum(np.concatenate([[0], np.array([len(w) for w in distinct])[codes]]))
    letters = letters[SHINGLE_WORDS:] - letters[:-SHINGLE_WORDS]
    rank = np.digitize(letters, LETTERS[::-1]).astype(np.uint64) ^ np.uint64(3)
    top = np.iinfo(np.uint64).max
    for band in range(bands):
        own = np.where(inside, (mix(shingles + np.uint64(band)) >> np.uint64(2)) | (rank << np.uint64(62)), top)
        least = sliding(own, width, np.minimum)
        padded = np.concatenate([np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)])
        highest = sliding(padded, width, np.maximum)  # over the windows that hold a shingle
        at = np.flatnonzero(inside & (highest == own))
        text, first, last, value = runs(owner[at], at - starts[owner[at]], own[at])
        near = []
        for step in AROUND:
            place = (first if step < 0 else last) + step
            held = (place >= 0) & (place + SHINGLE_WORDS <= np.diff(starts)[text])
            near.append(np.where(held, shingles[np.where(held, place + starts[text], 0)] >> np.uint64(33), 0).astype(np.int32))
        yield text, first, last, value, *near


def colliding(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each row, sorted by (value, doc, pos), with the first one of its value and with the one before it.

    The copies of a passage meet in all its values in the same order, so these
    pairs coincide.  Pairs within one document are passed over.  Rows with
    surrounding shingles whose value has more than three rows are also given
    out again, without a partner, under a value for each of these shingles.
    """
    names = ["value", "doc", "doc2", "pos", "pos2", "last", "last2"]
    held = None  # of the latest value: its first three rows and its latest one
    for frame in frames:
        if not frame.num_rows:
            continue
        columns = [c.to_numpy().astype(np.int64) for c in frame.columns]
        known = 0 if held is None else len(held[0])
        if known:
            columns = [np.concatenate([h, c]) for h, c in zip(held, columns)]
        value, doc, pos, last, *near = columns
        index = np.arange(len(value))
        leader = np.maximum.accumulate(np.where(np.concatenate([[True], value[1:] != value[:-1]]), index, 0))
        own = index[known:]
        left, right = np.concatenate([own, own]), np.concatenate([leader[own], np.maximum(own - 1, leader[own])])
        keep = (doc[left] != doc[right]) & ((np.arange(len(left)) < len(own)) | (right != leader[left]))
        left, right = left[keep], right[keep]
        latest = index[leader[-1] :]
        held = [c[latest if len(latest) < 4 else np.append(latest[:3], latest[-1])] for c in columns]
        found = doc[left], doc[right], pos[left], pos[right], last[left], last[right]
        yield pa.RecordBatch.from_arrays([pa.nulls(len(left), pa.int64()), *map(pa.array, found)], names)
        rank = own - leader[own]
        fourth = leader[own[rank == 3]]
        many = np.concatenate([fourth, fourth + 1, fourth + 2, own[rank >= 3]])
        for k, shingle in enumerate(near):
            at = many[shingle[many] != 0]
            value2 = mix(value[at].view(np.uint64) ^ mix(shingle[at].view(np.uint64) * np.uint64(len(near)) + np.uint64(k)))
            none = pa.nulls(len(at), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(value2.view(np.int64)), pa.array(doc[at]), none, pa.array(pos[at]), none, pa.array(last[at]), none], names)


def best_stretch(shingles: np.ndarray, shared: np.ndarray, against: int, at_least: int = 0) -> tuple[int, int]:
    """(start, end) in words of the stretch that shingles found in ``shared`` cover best.

    A covered word counts for the stretch, another one ``against`` times as much against it.
    The stretch is empty when too few words are covered for one of ``at_least`` words.
    """
    if not len(shingles) or not len(shared):
        return 0, 0
    shared = np.sort(shared)
    found = shared[np.minimum(np.searchsorted(shared, shingles), len(shared) - 1)] == shingles
    covered = np.zeros(len(shingles) + SHINGLE_WORDS - 1, bool)
    for k in range(SHINGLE_WORDS):
        covered[k : k + len(found)] |= found
    if np.count_nonzero(covered) * (against + 1) <= against * at_least:
        return 0, 0
    upto = np.zeros(len(covered) + 1, np.int64)
    np.cumsum(np.where(covered, 1, -against), out=upto[1:])
    lowest = np.minimum.accumulate(upto)
    end = int(np.argmax(upto - lowest))
    return int(np.flatnonzero(upto[: end + 1] == lowest[end])[-1]), end


def same_passages(x: np.ndarray, y: np.ndarray, min_words: int, similarity: float) -> list[tuple[int, int, int, int]]:
    """(start, end) in both word sequences of every passage that they share.

    The best stretch of one side is matched with its best place on the other;
    what lies before and behind it is searched in the same way.  A stretch
    that is not similar enough as a whole is divided at its uncovered words,
    those in the poorest surroundings first.
    """
    own, other = shingle_hashes(x), shingle_hashes(y)
    inner = lambda shingles, start, end: shingles[start : max(start, end - SHINGLE_WORDS + 1)]
    out, left = [], [(0, len(x), 8)]
    while left:
        low, high, against = left.pop()
        if high - low < min_words:
            continue
        a, b = (low + i for i in best_stretch(inner(own, low, high), other, against, min_words))
        if a == b:
            continue
        left += [(low, a, against), (b, high, against)]
        if b - a < min_words:
            continue
        c, d = best_stretch(other, inner(own, a, b), against)
        start, end = (a + i for i in best_stretch(inner(own, a, b), inner(other, c, d), against))
        mine, theirs = set(inner(own, start, end).tolist()), set(inner(other, c, d).tolist())
        if min(end - start, d - c) >= min_words and len(mine & theirs) >= similarity * len(mine | theirs):
            out.append((start, end, c, d))
            left += [(a, start, against), (end, b, against)]
        elif against < b - a:
            left.append((a, b, 2 * against))
        elif start < end:
            left += [(a, start, against), (end, b, against)]
    return sorted(out)


def repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50, similarity: float = 0.8
) -> DataFrame:
    """(id, start, end, keep_id, keep_start, removed), one row for each passage that also stands elsewhere.

    Positions count words split at white space.  ``removed`` is false for the
    passage of each cluster that stays, to which ``keep_id`` and
    ``keep_start`` point.  Documents without such a passage have no row.  Rows
    with a NULL id or text are passed over; rows that repeat an id count as
    one document.
    """
    if min_words < PARAGRAPH_WORDS:
        raise ValueError(f"passages need at least {PARAGRAPH_WORDS} words")
    bands = bands_for(similarity)
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text")).dropna()

    around = [f"near{k}" for k in range(len(AROUND))]

    def describe(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for frame in frames:
            ids, done = frame.column("doc").to_numpy(), 0
            for batch in batched_texts(frame.column("text").to_pylist()):
                for owner, pos, last, value, *near in banded(batch, bands):
                    columns = [value.view(np.int64), ids[done + owner], pos.astype(np.int32), last.astype(np.int32), *near]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["value", "doc", "pos", "last", *around])
                done += len(batch)

    def meet(rows: DataFrame) -> DataFrame:
        rows = rows.repartition("value").sortWithinPartitions("value", "doc", "pos")
        return rows.mapInArrow(colliding, "value long, doc long, doc2 long, pos long, pos2 long, last long, last2 long")

    rows = texts.mapInArrow(describe, "value long, doc long, pos int, last int, " + ", ".join(f"{n} int" for n in around))
    met = stored(meet(rows), "passage-collisions")
    met = met.where("value is null").union(meet(met.where("value is not null").select("value", "doc", "pos", "last")))
    # Collisions along one alignment of two documents are one candidate.
    pairs = met.groupBy("doc", "doc2", (F.col("pos2") - F.col("pos")).alias("shift"))
    pairs = pairs.agg(
        F.min("pos").alias("low"), F.max("last").alias("high"), F.min("pos2").alias("low2"), F.max("last2").alias("high2")
    )
    pairs = stored(pairs.withColumn("pair", F.xxhash64("doc", "doc2", "shift")), "passage-pairs")

    @F.arrow_udf("struct<begin: long, words: array<int>>")
    def around_words(text: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
        begins, words, before, split = [], [], None, []
        for t, a, b in zip(text, low.to_pylist(), high.to_pylist()):
            whole = t.as_py()
            if whole != before:  # the pairs of one text mostly follow each other
                before, split = whole, whole.lower().split()
            begins.append(max(0, a - MARGIN))
            words.append(split[begins[-1] : b + MARGIN + SHINGLE_WORDS])
        found, starts = flatten(words)
        codes, _, hashes = hash_distinct(found)
        flat = pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)[codes], pa.int32())
        lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), flat)
        return pa.StructArray.from_arrays([pa.array(begins, pa.int64()), lists], ["begin", "words"])

    sides = pairs.select(
        "pair",
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("side"), F.col("doc"), F.col("low"), F.col("high")),
                F.struct(F.lit(1).alias("side"), F.col("doc2").alias("doc"), F.col("low2").alias("low"), F.col("high2").alias("high")),
            )
        ).alias("s"),
    ).select("pair", "s.*")
    read = stored(sides.join(texts, "doc").select("pair", "side", "doc", around_words("text", "low", "high").alias("w")).select("pair", "side", "doc", "w.*"), "passage-words")

    @F.arrow_udf("array<struct<a: long, b: long, c: long, d: long>>")
    def compare(x: pa.Array, y: pa.Array, begin: pa.Array, begin2: pa.Array) -> pa.Array:
        out = []
        for u, v, p, q in zip(x, y, begin.to_pylist(), begin2.to_pylist()):
            u, v = (w.values.to_numpy().astype(np.uint64) for w in (u, v))
            found = same_passages(u, v, min_words, similarity)
            out.append([{"a": p + a, "b": p + b, "c": q + c, "d": q + d} for a, b, c, d in found])
        return pa.array(out, pa.list_(pa.struct([(n, pa.int64()) for n in "abcd"])))

    second = read.where("side = 1").select("pair", F.col("doc").alias("doc2"), F.col("begin").alias("begin2"), F.col("words").alias("words2"))
    checked = read.where("side = 0").join(second, "pair").select("doc", "doc2", compare.asNondeterministic()("words", "words2", "begin", "begin2").alias("f"))
    found = stored(checked.select("doc", "doc2", F.inline("f")).distinct(), "passage-matches")

    # Overlapping stretches of one document are one passage.
    spans = found.select("doc", F.col("a").alias("start"), F.col("b").alias("end")).union(found.select("doc2", "c", "d")).distinct()
    by_doc = Window.partitionBy("doc").orderBy("start", "end")
    before = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.coalesce(F.col("start") >= before, F.lit(True)))
    first = F.last(F.when(F.col("opens"), F.col("start")), ignorenulls=True).over(by_doc.rowsBetween(Window.unboundedPreceding, 0))
    placed = stored(opened.select("doc", "start", "end", first.alias("first")).withColumn("node", F.xxhash64("doc", "first")), "passage-places")
    left = placed.select(F.col("doc"), F.col("start").alias("a"), F.col("end").alias("b"), F.col("node").alias("n1"))
    right = placed.select(F.col("doc").alias("doc2"), F.col("start").alias("c"), F.col("end").alias("d"), F.col("node").alias("n2"))
    links = found.join(left, ["doc", "a", "b"]).join(right, ["doc2", "c", "d"]).select(F.col("n1").alias("a"), F.col("n2").alias("b"))
    roots = connected_components(links, "passage-links")
    passages = placed.groupBy("node", "doc", F.col("first").alias("start")).agg(F.max("end").alias("end")).join(roots, "node")
    stays = passages.groupBy("root").agg(F.min(F.struct("doc", "start")).alias("keep"))
    return passages.join(stays, "root").select(
        F.col("doc").alias(id_col),
        "start",
        "end",
        F.col("keep.doc").alias("keep_id"),
        F.col("keep.start").alias("keep_start"),
        (F.struct("doc", "start") != F.col("keep")).alias("removed"),
    )


def documents_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Passages of at least fifty words that stand in several documents, and which copy stays."""
    return repeated_passages(read_table(spark, source_dir, "documents"))

"""Near duplicates by SimHash: fingerprints that differ in a few bits.

A document's fingerprint has 64 bits, each set when more than half of its
hashed word shingles have that bit set.  Fingerprints at most ``max_bits``
apart are linked, and links chain into groups.

Comparing all pairs is avoided by a generalised pigeonhole argument.  The 64
bits are cut into ``m`` parts and part ``i`` gets a threshold ``t_i`` with
``sum(t_i) = max_bits - m + 1``.  Two fingerprints within ``max_bits`` must then
agree to within ``t_i`` bits in at least one part (``t_i = -1`` means that the
part is never looked at).  Bits that are correlated go into the same part, and
a dynamic programme over the thresholds picks the cheapest split, from
candidate counts estimated on a bounded sample of fingerprints.  The sample
only steers cost: every split finds every link.

Equal fingerprints are one node, so a huge group of copies costs one row.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored
from strata.llm.components import connected_components

#: Fingerprints sampled to estimate bit correlations and candidate counts.
SAMPLE_ROWS = 20_000
#: Largest bucket whose members are compared directly; beyond it, flipped bits are looked up.
DIRECT_LIMIT = 50_000


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """SimHash of one text; 0 when it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.array([digest(joined[a:b], 42) for a, b in spans], np.uint64)
    counts = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 1_000_000 + 1):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """(id, fp): the fingerprint of every row as a signed 64-bit number."""

    @F.arrow_udf("long")
    def simhash(text: pa.Array) -> pa.Array:
        values = [fingerprint(t.as_buffer().to_pybytes(), shingle_words) for t in text.cast(pa.large_binary())]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return docs.select(F.col(id_col).alias("id"), simhash(F.coalesce(text_col, F.lit(""))).alias("fp"))


# ---------------------------------------------------------------- pigeonhole plan


def correlated_parts(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Bit positions in ``parts`` lists, each bit beside the bits it correlates with."""
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(np.float64)
    bits -= bits.mean(0)
    spread = np.sqrt((bits**2).sum(0)) + 1e-9
    alike = np.abs(bits.T @ bits) / np.outer(spread, spread)
    free, out = set(range(64)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [min(free, key=lambda b: (-alike[b, list(free)].sum(), b))]
        free.discard(group[0])
        while len(group) < size:
            best = min(free, key=lambda b: (-alike[b, group].sum(), b))
            group.append(best)
            free.discard(best)
        out.append(sorted(group))
    return out


def allot_thresholds(sample: np.ndarray, total: int, parts: list[list[int]], max_bits: int) -> tuple[float, list[int]]:
    """(estimated cost per row, thresholds), cheapest by dynamic programming.

    The cost of threshold t in a part is the number of keys a row looks up
    plus the number of candidates it meets there, scaled up to ``total`` rows.
    """
    few = sample[:500]
    costs = []
    for part in parts:
        apart = np.bitwise_count((few[:, None] ^ sample[None, :]) & bit_mask(part))
        cost = {-1: 0.0}
        for t in range(max_bits + 1):
            near = max(0.0, (apart <= t).mean() - 1 / len(sample))
            keys = sum(1 for k in range(t + 1) for _ in combinations(part, k))
            cost[t] = keys + (t > 0) + near * total
        costs.append(cost)
    best = {0: (0.0, [])}  # sum of (threshold + 1) so far -> (cost, thresholds)
    for cost in costs:
        grown: dict[int, tuple[float, list[int]]] = {}
        for used, (c, chosen) in best.items():
            for t, extra in cost.items():
                if used + t + 1 <= max_bits + 1:
                    option = (c + extra, [*chosen, t])
                    if option < grown.get(used + t + 1, (np.inf, [])):
                        grown[used + t + 1] = option
        best = grown
    return best[max_bits + 1]


def bit_mask(bits) -> np.uint64:
    return np.uint64(sum(1 << int(b) for b in bits))


def plan_parts(sample: np.ndarray, total: int, max_bits: int) -> list[tuple[np.uint64, np.ndarray]]:
    """(mask of the part, flips to look up) for every part with a threshold of 0 or more."""
    options = []
    for m in range(1, max_bits + 2):
        parts = correlated_parts(sample, m)
        cost, thresholds = allot_thresholds(sample, total, parts, max_bits)
        options.append((cost, m, parts, thresholds))
    _, _, parts, thresholds = min(options, key=lambda o: o[:2])
    return [(bit_mask(p), flips(p, t)) for p, t in zip(parts, thresholds) if t >= 0]


def flips(bits, most: int) -> np.ndarray:
    """Masks that flip at most ``most`` of the given bits; 0 comes first."""
    return np.array([bit_mask(c) for k in range(most + 1) for c in combinations(bits, k)], np.uint64)


# ---------------------------------------------------------------- links


def nearest_labels(fps: np.ndarray, max_bits: int) -> np.ndarray:
    """For each of the distinct fingerprints, the smallest index its chain of links reaches here."""
    n = len(fps)
    labels = np.arange(n)
    while True:
        lowest = labels.copy()
        if n <= DIRECT_LIMIT:
            step = max(1, 4_000_000 // n)
            for i in range(0, n, step):
                near = np.bitwise_count(fps[i : i + step, None] ^ fps[None, :]) <= max_bits
                lowest[i : i + step] = np.where(near, labels[None, :], n).min(1)
        else:  # two rows within max_bits meet at a value half way between them
            near, far = flips(range(64), max_bits // 2), flips(range(64), max_bits - max_bits // 2)
            values = (fps[:, None] ^ near[None, :]).ravel()
            order = np.lexsort((np.repeat(labels, len(near)), values))
            values, first = np.unique(values[order], return_index=True)
            owner = order[first] // len(near)
            for flip in far:
                at = np.minimum(np.searchsorted(values, fps ^ flip), len(values) - 1)
                hit = values[at] == fps ^ flip
                np.minimum.at(lowest, np.flatnonzero(hit), labels[owner[at[hit]]])
                np.minimum.at(lowest, owner[at[hit]], labels[hit])
        lowest = lowest[lowest]
        if (lowest == labels).all():
            return labels
        labels = lowest


def bucket_links(frames: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pd.DataFrame]:
    """Links (a, b) within each bucket of rows sorted by (part, key); each bucket's own links form stars."""
    kept: list[np.ndarray] = []

    def links(rows: np.ndarray) -> pd.DataFrame:
        found = []
        cut = np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(1)) + 1
        starts, sizes = np.r_[0, cut], np.diff(np.r_[0, cut, len(rows)])
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist()):
            fps = np.unique(rows[start : start + size, 2])
            if len(fps) == 2:
                if np.bitwise_count(fps[0] ^ fps[1]) <= max_bits:
                    found.append(fps[None, :])
            elif len(fps) > 2:
                labels = nearest_labels(fps, max_bits)
                moved = labels != np.arange(len(fps))
                found.append(np.stack([fps[moved], fps[labels[moved]]], 1))
        pairs = np.concatenate(found) if found else np.empty((0, 2), np.uint64)
        return pd.DataFrame(pairs.view(np.int64), columns=["a", "b"])

    for batch in frames:
        rows = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(3)], 1).view(np.uint64)
        if not len(rows):
            continue
        last = int(np.flatnonzero((rows[:, :2] != rows[-1, :2]).any(1)).max(initial=-1)) + 1
        if last or (kept and (kept[-1][-1, :2] != rows[0, :2]).any()):
            yield links(np.concatenate([*kept, rows[:last]]))
            kept = [rows[last:]]
        else:
            kept.append(rows)
    if kept:
        yield links(np.concatenate(kept))


def linked_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (a, b) between the distinct fingerprints in column ``fp``, enough to connect every group."""
    total = distinct.count()
    if total < 2:
        return distinct.select(F.col("fp").alias("a"), F.col("fp").alias("b")).limit(0)
    share = min(1.0, 1.2 * SAMPLE_ROWS / total)
    sample = distinct.where(F.pmod(F.xxhash64("fp"), F.lit(1 << 20)) < int(share * (1 << 20)) + 1).toPandas()["fp"]
    parts = plan_parts(np.sort(sample.to_numpy(np.int64)).view(np.uint64)[:: max(1, len(sample) // SAMPLE_ROWS)], total, max_bits)
    signed = lambda v: int(np.uint64(v).astype(np.int64))
    keys = []
    for i, (mask, masks) in enumerate(parts):
        own = F.col("fp").bitwiseAND(F.lit(signed(mask)))
        looked_up = [own.bitwiseXOR(F.lit(signed(f))) for f in masks]
        keys += [F.struct(F.lit(i).cast("long").alias("part"), k.alias("key")) for k in looked_up]
    buckets = distinct.select(F.explode(F.array(*keys)).alias("k"), "fp").select("k.part", "k.key", "fp")

    def find(frames):
        for frame in bucket_links(frames, max_bits):
            yield pa.RecordBatch.from_pandas(frame, preserve_index=False)

    shuffled = buckets.repartition("part", "key").sortWithinPartitions("part", "key")
    return shuffled.mapInArrow(find, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(id, fingerprint, component_id), one row per input row.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest id that a chain of links reaches, the row's own included.  NULL,
    empty and blank texts have fingerprint zero and are linked like any other.
    Repeated ids give repeated rows; NULL ids are passed over when the
    smallest is sought.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(distinct.select("fp"), max_bits), "simhash-links")
    rooted = distinct.join(roots, distinct.fp == roots.node, "left").select("fp", "least", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    component = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(component, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its group; rows with a NULL id stay."""
    groups = near_duplicates(docs, id_col, text_col, **options)
    lost = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(lost, id_col, "left_anti").select(docs.columns)


def documents_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most three bits."""
    return near_duplicates(read_table(spark, source_dir, "documents"))

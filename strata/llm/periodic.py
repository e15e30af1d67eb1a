"""Stretches of text that repeat with a period, found with an enhanced suffix array.

A *run* is a stretch of words that repeats with its smallest period and that no
neighbouring word continues, such as a log line or a menu pasted over and over.

For the suffixes of a text in sorted order, each interval of suffixes that share
``d`` words splits into children that differ in the next word.  If the suffixes
at ``i`` and ``i + d`` lie in different children, the text at ``i`` holds a
square ``uu`` with ``|u| = d`` that cannot be moved right.  Only the suffixes of
the smaller child are tested, by their place in the sorted order, which bounds
all tests by ``n log n``.  Moving a square left as far as it goes gives its run.
No tree nodes are built; ranks of all stretches of 2, 4, 8, ... words, which sort
the suffixes, also answer how far two suffixes agree.

NULL, empty and wordless texts have no run and an empty collapsed text.  Each
row is judged by itself, so repeated rows give repeated results.  A text is held
whole by one task, with about a hundred bytes per word.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import batched_texts, flatten

WORD = re.compile("[^ \t-\r]+")
#: Least words of a run, and how often its period must fit in it.
MIN_WORDS, MIN_PERIODS = 24, 3
#: Suffixes tested at once.
TESTED_AT_ONCE = 2_000_000

RUN = "struct<start: long, length: long, period: long>"


def with_ends(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letters that are equal only within a text, with an end letter behind each; and the new starts."""
    texts = len(starts) - 1
    of = np.repeat(np.arange(texts), np.diff(starts))
    letters = np.empty(len(codes) + texts, np.int64)
    ends = starts[1:] + np.arange(texts)
    inner = np.ones(len(letters), bool)
    inner[ends] = False
    letters[inner] = of * (codes.max(initial=0) + 2) + codes + 1
    letters[ends] = np.arange(texts) * (codes.max(initial=0) + 2)
    return letters, np.append(0, ends + 1)


def repeats(letters: np.ndarray, length: int) -> np.ndarray:
    """Places whose next ``length`` (a power of two) words stand elsewhere in the same text too."""
    at, ids, step = np.arange(len(letters)), letters, 1
    while True:
        groups, distinct = pd.factorize(ids)
        often = np.bincount(groups, minlength=len(distinct))[groups] > 1
        at, groups = at[often], groups[often]
        if step == length or not len(at):
            return at
        known = np.full(len(letters) + step, -1)
        known[at] = groups
        after = known[at + step]
        both = after >= 0
        at, ids = at[both], (groups * len(distinct) + after)[both]
        step *= 2


def suffix_ranks(letters: np.ndarray) -> list[np.ndarray]:
    """Ranks by the first 1, 2, 4, ... words; the last one orders all suffixes.

    Equal ranks mean equal stretches.  A rank is the place of the first suffix
    of its group, so a later step only moves suffixes within their group.
    """
    n = len(letters)
    order = np.argsort(letters, kind="stable")
    sorted_letters = letters[order]
    head = np.flatnonzero(np.append(True, sorted_letters[1:] != sorted_letters[:-1]))
    sizes = np.diff(np.append(head, n))
    rank = np.empty(n, np.int64)
    rank[order] = np.repeat(head, sizes)
    levels, open_ = [rank], order[np.repeat(sizes > 1, sizes)]
    while len(open_):
        step = 1 << (len(levels) - 1)
        following = np.append(rank, np.full(step, -1))[open_ + step] + 1
        key = rank[open_] * (n + 1) + following
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        head = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(head, len(key)))
        group = rank[open_]
        first = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        offset = np.repeat(head, sizes) - np.repeat(first, np.diff(np.append(first, len(key))))
        rank = rank.copy()
        rank[open_] = group + offset
        levels.append(rank)
        open_ = open_[np.repeat(sizes > 1, sizes)]
    return levels


def shared_words(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words the suffixes at ``a`` and ``b`` have in common."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        length += (levels[k][a + length] == levels[k][b + length]).astype(np.int64) << k
    return length


def intervals(lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each border between sorted suffixes: where the child before it starts, and where its interval ends."""
    left, right, stack = [0] * len(lcp), [len(lcp)] * len(lcp), [0]
    values = lcp.tolist()
    for p in range(1, len(values)):
        depth = values[p]
        while values[stack[-1]] > depth:
            right[stack.pop()] = p
        left[p] = stack[-1]
        stack.append(p)
    return np.array(left), np.array(right)


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(start, half) of every square that cannot be moved right."""
    rank = levels[-1]
    n = len(rank)
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    lcp = np.full(n, -1)
    lcp[1:] = shared_words(levels, order[:-1], order[1:])
    left, right = intervals(lcp)
    border = np.flatnonzero(lcp > 0)
    left, right, depth = left[border], right[border], lcp[border]
    before = border - left <= right - border  # the child before the border is the smaller side
    size = np.where(before, border - left, right - border)
    upto, found = np.append(0, np.cumsum(size)), []
    cut = 0
    while cut < len(border):
        end = max(cut + 1, int(np.searchsorted(upto, upto[cut] + TESTED_AT_ONCE, "right")) - 1)
        node = np.repeat(np.arange(cut, end), size[cut:end])
        place = np.arange(upto[cut], upto[end]) - upto[node] + np.where(before, left, border)[node]
        at, d = order[place], depth[node]
        low, high = np.where(before, border, left)[node], np.where(before, right, border)[node]
        for start, other in ((at, at + d), (at - d, at - d)):
            inside = (other >= 0) & (other < n)
            where = rank[np.where(inside, other, 0)]
            square = inside & (where >= low) & (where < high)
            found.append(np.stack([start[square], d[square]]))
        cut = end
    return tuple(np.concatenate(found, 1)) if found else (np.empty(0, np.int64),) * 2


def same_stretch(levels: list[np.ndarray], start: np.ndarray, period: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether the words from ``start`` to ``end`` repeat with ``period``."""
    length = end - period - start
    k = np.frexp(np.maximum(length, 1).astype(float))[1] - 1
    same = (start >= 0) & (k < len(levels))
    for level in np.unique(k[same]):
        i = np.flatnonzero(same & (k == level))
        ranks, tail = levels[level], end[i] - (1 << level)
        same[i] = (ranks[start[i]] == ranks[start[i] + period[i]]) & (ranks[tail - period[i]] == ranks[tail])
    return same


def runs_of(letters: np.ndarray, min_words: int, min_periods: int) -> np.ndarray:
    """(start, length, period) of all long runs, ordered by start, then period."""
    levels = suffix_ranks(letters)
    start, period = branching_squares(levels)
    end = start + 2 * period
    latest = end - np.maximum(min_words, min_periods * period)
    long = same_stretch(levels, np.minimum(latest, start), period, end)
    high, period, end = np.minimum(latest, start)[long], period[long], end[long]
    low = np.full(len(high), -1)  # the run starts after low, at high at the latest
    while len(high) and (high - low > 1).any():
        middle = (low + high) // 2
        same = same_stretch(levels, middle, period, end)
        low, high = np.where(same, low, middle), np.where(same, middle, high)
    order = np.lexsort([period, end, high])
    high, period, end = high[order], period[order], end[order]
    # A stretch also repeats with multiples of its period; the smallest one names it.
    first = np.append(True, (high[1:] != high[:-1]) | (end[1:] != end[:-1]))[: len(high)]
    found = np.stack([high, end - high, period], 1)[first]
    return found[np.lexsort([found[:, 2], found[:, 0]])]


def texts_runs(texts: list[list[str]], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    words, starts = flatten(texts)
    values = np.empty(len(words), object)
    values[:] = words
    letters, starts = with_ends(pd.factorize(values)[0], starts)
    none = np.empty((0, 3), np.int64)
    out = [none] * len(texts)
    # A run repeats at least so many of its words one period later.
    kept = max(1, min_words - min_words // min_periods)
    repeated = repeats(letters, 1 << (kept.bit_length() - 1))
    chosen = np.unique(np.searchsorted(starts, repeated, "right") - 1)
    if len(chosen):
        picked = np.concatenate([letters[starts[i] : starts[i + 1]] for i in chosen])
        offsets = np.append(0, np.cumsum(np.diff(starts)[chosen]))
        found = runs_of(picked, min_words, min_periods)
        of = np.searchsorted(offsets, found[:, 0], "right") - 1
        cuts = np.searchsorted(of, np.arange(len(chosen) + 1))
        for k, i in enumerate(chosen):
            out[i] = found[cuts[k] : cuts[k + 1]] - [offsets[k], 0, 0]
    return out


def collapsed(words: list[str], runs: np.ndarray) -> str:
    """The words joined by spaces, each run cut down to its first period."""
    if not len(runs):
        return " ".join(words)
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, runs[:, 0] + runs[:, 2], 1)
    np.add.at(depth, runs[:, 0] + runs[:, 1], -1)
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(depth[:-1]) == 0)])


def periodic_runs(text: str | Column, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> Column:
    """A struct column: ``runs`` (start, length, period, in words) and the ``collapsed`` text."""

    @F.arrow_udf(f"struct<runs: array<{RUN}>, collapsed: string>")
    def find(column: pa.Array) -> pa.Array:
        counts, parts, texts = [], [], []
        for batch in batched_texts(column.to_pylist(), 2_000_000):
            split = [WORD.findall(t) for t in batch]
            for words, runs in zip(split, texts_runs(split, min_words, min_periods)):
                counts.append(len(runs))
                parts.append(runs)
                texts.append(collapsed(words, runs))
        runs = np.concatenate([np.empty((0, 3), np.int64), *parts])
        items = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
        offsets = pa.array(np.append(0, np.cumsum(counts, dtype=np.int64)).astype(np.int32))
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(offsets, items), pa.array(texts, pa.string())], ["runs", "collapsed"])

    return find(text)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: its number of runs, the run that repeats most often, and digests of all runs and of the collapsed text.

    The strongest run has the greatest length for its period; of equal ones the
    first, then the one of the smaller period.  It is NULL where there is none.
    ``runs_sha256`` covers a line ``start,length,period`` for each run.
    """
    found = docs.select(F.col(id_col).alias("_id"), periodic_runs(text_col).alias("_f")).select("_id", "_f.*")
    # Runs come ordered by start and period, so a later one must repeat strictly more often.
    strongest = F.expr(f"aggregate(runs, cast(null as {RUN}), (best, r) -> if(best is null or r.length * best.period > best.length * r.period, r, best))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return found.withColumn("_r", strongest).select(
        F.col("_id").alias(id_col), F.size("runs").cast("long").alias("n_runs"), "_r.start", "_r.length", "_r.period",
        F.expr("1000 * _r.length div _r.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )

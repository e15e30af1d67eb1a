"""Benchmark passages in training text, found by a generalised suffix automaton.

The automaton holds every sequence of words of every test item.  Training
text streams through it one word at a time, and after each word the automaton
tells how long a sequence ending there stands in some item.  Where that length
reaches a window (ten words, or a whole shorter item), the words of the window
are hit.  Spans of hit words can be cut from the text, and documents of which
too large a share is hit can be dropped.

Words are runs of letters and digits after lower-casing A-Z; every character
outside ASCII counts as a letter.  The test items are the stated query set:
they are read in blocks of at most ``BLOCK_WORDS`` words, and one automaton at
a time is sent to the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

#: Words of test items that one automaton holds.
BLOCK_WORDS = 1_000_000

_WORD_BYTES = [b for b in range(256) if chr(b).isascii() and chr(b).isalnum() or b >= 128]
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b in _WORD_BYTES else 32 for b in range(256))
_SPANS = re.compile(rb"[^ ]+")


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(_TO_WORDS).split()


class SuffixAutomaton:
    """All word sequences of a set of items, with the items each window occurs in."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int):
        self.window = window
        self.codes: dict[bytes, int] = {}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        coded = [(name, [self.codes.setdefault(w, len(self.codes)) for w in words]) for name, words in items if words]
        for _, codes in coded:
            last = 0
            for code in codes:
                last = self._extend(last, code)
        self.items: list[dict[int, set[str | None]]] = [{} for _ in self.next]  # state -> window length -> items
        for name, codes in coded:
            size = min(window, len(codes))
            for i in range(len(codes) - size + 1):
                state = 0
                for code in codes[i : i + size]:
                    state = self.next[state][code]
                self.items[state].setdefault(size, set()).add(name)
        # A state ends with all that its links end with, so their windows count there too.
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            behind = self.items[self.link[state]]
            if behind:
                self.items[state] = {**behind, **self.items[state]}
        self.shortest = min((min(window, len(c)) for _, c in coded), default=1)

    def _extend(self, last: int, code: int) -> int:
        """Add one word behind the sequence that ends in ``last``; returns the state it ends in."""
        target = self.next[last].get(code)
        if target is not None and self.length[target] == self.length[last] + 1:
            return target
        if target is not None:
            return self._clone(last, code, target)
        new = self._state({}, self.length[last] + 1)
        while last >= 0 and code not in self.next[last]:
            self.next[last][code] = new
            last = self.link[last]
        if last < 0:
            self.link[new] = 0
        else:
            target = self.next[last][code]
            exact = self.length[target] == self.length[last] + 1
            self.link[new] = target if exact else self._clone(last, code, target)
        return new

    def _clone(self, last: int, code: int, target: int) -> int:
        copy = self._state(dict(self.next[target]), self.length[last] + 1)
        self.link[copy], self.link[target] = self.link[target], copy
        while last >= 0 and self.next[last].get(code) == target:
            self.next[last][code] = copy
            last = self.link[last]
        return copy

    def _state(self, edges: dict[int, int], length: int) -> int:
        self.next.append(edges)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """(spans of hit words, items with a window in the text)."""
        codes = np.fromiter(map(self.codes.get, words, repeat(-1)), np.int64, len(words))
        breaks = np.flatnonzero(np.concatenate([[True], codes < 0, [True]]))
        runs = np.flatnonzero(np.diff(breaks) > self.shortest)  # only these can hold a window
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        for run in runs.tolist():
            begin, end = int(breaks[run]), int(breaks[run + 1]) - 1
            state = length = 0
            for i, code in enumerate(codes[begin:end].tolist(), begin + 1):
                target = self.next[state].get(code)
                while target is None and state:
                    state = self.link[state]
                    length = self.length[state]
                    target = self.next[state].get(code)
                if target is None:
                    continue
                state, length = target, length + 1
                held = self.items[state]
                if held:
                    fits = [size for size in held if size <= length]
                    for size in fits:
                        items |= held[size]
                    if fits:
                        spans.append((i - max(fits), i))
        return merged(spans), items


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Disjoint spans that cover the same words; spans that touch become one."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def item_automata(items: DataFrame, window: int, id_col: str = "item_id", text_col: str = "text") -> Iterator[SuffixAutomaton]:
    """One automaton for each block of items; items without a word are passed over."""
    block, size = [], 0
    for name, text in items.select(F.col(id_col).cast("string"), text_col).toLocalIterator():
        words = split_words(text or "")
        if block and size + len(words) > BLOCK_WORDS:
            yield SuffixAutomaton(block, window)
            block, size = [], 0
        block.append((name, words))
        size += len(words)
    yield SuffixAutomaton(block, window)


def scanned(spark: SparkSession, automaton: SuffixAutomaton, text: str | Column) -> Column:
    """A struct column: ``n_words``, hit ``spans`` (start, end in words) and ``items`` (ids as text)."""
    shared = spark.sparkContext.broadcast(automaton)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(span)), ("items", pa.list_(pa.string()))])

    @F.arrow_udf("struct<n_words: long, spans: array<struct<start: long, end: long>>, items: array<string>>")
    def scan(column: pa.Array) -> pa.Array:
        rows = []
        for text in column:
            words = split_words(text.as_py() or "")
            spans, items = shared.value.scan(words)
            named = sorted(i for i in items if i is not None)
            rows.append({"n_words": len(words), "spans": [{"start": a, "end": b} for a, b in spans], "items": named})
        return pa.array(rows, kind)

    return scan(text)


def benchmark_hits(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """(id, n_words, n_hit, items), one row per input row; ``items`` lists the ids of items found.

    NULL and empty texts have no words.  An item without an id hits words but
    is not listed.  Rows that repeat an id or have none each keep their own
    result, however many blocks the items fill.
    """
    spark, automata = docs.sparkSession, item_automata(items, window)
    first, second = next(automata), next(automata, None)
    if second is None:
        found = docs.select(id_col, scanned(spark, first, text_col).alias("_s")).select(id_col, "_s.*")
    else:
        rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
        rows, found = stored(rows, "numbered-texts"), None
        for automaton in chain([first, second], automata):
            part = rows.select("row", "id", scanned(spark, automaton, "text").alias("_s")).select("row", "id", "_s.*")
            found = part if found is None else found.unionByName(part)
        found = found.groupBy("row", "id").agg(
            F.max("n_words").alias("n_words"),
            F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        ).withColumnRenamed("id", id_col)
    # Spans in order of their start: count the words of each beyond what came before.
    n_hit = F.expr(
        "aggregate(spans, named_struct('n', 0L, 'upto', 0L), (a, s) -> named_struct("
        "'n', a.n + greatest(0L, s.end - greatest(s.start, a.upto)), 'upto', greatest(a.upto, s.end)), a -> a.n)"
    )
    return found.select(id_col, "n_words", n_hit.alias("n_hit"), "items")


def with_spans(docs: DataFrame, items: DataFrame, window: int, text_col: str) -> DataFrame:
    """``docs`` with the hit spans of all blocks of items in the column ``_spans``; they may overlap."""
    spark, automata = docs.sparkSession, item_automata(items, window)
    first, second = next(automata), next(automata, None)
    if second is None:
        return docs.withColumn("_spans", scanned(spark, first, text_col)["spans"])
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-texts")
    found = None
    for automaton in chain([first, second], automata):
        part = rows.select("_row", scanned(spark, automaton, text_col)["spans"].alias("_spans"))
        found = part if found is None else found.unionByName(part)
    found = found.groupBy("_row").agg(F.flatten(F.collect_list("_spans")).alias("_spans"))
    return rows.join(found, "_row").drop("_row")


def cut_spans(text: str | Column, spans: str | Column, most_covered: float) -> Column:
    """A struct column: the ``text`` without hit spans, and whether to ``keep`` the row."""
    kind = pa.struct([("keep", pa.bool_()), ("text", pa.string())])

    @F.arrow_udf("struct<keep: boolean, text: string>")
    def cut(column: pa.Array, hits: pa.Array) -> pa.Array:
        rows = []
        for value, hit in zip(column, hits.to_pylist()):
            text, keep = value.as_py(), True
            if hit:
                spans = merged([(s["start"], s["end"]) for s in hit])
                data = text.encode()
                at = [m.span() for m in _SPANS.finditer(data.translate(_TO_WORDS))]
                ends = [0, *(at[b - 1][1] for _, b in spans)]
                starts = [*(at[a][0] for a, _ in spans), len(data)]
                text = b" ".join(data[a:b].strip(b" ") for a, b in zip(ends, starts)).decode()
                keep = sum(b - a for a, b in spans) <= most_covered * len(at)
            rows.append({"keep": keep, "text": text})
        return pa.array(rows, kind)

    # Otherwise a filter on the result would run all of this a second time.
    return cut.asNondeterministic()(text, spans)


def decontaminated(
    docs: DataFrame, items: DataFrame, window: int = 10, most_covered: float = 0.5, text_col: str = "text"
) -> DataFrame:
    """``docs`` with hit spans cut from the text, without rows of which more than ``most_covered`` is hit.

    The share counts the hits of all items in the original text.  A cut leaves
    one space.  Rows without a hit stay as they are, NULL texts included.
    """
    cut = with_spans(docs, items, window, text_col).withColumn("_cut", cut_spans(text_col, "_spans", most_covered))
    return cut.where("_cut.keep").withColumn(text_col, F.col("_cut.text")).select(docs.columns)


def documents_benchmark_hits(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    hits = benchmark_hits(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )

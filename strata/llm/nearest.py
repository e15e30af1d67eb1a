"""Exact search for the vectors with the greatest inner products, in three phases.

The components are split into a few *lists*; a vector's score is the sum of its
partial scores, one from each list.  The search uses one threshold for all lists:

1. Every task gathers the head of each local score list and scores those vectors
   in full.  The k-th best of them all is a safe cutoff: no result scores less.
2. The cutoff is sent back.  Above the lowest partial scores, a vector that
   reaches it has at least an equal share of it in one of the lists, so tasks
   collect only vectors that pass that threshold somewhere.
3. The missing partial scores of the collected vectors are looked up, and the k
   best exact scores are kept.

Queries are taken in blocks of bounded size, each compared with all vectors where
these lie; vectors are never shuffled.  A task sends at most k rows per query, so
any number of equal vectors or ties is harmless.

Components are scaled and rounded down to integers, so that scores are exact;
they must fit 64 bits.  Vectors that are NULL or hold a NULL or non-finite
component take no part, shorter ones count as padded with zeros.  A vector is
never its own result, nor is another row of the same id.  Rows that repeat a
query are answered each; rows with a NULL id take no part.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import read_table, stored

#: Queries sent to the tasks at once, and compared with a batch of vectors at once.
BLOCK_QUERIES, TILE = 32_768, 256
#: Score of an empty place in a list.
NONE = np.iinfo(np.int64).min

_FOUND = "query_id long, rank int, vec_id long, score long"


def integer_vectors(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """(id, v) of the usable vectors, v holding floor(scale * component)."""
    usable = F.expr(f"forall(`{vector_col}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    whole = F.expr(f"transform(`{vector_col}`, x -> floor({scale} * double(x)))")
    return vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & usable).select(F.col(id_col).cast("long").alias("id"), whole.alias("v"))


def matrix(column: pa.ListArray, width: int | None = None) -> np.ndarray:
    """The vectors as rows of one matrix, padded with zeros or cut to ``width``."""
    values, offsets = column.values.to_numpy(), column.offsets.to_numpy()
    sizes = np.diff(offsets)
    own = int(sizes.max(initial=0))
    if len(sizes) and (sizes == own).all():
        out = values[offsets[0] : offsets[-1]].reshape(len(sizes), own)
    else:
        row = np.repeat(np.arange(len(sizes)), sizes)
        out = np.zeros((len(sizes), own), np.int64)
        out[row, np.arange(len(row)) - np.repeat(offsets[:-1] - offsets[0], sizes)] = values[offsets[0] : offsets[-1]]
    if width is not None and width != own:
        out = np.pad(out[:, :width], ((0, 0), (0, max(0, width - own))))
    return out


def partial_scores(queries: np.ndarray, vectors: np.ndarray, lists: int) -> list[np.ndarray]:
    """One score matrix for each list of components, exact."""
    bound = int(np.abs(queries).max(initial=0)) * int(np.abs(vectors).max(initial=0)) * max(1, queries.shape[1])
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    cuts = np.linspace(0, queries.shape[1], lists + 1).astype(int)
    return [queries[:, a:b].astype(kind) @ vectors[:, a:b].astype(kind).T for a, b in zip(cuts, cuts[1:])]


def best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k best entries of each query, in order; ties go to the smaller id."""
    order = np.lexsort([ids, -scores, query])
    query = query[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1]))[: len(query)]
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return order[rank < k]


def heads(frames: Iterator[pa.RecordBatch], queries: tuple, k: int, lists: int) -> Iterator[pa.RecordBatch]:
    """First phase: per query the lowest partial scores, and the k best full scores among the head of each list."""
    own, asked = queries
    lowest = np.full((len(own), lists), np.iinfo(np.int64).max)
    tops = np.full((len(own), lists, k), NONE)
    for frame in frames:
        ids, vectors = frame.column("id").to_numpy(), matrix(frame.column("v"), asked.shape[1])
        for a in range(0, len(own) if len(ids) else 0, TILE):
            tile = slice(a, a + TILE)
            partial = partial_scores(asked[tile], vectors, lists)
            for j, scores in enumerate(partial):
                lowest[tile, j] = np.minimum(lowest[tile, j], scores.min(1).astype(np.int64))
                head = np.argpartition(scores, -min(k + 1, len(ids)), 1)[:, -(k + 1) :]  # one more, as the query's own row may be there
                full = sum(np.take_along_axis(p, head, 1).astype(np.int64) for p in partial)
                full[ids[head] == own[tile, None]] = NONE
                tops[tile, j] = np.sort(np.concatenate([tops[tile, j], full], 1), 1)[:, -k:]
    for a in range(0, len(own), TILE):
        tile = slice(a, a + TILE)
        yield pa.RecordBatch.from_arrays([pa.array([a]), pa.array([lowest[tile].ravel()]), pa.array([tops[tile].ravel()])], ["tile", "lowest", "tops"])


def cutoffs(vectors: DataFrame, shared, k: int, lists: int) -> tuple[np.ndarray, np.ndarray]:
    """Per query of a block: the safe cutoff, and the threshold that a result passes in some list."""

    def merge(table: pa.Table) -> pa.Table:
        lowest, tops = None, None
        for low, top in zip(table.column("lowest"), table.column("tops")):
            low, top = low.values.to_numpy(), top.values.to_numpy().reshape(-1, k)
            lowest = low if lowest is None else np.minimum(lowest, low)
            tops = top if tops is None else np.sort(np.concatenate([tops, top], 1), 1)[:, -k:]
        cutoff = tops[:, 0].reshape(-1, lists).max(1)
        return pa.table({"tile": [table.column("tile")[0].as_py()], "lowest": [lowest], "cutoff": [cutoff]})

    gathered = vectors.mapInArrow(lambda frames: heads(frames, shared.value, k, lists), "tile long, lowest array<long>, tops array<long>")
    merged = gathered.groupBy("tile").applyInArrow(merge, "tile long, lowest array<long>, cutoff array<long>").toArrow().sort_by("tile")
    cutoff = merged.column("cutoff").combine_chunks().flatten().to_numpy()
    lowest = merged.column("lowest").combine_chunks().flatten().to_numpy().reshape(-1, lists)
    # Rounded down, an equal share of what the cutoff has above the lowest scores.
    share = np.where(cutoff == NONE, 0, cutoff - lowest.sum(1)) // lists
    return cutoff, np.where((cutoff == NONE)[:, None], lowest, lowest + share[:, None])


def collected(frames: Iterator[pa.RecordBatch], queries: tuple, cutoff: np.ndarray, threshold: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    """Second and third phase: vectors that pass the threshold in a list, scored in full; the k best per query."""
    own, asked = queries
    kept = [np.empty(0, np.int64)] * 3
    for frame in frames:
        ids, vectors = frame.column("id").to_numpy(), matrix(frame.column("v"), asked.shape[1])
        for a in range(0, len(own) if len(ids) else 0, TILE):
            tile = slice(a, a + TILE)
            partial = partial_scores(asked[tile], vectors, threshold.shape[1])
            passing = reduce(np.logical_or, (p >= threshold[tile, j, None] for j, p in enumerate(partial)))
            query, row = np.nonzero(passing)
            score = sum(p[query, row].astype(np.int64) for p in partial)
            good = (score >= cutoff[tile][query]) & (ids[row] != own[tile][query])
            found = [query[good] + a, ids[row[good]], score[good]]
            first = best(*found, k)
            kept = [np.concatenate([x, y[first]]) for x, y in zip(kept, found)]
        first = best(*kept, k)
        kept = [x[first] for x in kept]
    tiles = kept[0] // TILE
    for a in np.unique(tiles):
        yield pa.RecordBatch.from_arrays([pa.array([a * TILE]), *(pa.array([x[tiles == a]]) for x in kept)], ["tile", "query", "id", "score"])


def greatest_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding", lists: int = 2
) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the greatest inner product with each query.

    Ties go to the smaller id.  A query with fewer than k candidates has them all.
    """
    spark = vectors.sparkSession
    vectors = integer_vectors(vectors, id_col, vector_col, scale)
    asked = stored(integer_vectors(queries, id_col, vector_col, scale).withColumn("at", F.monotonically_increasing_id()), "queries")
    blocks = -(-asked.count() // BLOCK_QUERIES)
    out = [spark.createDataFrame([], _FOUND)]
    for number in range(blocks):
        # A hash of the row spreads the queries evenly over the blocks.
        block = asked.where(F.pmod(F.xxhash64("at"), F.lit(blocks)) == number).select("id", "v").toArrow().combine_chunks()
        if not len(block):
            continue
        ids = block.column("id").to_numpy()
        shared = spark.sparkContext.broadcast((ids, matrix(block.column("v").combine_chunks())))
        limits = spark.sparkContext.broadcast(cutoffs(vectors, shared, k, lists))

        def merge(table: pa.Table) -> pa.Table:
            query, vec, score = (table.column(c).combine_chunks().flatten().to_numpy() for c in ("query", "id", "score"))
            first = best(query, vec, score, k)
            query = query[first]
            rank = np.arange(len(query)) - np.searchsorted(query, query) + 1
            return pa.table({"query_id": shared.value[0][query], "rank": rank.astype(np.int32), "vec_id": vec[first], "score": score[first]})

        def collect(frames: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return collected(frames, shared.value, *limits.value, k)

        found = vectors.mapInArrow(collect, "tile long, query array<long>, id array<long>, score array<long>")
        out.append(stored(found.groupBy("tile").applyInArrow(merge, _FOUND), "products"))
    return reduce(DataFrame.unionByName, out)


def embeddings_greatest_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five vectors most like each fiftieth embedding, among all others."""
    vectors = read_table(spark, source_dir, "embeddings")
    return greatest_products(vectors, vectors.where("vec_id % 50 = 0"))

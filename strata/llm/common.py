"""Helpers shared by the text operators: input tables, stored steps, word arrays."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import checkpoint_base
from strata.sources.tables import write_scratch

#: Odd 64-bit multiplier of the polynomial and mixing steps below.
MIX = np.uint64(0x9E3779B97F4A7C15)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the folder that all executors share."""
    return f"{checkpoint_base(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back, cutting lineage."""
    return write_scratch(df, shared_path(df.sparkSession, name))


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """True for documents whose id falls in the fold kept away from training."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str) else doc_id) % folds == fold


def each_text(column: pa.Array) -> Iterator[str | None]:
    """The texts one by one, so that a large batch is never held a second time as Python strings."""
    return (text.as_py() for text in column)


def batched_texts(texts: Iterable, max_chars: int = 4_000_000) -> Iterator[list[str]]:
    """Lists of texts (None becomes empty) of a bounded total length, in order."""
    batch, size = [], 0
    for text in texts:
        text = text or ""
        if batch and size + len(text) > max_chars:
            yield batch
            batch, size = [], 0
        batch.append(text)
        size += len(text)
    if batch:
        yield batch


def flatten(lists: list[list]) -> tuple[list, np.ndarray]:
    """All items in one list, and where each list starts (with the end appended)."""
    starts = np.zeros(len(lists) + 1, np.int64)
    np.cumsum([len(x) for x in lists], out=starts[1:])
    return [item for items in lists for item in items], starts


def hash_distinct(words: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(codes, distinct words, their stable 64-bit hashes) of a list of words."""
    values = np.empty(len(words), object)
    values[:] = words
    codes, distinct = pd.factorize(values)
    return codes, distinct, pd.util.hash_array(distinct, categorize=False)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (finaliser of a hash)."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))

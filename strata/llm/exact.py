"""Exact duplicates by progressive refinement.

Texts that are equal after lower-casing A-Z have the same length in bytes, the
same first characters and the same full digest.  Each step looks only at what
the cheaper step before it could not tell apart:

1. group by length and by a hash of the first characters (both come from one
   scan that shuffles a few bytes per row);
2. group the rows whose group has company by SHA-256.  The scan takes the
   digests, so texts are not shuffled to be compared.

One row per input row is returned, in no order.  A NULL text counts as empty,
so NULL and empty texts form one group.  Of equal texts the row with the
largest id stays; if that id itself is repeated, exactly one of its rows stays.
A NULL id is smaller than any other.  An empty table gives an empty result,
and columns other than the id and the text are ignored.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.common import read_table, stored

#: Characters that the second test compares.
HEAD_CHARS = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@F.arrow_udf(T.StringType())
def lowered_sha256(text: pa.Array) -> pa.Array:
    """SHA-256 (lower-case hex) of the text with A-Z lower-cased, in UTF-8."""
    lowered = pc.ascii_lower(text).cast(pa.large_binary())
    return pa.array([hashlib.sha256(x.as_buffer()).hexdigest() for x in lowered], pa.string())


def _cheap_keys(text: Column) -> list[Column]:
    head = F.translate(F.substring(text, 1, HEAD_CHARS), _UPPER, _LOWER)
    return [F.octet_length(text).alias("_length"), F.xxhash64(head).alias("_head")]


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", digest_all: bool = False
) -> DataFrame:
    """(id, keep_id, group_size, kept, text_sha256), one row per input row.

    ``text_sha256`` is NULL for rows that the cheap tests already proved
    unique, unless ``digest_all`` asks for every digest.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    keyed = rows.select("_id", *_cheap_keys(F.col("_text")), lowered_sha256("_text").alias("_sha"))
    keys = ["_length", "_head"]
    groups = keyed.groupBy(*keys).agg(F.count("*").alias("_n"), F.max("_id").alias("_id"))
    crowded = groups.where("_n > 1").select(*keys, F.lit(True).alias("_shared"))
    if digest_all:
        read = keyed.join(crowded, keys, "left").select("_id", F.coalesce("_shared", F.lit(False)).alias("_shared"), "_sha")
        read = stored(read, "digests")
        alone = read.where("not _shared").select("_id", "_sha")
        read = read.where("_shared").select("_id", "_sha")
    else:
        read = stored(keyed.join(crowded, keys, "left_semi").select("_id", "_sha"), "digests")
        alone = groups.where("_n = 1").select("_id", F.lit(None).cast("string").alias("_sha"))

    kept = read.groupBy("_sha").agg(F.max("_id").alias("_keep"), F.count("*").alias("_size"))
    # Rows that repeat one id within a group are numbered, so that only one of them stays.
    repeat = F.row_number().over(Window.partitionBy("_sha", "_id").orderBy("_id"))
    shared = (
        read.withColumn("_repeat", repeat)
        .join(kept, "_sha")
        .select("_id", "_keep", "_size", (F.col("_id").eqNullSafe(F.col("_keep")) & (F.col("_repeat") == 1)).alias("_kept"), "_sha")
    )
    single = alone.select("_id", F.col("_id").alias("_keep"), F.lit(1).cast("long").alias("_size"), F.lit(True).alias("_kept"), "_sha")
    return shared.unionByName(single).toDF(id_col, "keep_id", "group_size", "kept", "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns.

    Rows that repeat both id and text count as one row.  Whole rows are shuffled
    once, by digest and id, to leave out the lost ones and the repeated ones.
    """
    row_key = F.concat_ws(" ", "_sha", F.col(id_col).cast("string")).alias("_row")
    lost = exact_duplicates(docs, id_col, text_col).where(~F.col(id_col).eqNullSafe(F.col("keep_id")))
    lost = lost.withColumnRenamed("text_sha256", "_sha").select(row_key)
    digested = docs.withColumn("_sha", lowered_sha256(F.coalesce(text_col, F.lit(""))))
    return digested.select(*docs.columns, row_key).join(lost, "_row", "left_anti").dropDuplicates(["_row"]).drop("_row")


def documents_exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents are copies of another one, and which of each group stays."""
    return exact_duplicates(read_table(spark, source_dir, "documents"), digest_all=True)

"""From raw documents to token ids: one stage after another, each over all that the one before kept.

Every stage is a function of (spark, docs, source folder).  ``run`` writes the
result of each as Parquet in the shared folder and reads it back for the next,
so a lost executor repeats one stage's tasks and no more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontaminate, exact, simhash, tokens, toxicity
from strata.llm.common import read_table, stored

TOKENIZER = "byte_bpe_50k.json"


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Leave out documents that a classifier learned from the labelled ones takes for toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, source_dir, "labels"))
    return toxicity.drop_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return simhash.drop_near_duplicates(docs)


def cut_benchmarks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut benchmark passages, and leave out documents that are mostly benchmark text."""
    left = decontaminate.decontaminated(docs, read_table(spark, source_dir, "benchmark"))
    return left.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The token ids of each remaining document."""
    return tokens.encoded(docs, TOKENIZER)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", cut_benchmarks),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents of a source folder."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs

"""Token ids in flat binary files that readers map into memory.

A data set is a folder with three files for each of its parts, numbered in
the order of the documents:

* ``000012.ids``: the ids of all documents, unsigned, 16 bits wide when the
  vocabulary allows it, else 32 (``manifest.json`` says which);
* ``000012.offsets``: 64-bit position of each document's first id within the
  part, and the position behind the last document;
* ``000012.docs``: the 64-bit document ids.

Documents are sorted by id through a range partitioning, each part is written
by one task, and the base of each part, the prefix sum of the parts before it,
stands in ``manifest.json``.  A file is written under a temporary name and then renamed, so a repeated
task replaces it by the same bytes.  All numbers are little-endian.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import batched_texts, read_table, shared_path
from strata.llm.tokens import FragmentCodec, byte_alphabet, merge_core, tokenizer_file

#: Stands for a NULL document id in the files.
NULL_ID = np.iinfo(np.int64).min


#: Words that normalisation only lower-cases, and the pieces their tokenizer splits them into.
_PLAIN = re.compile("[!-~\u00a1-\u024f]+")
_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")

#: Byte that marks the end of a piece during merging; UTF-8 never holds it.
_END = b"\xff"


class WordCodec(FragmentCodec):
    """Codec of a lower-casing tokenizer whose tokens mark word ends and never cross white space."""

    cached_fragments = 400_000

    def __init__(self, definition: str):
        super().__init__(definition)
        alphabet = byte_alphabet()

        def data(token: str) -> bytes:
            ends = token.endswith("</w>")
            return bytes(alphabet[c] for c in (token[:-4] if ends else token)) + _END * ends

        single = [bytes([b]) for b in range(256)]
        merges = [data("".join(m)) for m in json.loads(definition)["model"]["merges"]]
        ranked = [*single, *(b + _END for b in single[:255]), *merges]
        ids = {data(t): i for t, i in self.vocabulary.items() if i not in self.special}
        self.core = merge_core(ranked)._core_bpe
        self.id_of = [ids.get(t, -1) for t in ranked]

    def split(self, text: bytes) -> list[bytes]:
        return text.split()

    def encode_fragment(self, fragment: bytes) -> list[int]:
        word = fragment.decode()
        if "<|" in word or not _PLAIN.fullmatch(word):
            return super().encode_fragment(fragment)
        pieces = _PIECES.findall(word.lower())
        return [self.id_of[i] for p in pieces for i in self.core.encode_single_piece(p.encode() + _END)]


@lru_cache(maxsize=2)
def word_codec(definition: str) -> WordCodec:
    """The codec of a word-level tokenizer, kept for the life of the Python worker."""
    return WordCodec(definition)


def mounted(path: str) -> str:
    """The plain path of a folder that every node mounts; memory mapping needs one."""
    url = urlparse(path)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files are mapped into memory and need a mounted folder, not {path}")
    return url.path


def put(path: str, data: np.ndarray) -> None:
    """Write one file so that it appears whole or not at all."""
    temporary = f"{path}.{uuid.uuid4().hex}"
    data.tofile(temporary)
    os.replace(temporary, path)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> str:
    """Encode every text, append ``end_id``, and write the files; returns the folder.

    NULL and empty texts hold the end id alone.  Rows with a NULL id come
    first; rows that repeat an id stay beside each other, ordered by text.
    An empty table gives a manifest without parts.
    """
    spark = docs.sparkSession
    folder = mounted(folder)
    os.makedirs(folder)
    text = tokenizer_file(tokenizer)
    wide = max(end_id, *word_codec(text).vocabulary.values()) >= 1 << 16
    kind = "<u4" if wide else "<u2"
    definition = spark.sparkContext.broadcast(text)

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part = TaskContext.get().partitionId()
        codec = word_codec(definition.value)
        target = os.path.join(folder, f"{part:06d}")
        temporary = f"{target}.{uuid.uuid4().hex}"
        names, sizes = [], []
        with open(temporary, "wb") as out:
            for frame in frames:
                names.append(frame["id"].to_numpy(np.int64))
                for batch in batched_texts(frame["text"]):
                    for ids in codec.encode(batch):
                        ids = [*ids, end_id]
                        sizes.append(len(ids))
                        out.write(np.array(ids, kind).tobytes())
        if not names:
            os.remove(temporary)
            return
        os.replace(temporary, f"{target}.ids")
        put(f"{target}.docs", np.concatenate(names).astype("<i8"))
        put(f"{target}.offsets", np.cumsum([0, *sizes]).astype("<i8"))
        yield pd.DataFrame({"part": [part], "ids": [sum(sizes)]})

    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(int(NULL_ID))).alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id", "text")
    totals = sorted(tuple(r) for r in ordered.mapInPandas(write, "part long, ids long").collect())
    bases = np.cumsum([0, *(n for _, n in totals)]).tolist()
    manifest = {"ids": kind, "parts": [{"part": p, "ids": n, "base": b} for (p, n), b in zip(totals, bases)]}
    with open(os.path.join(folder, "manifest.json"), "w") as out:
        json.dump(manifest, out)
    return folder


def read_token_files(spark: SparkSession, folder: str, batch_ids: int = 4_000_000) -> DataFrame:
    """(doc_id, start, n_tokens, ids), ids as little-endian unsigned 32-bit integers in a binary column."""
    folder = mounted(folder)
    with open(os.path.join(folder, "manifest.json")) as f:
        manifest = json.load(f)
    kind = manifest["ids"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for part, base in zip(frame["part"], frame["base"]):
                path = os.path.join(folder, f"{part:06d}")
                ids = np.memmap(f"{path}.ids", kind, "r")
                docs, offsets = np.fromfile(f"{path}.docs", "<i8"), np.fromfile(f"{path}.offsets", "<i8")
                first = 0
                while first < len(docs):
                    last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + batch_ids, "right")) - 1)
                    last = min(last, len(docs))
                    spans = zip(offsets[first:last].tolist(), offsets[first + 1 : last + 1].tolist())
                    yield pd.DataFrame(
                        {
                            "doc_id": pd.array(docs[first:last], "Int64").copy(),
                            "start": base + offsets[first:last],
                            "n_tokens": np.diff(offsets[first : last + 1]),
                            "ids": [ids[a:b].astype("<u4").tobytes() for a, b in spans],
                        }
                    )
                    first = last

    schema = "doc_id long, start long, n_tokens long, ids binary"
    rows = [(p["part"], p["base"]) for p in manifest["parts"]]
    if not rows:
        return spark.createDataFrame([], schema)
    parts = spark.createDataFrame(rows, "part long, base long").repartition(len(rows))
    files = parts.mapInPandas(read, schema)
    return files.withColumn("doc_id", F.when(F.col("doc_id") != int(NULL_ID), F.col("doc_id")))


def documents_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents' ids to token files, and tell from the files where each document lies."""
    folder = shared_path(spark, "token-files")
    write_token_files(read_table(spark, source_dir, "documents"), folder, "word_bpe_49k.json", end_id=1)
    files = read_token_files(spark, folder)
    return files.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))

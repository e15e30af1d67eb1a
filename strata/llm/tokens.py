"""Byte-pair encoding of whole texts from independently encoded fragments.

A byte pair that occurs inside no vocabulary token can never be bridged by a
merge, so a text may be cut between such bytes.  ``forced_boundaries`` lists
these pairs.  Cuts are made at those that also end a piece of the tokenizer's
own split pattern whatever surrounds them: an ASCII character that is not
white space, followed by ASCII white space.  The fragments are encoded
independently, each distinct one once while it stays in the cache, and their
ids are concatenated; the result equals encoding the text in one piece.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.common import batched_texts, read_table

#: The split pattern of the byte-level vocabulary.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: A word with the ASCII white space before it, and white space outside ASCII, in UTF-8.
_WORDS = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_WIDE_SPACE = re.compile(rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")

_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\r\x0b\x0c", np.uint8))


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer file: a path, or a name in the folder TOKENIZER_DIR."""
    path = name if os.path.sep in name else os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable bytes stand for themselves; the others are numbered from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


def forced_boundaries(tokens: list[bytes]) -> np.ndarray:
    """256 x 256 table: True where no token holds the first byte followed by the second."""
    never = np.ones((256, 256), bool)
    for token in tokens:
        data = np.frombuffer(token, np.uint8)
        never[data[:-1], data[1:]] = False
    return never


def merge_core(ranked: list[bytes], pattern: str = ".") -> tiktoken.Encoding:
    """The merge step alone: joins the neighbours whose union comes first in ``ranked``."""
    return tiktoken.Encoding("merges", pat_str=pattern, mergeable_ranks={t: i for i, t in enumerate(ranked)}, special_tokens={})


class FragmentCodec:
    """Encodes texts fragment by fragment, each distinct one once while it is cached."""

    #: Distinct fragments whose ids a Python worker remembers.
    cached_fragments = 100_000

    def __init__(self, definition: str):
        self.definition = definition
        parsed = json.loads(definition)
        added = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.special = set(added.values())
        self.vocabulary: dict[str, int] = parsed["model"]["vocab"] | added
        self.cache: dict[bytes, list[int]] = {}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        """The tokenizer itself, loaded when the first fragment needs it."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def split(self, text: bytes) -> list[bytes]:
        """Fragments that can be encoded on their own."""
        raise NotImplementedError

    def encode_fragment(self, fragment: bytes) -> list[int]:
        """The ids of one fragment; subclasses may know a faster way for plain ones."""
        return self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """The ids of each text."""
        known = self.cache
        for text in texts:
            ids: list[int] = []
            for fragment in self.split(text.encode()):
                found = known.get(fragment)
                if found is None:
                    found = self.encode_fragment(fragment)
                    if len(known) < self.cached_fragments:  # frequent fragments come early
                        known[fragment] = found
                ids += found
            yield ids


class ByteCodec(FragmentCodec):
    """Codec of a byte-level tokenizer that splits texts by ``PIECES``."""

    def __init__(self, definition: str):
        super().__init__(definition)
        alphabet = byte_alphabet()
        self.bytes_of = [b""] * (max(self.vocabulary.values()) + 1)
        for token, i in self.vocabulary.items():
            self.bytes_of[i] = token.encode() if i in self.special else bytes(alphabet[c] for c in token)
        ordinary = [t for i, t in enumerate(self.bytes_of) if i not in self.special]
        self.core = merge_core(ordinary, PIECES)
        never = forced_boundaries(ordinary)
        self.cuts = never & (~_SPACE & (np.arange(256) < 128))[:, None] & _SPACE[None, :]
        self.every_word = bool(never[~_SPACE][:, _SPACE].all())  # then a plain pattern finds the cuts

    def split(self, text: bytes) -> list[bytes]:
        if self.every_word and not _WIDE_SPACE.search(text):
            return _WORDS.findall(text)
        data = np.frombuffer(text, np.uint8)
        at = [0, *(np.flatnonzero(self.cuts[data[:-1], data[1:]]) + 1).tolist(), len(text)]
        return [text[a:b] for a, b in zip(at, at[1:])]

    def encode_fragment(self, fragment: bytes) -> list[int]:
        if b"<|" in fragment:  # may hold a special token
            return super().encode_fragment(fragment)
        return self.core.encode_ordinary(fragment.decode())

    def decode(self, ids: list[int]) -> str:
        """The text of the ids, special tokens included."""
        table = self.bytes_of
        return b"".join([table[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def byte_codec(definition: str) -> ByteCodec:
    """The codec of a byte-level tokenizer, kept for the life of the Python worker."""
    return ByteCodec(definition)


def encoded(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids array<int>), one row per input row; NULL and empty texts have no ids."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = byte_codec(definition.value)
        rows = [np.array(ids, np.int32) for batch in batched_texts(texts.to_pylist()) for ids in codec.encode(batch)]
        return pa.array(rows, pa.list_(pa.int32()))

    return docs.select(id_col, encode(text_col).alias("ids"))


def decoded(rows: DataFrame, tokenizer: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """(id, text) from (id, ids); NULL ids give an empty text."""
    definition = rows.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        codec = byte_codec(definition.value)
        return pa.array([codec.decode(row or []) for row in ids.to_pylist()], pa.string())

    return rows.select(id_col, decode(ids_col).alias("text"))


def round_trip_digests(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256): proof of what encoding and decoding gave.

    The digests cover the decimal ids joined by commas and the decoded text in
    UTF-8.  Encoding, decoding and hashing share one pass, so neither ids nor
    decoded texts leave the Python worker.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_file(tokenizer))

    @F.arrow_udf("struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>")
    def digests(texts: pa.Array) -> pa.Array:
        codec = byte_codec(definition.value)
        decimal = [str(i) for i in range(len(codec.bytes_of))]
        rows = []
        for batch in batched_texts(texts.to_pylist()):
            for ids in codec.encode(batch):
                listed = hashlib.sha256(",".join([decimal[i] for i in ids]).encode()).hexdigest()
                rows.append((len(ids), listed, hashlib.sha256(codec.decode(ids).encode()).hexdigest()))
        counts, listed, texts = zip(*rows) if rows else ((), (), ())
        columns = [pa.array(counts, pa.int64()), pa.array(listed, pa.string()), pa.array(texts, pa.string())]
        return pa.StructArray.from_arrays(columns, ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(id_col, digests(text_col).alias("_d")).select(id_col, "_d.*")


def documents_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return round_trip_digests(read_table(spark, source_dir, "documents"), "byte_bpe_50k.json")

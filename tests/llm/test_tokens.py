import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from strata.llm.token_files import read_token_files, word_codec, write_token_files
from strata.llm.tokens import byte_codec, decoded, encoded, forced_boundaries, round_trip_digests, tokenizer_file

TEXTS = [None, "", " ", "\n\n", "Hello  world\n\n\nNext\t line ", "don't  we'll\r\n 'S", "été  naïve  x　y 12 345",
         "a<|endoftext|> b <|startoftext|>\n", "x" * 3000 + "  " + "word " * 2000, "emoji 👩‍👩‍👧  \x1f\x00 ok", "repeat", "repeat"]
MIXED = st.text(st.sampled_from("aB é \n\t '.1<|> ́s"), max_size=60)


@pytest.fixture(scope="module")
def library():
    return {n: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], n)) for n in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=400, deadline=None)
@given(MIXED)
def test_fragments_equal_the_whole(text):
    for name, make in (("byte_bpe_50k.json", byte_codec), ("word_bpe_49k.json", word_codec)):
        codec = make(tokenizer_file(name))
        ids = next(codec.encode([text]))
        assert ids == whole(codec.tokenizer, text)
        if make is byte_codec:
            assert codec.decode(ids) == codec.tokenizer.decode(ids, skip_special_tokens=False)


def test_forced_boundaries_hold_in_no_token():
    never = forced_boundaries([b"ab", b"bc", b"x"])
    assert not never[ord("a"), ord("b")] and not never[ord("b"), ord("c")] and never[ord("a"), ord("c")]
    assert never.sum() == 256 * 256 - 2


def test_encode_decode_and_digests(spark, library):
    tokenizer = library["byte_bpe_50k.json"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    ids = {r.doc_id: list(r.ids) for r in encoded(docs, "byte_bpe_50k.json").collect()}
    assert ids == {i: whole(tokenizer, t) for i, t in enumerate(TEXTS)}
    back = decoded(encoded(docs, "byte_bpe_50k.json"), "byte_bpe_50k.json").collect()
    assert {r.doc_id: r.text for r in back} == {i: t or "" for i, t in enumerate(TEXTS)}
    for r in round_trip_digests(docs, "byte_bpe_50k.json").collect():
        assert r.n_tokens == len(ids[r.doc_id])
        assert r.ids_sha256 == hashlib.sha256(",".join(map(str, ids[r.doc_id])).encode()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256((TEXTS[r.doc_id] or "").encode()).hexdigest()
    assert encoded(docs.limit(0), "byte_bpe_50k.json").count() == 0


def test_token_files_round_trip(spark, library, scratch):
    rows = [(7 * i % 13, t) for i, t in enumerate(TEXTS)] + [(None, "no id"), (5, "again"), (5, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    folder = write_token_files(docs, f"{scratch}/files", "word_bpe_49k.json", end_id=1)
    got = sorted(read_token_files(spark, folder, batch_ids=50).collect(), key=lambda r: r.start)
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    start = 0
    for row, (doc_id, text) in zip(got, order, strict=True):
        ids = [*whole(library["word_bpe_49k.json"], text), 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id, start, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)
    empty = write_token_files(docs.limit(0), f"{scratch}/none", "word_bpe_49k.json", end_id=1)
    assert read_token_files(spark, empty).count() == 0

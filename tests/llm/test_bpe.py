"""Test that BPE encoding matches tiktoken and that decoding restores the original text."""

import os
import random
from itertools import product
from pathlib import Path

import pytest
import tiktoken

from tests.compare import to_sorted_rows
from tests.llm.corpus import read_rows, sha256
from tillstream.llm import bpe, jobs

EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n\n\n", "same", "same"),
    "It's they'RE we'll  two   spaces \t tab\r\nend  ",
    "场合 ไทย 🙂🙂 é́ ½ ١٢٣ \u00a0\u2003x \x1c\x1f\x85 \x00\ufeff",
    "<|endoftext|> is ordinary text",
    "a" * 20_001,
    " " * 3_000 + "ab" * 5_000,
    "word " * 100_000,
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY_FILE))


def make_reference_encoder(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("test", **options).encode_ordinary


def test_job_matches_tiktoken(spark, corpus_dir, ranks):
    encode = make_reference_encoder(ranks)
    expected = []
    for doc_id, text in read_rows(corpus_dir, "documents", "doc_id", "text"):
        ids = encode(text)
        expected.append(
            (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        )
    assert to_sorted_rows(jobs.document_tokens(spark, corpus_dir)) == sorted(expected)


@pytest.mark.parametrize("shard_bytes", [1, 1 << 24])
def test_edge_case_texts_round_trip_for_any_shard_size(spark, ranks, shard_bytes):
    rows = [(text, "clash", 7) for text in EDGE_CASE_TEXTS]
    docs = spark.createDataFrame(
        rows, "text string, token_ids string, decoded int"
    ).coalesce(2)
    result = bpe.decode(
        bpe.encode(docs, ranks, shard_bytes=shard_bytes), ranks
    ).collect()
    encode = make_reference_encoder(ranks)
    assert bpe.encode_and_decode(docs, ranks).collect() == result
    assert [row.text for row in result] == EDGE_CASE_TEXTS
    for row in result:
        assert row.token_ids == encode(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_handles_merges_that_create_lower_rank_pairs(spark):
    rng = random.Random(3)
    tokens = [
        bytes(letters)
        for size in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=size)
    ]
    ranks = {bytes([byte]): byte for byte in range(256)}
    ranks |= {token: 256 + rank for rank, token in enumerate(rng.sample(tokens, 45))}
    texts = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(500)]
    docs = spark.createDataFrame([(text,) for text in texts], "text string").coalesce(1)
    encoded = [row.token_ids for row in bpe.encode(docs, ranks).collect()]
    assert encoded == list(map(make_reference_encoder(ranks), texts))


def test_unknown_ids_decode_to_null(spark, ranks):
    rows = [([ranks[b"a"]],), ([],), (None,), ([None],), ([-1],), ([0, 10**6],)]
    decoded = bpe.decode(
        spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), ranks
    )
    assert [row.decoded for row in decoded.collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.encode(spark.createDataFrame([], "text string"), {b"a": 0})

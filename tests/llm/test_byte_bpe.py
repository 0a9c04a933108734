"""Tests for byte-level BPE: parity with tiktoken and lossless round trips."""

import hashlib
import random
import struct
import unicodedata
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
import tiktoken

from moodatlas.llm import queries
from moodatlas.llm.byte_bpe import SPLIT_PATTERN, Vocabulary, decode, encode
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    write_data_dir,
    create_corpus_df,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_rows

SINGLE_BYTES = [bytes([byte]) for byte in range(256)]
TOKENIZER_EDGE_CASES = [
    *EDGE_CASE_TEXTS,
    "it's I'LL  we'd\n\n x  ",
    "<|endoftext|>",
    "the" * 9000,
    " " * 999,
    "0" * 77,
    "日本語 текст",
]


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return queries.vocabulary()


def build_tiktoken_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens.to_pylist())}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_token_digests_match_tiktoken(spark, data_dir, tmp_path, vocabulary):
    rows = [row[:2] for row in read_table_rows(data_dir, "documents")] + [
        (None, text) for text in TOKENIZER_EDGE_CASES
    ] * 2
    encoder = build_tiktoken_encoder(vocabulary)
    expected = Counter()
    for doc_id, text in rows:
        ids = encoder(text or "")
        payloads = struct.pack(f"<{len(ids)}I", *ids), (text or "").encode()
        expected[
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        ] += 1
    assert (
        Counter(
            collect_rows(
                queries.token_digests(spark, write_data_dir(tmp_path, documents=rows))
            )
        )
        == expected
    )


def test_assigned_unicode_characters_match_tiktoken(vocabulary):
    characters = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [f"a{c}'s {c}{c}1  {c}'t" for c in characters]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(vocabulary), texts)
    )


def test_encodes_long_word_and_null_or_empty_text(vocabulary):
    word = "".join(random.Random(0).choices("etaoinshrdluéя日本", k=60_000))
    assert vocabulary.encode(pa.array([word])).to_pylist() == [
        build_tiktoken_encoder(vocabulary)(word)
    ]
    assert vocabulary.encode(pa.array([None, ""])).to_pylist() == [[], []]


@pytest.mark.parametrize("seed", range(25))
def test_random_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    multibyte_tokens = [
        bytes(letters)
        for length in (2, 3, 4, 5)
        for letters in product(b"ab", repeat=length)
    ]
    vocabulary = Vocabulary(SINGLE_BYTES + rng.sample(multibyte_tokens, 40))
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(300)]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(
        map(build_tiktoken_encoder(vocabulary), texts)
    )


def test_round_trip_is_lossless(spark, vocabulary):
    docs_df = with_clashing_columns(
        create_corpus_df(spark, "documents", list(enumerate(TOKENIZER_EDGE_CASES)))
    )
    decoded_df = decode(
        encode(docs_df.selectExpr("*", "1 AS ids"), vocabulary), vocabulary
    )
    assert sorted(collect_rows(decoded_df.select("doc_id", "decoded"))) == [
        (n, (text or "").encode()) for n, text in enumerate(TOKENIZER_EDGE_CASES)
    ]
    assert_clashing_columns_preserved(decoded_df)
    assert "Exchange" not in get_physical_plan(
        encode(spark.range(3).selectExpr("string(id) AS text"), vocabulary)
    )


def test_handles_null_and_unknown_token_ids(spark):
    vocabulary = Vocabulary(SINGLE_BYTES)
    ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [65, None]), (3, [195])], "n int, ids array<int>"
    )
    assert sorted(collect_rows(decode(ids_df, vocabulary))) == [
        (0, None),
        (1, b""),
        (2, None),
        (3, b"\xc3"),
    ]
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[256]]))
    with pytest.raises(ValueError, match="single bytes"):
        Vocabulary([b"a"])


def test_empty_table_returns_no_digests(spark, tmp_path):
    assert queries.token_digests(spark, write_data_dir(tmp_path)).count() == 0

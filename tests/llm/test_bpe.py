"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import base64
import os
import random
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tagtrail.llm import bpe, queries
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    table,
    get_texts_by_id,
    with_clashing_columns,
)
from tests.support.logs import sort_rows, collect_sorted_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_default_vocabulary()


@pytest.fixture(scope="module")
def expected_ids():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / queries.RANK_FILE)
        .read_bytes()
        .splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.text("aab e's t.!0 1\n\t\xa0\x1cé語\U0001f600", max_size=80),
        min_size=1,
        max_size=8,
    )
)
def test_encode_matches_tiktoken_and_round_trips(vocabulary, expected_ids, texts):
    ids = bpe.encode(pa.array(texts), vocabulary)
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert bpe.decode(ids, vocabulary).to_pylist() == [text.encode() for text in texts]


def test_encode_handles_bucket_boundaries_and_long_pieces(vocabulary, expected_ids):
    rng = random.Random(1)
    lengths = [width + offset for width in bpe.BUCKET_WIDTHS for offset in (0, 1)] + [
        20_000
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "=-", "etaoinsh")
    ]
    assert bpe.encode(pa.array(texts), vocabulary).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_rank_ties_merge_leftmost_and_exact_tokens_skip_merging():
    ranks = {**BYTE_RANKS, b"aaa": 256, b"aa": 257, b"xyz": 258}
    texts = ["aaaaa", "a" * 301, "xyz", "xyzxyz"]
    encoded = bpe.encode(pa.array(texts), bpe.Vocabulary.from_ranks(ranks)).to_pylist()
    assert encoded == list(map(make_reference_encoder(ranks), texts))
    assert (encoded[0], encoded[2]) == ([256, 257], [258])


def test_unicode_pretokenization_matches_tiktoken():
    """Synthetic ranks merge a letter, digit or symbol with the next byte unless pre-tokenization splits them."""
    pairs = [bytes([first, second]) for first in b"a1!" for second in range(256)]
    ranks = {**BYTE_RANKS, **{pair: rank for rank, pair in enumerate(pairs, start=256)}}
    characters = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    probes = [f"a{char}\n1{char}\n!{char}\n" for char in characters]
    texts = [
        "".join(probes[start : start + 1000]) for start in range(0, len(probes), 1000)
    ]
    encoded = bpe.encode(pa.array(texts), bpe.Vocabulary.from_ranks(ranks)).to_pylist()
    expected = map(make_reference_encoder(ranks), texts)
    assert [
        text[1]
        for text, ids, reference_ids in zip(texts, encoded, expected)
        if ids != reference_ids
    ] == []


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary.from_ranks({b"a": 0})


def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids):
    rows = [*edge_case_rows(), (7, "<|endoftext|>")]
    docs_df = with_clashing_columns(make_documents(spark, rows))
    decoded_df = bpe.with_decoded_bytes(
        bpe.with_token_ids(docs_df, vocabulary), vocabulary
    )
    expected = [
        (doc_id, expected_ids(text or ""), (text or "").encode(), "mine")
        for doc_id, text in rows
    ]
    for result_df in (decoded_df, bpe.with_round_trip(docs_df, vocabulary)):
        assert collect_sorted_rows(
            result_df, "doc_id", "token_ids", "decoded", "_"
        ) == sort_rows(expected)
    assert bpe.with_round_trip(make_documents(spark, []), vocabulary).isEmpty()


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary):
    tokens_df = table(
        spark,
        list(enumerate([[64], [], None, [64, None], [-1], [10**6]])),
        "n int, token_ids array<int>",
    )
    assert collect_sorted_rows(
        bpe.with_decoded_bytes(tokens_df, vocabulary), "n", "decoded"
    ) == list(enumerate([b"a", b"", *[None] * 4]))


def test_sample_document_digests_match_reference(spark, small_shop, expected_ids):
    def compute_digests(text):
        ids = expected_ids(text)
        return (
            len(ids),
            sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in sorted(get_texts_by_id(small_shop).items())
    ]
    assert (
        collect_sorted_rows(queries.token_round_trip(spark, small_shop.path))
        == expected
    )

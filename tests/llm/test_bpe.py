"""Test that byte-pair encoding matches tiktoken and that decoding round-trips exactly."""

import base64
import random
import unicodedata
from collections import Counter
from hashlib import sha256
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from chartledger.llm import bpe, jobs
from chartledger.llm.bpe import SPLIT_PATTERN, Vocabulary, decode_tokens, encode_texts
from tests.llm.builders import (
    make_dataframe,
    edge_case_documents,
    with_placeholder_columns,
)

BYTE_VOCAB = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def vocabulary(tokenizer_dir) -> Vocabulary:
    return Vocabulary.from_file(jobs.RANKS_FILE, tokenizer_dir)


@pytest.fixture(scope="module")
def encode(tokenizer_dir):
    lines = Path(tokenizer_dir, jobs.RANKS_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def test_merges_leftmost_lowest_rank_pair_first():
    vocabulary = Vocabulary(
        BYTE_VOCAB | {b"bc": 256, b"aa": 257, b"ab": 258, b"xyz": 259}
    )
    encoded = vocabulary.encode(
        pa.array(["aaa", "abc", "aab", "xyz", "xyzx"])
    ).to_pylist()
    assert encoded == [[257, 97], [97, 256], [257, 98], [259], [120, 121, 122, 120]]


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="count up"):
        Vocabulary(BYTE_VOCAB | {b"ab": 300})


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text(" \n\t'sdlrevtha0179.=-é😀\x1c\x85 ", max_size=60),
        max_size=5,
    )
)
def test_arbitrary_texts_match_tiktoken_and_round_trip(vocabulary, encode, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(encode, texts))
    assert vocabulary.decode(ids).to_pylist() == [
        (text or "").encode() for text in texts
    ]


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text("ab", min_size=2, max_size=5), min_size=4, max_size=30, unique=True
    ),
    st.text("ab", min_size=10, max_size=80),
    st.integers(1, 12),
)
def test_chunking_preserves_token_ids_for_arbitrary_ranks(tokens, text, row_bytes):
    ranks = BYTE_VOCAB | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    with patch.object(bpe, "ROW_BYTES", row_bytes):
        assert Vocabulary(ranks).encode(pa.array([text])).to_pylist() == [
            reference.encode_ordinary(text)
        ]


@pytest.mark.parametrize(
    "alphabet",
    ["a", "-", "\n", "ACGT", "0123456789", "=-_*", "的一是不了人", "etaoinshrdlu"],
)
def test_long_piece_matches_tiktoken_with_bounded_matrix_width(
    vocabulary, encode, alphabet
):
    text = " " + "".join(random.Random(0).choices(alphabet, k=30_000))
    with patch.object(vocabulary, "_merged", wraps=vocabulary._merged) as merge_spy:
        assert vocabulary.encode(pa.array([text, "next"])).to_pylist() == [
            encode(text),
            encode("next"),
        ]
    assert (
        max(call.args[0].shape[1] for call in merge_spy.call_args_list)
        <= 4 * bpe.ROW_BYTES
    )


def test_assigned_unicode_characters_match_tiktoken(vocabulary, encode):
    characters = (chr(code_point) for code_point in range(0x32000))
    texts = [
        f"{c}'s {c}1" for c in characters if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))


def test_edge_cases_round_trip_and_preserve_other_columns(spark, vocabulary, encode):
    documents = [
        *edge_case_documents(),
        (1, "<|endoftext|>"),
        (2, " " * 5000 + "=-" * 2000),
    ]
    encoded_df = encode_texts(
        with_placeholder_columns(
            make_dataframe(spark, documents), "token_ids", "decoded", "kept"
        ),
        vocabulary,
    )
    expected = Counter((doc_id, tuple(encode(text))) for doc_id, text in documents)
    assert (
        Counter((row.doc_id, tuple(row.token_ids)) for row in encoded_df.collect())
        == expected
    )
    rows = decode_tokens(encoded_df, vocabulary).collect()
    decoded = Counter((row.doc_id, row.kept, bytes(row.decoded)) for row in rows)
    assert decoded == Counter(
        (doc_id, "kept", (text or "").encode()) for doc_id, text in documents
    )


def test_sample_encoding_matches_tiktoken(spark, sample_dir, sample_documents, encode):
    def build_expected_row(doc):
        ids = encode(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), doc["text"])
        )
        return doc["doc_id"], len(ids), *digests

    assert sorted(jobs.byte_pair_round_trip(spark, sample_dir).collect()) == sorted(
        map(build_expected_row, sample_documents)
    )

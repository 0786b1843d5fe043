"""Tests for the prefix-table encoder and the decoder against the SentencePiece library."""

from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from farehouse.llm import queries
from farehouse.llm.piece_codec import PieceCodec, codec_of
from farehouse.llm.piece_model import (
    PieceType,
    Piece,
    PieceModel,
    parse_model,
    read_model_file,
)
from farehouse.llm.tokenization import decode_documents, encode_documents
from tests.compare import assert_same_rows
from tests.llm.corpora import EDGE_CASE_DOCS, create_corpus_df, read_docs, table

REPEATED_STRINGS = st.builds(
    str.__mul__,
    st.sampled_from([*" ▁\n\t-=*.aé0", "ab", "the", "ing", "<s>"]),
    st.integers(1, 40),
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_model_file())


@pytest.fixture(scope="module")
def codec():
    return codec_of(read_model_file())


def ids_of(codec, text):
    return np.frombuffer(codec.encode(text), codec.id_type).tolist()


@settings(max_examples=1000, deadline=None)
@given(st.lists(REPEATED_STRINGS | st.text(max_size=5), max_size=8).map("".join))
def test_encoding_matches_sentencepiece(codec, library, text):
    assert ids_of(codec, text) == library.encode(text)


def test_encoding_concatenated_pieces_matches_sentencepiece(codec, library):
    texts = library.decode(
        np.random.default_rng(1).permutation(codec.size).reshape(-1, 4).tolist()
    )
    assert codec.encode_all(pa.array(texts)).to_pylist() == library.encode(texts)


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(
        st.integers(0, 3) | st.integers(0, 280) | st.integers(0, 31_999), max_size=8
    )
)
@example([197, 1, 131])
def test_decoding_matches_sentencepiece(codec, library, ids):
    assert codec.decode_all(pa.array([ids], pa.list_(pa.int32()))) == [
        library.decode(ids)
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
    st.text("ab", max_size=20),
)
def test_prefix_table_matches_naive_bpe_with_tied_scores_and_unreachable_pieces(
    scores, text
):
    pieces = [
        Piece(piece, score, PieceType.NORMAL)
        for piece, score in {"a": 0, "b": 0, **scores}.items()
    ]
    symbols = list(text)
    while merges := [
        (-scores[a + b], i)
        for i, (a, b) in enumerate(pairwise(symbols))
        if a + b in scores
    ]:
        _, i = min(merges)
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    codec = PieceCodec(PieceModel(pieces, dummy_prefix=False, unknown_surface="?"))
    assert [pieces[token_id].text for token_id in ids_of(codec, text)] == symbols


def test_stored_corpus_digests_match_sentencepiece(spark, medium_extract, library):
    def compute_count_and_digests(ids):
        return len(ids), *(
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), library.decode(ids))
        )

    expected = [
        (doc.doc_id, *compute_count_and_digests(library.encode(doc.text)))
        for doc in read_docs(medium_extract)
    ]
    assert_same_rows(queries.token_round_trip(spark, medium_extract), expected)


def test_edge_cases_round_trip(spark, library):
    encoded_df = encode_documents(create_corpus_df(spark, EDGE_CASE_DOCS))
    texts = [(doc.doc_id, doc.text or "") for doc in EDGE_CASE_DOCS]
    assert_same_rows(
        encoded_df.drop("n_tokens"),
        [(doc_id, library.encode(text)) for doc_id, text in texts],
    )
    assert_same_rows(
        decode_documents(encoded_df),
        [(doc_id, text.replace("▁", " ")) for doc_id, text in texts],
    )


def test_decoding_skips_null_and_out_of_range_ids(spark, library):
    (token_id,) = library.encode("word")
    encoded_df = table(
        spark,
        [(1, None), (2, [None, token_id]), (3, [-5, token_id, 32_000])],
        "doc_id long, ids array<int>",
    )
    assert_same_rows(decode_documents(encoded_df), [(1, ""), (2, "word"), (3, "word")])


def test_empty_corpus(spark):
    assert (
        decode_documents(encode_documents(create_corpus_df(spark, []))).collect() == []
    )


def test_rejects_non_bpe_model():
    with pytest.raises(ValueError, match="is not BPE"):
        parse_model(b"")

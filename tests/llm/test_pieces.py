"""Test the BPE tokenizer against the reference sentencepiece package."""

import hashlib
import os

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from loadwright.llm import queries
from loadwright.llm.pieces import DEFAULT_MODEL, decode_ids, encode_texts, read_model
from tests.llm.corpora import create_corpus_df, read_stored_texts, words

FRAGMENTS = [
    *" ▁\n\r\t\0a-=�",
    "  ",
    " " * 17,
    "aa",
    "the",
    "ing",
    ");",
    "<s>",
    "<0x41>",
]
# Unknown and control tokens, byte tokens that form valid and invalid UTF-8, and pieces with and without spaces.
IDS = [0, 1, 2, 35, 100, 133, 153, 172, 198, 229, 243, 259, 264, 28705, 28708]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
    "".join
)


@pytest.fixture(scope="module")
def model():
    return read_model()


@pytest.fixture(scope="module")
def package():
    return sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_MODEL}"
    )


def assert_matches_reference_tokenizer(model, reference, texts):
    ids = model.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference.encode(text) for text in texts]
    assert model.decode(ids).to_pylist() == [
        reference.decode(row) for row in ids.to_pylist()
    ]


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(TEXTS, max_size=8))
def test_arbitrary_texts_match_reference(model, package, texts):
    assert_matches_reference_tokenizer(model, package, texts)


def test_single_and_doubled_pieces_match_reference(model, package):
    pieces = [
        package.id_to_piece(piece_id) for piece_id in range(package.get_piece_size())
    ]
    assert_matches_reference_tokenizer(
        model, package, pieces + [piece * 2 for piece in pieces]
    )


def test_very_long_words_match_reference(model, package):
    long_texts = [
        " " * 20_001,
        "a" * 20_001,
        "".join(words(1, 5000)),
        "日本語🧿" * 2000,
        "=" * 255,
        "=" * 256,
        "ab " * 10**6,
    ]
    assert_matches_reference_tokenizer(model, package, long_texts)


@settings(deadline=None, max_examples=500)
@given(ids=st.lists(st.sampled_from(IDS), max_size=8))
def test_decoding_arbitrary_ids_matches_reference(model, package, ids):
    assert (
        model.decode(pa.array([ids, [], ids], pa.list_(pa.int32()))).to_pylist()[::2]
        == [package.decode(ids)] * 2
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark, model, package):
    docs_df = create_corpus_df(
        spark,
        [(1, None), (2, ""), (None, " a"), (3, "é"), (3, "é")],
        ["ids", "decoded"],
    )
    rows = decode_ids(encode_texts(docs_df, model), model).collect()
    assert len(rows) == 5
    assert all(
        (row.ids, row.decoded) == ([*package.encode(row.text or ""), 2], row.text or "")
        for row in rows
    )
    assert decode_ids(encode_texts(docs_df.limit(0), model), model).isEmpty()
    assert (
        decode_ids(spark.sql("SELECT CAST(NULL AS array<int>) AS ids"), model)
        .first()
        .decoded
        == ""
    )


def test_round_trip_query_matches_reference(spark, sample_dir, package):
    def build_expected_row(doc_id, text):
        ids = package.encode(text, add_eos=True)
        outputs = " ".join(map(str, ids)), package.decode(ids)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    expected = [
        build_expected_row(*document) for document in read_stored_texts(sample_dir)
    ]
    assert sorted(queries.piece_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )

import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import pieces, queries
from linkrank.session import local_table
from tests.llm.support import (
    collect_by_id,
    documents,
    generate_text,
    read_sample_column,
)

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "\t",
    "a",
    "aa",
    "the",
    "ing",
    "=",
    "-",
    ".",
    "0",
    "é",
    "中",
    "🦜",
    "<s>",
    "\0",
]
TEXTS = st.lists(
    st.one_of(
        st.text(), st.lists(st.sampled_from(FRAGMENTS), max_size=60).map("".join)
    ),
    max_size=5,
)


@pytest.fixture(scope="module")
def model():
    return queries.load_production_tokenizer()


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("part_symbols", [3, pieces.PART_SYMBOLS])
@settings(deadline=None, max_examples=150)
@given(TEXTS)
def test_encode_matches_sentencepiece(model, library, part_symbols, texts):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pieces, "PART_SYMBOLS", part_symbols)
        assert model.encode(pa.array(texts, pa.string())).to_pylist() == [
            library.encode(text) for text in texts
        ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.one_of(
            st.integers(0, 31_999),
            st.integers(0, 262),
            st.sampled_from([0, 1, 35, 172, 198, 28705]),
        )
    )
)
def test_decode_matches_sentencepiece(model, library, token_ids):
    assert model.decode(pa.array([token_ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(token_ids)
    ]


def test_encodes_very_long_words(model, library):
    letters = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=20_000))
    texts = [
        " " * 100_003 + "x",
        "a" * 200_001,
        "b" + "=" * 50_000,
        "ab" * 30_000,
        letters,
        "中文🦜" * 5000,
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(texts)


def test_sample_corpus_matches_sentencepiece(spark, data_dir, library):
    sample_dir = data_dir / "sf0.01"
    encoded = {
        doc_id: library.encode(text)
        for doc_id, text in read_sample_column(sample_dir).items()
    }
    expected = {
        doc_id: (
            len(token_ids),
            digest(",".join(map(str, token_ids))),
            digest(library.decode(token_ids)),
        )
        for doc_id, token_ids in encoded.items()
    }
    result_df = queries.sentencepiece_round_trip(spark, str(sample_dir))
    assert (
        collect_by_id(result_df, "n_tokens", "ids_sha256", "decoded_sha256") == expected
    )


def test_encode_decode_round_trip(spark, model):
    texts = [None, "", " ", "  two  spaces ", "🦜\n", generate_text(1, 200_000)]
    decoded_df = pieces.decode_ids(
        pieces.encode_texts(documents(spark, texts), model), model
    )
    assert collect_by_id(decoded_df, "text") == {
        doc_id: text or "" for doc_id, text in enumerate(texts)
    }


def test_decode_treats_null_arrays_and_token_ids_as_empty(spark, model):
    encoded_df = local_table(
        spark, [(1, None), (2, [1, None, 272, 2])], "doc_id long, ids array<long>"
    )
    assert collect_by_id(pieces.decode_ids(encoded_df, model), "text") == {
        1: "",
        2: "the",
    }

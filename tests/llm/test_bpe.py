import json
import os

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptrail.llm import bpe
from shoptrail.llm.inputs import TOKENIZER_FILE, TOKENIZER_DIR_ENV_VAR
from tests.builders import collect_by_key, make_df, collect_rows
from tests.llm.corpus import prose, make_documents_df

FRAGMENTS = [
    "a",
    "aaa",
    "s",
    "ll",
    "re",
    "'",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\u3000",
    "\x1c",
    "\x85",
]
FRAGMENTS += [
    "0",
    "²",
    "é",
    "\u0301",
    "!",
    "=",
    "😀",
    "\0",
    "<|endoftext|>",
    "<|",
    "endoftext|>",
]

TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join) | st.text(),
    max_size=20,
)


def encode_with_reference_tokenizer(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


@settings(max_examples=150)
@given(TEXTS)
def test_encode_matches_reference_and_round_trips(vocabulary, library_tokenizer, texts):
    token_ids = vocabulary.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == encode_with_reference_tokenizer(
        library_tokenizer, texts
    )
    assert vocabulary.decode(token_ids).to_pylist() == texts


def test_overlapping_pairs_merge_left_to_right(vocabulary, library_tokenizer):
    texts = [
        unit * repeats
        for unit in ("a", "-", "ha", "0", "\n", "=-", "the")
        for repeats in (*range(1, 40), 5_001)
    ]
    assert vocabulary.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(library_tokenizer, texts)


def test_encode_matches_reference_across_unicode_planes(vocabulary, library_tokenizer):
    code_points = [
        *range(0x300),
        *range(0x2000, 0x2070),
        *range(0x300, 0xD800, 37),
        *range(0xE000, 0x110000, 499),
    ]
    texts = [f"a{chr(cp)}'s 1{chr(cp)} !{chr(cp)}{chr(cp)}x" for cp in code_points]
    assert vocabulary.encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(library_tokenizer, texts)


@given(st.lists(st.integers(0, 255) | st.integers(0, 50_300), max_size=12))
def test_decode_matches_reference_for_invalid_utf8_and_unknown_ids(
    vocabulary, library_tokenizer, token_ids
):
    decoded = vocabulary.decode(pa.array([token_ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        library_tokenizer.decode(token_ids, skip_special_tokens=False)
    ]


def test_encode_with_small_index_matches_reference_and_preserves_columns(
    spark, vocabulary, library_tokenizer
):
    texts = [prose(seed) for seed in range(30)]
    docs_df = (
        make_documents_df(spark, [*texts, None])
        .selectExpr("*", "'old' AS token_ids")
        .coalesce(1)
    )
    encoded_df = bpe.encode(docs_df, vocabulary, index_bytes=1_500)
    assert encoded_df.columns == docs_df.columns
    assert collect_by_key(encoded_df, "doc_id", "token_ids") == dict(
        enumerate([*encode_with_reference_tokenizer(library_tokenizer, texts), []])
    )


def test_null_arrays_and_null_ids_decode_to_empty_strings(spark, vocabulary):
    token_ids_df = make_df(
        spark, "token_ids ARRAY<INT>", [(None,), ([],), ([64, None, -1, 65],)]
    ).coalesce(1)
    assert collect_rows(bpe.decode(token_ids_df, vocabulary), "decoded_text") == [
        "",
        "",
        "ab",
    ]


def test_added_tokens_can_be_encoded_as_plain_text(vocabulary):
    text = pa.array(["a<|endoftext|>"])
    assert vocabulary.encode(text).to_pylist() == [[64, 50_256]]
    assert 50_256 not in vocabulary.encode(text, match_added=False).values.to_pylist()


def test_load_rejects_unsupported_vocabularies(tmp_path):
    tokenizer_dir = os.environ[TOKENIZER_DIR_ENV_VAR]
    with pytest.raises(ValueError, match="only plain byte-level"):
        bpe.Vocabulary.load(f"{tokenizer_dir}/word_bpe_49k.json")
    with open(f"{tokenizer_dir}/{TOKENIZER_FILE}", encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["merges"].reverse()
    (tmp_path / "reversed.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="must come after"):
        bpe.Vocabulary.load(tmp_path / "reversed.json")

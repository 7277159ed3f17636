from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from dwellflow.llm import queries
from dwellflow.llm.corpus import resolve_tokenizer_path
from dwellflow.llm.pretokens import PreTokenizer
from dwellflow.llm.token_counts import count_tokens
from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    prose,
    with_extra_columns,
    write_corpus,
)
from tests.support import sort_rows, rows

SPECIAL_TOKEN = "<|endoftext|>"
# Inputs that affect pre-tokenization: whitespace variants, contractions, marks, and recently added Unicode letters.
FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 ᠎",
    *"'stA1²!_é中́😀\U00010570\U00016d43",
    *("  ", "ll", "re", "<|", SPECIAL_TOKEN),
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(queries.TOKENIZER)))


def reference_token_counts(tokenizer: Tokenizer, docs: list[tuple]) -> list[tuple]:
    return sort_rows(
        (doc_id, len((text or "").encode()), len(tokenizer.encode(text or "")))
        for doc_id, text in docs
    )


def reference_pretokenize(text: str) -> list[str]:
    pretokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return [
        piece
        for part in text.split(SPECIAL_TOKEN)
        for piece, _ in [*pretokenize(part), (SPECIAL_TOKEN, None)]
    ][:-1]


@settings(max_examples=600, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
        min_size=1,
        max_size=5,
    )
)
def test_pretokenizer_splits_only_at_reference_boundaries(texts):
    for text, terms in zip(
        texts, PreTokenizer([SPECIAL_TOKEN])(pa.array(texts)).to_pylist(), strict=True
    ):
        assert "".join(terms) == text
        assert [
            piece for term in terms for piece in reference_pretokenize(term)
        ] == reference_pretokenize(text)


def test_splits_plain_text_into_pretokens():
    assert PreTokenizer()(pa.array(["Café,  42x\n\nend ", ""])).to_pylist() == [
        ["Café", ",", " ", " 42", "x", "\n", "\n", "end", " "],
        [],
    ]


def test_query_matches_reference_tokenizer_on_edge_cases(spark, tmp_path, tokenizer):
    docs = [
        (1, f"a  {SPECIAL_TOKEN}'s {SPECIAL_TOKEN}{SPECIAL_TOKEN}"),
        (2, " a" * 512),
        (3, " a" * 513),
        *EDGE_CASE_DOCS,
    ]
    result = rows(
        queries.document_token_counts(
            spark, write_corpus(tmp_path, {"documents": docs})
        )
    )
    assert result == [
        (*row, row[2] > 512) for row in reference_token_counts(tokenizer, docs)
    ]
    assert {(2, 1024, 512, False), (3, 1026, 513, True)} <= set(result)


@pytest.mark.parametrize("common_bytes", [0, 400])
def test_counts_are_independent_of_common_pretoken_budget(
    frames, tokenizer, common_bytes
):
    docs = [(doc_id, prose(doc_id)) for doc_id in range(30)]
    docs_df = with_extra_columns(
        frames.of(docs, DOCS_SCHEMA), "n_tokens", "row", "sums", "term"
    )
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(queries.TOKENIZER), common_bytes
    )
    assert rows(counts_df) == reference_token_counts(tokenizer, docs)


def test_empty_table_and_unsupported_tokenizer(frames):
    assert count_tokens(
        frames.of([], DOCS_SCHEMA), resolve_tokenizer_path(queries.TOKENIZER)
    ).isEmpty()
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            frames.of([], DOCS_SCHEMA), resolve_tokenizer_path("word_bpe_49k.json")
        )

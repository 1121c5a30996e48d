"""Tests for token encoding, decoding and counting against the reference tokenizer libraries."""

from __future__ import annotations

import base64
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from tests.helpers import create_df, get_physical_plan, collect_records
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from topictide.llm.bpe import SPLIT_PATTERN, BytePairCodec
from topictide.llm.plans import COUNTING_TOKENIZER, ENCODING_RANKS, PACKING_TOKENIZER
from topictide.llm.token_counts import with_token_counts
from topictide.llm.tokenizer_files import resolve_tokenizer_path
from topictide.llm.words import split_at_token_boundaries

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
EDGE_CASE_CHARS = (
    "ab'sZ1., \n\t\x1c\u0085\u00a0\u1680\u2003\u2028\u205f\u3000éà÷ß語😀\u0301"
)


def make_tokenizer_edge_case_rows() -> list[tuple]:
    """Build rows of random edge-case characters and long pre-tokens with tied BPE pairs, at common and rare lengths."""
    rng = random.Random(0)
    texts = ["".join(rng.choices(EDGE_CASE_CHARS, k=40)) for _ in range(300)]
    texts += [char * size for char in "a=語" for size in range(1, 140)] + [
        "ab" * 5_000,
        " " * 3_000 + "x",
    ]
    return [*make_edge_case_rows(), *enumerate(texts, 5000)]


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec(spark, resolve_tokenizer_path(ENCODING_RANKS))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=12), max_size=4))
def test_pre_tokens_do_not_cross_chunk_boundaries(texts):
    words = split_at_token_boundaries(pa.array(texts, pa.string())).split(
        regex.compile(SPLIT_PATTERN).findall
    )
    pre_tokens = words.distinct.take(words.codes).to_pylist()
    pre_tokens_by_text = [
        pre_tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert pre_tokens_by_text == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_token_ids_match_tiktoken_and_round_trip(spark, codec):
    lines = map(
        bytes.split,
        Path(resolve_tokenizer_path(ENCODING_RANKS)).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    docs = with_conflicting_columns(
        documents(spark, make_tokenizer_edge_case_rows()), "token_ids", "decoded"
    )
    result = collect_records(codec.decode(codec.encode(docs)))
    assert_rows_preserved(result, make_tokenizer_edge_case_rows())
    for row in result:
        assert np.frombuffer(
            row["token_ids"], "<u4"
        ).tolist() == reference.encode_ordinary(row["text"] or "")
        assert row["decoded"] == (row["text"] or "").encode()


def test_round_trip_encodes_once_without_shuffle(spark, codec):
    result_df = codec.decode(codec.encode(documents(spark, [])))
    assert get_physical_plan(result_df).count(
        "token_ids("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)
    assert collect_records(result_df) == []


def test_null_token_ids_decode_to_empty_bytes(spark, codec):
    assert (
        codec.decode(create_df(spark, [(None,)], "token_ids binary")).first().decoded
        == b""
    )


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [(COUNTING_TOKENIZER, 0), (COUNTING_TOKENIZER, 5_000), (PACKING_TOKENIZER, 2**24)],
)
def test_token_counts_match_huggingface_for_any_broadcast_size(
    spark, name, broadcast_bytes
):
    reference = Tokenizer.from_file(resolve_tokenizer_path(name))
    docs = with_conflicting_columns(
        documents(spark, make_tokenizer_edge_case_rows()),
        "n_tokens",
        "pre_token",
        "pieces",
    )
    result = collect_records(
        with_token_counts(docs, resolve_tokenizer_path(name), broadcast_bytes)
    )
    assert_rows_preserved(result, make_tokenizer_edge_case_rows())
    for row in result:
        assert row["n_tokens"] == len(
            reference.encode(row["text"] or "", add_special_tokens=False)
        ), row["text"]


def test_token_counts_match_sentencepiece(spark):
    reference = SentencePieceProcessor(
        model_file=resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    )
    rows = [*make_tokenizer_edge_case_rows(), (1, "<s>a\u2581 \u2581b</s> \u2581")]
    docs = with_conflicting_columns(documents(spark, rows), "n_tokens")
    result = collect_records(
        with_token_counts(
            docs, resolve_tokenizer_path(SENTENCEPIECE_MODEL), broadcast_bytes=5_000
        )
    )
    assert_rows_preserved(result, rows)
    for row in result:
        assert row["n_tokens"] == len(reference.encode(row["text"] or "")), row["text"]


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, SENTENCEPIECE_MODEL])
def test_token_counts_on_empty_table(spark, name):
    assert (
        collect_records(
            with_token_counts(documents(spark, []), resolve_tokenizer_path(name))
        )
        == []
    )


def test_rejects_context_dependent_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(COUNTING_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="depend on the words around"):
        with_token_counts(documents(spark, []), str(tmp_path / "prefixed.json"))

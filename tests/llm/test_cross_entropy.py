"""Test the sharded n-gram language models against a pure-Python reference implementation."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tests.helpers import collect_records
from tests.llm.corpus import (
    assert_rows_preserved,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)
from topictide.llm.cross_entropy import ModelSettings, with_cross_entropy_difference


def compute_reference_losses(
    texts: list[str], target_mask: list[bool], settings: ModelSettings
) -> list[tuple[float, float]]:
    """Compute leave-one-out target and background losses, rebuilding both models for each text."""
    tokenized = [[word.strip(".,") for word in text.lower().split()] for text in texts]
    counts = Counter(
        word
        for text, is_target in zip(tokenized, target_mask)
        if is_target
        for word in text
    )
    vocabulary = {word for word in counts if counts[word] >= settings.min_count}
    padded = [
        ["<s>"] * settings.order
        + [word if word in vocabulary else "<unk>" for word in text]
        for text in tokenized
    ]
    doc_ngrams = [
        [
            [
                tuple([*text, "<s>"][i - context_len : i + 1])
                for context_len in range(settings.order)
            ]
            for i in positions
        ]
        for text in padded
        for positions in [range(settings.order, len(text) + 1)]
    ]

    def compute_loss(held_out_index: int, train_mask: list[bool]) -> float:
        ngram_counts = Counter()
        context_counts = Counter()
        total_bits = 0.0
        for index in (
            index
            for index, included in enumerate(train_mask)
            if included and index != held_out_index
        ):
            ngram_counts.update(
                ngram for token_ngrams in doc_ngrams[index] for ngram in token_ngrams
            )
            context_counts.update(
                ngram[:-1]
                for token_ngrams in doc_ngrams[index]
                for ngram in token_ngrams
            )
        token_counts = [
            sum(len(doc) for doc, included in zip(doc_ngrams, mask) if included)
            for mask in (target_mask, train_mask)
        ]
        for token_ngrams in doc_ngrams[held_out_index]:
            likelihood = 1 / (len(vocabulary) + 2)
            prior = len(vocabulary) + 2
            scale = token_counts[0] / token_counts[1]
            for ngram in token_ngrams:
                likelihood = (scale * ngram_counts[ngram] + prior * likelihood) / (
                    scale * context_counts[ngram[:-1]] + prior
                )
                prior = settings.prior
            total_bits -= math.log2(likelihood)
        return total_bits / len(doc_ngrams[held_out_index])

    return [
        (compute_loss(index, target_mask), compute_loss(index, [True] * len(texts)))
        for index in range(len(texts))
    ]


def make_short_texts() -> list[str]:
    return [
        f"{prose(seed % 25, seed, 'a b' if seed % 3 else 'a c').capitalize()}, end."
        for seed in range(40)
    ] + [""]


def assert_losses_match_reference(
    spark: SparkSession, texts: list[str], settings: ModelSettings
) -> None:
    """Assert that the losses match the reference, using every third text as the target corpus."""
    scored_df = with_cross_entropy_difference(
        documents(spark, enumerate(texts)), F.col("doc_id") % 3 == 0, settings
    )
    expected = compute_reference_losses(
        texts, [index % 3 == 0 for index in range(len(texts))], settings
    )
    for row, (target_loss, background_loss) in zip(
        collect_records(scored_df.orderBy("doc_id")), expected, strict=True
    ):
        assert row["n_tokens"] == len(row["text"].split()) + 1
        actual = (row["target_loss"], row["background_loss"], row["loss_difference"])
        assert actual == pytest.approx(
            (target_loss, background_loss, target_loss - background_loss)
        )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_match_reference(spark, order):
    settings = ModelSettings(
        order, broadcast_words=12, prior=3.0, text_per_block=300, ngrams_per_shard=200
    )
    assert_losses_match_reference(spark, make_short_texts(), settings)


@pytest.mark.parametrize("broadcast_words", [0, 1, 1000])
def test_losses_are_independent_of_broadcast_vocabulary_size(spark, broadcast_words):
    assert_losses_match_reference(
        spark,
        make_short_texts(),
        ModelSettings(broadcast_words=broadcast_words, text_per_block=300),
    )


def test_large_vocabulary_distinguishes_rare_from_unknown_words(spark):
    common_text = " ".join(f"w{index}" for index in range(2**18))
    rows = [
        (0, f"{common_text} zebra"),
        (1, f"{common_text} zebra"),
        (2, "zebra"),
        (3, "junk"),
    ]
    scored_df = with_cross_entropy_difference(
        documents(spark, rows), F.col("doc_id") < 2
    )
    losses = dict(scored_df.select("doc_id", "target_loss").collect())
    assert losses[2] < losses[3]


def test_long_words_are_counted_separately(spark):
    ascii_word = "x" * 65
    multibyte_word = "é" * 500
    unknown_word = "z" * 65
    assert_losses_match_reference(
        spark,
        [
            f"{ascii_word} a {multibyte_word} {ascii_word}",
            ascii_word,
            unknown_word,
            f"a {multibyte_word} {ascii_word}",
        ],
        ModelSettings(),
    )


def test_supports_ngrams_wider_than_63_bits(spark):
    assert_losses_match_reference(
        spark,
        make_short_texts(),
        ModelSettings(order=16, prior=3.0, ngrams_per_shard=2000),
    )


def test_unlabeled_in_domain_texts_score_lowest(spark):
    rows = [
        (seed, prose(seed, 80, "ka lo mi" if seed < 60 else "ka zu pe"))
        for seed in range(200)
    ]
    result = collect_records(
        with_cross_entropy_difference(
            documents(spark, rows), F.col("doc_id") < 30
        ).orderBy("doc_id")
    )
    differences = [row["loss_difference"] for row in result]
    assert max(differences[:60]) < 0 < min(differences[60:])


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "target", "n_tokens"
    )
    result = collect_records(
        with_cross_entropy_difference(docs, F.col("doc_id") > 1500)
    )
    assert_rows_preserved(result, make_edge_case_rows())
    assert all(math.isfinite(row["loss_difference"]) for row in result)
    assert {row["n_tokens"] for row in result if not row["text"]} == {1}


@pytest.mark.parametrize("rows", [[], [(1, "some words"), (2, None)]])
def test_loss_difference_is_zero_without_target_documents(spark, rows):
    result = collect_records(
        with_cross_entropy_difference(documents(spark, rows), F.lit(None))
    )
    assert [row["loss_difference"] for row in result] == [0] * len(rows)

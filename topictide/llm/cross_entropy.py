"""Score documents by cross-entropy difference between a target set and the full corpus (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on the target documents and a background model on all documents. They
share the same order, smoothing and vocabulary, and background counts are scaled to the target's size. Each order is
smoothed towards the next lower one with a Dirichlet prior, down to a uniform distribution.

The models grow with the corpus, so they stay sharded. Each block of documents emits its distinct n-grams with their
local counts and receives the global totals. A document's own counts are subtracted before scoring (leave-one-out),
so that no document is favoured for being part of the target.

The vocabulary also grows with the corpus and is stored as a table. Its most frequent words are broadcast for a
map-side lookup. Each block's remaining distinct words are resolved by a join with the rest of the table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.llm.arrays import (
    compute_dense_ranks,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_text_batches,
)
from topictide.llm.blocks import (
    BLOCK_SCHEMA,
    generate_block_ids,
    make_block_row,
    pack,
    aggregate_and_join_back,
    unpack,
)
from topictide.llm.rows import (
    KEY_COLUMN_NAMES,
    KEY_SCHEMA,
    join_results,
    select_keyed_texts,
)
from topictide.llm.scratch import ScratchTable
from topictide.llm.words import EncodedWords, plain_form, split_on_whitespace
from topictide.operators.ordering import with_global_row_number

# Symbol ids for document boundaries, out-of-vocabulary words, and the first vocabulary word.
BOUNDARY, UNKNOWN, FIRST_WORD = 1, 2, 3

# Longer words go through the join regardless of frequency, which bounds the broadcast size.
BROADCAST_WORD_BYTES = 64

SIZE_COLUMNS = ("target_docs", "target_tokens", "docs", "tokens")
LOSS_SCHEMA = (
    f"{KEY_SCHEMA}, n_tokens bigint, target_loss double, background_loss double"
)


@dataclass(frozen=True)
class ModelSettings:
    """Settings for the n-gram models.

    The vocabulary contains every word that occurs at least ``min_count`` times in the target. ``prior`` is the weight
    of the next lower order, in tokens. At most ``broadcast_words`` vocabulary words are broadcast. That limit,
    ``text_per_block`` and ``ngrams_per_shard`` only affect performance, not results.
    """

    order: int = 2
    broadcast_words: int = 2**18
    min_count: int = 2
    prior: float = 500.0
    text_per_block: int = 2**22
    ngrams_per_shard: int = 2**21

    def __post_init__(self) -> None:
        if self.order < 1 or self.prior <= 0:
            raise ValueError("order and prior must be positive")


def with_cross_entropy_difference(
    docs: DataFrame, is_target: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Add ``n_tokens``, plus ``target_loss``, ``background_loss`` and ``loss_difference`` in bits per token.

    A lower difference means a document is more similar to those where ``is_target`` is true; null counts as false.
    Tokens are lowercased words stripped of surrounding punctuation, plus an end-of-document token. Null or empty text
    has only that token. Duplicate rows are each counted. With no target documents, both models are uniform and all
    differences are 0. Rows with the same id and text share one result, averaged if only some are in the target.
    """
    texts = select_keyed_texts(
        docs, F.coalesce(is_target, F.lit(False)).alias("target")
    )
    vocabulary = _build_vocabulary(texts.filter("target"), settings)
    base = vocabulary.count() + FIRST_WORD
    with _build_symbol_blocks(texts, vocabulary, settings) as blocks:
        totals = blocks.agg(
            *(F.coalesce(F.sum(name), F.lit(0)) for name in SIZE_COLUMNS)
        ).first()
        params = _ModelParams(settings, base, *totals)
        scored = aggregate_and_join_back(
            blocks.drop(*SIZE_COLUMNS),
            params.count_block,
            _sum_counts_by_key,
            params.score_block,
            LOSS_SCHEMA,
        )
        avg_exprs = (
            F.avg(name).alias(name) for name in ("target_loss", "background_loss")
        )
        losses = ScratchTable(
            scored.groupBy(*KEY_COLUMN_NAMES).agg(
                F.max("n_tokens").alias("n_tokens"), *avg_exprs
            )
        ).rows
    return join_results(
        docs,
        losses.withColumn(
            "loss_difference", F.col("target_loss") - F.col("background_loss")
        ),
    )


@dataclass(frozen=True)
class _ModelParams:
    """Parameters of both models, sent to every task. All symbol ids are less than ``base``."""

    settings: ModelSettings
    base: int
    target_docs: int
    target_tokens: int
    docs: int
    tokens: int

    def count_block(
        self, *block: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Count each distinct n-gram of a block, both in the target documents and in all documents."""
        symbols, lengths, in_target, *_ = block
        shards, ngrams, ngram_ids = self._ngrams(symbols, lengths)
        count_ngrams = partial(np.bincount, minlength=len(ngrams))
        target_counts = count_ngrams(
            ngram_ids[:, np.repeat(in_target, lengths)].reshape(-1)
        )
        return (
            list(block),
            shards,
            np.column_stack(
                [ngrams, target_counts, count_ngrams(ngram_ids.reshape(-1))]
            ),
        )

    def score_block(
        self, block_id: int, totals: np.ndarray, *block: np.ndarray
    ) -> pa.Table:
        symbols, lengths, in_target, *key_columns = block
        offsets = lengths_to_offsets(lengths)
        ngram_ids = self._ngrams(symbols, lengths)[2]
        doc_indices = offsets_to_segment_ids(offsets)
        doc_counts = [
            np.bincount(pairs)[pairs]
            for pairs in (compute_dense_ranks([doc_indices, ids]) for ids in ngram_ids)
        ]

        def compute_losses(
            ngram_totals: np.ndarray,
            included: np.ndarray,
            num_docs: int,
            num_tokens: int,
        ) -> np.ndarray:
            scale = self.target_tokens / max(num_tokens, 1)
            token_included = included[doc_indices]
            likelihood = 1 / (self.base - 1)
            prior = self.base - 1
            context_counts = (num_tokens - included * lengths)[doc_indices]
            for ids, own_counts in zip(ngram_ids, doc_counts):
                counts = ngram_totals[ids] - token_included * own_counts
                likelihood = (scale * counts + prior * likelihood) / (
                    scale * context_counts + prior
                )
                prior = self.settings.prior
                context_counts = np.roll(counts, 1)
                context_counts[offsets[:-1]] = num_docs - included
            return -np.add.reduceat(np.log2(likelihood), offsets[:-1]) / lengths

        target_loss = compute_losses(
            totals[:, 0], in_target, self.target_docs, self.target_tokens
        )
        background_loss = compute_losses(
            totals[:, 1], np.ones_like(in_target), self.docs, self.tokens
        )
        names = [*KEY_COLUMN_NAMES, "n_tokens", "target_loss", "background_loss"]
        return pa.table([*key_columns, lengths, target_loss, background_loss], names)

    def _ngrams(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct n-gram's shard and shard-local key, and the n-gram index for each order and token."""
        first_part, *other_parts = self._spell(symbols, lengths)
        num_shards = (
            self.tokens * self.settings.order // self.settings.ngrams_per_shard + 1
        )
        quotients, remainders = np.divmod(first_part, num_shards)
        shards = (
            sum((part % num_shards for part in other_parts), quotients + remainders)
            % num_shards
        )
        ngram_ids = compute_dense_ranks([shards, quotients, *other_parts])
        unique_indices = np.empty(ngram_ids.max() + 1, np.int64)
        unique_indices[ngram_ids] = np.arange(len(ngram_ids))
        keys = np.column_stack(
            [part[unique_indices] for part in (quotients, *other_parts)]
        )
        return shards[unique_indices], keys, ngram_ids.reshape(self.settings.order, -1)

    def _spell(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Encode the n-gram for each order and token in radix ``base``, using as many 63-bit parts as needed."""
        order = self.settings.order
        symbols = symbols.astype(np.int64)
        positions = np.arange(len(symbols)) - np.repeat(
            lengths_to_offsets(lengths)[:-1], lengths
        )
        digits_per_part = max(
            count for count in range(1, order + 1) if self.base**count < 2**63
        )
        parts = np.zeros((-(-order // digits_per_part), order, len(symbols)), np.int64)
        parts[0] = symbols
        for lag in range(1, order):
            part, digit = divmod(lag, digits_per_part)
            parts[part, lag:] += (
                np.where(positions < lag, BOUNDARY, np.roll(symbols, lag))
                * self.base**digit
            )
        return parts.reshape(len(parts), -1)


def _sum_counts_by_key(shard: int, counts: np.ndarray) -> np.ndarray:
    key_ids = compute_dense_ranks(counts.T[:-2])
    return np.stack(
        [
            np.bincount(key_ids, column).astype(np.int64)[key_ids]
            for column in counts.T[-2:]
        ],
        axis=1,
    )


def _extract_normalized_words(texts: pa.Array) -> EncodedWords:
    return split_on_whitespace(texts).rewrite(plain_form)


def _build_vocabulary(target_texts: DataFrame, settings: ModelSettings) -> DataFrame:
    """Assign a ``symbol`` to each ``word`` that occurs at least ``min_count`` times, by descending frequency."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, 4 * settings.text_per_block):
            words = _extract_normalized_words(batch["text"])
            yield pa.record_batch(
                {"word": words.distinct, "occurrences": np.bincount(words.codes)}
            )

    partial_counts = target_texts.select("text").mapInArrow(
        count_words, "word string, occurrences bigint"
    )
    totals = partial_counts.groupBy("word").agg(
        F.sum("occurrences").alias("occurrences")
    )
    with ScratchTable(
        totals.filter(F.col("occurrences") >= settings.min_count)
    ) as counts:
        ranked = with_global_row_number(counts, [F.desc("occurrences"), "word"], "rank")
    return ranked.select("word", (F.col("rank") + (FIRST_WORD - 1)).alias("symbol"))


def _build_symbol_blocks(
    texts: DataFrame, vocabulary: DataFrame, settings: ModelSettings
) -> ScratchTable:
    """Encode the texts as blocks of symbols, with each block's document and token counts in ``SIZE_COLUMNS``."""
    is_frequent = F.col("symbol") < FIRST_WORD + settings.broadcast_words
    is_broadcast = is_frequent & (F.octet_length("word") <= BROADCAST_WORD_BYTES)
    with ScratchTable(
        _build_word_blocks(texts, vocabulary.filter(is_broadcast).toArrow(), settings)
    ) as blocks:
        unresolved = blocks.select("block", F.posexplode("open_words")).toDF(
            "block", "place", "word"
        )
        resolved = unresolved.join(vocabulary.filter(~is_broadcast), "word").select(
            "block", "place", "symbol"
        )
        cogrouped = (
            blocks.select("block", "data")
            .groupBy("block")
            .cogroup(resolved.groupBy("block"))
        )
        schema = ", ".join([BLOCK_SCHEMA, *(f"{name} bigint" for name in SIZE_COLUMNS)])
        return ScratchTable(cogrouped.applyInArrow(_resolve_block_symbols, schema))


def _build_word_blocks(
    texts: DataFrame, frequent_words: pa.Table, settings: ModelSettings
) -> DataFrame:
    """Build blocks using the broadcast vocabulary. Other words are marked ``UNKNOWN`` and listed in ``open_words``."""
    broadcast_vocab = texts.sparkSession.sparkContext.broadcast(
        frequent_words.combine_chunks()
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in zip(
            generate_block_ids(), slice_text_batches(batches, settings.text_per_block)
        ):
            words = _extract_normalized_words(batch["text"])
            in_target = batch["target"].to_numpy(zero_copy_only=False)
            vocab_indices = pc.index_in(words.distinct, broadcast_vocab.value["word"])
            word_symbols = (
                broadcast_vocab.value["symbol"]
                .take(vocab_indices)
                .fill_null(UNKNOWN)
                .to_numpy()
            )
            data = pack(
                word_symbols,
                words.codes,
                words.offsets,
                in_target,
                *(batch[name].to_numpy() for name in KEY_COLUMN_NAMES),
            )
            unresolved_words = words.distinct.filter(word_symbols == UNKNOWN)
            unresolved_column = pa.ListArray.from_arrays(
                [0, len(unresolved_words)], unresolved_words
            )
            yield make_block_row(block_id, data=data).append_column(
                "open_words", unresolved_column
            )

    return texts.mapInArrow(encode_batches, f"{BLOCK_SCHEMA}, open_words array<string>")


def _resolve_block_symbols(block: pa.Table, found: pa.Table) -> pa.Table:
    """Fill in a block's unresolved words and expand it into a symbol sequence.

    ``found`` holds the ``symbol`` of each word matched by the join and its index (``place``) in ``open_words``.
    """
    word_symbols, codes, offsets, in_target, *key_columns = unpack(
        block["data"][0].as_py()
    )
    word_symbols[np.flatnonzero(word_symbols == UNKNOWN)[found["place"].to_numpy()]] = (
        found["symbol"].to_numpy()
    )
    word_symbols = word_symbols.astype(
        np.min_scalar_type(word_symbols.max(initial=BOUNDARY))
    )
    symbols = np.insert(word_symbols[codes], offsets[1:], BOUNDARY)
    lengths = np.diff(offsets) + 1
    row = make_block_row(
        block["block"][0].as_py(), data=pack(symbols, lengths, in_target, *key_columns)
    )
    for name, size in zip(
        SIZE_COLUMNS,
        (in_target.sum(), lengths[in_target].sum(), len(lengths), lengths.sum()),
    ):
        row = row.append_column(name, [int(size)])
    return pa.Table.from_batches([row])

"""Per-document token counts, computed without materializing each document's token ids.

A tokenizer splits a text into pre-tokens, then splits each pre-token independently into subword pieces. A corpus has
far fewer distinct pre-tokens than tokens, so piece counts are computed once per distinct pre-token and joined to the
per-document pre-token frequencies. The most frequent pre-tokens would be hot keys in that join, so their piece counts
are broadcast and summed map-side. Only the remaining rare pre-tokens are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from topictide.llm.arrays import sum_segments, slice_text_batches
from topictide.llm.rows import (
    KEY_COLUMN_NAMES,
    KEY_SCHEMA,
    join_results,
    select_keyed_texts,
)
from topictide.llm.scratch import ScratchTable
from topictide.llm.tokenizer_files import (
    broadcast_sentencepiece_model,
    broadcast_tokenizer,
)
from topictide.llm.words import (
    EncodedWords,
    split_with_leading_spaces,
    split_at_token_boundaries,
)

BYTES_AT_ONCE = 2**23

# Each document has one row with a null pre-token, whose frequency is the total piece count of its frequent pre-tokens.
FREQUENCY_SCHEMA = f"{KEY_SCHEMA}, pre_token string, frequency bigint"


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, broadcast_bytes: int = 2**24
) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full text when encoded without adding special tokens.

    A ``.model`` file is loaded with ``sentencepiece``. Any other file is loaded with ``tokenizers``, which counts a
    special token appearing in the text as one token. Null and empty texts have 0 tokens, and duplicate rows each get
    the count for their own text. ``broadcast_bytes`` caps the pre-token broadcast and does not affect the result.
    """
    load_splitter = _broadcast_splitter(docs.sparkSession, tokenizer_path)
    texts = select_keyed_texts(docs)
    pre_token_stats = ScratchTable(piece_counts(texts, load_splitter)).rows
    is_frequent = F.col("tier") >= _find_min_broadcast_tier(
        pre_token_stats, broadcast_bytes
    )
    frequencies = _count_pre_tokens(
        texts,
        load_splitter,
        pre_token_stats.filter(is_frequent).select("pre_token", "pieces").toArrow(),
    )

    is_document = F.col("pre_token").isNull()
    salted_key = F.coalesce("pre_token", F.col("key_id").cast("string"))
    rare_piece_counts = pre_token_stats.filter(~is_frequent).select(
        F.col("pre_token").alias("rare"), "pieces"
    )
    total_tokens = F.sum(
        F.col("frequency") * F.when(is_document, 1).otherwise(F.col("pieces"))
    )
    token_counts = (
        frequencies.join(rare_piece_counts, salted_key == F.col("rare"), "left")
        .groupBy(*KEY_COLUMN_NAMES)
        .agg(
            F.call_function("div", total_tokens, F.count_if(is_document)).alias(
                "n_tokens"
            )
        )
    )
    return join_results(docs, token_counts)


def piece_counts(texts: DataFrame, load_splitter: Callable[[], Splitter]) -> DataFrame:
    """Return each distinct ``pre_token`` with its number of ``pieces`` and its log-scale frequency ``tier``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter = load_splitter()
        for batch in slice_text_batches(batches, BYTES_AT_ONCE):
            pre_tokens = splitter.pre_tokens(batch["text"])
            yield pa.record_batch(
                {
                    "pre_token": pre_tokens.distinct,
                    "occurrences": np.bincount(pre_tokens.codes),
                }
            )

    @F.arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        splitter = load_splitter()
        for pre_tokens in batches:
            yield pa.array(splitter.count_pieces(pre_tokens.to_pylist()), pa.int32())

    return (
        texts.select("text")
        .mapInArrow(count_occurrences, "pre_token string, occurrences bigint")
        .groupBy("pre_token")
        .agg(F.floor(4 * F.log2(F.sum("occurrences"))).alias("tier"))
        .withColumn("pieces", count_pieces("pre_token"))
    )


class TokenizerSplitter:
    """Exposes a tokenizer as two stages: pre-tokenization and subword encoding."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._added = {
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        }
        added_pattern = "|".join(
            map(re.escape, sorted(self._added, key=len, reverse=True))
        )
        self._around_added = re.compile(f"({added_pattern or '(?!)'})").split
        self._normalize = (
            tokenizer.normalizer.normalize_str
            if tokenizer.normalizer is not None
            else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str

    def pre_tokens(self, texts: pa.Array) -> EncodedWords:
        return split_at_token_boundaries(texts).split(self._split_chunk)

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        return list(
            map(
                len,
                self._tokenizer.encode_batch_fast(pre_tokens, add_special_tokens=False),
            )
        )

    def _split_chunk(self, chunk: str) -> list[str]:
        pre_tokens = []
        for part in self._around_added(chunk):
            if part in self._added:
                pre_tokens.append(part)
            else:
                normalized = self._normalize(part)
                pre_tokens += [
                    normalized[start:end]
                    for _, (start, end) in self._pre_tokenize(normalized)
                ]
        return pre_tokens


class SentencePieceSplitter:
    """Treats each word with its leading spaces as a pre-token. The model prepends one space to every text."""

    SPACE_SIGN = "\N{LOWER ONE EIGHTH BLOCK}"
    FIRST_WORD = "a"

    def __init__(self, model: SentencePieceProcessor):
        self._model = model

    def pre_tokens(self, texts: pa.Array) -> EncodedWords:
        return split_with_leading_spaces(
            pc.replace_substring(texts, self.SPACE_SIGN, " ")
        )

    def count_pieces(self, pre_tokens: list[str]) -> list[int]:
        """Count pieces per pre-token. A dummy prefix absorbs the model's leading space and is then subtracted."""
        prefix_ids, *encodings = self._model.encode(
            [self.FIRST_WORD + suffix for suffix in ("", *pre_tokens)], num_threads=1
        )
        return [len(ids) - len(prefix_ids) for ids in encodings]


Splitter = TokenizerSplitter | SentencePieceSplitter


def _broadcast_splitter(spark: SparkSession, path: str) -> Callable[[], Splitter]:
    if path.endswith(".model"):
        load_model = broadcast_sentencepiece_model(spark, path)
        return lambda: SentencePieceSplitter(load_model())
    load_tokenizer = broadcast_tokenizer(spark, path)
    return lambda: TokenizerSplitter(load_tokenizer())


def _find_min_broadcast_tier(pre_token_stats: DataFrame, max_bytes: int) -> float:
    """Return the lowest tier cutoff that fits in ``max_bytes``. Collects one row per tier, at most 256 in total."""
    tier_sizes = pre_token_stats.groupBy("tier").agg(
        F.sum(F.octet_length("pre_token") + 8).alias("size")
    )
    tiers = sorted(tier_sizes.collect(), reverse=True)
    cumulative_sizes = accumulate(row.size for row in tiers)
    return min(
        (row.tier for row, total in zip(tiers, cumulative_sizes) if total <= max_bytes),
        default=float("inf"),
    )


def _count_pre_tokens(
    texts: DataFrame,
    load_splitter: Callable[[], Splitter],
    frequent_piece_counts: pa.Table,
) -> DataFrame:
    lookup_broadcast = texts.sparkSession.sparkContext.broadcast(
        frequent_piece_counts.combine_chunks()
    )

    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        splitter = load_splitter()
        for batch in slice_text_batches(batches, BYTES_AT_ONCE):
            pre_tokens = splitter.pre_tokens(batch["text"])
            keys = batch.select(KEY_COLUMN_NAMES)
            lookup_indices = pc.index_in(
                pre_tokens.distinct, lookup_broadcast.value["pre_token"]
            )
            num_pieces = (
                lookup_broadcast.value["pieces"]
                .take(lookup_indices)
                .fill_null(-1)
                .to_numpy()[pre_tokens.codes]
            )
            frequent_totals = sum_segments(
                np.maximum(num_pieces, 0), pre_tokens.offsets
            )
            yield keys.append_column(
                "pre_token", pa.nulls(len(keys), pa.string())
            ).append_column("frequency", frequent_totals)

            rare_positions = np.flatnonzero(num_pieces < 0)
            text_indices = (
                np.searchsorted(pre_tokens.offsets, rare_positions, side="right") - 1
            )
            pairs, counts = np.unique(
                text_indices << 32 | pre_tokens.codes[rare_positions],
                return_counts=True,
            )
            rows = keys.take(pairs >> 32).append_column(
                "pre_token", pre_tokens.distinct.take(pairs & 0xFFFFFFFF)
            )
            yield rows.append_column("frequency", counts)

    return texts.mapInArrow(count_frequencies, FREQUENCY_SCHEMA)

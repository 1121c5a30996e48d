"""Byte-level BPE encoding and decoding using a token ranks file, without special tokens.

Neither operation needs a shuffle. Within a batch, each distinct pre-token is merged once.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.llm.arrays import to_binary_array, get_bytes_and_offsets, slice_by_size
from topictide.llm.merges import NO_RANK, PairMerger
from topictide.llm.rows import once, text_or_empty
from topictide.llm.tokenizer_files import ID_BYTES, ID_DTYPE, read_vocabulary_file
from topictide.llm.words import split_at_token_boundaries

# Byte-level pre-tokenization: contractions; letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ENCODE_BATCH_BYTES = 2**23
DECODE_BATCH_BYTES = 2**22


class BytePairCodec:
    """A BPE encoder and decoder loaded from a file with one Base64-encoded token and its rank per line."""

    def __init__(self, spark: SparkSession, ranks_path: str):
        lines = (
            line.split()
            for line in read_vocabulary_file(ranks_path).splitlines()
            if line
        )
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if sorted(ranks.values()) != list(range(len(ranks))) or any(
            bytes([byte]) not in ranks for byte in range(256)
        ):
            raise ValueError(
                f"{ranks_path} must rank all 256 bytes and number its tokens from 0 without gaps"
            )
        pairs = sorted(
            (ranks[token[:split_index]] << 32 | ranks[token[split_index:]], rank)
            for token, rank in ranks.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ranks and token[split_index:] in ranks
        )
        self._tokens = spark.sparkContext.broadcast(
            pa.array(sorted(ranks, key=ranks.get), pa.binary())
        )
        self._pairs = spark.sparkContext.broadcast(
            np.array(pairs, np.int64).reshape(-1, 2).T
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add ``token_ids``, packed as little-endian 32-bit integers. Null or empty text produces no tokens.

        Rows are encoded independently, so document ids and duplicate rows do not affect the result.
        """
        tokens = self._tokens
        pairs = self._pairs
        byte_ids = self._byte_ids

        def encode_texts(texts: pa.Array, merger: PairMerger) -> pa.Array:
            pre_tokens = split_at_token_boundaries(texts).split(
                regex.compile(SPLIT_PATTERN).findall
            )
            vocab_ids = (
                pc.index_in(pre_tokens.distinct.cast(pa.binary()), tokens.value)
                .fill_null(NO_RANK)
                .to_numpy()
            )
            data, offsets = get_bytes_and_offsets(pre_tokens.distinct)
            ids, offsets = merger.merge(byte_ids[data], offsets, vocab_ids)
            return to_binary_array(*pre_tokens.expand(ids.astype(ID_DTYPE), offsets))

        @F.arrow_udf("binary")
        def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            merger = PairMerger(*pairs.value)
            for texts in batches:
                yield from (
                    encode_texts(texts[chunk], merger)
                    for chunk in slice_by_size(texts, ENCODE_BATCH_BYTES)
                )

        return docs.withColumn("token_ids", once(encode_udf)(text_or_empty()))

    def decode(self, df: DataFrame) -> DataFrame:
        """Add ``decoded``, the bytes for ``token_ids``. Null decodes to empty bytes; an unknown id raises an error."""
        tokens = self._tokens

        def decode_ids(packed_ids: pa.Array) -> pa.Array:
            id_bytes, offsets = get_bytes_and_offsets(packed_ids)
            data, token_offsets = get_bytes_and_offsets(
                tokens.value.take(id_bytes.view(ID_DTYPE))
            )
            return to_binary_array(data, token_offsets[offsets // ID_BYTES])

        @F.arrow_udf("binary")
        def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for packed_ids in batches:
                yield from (
                    decode_ids(packed_ids[chunk])
                    for chunk in slice_by_size(packed_ids, DECODE_BATCH_BYTES)
                )

        return df.withColumn("decoded", decode_udf("token_ids"))

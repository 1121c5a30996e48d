"""Pack tokenized documents into fixed-length training sequences with little padding.

Only the histogram of piece lengths is collected to the driver. The packing plan built from it assigns a slot to the
n-th piece of each length. Pieces are numbered in parallel and then joined to their slots.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from topictide.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    slice_text_batches,
)
from topictide.llm.packing_plan import PackingPattern, plan_patterns
from topictide.llm.rows import nest_columns, unnest_columns, text_or_empty
from topictide.llm.scratch import ScratchTable
from topictide.llm.tokenizer_files import ID_BYTES, ID_DTYPE, broadcast_tokenizer
from topictide.llm.words import iter_word_batches, split_at_token_boundaries
from topictide.session import create_local_dataframe

WINDOW = 2048

# The planner evaluates window ** 2 / 12 combinations, so this limit bounds the plan and the broadcast built from it.
MAX_WINDOW = 8192

BYTES_AT_ONCE = 2**24
REMEMBERED_BYTES = 48 * 2**20
PIECES_PER_GROUP = 2**20

PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, token_ids binary"
)
SLOT_SCHEMA = "length bigint, first_piece bigint, last_piece bigint, copies bigint, first_sequence bigint, base bigint"


def pack_documents(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Return the pieces of all documents, each with its token IDs and its position in a packed sequence."""
    return place_pieces(split_into_pieces(docs, tokenizer_path, eos_id, window), window)


def split_into_pieces(
    docs: DataFrame, tokenizer_path: str, eos_id: int, window: int = WINDOW
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split every ``window`` tokens, leaving shorter documents whole.

    Each piece has a ``doc_id``, a ``start`` and ``length`` within the document's ``doc_tokens`` tokens, and
    ``token_ids`` stored as little-endian 32-bit integers. Null or empty text yields only ``eos_id``. Every row is
    treated as a document, including duplicates and rows with a null ID. Other columns are not read.
    """
    load_tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    # Workers reuse their copy of a broadcast value across tasks, so this acts as a per-worker cache of encoded chunks.
    worker_cache = docs.sparkSession.sparkContext.broadcast({})

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = _CachingEncoder(load_tokenizer(), worker_cache.value)
        for batch in slice_text_batches(batches, BYTES_AT_ONCE):
            ids, offsets = encoder.encode(batch["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            piece_offsets = lengths_to_offsets((doc_lengths + window - 1) // window)
            doc_indices = offsets_to_segment_ids(piece_offsets)
            starts = (np.arange(len(doc_indices)) - piece_offsets[doc_indices]) * window
            lengths = np.minimum(doc_lengths[doc_indices] - starts, window)
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
            }
            columns |= {
                "doc_tokens": doc_lengths[doc_indices],
                "token_ids": to_binary_array(ids, lengths_to_offsets(lengths)),
            }
            yield pa.record_batch(columns)

    return docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(tokenize_and_split, PIECE_SCHEMA)


def place_pieces(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length``. Both are zero-based and leave no gaps.

    Pieces of equal length are ordered by a row hash, so placement does not depend on input row order.
    """
    if not 1 <= window <= MAX_WINDOW:
        raise ValueError(f"the window must be 1 to {MAX_WINDOW} tokens")
    materialized = ScratchTable(pieces).rows
    length_bucket = F.when(
        F.col("length").between(1, window), F.col("length")
    ).otherwise(0)
    histogram = np.zeros(window + 1, np.int64)
    for length, count in materialized.groupBy(length_bucket).count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(f"{histogram[0]} pieces are not 1 to {window} tokens long")

    spark = pieces.sparkSession
    num_salts = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        int(histogram.max()) // PIECES_PER_GROUP,
    )
    placed = (
        _number_within_length(materialized, num_salts)
        .join(F.broadcast(_build_slots(spark, plan_patterns(histogram))), "length")
        .filter(F.col("piece").between(F.col("first_piece"), F.col("last_piece")))
    )
    index_in_slot = F.col("piece") - F.col("first_piece")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", index_in_slot, F.col("copies")
    )
    offset = F.col("base") + index_in_slot % F.col("copies") * F.col("length")
    return unnest_columns(placed, {"sequence_id": sequence_id, "offset": offset})


def assemble_sequences(
    placed: DataFrame, pad_id: int = 0, window: int = WINDOW
) -> DataFrame:
    """Return one row per sequence with its ``token_ids`` and the ``piece_lengths`` used to build attention masks.

    A sequence is padded to the window unless its length is a power of two.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "length", "token_ids"))
    ).alias("parts")
    sequences = placed.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts
    )
    ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded = F.rpad(
        ids, padded_length * ID_BYTES, F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    lengths = F.col("parts.length").alias("piece_lengths")
    return sequences.select(
        "sequence_id", "n_tokens", lengths, padded.alias("token_ids")
    )


def ids_checksum() -> Column:
    """Return the CRC-32 of a piece's token IDs, so a data loader can verify what it reads."""
    return F.crc32("token_ids")


class _CachingEncoder:
    """Tokenizer wrapper that encodes each distinct chunk once, as long as ``cache`` has capacity."""

    def __init__(self, tokenizer: Tokenizer, cache: dict[str, pa.Array]):
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        vocabulary = tokenizer.get_vocab()
        self._tokenizer, self._memory = tokenizer, cache
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        chunks = split_at_token_boundaries(texts)
        cached_chunks = self._memory.get("chunks", pa.array([], pa.string()))
        hits = pc.index_in(cached_chunks, chunks.distinct)
        cache_indices = np.full(len(chunks.distinct), -1)
        cache_indices[hits.drop_null().to_numpy()] = np.flatnonzero(hits.is_valid())

        misses = np.flatnonzero(cache_indices < 0)
        is_word = (
            np.asarray(
                pc.match_substring_regex(chunks.distinct.take(misses), r"^\s+\pL+$")
            )
            & self._ends_word.any()
        )
        words = chunks.distinct.take(misses[is_word])
        non_words = chunks.distinct.take(misses[~is_word])
        cache_indices[np.concatenate([misses[is_word], misses[~is_word]])] = len(
            cached_chunks
        ) + np.arange(len(misses))
        encoded = [
            *map(self._encode_words, iter_word_batches(words)),
            *map(self._encode_each, iter_word_batches(non_words)),
        ]
        ids = pa.concat_arrays(
            [self._memory.get("ids", pa.array([], pa.binary())), *encoded]
        )
        if (
            cached_chunks.nbytes + words.nbytes + non_words.nbytes + ids.nbytes
            <= REMEMBERED_BYTES
        ):
            self._memory.update(
                chunks=pa.concat_arrays([cached_chunks, words, non_words]), ids=ids
            )

        data, offsets = get_bytes_and_offsets(ids.take(cache_indices))
        return chunks.expand(data.view(ID_DTYPE), offsets // ID_BYTES)

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode the words as one string and split at end-of-word tokens, at half the cost of encoding each word."""
        ids = np.array(
            self._tokenizer.encode_batch_fast(
                ["".join(words)], add_special_tokens=False
            )[0].ids,
            ID_DTYPE,
        )
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        return (
            to_binary_array(ids, np.append(0, word_ends))
            if len(word_ends) == len(words)
            else self._encode_each(words)
        )

    def _encode_each(self, chunks: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(chunks, add_special_tokens=False)
        ids = pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        return to_binary_array(
            ids.flatten().to_numpy().astype(ID_DTYPE), ids.offsets.to_numpy()
        )


def _number_within_length(pieces: DataFrame, num_salts: int) -> DataFrame:
    """Number the pieces of each length from 0. Salting avoids skew when most pieces share one length."""
    salted = nest_columns(pieces, F.col("length"), F.xxhash64("*").alias("order"))
    salted = salted.withColumn("salt", F.pmod("order", F.lit(num_salts)))
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", preceding_count.alias("earlier"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("order")
    )
    return salted.join(salt_offsets, ["length", "salt"]).withColumn(
        "piece", F.col("earlier") + row_number - 1
    )


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build a lookup table with the piece number range and start position for each length in each pattern."""
    rows, assigned, first_sequence = [], Counter(), 0
    for repeats, contents in patterns:
        base_offset = 0
        for length, copies in contents:
            rows.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + repeats * copies - 1,
                    copies,
                    first_sequence,
                    base_offset,
                )
            )
            assigned[length] += repeats * copies
            base_offset += length * copies
        first_sequence += repeats
    return create_local_dataframe(spark, rows, SLOT_SCHEMA)

"""Utilities for locating trained tokenizer files and broadcasting them to executors."""

from __future__ import annotations

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Token ids are stored in the format training loaders expect: little-endian unsigned 32-bit integers in a binary value.
ID_DTYPE = "<u4"
ID_BYTES = 4

MAX_FILE_BYTES = 64 * 2**20

# Sample texts, split as the operators would split them, used to check that tokenization is context-independent.
PROBE_CHUNKS = ("It's", " one", ",", "  Two", ".", "\n\nthree", ".x", "\t4!", "\n")
PROBE_WORDS = ("One", "of", "the", "42,", "in", "a", "café.")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to ``name`` in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def read_vocabulary_file(path: str) -> bytes:
    """Read a local file after checking that it is small enough to broadcast."""
    if os.path.getsize(path) > MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    return Path(path).read_bytes()


def broadcast_tokenizer(spark: SparkSession, path: str) -> Callable[[], Tokenizer]:
    """Broadcast a ``tokenizers`` JSON file and return a loader that each task calls to get its own tokenizer.

    The operators tokenize each distinct word once, so tokenizers that depend on the surrounding words are rejected.
    """
    tokenizer_broadcast = spark.sparkContext.broadcast(read_vocabulary_file(path))

    def load_tokenizer() -> Tokenizer:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(tokenizer_broadcast.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    text_encoding, *chunk_encodings = load_tokenizer().encode_batch_fast(
        ["".join(PROBE_CHUNKS), *PROBE_CHUNKS], add_special_tokens=False
    )
    if text_encoding.ids != [
        token_id for encoding in chunk_encodings for token_id in encoding.ids
    ]:
        raise ValueError(f"the tokens of {path} depend on the words around them")
    return load_tokenizer


def broadcast_sentencepiece_model(
    spark: SparkSession, path: str
) -> Callable[[], SentencePieceProcessor]:
    """Broadcast a ``sentencepiece`` model file and return a loader for it.

    The model must encode words independently of their context and treat the first word like any other.
    """
    model_broadcast = spark.sparkContext.broadcast(read_vocabulary_file(path))

    def load_model() -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=model_broadcast.value)

    text_encoding, *word_encodings = load_model().encode(
        [" ".join(PROBE_WORDS), *PROBE_WORDS], num_threads=1
    )
    if text_encoding != [
        token_id for encoding in word_encodings for token_id in encoding
    ]:
        raise ValueError(f"the tokens of {path} depend on the words around them")
    return load_model

"""Utilities for splitting a batch of texts into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topictide.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
)

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_MARKER_BYTES = (0x80, 0x81, 0x9A, 0xC2)

PUNCTUATION = string.punctuation + "¡¿«»‘’‚“”„…–—"

# Number of strings converted to Python objects at a time.
STRING_BATCH_SIZE = 512


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words of a batch of texts: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def rewrite(self, transform_fn: Callable[[pa.Array], pa.Array]) -> EncodedWords:
        """Apply an element-wise transformation to the distinct words and re-encode the result."""
        rewritten = EncodedWords.of(transform_fn(self.distinct), self.offsets)
        return EncodedWords(
            rewritten.distinct, rewritten.codes[self.codes], self.offsets
        )

    def split(self, split_fn: Callable[[str], list[str]]) -> EncodedWords:
        """Split each chunk into pre-tokens. Most chunks are a single word and skip the call to ``split_fn``."""
        is_single_word = np.asarray(
            pc.match_substring_regex(self.distinct, r"^ ?\pL+$")
        )
        unsplit = pa.ListArray.from_arrays(
            np.arange(is_single_word.sum() + 1), self.distinct.filter(is_single_word)
        )
        split_batches = (
            [split_fn(chunk) for chunk in batch]
            for batch in iter_word_batches(self.distinct.filter(~is_single_word))
        )
        pre_token_lists = pa.concat_arrays(
            [unsplit, *(pa.array(batch, unsplit.type) for batch in split_batches)]
        )
        pre_token_lists = pre_token_lists.take(
            np.where(
                is_single_word,
                np.cumsum(is_single_word),
                len(unsplit) + np.cumsum(~is_single_word),
            )
            - 1
        )
        pre_tokens = EncodedWords.of(
            pre_token_lists.flatten(), pre_token_lists.offsets.to_numpy()
        )
        return EncodedWords(
            pre_tokens.distinct, *self.expand(pre_tokens.codes, pre_tokens.offsets)
        )

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand each distinct word's values to all its occurrences. Return the flat values and per-text offsets."""
        data, byte_offsets = get_bytes_and_offsets(
            to_binary_array(values, offsets).take(self.codes)
        )
        return data.view(values.dtype), byte_offsets[self.offsets] // values.itemsize


def iter_word_batches(words: pa.Array) -> Iterator[list[str]]:
    """Iterate over the words in small Python lists. Always yields at least one list, which may be empty."""
    return (
        words[start : start + STRING_BATCH_SIZE].to_pylist()
        for start in range(0, len(words) + 1, STRING_BATCH_SIZE)
    )


def split_on_whitespace(texts: pa.Array) -> EncodedWords:
    """Split texts on whitespace, dropping empty strings."""
    word_lists = pc.utf8_split_whitespace(texts)
    words = word_lists.flatten()
    is_non_empty = pc.binary_length(words).to_numpy() > 0
    return EncodedWords.of(
        words.filter(is_non_empty),
        lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()],
    )


def plain_form(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words), PUNCTUATION)


def split_at_token_boundaries(texts: pa.Array) -> EncodedWords:
    """Split texts losslessly at boundaries that byte-level and word-level tokenizers never merge across.

    Splits occur before ASCII whitespace that follows a visible character, and between a letter and a period or comma.
    """
    data, offsets = get_bytes_and_offsets(texts)
    candidates = np.flatnonzero(data <= ord("."))
    padded = np.pad(data, (2, 0))
    current_byte = data[candidates]
    prev_byte = padded[1:][candidates]
    prev2_byte = padded[candidates]
    after_unicode_space = (prev_byte > 127) & np.logical_or.reduce(
        [prev2_byte == marker for marker in UNICODE_SPACE_MARKER_BYTES]
    )
    # Lowercase letters a to z and ß to ÿ, excluding the division sign.
    after_letter = (prev_byte >= ord("a")) & (prev_byte <= ord("z")) | (
        prev2_byte == 0xC3
    ) & (prev_byte >= 0x9F) & (prev_byte != 0xB7)
    is_space_boundary = (
        ((current_byte == 32) | ((current_byte >= 9) & (current_byte <= 13)))
        & (prev_byte > 32)
        & ~after_unicode_space
    )
    is_punctuation_boundary = (
        (current_byte == ord(".")) | (current_byte == ord(","))
    ) & after_letter
    split_mask = np.zeros(len(data) + 1, bool)
    split_mask[candidates] = is_space_boundary | is_punctuation_boundary
    return _split_by_mask(split_mask, data, offsets)


def split_with_leading_spaces(texts: pa.Array) -> EncodedWords:
    """Prepend a space to each non-empty text, then split before every run of spaces."""
    data, offsets = get_bytes_and_offsets(
        pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise("", texts, " ")
        )
    )
    is_space = np.pad(data == ord(" "), 1)
    return _split_by_mask(is_space[1:] & ~is_space[:-1], data, offsets)


def _split_by_mask(
    split_mask: np.ndarray, data: np.ndarray, offsets: np.ndarray
) -> EncodedWords:
    """Split ``data`` at text boundaries and wherever ``split_mask``, of length ``len(data) + 1``, is set."""
    split_mask[offsets] = True
    boundaries = np.flatnonzero(split_mask)
    return EncodedWords.of(
        to_binary_array(data, boundaries).view(pa.string()),
        np.searchsorted(boundaries, offsets),
    )

"""Tokenization and whole-term matching."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token patterns for lowercased text. The default matches only a-z, 0-9 and _, so accented letters split tokens.
ASCII_TOKEN = r"\w+"
UNICODE_TOKEN = r"[\p{L}\p{M}\p{N}_]+"

NO_WORD_BEFORE = "(?<![A-Za-z0-9_])"
NO_WORD_AFTER = "(?![A-Za-z0-9_])"


def tokens(text: Column, pattern: str | Column = ASCII_TOKEN) -> Column:
    """Lowercase and tokenize text, preserving order and duplicates. Null text yields an empty array."""
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(pattern), 0)


def has_text(text: Column) -> Column:
    """Check that the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def escape_regex(literal: Column) -> Column:
    """Escape a string so that it matches literally in a regular expression."""
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")


def mark_boundaries(lowercase_text: Column) -> Column:
    """Insert boundary markers into lowercased text: S where a whole term may start and E where one may end.

    Marked text contains a marked term if and only if the term occurs with no ASCII letter, digit or underscore on
    either side. This avoids compiling a regular expression per term when the term varies by row.
    """
    return F.concat(
        F.lit("S"), F.regexp_replace(lowercase_text, r"\W", "E$0S"), F.lit("E")
    )


def contains_any_term(text: Column, terms: Sequence[str]) -> Column:
    """Check for a case-insensitive, whole-term match against a short list of terms. Empty terms are ignored."""
    patterns = [escape_regex(F.lit(term)) for term in terms if term]
    if not patterns:
        return F.lit(False)
    alternation = F.concat_ws("|", *patterns)
    return F.regexp_like(
        text,
        F.concat(
            F.lit(f"{NO_WORD_BEFORE}(?iu:"), alternation, F.lit(f"){NO_WORD_AFTER}")
        ),
    )

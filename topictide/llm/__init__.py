"""Operators that prepare a corpus of documents for training language models.

Documents are rows with an integer ``doc_id`` and a string ``text``. Unless an operator documents otherwise:

- Null text is treated as an empty string, and text is never truncated.
- Each input row produces one output row, including duplicates and rows with a null id.
- Other columns pass through unchanged, except that an output column replaces an input column of the same name.
- Empty input produces an empty DataFrame with the usual output schema.

Nothing else in the library depends on this package.
"""

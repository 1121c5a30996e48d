"""Lookup helpers that inline small tables into expressions and fall back to joins for large ones."""

from __future__ import annotations

import json
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType

from topictide.session import materialize

MAX_INLINE_ROWS = 20_000
MAX_BROADCAST_BYTES = 128 * 2**20
ROW_OVERHEAD_BYTES = 64

# IDs with the same RANGE_DIGITS-long prefix share a range, and a filter has at most MAX_RANGES ranges.
RANGE_DIGITS = 4
MAX_RANGES = 64

ROW_KEY = "_row"


def broadcast_if_small(
    table: DataFrame, text_col: Column | str, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a narrow table if its estimated size is within ``max_bytes``.

    ``text_col`` represents the variable-width part of each row. Larger tables fall back to a shuffle join, where
    adaptive query execution (AQE) splits skewed partitions.
    """
    size_bytes = (
        table.agg(F.sum(F.octet_length(text_col) + ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    return F.broadcast(table) if size_bytes <= max_bytes else table


def build_id_range_filter(df: DataFrame, id_col: str) -> Column:
    """Build a range predicate that covers all IDs in ``id_col`` and allows Parquet row group pruning.

    Feed IDs are mostly time-ordered, so looking up a batch's IDs can skip nearly all historical data.
    If the IDs need more than ``MAX_RANGES`` ranges, the predicate matches every row.
    """
    ranges = (
        df.groupBy(F.substring(id_col, 1, RANGE_DIGITS))
        .agg(F.min(id_col), F.max(id_col))
        .take(MAX_RANGES + 1)
    )
    if len(ranges) > MAX_RANGES:
        return F.lit(True)
    return reduce(
        or_,
        [F.col(id_col).between(min_id, max_id) for _, min_id, max_id in ranges],
        F.lit(False),
    )


def with_row_key(df: DataFrame) -> DataFrame:
    """Add a unique surrogate key to every row, including duplicates, and materialize so retries cannot change it."""
    return materialize(df.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def look_up_by_join(
    keyed_df: DataFrame, words: Column, entries: DataFrame, output_col: str
) -> DataFrame:
    """Add array ``output_col`` with each word's ``entry``, or null if unmatched, from a lookup table of any size.

    ``keyed_df`` must come from :func:`with_row_key` and ``entries`` must have one row per ``word``. Each aggregation
    group holds the words of a single text, and AQE handles join skew from frequent words.
    """
    lookup_results = (
        keyed_df.select(ROW_KEY, F.posexplode(words).alias("place", "word"))
        .join(entries, "word", "left")
        .groupBy(ROW_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "entry")))["entry"].alias(
                output_col
            )
        )
    )
    return keyed_df.join(lookup_results, ROW_KEY, "left").withColumn(
        output_col, F.coalesce(output_col, F.array())
    )


class WordLookupTable:
    """A lookup table keyed by ``word``, applied to every word of every text.

    Tables with up to ``inline_rows`` rows are inlined into the expression, which avoids a shuffle and supports
    streaming input. Larger tables are joined, which requires a batch DataFrame or a micro-batch.
    """

    def __init__(self, table: DataFrame, inline_rows: int = MAX_INLINE_ROWS):
        self.table = table.filter(F.col("word").isNotNull())
        self.inline_rows = inline_rows

    def look_up(self, df: DataFrame, words_col: str, output_col: str) -> DataFrame:
        """Add array ``output_col`` with a struct of the table's non-key columns for each word, or null if unmatched."""
        if self._inline is None:
            return look_up_by_join(
                with_row_key(df), F.col(words_col), self._saved_entries, output_col
            ).drop(ROW_KEY)
        # Spark map lookups are linear scans, so hash the words into buckets of about one entry each.
        buckets = [{} for _ in range(len(self._inline) + 1)]
        for row in self._inline:
            buckets[row.hash % len(buckets)][row.word] = row.entry.asDict()
        schema = ArrayType(
            MapType(StringType(), self._entries.schema["entry"].dataType)
        )
        hash_table = F.from_json(F.lit(json.dumps(buckets)), schema)
        num_buckets = F.lit(len(buckets))
        return df.withColumn(
            output_col,
            F.transform(
                words_col,
                lambda word: F.get(hash_table, F.pmod(F.hash(word), num_buckets))[word],
            ),
        )

    def drop_listed(self, df: DataFrame, words_col: str) -> DataFrame:
        """Remove words found in the lookup table from the ``words_col`` array, preserving order and duplicates."""
        return self._sift(df, words_col, keep_listed=False)

    def keep_listed(self, df: DataFrame, words_col: str) -> DataFrame:
        """Filter the ``words_col`` array to words found in the lookup table."""
        return self._sift(df, words_col, keep_listed=True)

    def _sift(self, df: DataFrame, words_col: str, keep_listed: bool) -> DataFrame:
        if self._inline is None:
            filtered_words = F.filter(
                words_col, lambda _, i: F.get("_listed", i).isNotNull() == keep_listed
            )
            return (
                self.look_up(df, words_col, "_listed")
                .withColumn(words_col, filtered_words)
                .drop("_listed")
            )
        # Column.isin would cost several JVM calls per word. Hexadecimal literals need no escaping.
        word_literals = ", ".join(
            f"string(X'{row.word.encode().hex()}')" for row in self._inline
        )
        is_listed = f"word IN ({word_literals})" if word_literals else "false"
        return df.withColumn(
            words_col,
            F.expr(f"filter(`{words_col}`, word -> ({is_listed}) = {keep_listed})"),
        )

    @cached_property
    def _entries(self) -> DataFrame:
        fields = [name for name in self.table.columns if name != "word"] or [
            F.lit(True).alias("listed")
        ]
        return self.table.select("word", F.struct(*fields).alias("entry"))

    @cached_property
    def _saved_entries(self) -> DataFrame:
        return materialize(self._entries.dropDuplicates(["word"]))

    @cached_property
    def _inline(self) -> list[Row] | None:
        """All rows of the table, or None if there are more than ``inline_rows``."""
        rows = self._entries.withColumn("hash", F.hash("word")).take(
            self.inline_rows + 1
        )
        return rows if len(rows) <= self.inline_rows else None

"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.helpers import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for intermediate columns.
INTERNAL_COLUMN_NAMES = (
    "row",
    "result",
    "key_id",
    "key_hash",
    "block",
    "data",
    "shard",
    "count",
    "features",
    "a.b",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\n\r\x0b\x0c ",
    "a",
    "It's  two\n\n lines,\u00a0 they'll say.  ",
    "Straße ÉTÉ İstanbul ΟΔΟΣ e\u0301 日本語のテキスト 👩\u200d👩\u200d👧 \u2003 \u0085 \x1c\x00",
    "one <|endoftext|> two<|endoftext|><|startoftext|>  <|ENDOFTEXT|>.",
    "1234567890 3.14,x.y,, !!!???",
)


def prose(
    seed: int, words: int, syllables: str = "ka lo mi ne su ta ri vo é ün"
) -> str:
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, list(rows), DOCUMENT_SCHEMA)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, null and boundary IDs, duplicate rows and an ID with two texts."""
    return [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2**63 - 1, prose(1, 40_000)),
        (-(2**63), prose(2, 60)),
        (None, prose(3, 60)),
        (None, prose(4, 60)),
        (None, None),
        *[(2000, prose(5, 60))] * 3,
        (2000, prose(6, 60)),
    ]


def with_conflicting_columns(docs: DataFrame, *output_columns: str) -> DataFrame:
    return docs.withColumns(
        {name: F.lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_columns)}
    )


def assert_rows_preserved(output_rows: list[dict], input_rows: list[tuple]) -> None:
    """Assert that each input row is output exactly once, with its conflicting columns unchanged."""
    assert sorted(
        ((row["doc_id"], row["text"]) for row in output_rows), key=repr
    ) == sorted(input_rows, key=repr)
    assert all(
        row[name] == "mine" for row in output_rows for name in INTERNAL_COLUMN_NAMES
    )


def assert_pieces_contiguous(pieces: list[dict], window: int) -> None:
    """Assert that each sequence's pieces are contiguous from offset 0 and fit in the context window."""
    sequence_lengths: dict[int, int] = {}
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths.get(piece["sequence_id"], 0)
        sequence_lengths[piece["sequence_id"]] = piece["offset"] + piece["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= window
    )

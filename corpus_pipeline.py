"""Turn raw documents into packed training sequences: filter toxic content, deduplicate, pseudonymize and pack.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns. Null texts, null IDs, duplicate rows and empty tables are handled as documented by
each stage's operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.llm import plans
from topictide.llm.packing import ids_checksum, pack_documents
from topictide.llm.pseudonyms import pseudonymize
from topictide.llm.repeats import remove_repeats
from topictide.llm.rows import nest_columns, unnest_columns
from topictide.llm.scratch import ScratchTable
from topictide.llm.simhash import drop_near_duplicates
from topictide.llm.tokenizer_files import resolve_tokenizer_path
from topictide.llm.toxicity import fit_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labels in ``sf_dir`` and drop documents with a probability above 0.5."""
    return fit_toxicity(docs, plans.read_training_labels(spark, sf_dir)).drop_toxic(
        docs
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest ID in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every duplicated substring of at least 200 bytes. Drop a document only if this removes all its text."""
    nested_df = nest_columns(docs, F.col("doc_id"), F.col("text"))
    deduped_df = remove_repeats(
        nested_df.withColumn("row", F.col("row").withField("text", F.lit(""))),
        length=200,
    )
    is_unchanged = F.size("removed_spans") == 0
    row = F.col("row").withField(
        "text", F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text"))
    )
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("kept_text")),
        )
    return unnest_columns(
        deduped_df.filter(is_unchanged | (F.col("kept_text") != "")).select(
            row.alias("row")
        ),
        {},
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII (numeric identifiers, dates and email addresses) with length-preserving pseudonyms."""
    pseudonymized_df = pseudonymize(
        nest_columns(docs, F.col("text")), plans.get_pseudonym_key(spark)
    )
    return unnest_columns(
        pseudonymized_df.select(
            F.col("row").withField("text", F.col("text")).alias("row")
        ),
        {},
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece with its token IDs and position."""
    pieces_df = pack_documents(
        docs, resolve_tokenizer_path(plans.PACKING_TOKENIZER), plans.END_OF_DOCUMENT
    )
    return pieces_df.withColumn("ids_crc32", ids_checksum()).select(
        *plans.PIECE_COLUMNS, "token_ids"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each output is kept as Parquet until the next stage finishes."""
    docs = plans.read_table(spark, sf_dir, "documents")
    previous_output = None
    for _, stage in STAGES:
        stage_output = ScratchTable(stage(spark, docs, sf_dir))
        if previous_output:
            previous_output.discard()
        docs = stage_output.rows
        previous_output = stage_output
    return docs

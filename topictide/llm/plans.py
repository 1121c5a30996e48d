"""Predefined pipelines that run the corpus operators on a data directory. Each returns a compact row-level report."""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topictide.llm.bpe import BytePairCodec
from topictide.llm.cross_entropy import with_cross_entropy_difference
from topictide.llm.packing import split_into_pieces, ids_checksum, place_pieces
from topictide.llm.pseudonyms import pseudonymize
from topictide.llm.repeats import remove_repeats
from topictide.llm.rows import text_or_empty
from topictide.llm.search import quantize, top_k
from topictide.llm.simhash import find_near_duplicate_groups
from topictide.llm.token_counts import with_token_counts
from topictide.llm.tokenizer_files import ID_BYTES, resolve_tokenizer_path
from topictide.llm.toxicity import THRESHOLD, fit_toxicity
from topictide.operators.lookup import broadcast_if_small

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
ENCODING_RANKS = "byte_bpe_multi_50k.tiktoken"

END_OF_DOCUMENT = 1
TOKEN_LIMIT = 512
PIECE_COLUMNS = (
    "doc_id",
    "start",
    "length",
    "ids_crc32",
    "doc_tokens",
    "sequence_id",
    "offset",
)

# Spark redacts settings with "secret" in their name from its logs.
SECRET_CONFIG_KEY = "spark.topictide.pseudonymSecret"
TRIAL_KEY = "public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for the 20% of document IDs whose labels are held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(SECRET_CONFIG_KEY, None)
    if not key:
        warnings.warn(
            f"{SECRET_CONFIG_KEY} is not set, so anyone can undo these pseudonyms",
            stacklevel=2,
        )
    return key or TRIAL_KEY


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed 2,048-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    pieces = split_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_OF_DOCUMENT
    )
    return place_pieces(
        pieces.withColumn("ids_crc32", ids_checksum()).drop("token_ids")
    ).select(*PIECE_COLUMNS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 512 tokens."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _text_bytes()
    )
    counted = with_token_counts(docs, resolve_tokenizer_path(COUNTING_TOKENIZER))
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the personal identifiers, dates and email addresses in each document."""
    return pseudonymize(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_pseudonym_key(spark),
    )


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SHA-256 digests of each document's token IDs and of the bytes they decode to."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(ENCODING_RANKS))
    return codec.decode(codec.encode(read_table(spark, data_dir, "documents"))).select(
        "doc_id",
        (F.octet_length("token_ids") / ID_BYTES).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity using a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = fit_toxicity(docs, read_training_labels(spark, data_dir)).score(docs)
    predicted = (F.col("toxicity") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        predicted,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte substring that is duplicated in the corpus and return per-document removal statistics."""
    removed_bytes = F.aggregate(
        "removed_spans",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span.end - span.start,
    )
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        _text_bytes(),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its group, linking pairs within Hamming distance 2."""
    groups = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbors by inner product for every hundredth embedding, excluding the query itself."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % 100 == 0), vectors, k=10)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)::BIGINT) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id,
        max(coalesce(list_sum(list_transform(list_zip(q.vector, c.vector), lambda p: p[1] * p[2])), 0))::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
    GROUP BY q.vec_id, c.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""


def quality_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how much better a model of the high-quality documents predicts each document than a full-corpus model."""
    high_quality_ids = (
        read_table(spark, data_dir, "labels")
        .filter(F.col("quality") == 1)
        .select("doc_id")
        .distinct()
    )
    quality_flags = broadcast_if_small(
        high_quality_ids.withColumn("good", F.lit(True)), F.lit("")
    )
    docs = (
        read_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .join(quality_flags, "doc_id", "left")
    )
    return with_cross_entropy_difference(docs, F.col("good")).drop("text", "good")


def _text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")

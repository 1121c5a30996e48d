"""Shared query plan inputs and their DuckDB SQL equivalents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topictide.functions.clock import parse_epoch_ms, utc_day
from topictide.functions.text import has_text
from topictide.operators.documents import latest_documents
from topictide.operators.messages import filter_valid_rows, decode_weights
from topictide.sources.archive import RawArchive
from topictide.sources.tables import Tables


def filter_posts_with_text(posts: DataFrame) -> DataFrame:
    """Return posts with non-empty text."""
    return posts.filter(has_text(F.col("text")))


def filter_posts_with_text_and_time(posts: DataFrame) -> DataFrame:
    """Keep posts with text and a valid ``timestamp_ms``, parsing it as a number and adding ``event_day``."""
    parsed_df = filter_posts_with_text(posts).withColumn(
        "timestamp_ms", parse_epoch_ms(F.col("timestamp_ms"))
    )
    return parsed_df.filter(F.col("timestamp_ms").isNotNull()).withColumn(
        "event_day", utc_day(F.col("timestamp_ms"))
    )


def with_arrival_day(df: DataFrame) -> DataFrame:
    """Add ``arrival_day``, the UTC date of ``received_at``."""
    return df.withColumn("arrival_day", utc_day(F.unix_millis("received_at")))


def decode_valid_weights(messages: DataFrame) -> DataFrame:
    """Decode topic weight messages and return the valid rows."""
    return filter_valid_rows(decode_weights(messages)).drop("payload")


def get_latest_documents(tables: Tables) -> DataFrame:
    """Return the latest record for each scored post."""
    return latest_documents(tables.read("scored_posts"))


def build_feed_archive(tables: Tables, path: str) -> RawArchive:
    """Write the feed messages to a raw archive at ``path`` and return the archive."""
    archive = RawArchive(tables.spark, path)
    archive.publish(tables.source("feed_messages", spread=False).read())
    return archive


def sql_hour(epoch_ms: str) -> str:
    return f"epoch_ms({epoch_ms} // 3600000 * 3600000)"


def sql_day(epoch_ms: str) -> str:
    return f"CAST(epoch_ms({epoch_ms}) AS DATE)"


def sql_json(field: str, *json_types: str) -> str:
    """Build SQL that extracts a top-level field of ``j`` as text, or NULL if its type is not in ``json_types``."""
    return f"CASE WHEN json_type(j, '$.{field}') IN ({', '.join(map(repr, json_types))}) THEN j ->> '$.{field}' END"


def sql_digits(field: str, quantifier: str) -> str:
    """Build SQL that extracts a digits-only top-level field, quoted or unquoted, as text.

    ``quantifier`` is the regex quantifier for the allowed number of digits. Non-matching values become NULL.
    """
    return f"nullif(regexp_extract({sql_json(field, 'VARCHAR', 'UBIGINT', 'BIGINT')}, '^[0-9]{quantifier}$'), '')"


def sql_objects(table: str) -> str:
    """Build a subquery that adds column ``j``: the payload if it is a JSON object, otherwise NULL."""
    return f"""(
        SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS j
        FROM {table})"""


ARRIVAL_MS = "(epoch_us(received_at) // 1000)"
TOKENS = "regexp_extract_all(lower(text), '[a-z0-9_]+')"
STOP_WORDS = r"""(
    SELECT unnest(string_split(lower(regexp_replace(line_text, '^\s+|\s+$', '', 'g')), ',')) FROM stop_word_lines)"""


def sql_tokens(relation: str) -> str:
    """Build a subquery that explodes ``text`` into tokens (``word``) with zero-based positions (``place``)."""
    return f"""(
        SELECT * EXCLUDE (tokens), unnest(tokens) AS word, unnest(range(len(tokens))) AS place
        FROM (SELECT *, {TOKENS} AS tokens FROM {relation}))"""


def sql_words(relation: str) -> str:
    """Build the :func:`sql_tokens` subquery with stop words removed."""
    return f"(SELECT * FROM {sql_tokens(relation)} WHERE word NOT IN {STOP_WORDS})"


TIMED_POSTS = f"""(
    SELECT *, {sql_day("event_ms")} AS event_day
    FROM (SELECT *, TRY_CAST(timestamp_ms AS BIGINT) AS event_ms FROM posts
          WHERE text <> '' AND regexp_full_match(timestamp_ms, '[0-9]{{1,13}}')))"""

DECODED_FEED = f"""(
    SELECT *, CASE WHEN j IS NULL THEN 'bad_json'
                   WHEN NOT list_contains(json_keys(j), 'text') THEN 'no_text'
                   WHEN TRY_CAST(id_str AS BIGINT) IS NULL THEN 'bad_id'
                   WHEN timestamp_ms IS NULL THEN 'bad_time'
                   WHEN coalesce(text, '') = '' THEN 'empty_text' END AS reason
    FROM (SELECT *, {sql_digits("id_str", "+")} AS id_str, {sql_json("text", "VARCHAR")} AS text,
                 CAST({sql_digits("timestamp_ms", "{1,13}")} AS BIGINT) AS timestamp_ms
          FROM {sql_objects("feed_messages")}))"""

VALID_POSTS = f"(SELECT * FROM {DECODED_FEED} WHERE reason IS NULL)"

VALID_WEIGHTS = f"""(
    SELECT *, {sql_hour("timestamp_ms")} AS hour_start, ({ARRIVAL_MS} // 10000 + 1) * 10000 AS batch_end_ms
    FROM (SELECT msg_id, received_at, {sql_json("id_str", "VARCHAR")} AS id_str,
                 CAST({sql_digits("timestamp_ms", "{1,13}")} AS BIGINT) AS timestamp_ms,
                 {sql_json("key", "VARCHAR")} AS topic,
                 CAST({sql_json("value", "DOUBLE", "UBIGINT", "BIGINT")} AS DOUBLE) AS weight
          FROM {sql_objects("weight_messages")})
    WHERE timestamp_ms IS NOT NULL AND topic IS NOT NULL AND weight IS NOT NULL)"""

DOCUMENTS = f"""(
    SELECT *, {sql_hour("timestamp_ms")} AS hour_start, {sql_day("timestamp_ms")} AS event_day,
           user_info['screen_name'] AS screen_name, user_info['time_zone'] AS time_zone,
           sentiment['polarity'] AS polarity, sentiment['subjectivity'] AS subjectivity
    FROM scored_posts
    QUALIFY row_number() OVER (PARTITION BY id_str ORDER BY written_at DESC, write_id DESC) = 1)"""

PUBLISHED_TERMS = """(
    SELECT * FROM model_terms
    WHERE model_version IN (SELECT model_version FROM model_versions WHERE published_at IS NOT NULL))"""

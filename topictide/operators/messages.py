"""Decoding and encoding of the three JSON message types: posts, topic weights and count signals.

Decoders never raise on a malformed payload. Each ``decode_*`` function preserves all input rows and columns, and adds
the decoded fields and a rejection ``reason`` that is null for valid messages. All support batch and streaming input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topictide.functions.arrays import bind
from topictide.functions.clock import hour_start, parse_epoch_ms
from topictide.functions.json_values import (
    as_string,
    parse_digits_as_long,
    encode_object,
    parse_wrapped,
    unwrap_object,
)
from topictide.functions.text import has_text

SIGNAL_FIELD = "number_of_tweets"
MAX_TOTAL_DIGITS = 18


def extract_json(
    messages: DataFrame, schema: str, lenient: str | None = None, **columns: Column
) -> DataFrame:
    """Parse the payload's top-level ``schema`` fields into a ``json`` struct and add the ``columns`` derived from it.

    ``json`` is null unless the payload is exactly one well-formed object. ``lenient`` declares one extra field,
    which becomes null on a type mismatch instead of invalidating the record.
    """
    payload = F.col("payload")
    parsed = unwrap_object(F.col("json"))
    if lenient:
        # A type mismatch fails the parse just like malformed JSON. Reparse only those rare rows, without the field.
        field_name, field_type = lenient.split(" ", 1)
        null_value = F.lit(None).cast(field_type)
        reparsed = bind(
            parse_wrapped(payload, schema),
            lambda wrapped: unwrap_object(wrapped).withField(field_name, null_value),
        )
        parsed = F.coalesce(parsed, reparsed)
        schema = f"{schema}, {lenient}"
    extracted = F.struct(*[column.alias(name) for name, column in columns.items()])
    # The generator blocks predicate pushdown, so a payload is parsed once instead of once per filtered field.
    return (
        messages.withColumn("json", parse_wrapped(payload, schema))
        .withColumn("json", parsed)
        .select(*messages.columns, F.inline(F.array(extracted)))
    )


def first_rejection_reason(**checks: Column) -> Column:
    """Return the name of the first rejection condition that is true, or null if none is."""
    return F.coalesce(
        *[F.when(failed, F.lit(reason)) for reason, failed in checks.items()]
    )


def filter_valid_rows(decoded: DataFrame) -> DataFrame:
    """Return the valid rows of a decoder's output."""
    return decoded.filter(F.col("reason").isNull()).drop("reason")


def filter_rejected_rows(decoded: DataFrame) -> DataFrame:
    """Return the rejected rows of a decoder's output in the quarantine table's schema."""
    return decoded.filter(F.col("reason").isNotNull()).select(
        "msg_id", "received_at", "reason", "payload"
    )


def drop_valid_payloads(decoded: DataFrame) -> DataFrame:
    """Null out the payload of valid rows to reduce downstream data volume. Only the quarantine table needs it."""
    return decoded.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def decode_posts(messages: DataFrame) -> DataFrame:
    """Decode raw feed messages. A valid post has a 64-bit ID, a timestamp and non-empty text."""
    posts = extract_json(
        messages,
        "id_str string, text variant, timestamp_ms string, created_at string",
        lenient="user struct<screen_name: string, time_zone: string>",
        id_str=F.col("json.id_str"),
        text=as_string(F.col("json.text")),
        timestamp_ms=parse_epoch_ms(F.col("json.timestamp_ms")),
        created_at=F.col("json.created_at"),
        screen_name=F.col("json.user.screen_name"),
        time_zone=F.col("json.user.time_zone"),
        reason=_post_rejection_reason(),
    )
    field_error = first_rejection_reason(
        bad_time=F.col("timestamp_ms").isNull(), empty_text=~has_text(F.col("text"))
    )
    return posts.withColumn("reason", F.coalesce("reason", field_error))


def decode_corpus(messages: DataFrame) -> DataFrame:
    """Decode archived lines for training, which needs only a numeric ``post_id`` and a ``text``."""
    documents = extract_json(
        messages,
        "id_str string, text variant",
        post_id=parse_digits_as_long(F.col("json.id_str")),
        text=as_string(F.col("json.text")),
        reason=_post_rejection_reason(),
    )
    return documents.withColumn(
        "reason",
        F.coalesce(
            "reason", first_rejection_reason(empty_text=~has_text(F.col("text")))
        ),
    )


def decode_weights(messages: DataFrame) -> DataFrame:
    """Decode topic weights. A valid message has a timestamp, a ``topic`` and a numeric ``weight``; the ID is optional."""
    weights = extract_json(
        messages,
        "id_str variant, timestamp_ms string, key variant",
        lenient="value double",
        id_str=F.col("json.id_str"),
        timestamp_ms=parse_epoch_ms(F.col("json.timestamp_ms")),
        topic=as_string(F.col("json.key")),
        weight=F.col("json.value"),
        reason=first_rejection_reason(bad_json=F.col("json").isNull()),
    )
    field_error = first_rejection_reason(
        bad_time=F.col("timestamp_ms").isNull(),
        bad_topic=F.col("topic").isNull(),
        bad_value=F.col("weight").isNull(),
    )
    return weights.withColumns(
        {
            "id_str": as_string(F.col("id_str")),
            "hour_start": hour_start(F.col("timestamp_ms")),
            "reason": F.coalesce("reason", field_error),
        }
    )


def decode_signals(messages: DataFrame) -> DataFrame:
    """Decode count signals. A valid signal has a ``total`` of 1 to 18 digits."""
    total = parse_digits_as_long(F.col("json")[SIGNAL_FIELD], MAX_TOTAL_DIGITS)
    reason = first_rejection_reason(
        bad_json=F.col("json").isNull(), bad_total=total.isNull()
    )
    return extract_json(messages, f"{SIGNAL_FIELD} string", total=total, reason=reason)


def encode_posts(posts: DataFrame) -> DataFrame:
    """Encode post deliveries as raw feed messages, preserving their delivery IDs and arrival times."""
    payload = encode_object(
        "id_str",
        "text",
        "timestamp_ms",
        "created_at",
        "lang",
        F.col("user_info").alias("user"),
    )
    return posts.select(
        F.col("delivery_id").alias("msg_id"), "received_at", payload.alias("payload")
    )


def encode_weights(writes: DataFrame) -> DataFrame:
    """Encode each enriched post as one message per topic distribution entry, including zero and null weights."""
    exploded = writes.select(
        "write_id",
        "written_at",
        "id_str",
        "timestamp_ms",
        F.explode("topic_distribution"),
    )
    return exploded.select(
        F.col("write_id").alias("msg_id"),
        F.col("written_at").alias("received_at"),
        encode_object("id_str", "timestamp_ms", "key", "value").alias("payload"),
    )


def _post_rejection_reason() -> Column:
    return first_rejection_reason(
        bad_json=F.col("json").isNull(),
        no_text=F.col("json.text").isNull(),
        bad_id=parse_digits_as_long(F.col("json.id_str")).isNull(),
    )

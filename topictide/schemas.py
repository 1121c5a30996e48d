"""Explicit schemas for job inputs and outputs. Schemas are never inferred from files."""

# A raw broker message. msg_id breaks ties between messages with the same arrival time.
MESSAGES = "msg_id bigint, received_at timestamp, payload string"

# Cumulative message counts from multiple runs of the streaming layer. Each run starts at zero.
COUNT_SIGNALS = "signal_id bigint, run_id bigint, received_at timestamp, payload string"

# Decoded posts before validation, one row per delivery.
POSTS = (
    "delivery_id bigint, received_at timestamp, id_str string, text string, timestamp_ms string, "
    "created_at string, user_id bigint, user_info struct<screen_name: string, time_zone: string>, lang string"
)

# Document store writes. For each id_str, the row with the highest (written_at, write_id) is the current document.
DOCUMENT_WRITES = (
    "write_id bigint, written_at timestamp, id_str string, text string, timestamp_ms bigint, created_at string, "
    "user_info map<string, string>, sentiment map<string, double>, topic_distribution map<string, double>, "
    "model_version bigint"
)

QUARANTINE = "msg_id bigint, received_at timestamp, reason string, payload string"

# A version with a null published_at was never fully saved. The columns after topic_count are optional.
MODEL_VERSIONS = (
    "model_version bigint, published_at timestamp, topic_count int, "
    "token_pattern string, iterations int, log_likelihood double, cause string"
)

# weights holds the term's unnormalized weights, indexed by topic.
MODEL_TERMS = "model_version bigint, term_index int, term string, weights array<double>"

MODEL_STOP_WORDS = "model_version bigint, word string"

# A word with a polarity is scored. A word with an intensity scales the scores of the next word.
SENTIMENT_LEXICON = (
    "word string, polarity double, subjectivity double, intensity double"
)

STOP_WORD_LINES = "list_name string, line_text string"

# A null lang matches any language.
TRACK_TERMS = "term string, lang string"

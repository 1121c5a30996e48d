"""Generate a small edge-case dataset. All posts, accounts and malformed messages are synthetic."""

from __future__ import annotations

import datetime as dt
import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

HOUR_MS = 3_600_000
START_MS = 1_714_953_600_000
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MESSAGE_ARROW_SCHEMA = pa.schema(
    [("msg_id", pa.int64()), ("received_at", TIMESTAMP_TYPE), ("payload", pa.string())]
)
SCORES = pa.map_(pa.string(), pa.float64())

TOPIC_TEXTS = (
    "tyre pit stop strategy",
    "engine power fuel turbo",
    "podium trophy champion anthem",
)
SENTIMENT_PHRASES = (
    "good",
    "very good",
    "not very good",
    "never super bad",
    "good but awful",
    "no, great!",
    "very very odd",
    "",
)
TAGS = (
    "#F1",
    "#f10",
    "go#f1",
    "(#f1)",
    "p1+ v6x0",
    "red  flag",
    "Red Flag",
    "CAFÉ",
    "ГОНКА",
    "a\\Eb",
    "#f1_",
    "#f1é",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    "  ",
    "the and of",
    "!!!",
    "naïve 日本語 🏁",
    'say "hi"\r\nback\\slash\ttab',
    "pit tyre " * 1_500,
)

MALFORMED_POSTS = (
    None,
    "",
    " ",
    "null",
    "420",
    '"text"',
    "<html>gateway timeout</html>",
    '[{"id_str": "1", "text": "#f1", "timestamp_ms": "1", "lang": "en"}]',
    '{"id_str": "1", "text": "#f1", "timestamp_ms": "1", "lang": "en"',
    '{"id_str": "1", "text": "#f1", "timestamp_ms": "1", "lang": "en"} trailing',
    '{"id_str": "1", "text": "#f1", "timestamp_ms": "1", "lang": "en"},{"text": "#f1"}',
    "{'id_str': '1', 'text': '#f1', 'timestamp_ms': '1', 'lang': 'en'}",
    '{"delete": {"text": "#f1", "lang": "en", "id_str": "1"}}',
    "{}",
)
EDGE_CASE_POST_FIELDS = (
    {"id_str": 9_007_199_254_740_993},
    {"id_str": "9223372036854775807"},
    {"id_str": "9223372036854775808"},
    {"id_str": "007"},
    {"id_str": "-7"},
    {"id_str": " 7"},
    {"id_str": "7\n"},
    {"id_str": 7.0},
    {"id_str": "٧"},
    {"id_str": None},
    {"timestamp_ms": START_MS + 5},
    {"timestamp_ms": "0"},
    {"timestamp_ms": "9999999999999"},
    {"timestamp_ms": "10000000000000"},
    {"timestamp_ms": 1.7e12},
    {"timestamp_ms": ""},
    {"text": 12},
    {"text": ["#f1"]},
    {"user": None},
    {"user": "nobody"},
    {"user": {}},
    {"created_at": None},
    {"lang": ["en"]},
)
EDGE_CASE_WEIGHT_FIELDS = (
    {"value": "0.5"},
    {"value": "NaN"},
    {"value": True},
    {"value": None},
    {"value": [0.5]},
    {"value": 1},
    {"value": 1e-7},
    {"key": 3},
    {"key": None},
    {"key": ""},
    {"key": "Topic 0"},
    {"id_str": None},
    {"id_str": None},
    {"id_str": 5},
    {"timestamp_ms": str(START_MS)},
    {"timestamp_ms": -5},
    {"timestamp_ms": "soon"},
)
EDGE_CASE_DISTRIBUTIONS = (
    None,
    {},
    {"topic_0": None, "topic_1": 0.5},
    {"topic_2": 0.5, "topic_1": 0.5, "topic_0": 0.0},
    {"topic_0": 0.0, "topic_1": 0.0, "topic_2": 0.0},
    {"topic_7": 1.0},
)


def ms_to_datetime(ms: float) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
        milliseconds=ms
    )


def write_tables(output_dir: Path, **overrides: list[dict]) -> str:
    """Write each table as a directory of two Parquet files with shuffled rows. ``overrides`` replace a table's rows."""
    rng = random.Random(7)
    for name, table in _generate_tables(rng).items():
        if name in overrides:
            table = pa.Table.from_pylist(overrides[name], table.schema)
        table = table.take(
            pa.array(rng.sample(range(len(table)), len(table)), pa.int64())
        )
        (output_dir / f"{name}.parquet").mkdir()
        pq.write_table(
            table.slice(0, len(table) // 2),
            output_dir / f"{name}.parquet" / "a.parquet",
        )
        pq.write_table(
            table.slice(len(table) // 2), output_dir / f"{name}.parquet" / "b.parquet"
        )
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, pa.Table]:
    return {
        "posts": _generate_posts(rng),
        "feed_messages": _generate_feed_messages(rng),
        "scored_posts": _generate_scored_posts(rng),
        "weight_messages": _generate_weight_messages(rng),
        "count_signals": _generate_count_signals(rng),
        **_generate_model_tables(rng),
        "sentiment_lexicon": pa.table(
            {
                "word": [
                    "good",
                    "great",
                    "bad",
                    "awful",
                    "very",
                    "super",
                    "odd",
                    "no",
                    "Pit",
                ],
                "polarity": [0.5, 0.75, -0.5, -1.0, None, 0.375, -3.0, -0.125, 1.0],
                "subjectivity": [0.5, 0.75, 0.5, 1.0, None, 0.625, None, 0.25, 1.0],
                "intensity": [None, None, None, None, 1.5, 1.75, None, None, None],
            }
        ),
        "stop_word_lines": pa.table(
            {
                "list_name": ["english", "english", "custom", "custom", "custom"],
                "line_text": [
                    "the,and,of,but",
                    "not,very,the",
                    " f1, f10 ",
                    "",
                    "\tGO,,hi\r",
                ],
            }
        ),
        "track_terms": pa.table(
            {
                "term": [
                    "#f1",
                    "#F1",
                    "#f1",
                    "p1+",
                    "v6.0",
                    "red flag",
                    "café",
                    "гонка",
                    "",
                    "(",
                    "a\\Eb",
                    "  ",
                    "🏁",
                ],
                "lang": [
                    "en",
                    "en",
                    "es",
                    None,
                    None,
                    None,
                    "en",
                    None,
                    None,
                    None,
                    None,
                    None,
                    "EN",
                ],
            }
        ),
    }


def _generate_deliveries(
    rng: random.Random, count: int, days: int
) -> list[tuple[str, int, dt.datetime]]:
    """Generate (post ID, event time, arrival time) tuples.

    A third share one hot key, many fall on an hour boundary, and some arrive late or early.
    """
    deliveries = []
    for index in range(count):
        hour_ms = START_MS + rng.randrange(24 * days) * HOUR_MS
        event_ms = hour_ms + rng.choice(
            [0, HOUR_MS - 1, 10_000, rng.randrange(HOUR_MS)]
        )
        delay_ms = rng.choice([0, 0, 0.5, 1, 9_999, HOUR_MS, 30 * HOUR_MS, -2_000])
        post_id = 2**53 + (1 if index % 3 == 0 else index // 2 * 2)
        deliveries.append((str(post_id), event_ms, ms_to_datetime(event_ms + delay_ms)))
    return deliveries + deliveries[:5]


def _generate_text(rng: random.Random) -> str | None:
    if rng.random() < 0.15:
        return rng.choice(EDGE_CASE_TEXTS)
    words = rng.choices(rng.choice(TOPIC_TEXTS).split(), k=rng.randint(1, 6))
    return " ".join(
        [*words, rng.choice(SENTIMENT_PHRASES), rng.choice(TAGS), rng.choice(TAGS)]
    )


def _generate_user(rng: random.Random) -> dict | None:
    name = rng.choice(["bot", "bot", "bot", "Bot", "", None, *"abcdefghijklm"])
    return rng.choice(
        [
            None,
            *[{"screen_name": name, "time_zone": rng.choice([None, "", "UTC", " utc"])}]
            * 9,
        ]
    )


def _generate_posts(rng: random.Random) -> pa.Table:
    rows = [
        {
            "delivery_id": 1_000 - 7 * index,
            "received_at": arrival_time,
            "id_str": rng.choice([post_id] * 9 + [None, "x"]),
            "text": _generate_text(rng),
            "timestamp_ms": rng.choice(
                [str(event_ms)] * 30 + [None, "", "soon", f"{event_ms}\n", "-1", "5"]
            ),
            "created_at": rng.choice([None, "Mon May 06 00:00:00 +0000 2024"]),
            "user_id": rng.choice([None, 1, 1, 1, 2, 3, 4]),
            "user_info": _generate_user(rng),
            "lang": rng.choice(["en", "en", "en", "EN", "es", None]),
        }
        for index, (post_id, event_ms, arrival_time) in enumerate(
            _generate_deliveries(rng, 300, days=9)
        )
    ]
    return pa.Table.from_pylist(rows)


def _build_message_table(
    rng: random.Random, messages: list[tuple[dt.datetime, dict]]
) -> pa.Table:
    rows = [
        (arrival_time, json.dumps(fields, ensure_ascii=rng.random() < 0.5))
        for arrival_time, fields in messages
    ]
    rows += [(rng.choice(messages)[0], payload) for payload in MALFORMED_POSTS]
    rows.append((ms_to_datetime(START_MS + 30 * 24 * HOUR_MS), None))
    return pa.table([range(len(rows)), *zip(*rows)], MESSAGE_ARROW_SCHEMA)


def _generate_feed_messages(rng: random.Random) -> pa.Table:
    messages = [
        (
            arrival_time,
            {
                "quoted": {"id_str": "1", "text": "#f1", "lang": "en"},
                "id_str": post_id,
                "text": _generate_text(rng),
                "timestamp_ms": str(event_ms),
                "created_at": "Mon May 06 00:00:00 +0000 2024",
                "user": _generate_user(rng),
                "lang": rng.choice(["en", "en", "en", "EN", None]),
            },
        )
        for post_id, event_ms, arrival_time in _generate_deliveries(rng, 200, days=3)
    ]
    edge_cases = [
        (arrival_time, post | {"text": "pit #f1"} | override)
        for (arrival_time, post), override in zip(messages, EDGE_CASE_POST_FIELDS)
    ]
    return _build_message_table(rng, messages + edge_cases)


def _generate_topic_distribution(rng: random.Random) -> dict[str, float]:
    first = rng.randint(0, 4)
    second = rng.randint(0, 4)
    return {
        "topic_0": first / 8,
        "topic_1": second / 8,
        "topic_2": (8 - first - second) / 8,
    }


def _generate_weight_messages(rng: random.Random) -> pa.Table:
    messages = [
        (
            arrival_time,
            {"id_str": post_id, "timestamp_ms": event_ms, "key": key, "value": value},
        )
        for post_id, event_ms, arrival_time in _generate_deliveries(rng, 90, days=3)
        for key, value in rng.choice(
            [_generate_topic_distribution(rng)] * 4 + [EDGE_CASE_DISTRIBUTIONS[4]]
        ).items()
    ]
    edge_cases = [
        (arrival_time, weight | override)
        for (arrival_time, weight), override in zip(messages, EDGE_CASE_WEIGHT_FIELDS)
    ]
    return _build_message_table(rng, messages + edge_cases)


def _generate_scored_posts(rng: random.Random) -> pa.Table:
    def generate_sentiment() -> dict | None:
        polarity = rng.choice([None, -1, -0.25, -0.1, 0, 0.6, 1])
        scores = {"polarity": polarity, "subjectivity": rng.choice([0, 0.3, 1])}
        return rng.choice([None, {}, {"polarity": 0.5}, *[scores] * 12])

    rows = [
        {
            "write_id": index,
            "written_at": arrival_time,
            "id_str": post_id,
            "text": _generate_text(rng) or "",
            "timestamp_ms": rng.choice([event_ms] * 40 + [0, 10**13 - 1]),
            "created_at": rng.choice([None, "Mon May 06 00:00:00 +0000 2024"]),
            "user_info": _generate_user(rng),
            "sentiment": generate_sentiment(),
            "topic_distribution": (
                rng.choice(EDGE_CASE_DISTRIBUTIONS)
                if rng.random() < 0.25
                else _generate_topic_distribution(rng)
            ),
        }
        for index, (post_id, event_ms, arrival_time) in enumerate(
            _generate_deliveries(rng, 400, days=18)
        )
    ]
    types = [
        pa.int64(),
        TIMESTAMP_TYPE,
        pa.string(),
        pa.string(),
        pa.int64(),
        pa.string(),
    ]
    schema = pa.schema(
        zip(rows[0], [*types, pa.map_(pa.string(), pa.string()), SCORES, SCORES])
    )
    return pa.Table.from_pylist(rows + rows[::9], schema)


def _generate_count_signals(rng: random.Random) -> pa.Table:
    totals = [
        9_999,
        10_000,
        "10050",
        19_999,
        40_010,
        29_000,
        40_020,
        None,
        5e4,
        -60_000,
        10**18 - 1,
        10**18,
        "many",
    ]
    payloads = [json.dumps({"number_of_tweets": total}) for total in totals] + [
        None,
        '{"number_of_tweets": 7',
    ]
    rows = [
        {
            "signal_id": 100 * run_id + i,
            "run_id": run_id,
            "received_at": ms_to_datetime(START_MS + i // 2),
            "payload": payload,
        }
        for run_id in range(3)
        for i, payload in enumerate(
            rng.sample(payloads, len(payloads)) if run_id else payloads
        )
    ]
    return pa.Table.from_pylist(rows + rows[::4])


def _generate_model_tables(rng: random.Random) -> dict[str, pa.Table]:
    """Generate model tables with out-of-order versions, a publish-time tie, an unpublished version and index gaps."""
    version_specs = {7: (30, 2), 2: (100, 4), 3: (100, 5), 1: (150, 3), 9: (None, 3)}
    vocabulary = [*" ".join(TOPIC_TEXTS).split(), "good", "unseen", "the"]
    terms = [
        {
            "model_version": version,
            "term_index": 2 * index,
            "term": term,
            "weights": [
                rng.choice([0.05, 2.0, 2.0, 1 + 90 * rng.random()])
                for _ in range(topic_count)
            ],
        }
        for version, (_, topic_count) in version_specs.items()
        for index, term in enumerate(rng.sample(vocabulary, 2 if version == 2 else 13))
    ]
    versions = {
        "model_version": list(version_specs),
        "published_at": [
            hours and ms_to_datetime(START_MS + hours * HOUR_MS)
            for hours, _ in version_specs.values()
        ],
        "topic_count": pa.array(
            [topic_count for _, topic_count in version_specs.values()], pa.int32()
        ),
    }
    schema = pa.schema(
        zip(terms[0], [pa.int64(), pa.int32(), pa.string(), pa.list_(pa.float64())])
    )
    return {
        "model_versions": pa.table(versions),
        "model_terms": pa.Table.from_pylist(terms, schema),
    }

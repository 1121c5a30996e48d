"""Tests that the search index contains the latest write for each post. All writes are synthetic."""

import json

from tests.awkward import ms_to_datetime
from tests.helpers import collect_records, read_table_records
from topictide.plans.documents import index_documents_for_search

UNCHANGED_COLUMNS = (
    "id_str",
    "text",
    "timestamp_ms",
    "created_at",
    "sentiment",
    "topic_distribution",
)


def test_index_contains_unmodified_latest_write_per_post(spark, data_dir):
    writes = sorted(
        read_table_records(data_dir, "scored_posts"),
        key=lambda write: (write["written_at"], write["write_id"]),
    )
    expected = {write["id_str"]: write for write in writes}
    rows = collect_records(index_documents_for_search(spark, data_dir))
    assert sorted(row["id_str"] for row in rows) == sorted(expected)
    for row in rows:
        write, document = expected[row["id_str"]], json.loads(row["document"])
        assert (row["write_id"], row["event_time"]) == (
            write["write_id"],
            ms_to_datetime(write["timestamp_ms"]),
        )
        assert [document[name] for name in (*UNCHANGED_COLUMNS, "user")] == [
            write[name] for name in (*UNCHANGED_COLUMNS, "user_info")
        ]
        assert "\n" not in row["document"]

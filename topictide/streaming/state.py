"""Per-key stateful processing with user-defined update rules."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from topictide.functions.clock import HOUR_MS
from topictide.operators.ordering import latest
from topictide.sources.batches import Batch
from topictide.sources.stored import KeyedTable
from topictide.streaming.runner import EVERY_TEN_SECONDS, Trigger, start_foreach_batch

# A task flushes its partial states once it has buffered more than this many keys.
KEYS_PER_TASK = 100_000


@dataclass(frozen=True)
class StateUpdateRule:
    """Defines how to compute a key's state from new values and its previous state.

    ``state`` is the state schema as DDL, and ``values`` maps each column to a SQL expression that computes it for a
    single message. ``update(pdf, previous_state)`` merges a pandas DataFrame of such states into the previous state
    (a tuple or None). It must be associative and commutative, because each task pre-aggregates its own messages.
    A hot key therefore shuffles only one row per task.
    """

    state: str
    values: Mapping[str, str]
    update: Callable[[pd.DataFrame, tuple | None], tuple]


def running_sum() -> StateUpdateRule:
    """Return a rule that sums all weights into ``total``."""

    def update(pdf: pd.DataFrame, previous_state: tuple | None) -> tuple:
        return (
            float(pdf["total"].sum()) + (previous_state[0] if previous_state else 0.0),
        )

    return StateUpdateRule("total double", {"total": "weight"}, update)


def decayed_sum(half_life_ms: int = HOUR_MS) -> StateUpdateRule:
    """Return a rule that computes an exponentially decayed trend ``score``.

    A weight halves for every ``half_life_ms`` between its event time and the key's latest event.
    """

    def update(pdf: pd.DataFrame, previous_state: tuple | None) -> tuple:
        event_times = pdf["last_event_ms"].to_numpy()
        message_count, previous_ms, score = previous_state or (
            0,
            int(event_times.min()),
            0.0,
        )
        latest_ms = max(previous_ms, int(event_times.max()))
        added_score = float(
            (
                pdf["score"].to_numpy()
                * np.exp2((event_times - latest_ms) / half_life_ms)
            ).sum()
        )
        decayed_score = score * 2 ** ((previous_ms - latest_ms) / half_life_ms)
        return (
            message_count + int(pdf["messages"].sum()),
            latest_ms,
            decayed_score + added_score,
        )

    value_exprs = {"messages": "1", "last_event_ms": "timestamp_ms", "score": "weight"}
    return StateUpdateRule(
        "messages bigint, last_event_ms bigint, score double", value_exprs, update
    )


def track_state(
    stream_df: DataFrame, keys: Sequence[str], rule: StateUpdateRule
) -> DataFrame:
    """Return an update-mode stream with the new state of every key in each batch. State never expires.

    Rows with a null in any key column are dropped.
    """
    keys, state_schema, update = list(keys), StructType.fromDDL(rule.state), rule.update
    values_df = stream_df.dropna(subset=keys).select(
        *keys,
        *[
            F.expr(rule.values[field.name]).cast(field.dataType).alias(field.name)
            for field in state_schema
        ],
    )
    column_names = values_df.columns
    output_schema = values_df.schema.toNullable()

    def aggregate_partition(pdf_iter: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states: dict[tuple, tuple] = {}

        def flush() -> pd.DataFrame:
            return pd.DataFrame(
                [(*key, *states.pop(key)) for key in list(states)], columns=column_names
            )

        for pdf in pdf_iter:
            for key, group_pdf in pdf.groupby(keys):
                states[key] = update(group_pdf, states.get(key))
            if len(states) > KEYS_PER_TASK:
                yield flush()
        if states:
            yield flush()

    def update_state(
        key: tuple, pdf_iter: Iterator[pd.DataFrame], group_state: GroupState
    ) -> Iterator[pd.DataFrame]:
        state = group_state.getOption
        for pdf in pdf_iter:
            state = update(pdf, state)
        group_state.update(state)
        yield pd.DataFrame([(*key, *state)], columns=column_names)

    return (
        values_df.mapInPandas(aggregate_partition, output_schema)
        .groupBy(*keys)
        .applyInPandasWithState(
            update_state,
            output_schema,
            state_schema,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )


class TopicStateStore:
    """Persists a rule's latest state per topic, or per custom ``keys``, in a table that other jobs can read."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rule: StateUpdateRule,
        keys: str = "topic string",
    ):
        self.rule = rule
        self.keys = StructType.fromDDL(keys).names
        schema = f"{keys}, {rule.state}, revision bigint"
        self.table = KeyedTable(
            spark, path, schema, lambda df: latest(df, self.keys, ["revision"])
        )

    def start(
        self,
        weights_df: DataFrame,
        checkpoint: str,
        trigger: Trigger = EVERY_TEN_SECONDS,
    ) -> StreamingQuery:
        """Start a query that updates the states from a stream of decoded weights."""
        return start_foreach_batch(
            track_state(weights_df, self.keys, self.rule),
            self._store,
            checkpoint,
            trigger,
            "update",
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("revision")

    def _store(self, states_df: DataFrame, batch: Batch) -> None:
        # Write replayed batches again: the states are identical, and Spark must evaluate them to restore its own state.
        self.table.append(
            states_df.withColumn("revision", F.lit(self.table.manifest().number))
        )

"""Aggregation over billions of small keys, shuffled as compressed arrays instead of one row per key.

A block is a row with a ``block`` id and binary columns of packed arrays, small enough to fit in any task's memory.
"""

from __future__ import annotations

import struct
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from topictide.llm.arrays import lengths_to_offsets, find_run_starts

BLOCK_SCHEMA = "block bigint, data binary"
SHUFFLE_MESSAGE_SCHEMA = "shard bigint, block bigint, data binary"

# Header of each packed array: dtype code, row count, column count (0 for a vector) and compressed size.
HEADER_FORMAT = "<cqqq"

RequestFn = Callable[..., tuple[list[np.ndarray], np.ndarray, np.ndarray]]
ResponseFn = Callable[[int, np.ndarray], np.ndarray]
FinalizeFn = Callable[..., pa.Table]


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize and compress numeric vectors and matrices. Bytes are grouped by significance to compress better."""
    parts = []
    for array in arrays:
        num_cols = array.shape[1] if array.ndim == 2 else 0
        raw_bytes = (
            np.ascontiguousarray(array.T)
            .view(np.uint8)
            .reshape(max(num_cols, 1), len(array), array.itemsize)
        )
        payload = pa.compress(
            np.ascontiguousarray(raw_bytes.transpose(2, 0, 1)).reshape(-1),
            "zstd",
            asbytes=True,
        )
        parts += [
            struct.pack(
                HEADER_FORMAT,
                array.dtype.char.encode(),
                len(array),
                num_cols,
                len(payload),
            ),
            payload,
        ]
    return b"".join(parts)


def unpack(data: bytes) -> list[np.ndarray]:
    arrays, pos = [], 0
    while pos < len(data):
        type_code, num_rows, num_cols, size = struct.unpack_from(
            HEADER_FORMAT, data, pos
        )
        pos += struct.calcsize(HEADER_FORMAT) + size
        dtype = np.dtype(type_code.decode())
        raw_bytes = np.empty((max(num_cols, 1), num_rows, dtype.itemsize), np.uint8)
        planes = np.frombuffer(
            pa.decompress(data[pos - size : pos], raw_bytes.size, "zstd", asbytes=True),
            np.uint8,
        )
        for byte_index, plane in enumerate(
            planes.reshape(dtype.itemsize, *raw_bytes.shape[:2])
        ):
            raw_bytes[:, :, byte_index] = plane
        values = raw_bytes.view(dtype)[:, :, 0]
        arrays.append(values.T if num_cols else values[0])
    return arrays


def generate_block_ids() -> Iterator[int]:
    """Generate block ids for the current task that are unique across partitions."""
    return count(TaskContext.get().partitionId() << 32)


def make_block_row(block_id: int, **data: bytes) -> pa.RecordBatch:
    return pa.record_batch(
        {"block": [block_id], **{name: [value] for name, value in data.items()}}
    )


def unpack_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Yield each block's id, which must be the first column, and the arrays unpacked from its other columns."""
    for batch in batches:
        for block_id, *payloads in zip(*batch.columns):
            yield block_id.as_py(), [
                array for payload in payloads for array in unpack(payload.as_py())
            ]


def aggregate_and_join_back(
    blocks: DataFrame,
    request_fn: RequestFn,
    response_fn: ResponseFn,
    finalize_fn: FinalizeFn,
    schema: str,
) -> DataFrame:
    """Aggregate the keys of all blocks and join the results back to the blocks, in two shuffles.

    ``request_fn(*arrays)`` returns a block's state, the shard of each request in ascending order, and the requests.
    ``response_fn(shard, requests)`` receives a shard's requests from all blocks and returns one response for each.
    ``finalize_fn(block_id, responses, *state)`` converts a block's responses into rows of ``schema``.

    To limit skew, a block should request each key once, so that a hot key costs its shard only one request per block.
    The blocks must come from a materialized table, so that a retried task produces the same requests.
    """

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, arrays in unpack_blocks(batches):
            state, shards, requests = request_fn(*arrays)
            shard_starts = find_run_starts(shards)
            payloads = [pack(*state), *map(pack, np.split(requests, shard_starts[1:]))]
            # Route the block's state through a dedicated negative shard so that it sorts before the responses.
            target_shards = [-1 - block_id, *(shards[shard_starts].tolist() or [0])]
            yield pa.record_batch(
                {
                    "shard": target_shards,
                    "block": [block_id] * len(payloads),
                    "data": payloads,
                }
            )

    def process_shard(messages: pa.Table) -> pa.Table:
        shard = messages["shard"][0].as_py()
        if shard < 0:
            return messages
        requests, offsets = _concat_messages(messages["data"])
        responses = np.split(response_fn(shard, requests), offsets[1:-1])
        return messages.set_column(
            2, "data", pa.array(map(pack, responses), pa.binary())
        )

    def finalize_block(messages: pa.Table) -> pa.Table:
        payloads = messages.sort_by("shard")["data"]
        return finalize_fn(
            messages["block"][0].as_py(),
            _concat_messages(payloads[1:])[0],
            *unpack(payloads[0].as_py()),
        )

    responses_df = (
        blocks.mapInArrow(emit_requests, SHUFFLE_MESSAGE_SCHEMA)
        .groupBy("shard")
        .applyInArrow(process_shard, SHUFFLE_MESSAGE_SCHEMA)
    )
    return responses_df.groupBy("block").applyInArrow(finalize_block, schema)


def _concat_messages(messages: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    arrays = [unpack(message.as_py())[0] for message in messages]
    return np.concatenate(arrays), lengths_to_offsets([len(array) for array in arrays])

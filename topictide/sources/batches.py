"""Micro-batch identifiers that sinks use to detect replayed batches."""

from __future__ import annotations

import uuid
from typing import NamedTuple


class Batch(NamedTuple):
    """Micro-batch ``number`` of streaming query ``writer``. Both are stable across restarts from one checkpoint."""

    writer: str
    number: int

    @classmethod
    def one_off(cls) -> Batch:
        """Create a unique identifier for a non-streaming write."""
        return cls(uuid.uuid4().hex, 0)

    @property
    def name(self) -> str:
        return f"{self.writer}-{self.number:010d}"

"""Helpers for expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    An expression that is used inside a lambda may be inlined there and evaluated again for every element, which
    makes long texts quadratic. A lambda variable cannot be inlined.
    """
    return F.transform(F.array(value), body)[0]

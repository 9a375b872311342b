"""Helpers built on array columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType


def evaluate_once(value: Column) -> Column:
    """Evaluate an expensive expression once per row. Use this in a separate ``select`` or ``withColumn``.

    Predicate pushdown inlines a regular column's expression into every downstream filter that references it.
    The optimizer does not inline generator output.
    """
    return F.explode(F.array(value))


def array_literal(values: Iterable, element_type: DataType) -> Column:
    """Build a constant array of numbers, strings or dicts, sent to the JVM as one JSON literal regardless of size."""
    return F.from_json(F.lit(json.dumps(list(values))), ArrayType(element_type))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once no matter how often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or maximum, over an array of non-negative integers.

    The stride doubles at each step, so the cost is O(n log n) rather than O(n^2).
    """
    steps = F.sequence(F.lit(0), F.floor(F.log2(F.size(values) + 1)).cast("int"))

    def apply_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return F.aggregate(steps, values, apply_step)

"""Event aggregates that can be computed by merging partial results.

This means no single task needs all the events of a session or customer.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.events import is_event_type
from footfall.functions.text import url_host
from footfall.vocabulary import NONE_LABEL, ORDER


def _identity(result: Column) -> Column:
    return result


@dataclass(frozen=True)
class Measure:
    """A mergeable aggregate over events.

    ``value`` is the per-event input, or null to skip the event. ``fold`` aggregates inputs or
    partial results, ``merge`` combines two of them, and ``finish`` produces the final result.
    """

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    finish: Callable[[Column], Column] = _identity

    def where(self, condition: Column) -> "Measure":
        """Return a copy of this measure restricted to events matching ``condition``."""
        return replace(self, value=F.when(condition, self.value))

    def then(self, transform: Callable[[Column], Column]) -> "Measure":
        """Return a copy of this measure that applies ``transform`` to the final result."""
        return replace(self, finish=lambda result: transform(self.finish(result)))


def min_measure(value: Column) -> Measure:
    return Measure(value, F.min, F.least)


def max_measure(value: Column) -> Measure:
    return Measure(value, F.max, F.greatest)


def total(value: Column) -> Measure:
    """Return a measure that sums an integer column or counts events matching a condition."""
    return Measure(
        value.cast("bigint"),
        F.sum,
        lambda a, b: F.zeroifnull(a) + F.zeroifnull(b),
        F.zeroifnull,
    )


def any_event(condition: Column) -> Measure:
    """Return a measure for whether any event matches ``condition``. The result is never null."""
    return max_measure(condition).then(lambda result: F.coalesce(result, F.lit(False)))


def _timestamped_value(value: Column) -> Column:
    return F.when(value.isNotNull(), F.struct("timestamp", "id", value.alias("value")))


def first_non_null(value: Column) -> Measure:
    """Return a measure for the first non-null ``value``, ordered by timestamp and then id."""
    return min_measure(_timestamped_value(value)).then(lambda result: result["value"])


def last_non_null(value: Column) -> Measure:
    """Return a measure for the last non-null ``value``, ordered by timestamp and then id."""
    return max_measure(_timestamped_value(value)).then(lambda result: result["value"])


def contains_order(order_event: str = ORDER) -> Measure:
    return any_event(is_event_type(order_event))


def earliest_order_time(order_event: str = ORDER, ts: str = "timestamp") -> Measure:
    return min_measure(F.col(ts)).where(is_event_type(order_event))


def referring_host() -> Measure:
    """Return a measure for the first non-null referrer host, defaulting to ``NONE_LABEL``."""
    host = first_non_null(url_host(F.col("referrer")))
    return host.then(lambda result: F.coalesce(result, F.lit(NONE_LABEL)))

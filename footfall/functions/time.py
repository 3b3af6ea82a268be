"""Arithmetic on zone-less event times.

Differences are whole microseconds, so that comparisons with a timeout or a bin edge are exact.
Nothing here depends on the session's time zone. ``timestamp_diff`` and ``date_trunc`` are avoided
for that reason: they pass through that zone and move times that fall in a daylight-saving gap.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = datetime(1970, 1, 1)
_ISO_TIME = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _microsecond() -> Column:
    return F.expr("INTERVAL '0.000001' SECOND")


def minutes_to_micros(minutes: float) -> int:
    return round(minutes * MICROS_PER_MINUTE)


def minutes_interval(minutes: float) -> Column:
    return _microsecond() * minutes_to_micros(minutes)


def time_literal(time: datetime) -> Column:
    return F.lit(time.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.call_function("div", _column(end) - _column(start), _microsecond())


def to_epoch_micros(time: Column | str) -> Column:
    return micros_between(time_literal(_EPOCH), time)


def from_epoch_micros(micros: Column | str) -> Column:
    return time_literal(_EPOCH) + _microsecond() * _column(micros)


def floor_micros(micros: Column | str, step: int) -> Column:
    """The greatest multiple of ``step`` that is not above ``micros``."""
    return _column(micros) - F.pmod(micros, F.lit(step))


def as_minutes(micros: Column | str) -> Column:
    return _column(micros) / MICROS_PER_MINUTE


def as_seconds(micros: Column | str) -> Column:
    return _column(micros) / MICROS_PER_SECOND


def date_of(time: Column | str) -> Column:
    return _column(time).cast("date")


def week_of(time: Column | str) -> Column:
    """The Monday on or before the date of ``time``."""
    return F.trunc(date_of(time), "week")


def parse_event_time(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss`` with up to six fraction digits; anything else is null."""
    return F.when(text.rlike(_ISO_TIME), text.try_cast("timestamp_ntz"))

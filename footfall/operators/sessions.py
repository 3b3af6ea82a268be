"""Sessionization: split each customer's events at inactivity gaps longer than the timeout.

The usual approach, a window over each customer's events, sends a hot key to a single task. Here
events are first bucketed into *cells*, tumbling windows as wide as the timeout. A cell cannot
contain a session boundary, so events are aggregated per customer and cell, mostly map-side, and the
window runs over cells. Their number is bounded regardless of traffic: 180 a day at 8 minutes.

Cells and sessions are both *spans*: rows with ``session_start``, ``session_end`` and ``events``.
Keyword arguments of type ``Measure`` add further columns. Events with a null timestamp are dropped.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.time import (
    as_minutes,
    from_epoch_micros,
    micros_between,
    minutes_to_micros,
)
from footfall.operators.joins import lookup
from footfall.operators.measures import Measure
from footfall.vocabulary import TIMEOUT_MINUTES

CUSTOMER_KEY = ("customer_id",)
SESSION_KEY = ("customer_id", "session_id")
CELL_COLUMN = "time_cell"

# A cell with more events than this is treated as skewed and spread over several tasks.
CROWDED_CELL = 50_000
MAX_BROADCAST_CELLS = 50_000


def with_time_cell(
    events: DataFrame, minutes: float, ts: str = "timestamp"
) -> DataFrame:
    """Add the start time of each event's cell, a tumbling window ``minutes`` wide."""
    if minutes < 0:
        raise ValueError(f"A timeout of {minutes} minutes is negative.")
    window_duration = f"{max(minutes_to_micros(minutes), 1)} microseconds"
    return events.withColumn(CELL_COLUMN, F.window(ts, window_duration)["start"])


def aggregate_time_cells(
    events: DataFrame,
    minutes: float,
    keys: Sequence[str] = CUSTOMER_KEY,
    ts: str = "timestamp",
    **measures: Measure,
) -> DataFrame:
    """Aggregate events into one span per key and non-empty cell."""
    return aggregate_spans(
        with_time_cell(events, minutes, ts), [*keys, CELL_COLUMN], ts, **measures
    )


def aggregate_spans(
    events: DataFrame, keys: Sequence[str], ts: str = "timestamp", **measures: Measure
) -> DataFrame:
    """Aggregate events into one span per group. Measures are partial aggregates, merged later."""
    return events.groupBy(*keys).agg(
        F.min(ts).alias("session_start"),
        F.max(ts).alias("session_end"),
        F.count("*").alias("events"),
        *(
            measure.fold(measure.value).alias(name)
            for name, measure in measures.items()
        ),
    )


def span_window(keys: Sequence[str] = CUSTOMER_KEY) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("session_start", "session_end")


def idle_gap_micros(keys: Sequence[str] = CUSTOMER_KEY) -> Column:
    """Return the inactivity gap before each span in microseconds; null for a key's first span."""
    preceding_window = span_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    return micros_between(F.max("session_end").over(preceding_window), "session_start")


def session_number(
    is_new_session: Column, keys: Sequence[str] = CUSTOMER_KEY
) -> Column:
    """Number each key's sessions from 1, incrementing wherever ``is_new_session`` is true."""
    return F.count_if(is_new_session).over(span_window(keys)) + 1


def assign_session_ids(
    spans: DataFrame, timeout_minutes: float, keys: Sequence[str] = CUSTOMER_KEY
) -> DataFrame:
    """Add ``session_id`` to spans, which may overlap."""
    timed_out = F.col("idle_us") > minutes_to_micros(timeout_minutes)
    return (
        spans.withColumn("idle_us", idle_gap_micros(keys))
        .withColumn("session_id", session_number(timed_out, keys))
        .drop("idle_us")
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str] = CUSTOMER_KEY, **measures: Measure
) -> DataFrame:
    """Merge the spans that share a key and ``session_id`` into one session."""
    sessions = spans.groupBy(*keys, "session_id").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("events").alias("events"),
        *(measure.fold(F.col(name)).alias(name) for name, measure in measures.items()),
    )
    return _finalize_sessions(sessions, measures)


def _finalize_sessions(
    sessions: DataFrame, measures: Mapping[str, Measure]
) -> DataFrame:
    final_measures = {
        name: measure.finish(F.col(name)) for name, measure in measures.items()
    }
    return with_duration(sessions.withColumns(final_measures))


def with_duration(spans: DataFrame) -> DataFrame:
    duration = micros_between("session_start", "session_end")
    return spans.withColumns(
        {"duration_us": duration, "duration_minutes": as_minutes(duration)}
    )


def session_table(
    events: DataFrame,
    timeout_minutes: float = TIMEOUT_MINUTES,
    keys: Sequence[str] = CUSTOMER_KEY,
    ts: str = "timestamp",
    **measures: Measure,
) -> DataFrame:
    """Return one row per session: its span, ``session_id``, ``duration_us`` and ``duration_minutes``.

    Duration runs from the first event to the last, so it is 0 for a single event. The result is
    partitioned by key, and further grouping or windows by key need no shuffle.
    """
    cells = aggregate_time_cells(events, timeout_minutes, keys, ts, **measures)
    return merge_spans(
        assign_session_ids(cells, timeout_minutes, keys), keys, **measures
    )


def sessions_by_timeout(
    events: DataFrame,
    timeouts: Sequence[int],
    keys: Sequence[str] = CUSTOMER_KEY,
    ts: str = "timestamp",
    **measures: Measure,
) -> DataFrame:
    """Compute ``session_table`` for each ``timeout_minutes``, with no extra scans or shuffles."""
    cells = aggregate_time_cells(events, min(timeouts), keys, ts, **measures)
    session_id_structs = [
        F.struct(
            F.lit(timeout).alias("timeout_minutes"),
            session_number(F.col("idle_us") > minutes_to_micros(timeout), keys).alias(
                "session_id"
            ),
        )
        for timeout in sorted(set(timeouts))
    ]
    sessionized_cells = (
        cells.withColumn("idle_us", idle_gap_micros(keys))
        .withColumn("numberings", F.array(*session_id_structs))
        .select(*cells.columns, F.inline("numberings"))
    )
    return merge_spans(sessionized_cells, [*keys, "timeout_minutes"], **measures)


def sessionize(
    events: DataFrame,
    timeout_minutes: float = TIMEOUT_MINUTES,
    keys: Sequence[str] = CUSTOMER_KEY,
    ts: str = "timestamp",
    **measures: Measure,
) -> DataFrame:
    """Add ``session_id`` and session-level measures to every event.

    The id starts at 1 for each key and increments at every gap strictly greater than the timeout.
    Midnight, orders and device changes do not end a session. Null is treated as a regular key.
    """
    cells = aggregate_time_cells(events, timeout_minutes, keys, ts, **measures)
    session_window = Window.partitionBy(*keys, "session_id")
    labels = assign_session_ids(cells, timeout_minutes, keys).select(
        *keys,
        CELL_COLUMN,
        "events",
        "session_id",
        *(
            measure.finish(measure.fold(F.col(name)).over(session_window)).alias(name)
            for name, measure in measures.items()
        ),
    )
    return join_cell_labels(
        events.drop("session_id"), labels, timeout_minutes, keys, ts
    )


def sessionize_distinct(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Deduplicate and sessionize events in a single shuffle. ``customer_id`` must not be null."""
    cells = assign_session_ids(
        aggregate_time_cells(events, timeout_minutes), timeout_minutes
    )
    labels = cells.select(*CUSTOMER_KEY, CELL_COLUMN, "events", "session_id")
    return join_cell_labels(
        events.drop("session_id"), labels, timeout_minutes, distinct=True
    )


def join_cell_labels(
    events: DataFrame,
    cells: DataFrame,
    minutes: float,
    keys: Sequence[str] = CUSTOMER_KEY,
    ts: str = "timestamp",
    distinct: bool = False,
) -> DataFrame:
    """Left-join labels from ``cells`` onto their events; unmatched events get nulls.

    ``cells`` has the keys, the cell, its ``events`` count, and the labels. Labels of the most
    skewed cells are broadcast. Their events then need no match in the shuffle join and get a
    salted key, so even a huge group of duplicates stays as distributed as it was in the input.

    ``distinct`` deduplicates before and after that same shuffle; keys must then not be null.
    """
    join_keys = [CELL_COLUMN, *keys]
    label_cols = [name for name in cells.columns if name not in (*join_keys, "events")]
    event_count = F.col("events")
    skewed_cells = (
        cells.where(event_count > CROWDED_CELL)
        .orderBy(event_count.desc())
        .limit(MAX_BROADCAST_CELLS)
    )
    broadcast_names = {name: f"_direct_{name}" for name in (*label_cols, "events")}
    is_broadcast = F.col(broadcast_names["events"]).isNotNull()
    salt = F.hash(*events.columns) if distinct else F.spark_partition_id()
    salted_cell = F.when(is_broadcast, from_epoch_micros(salt)).otherwise(
        F.col(CELL_COLUMN)
    )

    df = with_time_cell(events, minutes, ts)
    df = lookup(
        df,
        F.broadcast(skewed_cells.withColumnsRenamed(broadcast_names)),
        join_keys,
        "left",
    )
    df = df.withColumn(CELL_COLUMN, salted_cell)
    # Referencing the event count here too lets both uses of the cells share their scan and shuffles.
    cells = cells.where(event_count > 0).drop("events")
    if distinct:
        payload = F.struct(*(name for name in df.columns if name not in join_keys))
        deduplicated = df.groupBy(*join_keys).agg(F.collect_set(payload).alias("_rows"))
        df = deduplicated.join(cells, join_keys, "left").select(
            *join_keys, *label_cols, F.inline("_rows")
        )
    else:
        df = lookup(df, cells, join_keys, "left")
    labels = {
        name: F.when(is_broadcast, F.col(broadcast_names[name])).otherwise(F.col(name))
        for name in label_cols
    }
    return df.withColumns(labels).drop(CELL_COLUMN, *broadcast_names.values())


def session_bounds(
    sessionized: DataFrame,
    keys: Sequence[str] = CUSTOMER_KEY,
    ts: str = "timestamp",
    **measures: Measure,
) -> DataFrame:
    """Compute ``session_table`` for events that already have a ``session_id``, as stored ones do."""
    return _finalize_sessions(
        aggregate_spans(sessionized, [*keys, "session_id"], ts, **measures), measures
    )

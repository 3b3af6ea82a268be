"""Event sequence operators that avoid a window over all events of a customer or session."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.events import event_sort_key
from footfall.functions.time import (
    as_minutes,
    from_epoch_micros,
    micros_between,
    minutes_to_micros,
)
from footfall.operators.measures import Measure, any_event, max_measure, last_non_null
from footfall.operators.sessions import (
    CELL_COLUMN,
    CUSTOMER_KEY,
    SESSION_KEY,
    assign_session_ids,
    aggregate_spans,
    with_time_cell,
)
from footfall.runtime import shuffle_partitions
from footfall.sources.scratch import materialize, materialized
from footfall.vocabulary import TIMEOUT_MINUTES

SLICE = "cell_slice"

EVENTS_PER_SLICE = 50_000
COPIES_PER_PARCEL = 50_000

_MAX_CUTS = 200_000
_MAX_CUTS_PER_CELL = 1_000


def look_around(
    events: DataFrame,
    earlier: Mapping[str, Measure] | None = None,
    later: Mapping[str, Measure] | None = None,
    only: Column | None = None,
    across_sessions: bool = False,
    timeout_minutes: float = TIMEOUT_MINUTES,
    keys: Sequence[str] = CUSTOMER_KEY,
) -> DataFrame:
    """Add measures over the events strictly ``earlier`` and ``later`` in each event's session.

    This is a skew-resistant replacement for ``lag``, ``lead`` and running aggregates. Events are
    ordered by ``timestamp``, then ``id``. They are sorted only within a *slice*, which is a time
    cell or part of a large one, and the results are merged with the other slices' aggregates.

    The output is deduplicated. Each row has its number of ``copies``, its cell and slice, and its
    ``session_id``, ``session_start`` and ``session_end``. Deduplication compares all columns, so
    pass only those needed. Rows that fail ``only`` keep a session alive but are neither
    aggregated nor returned. Keys must not be null.

    The input is read three times. If it comes from ``deduplicate_with_counts``, each read reuses
    that shuffle output.
    """
    only = F.lit(True) if only is None else only
    measure_specs = [
        (name, measure, F.asc) for name, measure in (earlier or {}).items()
    ]
    measure_specs += [
        (name, measure, F.desc) for name, measure in (later or {}).items()
    ]

    # Put the cell first: sorts are fast on their first column, where a hot key would only tie.
    slice_keys = [CELL_COLUMN, *keys, SLICE]
    is_counted = "copies" in events.columns
    # A non-nullable cell stops the join from pushing a null filter into only one use of the events.
    cell = F.coalesce(CELL_COLUMN, from_epoch_micros(F.lit(0)))
    with_cells = with_time_cell(events, timeout_minutes).withColumn(CELL_COLUMN, cell)
    sliced = _with_slice(with_cells, keys, is_counted)
    summaries = aggregate_spans(
        sliced if is_counted else sliced.withColumn("copies", F.lit(1)),
        slice_keys,
        **{name: measure.where(only) for name, measure, _ in measure_specs},
    )
    session_window = Window.partitionBy(*keys, "session_id")
    scope_window = Window.partitionBy(*keys) if across_sessions else session_window
    cross_slice_aggs = {}
    local_aggs = {}
    merged_aggs = {}
    for name, measure, direction in measure_specs:
        cross_slice_window = _preceding_window(
            scope_window, direction(CELL_COLUMN), direction(SLICE)
        )
        local_window = _preceding_window(
            Window.partitionBy(*slice_keys), direction("timestamp"), direction("id")
        )
        cross_slice_aggs[name] = measure.fold(F.col(name)).over(cross_slice_window)
        local_aggs[f"_{name}"] = measure.fold(measure.value).over(local_window)
        merged_aggs[name] = measure.finish(
            measure.merge(F.col(name), F.col(f"_{name}"))
        )

    context = assign_session_ids(summaries, timeout_minutes, keys).select(
        *slice_keys,
        "session_id",
        F.min("session_start").over(session_window).alias("session_start"),
        F.max("session_end").over(session_window).alias("session_end"),
        *(agg.alias(name) for name, agg in cross_slice_aggs.items()),
    )
    deduped = (
        sliced.where(only)
        if is_counted
        else deduplicate_with_counts(sliced.where(only))
    )
    # Apply the windows first so the join needs no extra shuffle or sort on this side.
    return (
        deduped.withColumns(local_aggs)
        .join(context, slice_keys)
        .withColumns(merged_aggs)
        .drop(*local_aggs)
    )


def deduplicate_with_counts(events: DataFrame) -> DataFrame:
    """Deduplicate rows and record each row's occurrence count in ``copies``."""
    counted = events.groupBy(*events.columns).agg(F.count("*").alias("copies"))
    # The filter keeps the count from being pruned, so that all uses share one scan and shuffle.
    return counted.where(F.col("copies") > 0)


def _with_slice(events: DataFrame, keys: Sequence[str], is_counted: bool) -> DataFrame:
    """Add a slice index within each cell, using a sparse hash sample of events as boundaries.

    A typical cell has no boundary and is not split. A cell skewed by a traffic burst or a stuck
    clock is split evenly regardless of its timestamp and id distribution. The caps on boundaries
    limit the broadcast size; they can make slices larger but never change a result.
    """
    cell_hash = F.xxhash64(*keys, CELL_COLUMN)
    # Hashing the count keeps the sampling filter from being pushed down into a separate scan.
    sample_hash = F.xxhash64("timestamp", "id", "copies" if is_counted else F.lit(1))
    sampled = events.where(sample_hash % EVENTS_PER_SLICE == 0).select(
        sample_hash.alias("draw"),
        cell_hash.alias("_cell"),
        event_sort_key().alias("cut"),
    )
    sorted_by_hash = F.sort_array(F.collect_list(F.struct("draw", "cut")))["cut"]
    boundaries = (
        sampled.distinct()
        .orderBy(sampled.columns)
        .limit(_MAX_CUTS)
        .groupBy("_cell")
        .agg(
            F.sort_array(F.slice(sorted_by_hash, 1, _MAX_CUTS_PER_CELL)).alias("_cuts")
        )
    )
    slice_index = F.when(
        F.col("_cuts").isNotNull(), _count_boundaries_before(event_sort_key())
    )
    return events.join(
        F.broadcast(boundaries), cell_hash == F.col("_cell"), "left"
    ).select(*events.columns, F.zeroifnull(slice_index).alias(SLICE))


def _count_boundaries_before(value: Column) -> Column:
    """Count the sorted boundaries in ``_cuts`` that are less than ``value``, by binary search."""

    def advance(index: Column, stride: Column) -> Column:
        return index + F.when(
            F.get("_cuts", index + stride - 1) < value, stride
        ).otherwise(0)

    strides = [2**bit for bit in reversed(range(_MAX_CUTS_PER_CELL.bit_length()))]
    return F.aggregate(F.lit(strides), F.lit(0), advance)


def _preceding_window(window: WindowSpec, *order_by: Column) -> WindowSpec:
    return window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)


def transitions(
    events: DataFrame, state: Column, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Return one row per transition from a ``source`` state to a ``target`` state in a session.

    Every distinct event with a non-null ``state`` is a transition. A session's first transition
    has a null source, and an additional exit transition has a null target.
    """
    has_state = F.col("target").isNotNull()
    state_events = look_around(
        events.select("customer_id", "timestamp", "id", state.alias("target")),
        earlier={"source": last_non_null(F.col("target"))},
        later={"goes_on": any_event(has_state)},
        only=has_state,
        timeout_minutes=timeout_minutes,
    )
    step = F.struct("source", "target")
    exit_step = F.struct(F.col("target").alias("source"), F.lit(None).alias("target"))
    steps = F.when(F.col("goes_on"), F.array(step)).otherwise(F.array(step, exit_step))
    return state_events.select(*SESSION_KEY, "session_start", F.inline(steps))


@materialized
def count_steps(
    events: DataFrame,
    state: Column,
    timeout_minutes: float = TIMEOUT_MINUTES,
    until: Column | None = None,
) -> DataFrame:
    """Count the session transitions (``steps``) for each pair of ``source`` and ``target`` states.

    Every distinct event with a non-null ``state`` is a step; a session's first has a null source.
    The first event that matches ``until`` is its session's last step, even if its state is null.

    A slice never spans sessions, so the steps within it are counted without a session id. Only
    each slice's endpoints go through the per-customer window.
    """
    slice_keys = [CELL_COLUMN, *CUSTOMER_KEY, SLICE]
    states = F.col("states")
    slices = materialize(_states_by_slice(events, state, timeout_minutes, until))
    first_steps = _slice_initial_states(slices, timeout_minutes)
    multi_step_slices = slices.where(F.size(states) > 1)
    if until is not None:
        first_steps = materialize(first_steps)
        multi_step_slices = multi_step_slices.join(
            first_steps.where("is_over"), slice_keys, "left_anti"
        )
        first_steps = first_steps.where("NOT is_over")
    pairs = F.arrays_zip(
        *(F.slice(states, start, F.size(states) - 1) for start in (1, 2))
    )
    steps = first_steps.select("source", "target").union(
        multi_step_slices.select(F.inline(pairs))
    )
    return steps.groupBy("source", "target").agg(F.count("*").alias("steps"))


def _states_by_slice(
    events: DataFrame, state: Column, timeout_minutes: float, until: Column | None
) -> DataFrame:
    """Return each slice's time span, ``stops`` flag and ``states`` through the first stop event."""
    is_stop = (F.lit(False) if until is None else until).alias("stops")
    rows = events.select(
        *CUSTOMER_KEY, "timestamp", "id", state.alias("state"), is_stop
    )
    is_step = F.col("state").isNotNull() | F.col("stops")
    step = F.when(is_step, F.struct("timestamp", "id", "state", "stops"))
    stop_pos = F.array_position("steps.stops", True)
    states = F.col("steps.state")
    return (
        _with_slice(
            with_time_cell(rows, timeout_minutes), CUSTOMER_KEY, is_counted=False
        )
        .groupBy(CELL_COLUMN, *CUSTOMER_KEY, SLICE)
        .agg(
            F.min("timestamp").alias("start"),
            F.max("timestamp").alias("end"),
            F.sort_array(F.collect_set(step)).alias("steps"),
        )
        .withColumn("stops", stop_pos > 0)
        .withColumn(
            "states",
            F.when(stop_pos > 0, F.slice(states, 1, stop_pos)).otherwise(states),
        )
        .drop("steps")
    )


def _slice_initial_states(slices: DataFrame, timeout_minutes: float) -> DataFrame:
    """Return each slice's first step, flagged ``is_over`` if its session had an earlier stop."""
    # All windows use the same ordering so that they share one sort.
    customer_window = Window.partitionBy(*CUSTOMER_KEY).orderBy(CELL_COLUMN, SLICE)
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_us = micros_between(F.lag("end").over(customer_window), "start")
    session_id = F.col("session_id")
    has_steps = F.col("has_steps")
    has_prior_step = (
        F.max(F.when(has_steps, session_id)).over(prior_window) == session_id
    )
    is_over = (
        F.max(F.when(F.col("stops"), session_id))
        .over(prior_window)
        .eqNullSafe(session_id)
    )
    endpoint_columns = {
        "has_steps": F.size("states") > 0,
        "target": F.get("states", 0),
        "last": F.try_element_at("states", F.lit(-1)),
    }
    source = F.when(has_prior_step, F.last("last", ignorenulls=True).over(prior_window))
    return (
        slices.withColumns(endpoint_columns)
        .drop("states")
        .withColumn("timed_out", idle_us > minutes_to_micros(timeout_minutes))
        .withColumn("session_id", F.count_if("timed_out").over(running_window))
        .withColumns({"source": source, "is_over": is_over})
        .where(has_steps)
        .select(CELL_COLUMN, *CUSTOMER_KEY, SLICE, "source", "target", "is_over")
    )


def explode_duplicates(events: DataFrame) -> DataFrame:
    """Expand each row into ``copies`` rows with a zero-based ``copy_no``.

    Copies are first shuffled in bounded batches, so a large group is exploded across many tasks.
    """
    batch_size = F.lit(COPIES_PER_PARCEL)
    copies = F.col("copies")
    batch_end = F.least(F.col("_parcel") + batch_size, copies) - 1
    return (
        events.withColumn(
            "_parcel", F.explode(F.sequence(F.lit(0), copies - 1, batch_size))
        )
        .repartition(
            shuffle_partitions(events.sparkSession), "id", "timestamp", "_parcel"
        )
        .withColumn("copy_no", F.explode(F.sequence("_parcel", batch_end)))
        .drop("_parcel")
    )


def _deduplicate_event_times(events: DataFrame) -> DataFrame:
    event_times = events.select("id", "customer_id", "timestamp")
    return deduplicate_with_counts(
        event_times.where("customer_id IS NOT NULL AND timestamp IS NOT NULL")
    )


def distinct_gaps(events: DataFrame) -> DataFrame:
    """Return distinct events with ``copies`` and ``gap_us`` (null for a customer's first event)."""
    timeline = look_around(
        _deduplicate_event_times(events),
        earlier={"previous_time": max_measure(F.col("timestamp"))},
        across_sessions=True,
    )
    gap_us = micros_between("previous_time", "timestamp")
    return timeline.select(
        "id", "customer_id", "timestamp", "copies", gap_us.alias("gap_us")
    )


def event_gaps(events: DataFrame, drop_first: bool = False) -> DataFrame:
    """Compute the time since the customer's previous event as ``gap_us`` and ``gap_minutes``.

    Gaps cross session boundaries. Duplicates of an event have a gap of 0. A customer's first
    event has a null gap and is dropped if ``drop_first`` is set.
    """
    duplicate_counts = (
        _deduplicate_event_times(events)
        .withColumn("copies", F.col("copies") - 1)
        .where("copies > 0")
    )
    originals = distinct_gaps(events).drop("copies")
    duplicates = (
        explode_duplicates(duplicate_counts)
        .withColumn("gap_us", F.lit(0))
        .select(originals.columns)
    )
    gaps = originals.union(duplicates).withColumn("gap_minutes", as_minutes("gap_us"))
    return gaps.where(F.col("gap_us").isNotNull()) if drop_first else gaps

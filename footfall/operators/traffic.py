"""Session traffic over time: daily metrics and hourly concurrency."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    as_minutes,
    date_of,
    floor_micros,
    from_epoch_micros,
    to_epoch_micros,
)
from footfall.operators.histograms import histogram
from footfall.operators.measures import max_measure, contains_order, min_measure
from footfall.operators.percentiles import median, summarize
from footfall.operators.sessions import session_table
from footfall.sources.literals import create_single_column_df
from footfall.vocabulary import TIMEOUT_MINUTES


def daily_summary(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Summarize session volume, bounces, conversion and median duration by session start date."""
    sessions = session_table(
        events,
        timeout_minutes,
        has_order=contains_order(),
        lowest_id=min_measure(F.col("id")),
        highest_id=max_measure(F.col("id")),
    ).withColumn("session_date", date_of("session_start"))
    previous_date = F.lag("session_date").over(
        Window.partitionBy("customer_id").orderBy("session_id")
    )
    counts = {
        "sessions": F.lit(1),
        "customers": (~F.col("session_date").eqNullSafe(previous_date)).cast("int"),
        "new_customers": (F.col("session_id") == 1).cast("int"),
        "events": F.col("events"),
        "bounces": (F.col("lowest_id") == F.col("highest_id")).cast("int"),
        "purchase_sessions": F.col("has_order").cast("int"),
    }
    daily = summarize(
        sessions, ["session_date"], {"median_us": median("duration_us")}, counts
    )
    return daily.select(
        "session_date",
        *counts,
        (F.col("purchase_sessions") / F.col("sessions")).alias("conversion_rate"),
        as_minutes("median_us").alias("median_minutes"),
    )


def durations_by_outcome(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Build duration histograms for sessions with and without an order."""
    outcomes = create_single_column_df(
        events.sparkSession, (False, True), "has_order boolean"
    )
    sessions = session_table(events, timeout_minutes, has_order=contains_order())
    return histogram(sessions, "duration_us", outcomes)


def _split_by_period(sessions: DataFrame, period_us: int) -> DataFrame:
    """Explode sessions into one row per overlapping ``period``, in epoch microseconds."""
    spans = sessions.select(
        to_epoch_micros("session_start").alias("start"),
        to_epoch_micros("session_end").alias("end"),
    )
    periods = F.sequence(floor_micros("start", period_us), "end", F.lit(period_us))
    return spans.withColumn("period", F.explode(periods)).withColumn(
        "next_period", F.col("period") + period_us
    )


def session_minutes_by_date(sessions: DataFrame) -> DataFrame:
    """Allocate session time to calendar dates and count the sessions that cross midnight."""
    overlap_us = F.least("end", "next_period") - F.greatest("start", "period")
    return (
        _split_by_period(sessions, MICROS_PER_DAY)
        .groupBy(date_of(from_epoch_micros("period")).alias("calendar_date"))
        .agg(
            F.count("*").alias("sessions"),
            F.count_if(F.col("start") < F.col("period")).alias("carried_in"),
            F.count_if(F.col("end") >= F.col("next_period")).alias("carried_out"),
            F.sum(as_minutes(overlap_us)).alias("minutes"),
        )
    )


def hourly_concurrency(sessions: DataFrame) -> DataFrame:
    """Return the open session count, peak concurrency and time of the peak for each hour.

    A session is open from its first event to its last, inclusive. A sweep line over session opens
    and closes runs within each second, then over the seconds of each hour. A session carried over
    from the previous hour reopens at the start of the hour, so hours are computed independently.
    """
    opening = F.struct(
        F.greatest("start", "period").alias("instant"), F.lit(True).alias("opens")
    )
    closing = F.struct(F.col("end").alias("instant"), F.lit(False).alias("opens"))
    instants = (
        _split_by_period(sessions, MICROS_PER_HOUR)
        .select("next_period", F.inline(F.array(opening, closing)))
        .where(F.col("instant") < F.col("next_period"))
        .groupBy("instant")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
        .withColumns({"peak": F.col("opened"), "peak_at": F.col("instant")})
    )
    hourly = _merge_concurrency_steps(
        _merge_concurrency_steps(instants, MICROS_PER_SECOND), MICROS_PER_HOUR
    )
    return hourly.select(
        from_epoch_micros("instant").alias("hour_start"),
        F.col("opened").alias("open_sessions"),
        F.col("peak").alias("peak_sessions"),
        from_epoch_micros("peak_at").alias("peak_time"),
    )


def _merge_concurrency_steps(steps: DataFrame, period_us: int) -> DataFrame:
    """Roll up steps into longer periods. A step's ``peak`` is relative to its starting level."""
    delta = F.col("opened") - F.col("closed")
    starting_level = (
        F.sum(delta).over(Window.partitionBy("period").orderBy("instant")) - delta
    )
    peak_sort_key = F.struct((-F.col("peak")).alias("depth"), "peak_at")
    return (
        steps.withColumn("period", floor_micros("instant", period_us))
        .withColumn("peak", starting_level + F.col("peak"))
        .groupBy(F.col("period").alias("instant"))
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("closed").alias("closed"),
            F.max("peak").alias("peak"),
            F.min(peak_sort_key)["peak_at"].alias("peak_at"),
        )
    )

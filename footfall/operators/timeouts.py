"""Event gap and session duration distributions for choosing a session timeout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.time import as_minutes, minutes_to_micros
from footfall.operators.histograms import histogram
from footfall.operators.percentiles import Percentile, median, summarize
from footfall.operators.sessions import (
    idle_gap_micros,
    sessions_by_timeout,
    aggregate_time_cells,
)
from footfall.sources.literals import create_single_column_df
from footfall.vocabulary import CANDIDATE_TIMEOUTS, HISTOGRAM_BINS, HISTOGRAM_MINUTES


def gap_histogram(events: DataFrame) -> DataFrame:
    """Build a histogram of the gaps between a customer's consecutive events, including zeros.

    Time cells are one bin wide, so gaps within a cell all fall in the first bin and the events
    need no sorting.
    """
    cells = aggregate_time_cells(events, HISTOGRAM_MINUTES / HISTOGRAM_BINS)
    inter_cell = F.struct(F.col("idle_us").alias("gap_us"), F.lit(1).alias("gaps"))
    intra_cell = F.struct(F.lit(0).alias("gap_us"), (F.col("events") - 1).alias("gaps"))
    gaps = cells.withColumn("idle_us", idle_gap_micros()).select(
        F.inline(F.array(inter_cell, intra_cell))
    )
    return histogram(gaps, "gap_us", weight=F.col("gaps")).drop("share")


def duration_histogram(sessions: DataFrame) -> DataFrame:
    return histogram(sessions, "duration_us").drop("share")


def timeout_sweep(
    events: DataFrame,
    min_timeout: int = min(CANDIDATE_TIMEOUTS),
    max_timeout: int = max(CANDIDATE_TIMEOUTS),
) -> DataFrame:
    """Build a session duration histogram per integer ``timeout_minutes`` in an inclusive range."""
    if min_timeout > max_timeout:
        raise ValueError(
            f"No timeout lies between {min_timeout} and {max_timeout} minutes."
        )
    timeouts = range(min_timeout, max_timeout + 1)
    groups = create_single_column_df(
        events.sparkSession, timeouts, "timeout_minutes int"
    )
    return histogram(sessions_by_timeout(events, timeouts), "duration_us", groups).drop(
        "share"
    )


def timeout_study(events: DataFrame, min_timeout: int, max_timeout: int) -> DataFrame:
    """Union the ``gap`` histogram, labeled with timeout 0, and the ``duration`` histograms."""
    gaps = gap_histogram(events).select(
        F.lit("gap").alias("series"), F.lit(0).alias("timeout_minutes"), "*"
    )
    durations = timeout_sweep(events, min_timeout, max_timeout)
    return gaps.unionByName(durations.withColumn("series", F.lit("duration")))


def duration_summary_by_timeout(
    events: DataFrame, timeouts: Sequence[int]
) -> DataFrame:
    """Return total, short and long session counts and duration statistics for each timeout."""
    duration = F.col("duration_us")
    summary = summarize(
        sessions_by_timeout(events, timeouts),
        by=["timeout_minutes"],
        percentiles={
            "median_us": median("duration_us"),
            "p90_us": Percentile("duration_us", 0.9),
        },
        totals={
            "sessions": F.lit(1),
            "under_1_minute": (duration < minutes_to_micros(1)).cast("int"),
            "from_30_minutes": (duration >= minutes_to_micros(30)).cast("int"),
            "minutes": F.col("duration_minutes"),
        },
        groups=create_single_column_df(
            events.sparkSession, timeouts, "timeout_minutes int"
        ),
    )
    return summary.select(
        "timeout_minutes",
        "sessions",
        "under_1_minute",
        "from_30_minutes",
        as_minutes("median_us").alias("median_minutes"),
        as_minutes("p90_us").alias("p90_minutes"),
        F.try_divide("minutes", "sessions").alias("mean_minutes"),
    )

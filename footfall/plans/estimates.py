"""Approximate aggregations and sampling, for when exact results are too expensive."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sketches
from footfall.operators.customers import sample_customers
from footfall.operators.order_metrics import order_sessions
from footfall.operators.sessions import SESSION_KEY, session_table
from footfall.plans.inputs import read_history
from footfall.sources.dataset import read_shop_events
from footfall.sources.scratch import resolve_output_folder
from footfall.sources.tables import overwrite_table


def approx_order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the order metrics from quantile sketches, with a rank error of at most 0.1%."""
    return sketches.approximate_order_metrics(
        order_sessions(read_history(spark, data_dir))
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weekly percentiles of the gaps between events to validate the session timeout."""
    return sketches.weekly_gap_quantiles(read_history(spark, data_dir))


def approx_distinct_visitors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily sketches and use them to estimate distinct visitors by day, week and month."""
    daily_sketches = sketches.daily_visitor_sketches(read_shop_events(spark, data_dir))
    stored_sketches = overwrite_table(
        daily_sketches, f"{resolve_output_folder(spark, output_dir)}/daily_visitors"
    )
    return sketches.visitors_by_period(stored_sketches)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customers, IPs, pages, referrers and search queries in at least 1% of rows."""
    columns = ("customer_id", "ip", "page", "referrer", "query")
    return sketches.heavy_hitters(read_shop_events(spark, data_dir), columns)


def sample_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sessions for a deterministic 10% sample of customers, keeping sessions intact."""
    sessions = session_table(
        sample_customers(read_history(spark, data_dir), fraction=0.1)
    )
    return sessions.select(*SESSION_KEY, "session_start", "session_end", "events")

"""Clickstream sessions and purchase metrics on Spark."""

from footfall.operators.cleaning import identified
from footfall.operators.order_metrics import order_metrics, order_sessions
from footfall.operators.sessions import session_table, sessionize
from footfall.operators.timeline import event_gaps, look_around
from footfall.runtime import spark_session
from footfall.sources.log_files import LogFolder

__all__ = [
    "LogFolder",
    "event_gaps",
    "identified",
    "look_around",
    "order_metrics",
    "order_sessions",
    "session_table",
    "sessionize",
    "spark_session",
]

"""Expressions over the standard event columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import normalize_search_term, url_without_parameters
from footfall.vocabulary import PAGE_VIEW, SEARCH


def is_event_type(event_type: str) -> Column:
    """Check for an exact event type match. Null-safe: a null type yields false."""
    return F.col("event_type").eqNullSafe(event_type)


def is_identified() -> Column:
    """Check that ``customer_id`` and ``ip`` are non-null. Zero and empty strings are valid."""
    return F.col("customer_id").isNotNull() & F.col("ip").isNotNull()


def has_device() -> Column:
    return F.col("ip").isNotNull() & F.col("user_agent").isNotNull()


def event_sort_key() -> Column:
    """Return a chronological sort key: timestamp, then id as the tie-breaker."""
    return F.struct("timestamp", "id")


def viewed_page() -> Column:
    """Return a page view's URL without parameters, or null for other events."""
    return F.when(is_event_type(PAGE_VIEW), url_without_parameters(F.col("page")))


def searched_term() -> Column:
    """Return the normalized search term, or null for other events and empty searches."""
    return F.when(is_event_type(SEARCH), normalize_search_term(F.col("query")))


def customer_id_hash() -> Column:
    """Return the SHA-256 hash of ``customer_id``, retained to recognize erased customers."""
    return F.sha2(F.col("customer_id").cast("string"), 256).alias("digest")

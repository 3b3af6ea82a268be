"""Normalization of free-text event fields: URLs, search queries and user agents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# In order of precedence: a crawler that also claims to be a phone is a bot.
DEVICE_CLASSES = ("bot", "tablet", "phone", "desktop")


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only ASCII whitespace."""
    return ~text.rlike(r"\S")


def url_host(url: Column) -> Column:
    """Extract the lowercased URL host without its port, or null if there is no host."""
    return F.nullif(F.lower(F.regexp_extract(url, "://([^/:?#]*)", 1)), F.lit(""))


def url_without_parameters(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def normalize_search_term(query: Column) -> Column:
    """Lowercase the query, then collapse and trim ASCII whitespace; return null if empty."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(query), r"\s+", " ")), F.lit(""))


def device_class(user_agent: Column) -> Column:
    """Return the first of ``DEVICE_CLASSES`` in the user agent (case-insensitive), or ``other``."""
    matches = [F.when(user_agent.rlike(f"(?i){name}"), name) for name in DEVICE_CLASSES]
    return F.coalesce(*matches, F.lit("other"))

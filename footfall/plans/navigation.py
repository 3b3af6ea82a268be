"""Clickstream navigation analysis: page engagement, page transitions and session paths."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import pages, paths
from footfall.plans import sql
from footfall.plans.inputs import read_history


def _steps(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.count_page_transitions(read_history(spark, data_dir))


_VIEWS = f"""
    SELECT *, lag(viewed) OVER ({sql.SESSION_WINDOW}) AS previous,
        lead(viewed) OVER ({sql.SESSION_WINDOW}) AS upcoming
    FROM (
        SELECT *, {sql.VIEWED_PAGE} AS viewed,
            (epoch_us(lead(timestamp) OVER ({sql.SESSION_WINDOW})) - epoch_us(timestamp)) / 1e6 AS dwell
        FROM ({sql.sessionize_query(sql.DISTINCT_HISTORY)})
    )
    WHERE viewed IS NOT NULL
"""


def page_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute views, entries, exits and median dwell time per page."""
    return pages.compute_page_engagement(read_history(spark, data_dir))


PAGE_ENGAGEMENT_SQL = f"""
    SELECT viewed AS page, count(*) AS views, count(DISTINCT (customer_id, session_id)) AS sessions,
        count(*) FILTER (previous IS NULL) AS entries, count(*) FILTER (upcoming IS NULL) AS exits,
        median(dwell) AS median_dwell_seconds
    FROM ({_VIEWS}) GROUP BY viewed
"""


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the navigation graph of page-to-page transition counts and probabilities."""
    return pages.transition_probabilities(_steps(spark, data_dir))


PAGE_TRANSITIONS_SQL = f"""
    WITH views AS ({_VIEWS})
    SELECT from_page, to_page, count(*) AS transitions,
        count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS probability
    FROM (
        SELECT viewed AS from_page, coalesce(upcoming, '(end)') AS to_page FROM views
        UNION ALL SELECT '(start)', viewed FROM views WHERE previous IS NULL
    )
    GROUP BY from_page, to_page
"""


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages with PageRank over the navigation graph."""
    return pages.page_rank(_steps(spark, data_dir))


def page_depth_from_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's click depth from the main entry page to find hard-to-reach pages."""
    return pages.depth_from_entry(_steps(spark, data_dir))


def order_probability_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability that navigation from each page ends in an order."""
    return pages.order_probabilities(read_history(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most common session paths, as sequences of event types."""
    return paths.top_paths(read_history(spark, data_dir))


TOP_SESSION_PATHS_SQL = f"""
    WITH paths AS (
        SELECT customer_id, session_id, string_agg(step, '>' ORDER BY timestamp, id) AS path
        FROM (
            SELECT *, coalesce(event_type, '(none)') AS step FROM ({sql.sessionize_query()})
            QUALIFY step IS DISTINCT FROM lag(step) OVER ({sql.SESSION_WINDOW})
        )
        GROUP BY ALL
    )
    SELECT row_number() OVER (ORDER BY count(*) DESC, path)::INTEGER AS path_rank, path,
        count(*) AS sessions, count(*) / sum(count(*)) OVER () AS share,
        median(duration_minutes) AS median_minutes
    FROM paths JOIN ({sql.SESSIONS}) USING (customer_id, session_id)
    GROUP BY path QUALIFY path_rank <= 100
"""


def frequent_event_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent event sequences across sessions, with support and purchase session counts."""
    return paths.frequent_sequences(read_history(spark, data_dir))


FREQUENT_EVENT_SEQUENCES_SQL = f"""
    WITH RECURSIVE placed AS (
        SELECT *, row_number() OVER ({sql.SESSION_WINDOW}) AS place
        FROM ({sql.sessionize_query(sql.DISTINCT_HISTORY)}) WHERE event_type IS NOT NULL
    ),
    matches(customer_id, session_id, types, place) AS (
        SELECT customer_id, session_id, [event_type], min(place) FROM placed GROUP BY ALL
        UNION ALL
        SELECT customer_id, session_id, list_append(types, event_type), min(placed.place)
        FROM matches JOIN placed USING (customer_id, session_id)
        WHERE placed.place > matches.place AND len(types) < 4
        GROUP BY ALL
    )
    SELECT array_to_string(types, '>') AS pattern, count(*) AS sessions,
        count(*) / all_sessions AS support, count(*) FILTER (has_order) AS purchase_sessions
    FROM matches
    JOIN (SELECT *, count(*) OVER () AS all_sessions FROM ({sql.SESSIONS}))
        USING (customer_id, session_id)
    WHERE len(types) >= 2
    GROUP BY types, all_sessions HAVING count(*) * 100 >= all_sessions
"""

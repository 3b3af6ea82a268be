"""Session duration and purchase attribution by referrer."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import referrers
from footfall.plans import sql
from footfall.plans.inputs import read_history


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrers.sessions_with_referrer(read_history(spark, data_dir))


_REFERRED_SESSIONS = f"""
    FROM ({sql.SESSIONS})
    JOIN (
        SELECT customer_id, session_id,
            any_value(referrer ORDER BY timestamp, id) AS first_referrer,
            coalesce(any_value({sql.REFERRER_HOST} ORDER BY timestamp, id), '(none)') AS host
        FROM ({sql.sessionize_query()}) GROUP BY ALL
    ) USING (customer_id, session_id)
"""


def duration_by_referrer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session count and the median and mean duration by first referrer."""
    return referrers.durations_by_referrer(read_history(spark, data_dir))


DURATION_BY_REFERRER_SQL = f"""
    SELECT first_referrer AS referrer, count(*) AS sessions,
        median(duration_minutes) AS median_minutes, avg(duration_minutes) AS mean_minutes
    FROM ({_REFERRED_SESSIONS}) GROUP BY first_referrer
"""


def referrer_duration_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session durations across referrer hosts with a Kruskal-Wallis H test."""
    return referrers.duration_rank_test(_sessions(spark, data_dir))


REFERRER_DURATION_TEST_SQL = f"""
    WITH ranked AS (
        SELECT host, count(*) OVER () AS n,
            rank() OVER (ORDER BY duration_us) + (count(*) OVER (PARTITION BY duration_us) - 1) / 2
                AS place
        FROM ({_REFERRED_SESSIONS})
    )
    SELECT host, sessions, mean_rank, count(*) OVER () - 1 AS degrees_of_freedom,
        (n - 1) * sum(sessions * (mean_rank - (n + 1) / 2) ^ 2) OVER ()
            / nullif(sum(squares) OVER (), 0) AS h_statistic
    FROM (
        SELECT host, n, count(*) AS sessions, avg(place) AS mean_rank,
            sum((place - (n + 1) / 2) ^ 2) AS squares
        FROM ranked GROUP BY host, n
    )
"""


def referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchases to referrer hosts using first-touch, last-touch and linear models."""
    return referrers.touch_attribution(_sessions(spark, data_dir))


REFERRER_ATTRIBUTION_SQL = f"""
    WITH journeys AS (
        SELECT *, min(session_id) FILTER (has_order)
            OVER (PARTITION BY customer_id ORDER BY session_id DESC) AS closed_by
        FROM ({_REFERRED_SESSIONS}) QUALIFY closed_by IS NOT NULL
    )
    SELECT host, count(*) FILTER (session_id = closed_by - size + 1) AS first_touch,
        count(*) FILTER (session_id = closed_by) AS last_touch, sum(1 / size) AS linear_credit
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, closed_by) AS size FROM journeys)
    GROUP BY host
"""


def referrer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of first orders that would be lost by removing each referrer host."""
    return referrers.removal_effects(_sessions(spark, data_dir))

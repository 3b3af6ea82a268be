"""Analysis jobs for choosing the session timeout."""

from pyspark.sql import DataFrame, SparkSession

from footfall.models.timeout import learn_timeout
from footfall.operators import timeouts
from footfall.operators.sessions import session_table
from footfall.plans import sql
from footfall.plans.inputs import read_history, read_repartitioned_lines
from footfall.sources.scratch import resolve_output_folder
from footfall.store.studies import publish_timeout_study
from footfall.vocabulary import CANDIDATE_TIMEOUTS, CUSTOMARY_TIMEOUTS


def _gap_histogram_sql(events: str) -> str:
    gaps = f"""
        SELECT epoch_us(timestamp)
            - epoch_us(lag(timestamp) OVER (PARTITION BY customer_id ORDER BY timestamp)) AS gap_us
        FROM ({events})
    """
    return sql.histogram_query(gaps, "gap_us")


def _timeout_sweep_sql(events: str) -> str:
    return " UNION ALL ".join(
        f"""SELECT {minutes} AS timeout_minutes, *
        FROM ({sql.histogram_query(sql.sessions_query(sql.sessionize_query(events, minutes)), "duration_us")})"""
        for minutes in range(5, 11)
    )


def timeout_analysis_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_timeout: int = min(CANDIDATE_TIMEOUTS),
    max_timeout: int = max(CANDIDATE_TIMEOUTS),
) -> DataFrame:
    """From raw lines, write a gap histogram and one duration histogram per candidate timeout."""
    output_path = resolve_output_folder(spark, output_dir)
    return publish_timeout_study(
        read_repartitioned_lines(spark, data_dir), output_path, min_timeout, max_timeout
    )


TIMEOUT_ANALYSIS_REPORT_SQL = f"""
    WITH kept AS ({sql.VALID_LINES})
    SELECT 'gap' AS series, 0 AS timeout_minutes, * FROM ({_gap_histogram_sql("FROM kept")})
    UNION ALL SELECT 'duration', * FROM ({_timeout_sweep_sql("FROM kept")})
"""


def gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of gaps between each customer's consecutive historical events."""
    return timeouts.gap_histogram(read_history(spark, data_dir))


GAP_HISTOGRAM_SQL = _gap_histogram_sql(sql.HISTORY)


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of historical session durations using the default timeout."""
    return timeouts.duration_histogram(session_table(read_history(spark, data_dir)))


DURATION_HISTOGRAM_SQL = sql.histogram_query(sql.SESSIONS, "duration_us")


def timeout_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of historical session durations for each candidate timeout."""
    return timeouts.timeout_sweep(read_history(spark, data_dir))


TIMEOUT_SWEEP_SQL = _timeout_sweep_sql(sql.HISTORY)


def timeout_sweep_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total, short and long session counts and duration statistics for each timeout."""
    return timeouts.duration_summary_by_timeout(
        read_history(spark, data_dir), CANDIDATE_TIMEOUTS + CUSTOMARY_TIMEOUTS
    )


TIMEOUT_SWEEP_SUMMARY_SQL = " UNION ALL ".join(f"""
    SELECT {minutes} AS timeout_minutes,
        count(*) AS sessions,
        count(*) FILTER (duration_minutes < 1) AS under_1_minute,
        count(*) FILTER (duration_minutes >= 30) AS from_30_minutes,
        median(duration_minutes) AS median_minutes,
        quantile_cont(duration_minutes, 0.9) AS p90_minutes,
        avg(duration_minutes) AS mean_minutes
    FROM ({sql.sessions_query(sql.sessionize_query(minutes=minutes))})
    """ for minutes in (5, 6, 7, 8, 9, 10, 15, 30, 60))


def learn_session_timeout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the timeout that best separates within-session from between-session gaps."""
    return learn_timeout(read_history(spark, data_dir))

"""Shared SQL fragments for the DuckDB reference queries that define expected job output.

Most jobs have a matching ``NAME_SQL`` constant that computes the same result in SQL written for
clarity rather than scale. It is the job's specification, and tests compare the job against it.
"""

IDENTIFIED_FILTER = (
    "customer_id IS NOT NULL AND ip IS NOT NULL AND timestamp IS NOT NULL"
)
HISTORY = f"SELECT * FROM shop_events WHERE {IDENTIFIED_FILTER}"
DISTINCT_HISTORY = f"SELECT DISTINCT * FROM shop_events WHERE {IDENTIFIED_FILTER}"
DELIVERED_EVENTS = f"SELECT * FROM event_batches WHERE {IDENTIFIED_FILTER}"

CLEAN_COLUMNS = """
    id, event_type, timestamp, customer_id::VARCHAR AS customer_id, user_agent, ip,
    query, page, referrer
"""
STORED_COLUMNS = f"{CLEAN_COLUMNS}, session_id"

SESSION_WINDOW = "PARTITION BY customer_id, session_id ORDER BY timestamp, id"
REFERRER_HOST = "nullif(lower(regexp_extract(referrer, '://([^/:?#]*)', 1)), '')"
VIEWED_PAGE = (
    "CASE WHEN event_type = 'page_view' THEN regexp_extract(page, '^[^?#]*') END"
)
SEARCH_TERM = r"""CASE WHEN event_type = 'search'
    THEN nullif(trim(regexp_replace(lower(query), '[ \t\n\v\f\r]+', ' ', 'g'), ' '), '') END"""
EVENT_TIME = r"""CASE WHEN regexp_full_match(timestamp_text,
        '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        AND timestamp_text NOT LIKE '0000%'
    THEN try_cast(timestamp_text AS TIMESTAMP) END"""

JSON_OBJECTS = """
    SELECT *, CASE WHEN json_valid(line) THEN
        CASE WHEN json_type(line) = 'OBJECT' THEN line::JSON END END AS doc
    FROM event_lines
"""
DECODED_LINES = rf"""
    SELECT line_id, file_name, line,
        CASE WHEN json_type(doc, '$.id') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.id' AS BIGINT) END AS id,
        doc ->> '$.type' AS event_type,
        doc ->> '$.event.timestamp' AS timestamp_text,
        doc ->> '$.event."customer-id"' AS customer_id,
        doc ->> '$.event."user-agent"' AS user_agent,
        doc ->> '$.event.ip' AS ip,
        doc ->> '$.event.query' AS query,
        doc ->> '$.event.page' AS page,
        doc ->> '$.event.referrer' AS referrer,
        CASE WHEN json_type(doc, '$.event.product') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.event.product' AS BIGINT) END AS product,
        CASE WHEN json_type(doc, '$.event.position') LIKE '%BIGINT'
            THEN try_cast(doc ->> '$.event.position' AS BIGINT) END AS position,
        {EVENT_TIME} AS timestamp,
        CASE
            WHEN regexp_full_match(line, '[ \t\n\v\f\r]*') THEN 'blank'
            WHEN doc IS NULL
                OR (id IS NULL AND json_type(doc, '$.id') <> 'NULL')
                OR json_type(doc, '$.event') NOT IN ('OBJECT', 'NULL') THEN 'malformed'
            WHEN customer_id IS NULL THEN 'anonymous'
            WHEN ip IS NULL THEN 'no_ip'
            WHEN timestamp IS NULL THEN 'bad_time'
            ELSE 'kept'
        END AS outcome
    FROM ({JSON_OBJECTS})
"""
VALID_LINES = f"SELECT * FROM ({DECODED_LINES}) WHERE outcome = 'kept'"


def history_and_first_deliveries(condition: str = "true") -> str:
    """Build SQL for distinct history plus each new id's first delivery matching ``condition``."""
    return f"""
        {DISTINCT_HISTORY}
        UNION ALL BY NAME
        ({DELIVERED_EVENTS} AND {condition} AND id IS NOT NULL AND id NOT IN (SELECT id FROM ({HISTORY}))
         QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no, delivery_id) = 1)
    """


def sessionize_query(
    source: str = HISTORY, minutes: int | str = 8, keys: str = "customer_id"
) -> str:
    """Build SQL that adds a ``session_id`` to each row of ``source``."""
    window_spec = f"(PARTITION BY {keys} ORDER BY timestamp)"
    return f"""
        SELECT * EXCLUDE (gap_us),
            1 + count(CASE WHEN gap_us > {minutes}::BIGINT * 60000000 THEN 1 END) OVER {window_spec}
                AS session_id
        FROM (
            SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER {window_spec}) AS gap_us
            FROM ({source})
        )
    """


def sessions_query(sessionized_events: str, keys: str = "customer_id") -> str:
    """Build SQL that aggregates events with a ``session_id`` into one row per session."""
    return f"""
        SELECT {keys}, session_id,
            min(timestamp) AS session_start,
            max(timestamp) AS session_end,
            count(*) AS events,
            epoch_us(max(timestamp)) - epoch_us(min(timestamp)) AS duration_us,
            duration_us / 6e7 AS duration_minutes,
            min(timestamp) FILTER (event_type = 'placed_order') AS order_time,
            order_time IS NOT NULL AS has_order
        FROM ({sessionized_events})
        GROUP BY {keys}, session_id
    """


def order_metrics_query(sessions: str, cohort_expr: str = "true") -> str:
    """Build SQL for the order metrics and counts, grouped by ``cohort_expr`` as ``cohort``."""
    return f"""
        SELECT cohort,
            count(*) AS sessions,
            count(*) FILTER (qualifies) AS qualifying_sessions,
            count(DISTINCT customer_id) FILTER (qualifies) AS customers,
            median(visits) FILTER (place = 1 AND visits > 0) AS median_visits_before_order,
            median(duration_minutes) FILTER (qualifies)
                AS median_session_duration_minutes_before_order
        FROM (
            SELECT *, count(*) FILTER (qualifies) OVER own AS visits, row_number() OVER own AS place
            FROM (
                SELECT *, session_start < min(order_time) OVER (PARTITION BY cohort, customer_id)
                    AS qualifies
                FROM (SELECT *, {cohort_expr} AS cohort FROM ({sessions}))
            )
            WINDOW own AS (PARTITION BY cohort, customer_id)
        )
        GROUP BY cohort
    """


def histogram_query(source: str, micros_col: str) -> str:
    """Build SQL for a histogram of a microsecond column, with 120 bins of 20 seconds."""
    return f"""
        SELECT bin::INTEGER AS bin, bin / 3 AS lo_minutes, (bin + 1) / 3 AS hi_minutes,
            count({micros_col}) AS n
        FROM range(120) bins(bin)
        LEFT JOIN ({source}) ON {micros_col} <= 2400000000 AND bin = least({micros_col} // 20000000, 119)
        GROUP BY bins.bin
    """


HISTORY_AND_FIRST_DELIVERIES = history_and_first_deliveries()
SESSIONS = sessions_query(sessionize_query())
MEDIAN_COLUMNS = (
    "median_visits_before_order, median_session_duration_minutes_before_order"
)
SINGLE_COHORT = "(SELECT true AS cohort)"

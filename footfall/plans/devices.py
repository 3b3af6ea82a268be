"""Device-aware sessionization, anonymous visitor analysis and bot detection."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import devices, visitors
from footfall.operators.sessions import sessionize
from footfall.plans import sql
from footfall.plans.inputs import read_history
from footfall.sources.dataset import read_shop_events

_DEVICE_EVENT = ("id", "customer_id", "user_agent", "timestamp")
_PER_DEVICE = "customer_id, user_agent"
_VISITOR = "ip, user_agent"


def sessions_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events separately for each customer and device."""
    events = read_history(spark, data_dir).select(*_DEVICE_EVENT)
    return sessionize(events, keys=devices.CUSTOMER_DEVICE_KEY)


SESSIONS_PER_DEVICE_SQL = f"""
    SELECT id, customer_id, user_agent, timestamp, session_id
    FROM ({sql.sessionize_query(keys=_PER_DEVICE)})
"""


def device_switch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per customer, using a shorter timeout when the device changes."""
    return devices.sessionize_device_switch(
        read_history(spark, data_dir).select(*_DEVICE_EVENT)
    )


_SWITCH_NUMBERED = f"""
    SELECT *,
        1 + count(*) FILTER (gap_us > 480000000 OR (switched AND gap_us >= 120000000))
            OVER (PARTITION BY customer_id ORDER BY timestamp, id) AS session_id
    FROM (
        SELECT *, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER timeline) AS gap_us,
            user_agent IS DISTINCT FROM lag(user_agent) OVER timeline AS switched
        FROM ({sql.HISTORY})
        WINDOW timeline AS (PARTITION BY customer_id ORDER BY timestamp, id)
    )
"""
DEVICE_SWITCH_SESSIONS_SQL = f"""
    SELECT id, customer_id, user_agent, timestamp, session_id FROM ({_SWITCH_NUMBERED})
"""


def device_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session counts and order metrics across the three device policies."""
    return devices.compare_device_policies(read_history(spark, data_dir))


_POLICY_SESSIONS = f"""
    SELECT 'merged' AS policy, * FROM ({sql.SESSIONS})
    UNION ALL BY NAME SELECT 'switch' AS policy, * FROM ({sql.sessions_query(_SWITCH_NUMBERED)})
    UNION ALL BY NAME SELECT 'separate' AS policy, *
    FROM ({sql.sessions_query(sql.sessionize_query(keys=_PER_DEVICE), _PER_DEVICE)})
"""
DEVICE_POLICY_COMPARISON_SQL = f"""
    SELECT cohort AS policy, coalesce(sessions, 0) AS sessions, {sql.MEDIAN_COLUMNS}
    FROM (SELECT unnest(['merged', 'separate', 'switch']) AS cohort)
    LEFT JOIN ({sql.order_metrics_query(_POLICY_SESSIONS, "policy")}) USING (cohort)
"""


def device_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count, duration and conversions over a cube of device class and weekday."""
    return devices.device_class_totals(read_history(spark, data_dir))


DEVICE_CLASS_ROLLUP_SQL = f"""
    WITH entries AS (
        SELECT customer_id, session_id, isodow(timestamp)::INTEGER AS day,
            CASE WHEN regexp_matches(user_agent, '[Bb][Oo][Tt]') THEN 'bot'
                WHEN regexp_matches(user_agent, '[Tt][Aa][Bb][Ll][Ee][Tt]') THEN 'tablet'
                WHEN regexp_matches(user_agent, '[Pp][Hh][Oo][Nn][Ee]') THEN 'phone'
                WHEN regexp_matches(user_agent, '[Dd][Ee][Ss][Kk][Tt][Oo][Pp]') THEN 'desktop'
                ELSE 'other' END AS kind
        FROM ({sql.sessionize_query()}) QUALIFY row_number() OVER ({sql.SESSION_WINDOW}) = 1
    )
    SELECT coalesce(kind, 'all') AS device_class, coalesce(day, 0) AS weekday,
        count(*) AS sessions, count(DISTINCT customer_id) AS customers,
        count(*) FILTER (has_order) AS purchase_sessions, median(duration_minutes) AS median_minutes
    FROM entries JOIN ({sql.SESSIONS}) USING (customer_id, session_id)
    GROUP BY CUBE (kind, day) HAVING count(*) > 0
"""


def anonymous_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions for anonymous traffic, keyed by IP address and user agent."""
    return visitors.anonymous_sessions(read_shop_events(spark, data_dir)).select(
        *visitors.DEVICE_KEY,
        "session_id",
        "session_start",
        "session_end",
        "events",
        "duration_minutes",
        "has_order",
    )


_ON_DEVICE = "ip IS NOT NULL AND user_agent IS NOT NULL AND timestamp IS NOT NULL"
_ANONYMOUS = f"FROM shop_events WHERE customer_id IS NULL AND {_ON_DEVICE}"
_DEVICE_VISITS = sql.sessionize_query(
    f"SELECT DISTINCT * FROM shop_events WHERE {_ON_DEVICE}", 8, _VISITOR
)
ANONYMOUS_VISITOR_SESSIONS_SQL = f"""
    SELECT * EXCLUDE (duration_us, order_time)
    FROM ({sql.sessions_query(sql.sessionize_query(_ANONYMOUS, keys=_VISITOR), _VISITOR)})
"""


def stitch_anonymous_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute anonymous events to the next customer who logs in during the same device session."""
    return visitors.stitch_to_logins(read_shop_events(spark, data_dir))


STITCH_ANONYMOUS_EVENTS_SQL = f"""
    WITH visits AS (FROM ({_DEVICE_VISITS}) WHERE ip <> '' AND user_agent <> '')
    SELECT guest.id, guest.timestamp, login.customer_id, login.id AS login_id,
        epoch_us(login.timestamp) - epoch_us(guest.timestamp) AS lead_us
    FROM visits guest JOIN visits login USING (ip, user_agent, session_id)
    WHERE guest.customer_id IS NULL AND login.customer_id IS NOT NULL
        AND (login.timestamp, login.id) > (guest.timestamp, guest.id)
    QUALIFY row_number() OVER (PARTITION BY guest.id ORDER BY login.timestamp, login.id) = 1
"""


def automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect high-volume, high-rate bot sessions, which skew gap and duration statistics."""
    return visitors.detect_automated_visits(read_shop_events(spark, data_dir))


AUTOMATED_TRAFFIC_SQL = f"""
    SELECT ip, user_agent, min(timestamp) AS visit_start, max(timestamp) AS visit_end,
        count(*) AS events,
        (epoch_us(visit_end) - epoch_us(visit_start)) / 1e6 / (count(*) - 1) AS mean_gap_seconds,
        count(DISTINCT customer_id) AS customers, user_agent ILIKE '%bot%' AS declared_bot
    FROM ({_DEVICE_VISITS})
    GROUP BY ip, user_agent, session_id HAVING count(*) >= 30 AND mean_gap_seconds < 3
"""


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer accounts linked by shared devices to find households and shared terminals."""
    return visitors.group_linked_customers(read_shop_events(spark, data_dir))


LINKED_CUSTOMER_GROUPS_SQL = """
    WITH RECURSIVE uses AS (
        SELECT DISTINCT customer_id, ip, user_agent FROM shop_events
        WHERE customer_id IS NOT NULL AND ip <> '' AND user_agent <> ''
    ),
    reach(customer_id, other) AS (
        SELECT customer_id, customer_id FROM uses
        UNION
        SELECT reach.customer_id, far.customer_id
        FROM reach JOIN uses near ON near.customer_id = reach.other
        JOIN uses far ON far.ip = near.ip AND far.user_agent = near.user_agent
    ),
    members AS (SELECT customer_id, min(other) AS group_id FROM reach GROUP BY customer_id)
    SELECT customer_id, group_id, group_customers, group_devices
    FROM members JOIN (
        SELECT group_id, count(DISTINCT customer_id) AS group_customers,
            count(DISTINCT (ip, user_agent)) AS group_devices
        FROM members JOIN uses USING (customer_id) GROUP BY group_id
    ) USING (group_id)
"""

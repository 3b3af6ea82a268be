"""Search, recommendation, cart and product analytics."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import searches, shopping
from footfall.operators.baskets import find_related_products
from footfall.plans import sql
from footfall.plans.inputs import read_history

_PLACED = f"""
    SELECT *, row_number() OVER ({sql.SESSION_WINDOW}) AS place
    FROM ({sql.sessionize_query(sql.DISTINCT_HISTORY)})
"""


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count first and returning sessions at each funnel stage: page view, cart and order."""
    return shopping.compute_funnel(read_history(spark, data_dir))


PURCHASE_FUNNEL_SQL = f"""
    WITH RECURSIVE placed AS ({_PLACED}),
    stages(stage, event_type) AS (
        VALUES (0, NULL), (1, 'page_view'), (2, 'add_product_to_cart'), (3, 'placed_order')
    ),
    reached(customer_id, session_id, stage, place) AS (
        SELECT DISTINCT customer_id, session_id, 0, 0::BIGINT FROM placed
        UNION ALL
        SELECT customer_id, session_id, stages.stage, min(placed.place)
        FROM reached JOIN placed USING (customer_id, session_id) JOIN stages USING (event_type)
        WHERE stages.stage = reached.stage + 1 AND placed.place > reached.place
        GROUP BY ALL
    )
    SELECT visit_kind, stages.stage, event_type, count(customer_id) AS sessions,
        count(customer_id) / nullif(
            lag(count(customer_id)) OVER (PARTITION BY visit_kind ORDER BY stages.stage), 0
        ) AS step_rate
    FROM (SELECT *, unnest(['first', 'returning']) AS visit_kind FROM stages) stages
    LEFT JOIN reached ON reached.stage = stages.stage AND (session_id = 1) = (visit_kind = 'first')
    GROUP BY visit_kind, stages.stage, event_type
    QUALIFY stages.stage > 0
"""


def cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ordered, removed and abandoned cart entries for each product."""
    return shopping.outcomes_by_product(
        shopping.build_cart_entries(read_history(spark, data_dir))
    )


CART_OUTCOMES_SQL = f"""
    WITH used AS ({sql.DISTINCT_HISTORY}),
    closings AS (
        SELECT added.customer_id, added.product, added.timestamp AS opened,
            closing.id AS closing_id, closing.event_type AS ending, closing.timestamp AS closed
        FROM (FROM used WHERE event_type = 'add_product_to_cart' AND product IS NOT NULL) added
        LEFT JOIN (
            FROM used WHERE event_type IN ('placed_order', 'remove_product_from_cart')
        ) closing ON closing.customer_id = added.customer_id
            AND (closing.timestamp, closing.id) > (added.timestamp, added.id)
            AND (closing.event_type = 'placed_order' OR closing.product = added.product)
        QUALIFY row_number() OVER (PARTITION BY added.id ORDER BY closing.timestamp, closing.id) = 1
    )
    SELECT product, count(*) AS entries,
        count(*) FILTER (ending = 'placed_order') AS ordered,
        count(*) FILTER (ending = 'remove_product_from_cart') AS removed,
        count(*) FILTER (ending IS NULL) AS left_in_cart,
        median(minutes) FILTER (ending = 'placed_order') AS median_minutes_to_order
    FROM (
        SELECT product, ending, (epoch_us(closed) - epoch_us(min(opened))) / 6e7 AS minutes
        FROM closings GROUP BY customer_id, product, closing_id, ending, closed
    )
    GROUP BY product
"""


def search_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count searches per term that lead to a cart addition or an order, or end the session."""
    return searches.search_outcomes(read_history(spark, data_dir))


SEARCH_CONVERSION_SQL = f"""
    SELECT term, count(*) AS searches, count(DISTINCT customer_id) AS customers,
        count(*) FILTER (adds > 0) AS followed_by_cart,
        count(*) FILTER (orders > 0) AS followed_by_order,
        count(*) FILTER (remaining = 0) AS exits
    FROM (
        SELECT customer_id, {sql.SEARCH_TERM} AS term, count(*) OVER later AS remaining,
            count(*) FILTER (event_type = 'add_product_to_cart') OVER later AS adds,
            count(*) FILTER (event_type = 'placed_order') OVER later AS orders
        FROM ({sql.sessionize_query(sql.DISTINCT_HISTORY)})
        WINDOW later AS ({sql.SESSION_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
    )
    WHERE term IS NOT NULL GROUP BY term
"""


def search_refinements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count query reformulations within sessions, as a source of synonyms and corrections."""
    return searches.count_query_reformulations(read_history(spark, data_dir))


SEARCH_REFINEMENTS_SQL = f"""
    SELECT from_term, to_term, count(*) AS refinements, count(DISTINCT customer_id) AS customers,
        count(*) / sum(count(*)) OVER (PARTITION BY from_term) AS share
    FROM (
        SELECT *, lag(to_term) OVER ({sql.SESSION_WINDOW}) AS from_term
        FROM (SELECT *, {sql.SEARCH_TERM} AS to_term FROM ({sql.sessionize_query()})) WHERE to_term IS NOT NULL
    )
    WHERE from_term <> to_term GROUP BY from_term, to_term
"""


def recommendation_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure cart and order conversion of recommendation clicks, by type and list position."""
    return shopping.recommendation_outcomes(read_history(spark, data_dir))


RECOMMENDATION_PERFORMANCE_SQL = f"""
    WITH placed AS (
        SELECT *, count(*) FILTER (event_type = 'placed_order')
            OVER (PARTITION BY customer_id, session_id ORDER BY place DESC) AS orders_ahead
        FROM ({_PLACED})
    )
    SELECT click.event_type, click.position, count(DISTINCT click.id) AS click_count,
        count(DISTINCT click.id) FILTER (added.id IS NOT NULL) AS carted,
        count(DISTINCT click.id) FILTER (added.orders_ahead > 0) AS ordered,
        carted / click_count AS cart_rate
    FROM placed click
    LEFT JOIN placed added
        ON added.customer_id = click.customer_id AND added.session_id = click.session_id
        AND added.product = click.product AND added.place > click.place
        AND added.event_type = 'add_product_to_cart'
    WHERE click.product IS NOT NULL AND click.position IS NOT NULL AND click.event_type IN
        ('visit_related_product', 'visit_recently_visited_product', 'visit_personal_recommendation')
    GROUP BY click.event_type, click.position
"""


def products_seen_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten related products for each product, ranked by session co-occurrence."""
    return find_related_products(read_history(spark, data_dir))


PRODUCTS_SEEN_TOGETHER_SQL = f"""
    WITH touches AS (
        SELECT *, count(*) OVER (PARTITION BY product) AS sessions
        FROM (SELECT DISTINCT customer_id, session_id, product FROM ({sql.sessionize_query()}))
    )
    SELECT one.product,
        row_number() OVER (PARTITION BY one.product ORDER BY count(*) DESC, other.product)::INTEGER
            AS pair_rank,
        other.product AS other_product, count(*) AS shared_sessions,
        count(*) / sqrt(one.sessions * other.sessions) AS cosine
    FROM touches one JOIN touches other USING (customer_id, session_id)
    WHERE one.product <> other.product
    GROUP BY one.product, other.product, one.sessions, other.sessions
    QUALIFY pair_rank <= 10
"""

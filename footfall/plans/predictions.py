"""Model training and scoring jobs that use a time-based train/test split."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.time import time_literal
from footfall.models import orders, returns, segments, surprise
from footfall.models.classifier import evaluate, with_score
from footfall.models.recommender import Recommender, count_hits
from footfall.operators.sessions import SESSION_KEY
from footfall.plans import sql
from footfall.plans.inputs import read_history
from footfall.sources.literals import create_literal_df
from footfall.sources.scratch import materialize, resolve_output_folder
from footfall.sources.tables import overwrite_table

# Holds out the last two weeks of the history.
CUTOFF = datetime(2025, 3, 17)


def predict_session_order(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the order probability of each session starting at or after the cutoff.

    Uses only features available at session start. The model is saved and reloaded before
    scoring, and evaluation metrics are written to ``order_model_quality``.
    """
    folder = resolve_output_folder(spark, output_dir)
    examples = materialize(orders.build_session_examples(read_history(spark, data_dir)))
    model_path = f"{folder}/order_models/{datetime.now():%Y%m%dT%H%M%S%f}"
    orders.fit_order_model(examples, cutoff).save(model_path)

    test_examples = examples.where(F.col("session_start") >= time_literal(cutoff))
    model = PipelineModel.load(model_path)
    scored = with_score(model, test_examples).select(*SESSION_KEY, "has_order", "score")
    overwrite_table(evaluate(scored, "has_order"), f"{folder}/order_model_quality")
    return scored


def predict_customer_return(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the probability that each customer known at the cutoff returns within two weeks.

    Evaluation metrics are written to ``return_model_quality``.
    """
    events = read_history(spark, data_dir)
    model = returns.fit_return_model(events, cutoff)
    scored = with_score(model, returns.build_customer_examples(events, cutoff))
    folder = resolve_output_folder(spark, output_dir)
    scores = overwrite_table(
        scored.select("customer_id", "returned", "score"), f"{folder}/return_scores"
    )
    overwrite_table(evaluate(scores, "returned"), f"{folder}/return_model_quality")
    return scores


def segment_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster sessions into four segments and write each segment's centroid and size."""
    segmented = segments.cluster_sessions(read_history(spark, data_dir))
    overwrite_table(
        segments.describe_segments(segmented),
        f"{resolve_output_folder(spark, output_dir)}/segments",
    )
    return segmented


def recommend_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Train on events before the cutoff and write the top ten unseen products per customer.

    ``recommendation_hits`` records the number of customers with a hit in the test period,
    alongside the same count for a popularity baseline.
    """
    folder = resolve_output_folder(spark, output_dir)
    events = read_history(spark, data_dir)
    is_train = F.col("timestamp") < time_literal(cutoff)
    recommender = Recommender(events.where(is_train))
    recommendations = overwrite_table(
        recommender.recommend(), f"{folder}/recommendations"
    )

    test_events = events.where(~is_train)
    hits = (
        count_hits(recommendations, test_events),
        count_hits(recommender.recommend_popular(), test_events),
    )
    report = create_literal_df(spark, [hits], "hits bigint, popularity_hits bigint")
    overwrite_table(report, f"{folder}/recommendation_hits")
    return recommendations


def score_unusual_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Fit and store event transition probabilities, then score test sessions for anomalies."""
    transitions = materialize(
        surprise.count_session_transitions(read_history(spark, data_dir))
    )
    is_train = F.col("session_start") < time_literal(cutoff)
    path = f"{resolve_output_folder(spark, output_dir)}/step_chances"
    probabilities = overwrite_table(
        surprise.fit_transition_probabilities(transitions.where(is_train)), path
    )
    return surprise.score_sessions(transitions.where(~is_train), probabilities)


SCORE_UNUSUAL_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, min(timestamp) OVER (PARTITION BY customer_id, session_id) < DATE '2025-03-17'
            AS trains
        FROM ({sql.sessionize_query(sql.DISTINCT_HISTORY)})
    ),
    known AS (
        SELECT event_type, row_number() OVER () AS symbol
        FROM (SELECT DISTINCT event_type FROM marked WHERE trains AND event_type IS NOT NULL)
    ),
    steps AS (
        SELECT customer_id, session_id, trains,
            unnest([-1] || symbols) AS origin, unnest(symbols || [-2]) AS destination
        FROM (
            SELECT customer_id, session_id, trains,
                list(coalesce(symbol, 0) ORDER BY timestamp, id) AS symbols
            FROM marked LEFT JOIN known USING (event_type) GROUP BY ALL
        )
    )
    SELECT customer_id, session_id, count(*) - 1 AS events, avg(-ln(chance)) AS surprise
    FROM (
        SELECT *, (count(*) FILTER (trains) OVER (PARTITION BY origin, destination) + 1)
            / (count(*) FILTER (trains) OVER (PARTITION BY origin)
                + (SELECT count(*) + 2 FROM known)) AS chance
        FROM steps
    )
    WHERE NOT trains GROUP BY customer_id, session_id
"""

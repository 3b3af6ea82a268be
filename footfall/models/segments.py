"""Session segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import is_event_type
from footfall.operators.measures import total
from footfall.operators.sessions import SESSION_KEY, session_table
from footfall.sources.scratch import materialize
from footfall.vocabulary import CART_ADD, SEARCH, TIMEOUT_MINUTES

MEASURES = ("events", "duration_minutes", "searches", "cart_adds")


def cluster_sessions(
    events: DataFrame,
    k: int = 4,
    restarts: int = 3,
    timeout_minutes: float = TIMEOUT_MINUTES,
) -> DataFrame:
    """Return each session with its ``MEASURES`` and a ``segment``, numbered by ascending activity.

    Measures are log-transformed and standardized so that their scales and long tails don't
    dominate. The model with the lowest training cost across ``restarts`` runs is used.
    """
    sessions = session_table(
        events,
        timeout_minutes,
        searches=total(is_event_type(SEARCH)),
        cart_adds=total(is_event_type(CART_ADD)),
    )
    sessions = materialize(sessions.select(*SESSION_KEY, *MEASURES))
    log_measures = [F.log1p(measure) for measure in MEASURES]
    means, stddevs = sessions.select(
        F.array(*map(F.avg, log_measures)),
        F.array(
            *(
                F.when(F.min(col) < F.max(col), F.stddev_pop(col))
                for col in log_measures
            )
        ),
    ).first()
    scaled_features = [
        (col - mean) / stddev
        for col, mean, stddev in zip(log_measures, means, stddevs, strict=True)
        if stddev
    ]
    if not scaled_features:
        return sessions.withColumn("segment", F.lit(0))

    training = sessions.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    models = (
        KMeans(k=k, seed=seed, maxIter=50, tol=1e-3).fit(training)
        for seed in range(restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment_id = (
        F.array_position(F.lit(by_activity), F.col("prediction")).cast("int") - 1
    )
    return best_model.transform(training).select(
        *sessions.columns, segment_id.alias("segment")
    )


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's ``sessions`` count and its centroid in the original units."""
    centroid = [F.expm1(F.avg(F.log1p(measure))).alias(measure) for measure in MEASURES]
    return segmented.groupBy("segment").agg(F.count("*").alias("sessions"), *centroid)

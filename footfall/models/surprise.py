"""Session anomaly scoring using a Markov chain over event types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.operators.sessions import SESSION_KEY
from footfall.operators.timeline import transitions
from footfall.sources.literals import create_literal_df
from footfall.vocabulary import TIMEOUT_MINUTES

# Event types are prefixed so that they can't collide with these sentinel symbols.
START, END, UNKNOWN = "start", "end", "unknown"
_TYPE_PREFIX = "type:"


def count_session_transitions(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Count ``symbol`` to ``next_symbol`` transitions per session, including start and end."""
    symbol = F.coalesce(F.concat(F.lit(_TYPE_PREFIX), "event_type"), F.lit(UNKNOWN))
    return (
        transitions(events, symbol, timeout_minutes)
        .fillna({"source": START, "target": END})
        .withColumnsRenamed({"source": "symbol", "target": "next_symbol"})
        .groupBy(*SESSION_KEY, "session_start", "symbol", "next_symbol")
        .agg(F.count("*").alias("steps"))
    )


def fit_transition_probabilities(steps: DataFrame) -> DataFrame:
    """Estimate P(``next_symbol`` | ``symbol``) as ``chance``, with add-one smoothing.

    All unseen transitions from a symbol share one fallback row with a null ``next_symbol``, so the
    table grows with the observed transitions rather than quadratically with the event types.
    """
    sentinels = create_literal_df(
        steps.sparkSession, [(START, 0), (UNKNOWN, 0)], "symbol string, steps int"
    )
    counts = steps.groupBy("symbol", "next_symbol").agg(F.sum("steps").alias("steps"))
    totals = (
        counts.select("symbol", "steps")
        .union(sentinels)
        .groupBy("symbol")
        .agg(F.sum("steps").alias("leaving"))
    )
    # There are as many target symbols as source symbols, since END replaces START.
    n_symbols = totals.select(F.count("*")).scalar()
    unseen = totals.select("symbol", F.lit(None), F.lit(0))
    probability = (F.col("steps") + 1) / (F.col("leaving") + n_symbols)
    return lookup(counts.union(unseen), totals, ["symbol"]).select(
        "symbol", "next_symbol", probability.alias("chance")
    )


def score_sessions(steps: DataFrame, probabilities: DataFrame) -> DataFrame:
    """Compute each session's ``surprise``, the mean negative log-probability of its transitions."""
    is_fallback = F.col("next_symbol").isNull()
    fallbacks = probabilities.where(is_fallback).select(
        "symbol", F.col("chance").alias("fallback")
    )
    for column in ("symbol", "next_symbol"):
        steps = lookup(steps, fallbacks.toDF(column, "known"), [column], "left")
        is_known = F.col("known").isNotNull() | (F.col(column) == END)
        steps = steps.withColumn(
            column, F.when(is_known, F.col(column)).otherwise(UNKNOWN)
        )
        steps = steps.drop("known")

    steps = lookup(
        steps, probabilities.where(~is_fallback), ["symbol", "next_symbol"], "left"
    )
    neg_log_prob = -F.log(F.coalesce("chance", "fallback"))
    return (
        lookup(steps, fallbacks, ["symbol"])
        .groupBy(*SESSION_KEY)
        .agg(
            (F.sum("steps") - 1).alias("events"),
            (F.sum(F.col("steps") * neg_log_prob) / F.sum("steps")).alias("surprise"),
        )
    )

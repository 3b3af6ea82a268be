"""Referrer analysis: session duration by traffic source, and order attribution."""

from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import as_minutes
from footfall.operators.joins import lookup, with_share
from footfall.operators.measures import first_non_null, contains_order, referring_host
from footfall.operators.percentiles import with_mean_rank, median, summarize
from footfall.operators.propagation import propagate
from footfall.operators.sessions import session_table
from footfall.sources.literals import create_single_column_df
from footfall.sources.scratch import materialize, materialized
from footfall.vocabulary import TIMEOUT_MINUTES

HOSTS_PER_SOLVE = 512

# Start and end states of a customer's path. Hosts never contain a slash, so these cannot collide.
_START = "/start"
_SUCCESS = "/success"
_FAILURE = "/failure"
_NEGLIGIBLE_EFFECT = 1e-9


def durations_by_referrer(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Return session count and median and mean duration by first referrer (null if none)."""
    referrer_stats = summarize(
        session_table(
            events, timeout_minutes, referrer=first_non_null(F.col("referrer"))
        ),
        by=["referrer"],
        percentiles={"median_us": median("duration_us")},
        totals={"sessions": F.lit(1), "minutes": F.col("duration_minutes")},
    )
    return referrer_stats.select(
        "referrer",
        "sessions",
        as_minutes("median_us").alias("median_minutes"),
        (F.col("minutes") / F.col("sessions")).alias("mean_minutes"),
    )


def sessions_with_referrer(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Return sessions with their referring ``host`` and ``has_order``, for the functions below."""
    return session_table(
        events, timeout_minutes, host=referring_host(), has_order=contains_order()
    )


def duration_rank_test(sessions: DataFrame) -> DataFrame:
    """Run a tie-corrected Kruskal-Wallis test of whether durations differ between hosts.

    Returns each host's ``mean_rank``. Compare ``h_statistic`` against a chi-squared distribution
    with ``degrees_of_freedom``; it is null if all durations are equal.
    """
    counts = materialize(
        sessions.groupBy("host", "duration_us").agg(F.count("*").alias("n"))
    )
    (n_sessions,) = counts.select(F.zeroifnull(F.sum("n"))).first()
    overall_mean_rank = (n_sessions + 1) / 2
    n = F.col("n")
    deviation = F.col("rank") - overall_mean_rank
    host_stats = materialize(
        with_mean_rank(counts, "duration_us", weight="n")
        .groupBy("host")
        .agg(
            F.sum(n).alias("sessions"),
            (F.sum(n * deviation) / F.sum(n)).alias("shift"),
            F.sum(n * deviation**2).alias("squares"),
        )
    )
    explained_ratio = F.try_divide(
        F.sum(F.col("sessions") * F.col("shift") ** 2), F.sum("squares")
    )
    return host_stats.select(
        "host",
        "sessions",
        (F.col("shift") + overall_mean_rank).alias("mean_rank"),
        host_stats.select(F.count("*") - 1).scalar().alias("degrees_of_freedom"),
        host_stats.select(explained_ratio * (n_sessions - 1))
        .scalar()
        .alias("h_statistic"),
    )


def _with_journey(sessions: DataFrame) -> DataFrame:
    """Add ``journey``, the number of purchase sessions the customer had before this session."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_id")
    preceding_window = customer_window.rowsBetween(Window.unboundedPreceding, -1)
    return sessions.withColumn(
        "journey", F.count_if("has_order").over(preceding_window)
    )


def touch_attribution(sessions: DataFrame) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution per host, crediting each purchase
    to the sessions since the customer's previous purchase.
    """
    journey_window = Window.partitionBy("customer_id", "journey")
    return (
        _with_journey(sessions)
        .withColumns(
            {
                "completed": F.bool_or("has_order").over(journey_window),
                "opens": F.col("session_id")
                == F.min("session_id").over(journey_window),
                "credit": 1 / F.count("*").over(journey_window),
            }
        )
        .where("completed")
        .groupBy("host")
        .agg(
            F.count_if("opens").alias("first_touch"),
            F.count_if("has_order").alias("last_touch"),
            F.sum("credit").alias("linear_credit"),
        )
    )


def _count_host_transitions(sessions: DataFrame) -> DataFrame:
    """Count transitions from ``here`` to ``next`` in each customer's path, up to any first order."""
    customer_window = Window.partitionBy("customer_id").orderBy("session_id")
    terminal_state = F.when(F.col("has_order"), _SUCCESS).otherwise(_FAILURE)
    start_transition = F.struct(
        F.lit(_START).alias("here"), F.col("host").alias("next")
    )
    next_transition = F.struct(F.col("host").alias("here"), "next")
    return (
        _with_journey(sessions)
        .where(F.col("journey") == 0)
        .withColumn(
            "next", F.coalesce(F.lead("host").over(customer_window), terminal_state)
        )
        .select(
            F.inline(
                F.array(
                    next_transition, F.when(F.col("session_id") == 1, start_transition)
                )
            )
        )
        .where(F.col("here").isNotNull())
        .groupBy("here", "next")
        .agg(F.count("*").alias("steps"))
    )


def removal_effects(sessions: DataFrame) -> DataFrame:
    """Return the share of first orders lost for each host if paths through it never converted.

    Paths are modelled as a Markov chain with the pooled transition frequencies. The lost
    conversions are the paths that reach the host and then convert. The probability of reaching a
    host is its expected number of visits from the start, divided by that from the host itself.

    A host's expected visits follow exactly from those of its predecessors. The chain is therefore
    solved only for the higher-traffic host of each host-to-host transition, which skips most of
    the long tail. These are solved in batches of bounded size, keeping a few values per transition.
    """
    transitions = materialize(_count_host_transitions(sessions))
    hosts = (
        transitions.where(F.col("here") != _START)
        .groupBy(F.col("here").alias("host"))
        .agg(F.sum("steps").alias("touches"))
    )
    reversed_links = with_share(transitions, "steps", ["here"], "weight").select(
        F.col("next").alias("source"), F.col("here").alias("target"), "weight"
    )
    visit_weights = materialize(_build_host_visit_weights(reversed_links, hosts))
    spark = sessions.sparkSession
    # A node's value is the expected number of visits to the problem node, starting from that node.
    problem = F.col("problem")
    node = F.col("node")
    value = F.col("value")
    problems = create_single_column_df(spark, [_SUCCESS], "problem string").union(
        visit_weights.select(problem)
    )
    seeds = problems.distinct().select(
        problem, problem.alias("node"), F.lit(1.0).alias("value")
    )

    @materialized
    def solve_batch(batch: DataFrame) -> DataFrame:
        visits = propagate(reversed_links, batch)
        origins = visit_weights.withColumn(
            "node", F.explode(F.array(F.lit(_START), "host"))
        )
        weighted_visits = lookup(origins, visits, ["problem", "node"]).select(
            "host",
            F.when(node == _START, value * F.col("weight")).alias("from_start"),
            F.when(node != _START, value * F.col("weight")).alias("from_itself"),
            (problem != F.col("host")).cast("int").alias("first_visit"),
        )
        conversion_probs = (
            visits.where(problem == _SUCCESS)
            .select(node, value)
            .toDF("host", "success")
        )
        return weighted_visits.unionByName(conversion_probs, allowMissingColumns=True)

    n_batches = ceil(seeds.count() / HOSTS_PER_SOLVE)
    batches = (
        seeds.where(F.pmod(F.hash(problem), n_batches) == n) for n in range(n_batches)
    )
    batch_results = reduce(DataFrame.union, map(solve_batch, batches))
    reach_prob = F.sum("from_start") / (
        F.max("first_visit") + F.zeroifnull(F.sum("from_itself"))
    )
    lost_conversions = batch_results.groupBy("host").agg(
        (reach_prob * F.max("success")).alias("lost")
    )
    baseline_prob = (
        batch_results.where(F.col("host") == _START).select(F.max("success")).scalar()
    )
    effect = F.try_divide(F.zeroifnull("lost"), baseline_prob)
    return lookup(hosts, lost_conversions, ["host"], "left").select(
        "host",
        "touches",
        F.when(effect < _NEGLIGIBLE_EFFECT, 0.0)
        .otherwise(effect)
        .alias("removal_effect"),
    )


def _build_host_visit_weights(reversed_links: DataFrame, hosts: DataFrame) -> DataFrame:
    """Express the visits to each ``host`` as a weighted sum of visits to ``problem`` nodes.

    A host maps to itself if it is the higher-traffic end of any transition, and otherwise to all
    of its predecessors.
    """
    incoming = reversed_links.toDF("host", "problem", "weight").where("host <> problem")
    traffic = hosts.select("host", F.struct("touches", "host").alias("size"))
    incoming = lookup(incoming, traffic, ["host"])
    host_links = lookup(incoming, traffic.toDF("problem", "other_size"), ["problem"])
    hosts_to_solve = host_links.select(
        F.greatest("size", "other_size")["host"].alias("host")
    ).distinct()
    derived_weights = lookup(
        incoming.drop("size"), hosts_to_solve, ["host"], "left_anti"
    )
    return derived_weights.union(hosts_to_solve.select("host", "host", F.lit(1.0)))

"""Page engagement and navigation metrics. A page is identified by its URL without parameters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import is_event_type, viewed_page
from footfall.functions.time import as_seconds, micros_between
from footfall.operators.graphs import breadth_first_search
from footfall.operators.joins import lookup, with_share
from footfall.operators.measures import any_event, min_measure
from footfall.operators.percentiles import median, summarize
from footfall.operators.propagation import propagate
from footfall.operators.sessions import SESSION_KEY
from footfall.operators.timeline import count_steps, look_around
from footfall.sources.scratch import materialize
from footfall.vocabulary import ORDER, TIMEOUT_MINUTES

START_LABEL = "(start)"
END_LABEL = "(end)"


def _select_page_events(events: DataFrame) -> DataFrame:
    return events.select(
        "customer_id",
        "timestamp",
        "id",
        viewed_page().alias("page"),
        is_event_type(ORDER).alias("is_order"),
    )


def compute_page_engagement(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Compute views, sessions, entries, exits and median dwell time (to next event) per page."""
    is_view = F.col("page").isNotNull()
    views = look_around(
        _select_page_events(events),
        earlier={"has_earlier": any_event(is_view)},
        later={
            "has_later": any_event(is_view),
            "next_time": min_measure(F.col("timestamp")),
        },
        timeout_minutes=timeout_minutes,
    ).where(is_view)
    views = materialize(
        views.select(
            "page",
            *SESSION_KEY,
            micros_between("timestamp", "next_time").alias("dwell_us"),
            (~F.col("has_earlier")).alias("is_entry"),
            (~F.col("has_later")).alias("is_exit"),
        )
    )
    counts = views.groupBy("page").agg(
        F.count("*").alias("views"),
        F.count_distinct(*SESSION_KEY).alias("sessions"),
        F.count_if("is_entry").alias("entries"),
        F.count_if("is_exit").alias("exits"),
    )
    median_dwell = summarize(views, ["page"], {"median_us": median("dwell_us")})
    return counts.join(
        median_dwell.select(
            "page", as_seconds("median_us").alias("median_dwell_seconds")
        ),
        "page",
    )


def count_page_transitions(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Count ``transitions`` between consecutive page views within a session.

    ``from_page`` is null for a session's first view, and ``to_page`` is null after its last.
    """

    def make_transition(from_page: Column, to_page: Column, n: Column) -> Column:
        return F.struct(
            from_page.alias("from_page"), to_page.alias("to_page"), n.alias("n")
        )

    source = F.col("source")
    target = F.col("target")
    n = F.col("steps")
    end = F.lit(None)
    # A page's exit count is its incoming transitions minus its outgoing transitions.
    transitions = F.array(
        make_transition(source, target, n),
        make_transition(target, end, n),
        make_transition(source, end, -n),
    )
    return (
        count_steps(events, viewed_page(), timeout_minutes)
        .select(F.inline(transitions))
        .groupBy("from_page", "to_page")
        .agg(F.sum("n").alias("transitions"))
        .where(F.col("transitions") > 0)
    )


def transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Add each transition's ``probability`` given ``from_page``, and label session start/end."""
    probabilities = with_share(transitions, "transitions", ["from_page"], "probability")
    return probabilities.fillna({"from_page": START_LABEL, "to_page": END_LABEL})


def _viewed_pages(transitions: DataFrame) -> DataFrame:
    return transitions.select(F.col("to_page").alias("node")).dropna().distinct()


def _build_page_edges(transitions: DataFrame) -> DataFrame:
    edges = transitions.where(F.col("from_page") != F.col("to_page"))
    return edges.withColumnsRenamed({"from_page": "source", "to_page": "target"})


def page_rank(transitions: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute weighted PageRank scores from ``count_page_transitions`` output, ignoring reloads.

    Dangling nodes and teleportation both distribute rank uniformly across pages. They therefore
    only scale the solution, and normalizing by its sum accounts for both.
    """
    transitions = materialize(transitions)
    edges = with_share(
        _build_page_edges(transitions), "transitions", ["source"], "weight"
    )
    seeds = _viewed_pages(transitions).withColumns(
        {"problem": F.lit("rank"), "value": F.lit(1.0)}
    )
    raw_scores = propagate(edges.withColumn("weight", F.col("weight") * damping), seeds)
    score = F.col("value") / raw_scores.select(F.sum("value")).scalar()
    return raw_scores.select(F.col("node").alias("page"), score.alias("score"))


def depth_from_entry(transitions: DataFrame) -> DataFrame:
    """Compute each page's hop count from the most common entry page, or null if unreachable."""
    transitions = materialize(transitions)
    entries = transitions.where(F.col("from_page").isNull())
    root = entries.orderBy(F.desc("transitions"), "to_page").limit(1)
    depths = breadth_first_search(
        _build_page_edges(transitions), root.select(F.col("to_page").alias("node"))
    )
    return (
        _viewed_pages(transitions)
        .join(depths, "node", "left")
        .toDF("page", "depth", "via_page")
    )


def order_probabilities(
    events: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Compute the probability that a random walk from each page ends in an order, not an exit.

    Transition probabilities are estimated from each session's page views up to its first order.
    """
    transitions = count_steps(
        events, viewed_page(), timeout_minutes, until=is_event_type(ORDER)
    )
    views = materialize(
        transitions.dropna(subset="target")
        .groupBy(F.col("target").alias("node"))
        .agg(F.sum("steps").alias("trail_views"))
    )
    # Reverse the edges to propagate probability backwards. A transition to null is an order.
    reversed_edges = lookup(
        transitions, views.withColumnRenamed("node", "source"), ["source"]
    ).select(
        F.col("target").alias("source"),
        F.col("source").alias("target"),
        (F.col("steps") / F.col("trail_views")).alias("weight"),
    )
    seeds = reversed_edges.where(F.col("source").isNull()).select(
        F.lit("order").alias("problem"),
        F.col("target").alias("node"),
        F.col("weight").alias("value"),
    )
    probabilities = propagate(reversed_edges.where(F.col("source").isNotNull()), seeds)
    return views.join(probabilities, "node", "left").select(
        F.col("node").alias("page"),
        "trail_views",
        F.least(F.zeroifnull("value"), F.lit(1.0)).alias("order_probability"),
    )

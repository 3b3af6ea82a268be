"""Path analysis and sequential pattern mining over the event types in each session."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import as_minutes, micros_between
from footfall.operators.measures import last_non_null
from footfall.operators.percentiles import median, summarize
from footfall.operators.sessions import CELL_COLUMN, SESSION_KEY
from footfall.operators.timeline import SLICE, look_around
from footfall.sources.scratch import materialize
from footfall.vocabulary import NONE_LABEL, ORDER, TIMEOUT_MINUTES

SEPARATOR = ">"
# For longer paths only the length is computed, unless one could be among the most common.
USUAL_PATH_CHARACTERS = 10_000
# Maximum number of events collected into an array before it is pruned.
EVENTS_PER_PIECE = 10_000

_SHORT_WORD = 32
_SESSION_SLICE_KEY = (*SESSION_KEY, CELL_COLUMN, SLICE)


def _collect_ordered(value: Column, *sort_cols: str) -> Column:
    """Collect non-null values into an array ordered by ``sort_cols``. Groups must be bounded."""
    keyed_value = F.when(value.isNotNull(), F.struct(*sort_cols, value.alias("value")))
    return F.sort_array(F.collect_list(keyed_value))["value"]


def _build_session_paths(
    events: DataFrame, timeout_minutes: float, max_characters: int
) -> DataFrame:
    """Return each session's path length in ``characters``, and its ``path`` if within the limit."""
    event_type = F.coalesce("event_type", F.lit(NONE_LABEL))
    session_events = look_around(
        events.select("customer_id", "timestamp", "id", event_type.alias("path")),
        earlier={"previous": last_non_null(F.col("path"))},
        timeout_minutes=timeout_minutes,
    )
    segments = session_events.where(
        ~F.col("path").eqNullSafe(F.col("previous"))
    ).withColumns(
        {
            "characters": F.length("path") + len(SEPARATOR),
            "duration_us": micros_between("session_start", "session_end"),
        }
    )
    for group_cols, sort_cols in (
        (_SESSION_SLICE_KEY, ["timestamp", "id"]),
        (SESSION_KEY, [CELL_COLUMN, SLICE]),
    ):
        within_limit = (
            F.sum("characters").over(Window.partitionBy(*group_cols)) <= max_characters
        )
        segments = (
            segments.withColumn("path", F.when(within_limit, F.col("path")))
            .groupBy(*group_cols, "duration_us")
            .agg(
                F.sum("characters").alias("characters"),
                F.array_join(
                    _collect_ordered(F.col("path"), *sort_cols), SEPARATOR
                ).alias("path"),
            )
        )
    path = F.when(F.col("characters") <= max_characters, F.col("path"))
    return segments.select(path.alias("path"), "characters", "duration_us")


def top_paths(
    events: DataFrame, n: int = 100, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Return the ``n`` most common session paths, collapsing consecutive duplicate event types.

    Identical paths have the same length, so a very long path string is built only if enough
    sessions share its length for it to rank in the top ``n``.
    """
    sort_order = [F.desc("sessions"), "path"]
    max_characters = USUAL_PATH_CHARACTERS
    while max_characters is not None:
        sessions = materialize(
            _build_session_paths(events, timeout_minutes, max_characters)
        )
        counts = sessions.groupBy("path", "characters").agg(
            F.count("*").alias("sessions")
        )
        # Nulls sort first, so paths over the length limit win ties on session count.
        top_n = materialize(counts.orderBy(*sort_order).limit(n))
        (max_characters,) = (
            top_n.where(F.col("path").isNull()).select(F.max("characters")).first()
        )

    # With at most ``n`` rows, it is safe to rank in one task and broadcast the path hashes.
    ranked = top_n.withColumn(
        "path_rank", F.row_number().over(Window.orderBy(*sort_order))
    )
    digest = F.sha2("path", 256).alias("digest")
    rank_lookup = F.broadcast(ranked.select(digest, "path_rank"))
    durations = summarize(
        sessions.select(digest, "duration_us").join(rank_lookup, "digest"),
        by=["path_rank"],
        percentiles={"median_us": median("duration_us")},
    )
    return ranked.join(durations, "path_rank").select(
        "path_rank",
        "path",
        "sessions",
        (F.col("sessions") / sessions.select(F.count("*")).scalar()).alias("share"),
        as_minutes("median_us").alias("median_minutes"),
    )


def _prune_sequence(sequence: Column, alphabet_size: int, max_length: int) -> Column:
    """Prune a sequence while preserving all its distinct subsequences of up to ``max_length``.

    Greedy matching always takes the next occurrence of a symbol. For each symbol, ``costs`` holds
    the length of the shortest pattern whose match would end on its next occurrence. The output
    length is bounded regardless of the input length, and pruned sequences can be concatenated.
    """

    def update_state(state: Column, symbol: Column) -> Column:
        cost = state["costs"][symbol]
        costs = F.transform(
            state["costs"],
            lambda old_cost, i: F.when(i == symbol, cost + 1).otherwise(
                F.least(old_cost, cost + 1)
            ),
        )
        next_state = F.struct(
            costs.alias("costs"), F.array_append(state["kept"], symbol).alias("kept")
        )
        return F.when(cost <= max_length, next_state).otherwise(state)

    initial_state = F.struct(
        F.array_repeat(F.lit(1), alphabet_size).cast("array<int>").alias("costs"),
        F.array().cast("array<int>").alias("kept"),
    )
    pruned = F.aggregate(sequence, initial_state, update_state)["kept"]
    return F.when(F.size(sequence) > _SHORT_WORD, pruned).otherwise(sequence)


def _encode_session_sequences(
    session_events: DataFrame, alphabet: Sequence[str], max_length: int
) -> DataFrame:
    """Encode each session's event types as ``alphabet`` indices in ``word``, pruning by chunk."""
    symbol = (
        F.array_position(F.lit(list(alphabet)), F.col("event_type")).cast("int") - 1
    )
    position = F.row_number().over(
        Window.partitionBy(*_SESSION_SLICE_KEY).orderBy("timestamp", "id")
    )
    sequences = session_events.where(symbol >= 0).withColumns(
        {
            "word": F.array(symbol),
            "place": position,
            "piece": F.floor(position / EVENTS_PER_PIECE),
        }
    )
    for group_cols, sort_cols in (
        ([*_SESSION_SLICE_KEY, "piece"], ["place"]),
        (_SESSION_SLICE_KEY, ["piece"]),
        (SESSION_KEY, [CELL_COLUMN, SLICE]),
    ):
        sequences = (
            sequences.groupBy(*group_cols)
            .agg(F.flatten(_collect_ordered(F.col("word"), *sort_cols)).alias("word"))
            .withColumn(
                "word", _prune_sequence(F.col("word"), len(alphabet), max_length)
            )
        )
    return sequences


def frequent_sequences(
    events: DataFrame,
    min_support: float = 0.01,
    max_length: int = 4,
    timeout_minutes: float = TIMEOUT_MINUTES,
) -> DataFrame:
    """Find subsequences of 2 to ``max_length`` event types, not necessarily contiguous, that
    occur in at least a ``min_support`` fraction of sessions.
    """
    session_events = look_around(
        events.select("customer_id", "timestamp", "id", "event_type"),
        timeout_minutes=timeout_minutes,
    )
    session_events = materialize(
        session_events.select(*_SESSION_SLICE_KEY, "timestamp", "id", "event_type")
    )
    session_count = session_events.select(*SESSION_KEY).distinct().count()
    min_sessions = ceil(Fraction(str(min_support)) * session_count)

    # Frequent patterns contain only frequent event types, which are few enough to collect.
    support = session_events.groupBy("event_type").agg(
        F.count_distinct(*SESSION_KEY).alias("sessions")
    )
    frequent_types = support.where(F.col("sessions") >= min_sessions).dropna().collect()
    alphabet = sorted({ORDER, *(row.event_type for row in frequent_types)})

    matches = (
        _encode_session_sequences(session_events, alphabet, max_length)
        .groupBy(F.col("word").alias("rest"))
        .agg(F.count("*").alias("sessions"))
        .withColumn("has_order", F.array_contains("rest", alphabet.index(ORDER)))
        .withColumn("pattern", F.array().cast("array<string>"))
    )
    for _ in range(max_length):
        matches = _extend_matches(matches, alphabet)
    return (
        matches.where(F.size("pattern") >= 2)
        .groupBy(F.array_join("pattern", SEPARATOR).alias("pattern"))
        .agg(
            F.sum("sessions").alias("sessions"),
            (F.sum("sessions") / session_count).alias("support"),
            F.sum(F.col("sessions") * F.col("has_order").cast("int")).alias(
                "purchase_sessions"
            ),
        )
        .where(F.col("sessions") >= min_sessions)
    )


def _extend_matches(matches: DataFrame, alphabet: Sequence[str]) -> DataFrame:
    """Extend each ``pattern`` with every distinct symbol in its remaining suffix (``rest``).

    The original pattern is also kept, with a null suffix, so each subsequence appears exactly once.
    """
    symbol, suffix = F.col("letter"), F.col("rest")
    candidates = F.array_append(F.array_distinct(suffix), F.lit(None).cast("int"))
    extended_pattern = F.array_append("pattern", F.lit(list(alphabet))[symbol])
    return matches.withColumn("letter", F.explode_outer(candidates)).withColumns(
        {
            "pattern": F.when(symbol.isNull(), F.col("pattern")).otherwise(
                extended_pattern
            ),
            "rest": F.slice(
                suffix, F.array_position(suffix, symbol).cast("int") + 1, F.size(suffix)
            ),
        }
    )

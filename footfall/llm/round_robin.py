"""Compute a deficit round-robin schedule over any number of queues as a DataFrame.

Each round serves the queues in source order. On its turn, a queue is credited its quantum, emits as
many whole *grains* (fixed-size token blocks) as the credit allows, and carries over the remainder.
Its cumulative output after any round therefore has a closed form in integer arithmetic, so each
queue segment can generate its turns independently. A running total over all turns then gives their
output offsets.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.runtime import shuffle_partitions
from footfall.sources.literals import create_literal_df
from footfall.sources.scratch import materialize

# Fixed-point scale for converting mixture shares to integer weights.
_WEIGHT_SCALE = 10**9
_EXACT_DECIMAL = "decimal(38, 0)"


def schedule(
    segments: DataFrame, mixture: Mapping[str, float], tokens_per_round: int, grain: int
) -> DataFrame:
    """Split ``(source, cell, tokens)`` rows into turns, each with its start offset in ``output``.

    A source's queue is its segments in ascending ``cell`` order. The quanta of all queues sum to
    ``tokens_per_round``.
    """
    running_total = F.sum("tokens").over(Window.partitionBy("source").orderBy("cell"))
    queued = _with_quanta(segments, mixture, tokens_per_round, grain).withColumns(
        {"start": running_total - F.col("tokens"), "end": running_total}
    )
    grains, rounds = F.col("grains"), F.col("rounds")

    def get_round(grain_no: Column) -> Column:
        return _div((grain_no + 1) * rounds + grains - 1, grains)

    def get_offset_after(round_no: Column) -> Column:
        return F.greatest(
            "start", F.least("end", _div(round_no * grains, rounds) * grain)
        )

    # Generate one turn per round or one per grain, whichever produces fewer rows.
    is_per_round = grains >= rounds
    step = F.col("step")
    round_no = F.col("round")
    grain_bounds = (
        _div(offset, F.lit(grain)) for offset in (F.col("start"), F.col("end") - 1)
    )
    steps = F.sequence(
        *(F.when(is_per_round, get_round(b)).otherwise(b) for b in grain_bounds)
    )
    turns = (
        queued.repartition(shuffle_partitions(segments.sparkSession), "cell")
        .withColumn("step", F.explode(steps))
        .withColumn("round", F.when(is_per_round, step).otherwise(get_round(step)))
        .withColumn(
            "tokens", get_offset_after(round_no) - get_offset_after(round_no - 1)
        )
        .select("round", "source", "cell", "tokens")
    )
    return _with_output_offsets(turns).drop("round")


def _with_quanta(
    segments: DataFrame, mixture: Mapping[str, float], tokens_per_round: int, grain: int
) -> DataFrame:
    """Add each queue's quantum as the exact fraction ``grains`` / ``rounds``."""
    weights = {
        source: round(share * _WEIGHT_SCALE) for source, share in mixture.items()
    }
    weights_df = create_literal_df(
        segments.sparkSession, weights.items(), "source string, parts bigint"
    )
    segments = segments.join(F.broadcast(weights_df), "source", "left")
    (unlisted_tokens,) = (
        segments.where(F.col("parts").isNull()).select(F.sum("tokens")).first()
    )
    remaining_weight = round((1 - sum(mixture.values())) * _WEIGHT_SCALE)
    if min(weights.values(), default=1) < 1 or remaining_weight < bool(unlisted_tokens):
        raise ValueError(
            "Shares must add up to at most 1 and leave no source without one."
        )

    source_tokens = (
        F.sum("tokens").over(Window.partitionBy("source")).cast(_EXACT_DECIMAL)
    )
    divisor = F.nvl2("parts", F.lit(1), F.lit(unlisted_tokens)).cast(_EXACT_DECIMAL)
    return segments.withColumns(
        {
            "grains": F.coalesce("parts", source_tokens * remaining_weight)
            * tokens_per_round,
            "rounds": divisor * _WEIGHT_SCALE * grain,
        }
    )


def _with_output_offsets(turns: DataFrame) -> DataFrame:
    """Add each turn's ``output`` offset using a range-partitioned running total.

    Partitions stay roughly balanced even when a single round has very many turns.
    """
    keys = ["round", "source", "cell"]
    # Range boundaries are sampled, so materialize them before anything depends on them.
    df = materialize(
        turns.repartitionByRange(*keys).withColumn("range", F.spark_partition_id())
    )

    def sum_preceding(window: WindowSpec) -> Column:
        return F.sum("tokens").over(window) - F.col("tokens")

    # One row per shuffle partition, which is small enough for a global window and a broadcast.
    totals = df.groupBy("range").agg(F.sum("tokens").alias("tokens"))
    offsets = totals.select(
        "range", sum_preceding(Window.orderBy("range")).alias("output")
    )
    local_offset = sum_preceding(Window.partitionBy("range").orderBy(*keys))
    joined = lookup(df, F.broadcast(offsets), ["range"])
    return joined.withColumn("output", F.col("output") + local_offset).drop("range")


def _div(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)

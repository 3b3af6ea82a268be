"""Fixed-width histograms of durations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.time import minutes_to_micros
from footfall.vocabulary import HISTOGRAM_BINS, HISTOGRAM_MINUTES


def histogram(
    df: DataFrame,
    micros_col: str,
    groups: DataFrame | None = None,
    weight: Column | None = None,
    bins: int = HISTOGRAM_BINS,
    max_minutes: float = HISTOGRAM_MINUTES,
) -> DataFrame:
    """Count microsecond durations in equal-width bins from 0 to ``max_minutes``.

    Returns one row per bin (for each row of ``groups``, if given) with ``bin``, ``lo_minutes``,
    ``hi_minutes``, ``n`` and ``share``. Bins include their lower edge; the last also includes its
    upper edge. Out-of-range values are not binned but count towards the ``share`` denominator.
    """
    if groups is None:
        groups = df.sparkSession.range(0, 1, 1, 1).select()
    group_cols = groups.columns
    value = F.col(micros_col)
    max_micros = minutes_to_micros(max_minutes)
    # Use integer division: floating-point division puts some exact edge values one bin too low.
    bin_index = F.least(
        F.call_function("div", value * bins, F.lit(max_micros)), F.lit(bins - 1)
    )
    binned = df.where(value.isNotNull()).select(
        *group_cols,
        F.when(value.between(0, max_micros), bin_index.cast("int")).alias("bin"),
        (F.lit(1) if weight is None else weight).alias("n"),
    )
    empty_bins = groups.select(
        *group_cols,
        F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"),
        F.lit(0).alias("n"),
    )
    counts = (
        binned.unionByName(empty_bins)
        .groupBy(*group_cols, "bin")
        .agg(F.sum("n").alias("n"))
    )
    return counts.select(
        *group_cols,
        "bin",
        (F.col("bin") * max_minutes / bins).alias("lo_minutes"),
        ((F.col("bin") + 1) * max_minutes / bins).alias("hi_minutes"),
        "n",
        F.try_divide("n", F.sum("n").over(Window.partitionBy(*group_cols))).alias(
            "share"
        ),
    ).where(F.col("bin").isNotNull())

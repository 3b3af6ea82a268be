"""Primary key and length constraints for the stored table, validated before any write."""

from collections.abc import Mapping, Sequence
from functools import reduce
from heapq import nlargest
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.schema import MAX_TEXT_LENGTHS

# Yields fewer than 90,000 buckets across the full 64-bit id range.
_BUCKETS_PER_LOG_UNIT = 1024
_MAX_ID_GAPS = 15


class ConstraintError(ValueError):
    """Raised when a load violates constraints. ``violations`` maps each rule to its row count."""

    def __init__(self, violations: Mapping[str, int]):
        self.violations = dict(sorted(violations.items()))
        super().__init__(
            ", ".join(f"{rule}: {n} rows" for rule, n in self.violations.items())
        )


def filter_stored_by_id_range(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the stored rows that could share an id with ``incoming``."""
    return stored.where(build_id_range_filter(incoming))


def build_id_range_filter(incoming: DataFrame) -> Column:
    """Build a range predicate that matches every id in ``incoming``, with few false positives.

    Ids mostly increase with arrival time, so a few ranges around the incoming ids let the scan skip
    most files. A redelivered old id adds its own narrow range.
    """
    id_value = F.col("id").cast("double")
    bucket = F.floor(
        F.signum(id_value) * F.log1p(F.abs(id_value)) * _BUCKETS_PER_LOG_UNIT
    )
    buckets = incoming.dropna(subset="id").groupBy(bucket).agg(F.min("id"), F.max("id"))
    ranges = sorted((low, high) for _, low, high in buckets.collect())
    if not ranges:
        return F.lit(False)
    gaps = [(high, low) for (_, high), (low, _) in pairwise(ranges)]
    widest_gaps = sorted(nlargest(_MAX_ID_GAPS, gaps, key=lambda gap: gap[1] - gap[0]))
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        ranges[-1][1],
    ]
    return reduce(or_, map(F.col("id").between, bounds[::2], bounds[1::2]))


def count_constraint_violations(
    incoming: DataFrame,
    stored: DataFrame | None = None,
    group_cols: Sequence[str] = ("id",),
    id_bits: int = 64,
) -> DataFrame:
    """Count the incoming rows that violate a constraint, as ``n_rows`` per group and ``rule``.

    The rules are ``null_id``, ``duplicate_id``, ``already_stored``, ``id_out_of_range`` for
    targets with a key narrower than 64 bits, and ``COLUMN_too_long``. A row may violate several.
    """
    ids = incoming.select("id", F.lit(True).alias("is_incoming"))
    if stored is not None:
        ids = ids.union(
            filter_stored_by_id_range(stored, incoming).select("id", F.lit(False))
        )
    id_conflicts = (
        ids.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count_if("is_incoming").alias("_offers"),
            F.bool_or(~F.col("is_incoming")).alias("_stored"),
        )
        .where((F.col("_offers") > 1) | ((F.col("_offers") == 1) & F.col("_stored")))
    )

    max_id = 2 ** (id_bits - 1) - 1
    rules = {
        "null_id": F.col("id").isNull(),
        "duplicate_id": F.col("_offers") > 1,
        "already_stored": F.col("_stored"),
        "id_out_of_range": ~F.col("id").between(-max_id - 1, max_id),
        **{
            f"{name}_too_long": F.length(name) > limit
            for name, limit in MAX_TEXT_LENGTHS.items()
        },
    }
    violated_rules = F.array(
        *(F.when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return (
        lookup(incoming, id_conflicts, ["id"], "left")
        .select(*group_cols, F.explode(violated_rules).alias("rule"))
        .where(F.col("rule").isNotNull())
        .groupBy(*group_cols, "rule")
        .agg(F.count("*").alias("n_rows"))
    )


def enforce_constraints(
    incoming: DataFrame, stored: DataFrame | None = None, id_bits: int = 64
) -> None:
    """Raise ``ConstraintError`` if any incoming row violates a constraint."""
    rows_per_rule = dict(
        count_constraint_violations(incoming, stored, (), id_bits).collect()
    )
    if rows_per_rule:
        raise ConstraintError(rows_per_rule)

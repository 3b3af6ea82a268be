"""Merge numbered deliveries into the event table, and roll them back.

Events are deduplicated by id, keeping the first row received. To support rollback, the table
records a *claim* for each id and delivery: just the keys if the row was stored, or the full row if
it was rejected as a duplicate of an earlier delivery.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.cleaning import identified, to_stored_schema
from footfall.operators.constraints import build_id_range_filter
from footfall.operators.joins import lookup
from footfall.operators.ranking import first_row_per_key
from footfall.operators.sessions import (
    CELL_COLUMN,
    join_cell_labels,
    aggregate_time_cells,
)
from footfall.runtime import run_concurrently
from footfall.schema import CLEAN_EVENTS_SCHEMA
from footfall.sources.scratch import materialize, scratch_scope
from footfall.store.admission import filter_accepted, stage_events, reject_where
from footfall.store.cell_index import build_cell_index
from footfall.store.event_table import EventTable, apply_session_id_corrections
from footfall.store.events import EventMerge
from footfall.vocabulary import TIMEOUT_MINUTES

_EVENT_KEY_COLUMNS = ("id", "customer_id", "timestamp")
_DELIVERY_ROW_KEY = ("batch_no", "delivery_id", "id")


@scratch_scope()
def merge_delivery(
    table: EventTable, delivery: DataFrame, timeout_minutes: float = TIMEOUT_MINUTES
) -> None:
    """Merge the identified events of one or more batches as a single load.

    Each event is either stored or recorded in ``table.withheld`` with the first matching reason:
    ``null_id``, ``withdrawn`` (its batch was rolled back), ``erased``, ``duplicate`` (its id is
    already stored, or also arrives with a lower ``delivery_id``), ``expired`` or ``too_old``.
    Delivery rows that are already stored are skipped, so merging a batch is idempotent.
    """
    staged = reject_where(
        stage_events(identified(delivery)), "null_id", F.col("id").isNull()
    )
    staged = reject_where(
        staged, "withdrawn", F.col("batch_no").isin(_get_rolled_back_batches(table))
    )
    in_id_range = build_id_range_filter(staged)
    existing_claims = table.attached("claims").where(in_id_range)
    staged = lookup(
        staged,
        existing_claims.where("is_stored").select(*_DELIVERY_ROW_KEY),
        _DELIVERY_ROW_KEY,
        "left_anti",
    )
    conflicting_ids = materialize(
        _find_conflicting_ids(
            filter_accepted(staged), table.read_as_written().where(in_id_range)
        )
    )
    is_duplicate = F.col("is_taken") | (F.col("delivery_id") > F.col("first"))
    flagged = lookup(
        table.retention.bar_erased(staged.distinct()), conflicting_ids, ["id"], "left"
    )
    staged = materialize(
        reject_where(flagged, "duplicate", is_duplicate).select(staged.columns)
    )

    merge = EventMerge(table, staged, timeout_minutes)
    claims = _build_new_claims(merge.offered, existing_claims)
    merge.commit(claims=claims.withColumn("version", F.lit(table.version)))


def get_delivery_outcomes(table: EventTable, delivery: DataFrame) -> DataFrame:
    """Return the outcome of each identified row of a delivery that was merged once.

    The ``outcome`` is the row's rejection reason in ``withheld``, or else ``stored``. Only stored
    rows have a ``customer_id`` and ``session_id``, which are their current values in the table.
    """
    rejected_table = table.withheld
    lineage_keys = ["batch_no", "delivery_id"]
    rejected_table.create()
    delivered = identified(delivery).select(*lineage_keys, "id")
    with_reasons = delivered.join(
        rejected_table.read().select(*lineage_keys, "reason"), lineage_keys, "left"
    )
    stored = filter_accepted(with_reasons).join(
        table.read().select("id", "customer_id", "session_id"), "id"
    )
    outcome = F.coalesce("reason", F.lit("stored")).alias("outcome")
    return stored.unionByName(
        with_reasons.dropna(subset="reason"), allowMissingColumns=True
    ).select("delivery_id", outcome, "customer_id", "session_id")


@scratch_scope()
def withdraw(table: EventTable, batch_no: int) -> DataFrame:
    """Roll back a batch in a single commit, as if it had never been delivered.

    Returns the change log written in that commit: each id that was ``removed``, ``replaced`` by a
    later delivery's row, or ``renumbered``. An unknown batch returns no changes, and one already
    rolled back returns its original log; neither modifies the table. A rolled-back batch number
    cannot be reused, and erased or expired data is never restored.

    Only the folders that hold the batch's rows are rewritten; other events get corrections.
    """
    if not table.exists():
        raise FileNotFoundError(f"There is no table at {table.path}.")
    claims = table.attached("claims")
    in_batch = F.col("batch_no").eqNullSafe(batch_no)
    if not claims.where(in_batch).isEmpty():
        _roll_back_batch(
            table,
            batch_no,
            claims.where(in_batch & F.col("is_stored")),
            claims.where(~in_batch),
        )
    return table.attached("withdrawals").where(in_batch).drop("batch_no")


def _get_rolled_back_batches(table: EventTable) -> list[int]:
    return table.properties.get("withdrawn", [])


def _find_conflicting_ids(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Find staged ids that are already stored (``is_taken``) or have multiple deliveries.

    ``first`` is the lowest ``delivery_id`` of each.
    """
    staged_ids = staged.select("id", "delivery_id", F.lit(False).alias("is_taken"))
    return (
        staged_ids.union(stored.select("id", F.lit(None), F.lit(True)))
        .groupBy("id")
        .agg(
            F.min("delivery_id").alias("first"),
            F.max("delivery_id").alias("last"),
            F.bool_or("is_taken").alias("is_taken"),
            F.bool_or(~F.col("is_taken")).alias("is_offered"),
        )
        .where(
            F.col("is_offered") & (F.col("is_taken") | (F.col("first") < F.col("last")))
        )
        .select("id", "first", "is_taken")
    )


def _build_new_claims(staged: DataFrame, existing_claims: DataFrame) -> DataFrame:
    """Build claims for accepted rows and for duplicates that a rollback could promote.

    Duplicates matter only for ids stored by a delivery, since the history is never rolled back.
    """
    accepted = filter_accepted(staged).select(
        "batch_no", "delivery_id", *_EVENT_KEY_COLUMNS
    )
    claim_keys = existing_claims.select("id", "batch_no").union(
        accepted.select("id", "batch_no")
    )
    duplicates = staged.where(F.col("reason") == "duplicate")
    first_duplicates = first_row_per_key(
        duplicates.withColumn("key", F.struct("id", "batch_no")),
        "key",
        F.col("delivery_id"),
    )
    batches_by_id = claim_keys.groupBy("id").agg(
        F.collect_set("batch_no").alias("batches")
    )
    fallbacks = first_duplicates.join(batches_by_id, "id").where(
        ~F.array_contains("batches", F.col("batch_no"))
    )
    claims = fallbacks.unionByName(accepted, allowMissingColumns=True)
    return claims.withColumn("is_stored", F.col("reason").isNull())


def _roll_back_batch(
    table: EventTable, batch_no: int, removed: DataFrame, other_claims: DataFrame
) -> None:
    timeout = table.timeout_minutes
    retention = table.retention
    arrival_order = F.struct("version", "delivery_id")
    conflicting_claims = other_claims.join(
        removed.select("id", arrival_order.alias("withdrawn_arrival")), "id"
    )
    fallbacks = conflicting_claims.where(arrival_order > F.col("withdrawn_arrival"))
    replacements = materialize(
        stage_events(first_row_per_key(fallbacks, "id", arrival_order))
    )
    customers = (
        removed.select("customer_id")
        .union(replacements.select("customer_id"))
        .distinct()
    )
    affected = lookup(
        table.read(), materialize(customers), ["customer_id"], "left_semi"
    )
    affected = affected.join(
        removed.select("id", F.lit(True).alias("is_gone")), "id", "left"
    )
    snapshot, folders = run_concurrently(
        table.spark,
        lambda: materialize(
            affected.select(*_EVENT_KEY_COLUMNS, "session_id", "is_gone")
        ),
        lambda: table.folders_of(removed, "id"),
    )
    retained = snapshot.where("is_gone IS NULL").drop("is_gone")
    replacements = filter_accepted(
        retention.bar_old(
            replacements, aggregate_time_cells(retained, timeout), timeout
        )
    )
    inserts = to_stored_schema(replacements.withColumn("session_id", F.lit(None)))
    cells = build_cell_index(retained.union(inserts.select(retained.columns)), timeout)
    cells = retention.number(cells.withColumnRenamed("session_id", "old_id"), timeout)
    cells = materialize(cells.withColumnRenamed("session_id", "new_id"))

    renumbered_cells = cells.where("new_id <> old_id").select(
        "customer_id", CELL_COLUMN, "events", "new_id"
    )
    emptied_cells = aggregate_time_cells(removed, timeout).join(
        cells, ["customer_id", CELL_COLUMN], "left_anti"
    )
    corrections = renumbered_cells.unionByName(emptied_cells, allowMissingColumns=True)
    inserts = apply_session_id_corrections(inserts, cells, timeout)
    changes = _compute_rollback_changes(
        join_cell_labels(retained, renumbered_cells, timeout),
        snapshot.where("is_gone"),
        inserts,
    )
    promoted = replacements.select("id", "batch_no", F.lit(True).alias("is_heir"))
    claims = lookup(other_claims, promoted, ["id", "batch_no"], "left")
    table.commit(
        table.scan(folders).join(removed, "id", "left_anti").unionByName(inserts),
        superseded=folders,
        clear=["claims"],
        attach={
            "claims": claims.withColumn(
                "is_stored", F.coalesce("is_heir", "is_stored")
            ),
            "corrections": corrections.withColumn("version", F.lit(table.version)),
            "withdrawals": changes.withColumn("batch_no", F.lit(batch_no)),
        },
        withdrawn=[*_get_rolled_back_batches(table), batch_no],
    )


def _compute_rollback_changes(
    retained: DataFrame, removed: DataFrame, replacements: DataFrame
) -> DataFrame:
    """Return removed ids with any replacements, and retained ids whose session id changed."""

    def prefix_columns(prefix: str, session_id_col: str = "session_id") -> list[Column]:
        customer = F.col("customer_id").alias(f"{prefix}_customer_id")
        return [customer, F.col(session_id_col).alias(f"{prefix}_session_id")]

    renumbered = retained.where("new_id <> session_id").select(
        "id", *prefix_columns("old"), *prefix_columns("new", "new_id")
    )
    rolled_back = removed.select("id", *prefix_columns("old")).join(
        replacements.select("id", *prefix_columns("new")), "id", "left"
    )
    change_type = F.when(F.col("new_customer_id").isNull(), "removed").otherwise(
        "replaced"
    )
    return rolled_back.withColumn("change", change_type).union(
        renumbered.withColumn("change", F.lit("renumbered"))
    )

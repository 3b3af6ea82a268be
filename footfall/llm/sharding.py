"""Split a corpus into shards stratified by source.

Rows are ranked in random order within their source, then sorted globally by fractional rank. This
interleaves the sources in proportion to their sizes, so any contiguous range, such as a shard or a
batch read from one, matches the corpus's source distribution to within a row or two.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import draw, unpack_row, pack_row
from footfall.operators.joins import lookup
from footfall.operators.ranking import first_row_per_key, number_rows
from footfall.sources.scratch import materialize, scratch_scope

ROWS_PER_FILE = 500_000


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add zero-based ``shard`` and ``slot`` columns. Shard row counts differ by at most one.

    The order depends on the seed and the row values, not on the partitioning. A null source is
    treated like any other. Duplicate rows each get a slot, and identical texts are not co-located.
    Ties in fractional rank are broken by ascending source, nulls first. Text length is ignored,
    and empty input returns no rows. Both sorts are range-partitioned, even within a skewed source.

    All columns are carried through the sorts. Use ``write_shards`` to keep the texts out of them.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    df = docs.select(pack_row(), "source")
    df = materialize(df.withColumn("draw", draw(seed, F.to_json("row"))))
    source_counts = df.groupBy("source").agg(F.count("*").alias("source_rows"))

    # Offset each source randomly; otherwise all single-row sources would cluster at the midpoint.
    fractional_rank = (F.col("key_row_no") - 1 + draw(seed, "source")) / F.col(
        "source_rows"
    )
    ranked = lookup(number_rows(df, ["source", "draw"]), source_counts, ["source"])
    ranked = materialize(
        ranked.select("row", "source", fractional_rank.alias("fraction"))
    )
    row_index = F.col("row_no") - 1

    n_rows = max(df.count(), 1)
    shard = F.call_function("div", row_index * n_shards, F.lit(n_rows))
    shard_start = F.call_function("div", shard * n_rows + n_shards - 1, F.lit(n_shards))
    sharded = number_rows(ranked, ["fraction", "source"]).withColumns(
        {"shard": shard.cast("int"), "slot": row_index - shard_start}
    )
    return unpack_row(sharded, "shard", "slot")


def write_shards(docs: DataFrame, folder: str, n_shards: int, seed: int = 0) -> None:
    """Write Parquet files to a new ``folder``, partitioned by ``shard`` and sorted by ``slot``.

    Shard assignment sorts only the row digests. Rows with the same digest are identical, so all
    of their slots are joined back to a single deduplicated row.
    """
    df = docs.select(pack_row(), "source").withColumn(
        "digest", F.sha2(F.to_json("row"), 256)
    )
    with scratch_scope():
        slots = assign_shards(df.select("digest", "source"), n_shards, seed)
        joined = lookup(
            slots, first_row_per_key(df.drop("source"), "digest", F.lit(0)), ["digest"]
        )
        # Fixed-size slot chunks avoid range partitioning's sampling pass over the texts.
        chunk_id = F.floor(F.col("slot") / ROWS_PER_FILE)
        n_chunks = slots.count() // (n_shards * ROWS_PER_FILE) + 1
        (
            unpack_row(joined, "shard", "slot")
            .repartitionById(
                n_shards * n_chunks, (F.col("shard") * n_chunks + chunk_id).cast("int")
            )
            .sortWithinPartitions("shard", "slot")
            .write.partitionBy("shard")
            .parquet(folder)
        )

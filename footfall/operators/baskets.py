"""Product co-occurrence within a *basket*: a session, or a customer's full interaction history.

Enumerating a basket's pairs is quadratic, and a shared terminal's basket contains most of the
catalogue, so pairs are only enumerated for small baskets. Larger baskets become rows of a binary
matrix X, and X.T @ X is computed in tiles, one per pair of product blocks. Each tile is computed
per shard of baskets; the dense partial results are summed, then pruned once.
"""

from collections.abc import Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from footfall.operators.joins import lookup
from footfall.operators.ranking import top_n_per_key
from footfall.operators.sessions import SESSION_KEY, sessionize
from footfall.runtime import shuffle_partitions
from footfall.sources.scratch import materialize
from footfall.vocabulary import TIMEOUT_MINUTES

SMALL_BASKET = 64
PRODUCTS_PER_TILE = 1024
BASKETS_PER_TILE = 16_384
SHARDS_PER_SUM = 16

_PAIR = ("product", "other_product")
_TILE = ("block", "other_block")
_SHARD = (*_TILE, "shard")

# Row product ids, column product ids and their co-occurrence matrix.
_PairCounts = tuple[np.ndarray, np.ndarray, np.ndarray]


def get_basket_items(events: DataFrame, basket_key: Sequence[str]) -> DataFrame:
    """Return one row per basket and product, with the distinct product count as ``basket_size``."""
    items = (
        events.where(F.col("product").isNotNull())
        .select(*basket_key, "product")
        .distinct()
    )
    sizes = items.groupBy(*basket_key).agg(F.count("product").alias("basket_size"))
    return materialize(lookup(items, sizes, basket_key))


def top_cooccurring_products(
    items: DataFrame, basket_key: Sequence[str], n: int
) -> DataFrame:
    """Return the exact top ``n`` co-occurring products per ``product``, by ``shared`` basket count.

    ``pair_rank`` starts at 1, with ties broken by ascending ``other_product``. ``cosine`` is
    ``shared`` divided by the geometric mean of the two products' basket counts.
    """
    is_small = F.col("basket_size") <= SMALL_BASKET
    small_pairs = _count_small_basket_pairs(
        items.where(is_small & (F.col("basket_size") > 1)), basket_key
    )
    large_pairs = _count_large_basket_pairs(
        items.where(~is_small), basket_key, n, wanted=small_pairs
    )
    pairs = small_pairs
    if large_pairs is not None:
        pairs = (
            small_pairs.union(large_pairs)
            .groupBy(*_PAIR)
            .agg(F.sum("shared").alias("shared"))
        )
    top = top_n_per_key(
        pairs, "product", [F.desc("shared"), F.asc("other_product")], n, "pair_rank"
    )

    counts = items.groupBy("product").agg(F.count("*").cast("double").alias("baskets"))
    top = lookup(top, counts, ["product"])
    top = lookup(top, counts.toDF("other_product", "other_baskets"), ["other_product"])
    cosine = F.col("shared") / F.sqrt(F.col("baskets") * F.col("other_baskets"))
    return top.select(
        "product", "pair_rank", "other_product", "shared", cosine.alias("cosine")
    )


def _count_small_basket_pairs(items: DataFrame, basket_key: Sequence[str]) -> DataFrame:
    remaining_products = F.slice("products", F.col("place") + 2, SMALL_BASKET)
    symmetric_pairs = [
        F.struct(F.col(left).alias("product"), F.col(right).alias("other_product"))
        for left, right in (("low", "high"), ("high", "low"))
    ]
    # Pin the partition count because the shuffle size underestimates the downstream work.
    return (
        items.repartition(shuffle_partitions(items.sparkSession), *basket_key)
        .groupBy(*basket_key)
        .agg(F.sort_array(F.collect_list("product")).alias("products"))
        .select("products", F.posexplode("products").alias("place", "low"))
        .select("low", F.explode(remaining_products).alias("high"))
        .groupBy("low", "high")
        .agg(F.count("*").alias("shared"))
        .select(F.inline(F.array(*symmetric_pairs)), "shared")
    )


def _count_large_basket_pairs(
    items: DataFrame, basket_key: Sequence[str], n: int, wanted: DataFrame
) -> DataFrame | None:
    """Count each product's top ``n`` pairs per tile, plus the ``wanted`` pairs from small baskets.
    No other pair can reach the overall top ``n``. Return None if there are no baskets.
    """
    n_baskets, n_products = items.select(
        F.count_distinct(*basket_key), F.count_distinct("product")
    ).first()
    if n_baskets == 0:
        return None
    n_blocks = ceil(n_products / PRODUCTS_PER_TILE)
    n_shards = ceil(n_baskets / BASKETS_PER_TILE)

    def assign_block(column: str) -> Column:
        return F.pmod(F.hash(column), F.lit(n_blocks))

    def repartition_and_group(
        df: DataFrame, keys: Sequence[str], groups_per_tile: int
    ) -> GroupedData:
        # Tiles are cheap to shuffle but slow to multiply, so prevent size-based coalescing.
        n_partitions = min(
            n_blocks * n_blocks * groups_per_tile,
            shuffle_partitions(items.sparkSession),
        )
        return df.repartition(n_partitions, *keys).groupBy(*keys)

    basket_blocks = items.groupBy(
        *basket_key, assign_block("product").alias("block")
    ).agg(F.collect_list("product").alias("products"))
    tiles = lookup(
        basket_blocks,
        basket_blocks.toDF(*basket_key, "other_block", "others"),
        basket_key,
    ).select(
        *_TILE,
        F.pmod(F.hash(*basket_key), F.lit(n_shards)).alias("shard"),
        "products",
        "others",
    )
    partial_schema = tiles.withColumn("shared", F.lit(b"")).schema
    sums = repartition_and_group(tiles, _SHARD, n_shards).applyInPandas(
        _count_shard_pairs, partial_schema
    )
    while n_shards > SHARDS_PER_SUM:
        n_shards = ceil(n_shards / SHARDS_PER_SUM)
        regrouped = repartition_and_group(
            sums.withColumn("shard", F.col("shard") % n_shards), _SHARD, n_shards
        )
        sums = regrouped.applyInPandas(_merge, partial_schema)

    def prune(shards: pd.DataFrame, pairs: pd.DataFrame) -> pd.DataFrame:
        return (
            pd.DataFrame()
            if shards.empty
            else _select_top_pairs(_sum_shard_counts(shards), pairs, n)
        )

    pairs = wanted
    for side in _PAIR:
        distinct_products = items.select(F.col("product").alias(side)).distinct()
        pairs = lookup(pairs, distinct_products, [side], "left_semi")
    pairs = pairs.select(*_PAIR, *map(assign_block, _PAIR)).toDF(*_PAIR, *_TILE)
    by_tile = repartition_and_group(sums, _TILE, 1).cogroup(
        repartition_and_group(pairs, _TILE, 1)
    )
    return by_tile.applyInPandas(prune, wanted.schema)


def _count_shard_pairs(shard: pd.DataFrame) -> pd.DataFrame:
    def to_binary_matrix(baskets: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        products, columns = np.unique(
            np.concatenate(baskets.to_list()), return_inverse=True
        )
        matrix = np.zeros((len(baskets), len(products)), dtype=np.float32)
        matrix[np.repeat(np.arange(len(baskets)), baskets.map(len)), columns] = 1
        return products, matrix

    (products, left), (others, right) = to_binary_matrix(
        shard["products"]
    ), to_binary_matrix(shard["others"])
    return _counts_to_row(shard, (products, others, left.T @ right))


def _merge(shards: pd.DataFrame) -> pd.DataFrame:
    return _counts_to_row(shards, _sum_shard_counts(shards))


def _counts_to_row(group: pd.DataFrame, counts: _PairCounts) -> pd.DataFrame:
    products, others, shared = counts
    serialized = shared.astype(np.int64).tobytes()
    return (
        group[list(_SHARD)]
        .head(1)
        .assign(products=[products], others=[others], shared=[serialized])
    )


def _sum_shard_counts(shards: pd.DataFrame) -> _PairCounts:
    products, others = (
        np.unique(np.concatenate(shards[side].to_list()))
        for side in ("products", "others")
    )
    shared = np.zeros((len(products), len(others)), np.int64)
    for shard in shards.itertuples():
        indices = np.ix_(
            products.searchsorted(shard.products), others.searchsorted(shard.others)
        )
        shared[indices] += np.frombuffer(shard.shared, np.int64).reshape(
            len(shard.products), -1
        )
    return products, others, shared


def _select_top_pairs(
    counts: _PairCounts, wanted: pd.DataFrame, n: int
) -> pd.DataFrame:
    products, others, shared = counts
    shared = shared * (products[:, None] != others)
    mask = np.zeros(shared.shape, dtype=bool)
    np.put_along_axis(mask, np.argsort(-shared, kind="stable")[:, :n], True, axis=1)
    rows = pd.Index(products).get_indexer(wanted["product"])
    columns = pd.Index(others).get_indexer(wanted["other_product"])
    in_tile = (rows >= 0) & (columns >= 0)
    mask[rows[in_tile], columns[in_tile]] = True
    rows, columns = (shared * mask).nonzero()
    return pd.DataFrame(np.c_[products[rows], others[columns], shared[rows, columns]])


def find_related_products(
    events: DataFrame, n: int = 10, timeout_minutes: float = TIMEOUT_MINUTES
) -> DataFrame:
    """Return each product's top ``n`` related products by co-occurrence across all sessions."""
    items = get_basket_items(sessionize(events, timeout_minutes), SESSION_KEY)
    return top_cooccurring_products(items, SESSION_KEY, n).withColumnRenamed(
        "shared", "shared_sessions"
    )

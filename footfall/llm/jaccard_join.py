"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Two sets are similar if one appears in enough of the other's posting lists, which is a T-occurrence
search. Spark builds the posting lists and partitions the search into tiles of bounded size:

1. Group documents with identical sets into an *equivalence class*, so exact duplicates are never
   compared.
2. Prune classes with too many unique shingles to reach the required overlap. A sample of the
   shingles is enough to rule out most classes; full posting lists are built only for the rest.
3. Partition similar classes into *cells*, then apply prefix and positional filtering: similar sets
   must share one of their rarest shingles, early enough in both to allow the overlap their sizes
   require. Only these candidates are shuffled into a *tile*, which is a pair of cells. Pages that
   share a template but little else therefore produce no tiles.
4. In each tile, index one cell and probe it with every set of the other using DivideSkip. Tiles
   emit link counts and a spanning forest instead of pairs, so the output is linear in the number of
   near duplicates.

No step introduces false negatives. Counting links among near duplicates requires a tile for every
pair of their cells. When only the groups are needed, a first pass connects each such group with a
few tiles per cell, and its remaining cell pairs are skipped. Shingles and sets are compared by
64-bit hashes.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from footfall.llm.corpus import deduplicate_members, semi_join_docs, text_hash
from footfall.llm.divide_skip import InvertedIndex
from footfall.llm.tasks import list_array, map_groups, struct_array, text_udf
from footfall.llm.words import WordSpans
from footfall.operators.graphs import connected_components
from footfall.operators.joins import lookup
from footfall.operators.ranking import first_row_per_key
from footfall.sources.scratch import materialize, materialized

SHINGLES_PER_CELL = 2**17

_SET = "set_id bigint, n_shingles bigint, shingles array<bigint>"
_FOREST = "source bigint, target bigint, n_partners bigint"
# The pruning sample covers this multiple of the shingles that a matching set may be missing.
_PROOF_MARGIN = 5 / 3
_LEAST_PROOF_SHARE = 1 / 16
_SETS_PER_CELL = 64
_HUB = -1


@materialized
def link_documents(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    shingles_per_cell: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return one row per row of ``docs``, with its near-duplicate group and link count.

    Each document is represented by its distinct shingles of ``width`` words, with A-Z lowercased;
    a shorter text yields one shingle. Two rows are linked if their Jaccard similarity is at least
    ``min_percent`` percent. Null texts and texts with no words have empty sets and never link.

    The result has ``doc_id``, ``text_hash``, ``n_shingles``, ``n_links`` (links to other rows,
    including duplicates) and ``component_id`` (the minimum id in the connected component, null only
    if all its ids are null). ``is_first`` flags the document with that id, with ties broken by the
    lowest hash. Other input columns are ignored, and empty input returns no rows.
    ``shingles_per_cell`` does not affect the result.
    """
    return _similarity_join(docs, _search_all, width, min_percent, shingles_per_cell)


@materialized
def group_documents(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    shingles_per_cell: int = SHINGLES_PER_CELL,
) -> DataFrame:
    """Return the rows and groups of ``link_documents``, with ``is_linked`` instead of ``n_links``.

    For a group of mutually linked documents, the cost is linear in group size, not quadratic.
    Variants that each omit different parts of a text, and so fall just below the threshold, are
    still compared against all the others, in bounded tiles.
    """
    grouped = _similarity_join(
        docs, _search_until_connected, width, min_percent, shingles_per_cell
    )
    return grouped.withColumn("is_linked", F.col("n_links") > 0).drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Deduplicate each ``group_documents`` group to a single row of its first document.

    Documents with no words belong to no group and are all kept.
    """
    return deduplicate_members(
        docs, group_documents(docs, width, min_percent).where("is_linked")
    )


def _similarity_join(
    docs: DataFrame,
    search_fn: Callable[[DataFrame, int, int], DataFrame],
    width: int,
    min_percent: int,
    shingles_per_cell: int,
) -> DataFrame:
    """Return each row's component and link count in the spanning forest built by ``search_fn``."""
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "Shingles need a word, and the similarity is a percentage above 0."
        )
    docs = docs.select("doc_id", "text")
    members = _with_equivalence_classes(docs, width, min_percent)
    classes = materialize(
        members.where("may_link")
        .select("set_id", "n_shingles", "copies", "first")
        .distinct()
    )
    sets = _shared_shingles(docs, classes, width, min_percent)
    forest = search_fn(sets, min_percent, shingles_per_cell)

    linked = lookup(members, _summarize_components(forest, classes), ["set_id"], "left")
    representative = F.coalesce("component_first", "first", _document_sort_key())
    return linked.select(
        "doc_id",
        "text_hash",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n_partners")).alias(
            "n_links"
        ),
        (representative == _document_sort_key()).alias("is_first"),
    )


def _document_sort_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash")


def _min_overlap(min_percent: int) -> Column:
    """Return the minimum number of shingles a set must share with any matching set."""
    return F.ceil(F.col("n_shingles") * min_percent / 100)


def _with_shingle_sets(docs: DataFrame, width: int, share: float) -> DataFrame:
    """Compute each row's set id, set size and shingles in the lowest ``share`` of hash space."""
    max_hash = min(int(share * 2**64), 2**64 - 1) - 2**63

    def build_shingle_sets(texts: pa.Array) -> pa.Array:
        sets = [
            _distinct(hashes)
            for hashes in WordSpans.of(texts).lower().shingle_lists(width)
        ]
        sizes = np.array([len(hashes) for hashes in sets])
        ids = np.array(
            [xxh3_64_intdigest(hashes.tobytes()) for hashes in sets], np.uint64
        )
        samples = [hashes[: hashes.searchsorted(max_hash, "right")] for hashes in sets]
        return struct_array(
            set_id=pa.array(ids.view(np.int64), mask=sizes == 0),
            n_shingles=sizes,
            shingles=list_array(
                [len(hashes) for hashes in samples], np.concatenate(samples)
            ),
        )

    shingle_set = text_udf(build_shingle_sets, _SET)("text").alias("set")
    return docs.select("doc_id", text_hash(), shingle_set).select(
        "doc_id", "text_hash", "set.*"
    )


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


@materialized
def _with_equivalence_classes(
    docs: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Annotate each row with its equivalence class's ``copies``, ``first`` and ``may_link``."""
    sample_fraction = max((100 - min_percent) / 100 * _PROOF_MARGIN, _LEAST_PROOF_SHARE)
    members = materialize(_with_shingle_sets(docs, width, sample_fraction))
    unique_shingle_counts = (
        members.select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last_set_id"))
        .where(F.col("set_id") == F.col("last_set_id"))
        .groupBy("set_id")
        .agg(F.count("*").alias("n_alone"))
    )
    may_link = F.col("n_shingles") - F.zeroifnull("n_alone") >= _min_overlap(
        min_percent
    )
    classes = (
        members.dropna(subset="set_id")
        .groupBy("set_id")
        .agg(F.count("*").alias("copies"), F.min(_document_sort_key()).alias("first"))
        .join(unique_shingle_counts, "set_id", "left")
    )
    classified = lookup(members.drop("shingles"), classes, ["set_id"], "left")
    return classified.withColumn("may_link", F.col("set_id").isNotNull() & may_link)


@materialized
def _shared_shingles(
    docs: DataFrame, classes: DataFrame, width: int, min_percent: int
) -> DataFrame:
    """Return the classes that share enough ``shingles`` with other classes to be candidates.

    ``prefix`` holds enough of the rarest shared shingles to guarantee that similar sets have one in
    common; ``n_shared`` counts all shared shingles. ``home`` is the partition key: the minimum hash
    among mid-frequency shingles, which near duplicates usually agree on regardless of individual
    edits or boilerplate.
    """
    sets = _with_shingle_sets(
        semi_join_docs(docs, classes.select("first.*")), width, share=1
    )
    sets = materialize(
        first_row_per_key(sets.select("set_id", "shingles"), "set_id", F.lit(0))
    )
    postings = sets.select("set_id", F.explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("length"))
        .where("length > 1")
    )
    shared = (
        lookup(postings, frequencies, ["shingle"])
        .groupBy("set_id")
        .agg(F.sort_array(F.collect_list(F.struct("length", "shingle"))).alias("lists"))
        .join(classes, "set_id")
        .withColumn(
            "middling", F.get("lists", (F.size("lists") / 2).cast("int"))["length"]
        )
    )
    prefix_length = (F.size("lists") - _min_overlap(min_percent) + 1).cast("int")
    mid_frequency = F.filter(
        "lists", lambda x: (x["length"] / F.col("middling")).between(0.5, 2)
    )
    return shared.where(prefix_length > 0).select(
        "set_id",
        "n_shingles",
        "copies",
        F.size("lists").cast("long").alias("n_shared"),
        F.col("lists.shingle").alias("shingles"),
        F.slice("lists.shingle", 1, prefix_length).alias("prefix"),
        _cell_group(F.array_min(mid_frequency["shingle"]), is_connected=False).alias(
            "home"
        ),
    )


def _cell_group(name: Column, is_connected: bool) -> Column:
    """Build a cell group key. ``is_connected`` means its sets are known to be in one component."""
    return F.struct(name.alias("name"), F.lit(is_connected).alias("is_connected"))


def _search_all(sets: DataFrame, min_percent: int, shingles_per_cell: int) -> DataFrame:
    """Build a spanning forest, counting each link once and skipping those in connected groups."""
    partitioned = materialize(_assign_cells(sets, shingles_per_cell))
    return _search_tiles(
        partitioned,
        _all_cell_pairs(_build_postings(partitioned, min_percent)),
        min_percent,
    )


def _search_until_connected(
    sets: DataFrame, min_percent: int, shingles_per_cell: int
) -> DataFrame:
    """Find the same components as ``_search_all``; counts only indicate whether a set has links.

    Each component that the first pass finds to be larger than a cell becomes a connected group.
    """
    partitioned = _assign_cells(sets, shingles_per_cell)
    oversized = materialize(
        partitioned.where(F.col("cell.home_shingles") > shingles_per_cell)
    )
    if oversized.isEmpty():
        return _search_all(sets, min_percent, shingles_per_cell)
    with_hubs = oversized.unionByName(materialize(_select_hubs(oversized)))
    cell_pairs = _spanning_cell_pairs(_build_postings(with_hubs, min_percent))
    forest = _search_tiles(with_hubs, cell_pairs, min_percent)

    members = materialize(
        _with_component(oversized.select("set_id", "n_shingles"), forest)
    )
    sizes = members.groupBy("component").agg(F.sum("n_shingles").alias("size"))
    large = lookup(
        members, sizes.where(F.col("size") > shingles_per_cell), ["component"]
    )
    new_groups = large.select(
        "set_id", _cell_group(F.col("component"), is_connected=True).alias("new_home")
    )
    regrouped = sets.join(materialize(new_groups), "set_id", "left")
    regrouped = regrouped.withColumn("home", F.coalesce("new_home", "home")).drop(
        "new_home"
    )
    return forest.union(_search_all(regrouped, min_percent, shingles_per_cell))


def _assign_cells(sets: DataFrame, shingles_per_cell: int) -> DataFrame:
    """Partition each cell group into cells of bounded size. Cells of larger groups sort last."""
    weight = F.greatest("n_shingles", F.lit(shingles_per_cell // _SETS_PER_CELL))
    group_sizes = sets.groupBy("home").agg(F.sum(weight).alias("home_shingles"))
    part = F.pmod("set_id", F.ceil(F.col("home_shingles") / shingles_per_cell)).alias(
        "part"
    )
    cell = F.struct("home_shingles", "home", part)
    return (
        lookup(sets, group_sizes, ["home"])
        .withColumn("cell", cell)
        .drop("home", "home_shingles")
    )


def _select_hubs(sets: DataFrame) -> DataFrame:
    """Select one hub set per cell group and assign it a dedicated cell.

    The hub has the lowest fraction of unique shingles, so it is the most likely to match others.
    """
    sort_key = F.struct(1 - F.col("n_shared") / F.col("n_shingles"), "set_id")
    hub_cell = F.col("cell").withField("part", F.lit(_HUB).cast("long"))
    return first_row_per_key(sets.withColumn("cell", hub_cell), "cell", sort_key)


def _build_postings(sets: DataFrame, min_percent: int) -> DataFrame:
    """Aggregate the size ``bounds`` of the sets for each cell and prefix shingle.

    If a shingle is the rarest that two sets share, only later shingles can add to their overlap.
    This gives an upper bound, ``reach``, on the size of a matching set. The smaller of two linked
    sets has a ``reach`` of at least its own size, so the shingle is in its *short* prefix.
    """
    size = F.col("n_shingles")
    remaining = F.col("n_shared") - F.col("position")
    max_match_size = (
        F.call_function("div", remaining * (100 + min_percent), F.lit(min_percent))
        - size
    )
    bounds = F.struct(
        F.lit(1).alias("n_sets"),
        size.alias("size"),
        max_match_size.alias("reach"),
        F.when(max_match_size >= size, size).alias("short_size"),
        F.when(max_match_size >= size, max_match_size).alias("short_reach"),
    )
    postings = sets.select("*", F.posexplode("prefix").alias("position", "shingle"))
    return materialize(
        _merge_bounds(postings.withColumn("bounds", bounds), "cell", "shingle")
    )


def _merge_bounds(postings: DataFrame, *keys: str) -> DataFrame:
    agg_fns = dict(
        n_sets=F.sum, size=F.min, reach=F.max, short_size=F.min, short_reach=F.max
    )
    bounds = (agg_fn(f"bounds.{name}").alias(name) for name, agg_fn in agg_fns.items())
    return postings.groupBy(*keys).agg(F.struct(*bounds).alias("bounds"))


def _may_link() -> Column:
    """Check whether ``bounds`` and ``other_bounds`` allow a match on their shared shingle."""

    def sizes_compatible(smaller: Column, larger: Column) -> Column:
        return (larger.size <= smaller.short_reach) & (
            smaller.short_size <= larger.reach
        )

    left = F.col("bounds")
    right = F.col("other_bounds")
    return sizes_compatible(left, right) | sizes_compatible(right, left)


def _all_cell_pairs(postings: DataFrame) -> DataFrame:
    """Return all candidate cell pairs, including self-pairs, except those in one connected group.

    Cells are joined to candidate groups first, so excluded pairs are never generated.
    """
    group = F.col("cell").dropFields("part")
    other_group = F.col("place")
    with_group = postings.withColumn("place", group)
    group_bounds = _merge_bounds(with_group, "place", "shingle").withColumnRenamed(
        "bounds", "other_bounds"
    )
    should_pair = (group < other_group) | (
        (group == other_group) & ~F.col("cell.home.is_connected")
    )
    candidates = lookup(postings, group_bounds, ["shingle"]).where(
        should_pair & _may_link()
    )
    cell_pairs = _join_postings(candidates.drop("other_bounds"), with_group, "place")
    return cell_pairs.where(F.col("asking") <= F.col("indexed"))


def _spanning_cell_pairs(postings: DataFrame) -> DataFrame:
    """Pair each cell with itself, its group's hub and its binary-tree parent; also pair hubs."""
    cell, part = F.col("cell"), F.col("cell.part")
    target_parts = F.array_distinct(F.array(part, F.shiftright(part, 1), F.lit(_HUB)))
    target_cells = F.explode(
        F.transform(target_parts, lambda x: cell.withField("part", x))
    )
    intra_group_pairs = _join_postings(
        postings.withColumn("indexed", target_cells), postings, "indexed"
    )
    return intra_group_pairs.union(_all_cell_pairs(postings.where(part <= 0)))


def _join_postings(probes: DataFrame, postings: DataFrame, key: str) -> DataFrame:
    indexed = postings.withColumnsRenamed({"cell": "indexed", "bounds": "other_bounds"})
    has_candidate = (F.col("cell") != F.col("indexed")) | (F.col("bounds.n_sets") > 1)
    pairs = lookup(probes, indexed, [key, "shingle"]).where(has_candidate & _may_link())
    return pairs.select("indexed", F.col("cell").alias("asking"), "shingle")


def _search_tiles(
    sets: DataFrame, cell_pairs: DataFrame, min_percent: int
) -> DataFrame:
    """Search one tile per cell pair, using the sets whose prefixes contain one of its shingles."""
    cells = (
        cell_pairs.groupBy(F.struct("indexed", "asking").alias("tile"))
        .agg(F.collect_set("shingle").alias("met_in"))
        .withColumn(
            "cell", F.explode(F.array_distinct(F.array("tile.indexed", "tile.asking")))
        )
    )
    is_indexed = (F.col("cell") == F.col("tile.indexed")).alias("is_indexed")
    tiles = (
        lookup(cells, sets, ["cell"])
        .where(F.arrays_overlap("prefix", "met_in"))
        .select("tile", is_indexed, "set_id", "n_shingles", "copies", "shingles")
    )
    return materialize(
        map_groups(tiles, "tile", partial(_search_tile, min_percent), _FOREST)
    )


def _search_tile(min_percent: int, tile: pa.Table) -> pa.Table:
    """Return each linked set's minimum reachable set id and matching row count within the tile."""
    tile = tile.sort_by([("is_indexed", "descending")])
    ids, sizes, copies = (
        tile[name].to_numpy() for name in ("set_id", "n_shingles", "copies")
    )
    sets = list(tile["shingles"].to_numpy())
    n_indexed = tile["is_indexed"].to_numpy().sum()
    index = InvertedIndex(sets[:n_indexed])
    is_self_join = n_indexed == len(sets)

    roots = ids.copy()
    match_counts = np.zeros(len(ids), np.int64)
    for query in range(n_indexed - 1) if is_self_join else range(n_indexed, len(sets)):
        min_overlaps = -(
            -min_percent * (sizes[query] + sizes[:n_indexed]) // (100 + min_percent)
        )
        matches = index.search(
            sets[query], min_overlaps, first=query + 1 if is_self_join else 0
        )
        matches = matches[ids[matches] != ids[query]]
        match_counts[matches] += copies[query]
        match_counts[query] += copies[matches].sum()
        if (roots[matches] != roots[query]).any():
            merged_roots = _distinct(np.append(roots[matches], roots[query]))
            roots[np.isin(roots, merged_roots)] = merged_roots[0]
    forest = pa.table({"source": ids, "target": roots, "n_partners": match_counts})
    return forest.filter(match_counts > 0)


def _with_component(sets: DataFrame, forest: DataFrame) -> DataFrame:
    """Add ``component``: the minimum set id reachable in the forest, which may be the set's own."""
    joined = sets.join(
        connected_components(forest).toDF("set_id", "component"), "set_id", "left"
    )
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def _summarize_components(forest: DataFrame, classes: DataFrame) -> DataFrame:
    """Return each linked class's matching row count and the first document of its component."""
    by_set = forest.groupBy(F.col("source").alias("set_id"))
    match_counts = by_set.agg(F.sum("n_partners").alias("n_partners"))
    linked = materialize(_with_component(match_counts, forest).join(classes, "set_id"))
    representatives = linked.groupBy("component").agg(
        F.min("first").alias("component_first")
    )
    return lookup(linked, representatives, ["component"]).select(
        "set_id", "n_partners", "component_first"
    )

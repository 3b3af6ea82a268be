"""Exact substring deduplication across documents, using fixed-size blocks as anchors.

Each text is split into blocks of half the minimum repeat length, so every repeat contains at least
one complete block of its source text (Bentley and McIlroy, 1999).

1. Index the blocks and probe the index with every rolling window. Only *excerpts* around the hits
   and their matching blocks are passed to the next stage.
2. Select seeds. A window in a common passage matches blocks in many documents, and extending it
   against all of them would take quadratic time. For each alignment in which a hit can reach the
   minimum length, only the earliest block with matching context is used.
3. Extend each seed word by word in both directions to a maximal exact repeat.

Hashes only generate candidates: every removed passage is verified word by word. The exception is
exact duplicate documents, which are identified by SHA-256 and excluded from the search.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.corpus import deduplicate_members, text_hash, unpack_row, pack_row
from footfall.llm.tasks import Batches, list_array, slices
from footfall.llm.text_statistics import word_list
from footfall.llm.window_index import Hits, WindowIndex
from footfall.llm.words import WordSpans, concat_ranges
from footfall.operators.joins import broadcast_if_small, lookup
from footfall.sources.scratch import materialize, materialized

WORDS_PER_PARCEL = 500_000
WINDOWS_PER_EXCERPT = 400

_DOCUMENT = ("doc_id", "text_hash")
_EXCERPTS = "doc_id bigint, text_hash bigint, start bigint, n_words bigint, text string"
_SEEDS = """
    doc_id bigint, text_hash bigint, start bigint, text string,
    source bigint, places array<bigint>, source_places array<bigint>
"""
_PIECES = """
    doc_id bigint, text_hash bigint, start bigint, end bigint,
    source_id bigint, source_hash bigint, shift bigint
"""
_SPAN_BYTES = 96
_WORD_START = r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])"


@materialized
def find_repeats(
    docs: DataFrame, min_words: int = 50, words_per_parcel: int = WORDS_PER_PARCEL
) -> DataFrame:
    """Find passages of at least ``min_words`` that also occur in a document with a lower id.

    Each row describes a span of ``n_words`` words, at offset ``start`` of the text identified by
    ``doc_id`` and ``text_hash``, that matches ``source_id`` at offset ``source_start``. Offsets are
    zero-based word positions. A span extends until the words differ or an earlier occurrence
    becomes the source. Spans may overlap but never nest, and together cover every repeated window.

    Words are split on ASCII whitespace and compared without normalization. Null and short texts
    have no repeats. Rows sharing an id are not matched against each other, duplicate rows are
    reported once, and rows with a null id are skipped. Other columns are ignored, and empty input
    produces no rows.
    """
    if min_words < 1:
        raise ValueError("A repeat must have at least one word.")
    docs = docs.select(F.col("doc_id").cast("long"), "text").dropna()
    digest = F.unhex(F.sha2("text", 256))
    n_words = F.size(word_list("text")).cast("long")
    keys = docs.select(
        "doc_id", text_hash(), digest.alias("digest"), n_words.alias("n_words")
    )
    keys = materialize(keys)
    duplicates = _find_exact_duplicates(keys)
    unique_docs = deduplicate_members(docs, duplicates).select(
        "*", text_hash(), F.lit(0).alias("text_id")
    )

    block = (min_words + 1) // 2
    excerpts = WindowIndex(block, block, words_per_parcel).probe(
        unique_docs,
        _count_words(keys),
        partial(_extract_excerpts, block, min_words),
        _EXCERPTS,
        True,
    )
    excerpts = materialize(
        excerpts.withColumn("text_id", F.monotonically_increasing_id()), "zstd"
    )
    seeds = WindowIndex(min_words, 1, words_per_parcel).probe(
        excerpts, _count_words(excerpts), _find_seeds, _SEEDS
    )
    sources = excerpts.select("text_id", *_DOCUMENT, "start", "text").toDF(
        "source", "source_id", "source_hash", "source_start", "source_text"
    )
    matches = lookup(seeds, sources, ["source"]).mapInArrow(
        partial(_extend, min_words), _PIECES
    )

    repeats = _merge_maximal_repeats(matches)
    zero = F.lit(0)
    duplicate_docs = duplicates.where(
        ~F.col("is_first") & (F.col("n_words") >= min_words)
    ).distinct()
    return repeats.union(
        duplicate_docs.select(*_DOCUMENT, zero, "n_words", "source_id", zero)
    )


def remove_repeats(docs: DataFrame, **options: int) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text`` and add their word count as ``n_removed``.

    Repeats are detected on the original input, not on the remaining text. Each word is removed with
    its trailing whitespace; other whitespace is preserved. All rows are kept; null text stays null.
    """
    repeats = find_repeats(docs, **options)
    span = F.struct("start", (F.col("start") + F.col("n_words")).alias("end"))
    spans = repeats.groupBy(*_DOCUMENT).agg(
        F.sort_array(F.collect_list(span)).alias("spans")
    )
    spans = broadcast_if_small(spans, repeats.count(), _SPAN_BYTES)
    rows = docs.select(pack_row(), "text", F.col("doc_id").cast("long"), text_hash())

    # Span starts and ends both increase, so the text to keep is the gaps between adjacent spans.
    def get_previous_end(i: Column) -> Column:
        return F.zeroifnull(F.get("spans", i - 1)["end"])

    def remove_spans(segments: Column) -> Column:
        def slice_gap(i: Column) -> Column:
            end = F.coalesce(F.get("spans", i)["start"], F.size(segments))
            length = F.greatest(end - get_previous_end(i), F.lit(0))
            return F.slice(
                segments, (get_previous_end(i) + 2).cast("int"), length.cast("int")
            )

        retained = F.flatten(
            F.transform(F.sequence(F.lit(0), F.size("spans")), slice_gap)
        )
        return F.concat(F.substr(segments[0], F.lit(2)), F.array_join(retained, ""))

    # Prepend a space so that the first segment is always the leading whitespace.
    segments = F.split(F.concat(F.lit(" "), "text"), _WORD_START)
    text = F.transform(F.array(segments), remove_spans)[0]
    lengths = F.transform(
        "spans", lambda s, i: s["end"] - F.greatest(s["start"], get_previous_end(i))
    )
    n_removed = F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
    rows = lookup(rows, spans, _DOCUMENT, "left").select(
        F.col("row").withField("text", F.nvl2("spans", text, "text")).alias("row"),
        F.zeroifnull(n_removed).alias("n_removed"),
    )
    return unpack_row(rows, "n_removed")


def _find_exact_duplicates(keys: DataFrame) -> DataFrame:
    """Return all rows with duplicated text, with each group's minimum id as ``source_id``."""
    groups = keys.groupBy("digest").agg(
        F.min("doc_id").alias("source_id"), F.count("*").alias("n")
    )
    duplicates = lookup(keys, groups.where("n > 1"), ["digest"]).drop("digest", "n")
    return materialize(
        duplicates.withColumn("is_first", F.col("doc_id") == F.col("source_id"))
    )


def _count_words(texts: DataFrame) -> int:
    return texts.select(F.sum("n_words")).first()[0] or 0


def _extract_excerpts(block: int, min_words: int, hits: Hits) -> pa.Table:
    """Extract excerpts covering the ``min_words`` windows whose first full block may be a hit."""
    words = hits.words
    lookback = np.minimum(
        np.diff(hits.at, prepend=-1), np.minimum(words.places[hits.at] + 1, block)
    )
    starts = concat_ranges(hits.at - lookback + 1, lookback)
    starts = starts[words.room[starts] >= min_words]
    is_boundary = (np.diff(starts, prepend=-2) > 1) | (
        words.places[starts] % WINDOWS_PER_EXCERPT == 0
    )
    first_idx = starts[is_boundary]
    last_idx = starts[np.roll(is_boundary, -1)] + min_words - 1

    byte_ranges = zip(
        words.starts[first_idx].tolist(), words.ends[last_idx].tolist(), strict=True
    )
    return pa.table(
        {
            **{
                name: hits.texts[name].take(words.owners[first_idx])
                for name in _DOCUMENT
            },
            "start": words.places[first_idx],
            "n_words": last_idx - first_idx + 1,
            "text": pa.array(
                [words.data[start:end] for start, end in byte_ranges], pa.string()
            ),
        }
    )


def _find_seeds(hits: Hits) -> pa.Table:
    """Pair each excerpt with its earlier ``source`` excerpts and list the seed positions in both.

    Only the first hit is kept from a run of hits that are consecutive in both excerpts.
    """
    rows = hits.words.owners[hits.at]
    has_earlier_source = hits.entries["doc_id"] < hits.texts["doc_id"].to_numpy()[rows]
    positions = hits.words.places[hits.at[has_earlier_source]]
    entries = hits.entries[has_earlier_source]
    seeds = np.array(
        [rows[has_earlier_source], entries["text_id"], positions, entries["place"]]
    )
    seeds = seeds[:, (np.diff(seeds, prepend=-2).T != (0, 0, 1, 1)).any(axis=1)]
    rows, sources, positions, source_positions = seeds[:, np.lexsort(seeds[::-1])]

    group_starts = np.flatnonzero(np.diff([rows, sources], prepend=-1).any(axis=0))
    group_sizes = np.diff(group_starts, append=len(rows))
    return pa.table(
        {
            **{
                name: hits.texts[name].take(rows[group_starts])
                for name in (*_DOCUMENT, "start", "text")
            },
            "source": sources[group_starts],
            "places": list_array(group_sizes, positions),
            "source_places": list_array(group_sizes, source_positions),
        }
    )


def _extend(min_words: int, batches: Batches) -> Batches:
    """Extend each seed in both directions while the words of its two excerpts match."""
    for pairs in (
        batch[chunk] for batch in batches for chunk in slices(batch["source_text"])
    ):
        words = WordSpans.of(pa.concat_arrays([pairs["text"], pairs["source_text"]]))
        word_ids = words.strings().dictionary_encode().indices.to_numpy()
        rows = pairs["places"].value_parent_indices().to_numpy()
        target_idx = words.firsts[rows] + pairs["places"].flatten().to_numpy()
        source_idx = (
            words.firsts[rows + len(pairs)]
            + pairs["source_places"].flatten().to_numpy()
        )

        max_left, max_right = (
            np.minimum(n[target_idx], n[source_idx]) for n in (words.places, words.room)
        )
        left = _match_lengths(
            word_ids, target_idx - 1, source_idx - 1, max_left, step=-1
        )
        right = _match_lengths(word_ids, target_idx, source_idx, max_right, step=1)
        target_pos = pairs["start"].to_numpy()[rows] + words.places[target_idx]
        source_pos = pairs["source_start"].to_numpy()[rows] + words.places[source_idx]
        matches = {
            **{name: pairs[name].take(rows) for name in _DOCUMENT},
            "start": target_pos - left,
            "end": target_pos + right,
            **{name: pairs[name].take(rows) for name in ("source_id", "source_hash")},
            "shift": source_pos - target_pos,
        }
        yield pa.record_batch(matches).filter(left + right >= min_words)


def _match_lengths(
    values: np.ndarray,
    target_idx: np.ndarray,
    source_idx: np.ndarray,
    limits: np.ndarray,
    step: int,
) -> np.ndarray:
    """Count consecutive matches from each index pair, moving by ``step``, capped at ``limits``."""
    lengths = np.zeros(len(target_idx), np.int64)
    active = np.arange(len(target_idx))
    n = 0
    while len(active := active[limits[active] > n]):
        active = active[
            values[target_idx[active] + n * step]
            == values[source_idx[active] + n * step]
        ]
        lengths[active] = n = n + 1
    return lengths


def _merge_maximal_repeats(matches: DataFrame) -> DataFrame:
    """Merge the partial matches of repeats that span excerpts, and drop nested repeats."""
    alignment_keys = (*_DOCUMENT, "source_id", "source_hash", "shift")
    alignment_window = Window.partitionBy(*alignment_keys).orderBy("start", "end")
    doc_window = Window.partitionBy(*_DOCUMENT).orderBy(
        "start", F.desc("end"), *alignment_keys[2:]
    )
    preceding_rows = (Window.unboundedPreceding, -1)
    return (
        matches.withColumn(
            "reach", F.max("end").over(alignment_window.rowsBetween(*preceding_rows))
        )
        .withColumn(
            "repeat", F.count_if(F.col("start") > F.col("reach")).over(alignment_window)
        )
        .groupBy(*alignment_keys, "repeat")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("reach", F.max("end").over(doc_window.rowsBetween(*preceding_rows)))
        .where(F.col("end") > F.zeroifnull("reach"))
        .select(
            *_DOCUMENT,
            "start",
            (F.col("end") - F.col("start")).alias("n_words"),
            "source_id",
            (F.col("start") + F.col("shift")).alias("source_start"),
        )
    )

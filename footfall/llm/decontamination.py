"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each sliding window of a benchmark item is a set of positional shingles. Any passage that meets the
overlap threshold must contain one of the window's rarest shingles, its *prefix*, so documents are
joined to windows on prefix shingles only. Length and position filters then prune the candidates,
and the remaining passages are verified against their windows word by word.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.corpus import text_hash, anti_join_docs
from footfall.llm.tasks import list_array, struct_array, text_udf
from footfall.llm.words import WordSpans, concat_ranges
from footfall.operators.joins import lookup
from footfall.sources.scratch import materialize

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_DOCUMENT_KEYS = ("doc_id", "text_hash")
_WINDOWS_SCHEMA = "array<struct<words: array<string>, shingles: array<bigint>>>"
_PROBES_SCHEMA = """
    n_words bigint,
    probes array<struct<
        shingle: bigint, position: bigint, context_start: bigint, context: array<string>
    >>
"""

_FILTER_BITS_PER_SHINGLE = 256
# 16 MB. Larger benchmarks saturate the filter, so more false positives reach the join.
_MAX_FILTER_BITS = 2**27
_FILTER_SHIFTS = (0, 32)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    width: int = 3,
    min_percent: int = 100,
) -> DataFrame:
    """Return one row per row of ``docs`` with its matches against ``(item_id, text)`` items.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each item is
    split into sliding windows of ``window`` words; a shorter item is a single window. A window
    matches a passage of equal length that has at least ``min_percent`` of its ``width``-word
    shingles at the same offsets, so the default requires an exact match.

    The result has ``doc_id``, ``text_hash``, ``n_words``, ``hit_words`` (sorted zero-based word
    positions) and ``item_ids`` (sorted ids of matching items). Null and empty texts have no words
    or windows. An item with a null id contributes to ``hit_words`` but not ``item_ids``. Duplicate
    documents are preserved, duplicate items count once, and empty ``items`` yields no matches.
    Other columns are ignored.
    """
    if not 1 <= width <= window or not 0 < min_percent <= 100:
        raise ValueError(
            "A shingle must fit a window, and containment is a percentage above 0."
        )
    item_windows = materialize(_windows(items, window, width))
    windows = materialize(item_windows.drop("item_id").distinct())
    widths = windows.select(F.least(F.size("words"), F.lit(width))).distinct()
    scanner = _ShingleScanner(window, width, sorted(w for (w,) in widths.collect()))

    prefixes = materialize(_build_window_prefixes(windows, docs, scanner, min_percent))
    probe_udf = text_udf(
        partial(scanner.probes, _BloomFilter.of(prefixes)), _PROBES_SCHEMA
    )
    scanned = materialize(
        docs.select("doc_id", text_hash(), probe_udf("text").alias("scan"))
    )
    scanned = scanned.select(*_DOCUMENT_KEYS, "scan.*")
    probes = scanned.select(*_DOCUMENT_KEYS, "n_words", F.inline("probes"))

    matches = _verify_candidates(lookup(probes, prefixes, ["shingle"]), width)
    matches = materialize(matches.select(*_DOCUMENT_KEYS, "start", "words").distinct())
    hit_position = F.explode(F.sequence("start", F.col("start") + F.size("words") - 1))
    # Join item ids after verification so that a window shared by many items is verified only once.
    matched_items = lookup(matches, item_windows, ["words"]).select(
        *_DOCUMENT_KEYS, "item_id"
    )
    agg_columns = {"hit_words": "word", "item_ids": "item_id"}
    hits = (
        matches.select(*_DOCUMENT_KEYS, hit_position.alias("word"))
        .unionByName(matched_items, allowMissingColumns=True)
        .groupBy(*_DOCUMENT_KEYS)
        .agg(
            *(F.collect_set(source).alias(name) for name, source in agg_columns.items())
        )
    )
    return lookup(scanned.drop("probes"), hits, _DOCUMENT_KEYS, "left").withColumns(
        {name: F.sort_array(F.coalesce(name, F.array())) for name in agg_columns}
    )


def drop_contaminated(docs: DataFrame, items: DataFrame, **options: int) -> DataFrame:
    """Drop the documents in which ``find_contamination`` finds a match."""
    return anti_join_docs(
        docs, find_contamination(docs, items, **options).where(F.size("hit_words") > 0)
    )


@dataclass(frozen=True)
class _BloomFilter:
    """A broadcast Bloom filter over shingle hashes, capped at a fixed maximum size."""

    bits: Broadcast

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        target_bits = max(df.count(), 1) * _FILTER_BITS_PER_SHINGLE
        n_bits = min(2 ** target_bits.bit_length(), _MAX_FILTER_BITS)
        positions = [
            F.shiftright("shingle", shift).bitwiseAND(n_bits - 1)
            for shift in _FILTER_SHIFTS
        ]
        bitmasks = (
            df.select(F.explode(F.array(*positions)).alias("place"))
            .groupBy(F.shiftright("place", 6))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(place % 64))")))
        )
        indices, values = map(np.asarray, bitmasks.toArrow().columns)
        bits = np.zeros(n_bits // 64, np.int64)
        bits[indices] = values
        return cls(df.sparkSession.sparkContext.broadcast(bits))

    def passing(self, shingles: np.ndarray) -> np.ndarray:
        """Return the indices of the shingles that may be in the set."""
        first_shift, *other_shifts = _FILTER_SHIFTS
        indices = np.flatnonzero(self._is_set(shingles >> first_shift))
        for shift in other_shifts:
            indices = indices[self._is_set(shingles[indices] >> shift)]
        return indices

    def _is_set(self, positions: np.ndarray) -> np.ndarray:
        bits = self.bits.value
        return (bits[(positions >> 6) & (len(bits) - 1)] >> (positions & 63)) & 1 == 1


@dataclass(frozen=True)
class _ShingleScanner:
    """Scans documents for shingles. Items shorter than ``width`` add smaller ``widths``."""

    window: int
    width: int
    widths: Sequence[int]

    def occurrences(self, bloom_filter: _BloomFilter, texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        positions, shingles, _ = self._find(words, bloom_filter)
        return list_array(np.diff(np.searchsorted(positions, words.firsts)), shingles)

    def probes(self, bloom_filter: _BloomFilter, texts: pa.Array) -> pa.Array:
        """Return each candidate shingle with the context words a matching window could span."""
        words = _split_words(texts)
        positions, shingles, widths = self._find(words, bloom_filter)
        doc_indices = np.searchsorted(words.firsts, positions, "right") - 1
        doc_starts = words.firsts[doc_indices]
        margins = (self.window - self.width) * (widths == self.width)
        starts = np.maximum(positions - margins, doc_starts)
        sizes = (
            np.minimum(positions + widths + margins, words.firsts[doc_indices + 1])
            - starts
        )
        probes = struct_array(
            shingle=shingles,
            position=positions - doc_starts,
            context_start=starts - doc_starts,
            context=list_array(sizes, words.strings(concat_ranges(starts, sizes))),
        )
        n_probes = np.bincount(doc_indices, minlength=len(texts))
        return struct_array(n_words=words.counts, probes=list_array(n_probes, probes))

    def _find(self, words: WordSpans, bloom_filter: _BloomFilter) -> np.ndarray:
        """Return the position, hash and width of shingles passing the filter, in word order."""

        def scan_widths() -> Iterator[np.ndarray]:
            yield np.zeros((3, 0), np.int64)
            for width in self.widths:
                shingles = words.shingles(width)
                positions = bloom_filter.passing(shingles)
                positions = positions[words.room[positions] >= width]
                yield np.array(
                    [positions, shingles[positions], np.full(len(positions), width)]
                )

        candidates = np.concatenate(list(scan_widths()), axis=1)
        return candidates[:, np.argsort(candidates[0], kind="stable")]


def _split_words(texts: pa.Array) -> WordSpans:
    return WordSpans.of(texts, _SEPARATORS).lower()


def _windows(items: DataFrame, window: int, width: int) -> DataFrame:
    """Return the ``words`` and ``shingles`` of each distinct window per ``item_id``."""

    def split_windows(texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        n_windows = np.maximum(words.counts - window + 1, words.counts > 0)
        starts = concat_ranges(words.firsts[:-1], n_windows)
        sizes = np.minimum(words.room[starts], window)
        n_shingles = np.maximum(sizes - width + 1, 1)
        windows = struct_array(
            words=list_array(sizes, words.strings(concat_ranges(starts, sizes))),
            shingles=list_array(
                n_shingles, words.shingles(width)[concat_ranges(starts, n_shingles)]
            ),
        )
        return list_array(n_windows, windows)

    windows_udf = text_udf(split_windows, _WINDOWS_SCHEMA)
    return items.select("item_id", F.inline(windows_udf("text"))).distinct()


def _build_window_prefixes(
    windows: DataFrame, docs: DataFrame, scanner: _ShingleScanner, min_percent: int
) -> DataFrame:
    """Select each window's rarest shingles across ``docs``, one more than the mismatch limit."""
    window_shingles = windows.select(
        "*", F.posexplode("shingles").alias("place", "shingle")
    )
    scan = partial(
        scanner.occurrences,
        _BloomFilter.of(window_shingles.select("shingle").distinct()),
    )
    occurrences = text_udf(scan, "array<bigint>")("text")
    frequencies = (
        docs.select(F.explode(occurrences).alias("shingle")).groupBy("shingle").count()
    )

    sort_key = F.struct(F.zeroifnull("count").alias("frequency"), "shingle", "place")
    prefix_length = (F.size("ordered") - F.col("overlap") + 1).cast("int")
    return (
        lookup(window_shingles, frequencies, ["shingle"], "left")
        .groupBy("words")
        .agg(F.sort_array(F.collect_list(sort_key)).alias("ordered"))
        .withColumn("overlap", F.ceil(F.size("ordered") * min_percent / 100))
        .select("words", "overlap", F.inline(F.slice("ordered", 1, prefix_length)))
        .where(F.col("frequency") > 0)
    )


def _verify_candidates(candidates: DataFrame, width: int) -> DataFrame:
    """Keep candidates whose window is in bounds at ``start`` and meets the overlap threshold."""
    start, size = F.col("start"), F.size("words")
    in_bounds = (size <= F.col("n_words")) & start.between(0, F.col("n_words") - size)
    offset = (start - F.col("context_start")).cast("int")
    shingle_width = F.least(size, F.lit(width))
    matching_positions = F.filter(
        F.sequence(F.lit(1), size - shingle_width + 1),
        lambda i: F.slice("context", offset + i, shingle_width)
        == F.slice("words", i, shingle_width),
    )
    return candidates.withColumn("start", F.col("position") - F.col("place")).where(
        F.when(in_bounds, F.size(matching_positions)) >= F.col("overlap")
    )
